"""Column expressions shared by the cleaning and analysis operators.

All are built-in Spark SQL functions, so they stay inside whole-stage codegen.
ANSI mode is on in Spark 4, so every conversion uses the ``try_`` form: a bad
value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS_ONLY = "^[0-9]+$"
NO_DIGITS = "^[^0-9]+$"
# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_yyyymmdd(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything that is not eight digits forming a
    real calendar day becomes null (``20241332``, ``2024071``, ``""``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def try_number(c: Column | str, type_name: str) -> Column:
    """Numeric text to ``type_name``, null when it is not a finite number of that
    type.  Spark itself also reads ``1d``, ``NaN`` and ``Infinity`` as doubles."""
    c = F.col(c) if isinstance(c, str) else c
    value = c.try_cast(type_name)
    if type_name not in ("double", "float"):
        return value
    return F.when(F.trim(c).rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes null; white space is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def digits_part(c: Column | str) -> Column:
    """The whole value when it is all digits, else the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, DIGITS_ONLY, 0)


def text_part(c: Column | str) -> Column:
    """The whole value when it holds no digit, else the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, NO_DIGITS, 0)


def risk_index(mentions: Column | str, tone: Column | str) -> Column:
    """Per-event risk index: mentions times tone (null if either is null).

    A lower (more negative) index means more risk."""
    m = F.col(mentions) if isinstance(mentions, str) else mentions
    t = F.col(tone) if isinstance(tone, str) else tone
    return m.cast("double") * t


def sum_or_zero(c: Column | str) -> Column:
    """Sum that treats nulls as 0 and gives 0 for an all-null group."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast("double"))


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Year, month, day, weekday (Monday 0 to Sunday 6) and day of year."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "day_of_year": F.dayofyear(d),
    })
