"""Cleaning of raw event and counts lines into the typed lake tables.

Both jobs are one projection followed by one whole-row distinct, which Spark
runs as a partial (map-side) aggregate, a hash shuffle on all columns and a
final aggregate.  Exact repeats - even a row repeated millions of times -
collapse in the map-side step, so a hot row does not become a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.functions.columns import (
    digits_part, empty_to_null, parse_yyyymmdd, text_part, try_number,
)


def _clean_event_column(name: str) -> Column:
    raw = F.col(name)
    if name in schemas.EVENT_DATES:
        return parse_yyyymmdd(raw).alias(name)
    if name in schemas.EVENT_NUMERIC:
        return try_number(raw, schemas.EVENT_NUMERIC[name]).alias(name)
    if name in schemas.EVENT_UPPERCASE:
        raw = F.upper(raw)
    return empty_to_null(raw).alias(name)


def _feature_id_parts(name: str) -> list[Column]:
    # The split sees the value after uppercasing, before empty strings become null.
    value = F.upper(F.col(name)) if name in schemas.EVENT_UPPERCASE else F.col(name)
    return [
        empty_to_null(digits_part(value)).alias(f"{name}_num"),
        empty_to_null(text_part(value)).alias(f"{name}_text"),
    ]


def clean_event_projection(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Row-by-row part of event cleaning, without de-duplication.

    Dates from ``yyyyMMdd``, 25 code columns uppercased, the two geo feature
    ids split into an all-digit and a no-digit part, empty strings to null and
    measures typed (bad numbers become null).  Extra input columns such as
    ``source_file`` are dropped unless listed in ``keep``.
    """
    cols = [F.col(k) for k in keep or []]
    cols += [_clean_event_column(n) for n in schemas.EVENT_FIELDS]
    for n in schemas.EVENT_FEATURE_ID_SPLITS:
        cols.extend(_feature_id_parts(n))
    return raw.select(*cols)


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw event lines (58 string fields) to the 62-column clean event table.

    One row per distinct cleaned row: two raw lines that differ only in the
    case of an uppercased code become one row.
    """
    return clean_event_projection(raw).distinct()


def clean_count_projection(raw: DataFrame, keep_unlinked: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Row-by-row part of counts cleaning: typed, one row per linked id.

    The comma-separated ``cameo_event_ids`` list (which holds event ids) is
    split and the row repeats once per piece; pieces keep their text, so
    ``'7,'`` gives ``'7'`` and ``''``.  A null list drops the row unless
    ``keep_unlinked`` is set.  Repeated ids in one list give identical rows,
    which the following distinct removes anyway, so they are removed before
    the explode to keep wide rows from fanning out.  Columns listed in ``keep``
    come first, unchanged.
    """
    typed = [F.col(k) for k in keep or []]
    for n in schemas.COUNT_FIELDS:
        if n == "date":
            typed.append(parse_yyyymmdd(F.col(n)).alias(n))
        elif n in schemas.COUNT_NUMERIC:
            typed.append(try_number(F.col(n), schemas.COUNT_NUMERIC[n]).alias(n))
        elif n == "cameo_event_ids":
            pieces = F.array_distinct(F.split(F.col(n), ",", -1))
            gen = F.explode_outer(pieces) if keep_unlinked else F.explode(pieces)
            typed.append(gen.alias(n))
        else:
            typed.append(F.col(n))
    return raw.select(*typed)


def clean_counts(raw: DataFrame, keep_unlinked: bool = False) -> DataFrame:
    """Raw counts lines (15 string fields) to the 15-column clean counts table.

    Dates and numbers typed, other strings unchanged (no uppercasing, empty
    strings stay), one row per linked event id, then one row per distinct row.
    A quantity linked to three events appears three times.
    """
    return clean_count_projection(raw, keep_unlinked).distinct()
