"""Parsing of logged scoring requests and responses, as column expressions.

A request body is nine comma-separated numbers in model order; a response
is the scoring service's raw JSON answer.  Both are checked with built-in
string, JSON and higher-order functions, so bad rows are flagged row by row
inside the JVM instead of stopping a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.columns import DECIMAL_PATTERN
from riskatlas.schemas import FEATURES

EMPTY = "empty"
WRONG_LENGTH = "wrong length"
NOT_NUMERIC = "not numeric"
UNUSABLE_RESPONSE = "unusable response"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _finite_number(piece: Column) -> Column:
    text = _strip(piece)
    value = text.try_cast("double")
    return (text.rlike(DECIMAL_PATTERN) & value.isNotNull() & ~F.isnan(value)
            & (F.abs(value) < F.lit(float("inf"))))


def parse_feature_text(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate a body of nine comma-separated numbers and split it into the
    nine features as doubles, plus ``error``: ``empty`` (null or only white
    space), ``wrong length`` (not nine pieces) or ``not numeric`` (a piece
    that is not a finite decimal).  Error rows have all features null."""
    b = F.col(body)
    pieces = F.split(b, ",", -1)
    error = (F.when(b.isNull() | b.rlike(r"^\s*$"), F.lit(EMPTY))
             .when(F.size(pieces) != len(FEATURES), F.lit(WRONG_LENGTH))
             .when(~F.forall(pieces, _finite_number), F.lit(NOT_NUMERIC)))
    values = [F.when(error.isNull(), _strip(pieces[i]).try_cast("double")).alias(f)
              for i, f in enumerate(FEATURES)]
    return df.select(*keep, *values, error.alias("error"))


def extract_risk(df: DataFrame, response: str = "response",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Risk label from a response shaped ``[{"risk": ..., ...}]``.

    ``risk_result`` is the first object's ``risk`` value as text, or
    ``unknown`` when that object has no ``risk`` key.  A response that is not
    a JSON array whose first element is an object gives ``error``
    ``unusable response`` and a null result.
    """
    r = F.col(response)
    first = F.get_json_object(r, "$[0]")
    # Inside one more array, anything after the answer's own array is an error
    # or a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), r, F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(whole, "$[0][0]", "variant"))
    usable = F.coalesce(kind.startswith("OBJECT"), F.lit(False)) & \
        F.try_variant_get(whole, "$[1]", "variant").isNull()
    has_risk = F.array_contains(F.json_object_keys(first), "risk")
    result = F.when(usable, F.when(F.coalesce(has_risk, F.lit(False)),
                                   F.get_json_object(first, "$.risk"))
                    .otherwise(F.lit("unknown")))
    return df.select(*keep, result.alias("risk_result"),
                     F.when(~usable, F.lit(UNUSABLE_RESPONSE)).alias("error"))
