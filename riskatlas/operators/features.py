"""Model features: country dictionary, feature table, split and scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.functions.columns import calendar_features
from riskatlas.operators.joins import encode_country
from riskatlas.schemas import FEATURES, LABEL

# A row is a test row when the first four hex digits of the MD5 of its event
# id's decimal text sort below this value (about 30% of ids).
TEST_SPLIT_BELOW = "4ccd"


def country_dictionary(events: DataFrame) -> DataFrame:
    """Zero-based number of every distinct non-null action country code,
    in ascending code-point order.  Take it before any root filter.

    The numbering window sees one row per distinct country code.
    """
    codes = (events.select(F.col("action_geo_country_code").alias("country"))
             .filter(F.col("country").isNotNull()).distinct())
    return codes.select(
        "country", (F.row_number().over(Window.orderBy("country")) - 1).cast("int")
        .alias("country_num"))


def integer_code(c: Column | str) -> Column:
    """Action code text read as an integer (``'043'`` gives 43), else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("int"))


def feature_table(analysis: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Nine model features and the label per analysis event, in model order:
    cameo, mentions, tone, year, month, day, day_of_week (Monday 0),
    day_of_year, country_num; then ``risk_index``.  ``event_id`` is kept as
    a key, not a feature.  An unknown country gives a null ``country_num``."""
    base = calendar_features(
        analysis.select("event_id", integer_code("event_code").alias("cameo"), "mentions",
                        "tone", "event_date", "country", "risk_index"),
        "event_date")
    encoded = encode_country(base, dictionary, "country")
    return encoded.select("event_id", *[F.col(f).cast("double" if f == "tone" else "int")
                                         .alias(f) for f in FEATURES], LABEL)


def split_of(event_id: Column | str) -> Column:
    """'test' or 'train' from the MD5 digest of the id's decimal text; the
    split depends only on the id, never on row order or partitioning."""
    c = F.col(event_id) if isinstance(event_id, str) else event_id
    digest = F.substring(F.md5(c.cast("string")), 1, 4)
    return F.when(digest < F.lit(TEST_SPLIT_BELOW), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(features: DataFrame) -> DataFrame:
    """(event_id, split) for every feature row."""
    return features.select("event_id", split_of("event_id").alias("split"))


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows with all nine features and the label present, with split."""
    cond = F.lit(True)
    for c in FEATURES + [LABEL]:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond).withColumn("split", split_of("event_id"))


def scaling_stats(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation of each feature (one small
    aggregate row brought to the driver, as any scaler's fit does)."""
    train = rows.filter(F.col("split") == "train")
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"{f}__mean"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__sd")]
    row = train.agg(*aggs).first()
    return {f: (row[f"{f}__mean"], row[f"{f}__sd"]) for f in FEATURES}


def standardize(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Centre and scale each feature by the training mean and population
    deviation; a zero deviation only centres."""
    cols = []
    for f in FEATURES:
        mean, sd = stats[f]
        centred = F.col(f).cast("double") - F.lit(mean if mean is not None else 0.0)
        scaled = centred / F.lit(sd) if sd else centred
        cols.append(scaled.alias(f))
    return rows.select("event_id", "split", *cols, LABEL)


def standardize_features(features: DataFrame) -> DataFrame:
    """Model rows (train and test) with features scaled by the train rows."""
    rows = model_rows(features)
    return standardize(rows, scaling_stats(rows))
