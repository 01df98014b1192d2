"""Analysis tables derived from the clean lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.columns import risk_index


def events_with_country(clean: DataFrame) -> DataFrame:
    """Clean events that have an action country (every root value)."""
    return clean.filter(F.col("action_geo_country_code").isNotNull())


def analysis_events(clean: DataFrame, root_value: int | None = 0) -> DataFrame:
    """Events with a country and ``is_root_event = root_value``, renamed and
    narrowed, plus the per-event risk index ``mentions * tone``.

    ``root_value=None`` keeps every root value.  No de-duplication beyond the
    clean table's own.
    """
    df = events_with_country(clean)
    if root_value is not None:
        df = df.filter(F.col("is_root_event") == F.lit(root_value))
    return df.select(
        F.col("global_event_id").alias("event_id"),
        F.col("sqldate").alias("event_date"),
        F.col("is_root_event").alias("is_root"),
        F.col("event_code"),
        F.col("quad_class"),
        F.col("goldstein_scale").alias("goldstein"),
        F.col("num_mentions").alias("mentions"),
        F.col("num_articles").alias("articles"),
        F.col("avg_tone").alias("tone"),
        F.col("action_geo_country_code").alias("country"),
        F.col("source_url"),
        risk_index("num_mentions", "avg_tone").alias("risk_index"),
    )


def analysis_counts(clean_counts: DataFrame) -> DataFrame:
    """Counts with an upper-case, non-empty country, renamed and narrowed."""
    country = F.upper(F.col("geo_country_code"))
    return (
        clean_counts
        .withColumn("country", country)
        .filter(F.col("country").isNotNull() & (F.col("country") != ""))
        .select(
            F.col("numarts").alias("articles"),
            F.col("count_type"),
            F.col("number").alias("magnitude"),
            F.col("country"),
            F.col("cameo_event_ids").alias("event_id"),
            F.col("source_urls"),
        )
    )


def rows_missing_country(clean: DataFrame) -> DataFrame:
    """Events with no action country, for inspection."""
    return clean.filter(F.col("action_geo_country_code").isNull()).select(
        "global_event_id", "sqldate", "date_added", "action_geo_type",
        "action_geo_fullname", "source_url",
    )


def with_goldstein_view(clean: DataFrame) -> DataFrame:
    """Events with a country, every root value, with ``country`` and
    ``goldstein`` names as the score analyses use them."""
    return events_with_country(clean).select(
        "*",
        F.col("action_geo_country_code").alias("country"),
        F.col("goldstein_scale").alias("goldstein"),
    )
