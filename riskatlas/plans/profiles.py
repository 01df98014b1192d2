"""Profiling and link-check jobs over a folder of feed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import aggregates, clean, daily_profiles, geography, joins, network, profile
from riskatlas.plans import inputs
from riskatlas.session import cut_lineage, read_table, scratch_path

# Numeric columns of the clean event table, as profiled.
EVENT_NUMERIC_COLUMNS = [
    "global_event_id", "month_year", "year", "fraction_date", "is_root_event", "quad_class",
    "goldstein_scale", "num_mentions", "num_sources", "num_articles", "avg_tone",
    "actor_1_geo_type", "actor_1_geo_lat", "actor_1_geo_long", "actor_2_geo_type",
    "actor_2_geo_lat", "actor_2_geo_long", "action_geo_type", "action_geo_lat",
    "action_geo_long",
]

# Day whose parts (main file and late second file) are concatenated by union_parts.
UNION_DAY = "2024-08-07"


def describe_events(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric clean event column (exact quartiles)."""
    return profile.describe(inputs.clean_events(spark, root), EVENT_NUMERIC_COLUMNS)


def approx_describe_events(spark: SparkSession, root: str) -> DataFrame:
    """As ``describe_events`` with sketch-based quartiles for very large inputs."""
    return profile.describe_approx(inputs.clean_events(spark, root), EVENT_NUMERIC_COLUMNS)


def describe_counts(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of articles and magnitude in the analysis counts."""
    return profile.describe(inputs.analysis_counts(spark, root), ["articles", "magnitude"])


def describe_risk_index(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the per-country risk index."""
    index = aggregates.country_risk_index(inputs.analysis_events(spark, root))
    return profile.describe(index, ["risk_index"])


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and completeness of every clean event column."""
    return profile.null_profile(inputs.clean_events(spark, root))


def column_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Five lowest and highest distinct values of each clean event column."""
    return profile.column_extremes(inputs.clean_events(spark, root))


def country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries in events and in counts, and whether they agree."""
    return profile.country_coverage(inputs.clean_events(spark, root),
                                    inputs.analysis_counts(spark, root))


def approx_country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct countries in events and counts (HyperLogLog++)."""
    return profile.country_coverage(inputs.clean_events(spark, root),
                                    inputs.analysis_counts(spark, root), approx=True)


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw event file against the rows of the whole table."""
    raw = inputs.event_records(spark, root)
    return profile.reconcile_row_counts(raw, inputs.event_records(spark, root))


def daily_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw event file: lines, repeats, clean rows, bad dates, no country."""
    return profile.daily_load_audit(inputs.event_records(spark, root))


def union_parts(spark: SparkSession, root: str, day: str = UNION_DAY) -> DataFrame:
    """All raw event lines of one day's files, each file read as its own part
    and concatenated by column name."""
    raw = inputs.event_records(spark, root)
    y, m, d = day.split("-")
    folder = f"/year={y}/month={m}/day={d}/"
    day_rows = raw.filter(F.col("source_file").contains(folder))
    # The file names of one day: a handful of values.
    files = sorted(r[0] for r in day_rows.select("source_file").distinct().collect())
    parts = [raw.filter(F.col("source_file") == f).select(*schemas.EVENT_FIELDS) for f in files]
    if not parts:
        return raw.limit(0).select(*schemas.EVENT_FIELDS)
    return profile.union_parts(parts)


def counts_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Counts rows that do and do not name a known event."""
    return joins.counts_link_coverage(inputs.clean_counts(spark, root),
                                      inputs.clean_events(spark, root))


def events_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Event rows that are and are not named by some counts row."""
    return joins.events_link_coverage(inputs.clean_events(spark, root),
                                      inputs.clean_counts(spark, root))


def link_counts_to_events(spark: SparkSession, root: str) -> DataFrame:
    """Reported quantities attached to the events of the same articles."""
    return joins.link_counts_to_events(inputs.analysis_counts(spark, root),
                                       inputs.clean_events(spark, root))


def protest_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Reported number of protesters of every protest event."""
    return joins.protest_sizes(inputs.clean_events(spark, root), inputs.clean_counts(spark, root))


def magnitude_by_event_root(spark: SparkSession, root: str) -> DataFrame:
    """Linked quantities per action root code and count type."""
    return joins.magnitude_by_event_root(inputs.analysis_counts(spark, root),
                                         inputs.clean_events(spark, root))


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Analysis events with country, action-code and quad-class names."""
    return joins.label_codes(inputs.analysis_events(spark, root),
                             read_table(spark, root, "country_codes"),
                             read_table(spark, root, "event_codes"))


def locate_unlinked_reports(spark: SparkSession, root: str) -> DataFrame:
    """Nearest fitting event of each reported quantity that names no event."""
    raw = inputs.count_records(spark, root).select(*schemas.COUNT_FIELDS).where(
        F.coalesce(F.col("cameo_event_ids"), F.lit("")).rlike(r"^[,\s]*$")).distinct()
    typed = clean.clean_count_projection(raw.withColumn("cameo_event_ids", F.lit("")))
    reports = cut_lineage(typed.withColumnRenamed("date", "report_date").withColumn("report_id", F.monotonically_increasing_id()))
    return geography.nearest_events(reports, inputs.clean_events(spark, root)).select(
        "report_date", "count_type", "number", "geo_fullname", "source_urls", "event_id", "distance_km")


def actor_influence(spark: SparkSession, root: str) -> DataFrame:
    """Actors ranked by how much the others act upon them."""
    return network.actor_influence(inputs.clean_events(spark, root))


def escalation_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of actions between two countries that often precede material conflict."""
    return network.escalation_patterns(inputs.clean_events(spark, root))


MONTHS = {"2024-06": (dt.date(2024, 6, 1), dt.date(2024, 6, 30)), "2024-07": (dt.date(2024, 7, 1), dt.date(2024, 7, 31)),
          "2024-08": (dt.date(2024, 8, 1), dt.date(2024, 8, 31)), "all": None}


def period_profiles(spark: SparkSession, root: str, periods: dict[str, tuple[dt.date, dt.date] | None] = MONTHS,
                    stored: str | None = None) -> DataFrame:
    """Every event column summarised over ranges of publication days.  ``stored`` is
    a folder of daily profiles; without one, all days are profiled first."""
    events = inputs.clean_events(spark, root)
    if stored is None:
        stored = scratch_path(spark, "profiles")
        daily_profiles.store_profiles(events, stored, EVENT_NUMERIC_COLUMNS)
    columns = [c for c in events.columns if c != "date_added"]
    return daily_profiles.summarise_periods(spark, stored, columns, periods)
