"""Lake jobs: cleaning, converting raw files into the Parquet lake,
registering the lake for SQL and building the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import clean, curate, joins
from riskatlas.plans import inputs
from riskatlas.session import cut_lineage
from riskatlas.sources import inventory, lake, tsv

CLEAN_COUNTS_SCHEMA = schemas.CLEAN_COUNTS_SCHEMA

LAKE_DATABASE = "news_lake"


def clean_counts(spark: SparkSession, root: str) -> DataFrame:
    """The typed counts table, one row per reported quantity and linked id."""
    return inputs.clean_counts(spark, root)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The 62-column clean event table, one row per distinct event line."""
    return inputs.clean_events(spark, root)


def _refresh_partitions(spark: SparkSession, table: str | None) -> None:
    if table:
        spark.catalog.recoverPartitions(table)


def transform_counts(spark: SparkSession, raw_root: str, listing: DataFrame,
                     lake_path: str, null_value: str | None = None,
                     table: str | None = None) -> DataFrame:
    """Batch job: convert the raw counts files of days not yet converted.

    Pending files are picked by day against the counts lake's own partitions,
    read as tab-separated lines with a header under the fixed 15-field
    schema, cleaned (repeats removed within the batch), checked against the
    clean schema and stored as Snappy Parquet partitioned by ``date``.  The
    days being converted are replaced; rows of other days or without a date
    join those stored earlier.  New partitions are added to the catalog table
    ``table`` if one is named.  Returns the converted rows.
    """
    pending = joins.pending_transforms(inventory.file_inventory(listing)).filter(
        F.col("feed") == "gkg_counts")
    files = pending.select("path", "file_date").collect()
    paths = [f"{raw_root.rstrip('/')}/{r.path}" for r in files]
    if not paths:
        return spark.createDataFrame([], CLEAN_COUNTS_SCHEMA)
    raw = tsv.read_counts_tsv(spark, paths, null_value=null_value)
    cleaned = lake.check_schema(clean.clean_counts(raw), CLEAN_COUNTS_SCHEMA)
    # Materialised once: the rows written are exactly the rows returned.
    cleaned = cut_lineage(cleaned)
    lake.store_days(cleaned, lake_path, "date", sorted({r.file_date for r in files}))
    _refresh_partitions(spark, table)
    return cleaned


def transform_events(spark: SparkSession, raw_root: str, listing: DataFrame,
                     lake_path: str, null_value: str | None = None,
                     table: str | None = None) -> DataFrame:
    """Batch job: convert the raw event files of days not yet converted.

    As ``transform_counts``, for the events feed: pending by day against the
    events lake's own partitions, tab-separated lines without a header,
    cleaned into the 62-column table and stored partitioned by ``date_added``.
    """
    pending = joins.pending_transforms(inventory.file_inventory(listing)).filter(
        F.col("feed") == "events")
    files = pending.select("path", "file_date").collect()
    paths = [f"{raw_root.rstrip('/')}/{r.path}" for r in files]
    if not paths:
        return spark.createDataFrame([], schemas.CLEAN_EVENTS_SCHEMA)
    raw = tsv.read_events_tsv(spark, paths, null_value=null_value)
    cleaned = cut_lineage(lake.check_schema(clean.clean_events(raw),
                                            schemas.CLEAN_EVENTS_SCHEMA))
    lake.store_days(cleaned, lake_path, "date_added", sorted({r.file_date for r in files}))
    _refresh_partitions(spark, table)
    return cleaned


def register_lake(spark: SparkSession, root: str, database: str = LAKE_DATABASE) -> DataFrame:
    """Expose the clean lakes over ``root`` to SQL where they lie, as partitioned
    external tables ``events`` and ``gkg_counts`` in ``database``."""
    return lake.register_lake(spark, database, {
        "events": (inputs.events_lake(spark, root), "date_added", schemas.CLEAN_EVENTS_SCHEMA),
        "gkg_counts": (inputs.counts_lake(spark, root), "date", CLEAN_COUNTS_SCHEMA)})


def gold_events(spark: SparkSession, root: str, table: str = "gold_events") -> DataFrame:
    """Curated distinct events with a country that pass the root predicate,
    stored as a managed table."""
    return curate.save_table(curate.gold_events(inputs.clean_events(spark, root)), table)


def gold_counts(spark: SparkSession, root: str, table: str = "gold_gkg_counts") -> DataFrame:
    """Curated distinct counts over all days, stored as a managed table."""
    return curate.save_table(curate.gold_counts(inputs.clean_counts(spark, root)), table)
