"""Loading the feed's tables from a folder and deriving the shared tables.

A folder holds one Parquet dataset per table (``<name>.parquet``).  The clean
event and counts tables are built from the raw lines once per session and
folder and written as date-partitioned Parquet lakes under the checkpoint
folder, with the rows that the transform jobs store; every analysis job then reads the
lake, so its filters and column selections reach a columnar scan instead of
re-running the whole-row de-duplication.  ``refresh`` forgets the lakes of a
folder whose raw tables have changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskatlas import schemas
from riskatlas.operators import analysis, clean
from riskatlas.session import read_table, scratch_path
from riskatlas.sources import lake

_LAKES: dict[tuple[str, str, str], str] = {}


def _lake_path(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
               key: str) -> str:
    slot = (spark.sparkContext.applicationId, root, name)
    if slot not in _LAKES:
        path = scratch_path(spark, f"lake-{name}")
        lake.distinct_in_parts(build(), key).write.partitionBy(key).parquet(path)
        _LAKES[slot] = path
    return _LAKES[slot]


def events_lake(spark: SparkSession, root: str) -> str:
    """Folder of the clean event lake, built from the raw lines on first use."""
    return _lake_path(spark, root, "events", lambda: clean.clean_event_projection(event_records(spark, root)),
                      "date_added")


def counts_lake(spark: SparkSession, root: str) -> str:
    """Folder of the clean counts lake, built from the raw lines on first use."""
    return _lake_path(spark, root, "gkg_counts",
                      lambda: clean.clean_count_projection(count_records(spark, root)), "date")


def use_lakes(spark: SparkSession, root: str, events_path: str | None = None,
              counts_path: str | None = None) -> None:
    """Point the jobs over ``root`` at clean lakes that already exist (for
    example those written by the transform jobs), so that nothing is
    rebuilt from the raw lines."""
    app = spark.sparkContext.applicationId
    if events_path:
        _LAKES[(app, root, "events")] = events_path
    if counts_path:
        _LAKES[(app, root, "gkg_counts")] = counts_path


def refresh(spark: SparkSession, root: str) -> None:
    """Forget the clean lakes built from ``root`` in this session."""
    for slot in [s for s in _LAKES if s[:2] == (spark.sparkContext.applicationId, root)]:
        del _LAKES[slot]


def event_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw event lines: the 58 feed fields as text plus ``source_file``."""
    return read_table(spark, root, "event_records")


def count_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw counts lines: the 15 feed fields as text plus ``source_file``."""
    return read_table(spark, root, "count_records")


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Without its schema a lake that holds no row could not be read.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The 62-column clean event table, from its lake partitioned by ``date_added``."""
    return _stored(spark, events_lake(spark, root), schemas.CLEAN_EVENTS_SCHEMA)


def clean_counts(spark: SparkSession, root: str) -> DataFrame:
    """The 15-column clean counts table, from its lake partitioned by ``date``."""
    return _stored(spark, counts_lake(spark, root), schemas.CLEAN_COUNTS_SCHEMA)


def analysis_events(spark: SparkSession, root: str, root_value: int | None = 0) -> DataFrame:
    """Non-root events with a country, with the per-event risk index."""
    return analysis.analysis_events(clean_events(spark, root), root_value)


def analysis_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts with an upper-case country, narrowed for analysis."""
    return analysis.analysis_counts(clean_counts(spark, root))


def scored_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with a country (every root value) with ``country``/``goldstein``."""
    return analysis.with_goldstein_view(clean_events(spark, root))
