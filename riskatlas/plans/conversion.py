"""Converting raw files exactly once, by a ledger of the files converted so far.

The ledger names files, not days, so a late file of an old day is converted like
any other.  A load adds the rows that a lake lacks and only then enters its files
in the ledger.  If it stops before that, the next run converts the same files
again, finds the rows already stored and adds the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskatlas import schemas
from riskatlas.operators import clean
from riskatlas.plans import inputs
from riskatlas.session import read_table, scratch_path
from riskatlas.sources import inventory, lake

LEDGER_SCHEMA = StructType([StructField("feed", StringType()), StructField("path", StringType())])
# Partition column, clean schema and row-by-row cleaning step of each feed's lake.
FEEDS = {
    "events": ("date_added", schemas.CLEAN_EVENTS_SCHEMA, clean.clean_event_projection),
    "gkg_counts": ("date", schemas.CLEAN_COUNTS_SCHEMA, clean.clean_count_projection),
}


def new_files(listing: DataFrame, ledger_path: str, feed: str) -> list[str]:
    """Raw files of ``feed`` in a storage listing that the ledger lacks."""
    files = inventory.file_inventory(listing).where((F.col("zone") == "raw") & (F.col("feed") == feed))
    done = lake.stored_rows(listing.sparkSession, ledger_path, LEDGER_SCHEMA)
    if done is not None:
        files = files.join(done.where(F.col("feed") == feed), "path", "left_anti")
    return sorted(r["path"] for r in files.select("path").distinct().collect())


def convert_new_files(listing: DataFrame, feed: str, read: Callable[[list[str]], DataFrame],
                      lake_path: str, ledger_path: str) -> tuple[int, int, int, int]:
    """Convert the listed files that the ledger lacks and enter them in it.

    ``read`` gives the raw lines of the files it is named.  Returns the numbers of
    files converted, of their lines, of rows added to the lake and of rows in it.
    """
    spark = listing.sparkSession
    key, schema, cleaned = FEEDS[feed]

    def stored_rows() -> int:
        stored = lake.stored_rows(spark, lake_path, schema)
        return 0 if stored is None else stored.count()

    paths, lines, before = new_files(listing, ledger_path, feed), 0, stored_rows()
    if paths:
        raw = read(paths)
        lines = raw.count()
        rows = lake.check_schema(cleaned(raw), schema)
        lake.write_partitioned(lake.new_rows(rows, lake.days_of(rows, key), lake_path, key), lake_path, key,
                               mode="append_parts")
        # One file, so that the load is entered whole or not at all.
        spark.createDataFrame([(feed, p) for p in paths], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)
    after = stored_rows() if paths else before
    return len(paths), lines, after - before, after


def conversion_ledger(spark: SparkSession, root: str,
                      cutoffs: tuple[dt.datetime | None, ...] = (dt.datetime(2024, 7, 15), dt.datetime(2024, 8, 15), None),
                      lakes: str | None = None) -> DataFrame:
    """Load both feeds in several runs; run i lists the files last modified before
    the i-th cutoff (None: all).  One row per run and feed: files converted, their
    lines, rows added and rows stored afterwards.  ``lakes`` is the folder of the
    lakes and the ledger, a new one by default; given again, it is carried on."""
    folder = lakes or scratch_path(spark, "conversion")
    tables = {"events": inputs.event_records(spark, root), "gkg_counts": inputs.count_records(spark, root)}
    listing, results = read_table(spark, root, "object_listing"), []
    for run, cutoff in enumerate(cutoffs, 1):
        listed = listing if cutoff is None else listing.where(F.col("last_modified") < F.lit(cutoff).cast("timestamp_ntz"))
        for feed, records in tables.items():
            read = lambda paths, records=records: records.where(F.col("source_file").isin(paths))
            results.append((run, feed, *convert_new_files(listed, feed, read, f"{folder}/{feed}", f"{folder}/ledger")))
    return spark.createDataFrame(
        results, "run int, feed string, files long, raw_rows long, added_rows long, lake_rows long")
