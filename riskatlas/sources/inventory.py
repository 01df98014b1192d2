"""Inventory of the storage zones: which raw and converted files exist, and
the day each belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_SEGMENTS = "(^|/)year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})(/|$)"
DATE_ADDED_SEGMENT = "(^|/)date_added=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"
DATE_SEGMENT = "(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def key_day(key: Column) -> Column:
    """Day of a storage key from ``year=/month=/day=``, ``date_added=`` or
    ``date=`` segments; null when none gives a valid date."""
    ymd = F.concat_ws("-", F.regexp_extract(key, DAY_SEGMENTS, 2),
                      F.regexp_extract(key, DAY_SEGMENTS, 3),
                      F.regexp_extract(key, DAY_SEGMENTS, 4))
    return F.coalesce(_iso_date(ymd),
                      _iso_date(F.regexp_extract(key, DATE_ADDED_SEGMENT, 2)),
                      _iso_date(F.regexp_extract(key, DATE_SEGMENT, 2)))


def file_inventory(listing: DataFrame) -> DataFrame:
    """Raw text files (``.csv`` in any case) and Parquet files of a listing
    ``(key, size, last_modified)``, with zone, feed and day."""
    key = F.col("key")
    raw = key.startswith("raw/") & F.lower(key).endswith(".csv")
    lake = key.startswith("parquet/") & key.endswith(".parquet")
    parts = F.split(key, "/")
    return (listing.filter(raw | lake)
            .select(key.alias("path"), parts[0].alias("zone"), parts[1].alias("feed"),
                    key_day(key).alias("file_date"), "size", "last_modified"))


def list_storage(spark: SparkSession, root: str) -> DataFrame:
    """A storage listing ``(key, size, last_modified)`` of every file under
    ``root``, keys relative to it.  File contents are not read."""
    base = root.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    rel = F.expr(f"substring(path, instr(path, '{base.split('://')[-1]}') "
                 f"+ {len(base.split('://')[-1])})")
    return files.select(rel.alias("key"), F.col("length").alias("size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))
