"""Readers of the feed's raw tab-separated files.

Raw files sit under ``year=YYYY/month=MM/day=DD/`` folders.  Spark would
turn those folder names into partition columns, and the events feed has a
``year`` field of its own, which would shift later fields; every reader here
therefore looks files up recursively, which turns partition discovery off.
Fixed all-string schemas avoid an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.schemas import COUNT_RAW_SCHEMA, EVENT_RAW_SCHEMA

# Publisher files end in .CSV (events) or .csv (counts); globs are case-sensitive.
RAW_FILE_GLOB = "*.{csv,CSV}"


def _reader(spark: SparkSession, header: bool, glob: str | None,
            null_value: str | None = None):
    r = (spark.read.option("sep", "\t").option("header", header)
         .option("quote", '"').option("escape", '"')
         .option("recursiveFileLookup", "true").option("mode", "PERMISSIVE"))
    if glob:
        r = r.option("pathGlobFilter", glob)
    if null_value is not None:
        # Unquoted empty fields still read as null; a quoted empty field ("")
        # then reads as the empty string instead of null.
        r = r.option("nullValue", null_value)
    return r


def read_events_tsv(spark: SparkSession, paths: str | list[str],
                    glob: str | None = None, null_value: str | None = None) -> DataFrame:
    """Event lines (no header) as the 58 named string fields.

    ``paths`` are files or folders (searched recursively).  A field holding a
    tab or a double quote is expected in double quotes with inner quotes
    doubled.  By default an empty field reads as null; with ``null_value``
    set (for example ``\\N``), a quoted empty field reads as ``''``.
    """
    paths = [paths] if isinstance(paths, str) else paths
    return _reader(spark, False, glob, null_value).schema(EVENT_RAW_SCHEMA).csv(paths)


def read_counts_tsv(spark: SparkSession, paths: str | list[str],
                    glob: str | None = None, null_value: str | None = None) -> DataFrame:
    """Counts lines as the 15 named string fields; the first line of every
    file is a header and is skipped (its titles are replaced by our names)."""
    paths = [paths] if isinstance(paths, str) else paths
    return _reader(spark, True, glob, null_value).schema(COUNT_RAW_SCHEMA).csv(paths)


def read_tsv_inferred(spark: SparkSession, paths: str | list[str], header: bool,
                      names: list[str] | None = None) -> DataFrame:
    """Tab-separated files with column types inferred from the data (an extra
    pass over it), then named by position.  Inference reads ``043`` as 43;
    use the fixed-schema readers for anything that keeps codes as text."""
    paths = [paths] if isinstance(paths, str) else paths
    df = _reader(spark, header, None).option("inferSchema", "true").csv(paths)
    return df.toDF(*names) if names else df

