"""The date-partitioned Parquet lake: writing, reading and registering it.

Batch writes replace whole days (dynamic partition overwrite), so running a
job twice leaves the same lake.  Before writing, rows are rebalanced on the
partition key: adaptive execution splits a very large day into several
files instead of one task writing it all.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskatlas.session import cut_lineage

# Rows of one day that a task gathers, and so the most in a file of a new lake.
PART_ROWS = 1 << 17


def check_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Raise ``ValueError`` unless ``df`` has exactly the expected column
    names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema mismatch: got {got}, expected {want}")
    return df


def write_partitioned(df: DataFrame, path: str, key: str, mode: str = "replace_days") -> None:
    """Write Snappy Parquet partitioned by ``key``.

    ``replace_days`` overwrites only the partitions present in ``df``;
    ``append`` adds files; ``append_parts`` does so without another shuffle, for rows
    that ``new_rows`` has clustered.
    """
    clustered = df if mode == "append_parts" else df.hint("rebalance", key)
    writer = clustered.write.partitionBy(key).option("compression", "snappy")
    if mode == "replace_days":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode in ("append", "append_parts"):
        writer.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown write mode: {mode}")


def days_of(rows: DataFrame, key: str) -> set[dt.date | None]:
    """The values of the partition column, of which there are few."""
    return {r[0] for r in rows.select(key).distinct().collect()}


def distinct_in_parts(rows: DataFrame, key: str) -> DataFrame:
    """The distinct ones of ``rows``, clustered for a lake partitioned by ``key``.

    Rows are shuffled once: each day is dealt into parts of about PART_ROWS rows by
    a hash of the whole row, so copies meet in the task that can also write their part.
    No task has to hold the rows of its whole input to look for copies.
    """
    parts = rows.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))
    dealt = rows.join(F.broadcast(parts), F.col(key).eqNullSafe(F.col("_key"))).select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), F.col("_parts")).alias("_part"))
    return dealt.repartition(key, "_part").distinct().drop("_part")


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The lake at ``path``, or None if nothing was written there yet.  A lake
    without any row is an empty table; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def in_days(stored: DataFrame, days: Iterable[dt.date | None], key: str) -> DataFrame:
    """The rows of a lake in the partitions ``days``; no other partition is read."""
    touched = F.col(key).isin([d for d in days if d is not None])
    if None in days:
        touched = F.coalesce(touched, F.lit(False)) | F.col(key).isNull()
    return stored.where(touched)


def _lacking(new: DataFrame, stored: DataFrame) -> DataFrame:
    return new.join(stored, [new[c].eqNullSafe(stored[c]) for c in new.columns], "left_anti")


def missing_rows(new: DataFrame, path: str, key: str) -> DataFrame:
    """The rows of ``new`` that the lake at ``path`` does not hold yet, compared
    on every column, nulls alike.  Only the partitions that ``new`` touches are read."""
    stored = stored_rows(new.sparkSession, path, new.schema)
    if stored is None:
        return new
    return _lacking(new, in_days(stored, days_of(new, key), key))


def new_rows(rows: DataFrame, days: set[dt.date | None], path: str, key: str) -> DataFrame:
    """The distinct ones of ``rows`` that the lake at ``path`` does not hold yet,
    clustered for it.  ``days`` are their ``days_of``.

    Only rows of days that the lake has already are compared with it.  The others,
    as a rule nearly all, are shuffled once (``distinct_in_parts``).
    """
    stored = stored_rows(rows.sparkSession, path, rows.schema)
    held = set() if stored is None else days_of(in_days(stored, days, key), key)
    if not held:
        return distinct_in_parts(rows, key)
    late = _lacking(in_days(rows, held, key).distinct(), in_days(stored, held, key)).hint("rebalance", key)
    return distinct_in_parts(in_days(rows, days - held, key), key).union(late) if days - held else late


def store_days(new: DataFrame, path: str, key: str, days: list[dt.date]) -> None:
    """Store converted rows: the partitions of ``days`` are replaced, and rows of
    any other partition, undated ones included, are added to what is there unless
    stored already.  So a rerun changes nothing.  Replacing a day also removes its rows
    that came in the file of another day; ``plans.conversion`` keeps those."""
    own = F.coalesce(F.col(key).isin(days), F.lit(False))
    others = cut_lineage(missing_rows(new.where(~own), path, key))
    write_partitioned(new.where(own), path, key)
    write_partitioned(others, path, key, mode="append")


def _plain(path: str) -> str:
    return re.sub("^file:/+", "/", path).rstrip("/")


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return _plain(rows[0]["data_type"]) if rows else ""


def register_lake(spark: SparkSession, database: str,
                  tables: dict[str, tuple[str, str, StructType]]) -> DataFrame:
    """Register partitioned Parquet folders as external tables.

    ``tables`` maps a table name to (folder, partition column, schema).  The database
    is created if missing, existing partitions are discovered, and
    registering the same folders again changes nothing.  A table that points to
    another folder is pointed to the given one; files are never touched.  Returns one row per table with its
    partition count (a null partition value counts as one) and row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    results = None
    for name, (path, key, schema) in tables.items():
        full = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}") and _location(spark, full) != _plain(path):
            spark.sql(f"DROP TABLE {full}")
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet PARTITIONED BY (`{key}`) "
                      f"LOCATION '{path}'")
        spark.catalog.recoverPartitions(f"{database}.{name}")
        t = spark.table(full)
        summary = t.agg(
            (F.count_distinct(F.col(key))
             + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).cast("bigint")
            .alias("partitions"),
            F.count(F.lit(1)).alias("n_rows"),
        ).select(F.lit(name).alias("table_name"), "partitions", "n_rows")
        results = summary if results is None else results.unionByName(summary)
    return results
