"""Curated tables kept current by differences, as raw files come and go.

A curated row stays as long as any present file gives it.  Each load stores, for
the rows of the changed files only, by how many files their support grew or
shrank; a row is in the table if its changes add up to more than zero.  The last
step of a load enters its files in a log.  Changes of a load that is not in the
log don't count, so a load that stops halfway leaves the table as it was, and the
next one starts over.  Nothing stored is ever rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from riskatlas import schemas
from riskatlas.operators import clean, curate
from riskatlas.plans import inputs
from riskatlas.session import cut_lineage, scratch_path
from riskatlas.sources import inventory, lake

LOG_SCHEMA = StructType([StructField("path", StringType()), StructField("present", BooleanType()),
                         StructField("load", StringType()), StructField("number", IntegerType())])


def _gold_events(raw: DataFrame) -> DataFrame:
    rows = clean.clean_event_projection(raw, keep=["source_file"])
    rows = rows.where(F.col("action_geo_country_code").isNotNull() & curate.non_root())
    return rows.select("source_file", *curate.GOLD_EVENT_COLUMNS)


def _gold_counts(raw: DataFrame) -> DataFrame:
    return clean.clean_count_projection(raw, keep=["source_file"]).select("source_file", *curate.GOLD_COUNT_COLUMNS)


# Per table: its columns, the one that holds the country, the type of each column
# in the clean tables, and how raw lines with their file become its rows.
TABLES = {
    "gold_events": (curate.GOLD_EVENT_COLUMNS, "action_geo_country_code", schemas.CLEAN_EVENTS_SCHEMA, _gold_events),
    "gold_gkg_counts": (curate.GOLD_COUNT_COLUMNS, "geo_country_code", schemas.CLEAN_COUNTS_SCHEMA, _gold_counts),
}


def _log(spark: SparkSession, folder: str) -> DataFrame:
    stored = lake.stored_rows(spark, f"{folder}/log", LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if stored is None else stored


def _enter(spark: SparkSession, folder: str, files: list[tuple]) -> None:
    # One file, so that a load counts whole or not at all.
    spark.createDataFrame(files, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def _support(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows ever given by a file, with the number of present files that give them."""
    columns, _, types, _ = TABLES[table]
    schema = StructType([*(types[c] for c in columns), StructField("change", IntegerType()), StructField("load", StringType())])
    changes = lake.stored_rows(spark, f"{folder}/changes", schema)
    if changes is None:
        changes = spark.createDataFrame([], schema)
    valid = _log(spark, folder).select("load").distinct()
    return changes.join(valid, "load", "left_semi").groupBy(*columns).agg(F.sum("change").alias("files"))


def stored_gold(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The curated table ``table`` as the loads in ``folder`` have left it."""
    return _support(spark, folder, table).where("files > 0").drop("files")


def refresh_gold(spark: SparkSession, table: str, files: list[str], read: Callable[[list[str]], DataFrame],
                 folder: str) -> DataFrame:
    """Make the stored table hold what ``files`` give, reading only raw files that
    came or went since the last load.

    ``read`` gives the raw lines of the files it is named, with ``source_file``.
    Returns (country, inserted, deleted); without changes, no row.
    """
    columns, country, _, gold = TABLES[table]
    log = cut_lineage(_log(spark, folder))
    latest = log.groupBy("path").agg(F.max_by("present", "number").alias("present")).where("present")
    before, now = {r["path"] for r in latest.collect()}, set(files)
    changed = sorted(before ^ now)
    if not changed:
        return spark.createDataFrame([], "country string, inserted long, deleted long")
    given = gold(read(changed)).distinct()
    came = F.when(F.col("source_file").isin(sorted(now - before)), 1).otherwise(-1)
    changes = cut_lineage(given.groupBy(*columns).agg(F.sum(came).cast("int").alias("change")).where("change <> 0"))

    support = _support(spark, folder, table)
    same = reduce(lambda a, b: a & b, (changes[c].eqNullSafe(support[c]) for c in columns))
    had = F.coalesce(support["files"], F.lit(0))
    effect = cut_lineage(changes.join(support, same, "left").select(
        changes[country].alias("country"), (had > 0).alias("was"), (had + changes["change"] > 0).alias("stays")).groupBy("country").agg(
        F.count_if(~F.col("was") & F.col("stays")).alias("inserted"), F.count_if(F.col("was") & ~F.col("stays")).alias("deleted")))

    load, number = uuid.uuid4().hex, (log.agg(F.max("number")).first()[0] or 0) + 1
    changes.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{folder}/changes")
    _enter(spark, folder, [(p, p in now, load, number) for p in changed])
    return effect.where("inserted + deleted > 0")


def refresh_gold_tables(spark: SparkSession, root: str, held_back: str = "2024-08-24", withdrawn: str = "2024-08-07",
                        folder: str | None = None) -> DataFrame:
    """Store both curated tables from the files of days up to ``held_back``, then add
    the later files, withdraw those of day ``withdrawn``, and report per country.

    Rows are (table_name, country, rows_before, inserted, deleted, rows_after)."""
    folder, results = folder or scratch_path(spark, "gold"), []
    for table, records in (("gold_events", inputs.event_records(spark, root)), ("gold_gkg_counts", inputs.count_records(spark, root))):
        days = records.select("source_file").distinct().withColumn("day", inventory.key_day(F.col("source_file")).cast("string")).collect()
        read = lambda paths, records=records: records.where(F.col("source_file").isin(paths))
        own, per_country = f"{folder}/{table}", lambda name: stored_gold(spark, own, table).groupBy(
            F.col(TABLES[table][1]).alias("country")).agg(F.count("*").alias(name))
        refresh_gold(spark, table, [r["source_file"] for r in days if not r["day"] or r["day"] <= held_back], read, own)
        before = cut_lineage(per_country("rows_before"))
        effect = refresh_gold(spark, table, [r["source_file"] for r in days if r["day"] != withdrawn], read, own)
        parts = [df.select("country", *(F.col(c) if c in df.columns else F.lit(0).cast("long").alias(c)
                                        for c in ("rows_before", "inserted", "deleted", "rows_after")))
                 for df in (before, effect, per_country("rows_after"))]
        results.append(reduce(DataFrame.union, parts).groupBy(F.lit(table).alias("table_name"), "country").agg(
            *(F.sum(c).alias(c) for c in ("rows_before", "inserted", "deleted", "rows_after"))))
    return reduce(DataFrame.union, results)
