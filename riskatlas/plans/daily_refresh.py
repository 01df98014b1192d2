"""Daily job: bring the clean lakes, their SQL tables and the curated tables up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import clean, curate, joins
from riskatlas.plans.lake_jobs import LAKE_DATABASE
from riskatlas.session import cut_lineage
from riskatlas.sources import inventory, lake, tsv

# Per feed and SQL table: partition column, clean schema, reader, row-by-row cleaning
# step, curated table and how it is made.
FEEDS = {
    "events": ("date_added", schemas.CLEAN_EVENTS_SCHEMA, tsv.read_events_tsv, clean.clean_event_projection,
               "gold_events", curate.gold_events),
    "gkg_counts": ("date", schemas.CLEAN_COUNTS_SCHEMA, tsv.read_counts_tsv, clean.clean_count_projection,
                   "gold_counts", curate.gold_counts),
}


def _rows_per_day(name: str, stored: DataFrame, key: str, gold_name: str, gold: DataFrame,
                  column: str) -> DataFrame:
    days = stored.groupBy(F.col(key).alias("day")).agg(F.count("*").alias(column))
    whole = gold.agg(F.count("*").alias(column))
    return days.select(F.lit(name).alias("table_name"), "day", column).union(
        whole.select(F.lit(gold_name), F.lit(None).cast("date"), column))


def daily_refresh(spark: SparkSession, raw_root: str, listing: DataFrame, lakes: dict[str, str],
                  database: str = LAKE_DATABASE, null_value: str | None = None) -> DataFrame:
    """Convert all new raw files of both feeds and rebuild what depends on them.

    ``lakes`` gives the lake folder of ``events`` and ``gkg_counts``.  New are the
    files of days without a converted file, and late files of converted days
    (``joins.new_raw_files``).  Their cleaned rows are appended where the lake lacks
    them, so nothing stored is removed or repeated and a second run adds nothing.
    New partitions join the tables ``events`` and ``gkg_counts`` of ``database`` in
    place, and ``gold_events`` and ``gold_counts`` are made again from them.

    Returns (table_name, day, rows_before, rows_after): a row per partition of
    both lakes, and one without a day for each curated table.  A curated table that
    isn't stored yet counts before the run with the rows its lake would give it.
    """
    files = joins.new_raw_files(inventory.file_inventory(listing)).select("feed", "path").collect()
    changes = []
    for feed, (key, schema, read, cleaned, gold_name, gold) in FEEDS.items():
        path = lakes[feed]
        stored = lake.stored_rows(spark, path, schema)
        if stored is None:
            stored = spark.createDataFrame([], schema)
        table = f"{database}.{gold_name}"
        made = spark.table(table) if spark.catalog.tableExists(table) else gold(stored)
        changes.append(cut_lineage(_rows_per_day(
            feed, stored, key, gold_name, made, "rows_before")).withColumn("rows_after", F.lit(0)))

        paths = [f"{raw_root.rstrip('/')}/{r.path}" for r in files if r.feed == feed]
        new = cleaned(read(spark, paths, null_value=null_value)) if paths else spark.createDataFrame([], schema)
        new = lake.check_schema(new, schema)
        lake.write_partitioned(lake.new_rows(new, lake.days_of(new, key), path, key), path, key, mode="append_parts")

        lake.register_lake(spark, database, {feed: (path, key, schema)})
        stored = lake.stored_rows(spark, path, schema)
        made = curate.save_table(gold(stored), table)
        changes.append(_rows_per_day(feed, stored, key, gold_name, made, "rows_after").select(
            "table_name", "day", F.lit(0).alias("rows_before"), "rows_after"))
    return cut_lineage(reduce(DataFrame.unionByName, changes).groupBy("table_name", "day").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")))
