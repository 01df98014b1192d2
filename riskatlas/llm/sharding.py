"""Contiguous shards of near-equal byte size, by global prefix sums.

Row sizes are sorted over key ranges, one partition each.  The partitions'
totals give the bytes before each partition, a running sum inside it the bytes
before each row, and the shard follows from where the row's middle lies among
equal targets.  Only one short row for each partition is seen in one place, and
texts move once, when the shard numbers are joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.llm.places import free_name, with_place
from riskatlas.session import cut_lineage


def shard_by_bytes(docs: DataFrame, n_shards: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` (0 to n_shards - 1) and ``slot`` (the row's place
    in its shard, from 0).  Existing columns of these names are replaced.

    Shards follow the order of ``key``, nulls first.  A row's size is its text's
    UTF-8 bytes plus one, so empty and null texts count as well.  A cut lies
    within half a row of its target.  Rows, repeated ones too, are told apart by
    where they are stored.
    """
    place = free_name(docs, "place")
    numbered = with_place(docs, place).withColumn(
        "size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("_key").asc_nulls_first(), F.col("_place").asc()]
    sizes = numbered.select(F.col(key).alias("_key"), F.col(place).alias("_place"), "size") \
        .repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    sizes = cut_lineage(sizes)

    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    totals = totals.select("_range", *(
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")))
    all_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    inside = Window.partitionBy("_range").orderBy(*order)
    end = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    # Twice the offset of the row's middle, so that it stays a whole number.
    middle = 2 * end - F.col("size")
    shard = F.floor(middle * n_shards / (2 * all_bytes)).cast("int")
    placed = sizes.join(F.broadcast(totals), "_range").select(
        "_place", shard.alias("shard"),
        (F.col("n_before") + F.row_number().over(inside) - 1).alias("rank"))
    placed = cut_lineage(placed)
    starts = placed.groupBy("shard").agg(F.min("rank").alias("start"))
    slots = placed.join(F.broadcast(starts), "shard").select(
        F.col("_place").alias(place), "shard", (F.col("rank") - F.col("start")).alias("slot"))
    return numbered.drop("shard", "slot").join(slots, place).drop(place)
