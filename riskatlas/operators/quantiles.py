"""Exact order statistics without holding a group in one task.

Spark's exact ``percentile`` and ``median`` keep every distinct value of a
group in one task's memory; a group holding a third of a 100 TB table would
not fit.  Here a group is first collapsed to a histogram of (value, rows) with
a partial aggregate, the histogram is range-partitioned on (group, value), and
prefix sums across ranges give every value's position.  Only the histogram is
shuffled and no task holds more than one range of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.session import cut_lineage


def rows_before(hist: DataFrame, groups: list[str], order: list[Column],
                count_col: str = "_n", out: str = "_before",
                num_ranges: int | None = None, total: str | None = None) -> DataFrame:
    """For a histogram with one row per (groups, sort key), add ``out`` = the
    number of rows of the same group that sort strictly before it, and, if
    ``total`` names a column, the number of rows of the group.

    ``order`` gives the sort expressions within a group (with their null
    ordering); ``count_col`` holds the rows per histogram entry.
    """
    spark = hist.sparkSession
    ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (hist.repartitionByRange(ranges, *[F.col(g).asc_nulls_first() for g in groups], *order)
              .withColumn("_range", F.spark_partition_id()))
    # Totals and prefix sums below must see one and the same range assignment.
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("_range", *groups).agg(F.sum(count_col).alias("_range_rows"))
    # At most (ranges x groups that span ranges) rows.
    earlier = (Window.partitionBy(*groups).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "_range", *groups,
        F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_range_rows").over(Window.partitionBy(*groups)).alias("_group_rows"))
    within = (Window.partitionBy("_range", *groups).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    cond = [ranged["_range"] == offsets["_range"]] + [
        ranged[g].eqNullSafe(offsets[g]) for g in groups]
    joined = ranged.join(offsets, cond, "inner").select(
        ranged["*"], offsets["_offset"], offsets["_group_rows"])
    return joined.select(
        *[c for c in hist.columns],
        (F.col("_offset") + F.coalesce(F.sum(count_col).over(within), F.lit(0))).alias(out),
        *([F.col("_group_rows").alias(total)] if total else []),
    )


def exact_quantiles(df: DataFrame, groups: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, nulls ignored.

    Quantile q is the order statistic at position q * (n - 1) with linear
    interpolation between neighbours (so 1, 2, 3, 10 give 1.75, 2.5, 4.75 for
    the quartiles).  Returns one row per group with one column per name in
    ``probs``; a group with no non-null value is absent.
    """
    v = F.col(value).cast("double")
    hist = (df.filter(F.col(value).isNotNull())
              .groupBy(*groups, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    placed = rows_before(hist, groups, [F.col("_v").asc()], total="_total")
    # For each wanted statistic, the two order-statistic indices around its
    # position; a histogram entry covers indices [_before, _before + _n).
    picks = []
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("_total") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (idx >= F.col("_before")) & (idx < F.col("_before") + F.col("_n"))
            picks.append(F.when(hit, F.struct(F.lit(f"{name}|{side}").alias("k"),
                                              F.col("_v").alias("v"),
                                              (pos - F.floor(pos)).alias("frac"))))
    exploded = placed.select(*groups, F.explode(F.array(*picks)).alias("p")).filter(
        F.col("p").isNotNull())
    aggs = []
    for name in probs:
        lo = F.max(F.when(F.col("p.k") == f"{name}|lo", F.col("p.v")))
        hi = F.max(F.when(F.col("p.k") == f"{name}|hi", F.col("p.v")))
        frac = F.max(F.when(F.col("p.k") == f"{name}|lo", F.col("p.frac")))
        aggs.append((lo + (hi - lo) * frac).alias(name))
    return exploded.groupBy(*groups).agg(*aggs)
