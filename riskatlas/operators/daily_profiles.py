"""Column profiles stored per day, from which any range of days is summarised.

A profile keeps what can be merged later: counts, sums, extremes, and sketches of
the distinct values and of the order statistics.  A new day is profiled from its
own rows, and a summary reads a few hundred bytes to kilobytes for each day and
column, however many events there were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.sources import lake

# About 1% standard error of distinct counts, and 1% of ranks.
DISTINCT_SIZE = 13
QUANTILE_SIZE = 400
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_days(events: DataFrame, numeric: list[str], day: str = "date_added") -> DataFrame:
    """One row per day and column other than ``day``: its non-null values in
    figures and sketches.  Only columns in ``numeric`` have sums and quantiles."""
    facts, columns = [], [c for c in events.columns if c != day]
    nothing = {k: F.lit(None).cast(t) for k, t in (("low", "double"), ("high", "double"), ("total", "double"), ("ranks", "binary"))}
    for name in columns:
        value, own = F.col(name), dict(nothing)
        if name in numeric:
            value = value.cast("double") + F.lit(0.0)
            own = {"low": F.min(value), "high": F.max(value), "total": F.sum(value),
                   "ranks": F.kll_sketch_agg_double(value, QUANTILE_SIZE)}
        facts.append(F.struct(F.lit(name).alias("column_name"), F.count(value).alias("count"),
                              F.hll_sketch_agg(value.cast("string"), DISTINCT_SIZE).alias("distinct"),
                              *(c.alias(k) for k, c in own.items())))
    dated = events.where(F.col(day).isNotNull()).groupBy(day).agg(F.array(*facts).alias("facts"))
    return dated.select(F.explode("facts").alias("fact"), day).select("fact.*", day)


def store_profiles(events: DataFrame, path: str, numeric: list[str], day: str = "date_added") -> None:
    """Profile the days in ``events`` and store them, replacing only these days."""
    lake.write_partitioned(profile_days(events, numeric, day), path, day)


def summarise_periods(spark: SparkSession, path: str, columns: list[str],
                      periods: dict[str, tuple[dt.date, dt.date] | None], day: str = "date_added") -> DataFrame:
    """Summary of each column over each period (first and last day; None: all),
    from the stored profiles alone.

    Distinct numbers are within 5%, quartiles are values of the column within 2% of
    their rank, all else is exact.  Without values the count is 0 and the rest null.
    """
    within = [F.lit(name) if days is None else F.when(F.col(day).between(*map(F.lit, days)), F.lit(name))
              for name, days in periods.items()]
    stored = spark.read.parquet(path).withColumn("period", F.explode(F.array_compact(F.array(*within))))
    merged = stored.groupBy("period", "column_name").agg(
        F.sum("count").alias("count"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
        F.min("low").alias("min"), F.max("high").alias("max"), F.sum("total").alias("total"),
        F.kll_merge_agg_double(F.when(F.col("low").isNotNull(), F.col("ranks"))).alias("ranks"))
    asked = spark.createDataFrame([(p, c) for p in periods for c in columns], "period string, column_name string")
    filled = F.col("max").isNotNull()
    return asked.join(merged, ["period", "column_name"], "left").select(
        "period", "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("count", "distinct_values")),
        "min", "max", F.when(filled, F.col("total") / F.col("count")).alias("mean"),
        *(F.when(filled, F.kll_sketch_get_quantile_double("ranks", F.lit(q))).alias(n) for n, q in QUARTILES.items()))
