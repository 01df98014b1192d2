"""Rankings, top-k and per-group heads.

A competition rank ("1 + rows strictly before") over a whole table must not
run as a window with no partition: Spark would pull every row into one task.
``competition_rank`` instead counts rows per distinct sort key with a partial
aggregate, range-partitions those distinct keys, takes prefix sums per range
(``quantiles.rows_before``) and joins the rank back on the key.  Each step is distributed and a key held
by a third of all rows is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.operators.quantiles import rows_before
from riskatlas.session import scratch_path


def _order_exprs(order: list[tuple[str, bool]]) -> list[Column]:
    """(column, descending) pairs to sort expressions with nulls last."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
            for c, desc in order]


def competition_rank(df: DataFrame, order: list[tuple[str, bool]], name: str,
                     num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows that sort strictly before the row.

    ``order`` lists (column, descending) pairs; nulls sort last.  Rows equal
    in every order column share a rank.
    """
    keys = [c for c, _ in order]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    placed = rows_before(hist, [], _order_exprs(order), num_ranges=num_ranges)
    # Stored as Parquet, so that Spark knows their size and broadcasts them by
    # its own rule instead of shuffling the full rows.
    path = scratch_path(df.sparkSession, "ranks")
    placed.select(*keys, (F.col("_before") + 1).alias(name)).write.parquet(path)
    ranked_keys = df.sparkSession.read.parquet(path)
    cond = [df[k].eqNullSafe(ranked_keys[k]) for k in keys]
    return df.join(ranked_keys, cond, "left").select(df["*"], ranked_keys[name])


def top_k(df: DataFrame, order: list[tuple[str, bool]], k: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed top-k), numbered 1..k."""
    exprs = _order_exprs(order)
    head = df.orderBy(*exprs).limit(k)
    # At most k rows reach this window.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*exprs)))


def head_per_group(df: DataFrame, keys: list[str], order_col: str, n: int = 6,
                   rank_name: str = "group_rank") -> DataFrame:
    """The ``n`` rows of each group with the smallest ``order_col``.

    ``rank_name`` = 1 + rows of the group with a strictly smaller value.  The
    row-number filter lets Spark apply a per-group limit before the shuffle,
    so a huge group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w))
              .withColumn(rank_name, F.rank().over(w))
              .filter(F.col("_rn") <= n)
              .drop("_rn"))


def preview_rows(df: DataFrame, order_col: str, n: int = 10) -> DataFrame:
    """First and last ``n`` rows by ``order_col``, tagged ``side`` head/tail."""
    head = df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)
    tail = df.orderBy(F.col(order_col).desc_nulls_last()).limit(n)
    return (head.select(F.lit("head").alias("side"), "*")
            .unionByName(tail.select(F.lit("tail").alias("side"), "*")))
