"""Mixtures of sources that meet target sizes, drawn by a splitting tree.

Each source's documents fall into a fixed number of random blocks.  A source's
target is met by whole passes over its blocks plus the first blocks of a random
order.  How many draws of each source go to which output shard is decided by
halving the shards again and again: every halving splits the remaining draws by
a multivariate hypergeometric draw, so shards are as alike as random dealing
makes them while quotas stay exact.  A shard then takes the next blocks of each
source's order and shuffles the documents it received.

The plan holds BLOCKS_PER_SOURCE short rows per source; documents are only
joined to it.  The seed decides everything, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.llm.places import free_name
from riskatlas.session import cut_lineage

BLOCKS_PER_SOURCE = 1024


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   max_passes: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``max_passes`` times its size;
    what a cap cuts off is shared again among the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= max_passes * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_passes * sizes[i])
        left = max(left - sum(targets[i] for i in full), 0.0)
        open_ -= full
    return targets


def split_quotas(quotas: Sequence[int], n_shards: int, seed: int) -> np.ndarray:
    """Array (shard, source) of draws whose columns add up to ``quotas`` and
    whose rows differ by at most one."""
    rng = np.random.default_rng(seed)
    result = np.zeros((n_shards, len(quotas)), np.int64)
    base, extra = divmod(int(sum(quotas)), n_shards)
    room = np.array([base + (s < extra) for s in range(n_shards)], np.int64)

    def split(first: int, last: int, left: np.ndarray) -> None:
        if last - first == 1:
            result[first] = left
            return
        middle = (first + last) // 2
        part = rng.multivariate_hypergeometric(left, int(room[first:middle].sum()), method="marginals")
        split(first, middle, part)
        split(middle, last, left - part)

    split(0, n_shards, np.asarray(quotas, np.int64))
    return result


def plan_mixture(docs: DataFrame, targets: DataFrame, n_shards: int, size: str = "size",
                 source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shards``, the output shards that take each document, one entry for
    each time it is taken and empty if it is not.

    ``targets`` has one row per source: ``source``, ``target`` in units of column
    ``size``.  A null source is a source of its own; documents of sources without
    a target, and documents of size 0 in a source without any size, are not taken.
    A source's total misses its target by at most half of one random block.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    blocks = docs.groupBy(F.col(source).alias("_source"), block.alias("_block")).agg(
        F.sum(size).alias("words"))
    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 1), "_source", "_block"), "_block")
    whole = Window.partitionBy("_source")
    asked = targets.select(F.col("source").alias("_asked"), "target")
    blocks = blocks.withColumns({
        "place": F.row_number().over(order), "n_blocks": F.count("*").over(whole),
        "until": F.sum("words").over(order), "all_words": F.sum("words").over(whole),
    }).join(asked, F.col("_source").eqNullSafe(F.col("_asked"))).drop("_asked").where("all_words > 0")
    # Whole passes, and one more draw for blocks whose middle lies in what remains.
    passes = F.floor(F.col("target") / F.col("all_words"))
    rest = F.col("target") - passes * F.col("all_words")
    draws = passes + (F.col("until") - F.col("words") / 2 < rest).cast("long")
    drawn = cut_lineage(blocks.select("_source", "_block", "place", "n_blocks", draws.alias("draws")))

    quotas = drawn.groupBy("_source").agg(F.sum("draws").alias("quota")).orderBy("_source").collect()
    split = split_quotas([r["quota"] for r in quotas], n_shards, seed) if quotas else []
    bounds = spark.createDataFrame(
        [(r["_source"], np.cumsum(split[:, i]).tolist()) for i, r in enumerate(quotas)],
        "_named string, bounds array<long>")
    # A block's k-th draw is number k * n_blocks + place in its source's order.
    number = lambda k: k * F.col("n_blocks") + F.col("place") - 1
    shard = lambda k: F.size(F.filter("bounds", lambda b: b <= number(k))).cast("int")
    taken = F.when(F.col("draws") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1), shard))
    placed = drawn.join(bounds, F.col("_source").eqNullSafe(F.col("_named"))).select(
        "_source", "_block", F.coalesce(taken, F.array().cast("array<int>")).alias("_shards"))
    own, at, found = (free_name(docs, name) for name in ("source_of_block", "block", "taken_by"))
    placed = placed.select(F.col("_source").alias(own), F.col("_block").alias(at), F.col("_shards").alias(found))
    return docs.drop("shards").join(
        placed, F.col(source).eqNullSafe(F.col(own)) & (block == F.col(at)), "left").withColumn(
        "shards", F.coalesce(found, F.array().cast("array<int>"))).drop(own, at, found)


def draw_mixture(planned: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """The documents of each shard, once for each time they are taken, in a
    random order inside their shard; adds ``shard``, in place of any column of that
    name, and drops ``shards``."""
    drawn = planned.drop("shard").select("*", F.posexplode("shards").alias("_copy", "shard")).drop("shards")
    spread = F.xxhash64(F.lit(seed + 2), F.col(key), "_copy")
    return drawn.withColumn("_spread", spread).repartitionByRange("shard", "_spread") \
        .sortWithinPartitions("shard", "_spread").drop("_spread", "_copy")


def count_words(text: str = "text"):
    """Column: number of words between ASCII white space; 0 for null."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")
