"""The network of actors: who acts upon whom, and which actions precede conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.session import cut_lineage

DAMPING = 0.85
STEPS_PER_CHECK = 4
TOLERANCE = 1e-6
MATERIAL_CONFLICT = 4


def actor_influence(clean: DataFrame) -> DataFrame:
    """Influence of each actor: a base share plus the influence of those who act
    upon it, in proportion to how often they do (a weighted PageRank).

    Events are first summed per pair of actors, and a sum over a busy actor's
    pairs is partly made where they lie.  Actors that act upon nobody share theirs
    among all; since that adds the same to everyone, it is left to the final
    scaling to 1.  Stops when no actor changes by more than a millionth.
    """
    pairs = cut_lineage(clean.where("actor_1_code is not null and actor_2_code is not null").groupBy(
        F.col("actor_1_code").alias("source"), F.col("actor_2_code").alias("actor")).agg(F.count("*").alias("weight")))
    given = pairs.groupBy("source").agg(F.sum("weight").alias("given"))
    shares = cut_lineage(pairs.join(given, "source").select(
        "source", "actor", (F.col("weight") / F.col("given")).alias("share")))
    received = pairs.groupBy("actor").agg(F.sum("weight").alias("events_received"))
    actors = cut_lineage(received.union(pairs.select("source", F.lit(0).cast("long"))).groupBy("actor").agg(
        F.max("events_received").alias("events_received")))

    ranks = actors.select("actor", F.lit(1.0).alias("rank"))
    while True:
        before = ranks
        for _ in range(STEPS_PER_CHECK):
            moved = shares.join(ranks.withColumnRenamed("actor", "source"), "source").groupBy("actor").agg(
                F.sum(F.col("rank") * F.col("share")).alias("moved"))
            ranks = actors.select("actor").join(moved, "actor", "left").select(
                "actor", (1 - DAMPING + DAMPING * F.coalesce("moved", F.lit(0.0))).alias("rank"))
        ranks = cut_lineage(ranks)
        change = ranks.join(before.withColumnRenamed("rank", "old"), "actor").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        if (change or 0) <= TOLERANCE:
            break
    total = ranks.agg(F.sum("rank")).scalar()
    return actors.join(ranks, "actor").select("actor", "events_received", (F.col("rank") / total).alias("influence"))


def escalation_patterns(clean: DataFrame, min_share: float = 0.01, days: int = 7, max_steps: int = 3) -> DataFrame:
    """Sequences of action codes between two countries that precede material conflict.

    A case is a day on which one country acts upon another, a conflict if an action
    of that day is material conflict.  A pattern is held by a case if its codes
    occur in this order, each on a later day than the one before, within the
    ``days`` before.  Patterns held by at least ``min_share`` of all conflicts are
    returned, with ``lift``, how much more often conflict follows than usual.

    Longer patterns grow from frequent shorter ones.  For each case and pattern
    only the earliest day by which it is complete is kept, which decides what can
    follow.  Each step multiplies the rows of a case, so cases stay spread over all
    shuffle partitions, however small the rows are before it.
    """
    pair = ["actor_1_country_code", "actor_2_country_code"]
    rows = clean.where("sqldate is not null and event_root_code is not null").dropna(subset=pair)
    actions = cut_lineage(rows.groupBy(*pair, "sqldate", F.col("event_root_code").alias("code")).agg(
        F.coalesce(F.max(F.col("quad_class") == MATERIAL_CONFLICT), F.lit(False)).alias("conflict")))
    case = [*pair, "day"]
    partitions = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = lambda df: df.repartition(partitions, *case)
    cases = cut_lineage(actions.groupBy(*pair, F.col("sqldate").alias("day")).agg(F.max("conflict").alias("conflict")))
    totals = cases.agg(F.count("*").alias("cases"), F.count_if("conflict").alias("conflicts")).first()
    history = cut_lineage(spread(actions.select(*pair, "sqldate", "code", F.explode(
        F.sequence(F.lit(1), F.lit(days))).alias("later")).withColumn("day", F.date_add("sqldate", F.col("later")))
        .join(cases, case).select(*case, "conflict", "sqldate", "code")))

    found, held = None, None
    for _ in range(max_steps):
        if held is None:
            grown = history.withColumn("pattern", F.col("code"))
        else:
            grown = spread(held).hint("merge").join(spread(history.drop("conflict")), case).where("sqldate > complete").withColumn(
                "pattern", F.concat_ws(">", "pattern", "code"))
        held = cut_lineage(grown.groupBy(*case, "conflict", "pattern").agg(F.min("sqldate").alias("complete")))
        counts = held.groupBy("pattern").agg(F.count_if("conflict").alias("conflicts"), F.count("*").alias("cases"))
        frequent = cut_lineage(counts.where((F.col("conflicts") >= min_share * totals.conflicts) & (F.col("conflicts") > 0)))
        found = frequent if found is None else found.union(frequent)
        held = held.join(frequent.select("pattern"), "pattern", "left_semi")
    usual = F.lit(float(totals.conflicts)) / F.lit(float(max(totals.cases, 1)))
    return found.select("pattern", "conflicts", "cases", F.try_divide(F.col("conflicts") / F.col("cases"), usual).alias("lift"))
