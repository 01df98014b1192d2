"""Near-duplicate groups by SimHash and one-wildcard segment keys.

Fingerprints that differ in at most three of 64 bits differ in at most one bit
of one of their two 32-bit halves.  So each distinct fingerprint is indexed,
for either half, under the half itself and under the half with one bit left
out, for each bit.  An equality join on these keys finds every linked pair, and
the number of differing bits verifies it.  For a left-out bit only fingerprints
with a 0 there meet those with a 1, so that one half yields a pair only once.

Copies share a fingerprint and are merged before the join, however many.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.batches import in_small_batches
from riskatlas.llm.components import connected_components
from riskatlas.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HALF_BITS = 32
SHINGLE_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text: A-Z lower-cased, split at ASCII white
    space, shingles hashed with repeats; a bit is set if it is in over half of
    the hashes.  Fewer words than a shingle count as one; none give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in shingles], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                 name: str = "simhash") -> DataFrame:
    """Add the SimHash of column ``text`` as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        prints = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return in_small_batches(docs).withColumn(name, hashed(F.col(text)))


def simhash_links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column ``simhash`` that
    differ in one to three bits.  Every linked pair is found."""
    halves = [F.col("simhash").bitwiseAND(F.lit(0xFFFFFFFF)),
              F.shiftrightunsigned("simhash", HALF_BITS)]

    def keyed(bit_value: int) -> DataFrame:
        keys = []
        for h, half in enumerate(halves):
            # Position 32 stands for the whole half, 0 to 31 for the bit left out.
            keys.append(F.struct(F.lit(h * 64 + HALF_BITS).alias("kind"), half.alias("rest")))
            for bit in range(HALF_BITS):
                rest = half.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit)))
                own = half.bitwiseAND(F.lit(1 << bit)) != 0
                keys.append(F.when(own == F.lit(bool(bit_value)), F.struct(
                    F.lit(h * 64 + bit).alias("kind"), rest.alias("rest"))))
        return prints.select("simhash", F.explode(F.array_compact(F.array(*keys))).alias("key")) \
            .select("key.kind", "key.rest", "simhash")

    # The keys are many times the size of the fingerprints by which Spark would judge
    # whether to broadcast them, so the join is told to shuffle and sort.
    left, right = keyed(0).hint("merge").alias("l"), keyed(1).hint("merge").alias("r")
    distance = F.bit_count(F.col("l.simhash").bitwiseXOR(F.col("r.simhash")))
    whole = F.col("l.kind") % 64 == HALF_BITS
    pairs = left.join(right, (F.col("l.kind") == F.col("r.kind"))
                      & (F.col("l.rest") == F.col("r.rest"))
                      & (distance <= MAX_DISTANCE)
                      & (~whole | (F.col("l.simhash") < F.col("r.simhash"))))
    return pairs.select(F.least("l.simhash", "r.simhash").alias("a"),
                        F.greatest("l.simhash", "r.simhash").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, simhash, component_id) for each row of ``docs``.

    The component id is the smallest id reachable over links of at most three
    differing bits, the row's own included.  Null ids are passed over when the
    smallest is taken; a group of only null ids has a null component.  Texts
    without words share fingerprint 0 and link like any other.
    """
    prints = cut_lineage(with_simhash(docs.select(
        F.col(id_column), F.col(text).alias("_text")), "_text", shingle_words).drop("_text"))
    # Each fingerprint grows into many keys, so they stay spread over all partitions.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.groupBy("simhash").agg(F.min(id_column).alias("first_id")).repartition(
        partitions, "simhash")
    roots = connected_components(simhash_links(distinct))
    named = distinct.join(roots, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("root"))
    named = cut_lineage(named)
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select("simhash", "component_id")
    return prints.join(groups, "simhash").select(id_column, "simhash", "component_id")
