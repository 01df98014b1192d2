"""Corpus preparation from raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, folder of tables),
works on every document the step before kept, and returns a DataFrame that is
stored as Parquet and read again as the next step's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm import mixing, near_duplicates, packing, places, private_data, queries, toxicity
from riskatlas.session import read_table, scratch_path


def _whole(docs: DataFrame) -> Column:
    """All columns as one named ``document``, out of the way of those a stage adds."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select("text", _whole(docs)), model)
    return scored.where(F.col("toxicity") < queries.TOXIC_SCORE).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest
    doc_id, nulls last, and the first in the table among equal ones."""
    place = places.free_name(docs, "place")
    placed = places.with_place(docs, place).select("doc_id", "text", F.col(place).alias("place"), _whole(docs))
    # Ranks by (doc_id, place) as one sortable key, so that the kept row is unique.
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "place")
    groups = near_duplicates.near_duplicate_groups(placed.select(key.alias("key"), "text"), "key")
    kept = groups.where("key = component_id").select(F.col("key.place").alias("place"))
    return placed.select("place", "document").join(kept, "place", "left_semi").select("document.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return private_data.redact_private_data(docs).withColumn(
        "n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of sources in shuffled shards; documents taken twice appear twice."""
    sized = docs.select("doc_id", "source", mixing.count_words().alias("size"), _whole(docs))
    planned = mixing.plan_mixture(sized, queries.mixture_targets(sized), queries.N_SHARDS)
    return mixing.draw_mixture(planned).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
