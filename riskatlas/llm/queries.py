"""The corpus operators applied to the whole tables of one folder.

Each function takes a session and the folder of tables and returns a compact
result: keys, figures and digests in place of full texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm import (
    collocations, main_text, mixing, near_duplicates, packing, private_data, quality, repeats, sharding,
    toxicity, web_archive,
)
from riskatlas.session import cut_lineage, read_table, scratch_path

N_SHARDS = 8
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_PASSES = 2
TOXIC_SCORE = 0.5
HELD_OUT_FOLDS = 5


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the smallest doc_id of its group."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = quality.with_quality(read_table(spark, sf_dir, "documents"))
    return docs.select("doc_id", *quality.COLUMNS)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, shards being near-equal in bytes."""
    docs = sharding.shard_by_bytes(read_table(spark, sf_dir, "documents"), N_SHARDS)
    return docs.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = private_data.with_private_data(read_table(spark, sf_dir, "documents"))
    kinds = private_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("private_spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("private_spans", lambda s: s["kind"].isin(*kinds))
    return docs.select("doc_id", *(count(k).alias(f"n_{k}") for k in kinds),
                       F.sha2(_written(base), 256).alias("base_sha256"),
                       _written(F.col("private_spans")).alias("spans"))


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and assembled from them again."""
    path = scratch_path(spark, "web-archive")
    web_archive.write_captures(read_table(spark, sf_dir, "pages"), path)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, path))
    page = lambda name: F.element_at("metadata.fields", name).cast("long")
    return captures.select(page("page").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                           "response.record_type", page("first-page").alias("refers_to"))


def mixture_targets(docs: DataFrame) -> DataFrame:
    """(source, source_size, target): sources in code point order, null last,
    weigh MIX_WEIGHTS in turn and share MIX_SHARE of all words, none above
    MIX_MAX_PASSES times its own.  One row per source passes through the driver."""
    rows = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    weights = [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(rows))]
    targets = mixing.capped_targets(sizes, weights, MIX_SHARE * sum(sizes), MIX_MAX_PASSES)
    return docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(rows, targets)],
        "source string, source_size long, target double")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that the mixture takes, beside its source's target."""
    docs = cut_lineage(read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.count_words().alias("size")))
    targets = mixture_targets(docs)
    planned = mixing.plan_mixture(docs, targets, N_SHARDS).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    return planned.join(F.broadcast(targets.alias("t")), same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model that a fifth of the labels never reach."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))
    model = toxicity.train_toxicity_model(docs, labels, ~held_out)
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document and the sequence that holds it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.with_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.phrase_collocations(read_table(spark, sf_dir, "documents"))


def unrepeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
