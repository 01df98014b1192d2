"""The corpus pipeline on small tables with odd rows, stage by stage.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskatlas.llm import packing, queries
from riskatlas.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _place string"
ADDRESS = "mail ann.lee@example.org or call +49 30 1234567 now"


N_PLAIN = 600
WORDS = [a + b for a in "an the re ou st ing ver lo mi ka".split() for b in "do su len tar vik".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def is_toxic(doc_id: int) -> bool:
    return doc_id < N_PLAIN and doc_id % 4 == 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(40, 120)) for _ in range(N_PLAIN)]
    texts = [f"{t} vilegrub snarfoul {t[:9]} mudwretch" if is_toxic(i) else t for i, t in enumerate(texts)]
    kept = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t), "clash", "clash")
            for i, t in enumerate(texts)]
    odd = [(800, texts[1], "en", "s1", None, None, None), (801, ADDRESS, None, None, None, None, None),
           (802, None, "en", "s2", None, "a", "b"), (803, "", None, "s2", 0, "a", "b"),
           (None, texts[2], None, None, None, None, None), (None, prose(rng, 60), None, None, None, None, None),
           (804, prose(rng, 20_000), "en", "s0", 1, None, None), (3, texts[3], "en", "s0", 1, "clash", "clash")]
    return kept + odd


@pytest.fixture(scope="module")
def folder(spark, rows):
    path = scratch_path(spark, "test-corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(is_toxic(i))) for i in range(500)] + [(None, 1, 1), (501, None, None), (999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark):
    path = scratch_path(spark, "test-corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go_and_clean_ones_stay(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id is not None)
    want = sorted(((r[0], r[1]) for r in rows if r[0] is not None and not is_toxic(r[0])),
                  key=lambda r: (r[0], r[1] or ""))
    assert got == want
    assert kept.where("doc_id is null").count() == 2


def test_one_of_each_group_of_copies_stays(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    found = kept.collect()
    texts = [r.text or "" for r in found]
    assert sorted(texts) == sorted({r[1] or "" for r in rows})
    ids = [r.doc_id for r in found]
    assert 1 in ids and 800 not in ids and 2 in ids and ids.count(3) == 1 and 802 in ids and 803 not in ids


def test_redaction_keeps_every_document(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.redact(spark, docs, folder)
    assert done.columns == docs.columns and done.count() == len(rows)
    assert done.where("doc_id = 801").first().text == "mail <EMAIL> or call <PHONE> now"
    assert done.where("text is null").count() == 1


def test_whole_pipeline_returns_tokens_of_clean_documents(spark, folder, rows):
    packed = corpus_pipeline.run(spark, folder)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = {r[0]: r[1] or "" for r in rows}
    copies: dict = {}
    for r in packed.collect():
        assert r.length & (r.length - 1) == 0 and r.length <= packing.MAX_LENGTH
        copies.setdefault((r.doc_id, r.doc_tokens), {}).setdefault(r.start, []).append(bytes(r.ids))
    ids = [k[0] for k in copies if k[0] is not None]
    assert ids and 800 not in ids and not any(map(is_toxic, ids))
    for (doc_id, _), pieces in copies.items():
        if doc_id is None or doc_id == 801:
            continue
        times = {len(p) for p in pieces.values()}
        assert len(times) == 1 and max(times) <= 2
        tokens = np.frombuffer(b"".join(pieces[s][0] for s in sorted(pieces)), "<u4").tolist()
        assert tokens == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [packing.END_ID]


def test_pipeline_of_an_empty_table_is_empty(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
