"""Phrase mining against a plain count of every phrase.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from riskatlas.llm import collocations


def slow_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n, often = totals[lang], {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {(q[i:j]) for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and b >= f[q[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = "The the a of New york City hall é çà x\x1cy ça 12 ÉTÉ".split(" ")
    marks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "!?", "\x0b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    some = [(text(rng.randint(0, 60)), rng.choice(["en", "fr", None, "und", ""])) for _ in range(300)]
    same = [("please read all of these terms now", "en")] * 12 + [("na na na na na na na na", "fr")] * 5
    return some + same + [(None, "en"), ("", None), (" \n. ", "xx"), (text(4000), "de")]


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_plain_counts(spark, rows, top):
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int")
    found = collocations.phrase_collocations(table.repartition(3), 6, top).collect()
    assert sorted(map(tuple, found)) == slow_collocations(rows, 6, top)


def test_slices_and_blocks_do_not_change_counts(rows, monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(rows), "text": [(r[0] or "").encode() for r in rows]})
    read = lambda: sorted((v.words[w[i]], v.words[w[i + 1]])
                          for _, v, w, n in collocations._slices([batch]) for i in range(n) if w[i])
    whole = read()
    monkeypatch.setattr(collocations, "SLICE_WORDS", 37)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    assert read() == whole


def test_no_texts_hold_no_phrases(spark):
    assert collocations.phrase_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
