"""Spelling variants against a comparison of all pairs.  All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskatlas.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(texts, min_letters=6, min_count=5):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_letters}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    found = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        found.append((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(150)]
    words += ["recieve", "receive", "ßtraße", "ÉCOLES", "écoles", "abcabc" * 3, "abcabc" * 3 + "a", "x" * 3000, "x" * 2999]
    drawn = rng.choices(words, [5 ** rng.randint(0, 5) for _ in words], k=20_000) + words * 5
    rng.shuffle(drawn)
    marks = [" ", " ", ", ", "\n", "1", "-", "×y÷"]
    return ["".join(w + rng.choice(marks) for w in drawn[i:i + 100]) for i in range(0, len(drawn), 100)] + [None, "", "12"]


@pytest.mark.parametrize("rows, shared", [(256, 8192), (7, 8192), (5, 20)])
def test_variants_match_all_pairs(spark, texts, rows, shared, monkeypatch):
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = sorted(map(tuple, spelling.spelling_variants(docs).collect()))
    assert found == slow_variants(texts)
    words = spark.createDataFrame([(w, n) for w, _, _, n, _, _ in found], "word string, n long")
    pairs = [tuple(sorted((r.a, r.b))) for r in spelling.near_words(words, shared).collect()]
    assert len(pairs) == len(set(pairs)) == sum(r[4] for r in found) // 2


def test_tiles_of_any_size_find_the_same_pairs(texts, monkeypatch):
    import pyarrow as pa
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(6, 9))) for _ in range(500)})
    keyed = sorted((side, m, half, 0, 0, w, 1, 0) for w in words for m in (len(w), len(w) + 1)
                   for side, half in (("start", w[:m // 2]), ("end", w[len(w) - m + m // 2:])))
    names = ["side", "size", "half", "i", "j", "word", "n", "part"]
    want = sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))
    for rows, cut in ((256, 10_000), (9, 10_000), (9, 50), (64, 3)):
        monkeypatch.setattr(spelling, "TILE_ROWS", rows)
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in keyed[i:i + cut]])
                   for i in range(0, len(keyed), cut)]
        found = [(a, b) for batch in spelling._compare(iter(batches))
                 for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist())]
        assert sorted(tuple(sorted(p)) for p in found) == want, (rows, cut)


def test_blocks_do_not_cut_words(monkeypatch):
    text = "Größe abc, défi " * 20
    whole = [w for ws in spelling._words(text) for w in ws]
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 5)
    assert [w for ws in spelling._words(text) for w in ws] == whole


def test_no_texts_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
