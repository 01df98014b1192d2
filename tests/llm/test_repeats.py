"""Repeated passages against a plain search of all windows.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from riskatlas.llm import repeats
from riskatlas.llm.suffixes import sort_suffixes


def slow_cut(texts):
    counts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield kept, len(t) - len(kept), int((np.diff(gone.astype(int)) == 1).sum() + gone[0])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choices("abcdé  ", k=n))
    shared = [prose(n) for n in (150, 185, 199, 200, 201, 260, 420, 900)]
    some = [prose(rng.randint(0, 300)) + "".join(rng.choice(shared) + prose(rng.choice([0, 1, 40])) for _ in range(rng.randint(0, 4)))
            + prose(rng.randint(0, 300)) for _ in range(60)]
    edited = [t[:len(t) // 2] + "X" + t[len(t) // 2 + 1:] for t in some[:15]]
    cut = [shared[7][i:i + 330] + prose(20) for i in range(0, 600, 37)]
    return [*some, *edited, *cut, some[0], some[0], None, "", "x", "ab" * 400, "a" * 700, "é" * 150, shared[7] * 2]


@pytest.mark.parametrize("contexts", [repeats.MAX_CONTEXTS, 2])
def test_repeats_match_all_windows(spark, texts, contexts):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, place string, kept string").repartition(3)
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs, max_contexts=contexts).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(slow_cut([(t or "").encode() for t in texts])):
        assert (bytes(rows[i].kept), rows[i].n_removed, rows[i].n_spans) == want, i
        assert rows[i].place == "clash"


def test_slices_hold_each_window_once(texts, monkeypatch):
    data = [(t or "").encode() for t in texts]
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": data, "place": list(range(len(data)))})
    for size in (1 << 19, 300, 1000):
        monkeypatch.setattr(repeats, "SLICE_BYTES", size)
        found = Counter((place.as_py(), start + i) for rows in repeats._all_contexts(iter([batch]))
                        for place, start, _, _, context in rows for i in range(len(context) - 199))
        assert found == Counter((k, i) for k, t in enumerate(data) for i in range(len(t) - 199))


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = rng.integers(0, 2990, 700)
    ends = np.minimum(starts + rng.integers(1, 300, 700), 3000)
    groups = np.sort(rng.integers(0, 40, 700))
    order, common = sort_suffixes(data, starts, ends, groups)
    text = [(g, data[s:e].tobytes()) for g, s, e in zip(groups, starts, ends)]
    assert [text[i] for i in order] == sorted(text)
    for i, j, n in zip(order, order[1:], common):
        same = next((k for k, (a, b) in enumerate(zip(text[i][1], text[j][1])) if a != b), min(len(text[i][1]), len(text[j][1])))
        assert n == (same if text[i][0] == text[j][0] else -1)


def test_no_texts_repeat_nothing(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "text string")).count() == 0
