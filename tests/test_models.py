"""Nearest neighbours against brute force, and the properties of the
regression models, on rows the tests build plus the small sample."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.operators import knn
from riskatlas.plans import modeling
from riskatlas.schemas import FEATURES, LABEL


def brute_force(train, test, k):
    X = np.array([[r[f] for f in FEATURES] for r in train], dtype=float)
    ids = np.array([r["event_id"] for r in train])
    y = np.array([r[LABEL] for r in train], dtype=float)
    out = {}
    for q in test:
        d2 = ((X - np.array([q[f] for f in FEATURES], dtype=float)) ** 2).sum(axis=1)
        order = np.lexsort((y, ids, d2))[:k]
        out[q["event_id"]] = (y[order].mean(), np.sqrt(d2[order]).mean())
    return out


def built_rows(n, seed, clustered=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        base = rnd.choice([0, 0, 0, 500]) if clustered else rnd.randint(0, 900)
        row = {"event_id": i, LABEL: float(rnd.randint(-50, 50))}
        for j, f in enumerate(FEATURES):
            row[f] = float(base + rnd.randint(0, 3 + 10 * j))
        rows.append(row)
    # Identical feature vectors with different ids and labels, and an outlier.
    rows += [dict(rows[0], event_id=n + j, **{LABEL: float(j)}) for j in range(12)]
    rows.append(dict(rows[1], event_id=n + 99, cameo=1e6))
    return rows


@pytest.mark.parametrize("seed, clustered", [(1, True), (2, False)])
@pytest.mark.parametrize("max_error", [0.0, 0.2])
def test_knn_against_brute_force(spark, monkeypatch, seed, clustered, max_error):
    monkeypatch.setattr(knn, "ROWS_PER_CELL", 4)
    monkeypatch.setattr(knn, "ROWS_PER_GROUP", 40)
    monkeypatch.setattr(knn, "ROWS_PER_SLICE", 15)
    rows = built_rows(400, seed, clustered)
    train, test = rows[::2] + rows[400:], rows[1:400:2]
    schema = "event_id long, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} double"
    cols = ["event_id"] + FEATURES + [LABEL]
    tdf = spark.createDataFrame([[r[c] for c in cols] for r in train], schema)
    qdf = spark.createDataFrame([[r[c] for c in cols] for r in test], schema)
    got = {r.event_id: (r.prediction, r.mean_distance)
           for r in knn.knn_regression(tdf, qdf, k=9, max_error=max_error).collect()}
    want = brute_force(train, test, 9)
    assert set(got) == set(want)
    if not max_error:
        for i, (p, d) in want.items():
            assert got[i][0] == pytest.approx(p) and got[i][1] == pytest.approx(d)
    else:
        assert all(got[i][1] <= 1.2 * want[i][1] + 1e-9 for i in want)
        assert all(got[i][1] >= want[i][1] - 1e-9 for i in want)


def test_knn_with_fewer_train_rows_than_k(spark):
    schema = "event_id long, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} double"
    train = spark.createDataFrame([[i] + [float(i)] * 9 + [float(i)] for i in range(4)], schema)
    test = spark.createDataFrame([[10] + [0.0] * 9 + [0.0]], schema)
    got = knn.knn_regression(train, test, k=9).first()
    assert got.prediction == pytest.approx(1.5)


def test_knn_on_sample_matches_brute_force(spark, sf_tiny):
    rows = modeling.model_rows(spark, sf_tiny).collect()
    train = [r.asDict() for r in rows if r.split == "train"]
    test = [r.asDict() for r in rows if r.split == "test"]
    got = {r.event_id: r.prediction for r in modeling.knn_regression(spark, sf_tiny).collect()}
    want = brute_force(train, test, 9)
    assert set(got) == set(want)
    assert all(got[i] == pytest.approx(want[i][0]) for i in want)


@pytest.fixture(scope="module")
def sample_rows(spark, sf_tiny):
    return modeling.model_rows(spark, sf_tiny).persist()


def _mse(pred, split):
    rows = pred.filter(F.col("split") == split).collect()
    return float(np.mean([(r.prediction - r[LABEL]) ** 2 for r in rows]))


def _mean_baseline(rows, split):
    train = [r[LABEL] for r in rows.filter(F.col("split") == "train").collect()]
    test = [r[LABEL] for r in rows.filter(F.col("split") == split).collect()]
    return float(np.mean([(t - np.mean(train)) ** 2 for t in test]))


def test_knn_is_exact_in_a_crowded_place_and_for_far_outliers(spark, monkeypatch):
    # A third of the train rows share three features and differ only in the
    # others; some test rows lie far from all train rows.
    monkeypatch.setattr(knn, "ROWS_PER_CELL", 4)
    monkeypatch.setattr(knn, "ROWS_PER_GROUP", 40)
    monkeypatch.setattr(knn, "ROWS_PER_SLICE", 15)
    rnd = random.Random(11)
    rows = built_rows(300, 7, clustered=False)
    crowd = []
    for i in range(150):
        row = dict(rows[0], event_id=1000 + i, **{LABEL: float(rnd.randint(-50, 50))})
        for f in FEATURES[3:]:
            row[f] = float(rnd.randint(0, 40))
        crowd.append(row)
    rows = rows + crowd
    train, test = rows[::2], rows[1::2]
    test += [dict(rows[0], event_id=5000 + i, **{FEATURES[i]: 10.0 ** (3 + i)}) for i in range(5)]
    schema = "event_id long, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} double"
    cols = ["event_id"] + FEATURES + [LABEL]
    tdf = spark.createDataFrame([[r[c] for c in cols] for r in train], schema)
    qdf = spark.createDataFrame([[r[c] for c in cols] for r in test], schema)
    got = {r.event_id: r.prediction for r in knn.knn_regression(tdf, qdf, k=9).collect()}
    want = brute_force(train, test, 9)
    assert all(got[i] == pytest.approx(want[i][0]) for i in want)


def test_cells_split_the_train_rows_evenly_and_hold_every_neighbour():
    rng = np.random.default_rng(3)
    rows = np.column_stack([rng.integers(0, 50, 4000), rng.pareto(1, 4000) * 10, np.zeros(4000)])
    tree = knn.grow_tree(rows)
    cells = tree.first[tree.leaf(rows)]
    numbers, counts = np.unique(cells, return_counts=True)
    assert len(numbers) > 60 and counts.max() < 64
    low = np.array([rows[cells == c].min(axis=0) for c in numbers])
    high = np.array([rows[cells == c].max(axis=0) for c in numbers])
    tree.measure(numbers, counts, low, high, k=9)
    at, found = tree.cells_within(rows[:50], np.full(50, 25.0))
    for i in range(50):
        home = tree.home[tree.leaf(rows[i:i + 1])[0]]
        reached = set(found[at == i]) | set(range(tree.first[home], tree.last[home] + 1))
        near = ((rows - rows[i]) ** 2).sum(axis=1) <= 25.0
        assert set(cells[near]) <= reached
        assert len(found[at == i]) < len(numbers) / 2


def test_rows_compared_stay_level_as_the_table_grows(monkeypatch):
    compared = []
    real = knn.GroupIndex._pairs

    def counted(self, *args):
        out = real(self, *args)
        compared[-1] += len(out[0])
        return out

    monkeypatch.setattr(knn.GroupIndex, "_pairs", counted)
    rng = np.random.default_rng(5)
    asked = rng.random((500, 3))
    for n in (10_000, 100_000):
        places, label = rng.random((n, 3)), np.arange(n)
        index = knn.GroupIndex(places, [label], 9)
        compared.append(0)
        row, point, distance = index.nearest(asked, np.full(500, np.inf))
        for i in range(0, 500, 50):
            want = np.sort(((places - asked[i]) ** 2).sum(axis=1))[:9]
            assert distance[row == i] == pytest.approx(want)
            assert ((index.places[point[row == i]] - asked[i]) ** 2).sum(axis=1) == pytest.approx(want)
    # Ten times the rows; a few more cells lie away from the edges, where rows have more neighbours.
    assert compared[1] < 1.5 * compared[0] < 500 * 1000


def test_knn_without_train_rows(spark):
    schema = "event_id long, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} double"
    test = spark.createDataFrame([[10] + [0.0] * 9 + [0.0]], schema)
    assert knn.knn_regression(test.limit(0), test).collect() == [(10, None, None)]
