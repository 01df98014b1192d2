"""Nearest-neighbour regression without comparing every pair of rows.

The index has two levels.  A top tree, fitted to a bounded sample, deals the train
rows into groups; each group then builds a tree of its own over all its rows, in the
task that searches it.  So a test row is compared with about as many train rows in a
large table as in a small one.  The search takes two rounds:

1. Each test row is looked up in its own group (or in the smallest branch around it
   that holds k rows).  The k-th nearest row there bounds the distance of the true
   neighbours.
2. The groups' bounding boxes, taken from all rows, tell which other groups reach
   within that bound, and only those are searched.

The top tree and its boxes are the only data sent to every task, and their size is
bounded by MAX_GROUPS.  A group that many test rows ask for is searched by several
tasks.  Train rows with equal features are cut to the k with the smallest keys first,
because no more of them can ever be chosen.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.schemas import FEATURES, LABEL
from riskatlas.session import cut_lineage

# Train rows that a group should hold, the most groups to aim for, and the sampled
# rows for each of them.
ROWS_PER_GROUP = 16_384
MAX_GROUPS = 16_384
SAMPLED_PER_GROUP = 16
# Train rows that a cell of a group's own tree holds at most, copies aside.
ROWS_PER_CELL = 64
# Test rows that one task looks up in a group, and those looked up at once.
ROWS_PER_SLICE = 4096
LOOKUP_ROWS = 1024

# The trees travel to Python tasks by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class CellTree:
    """A k-d tree whose leaves are the cells, numbered from left to right.

    Per node: the feature and value it splits at (feature -1 for a leaf), its
    children, its parent and the first and last cell under it.  ``measure`` adds
    the number of train rows and the box around them."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    home: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf node that each row falls into."""
        node = np.zeros(len(rows), np.int64)
        while True:
            inner = np.flatnonzero(self.feature[node] >= 0)
            if not len(inner):
                return node
            at = node[inner]
            left = rows[inner, self.feature[at]] < self.value[at]
            node[inner] = np.where(left, self.left[at], self.right[at])

    def measure(self, cells: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray,
                k: int) -> None:
        """Take in the row count and box of each cell that holds rows, and find
        each node's home: the smallest branch around it that holds ``k`` rows."""
        n = len(self.feature)
        total = np.zeros(n, np.int64)
        self.low, self.high = np.full((n, low.shape[1]), np.inf), np.full((n, low.shape[1]), -np.inf)
        leaves = np.flatnonzero(self.feature < 0)[cells]
        total[leaves], self.low[leaves], self.high[leaves] = counts, low, high
        for node in range(n - 1, 0, -1):
            up = self.parent[node]
            total[up] += total[node]
            np.minimum(self.low[up], self.low[node], out=self.low[up])
            np.maximum(self.high[up], self.high[node], out=self.high[up])
        self.home = np.arange(n)
        for node in range(1, n):
            if total[node] < k:
                self.home[node] = self.home[self.parent[node]]

    def cells_within(self, rows: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) numbers of the cells outside each row's home whose box
        comes within the squared distance ``limit`` of it."""
        home = self.home[self.leaf(rows)]
        at, node, found = np.arange(len(rows)), np.zeros(len(rows), np.int64), []
        while len(at):
            # Summed in the order of the row distances, so that rounding never
            # puts a box farther away than a row inside it.
            gap = np.zeros(len(at))
            for f in range(rows.shape[1]):
                x = rows[at, f]
                d = np.maximum(np.maximum(self.low[node, f] - x, x - self.high[node, f]), 0.0)
                gap += d * d
            own = home[at]
            known = (self.first[node] >= self.first[own]) & (self.last[node] <= self.last[own])
            near = (gap <= limit[at]) & ~known
            at, node = at[near], node[near]
            leaf = self.feature[node] < 0
            found.append((at[leaf], self.first[node[leaf]]))
            at, node = at[~leaf], node[~leaf]
            at, node = np.concatenate([at, at]), np.concatenate([self.left[node], self.right[node]])
        return tuple(np.concatenate(part) for part in zip(*found))


def grow_tree(sample: np.ndarray, leaf_rows: int = 2 * SAMPLED_PER_GROUP) -> CellTree:
    """Split the sampled rows at the median of the feature whose central 90% is
    widest, until fewer than ``leaf_rows`` are left or none differs there.  Both
    sides of a split hold at least a twentieth of its rows."""
    nodes: list[list[float]] = []
    n_cells = 0

    def grow(rows: np.ndarray, parent: int) -> int:
        nonlocal n_cells
        number, first = len(nodes), n_cells
        nodes.append([-1, 0.0, -1, -1, parent, first, first])
        if len(rows) >= leaf_rows:
            low, middle, high = np.percentile(rows, [5, 50, 95], axis=0, method="lower")
            feature = int(np.argmax(high - low))
            if high[feature] > low[feature]:
                column, value = rows[:, feature], middle[feature]
                if value == low[feature]:
                    value = column[column > value].min()
                left = column < value
                nodes[number][:2] = feature, value
                nodes[number][2] = grow(rows[left], number)
                nodes[number][3] = grow(rows[~left], number)
                nodes[number][6] = n_cells - 1
                return number
        n_cells += 1
        return number

    # Copies of one vector say nothing about where to split.
    grow(np.unique(sample, axis=0), -1)
    columns = np.array(nodes).T
    whole = [columns[i].astype(np.int64) for i in (0, 2, 3, 4, 5, 6)]
    return CellTree(whole[0], columns[1], *whole[1:])


class GroupIndex:
    """The rows of one group, sorted by the cells of their own tree."""

    def __init__(self, places: np.ndarray, keys: list[np.ndarray], k: int):
        """``keys`` break ties of distance, the first one first."""
        self.k, self.tree = k, grow_tree(places, ROWS_PER_CELL)
        cells = self.tree.first[self.tree.leaf(places)]
        order = np.argsort(cells, kind="stable")
        self.places, self.keys = places[order], [key[order] for key in keys]
        present, starts, counts = np.unique(cells[order], return_index=True, return_counts=True)
        self.tree.measure(present, counts, np.minimum.reduceat(self.places, starts),
                          np.maximum.reduceat(self.places, starts), min(k, len(places)))
        # Cell c holds the rows from bounds[c] to bounds[c + 1].
        self.bounds = np.searchsorted(cells[order], np.arange(self.tree.last[0] + 2))

    def _pairs(self, rows: np.ndarray, at: np.ndarray, first: np.ndarray,
               last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, point, squared distance) of row ``at[i]`` and all points in the
        cells from ``first[i]`` to ``last[i]``."""
        start = self.bounds[first]
        size = self.bounds[last + 1] - start
        row = np.repeat(at, size)
        point = np.arange(len(row)) + np.repeat(start - np.cumsum(size) + size, size)
        distance = np.zeros(len(row))
        for f in range(rows.shape[1]):
            gap = rows[row, f] - self.places[point, f]
            distance += gap * gap
        return row, point, distance

    def _first_k(self, row: np.ndarray, point: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Positions of each row's k nearest points, by row, distance and keys."""
        order = np.lexsort([*(key[point] for key in reversed(self.keys)), distance, row])
        sorted_rows = row[order]
        rank = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
        return order[rank < self.k]

    def nearest(self, rows: np.ndarray, limit: np.ndarray,
                max_error: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, point, squared distance) of the k points nearest to each row among
        those within the squared distance ``limit``."""
        home = self.tree.home[self.tree.leaf(rows)]
        near = self._pairs(rows, np.arange(len(rows)), self.tree.first[home], self.tree.last[home])
        kept = self._first_k(*near)
        near = tuple(part[kept] for part in near)
        if len(self.places) >= self.k:
            limit = np.minimum(limit, near[2][self.k - 1::self.k])
        at, cell = self.tree.cells_within(rows, limit / (1 + max_error) ** 2)
        found = [np.concatenate(parts) for parts in zip(near, self._pairs(rows, at, cell, cell))]
        within = found[2] <= limit[found[0]]
        found = [part[within] for part in found]
        kept = self._first_k(*found)
        return tuple(part[kept] for part in found)


def _doubles(features: list[str]) -> list[Column]:
    return [F.col(f).cast("double") for f in features]


def _sampled_tree(train: DataFrame, features: list[str], n_rows: int) -> CellTree:
    groups = min(max(n_rows // ROWS_PER_GROUP, 1), MAX_GROUPS)
    share = min(1.0, groups * SAMPLED_PER_GROUP / n_rows)
    rows = train.select(*[c.alias(f"f{i}") for i, c in enumerate(_doubles(features))])
    table = rows.sample(share, seed=7).toArrow()
    return grow_tree(np.column_stack([c.to_numpy() for c in table.columns]))


def _lookup(places: list[str], k: int, max_error: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Search sorted rows: the points of each group and slice, then its test rows.
    Only one group's points are held at a time; test rows pass through."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, index = None, [], None
        for batch in batches:
            if batch.empty:
                continue
            marks = batch[["_group", "_slice", "_asks"]].to_numpy(np.int64)
            cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                part, where = batch.iloc[start:stop], tuple(marks[start, :2])
                if where != current:
                    current, held, index = where, [], None
                if not marks[start, 2]:
                    held.append(part)
                    continue
                if index is None:
                    if not held:
                        continue
                    points = pd.concat(held)
                    held = []
                    index = GroupIndex(points[places].to_numpy(float), [
                        points[c].to_numpy() for c in ("_no_id", "_id", "_value")], k)
                for i in range(0, len(part), LOOKUP_ROWS):
                    asked = part.iloc[i:i + LOOKUP_ROWS]
                    row, point, distance = index.nearest(
                        asked[places].to_numpy(float), asked["_value"].to_numpy(), max_error)
                    no_id, ids, labels = (key[point] for key in index.keys)
                    yield pd.DataFrame({"_qid": asked["_id"].to_numpy()[row], "_d2": distance,
                                        "_no_id": no_id, "_id": ids, "_label": labels})
    return search


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("_qid").orderBy("_d2", "_no_id", "_id", F.col("_label").asc_nulls_last())
    return pairs.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


def knn_regression(train: DataFrame, test: DataFrame, k: int = 9,
                   features: list[str] = FEATURES, max_error: float = 0.0,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Mean label of the ``k`` train rows nearest to each test row.

    ``train`` and ``test`` carry a whole-number ``event_id``, the features (without
    nulls) and the label.  Distances are Euclidean over the unscaled features; ties at
    equal distance go to the smaller train ``event_id``, then the smaller label.
    With a ``max_error`` above 0 the search skips cells and groups that could only
    bring a small gain: the i-th chosen row is then at most 1 + ``max_error`` times as
    far as the true i-th nearest.

    Returns one row per test row: ``event_id``, ``prediction`` and
    ``mean_distance`` (mean distance to the chosen rows), plus the test
    columns named in ``carry``.  Without train rows both figures are null.
    """
    n_train = train.count()
    if n_train == 0:
        nothing = F.lit(None).cast("double")
        return test.select("event_id", nothing.alias("prediction"),
                           nothing.alias("mean_distance"), *carry)
    tree = _sampled_tree(train, features, n_train)
    places = [f"_f{i}" for i in range(len(features))]
    doubles = [c.alias(p) for c, p in zip(_doubles(features), places)]

    @F.pandas_udf("long")
    def group_of(*columns: pd.Series) -> pd.Series:
        return pd.Series(tree.first[tree.leaf(np.column_stack(columns))])

    same = Window.partitionBy(*features).orderBy(F.col("event_id").asc_nulls_last(),
                                                 F.col(LABEL).asc_nulls_last())
    points = cut_lineage(
        train.select("event_id", LABEL, *features)
        .withColumn("_dup", F.row_number().over(same)).where(F.col("_dup") <= k)
        .select(group_of(*_doubles(features)).alias("_group"), F.col("event_id").isNull().alias("_no_id"),
                F.coalesce(F.col("event_id").cast("long"), F.lit(0)).alias("_id"),
                F.col(LABEL).cast("double").alias("_value"), *doubles))
    boxes = points.groupBy("_group").agg(
        F.count("*"), *[F.min(p) for p in places], *[F.max(p) for p in places]).toArrow()
    groups, counts, *sides = (c.to_numpy() for c in boxes.columns)
    tree.measure(groups, counts, np.column_stack(sides[:len(places)]),
                 np.column_stack(sides[len(places):]), min(k, int(counts.sum())))
    queries = cut_lineage(test.select(
        F.monotonically_increasing_id().alias("_id"), "event_id", *carry, *doubles))

    def search(asked: DataFrame) -> DataFrame:
        """The k nearest points within the squared distance ``_value`` in the group
        that each row of ``asked`` names."""
        asked = asked.select("_group", F.lit(False).alias("_no_id"), "_id", "_value", *places)
        slices = asked.groupBy("_group").agg(
            F.ceil(F.count("*") / ROWS_PER_SLICE).cast("int").alias("_slices"))
        shared = points.join(slices, "_group").withColumns({
            "_slice": F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)), "_asks": F.lit(0)})
        dealt = asked.join(slices, "_group").withColumns({
            "_slice": F.pmod(F.xxhash64("_id"), "_slices").cast("int"), "_asks": F.lit(1)})
        # The number of partitions is given, because small rows are much work here.
        tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (shared.unionByName(dealt).repartition(tasks, "_group", "_slice")
                .sortWithinPartitions("_group", "_slice", "_asks")
                .mapInPandas(_lookup(places, k, max_error),
                             "_qid long, _d2 double, _no_id boolean, _id long, _label double"))

    @F.pandas_udf("array<long>")
    def home_groups(*columns: pd.Series) -> pd.Series:
        home = tree.home[tree.leaf(np.column_stack(columns))]
        return pd.Series([np.arange(a, b + 1) for a, b in zip(tree.first[home], tree.last[home])])

    @F.pandas_udf("array<long>")
    def other_groups(limit: pd.Series, *columns: pd.Series) -> pd.Series:
        rows, limits, found = np.column_stack(columns), limit.to_numpy(), []
        for i in range(0, len(rows), LOOKUP_ROWS):
            part = rows[i:i + LOOKUP_ROWS]
            at, group = tree.cells_within(part, limits[i:i + LOOKUP_ROWS])
            order = np.argsort(at, kind="stable")
            found += np.split(group[order], np.searchsorted(at[order], np.arange(1, len(part))))
        return pd.Series(found, dtype=object)

    best = cut_lineage(_nearest(search(queries.withColumns({
        "_group": F.explode(home_groups(*places)), "_value": F.lit(float("inf"))})), k))
    limits = best.groupBy(F.col("_qid").alias("_id")).agg(F.max("_d2").alias("_value"))
    reach = F.col("_value") / (1 + max_error) ** 2
    around = cut_lineage(queries.join(limits, "_id").select(
        F.explode(other_groups(reach, *places)).alias("_group"), "_id", "_value", *places))
    figures = _nearest(best.unionByName(search(around)), k).groupBy(F.col("_qid").alias("_id")).agg(
        F.avg("_label").alias("prediction"), F.avg(F.sqrt("_d2")).alias("mean_distance"))
    return queries.join(figures, "_id").select("event_id", "prediction", "mean_distance", *carry)
