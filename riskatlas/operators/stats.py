"""Correlations, collinearity and fitted trends of the model features."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from riskatlas.schemas import FEATURES, LABEL

CORRELATION_COLUMNS = FEATURES + [LABEL]

# Functions of this module run inside Python tasks; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _PairMoments(NamedTuple):
    """Matrices over column pairs, each pair taken over the rows that have both:
    number of rows, mean and squared deviations of the first column, and product
    of both columns' deviations."""

    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    product: np.ndarray

    def __add__(self, other: _PairMoments) -> _PairMoments:
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        apart = other.mean - self.mean
        return _PairMoments(n, self.mean + share * apart,
                            self.square + other.square + self.n * share * apart ** 2,
                            self.product + other.product + self.n * share * apart * apart.T)


def _pair_moments(values: np.ndarray, present: np.ndarray) -> _PairMoments:
    """Moments of a block of rows.  Deviations are taken from a value of the column,
    so those of a constant column are exactly zero."""
    k = values.shape[1]
    sums = _PairMoments(*np.zeros((4, k, k)))
    for j in range(k):
        rows, there = values[present[:, j]], present[present[:, j]]
        if not len(rows):
            continue
        n = there.sum(0)
        some = rows[there.argmax(0), np.arange(k)]
        apart = np.where(there, rows - some, 0)
        shift = apart.sum(0) / np.maximum(n, 1)
        apart = np.where(there, apart - shift, 0)
        sums.n[:, j], sums.mean[:, j] = n, np.where(n > 0, some + shift, 0)
        sums.square[:, j] = (apart ** 2).sum(0)
        sums.product[:, j] = apart.T @ (rows[:, j] - some[j])
    return sums


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of columns, each pair over the rows
    where both are present; null for a constant column or fewer than two rows.

    Each task reduces its rows to one small set of matrices, and these are added up.
    """
    k = len(columns)

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _PairMoments(*np.zeros((4, k, k)))
        for batch in batches:
            present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            values = np.column_stack([c.fill_null(0).to_numpy() for c in batch.columns])
            total += _pair_moments(values, present)
        yield pa.RecordBatch.from_pydict({"moments": [np.ravel(total)]})

    def of_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _PairMoments(*np.zeros((4, k, k)))
        for batch in batches:
            for part in batch.column(0):
                total += _PairMoments(*part.values.to_numpy().reshape(4, k, k))
        entries = []
        for i, j in product(range(k), repeat=2):
            scale = np.sqrt(total.square[i, j]) * np.sqrt(total.square[j, i])
            r = None if scale == 0 else 1.0 if i == j else float(total.product[i, j] / scale)
            entries.append({"a": columns[i], "b": columns[j], "r": r})
        yield pa.RecordBatch.from_pylist(entries, pa.schema([("a", pa.string()), ("b", pa.string()), ("r", pa.float64())]))

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(of_rows, "moments array<double>")
    return parts.repartition(1).mapInArrow(of_tasks, "a string, b string, r double")


def target_correlations(matrix: DataFrame, target: str = LABEL) -> DataFrame:
    """Features ranked by signed correlation with ``target``; null r last."""
    feats = matrix.filter((F.col("b") == target) & (F.col("a") != target))
    # One row per feature.
    w = Window.orderBy(F.col("r").desc_nulls_last())
    return feats.select(F.col("a").alias("feature"), "r",
                        F.rank().over(w).cast("int").alias("position"))


def collinearity_spectrum(spark: SparkSession, matrix: DataFrame) -> DataFrame:
    """Eigenvalues of the correlation matrix without its constant columns,
    largest first; one near zero signals collinear columns.

    The matrix has one row per column pair (100 for the model's ten
    columns), so it is brought to the driver and decomposed there.
    """
    rows = matrix.collect()
    r = {(row["a"], row["b"]): row["r"] for row in rows}
    keep = sorted(n for n in {row["a"] for row in rows} if r.get((n, n)) is not None)
    m = np.array([[r.get((a, b)) if r.get((a, b)) is not None else 0.0 for b in keep]
                  for a in keep], dtype=float)
    values = sorted(np.linalg.eigvalsh(m).tolist(), reverse=True) if keep else []
    schema = StructType([StructField("rank", IntegerType(), False),
                         StructField("eigenvalue", DoubleType(), False)])
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(values)], schema)


def feature_trends(df: DataFrame, features: tuple[str, ...] = ("mentions", "tone", "cameo"),
                   target: str = LABEL) -> DataFrame:
    """Least-squares line ``target = slope * feature + intercept`` per feature,
    over the rows where both are present; null for a constant feature."""
    aggs = []
    for f in features:
        x, y = F.col(f).cast("double"), F.col(target).cast("double")
        aggs += [F.regr_count(y, x).alias(f"{f}__n"),
                 F.regr_slope(y, x).alias(f"{f}__slope"),
                 F.regr_intercept(y, x).alias(f"{f}__intercept"),
                 F.regr_sxx(y, x).alias(f"{f}__sxx")]
    wide = df.agg(*aggs)
    entries = []
    for f in features:
        ok = (F.col(f"{f}__n") >= 2) & (F.col(f"{f}__sxx") > 0)
        entries.append(F.struct(
            F.lit(f).alias("feature"), F.col(f"{f}__n").cast("bigint").alias("n"),
            F.when(ok, F.col(f"{f}__slope")).alias("slope"),
            F.when(ok, F.col(f"{f}__intercept")).alias("intercept")))
    return wide.select(F.inline(F.array(*entries)))
