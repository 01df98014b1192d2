"""Data profiles: summaries, completeness, extremes, coverage and audits.

Each profile is one or two aggregate passes whose work is spread over all
tasks; no column gets its own job and no group is collected into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from riskatlas import schemas
from riskatlas.functions.columns import parse_yyyymmdd
from riskatlas.operators.clean import clean_event_projection
from riskatlas.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _long_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value double) rows, one per input row and column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    return df.select(pairs.alias("p")).select("p.column_name", "p.value")


def _unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value double) rows, nulls dropped."""
    return _long_numeric(df, columns).filter(F.col("value").isNotNull())


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min and max of each column, as one grouped
    aggregate over the unpivoted values (one partial state per column and
    task); a column of nulls only gets count 0."""
    v = F.col("value")
    return _long_numeric(df, columns).groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of
    each listed column; nulls ignored, an all-null column gives count 0."""
    moments = _moments(df, columns)
    quarts = exact_quantiles(_unpivot_numeric(df, columns), ["column_name"], "value", QUARTILES)
    return moments.join(quarts, "column_name", "left").select(*DESCRIBE_COLUMNS)


def describe_approx(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe`` but with sketch-based quartiles (relative rank error
    about 1 / ``accuracy``), for inputs too large for exact order statistics."""
    moments = _moments(df, columns)
    quarts = (_unpivot_numeric(df, columns).groupBy("column_name")
              .agg(F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias("q"))
              .select("column_name", *[F.col("q")[i].alias(n) for i, n in enumerate(QUARTILES)]))
    return moments.join(quarts, "column_name", "left").select(*DESCRIBE_COLUMNS)


def null_profile(df: DataFrame) -> DataFrame:
    """Type name, non-null and null rows of every column, in one pass."""
    total = F.count(F.lit(1))
    aggs = [total.alias("__rows")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"`{f.name}`").alias("non_null"),
                 (F.col("__rows") - F.col(f"`{f.name}`")).alias("nulls"))
        for f in df.schema.fields])
    return wide.select(F.inline(rows))


def column_extremes(df: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` lowest and ``k`` highest distinct non-null values of every
    column, compared in the column's own type.

    Each task first cuts its rows to the ``k`` extreme distinct values per column
    and side, column by column in Arrow batches, so only these are shuffled.
    """
    typed, slots = [], {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        slots[f.name] = ("value_num" if isinstance(f.dataType, NumericType)
                         else "value_date" if isinstance(f.dataType, DateType) else "value_text")
        typed.append(c.cast({"value_num": "double", "value_date": "date", "value_text": "string"}
                            [slots[f.name]]).alias(f.name))

    def cut(values: pa.Array) -> pa.Array:
        values = pc.unique(values.drop_null())
        order = pc.sort_indices(values)
        ends = order if len(order) <= 2 * k else pa.concat_arrays([order[:k], order[-k:]])
        return values.take(ends)

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, pa.Array] = {}
        for batch in batches:
            for name, column in zip(slots, batch.columns):
                best[name] = cut(pa.concat_arrays([best[name], column]) if name in best else column)
        for name, values in best.items():
            empty = {"value_num": pa.float64(), "value_date": pa.date32(), "value_text": pa.string()}
            columns = {s: values.cast(t) if s == slots[name] else pa.nulls(len(values), t)
                       for s, t in empty.items()}
            yield pa.RecordBatch.from_pydict(
                {"column_name": pa.array([name] * len(values), pa.string()), **columns})

    values = df.select(*typed).mapInArrow(
        extremes, "column_name string, value_num double, value_date date, value_text string").distinct()
    keys = ["value_num", "value_date", "value_text"]
    low = Window.partitionBy("column_name").orderBy(*[F.col(x).asc_nulls_last() for x in keys])
    high = Window.partitionBy("column_name").orderBy(*[F.col(x).desc_nulls_last() for x in keys])
    lows = (values.withColumn("rank", F.row_number().over(low)).filter(F.col("rank") <= k)
            .withColumn("side", F.lit("low")))
    highs = (values.withColumn("rank", F.row_number().over(high)).filter(F.col("rank") <= k)
             .withColumn("side", F.lit("high")))
    return (lows.unionByName(highs)
            .select("column_name", "side", F.col("rank").cast("int"), *keys))


def _tagged_union(parts: list[tuple[str, Column, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(tag).alias("src"), col.alias("v")) for tag, col, df in parts])


def country_coverage(events: DataFrame, counts: DataFrame, approx: bool = False,
                     rsd: float = 0.01) -> DataFrame:
    """Distinct countries of the events and of the analysis counts, each
    measured on its own values, and whether the two numbers agree."""
    both = _tagged_union([("e", F.col("action_geo_country_code"), events),
                          ("c", F.col("country"), counts)])

    def distinct_of(tag: str) -> Column:
        v = F.when(F.col("src") == tag, F.col("v"))
        return (F.approx_count_distinct(v, rsd) if approx else F.count_distinct(v))

    return both.agg(distinct_of("e").cast("bigint").alias("n_events"),
                    distinct_of("c").cast("bigint").alias("n_counts")).select(
        "n_events", "n_counts", (F.col("n_events") == F.col("n_counts")).alias("same_size"))


def reconcile_row_counts(raw: DataFrame, whole: DataFrame) -> DataFrame:
    """Rows per source file against the rows of the table read at once.

    ``expected`` sums the per-file rows, ``actual`` counts ``whole``; both
    are repeated on every file row together with the column count.
    """
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    total = whole.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(None).cast("string").alias("source_file"), "n_rows")
    tagged = (per_file.withColumn("_file", F.lit(True))
              .unionByName(total.withColumn("_file", F.lit(False))))
    # One row per source file plus one: the window spans the file list only.
    everything = Window.partitionBy()
    return (tagged.select(
        "source_file", "n_rows", "_file",
        F.sum(F.when(F.col("_file"), F.col("n_rows"))).over(everything).alias("expected"),
        F.max(F.when(~F.col("_file"), F.col("n_rows"))).over(everything).alias("actual"))
        .filter("_file")
        .select("source_file", "n_rows", F.col("expected").cast("bigint"),
                F.col("actual").cast("bigint"),
                F.lit(len(whole.columns)).cast("int").alias("n_columns")))


def row_digest(columns: list[str]) -> Column:
    """A 128-bit digest of the named columns.  Hashing skips nulls, so where they
    stand is hashed as well."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"part_{seed}") for seed in (0, 1)])


def daily_load_audit(raw: DataFrame) -> DataFrame:
    """Per raw file: lines, distinct lines, clean rows, bad dates, no country.

    One read: lines are counted per distinct line, those per distinct clean row,
    and these per file, each step adding up the counts of the one before.  Lines and
    rows are told apart by 128-bit digests, so their 60 columns are never shuffled.
    """
    country = F.col("action_geo_country_code")
    marked = raw.withColumns({
        "_line": row_digest(schemas.EVENT_FIELDS),
        "_bad_date": parse_yyyymmdd(F.col("sqldate")).isNull().cast("int"),
        "_no_country": (country.isNull() | (country == "")).cast("int")})
    keep = ["source_file", "_line", "_bad_date", "_no_country"]
    clean = clean_event_projection(marked, keep=keep)
    clean = clean.select(*keep, row_digest([c for c in clean.columns if c not in keep]).alias("_row"))
    lines = clean.groupBy(*keep, "_row").agg(F.count(F.lit(1)).alias("_lines"))
    rows = lines.groupBy("source_file", "_row").agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_lines").alias("_lines"),
        *[F.sum(F.col(c) * F.col("_lines")).alias(c) for c in ("_bad_date", "_no_country")])
    return rows.groupBy("source_file").agg(
        F.sum("_lines").alias("raw_rows"), F.sum("_distinct").alias("distinct_raw_rows"),
        F.count(F.lit(1)).alias("clean_rows"), F.sum("_bad_date").alias("bad_sqldate"),
        F.sum("_no_country").alias("no_country"))


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """Concatenate parts by column name, keeping repeated rows; a column
    missing from a part is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
