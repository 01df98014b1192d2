"""Telling rows apart by where they are stored, also rows that are equal."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.session import scratch_path


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_place(docs: DataFrame, name: str) -> DataFrame:
    """Add column ``name``, which differs for each row and is the same whenever
    the table is read, however its files are split among tasks then.

    It is the row's file and number if ``docs`` are the rows of Parquet files;
    any other table is numbered and stored first.
    """
    where = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    if "_metadata" not in {c.lower() for c in docs.columns}:
        try:
            return docs.select("*", where.alias(name))
        except AnalysisException:
            pass
    path = scratch_path(docs.sparkSession, "numbered")
    docs.select("*", F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row"))
                .alias(name)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
