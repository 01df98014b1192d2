"""Relational database connector for the rows to score and for results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              limit: int | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Rows of ``table`` (optionally the first ``limit`` rows).

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    source = f"(SELECT * FROM {table} LIMIT {int(limit)}) AS t" if limit else table
    if partition_column:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions or 8,
                               properties=properties)
    return spark.read.jdbc(url, source, properties=properties)


def append_results(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   batch_size: int = 10_000) -> None:
    """Append scored rows to ``table`` in batched inserts, one transaction per
    task instead of one commit per row."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
