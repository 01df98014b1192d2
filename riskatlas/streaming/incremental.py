"""Incremental jobs over raw files as they arrive, with Structured Streaming.

The file source records every file it has handed to a batch in the
checkpoint, so each raw file is processed once and a stopped job resumes
where it left off; ``availableNow`` runs the files present now and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from riskatlas.functions.columns import sum_or_zero
from riskatlas.operators.analysis import analysis_events
from riskatlas.operators.clean import clean_count_projection, clean_event_projection
from riskatlas.schemas import CLEAN_EVENTS_SCHEMA, COUNT_RAW_SCHEMA, EVENT_RAW_SCHEMA
from riskatlas.sources import lake


def _tsv_stream(spark: SparkSession, folder: str, schema, header: bool,
                max_files: int | None, null_value: str | None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("sep", "\t").option("header", header)
              .option("quote", '"').option("escape", '"')
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(folder)


def append_new_rows(cleaned: DataFrame, lake_path: str, key: str) -> None:
    """Append the distinct cleaned rows of one batch that the lake does not hold yet.  A
    replayed batch adds nothing, and a row repeated in a later file is stored once."""
    new = lake.new_rows(cleaned, lake.days_of(cleaned, key), lake_path, key)
    lake.write_partitioned(new, lake_path, key, mode="append_parts")


def append_new_counts(batch: DataFrame, lake_path: str) -> None:
    """Clean one batch of raw counts lines and append the new rows by ``date``."""
    append_new_rows(clean_count_projection(batch), lake_path, "date")


def append_new_events(batch: DataFrame, lake_path: str) -> None:
    """Clean one batch of raw event lines and append the new rows by
    ``date_added``."""
    append_new_rows(clean_event_projection(batch), lake_path, "date_added")


def incremental_clean_counts(spark: SparkSession, raw_folder: str, lake_path: str,
                             checkpoint: str, max_files_per_batch: int | None = None,
                             null_value: str | None = None) -> StreamingQuery:
    """Start the incremental counts cleaning job over ``raw_folder`` and run
    it over the files present now; returns the (finishing) query.
    ``null_value`` is passed to the tab-separated reader."""
    stream = _tsv_stream(spark, raw_folder, COUNT_RAW_SCHEMA, True, max_files_per_batch,
                         null_value)
    return (stream.writeStream
            .foreachBatch(lambda df, _batch_id: append_new_counts(df, lake_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def incremental_clean_events(spark: SparkSession, raw_folder: str, lake_path: str,
                             checkpoint: str, max_files_per_batch: int | None = None,
                             null_value: str | None = None) -> StreamingQuery:
    """Start the incremental event cleaning job over ``raw_folder`` (event
    files have no header) and run it over the files present now."""
    stream = _tsv_stream(spark, raw_folder, EVENT_RAW_SCHEMA, False, max_files_per_batch,
                         null_value)
    return (stream.writeStream
            .foreachBatch(lambda df, _batch_id: append_new_events(df, lake_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


INDEX_SCHEMA = "country string, risk_index double, batch long"
STORED_EVENTS_SCHEMA = StructType([*CLEAN_EVENTS_SCHEMA, StructField("batch", LongType())])


def read_risk_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The country risk index as of the last finished batch."""
    parts = spark.read.schema(INDEX_SCHEMA).parquet(f"{index_path}/sums")
    return parts.groupBy("country").agg(sum_or_zero("risk_index").alias("risk_index"))


def streaming_country_risk_index(spark: SparkSession, raw_folder: str, index_path: str,
                                 checkpoint: str, max_files_per_batch: int | None = None,
                                 root_value: int = 0,
                                 null_value: str | None = None) -> StreamingQuery:
    """Keep the country risk index current while raw event files arrive.

    Each batch adds to the lake ``index_path``/events the events not stored yet,
    marked with the batch's number, and keeps their sum per country under
    ``index_path``/sums; read_risk_index adds these up.  Nothing is held per event
    between batches.

    The sums are taken from the events stored under the batch's number, not from
    those just added.  A batch that stopped while it wrote its events adds the rest
    when it is run again and sums up all of them, so every event counts once.
    """
    events_path = f"{index_path}/events"

    def add(batch: DataFrame, batch_id: int) -> None:
        events = clean_event_projection(batch)
        days = lake.days_of(events, "date_added")
        new = lake.new_rows(events, days, events_path, "date_added")
        lake.write_partitioned(new.withColumn("batch", F.lit(batch_id).cast("long")),
                               events_path, "date_added", mode="append_parts")
        stored = lake.in_days(lake.stored_rows(spark, events_path, STORED_EVENTS_SCHEMA),
                              days, "date_added").where(F.col("batch") == batch_id)
        if not stored.isEmpty():
            sums = analysis_events(stored, root_value).groupBy("country").agg(
                sum_or_zero("risk_index").alias("risk_index"))
            sums.write.mode("overwrite").parquet(f"{index_path}/sums/batch={batch_id}")

    stream = _tsv_stream(spark, raw_folder, EVENT_RAW_SCHEMA, False, max_files_per_batch,
                         null_value)
    return (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
