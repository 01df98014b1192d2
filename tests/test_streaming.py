"""Incremental jobs: each file once, restarts resume, replays add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from riskatlas import schemas
from riskatlas.operators import aggregates, analysis, clean
from riskatlas.sources import lake
from riskatlas.streaming import incremental

HEADER = "\t".join(c.upper() for c in schemas.COUNT_FIELDS)


def count_line(day, number, ids):
    return "\t".join([f"202408{day}", "1", "KILL", str(number)] + [""] * 8 + [ids, "", ""])


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def run_counts(spark, raw, lake_path, checkpoint):
    q = incremental.incremental_clean_counts(spark, raw, lake_path, checkpoint,
                                             max_files_per_batch=1)
    q.awaitTermination()


def lake_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path)
                  .select(*schemas.COUNT_FIELDS).collect())


def test_counts_stream_resumes_and_stores_each_row_once(spark, scratch_dir):
    raw, lake_path, ck = f"{scratch_dir}/raw", f"{scratch_dir}/lake", f"{scratch_dir}/ck"
    write(f"{raw}/day=01/a.csv", [HEADER, count_line("01", 5, "1,2"), count_line("01", 5, "1,2")])
    write(f"{raw}/day=02/b.csv", [HEADER, count_line("02", 7, "3")])
    run_counts(spark, raw, lake_path, ck)
    first = lake_rows(spark, lake_path)
    assert len(first) == 3
    # A later file repeats a stored row and adds a new one.
    write(f"{raw}/day=01/c.csv", [HEADER, count_line("01", 5, "2"), count_line("01", 9, "4")])
    run_counts(spark, raw, lake_path, ck)
    second = lake_rows(spark, lake_path)
    assert len(second) == 4 and set(first) <= set(second)
    run_counts(spark, raw, lake_path, ck)
    assert lake_rows(spark, lake_path) == second
    batch = spark.read.schema(schemas.COUNT_RAW_SCHEMA).option("sep", "\t") \
        .option("header", True).csv(f"{raw}/day=01/c.csv")
    incremental.append_new_counts(batch, lake_path)
    assert lake_rows(spark, lake_path) == second


def event_line(event_id, country, mentions, tone, root="0"):
    fields = [""] * 58
    fields[0], fields[1], fields[25] = str(event_id), "20240808", root
    fields[31], fields[34], fields[51], fields[56] = str(mentions), str(tone), country, "20240808"
    return "\t".join(fields)


def test_streaming_index_counts_repeated_lines_once(spark, scratch_dir):
    raw, out, ck = f"{scratch_dir}/raw", f"{scratch_dir}/index", f"{scratch_dir}/ck"
    write(f"{raw}/a.CSV", [event_line(1, "US", 10, -2.5), event_line(2, "FJ", 3, 2.0)])
    q = incremental.streaming_country_risk_index(spark, raw, out, ck, max_files_per_batch=1)
    q.awaitTermination()
    write(f"{raw}/b.CSV", [event_line(1, "US", 10, -2.5), event_line(3, "US", 4, 1.0),
                           event_line(4, "US", 99, -9.0, root="1")])
    q = incremental.streaming_country_risk_index(spark, raw, out, ck, max_files_per_batch=1)
    q.awaitTermination()
    got = {r.country: r.risk_index for r in incremental.read_risk_index(spark, out).collect()}
    assert got == {"FJ": 6.0, "US": -21.0}
    whole = spark.read.schema(schemas.EVENT_RAW_SCHEMA).option("sep", "\t").csv(raw)
    batch = aggregates.country_risk_index(analysis.analysis_events(clean.clean_events(whole)))
    assert {r.country: r.risk_index for r in batch.collect()} == got


def test_jobs_can_read_an_existing_lake(spark, sf_tiny, scratch_dir):
    from riskatlas.plans import inputs, lake_jobs, reports
    events, counts = f"{scratch_dir}/events", f"{scratch_dir}/counts"
    lake.write_partitioned(lake_jobs.clean_events(spark, sf_tiny), events, "date_added")
    lake.write_partitioned(lake_jobs.clean_counts(spark, sf_tiny), counts, "date")
    root = f"{sf_tiny}/"
    inputs.use_lakes(spark, root, events, counts)
    got = sorted(tuple(r) for r in reports.country_risk_index(spark, root).collect())
    want = sorted(tuple(r) for r in reports.country_risk_index(spark, sf_tiny).collect())
    assert got == want


def test_index_batch_that_runs_again_counts_once(spark, scratch_dir):
    raw, out = f"{scratch_dir}/raw", f"{scratch_dir}/index"
    write(f"{raw}/a.CSV", [event_line(1, "US", 10, -2.5)])
    for checkpoint in ("one", "two"):
        # A new checkpoint hands the same file to batch 0 once more.
        incremental.streaming_country_risk_index(
            spark, raw, out, f"{scratch_dir}/{checkpoint}").awaitTermination()
    assert [tuple(r) for r in incremental.read_risk_index(spark, out).collect()] == [("US", -25.0)]


def test_index_batch_that_stopped_while_storing_is_made_good(spark, scratch_dir, monkeypatch):
    raw, out, ck = f"{scratch_dir}/raw", f"{scratch_dir}/index", f"{scratch_dir}/ck"
    write(f"{raw}/a.CSV", [event_line(1, "US", 10, -2.5), event_line(2, "US", 4, 1.0), event_line(3, "FJ", 3, 2.0)])
    real = lake.write_partitioned

    def half(rows, path, key, mode):
        real(rows.where("global_event_id = 1"), path, key, mode=mode)
        raise OSError("stopped")

    monkeypatch.setattr(lake, "write_partitioned", half)
    with pytest.raises(StreamingQueryException):
        incremental.streaming_country_risk_index(spark, raw, out, ck).awaitTermination()
    monkeypatch.setattr(lake, "write_partitioned", real)
    write(f"{raw}/b.CSV", [event_line(2, "US", 4, 1.0), event_line(4, "FJ", 1, 1.0)])
    for _ in range(2):
        incremental.streaming_country_risk_index(spark, raw, out, ck).awaitTermination()
        assert {r.country: r.risk_index for r in incremental.read_risk_index(spark, out).collect()} == {
            "US": -21.0, "FJ": 7.0}
