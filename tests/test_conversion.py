"""The conversion ledger: late files, stops halfway and reruns.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from riskatlas import schemas
from riskatlas.operators import clean
from riskatlas.plans import conversion
from riskatlas.sources import lake

COLUMNS = [*schemas.COUNT_FIELDS, "source_file"]
FILES = [f"raw/gkg_counts/year=2024/month=08/day=0{d}/f{i}.csv" for d, i in ((1, 1), (2, 1), (1, 2), (3, 1))]


@pytest.fixture()
def job(spark, scratch_dir):
    # The second file of 1 August is late, and the file of 1 August holds a row of 2 August.
    days = [("20240801", "20240802", ""), ("20240802",), ("20240801", "20240802"), ("20240803",)]
    rows = [{c: "1" for c in COLUMNS} | {"date": day, "number": str(i), "source_file": path}
            for i, (path, own) in enumerate(zip(FILES, days)) for day in own for _ in range(2)]
    records = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ", ".join(f"`{c}` string" for c in COLUMNS))
    listing = lambda n: spark.createDataFrame([(f, 1, dt.datetime(2024, 8, 5)) for f in [*FILES[:n], "raw/gkg_counts/_SUCCESS"]],
                                              "key string, size long, last_modified timestamp_ntz")
    read = lambda paths: records.where(records.source_file.isin(paths))
    paths = f"{scratch_dir}/lake", f"{scratch_dir}/ledger"
    load = lambda n, read=read: conversion.convert_new_files(listing(n), "gkg_counts", read, *paths)
    stored = lambda: sorted(map(str, lake.stored_rows(spark, paths[0], schemas.CLEAN_COUNTS_SCHEMA).collect()))
    whole = sorted(map(str, clean.clean_counts(records).collect()))
    return load, stored, whole, read


def test_each_file_is_converted_once(job):
    load, stored, whole, _ = job
    assert load(2) == (2, 8, 4, 4)
    assert load(4) == (2, 6, 3, 7)
    assert load(4) == (0, 0, 0, 7)
    assert stored() == whole


def test_rows_of_new_days_are_not_compared_with_the_lake(job, monkeypatch):
    load, stored, whole, _ = job
    load(3)
    monkeypatch.setattr(lake, "_lacking", None)
    assert load(4) == (1, 2, 1, 7)
    assert stored() == whole


def test_a_load_that_stops_is_finished_by_the_next(job, monkeypatch):
    load, stored, whole, _ = job
    load(1)
    real = lake.write_partitioned

    def half(rows, path, key, mode):
        real(rows.where("date = '2024-08-02'"), path, key, mode=mode)
        raise KeyboardInterrupt

    monkeypatch.setattr(lake, "write_partitioned", half)
    with pytest.raises(KeyboardInterrupt):
        load(4)
    monkeypatch.setattr(lake, "write_partitioned", real)
    assert load(4)[0] == 3 and stored() == whole and load(4)[0] == 0


def test_runs_over_the_sample_end_in_clean_tables(spark, sf_tiny, scratch_dir):
    rows = {(r.run, r.feed): r for r in conversion.conversion_ledger(spark, sf_tiny, lakes=scratch_dir).collect()}
    assert sorted(rows) == [(i, f) for i in (1, 2, 3) for f in ("events", "gkg_counts")]
    for feed in ("events", "gkg_counts"):
        own = [rows[i, feed] for i in (1, 2, 3)]
        assert [r.lake_rows for r in own] == [sum(x.added_rows for x in own[:i]) for i in (1, 2, 3)]
        assert own[2].files > 0
    again = conversion.conversion_ledger(spark, sf_tiny, cutoffs=(None,), lakes=scratch_dir).collect()
    assert all(r.files == r.added_rows == 0 for r in again)
