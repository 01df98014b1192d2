"""Readers and writers on files the tests write into fresh folders."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import clean
from riskatlas.sources import  inventory, lake, links, tsv


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def event_line(event_id, year_field="2023", country="US"):
    fields = [""] * 58
    fields[0], fields[1], fields[3] = str(event_id), "20240808", year_field
    fields[51], fields[56] = country, "20240808"
    return "\t".join(fields)


def test_event_reader_ignores_partition_folders(spark, scratch_dir):
    path = f"{scratch_dir}/raw/events/year=2024/month=08/day=08/20240808.export.CSV"
    write(path, event_line(1) + "\n" + event_line(2, country='Cote "d" Ivoire') + "\n")
    df = tsv.read_events_tsv(spark, f"{scratch_dir}/raw")
    assert df.columns == schemas.EVENT_FIELDS
    rows = {r.global_event_id: r for r in df.collect()}
    assert rows["1"].year == "2023" and rows["1"].action_geo_country_code == "US"


def test_quoted_fields_keep_tabs_and_quotes(spark, scratch_dir):
    fields = [""] * 58
    fields[0], fields[6] = "7", '"a\tb ""c"""'
    write(f"{scratch_dir}/f.CSV", "\t".join(fields) + "\n")
    r = tsv.read_events_tsv(spark, scratch_dir).first()
    assert r.actor_1_name == 'a\tb "c"'


def test_counts_reader_skips_each_header_only(spark, scratch_dir):
    header = "\t".join(c.upper() for c in schemas.COUNT_FIELDS)
    for day in ("01", "02"):
        line = "\t".join(["202408" + day, "1", "KILL", "3"] + [""] * 11)
        write(f"{scratch_dir}/raw/gkg_counts/year=2024/month=08/day={day}/x.csv",
              header + "\n" + line + "\n" + line + "\n")
    df = tsv.read_counts_tsv(spark, f"{scratch_dir}/raw")
    assert df.count() == 4 and df.filter(F.col("date") == "DATE").count() == 0


def test_manifest_rules(spark):
    # Index page made up for the test.
    html = ('<a href="20240601.export.CSV.zip">a</a> <A HREF=20240602.export.CSV.zip>b</A>'
            "<a href='20240602.gkg.csv.zip'>c</a><a href=\"md5sums\">d</a>"
            '<a href="202x.zip">e</a><a href="">f</a><a name="top"></a>'
            '<a class="x" href="20240603.gkgcounts.csv.zip">g</a>')
    pages = spark.createDataFrame([("https://feeds.example/v1/events/index.html", html)],
                                  "page_url string, html string").withColumn(
        "fetched_at", F.lit(None).cast("timestamp_ntz"))
    hrefs = [r.href for r in links.extract_links(pages).collect()]
    assert "" not in hrefs and len(hrefs) == 6
    got = {(r.feed, r.file_name, r.url) for r in links.feed_manifest(links.extract_links(pages))
           .collect()}
    assert got == {
        ("events", "20240602.export.CSV.zip",
         "https://feeds.example/v1/events/20240602.export.CSV.zip"),
        ("gkg", "20240602.gkg.csv.zip", "https://feeds.example/v1/events/20240602.gkg.csv.zip"),
        ("gkgcounts", "20240603.gkgcounts.csv.zip",
         "https://feeds.example/v1/events/20240603.gkgcounts.csv.zip")}
    with pytest.raises(ValueError):
        links.feed_manifest(links.extract_links(pages), ["bogus"])


def test_pending_work_is_by_day_and_by_feed(spark):
    from riskatlas.operators import joins
    listing = spark.createDataFrame([
        ("raw/events/year=2024/month=08/day=01/a.export.CSV",),
        ("raw/events/year=2024/month=08/day=02/a.export.CSV",),
        ("raw/events/year=2024/month=08/day=02/a.export.r2.CSV",),
        ("raw/gkg_counts/year=2024/month=08/day=01/b.gkgcounts.csv",),
        ("parquet/events/date_added=2024-08-02/part-0.parquet",),
        ("parquet/events/_SUCCESS",), ("raw/events/",),
    ], "key string").withColumn("size", F.lit(1).cast("bigint")).withColumn(
        "last_modified", F.lit(None).cast("timestamp_ntz"))
    inv = inventory.file_inventory(listing)
    assert inv.count() == 5
    pending = {(r.feed, r.path) for r in joins.pending_transforms(inv).collect()}
    assert pending == {("events", "raw/events/year=2024/month=08/day=01/a.export.CSV"),
                       ("gkg_counts", "raw/gkg_counts/year=2024/month=08/day=01/b.gkgcounts.csv")}


def test_lake_replaces_days_so_reruns_add_nothing(spark, scratch_dir):
    line = "\t".join(["20240808", "1", "KILL", "3"] + [""] * 8 + ["1,2", "", ""])
    raw = spark.createDataFrame([line.split("\t")], schemas.COUNT_RAW_SCHEMA)
    cleaned = clean.clean_counts(raw)
    path = f"{scratch_dir}/lake"
    lake.write_partitioned(cleaned, path, "date")
    lake.write_partitioned(cleaned, path, "date")
    assert spark.read.parquet(path).count() == 2
    out = lake.register_lake(spark, "riskatlas_test_lake", {"gkg_counts": (path, "date", schemas.CLEAN_COUNTS_SCHEMA)})
    assert [(r.table_name, r.partitions, r.n_rows) for r in out.collect()] == [
        ("gkg_counts", 1, 2)]
    again = lake.register_lake(spark, "riskatlas_test_lake", {"gkg_counts": (path, "date", schemas.CLEAN_COUNTS_SCHEMA)})
    assert again.collect() == out.collect()


def test_distinct_rows_of_a_new_lake_are_shuffled_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(lake, "PART_ROWS", 4)
    days = [None, dt.date(2024, 7, 1), dt.date(2024, 7, 2)]
    rows = [(days[i % 3], i % 20 or None, "made up") for i in range(200)]
    table = lake.distinct_in_parts(spark.createDataFrame(rows, "day date, n int, name string"), "day")
    assert sorted(map(str, table.collect())) == sorted({f"Row(day={d!r}, n={n!r}, name={t!r})" for d, n, t in rows})
    table.explain()
    # One shuffle counts the rows of each day, the other deals the rows.
    shuffles = [line for line in capsys.readouterr().out.split("Initial Plan")[-1].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2


def test_only_rows_of_stored_days_are_compared_with_the_lake(spark, scratch_dir, capsys):
    day = lambda d: dt.date(2024, 7, d)
    table = lambda *rows: spark.createDataFrame(rows, "id int, day date")
    path = f"{scratch_dir}/lake"
    lake.write_partitioned(table((1, day(1)), (None, None)), path, "day")
    new = table((3, day(2)), (3, day(2)), (4, day(3)))
    fresh = lake.new_rows(new, lake.days_of(new, "day"), path, "day")
    assert sorted(r.id for r in fresh.collect()) == [3, 4]
    fresh.explain()
    assert "LeftAnti" not in capsys.readouterr().out
    mixed = new.union(table((1, day(1)), (2, day(1)), (None, None), (5, None), (5, None)))
    fresh = lake.new_rows(mixed, lake.days_of(mixed, "day"), path, "day")
    assert sorted(r.id for r in fresh.collect()) == [2, 3, 4, 5]


def test_conversion_keeps_rows_of_other_runs(spark, scratch_dir):
    path = f"{scratch_dir}/lake"
    day = lambda n: dt.date(2024, 8, n)
    rows = lambda *r: spark.createDataFrame(list(r), "id long, date date")
    first = rows((1, day(1)), (2, None), (3, day(1)))
    second = rows((4, day(2)), (5, None), (2, None), (6, day(1)))
    lake.store_days(first, path, "date", [day(1)])
    lake.store_days(second, path, "date", [day(2)])
    want = {(1, day(1)), (2, None), (3, day(1)), (4, day(2)), (5, None), (6, day(1))}
    for _ in range(2):
        stored = [tuple(r) for r in spark.read.parquet(path).select("id", "date").collect()]
        assert set(stored) == want and len(stored) == len(want)
        lake.store_days(second, path, "date", [day(2)])
    # A day that is converted again holds the new rows only.
    lake.store_days(rows((9, day(2))), path, "date", [day(2)])
    assert [r.id for r in spark.read.parquet(path).where("date = '2024-08-02'").collect()] == [9]


def test_missing_rows_reads_only_the_days_of_the_batch(spark, scratch_dir):
    path = f"{scratch_dir}/lake"
    table = spark.createDataFrame([(i, dt.date(2024, 8, i)) for i in range(1, 9)], "id long, date date")
    lake.write_partitioned(table, path, "date")
    plan = lake.missing_rows(table.where("id = 3"), path, "date")._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2024-08-03" in plan.split("PartitionFilters: [")[1].split("]")[0] or "19938" in plan
    assert lake.stored_rows(spark, f"{scratch_dir}/none", table.schema) is None


def test_links_of_unusual_anchors(spark):
    html = ("""<a title="see href=wrong" href=right.zip>x</a><a title="a > b" HREF = 'two.zip'>y</a>"""
            """<!-- <a href="hidden.zip"> --><a href="line\nbreak">z</a><abbr href=no><a href="">e</a><a name=n>"""
            """<a data-href="no" href="last">w</a>""")
    pages = spark.createDataFrame([("http://h.example/i.html", None, html)],
                                  "page_url string, fetched_at timestamp, html string")
    assert [r.href for r in links.extract_links(pages).collect()] == ["right.zip", "two.zip", "line\nbreak", "last"]


def test_daily_refresh_adds_new_and_late_files_once(spark, scratch_dir):
    from riskatlas import schemas
    from riskatlas.plans.daily_refresh import daily_refresh

    # Made-up event lines: only the id, the root flag, the country and the day are filled.
    def line(event_id, day):
        values = {"global_event_id": str(event_id), "is_root_event": "0",
                  "action_geo_country_code": "FR", "date_added": day}
        return "\t".join(values.get(f, "") for f in schemas.EVENT_FIELDS) + "\n"

    key = lambda day, name: f"raw/events/year=2024/month=08/day={day}/{name}.CSV"
    write(f"{scratch_dir}/{key('01', 'main')}", line(1, "20240801") + line(2, "20240801"))
    write(f"{scratch_dir}/{key('02', 'main')}", line(4, "20240802") + line(5, ""))
    lakes = {feed: f"{scratch_dir}/lake/{feed}" for feed in ("events", "gkg_counts")}
    database = "refresh_" + scratch_dir.rsplit("-", 1)[-1]

    def refresh(*listed):
        listing = spark.createDataFrame([(k, 1, dt.datetime(2024, 8, d)) for k, d in listed],
                                        "key string, size long, last_modified timestamp_ntz")
        got = daily_refresh(spark, scratch_dir, listing, lakes, database)
        return {(r.table_name, r.day and r.day.day): (r.rows_before, r.rows_after) for r in got.collect()}

    gold = {("gold_counts", None): (0, 0)}
    assert refresh((key("01", "main"), 2)) == gold | {("events", 1): (0, 2), ("gold_events", None): (0, 2)}
    # A late file of the converted day repeats one stored row; the next day is new.
    write(f"{scratch_dir}/{key('01', 'late')}", line(2, "20240801") + line(3, "20240801"))
    files = [(key("01", "main"), 2), ("parquet/events/date_added=2024-08-01/part.parquet", 3),
             (key("01", "late"), 4), (key("02", "main"), 4)]
    assert refresh(*files) == gold | {
        ("events", 1): (2, 3), ("events", 2): (0, 1), ("events", None): (0, 1), ("gold_events", None): (2, 5)}
    assert refresh(*files) == gold | {
        ("events", 1): (3, 3), ("events", 2): (1, 1), ("events", None): (1, 1), ("gold_events", None): (5, 5)}
    assert spark.table(f"{database}.events").where("date_added = '2024-08-02'").count() == 1


def test_daily_refresh_adds_new_days_without_reading_stored_ones(spark, scratch_dir, monkeypatch):
    from riskatlas.plans.daily_refresh import daily_refresh

    # Made-up event lines: only the id and the day are filled.
    def refresh(*days):
        keys = [f"raw/events/year=2024/month=08/day=0{d}/main.CSV" for d in days]
        values = {"global_event_id": "1", "date_added": f"2024080{days[-1]}"}
        write(f"{scratch_dir}/{keys[-1]}", 2 * ("\t".join(values.get(f, "") for f in schemas.EVENT_FIELDS) + "\n"))
        converted = [f"parquet/events/date_added=2024-08-0{d}/part.parquet" for d in days[:-1]]
        listing = spark.createDataFrame([(k, 1, dt.datetime(2024, 8, 5)) for k in keys + converted],
                                        "key string, size long, last_modified timestamp_ntz")
        lakes = {feed: f"{scratch_dir}/lake/{feed}" for feed in ("events", "gkg_counts")}
        got = daily_refresh(spark, scratch_dir, listing, lakes, "new_days_" + scratch_dir.rsplit("-", 1)[-1])
        return {r.day.day: (r.rows_before, r.rows_after) for r in got.where("table_name = 'events'").collect()}

    assert refresh(1) == {1: (0, 1)}
    monkeypatch.setattr(lake, "_lacking", None)
    assert refresh(1, 2) == {1: (1, 1), 2: (0, 1)}
