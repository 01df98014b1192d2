"""Cleaning, typing and the analysis tables on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import aggregates, analysis, clean
from riskatlas.schemas import EVENT_FIELDS


def event_row(**values):
    row = {c: "" for c in EVENT_FIELDS}
    row.update({"global_event_id": "1", "sqldate": "20240808", "date_added": "20240808",
                "is_root_event": "0", "num_mentions": "1", "avg_tone": "1.0"})
    row.update(values)
    return row


def raw_events(spark, rows):
    return spark.createDataFrame([[r[c] for c in EVENT_FIELDS] for r in rows],
                                 schemas.EVENT_RAW_SCHEMA)


def test_dates_parse_only_valid_eight_digit_days(spark):
    rows = [event_row(global_event_id=str(i), sqldate=d)
            for i, d in enumerate(["20240808", "20241340", "20240230", "2024081", ""])]
    out = {r.global_event_id: r.sqldate
           for r in clean.clean_events(raw_events(spark, rows)).collect()}
    assert out == {0: dt.date(2024, 8, 8), 1: None, 2: None, 3: None, 4: None}


def test_feature_ids_split_and_empty_strings_become_null(spark):
    ids = ["531871", "US", "-2601889", "IS06", " ", ""]
    rows = [event_row(global_event_id=str(i), actor_1_geo_feature_id=v)
            for i, v in enumerate(ids)]
    got = {r.global_event_id: (r.actor_1_geo_feature_id, r.actor_1_geo_feature_id_num,
                               r.actor_1_geo_feature_id_text)
           for r in clean.clean_events(raw_events(spark, rows)).collect()}
    assert got[0] == ("531871", "531871", None)
    assert got[1] == ("US", None, "US")
    assert got[2] == ("-2601889", None, None)
    assert got[3] == ("IS06", None, None)
    assert got[4] == (" ", None, " ")
    assert got[5] == (None, None, None)


def test_case_only_copies_collapse(spark):
    rows = [event_row(actor_1_code="usa"), event_row(actor_1_code="USA"),
            event_row(actor_1_code="USA")]
    out = clean.clean_events(raw_events(spark, rows)).collect()
    assert len(out) == 1 and out[0].actor_1_code == "USA"


def test_bad_numbers_become_null(spark):
    rows = [event_row(num_mentions="x", avg_tone="1e999x", quad_class="3")]
    r = clean.clean_events(raw_events(spark, rows)).first()
    assert r.num_mentions is None and r.avg_tone is None and r.quad_class == 3


def test_clean_event_schema(spark):
    df = clean.clean_events(raw_events(spark, [event_row()]))
    assert df.schema.simpleString() == schemas.CLEAN_EVENTS_SCHEMA.simpleString()
    assert df.columns == schemas.CLEAN_EVENT_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["global_event_id"] == "bigint" and types["sqldate"] == "date"
    assert types["event_code"] == "string" and types["avg_tone"] == "double"


def raw_counts(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in schemas.COUNT_FIELDS}
        base.update({"date": "20240808", "count_type": "KILL", "number": "10",
                     "geo_country_code": "us"})
        base.update(r)
        full.append([base[c] for c in schemas.COUNT_FIELDS])
    return spark.createDataFrame(full, schemas.COUNT_RAW_SCHEMA)


def test_counts_id_lists_explode_and_collapse(spark):
    df = raw_counts(spark, [{"cameo_event_ids": "1,1,2", "number": "10"},
                            {"cameo_event_ids": None, "number": "11"},
                            {"cameo_event_ids": "7,", "number": "12"},
                            {"cameo_event_ids": "", "number": "13"}])
    got = sorted((r.number, r.cameo_event_ids) for r in clean.clean_counts(df).collect())
    assert got == [(10, "1"), (10, "2"), (12, ""), (12, "7"), (13, "")]


def test_counts_keep_unlinked_option(spark):
    df = raw_counts(spark, [{"cameo_event_ids": None}])
    assert clean.clean_counts(df).count() == 0
    assert clean.clean_counts(df, keep_unlinked=True).count() == 1


def test_linked_quantity_repeats_per_event(spark):
    df = raw_counts(spark, [{"cameo_event_ids": "1,2,3", "number": "10"}])
    out = aggregates.magnitude_by_country(analysis.analysis_counts(clean.clean_counts(df)))
    assert [(r.country, r.magnitude) for r in out.collect()] == [("US", 30)]


def test_flagship_example(spark):
    rows = [("US", "0", "10", "-2.5"), ("US", "0", "4", "1.0"), ("US", "1", "99", "-9.0"),
            ("FJ", "0", "3", "2.0"), ("", "0", "5", "1.0")]
    raw = raw_events(spark, [
        event_row(global_event_id=str(i), action_geo_country_code=c, is_root_event=root,
                  num_mentions=m, avg_tone=t)
        for i, (c, root, m, t) in enumerate(rows)])
    index = aggregates.country_risk_index(analysis.analysis_events(clean.clean_events(raw)))
    assert [(r.country, r.risk_index) for r in index.collect()] == [("FJ", 6.0), ("US", -21.0)]


def test_null_root_flag_fails_the_filter(spark):
    raw = raw_events(spark, [event_row(action_geo_country_code="US", is_root_event="")])
    assert analysis.analysis_events(clean.clean_events(raw)).count() == 0


def test_missing_country_rows_partition_the_table(spark):
    rows = [event_row(global_event_id=str(i), action_geo_country_code=c)
            for i, c in enumerate(["US", "", "FR", ""])]
    clean_df = clean.clean_events(raw_events(spark, rows))
    missing = analysis.rows_missing_country(clean_df).count()
    present = clean_df.filter(F.col("action_geo_country_code").isNotNull()).count()
    assert (missing, present) == (2, 2)
