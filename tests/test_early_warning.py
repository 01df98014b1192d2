"""Hand-worked cases of the warning, forecast, protest and frequency jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskatlas.operators import aggregates, early_warning, joins

TIMELINE = "country string, event_date date, risk_index double"


def day(n):
    return dt.date(2024, 6, 1) + dt.timedelta(days=n)


def test_deviation_from_own_history(spark):
    rows = [("A", day(0), 2.0), ("A", day(3), 4.0), ("A", day(4), 0.0), ("B", day(0), 5.0), ("B", day(1), 5.0),
            ("B", day(2), 9.0)]
    found = {(r.country, r.event_date): tuple(r)[3:] for r in
             early_warning.early_warning(spark.createDataFrame(rows, TIMELINE)).collect()}
    assert found["A", day(0)] == (0, None, None, None) and found["A", day(3)] == (1, 2.0, None, None)
    assert found["A", day(4)] == pytest.approx((2, 3.0, 1.41421, -2.12132), abs=1e-5)
    assert found["B", day(2)] == (2, 5.0, 0.0, None)


def test_forecast_uses_earlier_days_only_and_beats_the_previous_value(spark):
    rng = random.Random(1)
    rows = [(c, day(n), 50.0 * k + rng.gauss(0, 10)) for k, c in enumerate("ABCDE") for n in range(60)]
    rows.append(("new", day(59), 3.0))
    run = lambda data: {(r.country, r.event_date): r for r in
                        early_warning.forecast(spark.createDataFrame(data, TIMELINE)).collect()}
    found = run(rows)
    assert len(found) == 5 * 18 + 1 and found["new", day(59)].forecast is None
    known = [r for r in found.values() if r.previous_index is not None]
    error = lambda name: sum((r[name] - r.risk_index) ** 2 for r in known)
    assert error("forecast") < error("previous_index")
    changed = run([(c, d, 1e6 if d >= day(50) else v) for c, d, v in rows])
    assert all(changed[k].forecast == found[k].forecast for k in found if k[1] <= day(50))
    assert early_warning.forecast(spark.createDataFrame([], TIMELINE)).count() == 0


def test_protest_sizes(spark):
    events = spark.createDataFrame(
        [(1, "14", "u"), (1, "14", "v"), (2, "14", "w"), (3, "18", "x"), (None, "14", "y")],
        "global_event_id long, event_root_code string, source_url string").selectExpr(
            "*", "date'2024-06-01' sqldate", "'FR' action_geo_country_code")
    counts = spark.createDataFrame(
        [("1", "PROTEST", 10), ("01", "PROTEST", 10), ("1", "PROTEST", 40), ("1", "PROTEST", 21), ("1", "KILL", 1),
         ("x1", "PROTEST", 7), ("2", "protest", 5), ("2", "PROTEST", None)],
        "cameo_event_ids string, count_type string, number long")
    found = {r.source_url: tuple(r)[4:] for r in joins.protest_sizes(events, counts).collect()}
    none = (0, None, None, None)
    assert found == {"u": (4, 10, 15.5, 40), "v": (4, 10, 15.5, 40), "w": none, "y": none}


def test_labelled_value_counts(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "kind int")
    found = aggregates.labelled_value_counts({"kind": (rows, ["one", "two"])}).collect()
    assert sorted(map(tuple, found)) == [("kind", 1, "one", 2, 0.5), ("kind", 2, "two", 1, 0.25), ("kind", 9, None, 1, 0.25)]
