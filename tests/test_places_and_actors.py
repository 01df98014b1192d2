"""Nearest events, hot spots, actor influence and stored profiles against plain
versions.  All events and reports are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.operators import daily_profiles, geography, network
from riskatlas.plans import profiles
from riskatlas.session import cut_lineage

DAY = dt.date(2024, 7, 10)


def slow_km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_events_cross_cells_the_date_line_and_poles(spark):
    rng = random.Random(1)
    centres = [(0, 180), (10.5, -0.5), (64.99, 179.9), (-89.8, 3), (90, 0), (48.5, 2.5), (89.5, 120)]

    def point():
        lat, lon = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-.6, .6)))
        lon += rng.uniform(-.6, .6) * (1 if abs(lat) < 80 else 90)
        return round(lat, 3), round((lon + 180) % 360 - 180, 3)

    days = lambda: DAY + dt.timedelta(rng.randint(-9, 9))
    events = [(i, days(), rng.choice(["14", "17", "18", "19", None]), *point()) for i in range(900)]
    events += [(5000, None, "14", 0.0, 180.0), (5001, DAY, "14", None, 1.0), (5002, DAY, "14", 91.0, 0.0), (None, DAY, "14", 0.0, 180.0)]
    events += [(20_000 - i, DAY, "14", 48.5, 2.5) for i in range(300)]
    reports = [(i, days(), rng.choice(["PROTEST", "KILL", "SEIZE", None]), *point()) for i in range(300)]
    reports += [(900, None, "SEIZE", 0.0, 0.0), (901, DAY, "SEIZE", None, 0.0), (902, DAY, "SEIZE", 0.0, 200.0), (903, DAY, "PROTEST", 48.5, 2.5)]
    found = {r.report_id: (r.event_id, r.distance_km) for r in geography.nearest_events(
        spark.createDataFrame(reports, "report_id long, report_date date, count_type string, geo_lat double, geo_long double"),
        spark.createDataFrame(events, "global_event_id long, sqldate date, event_root_code string, "
                                      "action_geo_lat double, action_geo_long double")).collect()}
    roots = {"PROTEST": {"14"}, "KILL": {"18", "19", "20"}}
    assert len(found) == len(reports)
    for i, day, kind, lat, lon in reports:
        fits = []
        if None not in (day, lat, lon) and abs(lon) <= 180:
            for e, on, root, y, x in events:
                if None in (e, on, y) or abs(y) > 90 or abs((on - day).days) > 3 or root not in roots.get(kind, {root}):
                    continue
                if (km := slow_km((lat, lon), (y, x))) <= 50:
                    fits.append((round(km, 3), abs((on - day).days), e))
        want = min(fits, default=(None, None, None))
        assert found[i][0] == want[2] and found[i][1] == pytest.approx(want[0], abs=2e-3), i
    assert sum(e is not None for e, _ in found.values()) > 100


def test_influence_matches_the_dense_solution(spark):
    rng = random.Random(2)
    names = [f"A{i}" for i in range(40)]
    pairs = [(rng.choice(names[:30]), rng.choice(names[:3] if rng.random() < .4 else names)) for _ in range(2000)]
    pairs += [("A1", "A1")] * 50 + [(None, "A1"), ("A1", None), ("new", "end")]
    found = {r.actor: r for r in network.actor_influence(
        spark.createDataFrame(pairs, "actor_1_code string, actor_2_code string")).collect()}
    whole = [(a, b) for a, b in pairs if a and b]
    actors = sorted({x for p in whole for x in p})
    at, n = {a: i for i, a in enumerate(actors)}, len(actors)
    w = np.zeros((n, n))
    for a, b in whole:
        w[at[a], at[b]] += 1
    given = w.sum(1, keepdims=True)
    moves = np.where(given > 0, w / np.maximum(given, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
    assert sorted(found) == actors
    for a in actors:
        assert found[a].influence == pytest.approx(want[at[a]], rel=1e-4)
        assert found[a].events_received == w[:, at[a]].sum()


def test_no_events_have_no_actors_and_no_patterns(spark):
    none = spark.createDataFrame([], "actor_1_code string, actor_2_code string, sqldate date, event_root_code string, "
                                     "actor_1_country_code string, actor_2_country_code string, quad_class int")
    assert network.actor_influence(none).count() == 0
    assert network.escalation_patterns(none).count() == 0


def test_escalation_cases_stay_spread_over_all_tasks(spark, monkeypatch):
    tasks = []

    def stored(df):
        out = cut_lineage(df)
        tasks.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(network, "cut_lineage", stored)
    rows = [(f"A{i % 9}", f"B{i % 7}", DAY + dt.timedelta(i % 11), str(i % 3), i % 4 + 1) for i in range(600)]
    events = spark.createDataFrame(rows, "actor_1_country_code string, actor_2_country_code string, sqldate date, "
                                         "event_root_code string, quad_class int")
    assert network.escalation_patterns(events).count() > 3
    # The histories of all cases, and the patterns held after the two steps that multiply rows.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [tasks[i] for i in (2, 5, 7)] == [spread] * 3


def test_period_profiles_stay_within_their_errors(spark):
    rng = random.Random(3)
    rows = [(DAY + dt.timedelta(rng.randint(0, 40)), rng.choice([None, 0.0, -0.0, rng.gauss(0, 9), rng.randint(0, 5) * 1.0]),
             rng.choice(["a", "b", None, str(rng.randint(0, 3000))]), None) for _ in range(12_000)]
    rows += [(None, 1.0, "x", None)]
    events = spark.createDataFrame(rows, "date_added date, tone double, name string, empty double")
    path = f"{spark.conf.get('spark.sql.warehouse.dir')}/profiles-{rng.random()}"
    late = F.col("date_added") > DAY + dt.timedelta(20)
    daily_profiles.store_profiles(events.where(~late), path, ["tone", "empty"])
    daily_profiles.store_profiles(events.where(late), path, ["tone", "empty"])
    week = (DAY, DAY + dt.timedelta(6))
    periods = {"week": week, "all": None, "never": (dt.date(2020, 1, 1), dt.date(2020, 2, 1))}
    found = {(r.period, r.column_name): r for r in daily_profiles.summarise_periods(
        spark, path, ["tone", "name", "empty"], periods).collect()}
    assert len(found) == 9
    for period, days in periods.items():
        own = [r for r in rows if r[0] and (days is None or days[0] <= r[0] <= days[1])]
        for k, name in ((1, "tone"), (2, "name"), (3, "empty")):
            values, r = [x[k] for x in own if x[k] is not None], found[period, name]
            assert r["count"] == len(values)
            assert abs(r.distinct_values - len(set(values))) <= max(1, 0.05 * len(set(values)))
            if k != 1 or not values:
                assert (r["min"], r["max"], r["mean"], r.p25, r.p50, r.p75) == (None,) * 6
                continue
            assert (r["min"], r["max"]) == (min(values), max(values)) and r["mean"] == pytest.approx(np.mean(values))
            for q, value in ((.25, r.p25), (.5, r.p50), (.75, r.p75)):
                below, upto = sum(v < value for v in values), sum(v <= value for v in values)
                slack = max(1, 0.02 * len(values))
                assert value in values and below - slack <= q * len(values) <= upto + slack


def test_period_profiles_of_the_sample(spark, sf_tiny):
    rows = profiles.period_profiles(spark, sf_tiny).collect()
    assert len(rows) == 4 * 61
    assert all(r["min"] <= r.p25 <= r.p50 <= r.p75 <= r["max"] for r in rows if r["min"] is not None)
