"""Scoring with a saved model bundle, and the profiles without reference SQL.

Requests, events and countries are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import profile, stats
from riskatlas.operators.clean import clean_events
from riskatlas.plans import inputs, modeling
from riskatlas.sources import lake


@pytest.fixture()
def untrained(monkeypatch):
    """Fails the test if a job trains although it was given a model."""
    def refuse(*_):
        raise AssertionError("the job trained a model")
    monkeypatch.setattr(modeling, "saved_risk_model", refuse)


def event(event_id, country):
    fields = [""] * 58
    fields[0], fields[1], fields[25], fields[26] = str(event_id), "20240808", "0", "010"
    for i in (29, 30, 31, 32, 33, 34):
        fields[i] = "1"
    fields[51], fields[56] = country, "20240808"
    return fields


def test_jobs_on_an_empty_lake(spark, scratch_dir):
    path = f"{scratch_dir}/events"
    lake.write_partitioned(spark.createDataFrame([], schemas.CLEAN_EVENTS_SCHEMA), path, "date_added")
    inputs.use_lakes(spark, scratch_dir, events_path=path)
    assert inputs.analysis_events(spark, scratch_dir).count() == 0


def test_collinearity_of_two_equal_and_one_free_column(spark):
    pairs = {("a", "a"): 1.0, ("b", "b"): 1.0, ("c", "c"): 1.0, ("a", "b"): 1.0, ("a", "c"): 0.0, ("b", "c"): 0.0,
             ("d", "d"): None, ("a", "d"): None, ("b", "d"): None, ("c", "d"): None}
    pairs |= {(b, a): r for (a, b), r in pairs.items()}
    matrix = spark.createDataFrame([(*k, r) for k, r in pairs.items()], "a string, b string, r double")
    values = [r.eigenvalue for r in stats.collinearity_spectrum(spark, matrix).orderBy("rank").collect()]
    assert values == pytest.approx([2.0, 1.0, 0.0], abs=1e-12)


def test_approximate_profiles_agree_with_exact_ones(spark):
    df = spark.range(1, 1002).select(F.col("id").cast("double").alias("v"))
    exact, near = (f(df, ["v"]).first().asDict() for f in (profile.describe, profile.describe_approx))
    for name, value in exact.items():
        assert near[name] == value if isinstance(value, str) else near[name] == pytest.approx(value, rel=0.01), name


def test_approximate_country_coverage(spark):
    events = spark.createDataFrame([(f"C{i % 50}",) for i in range(500)], "action_geo_country_code string")
    counts = spark.createDataFrame([(f"C{i % 20}",) for i in range(500)], "country string")
    exact, near = (sorted(map(tuple, profile.country_coverage(events, counts, approx=a).collect()), key=str)
                   for a in (False, True))
    flat = lambda rows: [v for row in rows for v in row if isinstance(v, int)]
    assert flat(near) == pytest.approx(flat(exact), rel=0.1) and flat(exact)
