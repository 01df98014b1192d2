"""Column functions: calendar features, dictionary, request and response
parsing, and the exact order statistics."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riskatlas.functions import requests
from riskatlas.functions.columns import calendar_features
from riskatlas.operators import features, profile, quantiles, ranking, stats


def test_calendar_features_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 8),), (None,)], "d date")
    rows = calendar_features(df, "d").collect()
    r = rows[0] if rows[0].d else rows[1]
    assert (r.year, r.month, r.day, r.day_of_week, r.day_of_year) == (2024, 8, 8, 3, 221)
    empty = rows[1] if rows[0].d else rows[0]
    assert empty.year is None and empty.day_of_week is None


def test_country_dictionary_sorted_zero_based(spark):
    df = spark.createDataFrame([("US",), ("AF",), ("US",), (None,)],
                               "action_geo_country_code string")
    got = {r.country: r.country_num for r in features.country_dictionary(df).collect()}
    assert got == {"AF": 0, "US": 1}


def test_split_depends_only_on_event_id(spark):
    df = spark.range(1000).withColumnRenamed("id", "event_id")
    a = {r.event_id: r.split for r in features.train_test_split(df).collect()}
    b = {r.event_id: r.split for r in features.train_test_split(df.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.25 < share < 0.35


def test_parse_feature_text_errors(spark):
    bodies = [(1, "1,2,3,4,5,6,7,8,9"), (2, "1,2,3,4,5,6,7,8"), (3, "1,2,3,4,x,6,7,8,9"),
              (4, ""), (5, None), (6, " 1 , 2,3,4,5,6,7,8,9\n"), (7, "1,2,3,4,5,6,7,8,1e400"),
              (8, "1,2,3,4,5,6,7,8,NaN"), (9, "1,2,3,4,5,6,7,8,1d"), (10, "1,2,3,4,5,6,7,8,9,10"),
              (11, "  \n")]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r.request_id: r for r in requests.parse_feature_text(df, keep=("request_id",))
           .collect()}
    assert got[1].error is None and got[1].country_num == 9.0
    assert got[2].error == "wrong length" and got[10].error == "wrong length"
    assert got[3].error == "not numeric" and got[3].cameo is None
    assert got[4].error == "empty" and got[5].error == "empty" and got[11].error == "empty"
    assert got[6].error is None and got[6].cameo == 1.0
    assert {got[i].error for i in (7, 8, 9)} == {"not numeric"}


def test_extract_risk_cases(spark):
    # Service responses made up for the test.
    responses = [(1, '[{"risk":"high risk"}]'), (2, "[{}]"), (3, "[]"), (4, "oops"),
                 (5, None), (6, '{"status": "error"}'), (7, '["x"]'),
                 (8, '[{"message": "ok", "risk": "low risk"}, 3]')]
    df = spark.createDataFrame(responses, "request_id long, response string")
    got = {r.request_id: (r.risk_result, r.error)
           for r in requests.extract_risk(df, keep=("request_id",)).collect()}
    assert got[1] == ("high risk", None)
    assert got[2] == ("unknown", None)
    assert got[8] == ("low risk", None)
    for i in (3, 4, 5, 6, 7):
        assert got[i] == (None, "unusable response")


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = profile.describe(df, ["v"]).first()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert row["count"] == 4 and row["min"] == 1.0 and row["max"] == 10.0


def test_exact_quantiles_match_numpy_per_group(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([rnd.randint(0, 50), 7]))) for g in "abc" for _ in range(300)]
    rows += [("d", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q1, r.q2) for r in
           quantiles.exact_quantiles(df, ["g"], "v", {"q1": 0.1, "q2": 0.5}).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g])
        assert np.isclose(got[g][0], np.quantile(vals, 0.1))
        assert np.isclose(got[g][1], np.quantile(vals, 0.5))


def test_competition_rank_matches_window_rank(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.5]), rnd.choice([None, 1, 2]))
            for i in range(400)]
    schema = StructType([StructField("id", LongType()), StructField("a", DoubleType()),
                         StructField("b", LongType())])
    df = spark.createDataFrame(rows, schema)
    ours = {r.id: r.rk for r in ranking.competition_rank(df, [("a", True), ("b", False)], "rk")
            .collect()}
    from pyspark.sql import Window
    w = Window.orderBy(F.col("a").desc_nulls_last(), F.col("b").asc_nulls_last())
    ref = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}
    assert ours == ref


def test_head_per_group_keeps_n_rows(spark):
    rows = [("a", i % 3) for i in range(20)] + [("b", 1)]
    df = spark.createDataFrame(rows, "g string, x long")
    out = ranking.head_per_group(df, ["g"], "x", n=6).collect()
    per = {g: sorted(r.x for r in out if r.g == g) for g in "ab"}
    assert per == {"a": [0, 0, 0, 0, 0, 0], "b": [1]}


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    got = {(r.a, r.b): r.r for r in stats.correlation_matrix(df, ["x", "c"]).collect()}
    assert got[("x", "x")] == 1.0
    assert got[("c", "c")] is None and got[("x", "c")] is None


def test_value_counts_keep_empty_string_and_case(spark):
    from riskatlas.operators import aggregates
    schema = StructType([StructField("c", StringType())])
    df = spark.createDataFrame([("us",), ("US",), ("",), (None,), ("US",)], schema)
    got = {(r.value, r.n) for r in aggregates.value_counts(df, ["c"]).collect()}
    assert got == {("us", 1), ("US", 2), ("", 1)}


def test_odd_responses_are_unusable(spark):
    rows = ['["{x"]', '["{\\"risk\\":1}"]', '[{"risk":"high risk"}] junk', '[{"risk":"a"}],[2]', "[]", "{}", None]
    bad = requests.extract_risk(spark.createDataFrame([(r,) for r in rows], "response string")).collect()
    assert {tuple(r) for r in bad} == {(None, "unusable response")}


def test_only_finite_decimals_are_numbers(spark):
    from riskatlas.functions.columns import try_number
    texts = ["1d", "NaN", "Infinity", "1e999", "2f", " 1.5", "-.5e1", "7", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_number("t", "double")).collect()
    assert [r[0] for r in rows] == [None] * 5 + [1.5, -5.0, 7.0, None, None]


def test_correlations_add_up_over_tasks_as_over_one_table(spark):
    import numpy as np
    from riskatlas.operators import stats

    rng = np.random.default_rng(4)
    table = rng.normal(size=(500, 4)) * [1, 50, 1e-3, 1] + [1e6, 0, 3, 0.1]
    table[:, 1] += 20 * (table[:, 0] - 1e6)
    table[:, 3] = 0.1
    absent = rng.random(table.shape) < 0.2
    # Column c is constant wherever e is present, though not over all rows.
    names = ["a", "b", "c", "constant", "e", "never"]
    rows = [[None if gone else float(v) for v, gone in zip(row, out)] for row, out in zip(table, absent)]
    rows = [[*row, float(i) if i % 5 == 0 else None, None] for i, row in enumerate(rows)]
    for row in rows[::5]:
        row[2] = 0.3
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(7)
    got = {(r.a, r.b): r.r for r in stats.correlation_matrix(df, names).collect()}
    assert len(got) == 36
    for (a, b), r in got.items():
        i, j = names.index(a), names.index(b)
        pairs = np.array([(row[i], row[j]) for row in rows if row[i] is not None and row[j] is not None])
        if len(pairs) < 2 or (pairs.min(0) == pairs.max(0)).any():
            assert r is None, (a, b)
        else:
            assert abs(r - np.corrcoef(pairs.T)[0, 1]) < 1e-9, (a, b)
