"""Physical plans: pruning and pushdown reach the lake scan, per-group limits
run before the shuffle, and bounded dimensions are broadcast."""

from __future__ import annotations

from riskatlas.plans import profiles, reports


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_needed_columns_with_pushed_filters(spark, sf_tiny):
    df = reports.country_risk_index(spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in df._jdf.queryExecution().toString().splitlines()
            if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, plan
    text = "\n".join(scan)
    assert "action_geo_country_code" in text and "IsNotNull(action_geo_country_code)" in text
    assert "actor_1_name" not in text and "source_url" not in text


def test_per_group_limits_run_before_the_shuffle(spark, sf_tiny):
    assert "WindowGroupLimit" in executed_plan(reports.head_per_group(spark, sf_tiny))
    assert "WindowGroupLimit" in executed_plan(profiles.column_extremes(spark, sf_tiny))


def test_dimensions_are_broadcast(spark, sf_tiny):
    assert "BroadcastHashJoin" in executed_plan(profiles.label_codes(spark, sf_tiny))
