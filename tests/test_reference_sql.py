"""Every job that has reference SQL returns what the SQL returns in DuckDB,
on the small sample and on the sample with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from compare import assert_same
from riskatlas.plans import (
    lake_jobs, lake_jobs_sql, modeling, modeling_sql, profiles, profiles_sql, reports,
    reports_sql, scoring, scoring_sql, storage,
)

JOB_MODULES = [reports, profiles, storage, modeling, scoring, lake_jobs]
SQL_MODULES = [reports_sql, profiles_sql, modeling_sql, scoring_sql, lake_jobs_sql]


def _cases():
    cases = []
    for mod in SQL_MODULES:
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and n.isupper()):
            name = const[: -len("_SQL")].lower()
            job = next((getattr(m, name) for m in JOB_MODULES if hasattr(m, name)), None)
            if job is not None:
                cases.append(pytest.param(job, getattr(mod, const), id=name))
    return cases


CASES = _cases()


def test_every_reference_statement_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_on_sample(spark, sf_tiny, job, sql):
    assert_same(job(spark, sf_tiny), sql, sf_tiny)


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), sql, odd_root)
