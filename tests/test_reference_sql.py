"""Every job with reference SQL returns exactly what the SQL computes.

Runs over the sf0.01 tables and the odd tables (nulls, repeats, faults).
"""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from tracklake.plans import analytics, daily, export, insights, landing, maintenance, refresh, reports
from tracklake.plans.reference import reference_names, reference_sql
from tracklake.streaming import jobs as streams

MODULES = (daily, landing, reports, export, maintenance, refresh, analytics, insights, streams)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(spark, request, name, which):
    lake_dir = request.getfixturevalue(which)
    df = job(name)(spark, lake_dir)
    got = spark_rows(df)
    want = duck_rows(duck(lake_dir), reference_sql(name))
    assert len(got) == len(want), diff(got, want)
    assert got == want, diff(got, want)
