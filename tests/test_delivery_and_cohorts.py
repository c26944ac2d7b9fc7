"""Delivery, routes and cohorts against SQL on clean and dirty tables."""

from __future__ import annotations

import pytest

from orderlens import runners
from orderlens.plans import check_sql
from tests.helpers import assert_same_rows

JOBS = {
    "delivery_performance": check_sql.DELIVERY_PERFORMANCE_SQL,
    "shipping_routes": check_sql.SHIPPING_ROUTES_SQL,
    "cohort_retention": check_sql.COHORT_RETENTION_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, folder, job):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(runners, job)(spark, source), source, JOBS[job]) > 10
