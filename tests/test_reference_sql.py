"""Every query with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.rowcompare import duck_rows, same_rows
from tripstack import jobs
from tripstack.oracle import reference_sql

ORDERED = {
    "zone_performance", "dropoff_zone_performance", "hourly_demand", "payment_analysis",
    "top_od_pairs", "demand_curve", "payment_mix", "top_revenue_zones", "hourly_fare_profile",
    "page_zone_performance", "page_hourly_demand", "page_payment_analysis",
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duck_rows(data_dir, reference_sql()[name])
    assert df.columns == cols
    problem = same_rows(rows, ref, ordered=name in ORDERED)
    assert problem is None, problem
