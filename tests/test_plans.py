"""Physical plans: broadcast joins, pushed filters, pruned scans, no Python in the hot path."""

from __future__ import annotations

import re

from tripstack import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_broadcasts_both_dimensions(spark, sf001):
    plan = _plan(jobs.silver_of(spark, sf001))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_quality_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.silver_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in plan
    assert "GreaterThanOrEqual(passenger_count,1.0)" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(trip_distance,0.0)" in plan


def test_marts_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hourly_demand(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("trip_id" in s or "tip_amount" in s or "total_amount" in s for s in schemas)


def test_top_zones_is_one_take_ordered_step(spark, sf001):
    plan = _plan(jobs.top_revenue_zones(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_payment_rule_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.silver_of(spark, sf001))
    assert "In(payment_type, [1,2,3,4,5,6])" in plan


def test_broadcast_only_below_the_bound(spark, sf001):
    from pyspark.sql import functions as F

    from tripstack.operators.cleaning import bounded_broadcast

    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    with_bound = trips.join(bounded_broadcast(zones, max_rows=1000), F.col("PULocationID") == F.col("LocationID"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over_bound = trips.join(bounded_broadcast(zones, max_rows=10), F.col("PULocationID") == F.col("LocationID"))
        assert "BroadcastHashJoin" in _plan(with_bound)
        assert "BroadcastHashJoin" not in _plan(over_bound)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
