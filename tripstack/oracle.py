"""Reference SQL for the queries whose result SQL can state exactly.

Each statement runs in DuckDB over views named after the tables (``trips``,
``taxi_zones``, ...); statements over cleaned trips are prefixed with the
silver common table expression.  The test suite compares every query with its
statement.
"""

from __future__ import annotations

from tripstack.operators import analytics as A
from tripstack.operators import cleaning as C
from tripstack.operators import fleet as FL
from tripstack.operators import marts as M
from tripstack.operators import quality as Q
from tripstack.operators import reports as R


def over_silver(sql: str) -> str:
    """Prefix a statement over ``silver`` with the silver CTE."""
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return "WITH " + C.SILVER_SQL + ", " + body[4:]
    return "WITH " + C.SILVER_SQL + body


SILVER_QUERIES = {
    "zone_performance": M.ZONE_PERFORMANCE_SQL,
    "dropoff_zone_performance": M.DROPOFF_ZONE_PERFORMANCE_SQL,
    "hourly_demand": M.HOURLY_DEMAND_SQL,
    "payment_analysis": M.PAYMENT_ANALYSIS_SQL,
    "zone_hour_fare_rank": M.ZONE_HOUR_FARE_RANK_SQL,
    "daily_borough_trips": M.DAILY_BOROUGH_TRIPS_SQL,
    "od_matrix": A.OD_MATRIX_SQL,
    "top_od_pairs": A.TOP_OD_PAIRS_SQL,
    "borough_flow": A.BOROUGH_FLOW_SQL,
    "zone_hour_heatmap": A.ZONE_HOUR_HEATMAP_SQL,
    "daily_revenue": A.DAILY_REVENUE_SQL,
    "weekday_hour_demand": A.WEEKDAY_HOUR_DEMAND_SQL,
    "monthly_summary": A.MONTHLY_SUMMARY_SQL,
    "airport_trip_summary": A.AIRPORT_TRIP_SUMMARY_SQL,
    "fare_per_mile_by_zone": A.FARE_PER_MILE_BY_ZONE_SQL,
    "duration_by_hour": A.DURATION_BY_HOUR_SQL,
    "hourly_demand_by_borough": A.HOURLY_DEMAND_BY_BOROUGH_SQL,
    "distance_histogram": A.DISTANCE_HISTOGRAM_SQL,
    "passenger_mix": A.PASSENGER_MIX_SQL,
    "rate_code_summary": A.RATE_CODE_SUMMARY_SQL,
    "payment_share_by_borough": A.PAYMENT_SHARE_BY_BOROUGH_SQL,
    "vendor_monthly": A.VENDOR_MONTHLY_SQL,
    "tip_share_by_hour": A.TIP_SHARE_BY_HOUR_SQL,
    "congestion_fees_by_borough": A.CONGESTION_FEES_BY_BOROUGH_SQL,
    "revenue_rollup": A.REVENUE_ROLLUP_SQL,
    "borough_hour_pivot": A.BOROUGH_HOUR_PIVOT_SQL,
    "zone_rank_in_borough": A.ZONE_RANK_IN_BOROUGH_SQL,
    "daily_change_by_borough": A.DAILY_CHANGE_BY_BOROUGH_SQL,
    "rolling_7day_trips": A.ROLLING_7DAY_TRIPS_SQL,
    "cumulative_revenue": A.CUMULATIVE_REVENUE_SQL,
    "fare_median_by_hour": A.FARE_MEDIAN_BY_HOUR_SQL,
    "taxis_in_use": FL.TAXIS_IN_USE_SQL,
    "shared_ride_potential": FL.SHARED_RIDE_POTENTIAL_SQL,
    "zone_shift_value": FL.ZONE_SHIFT_VALUE_SQL,
    "zone_idle_time": FL.ZONE_IDLE_TIME_SQL,
    "dashboard_from_stored_marts": R.DASHBOARD_PANELS_SQL,
    "demand_curve": R.DEMAND_CURVE_SQL,
    "payment_mix": R.PAYMENT_MIX_SQL,
    "top_revenue_zones": R.TOP_REVENUE_ZONES_SQL,
    "hourly_fare_profile": R.HOURLY_FARE_PROFILE_SQL,
    "hourly_fare_baseline": R.HOURLY_FARE_BASELINE_SQL,
    "page_zone_performance": R.PAGE_ZONE_PERFORMANCE_SQL,
    "page_hourly_demand": R.PAGE_HOURLY_DEMAND_SQL,
    "page_payment_analysis": R.PAGE_PAYMENT_ANALYSIS_SQL,
}

RAW_QUERIES = {
    "quality_rule_funnel": C.QUALITY_RULE_FUNNEL_SQL,
    "quarantine_rejected_trips": C.QUARANTINE_REJECTED_TRIPS_SQL,
    "dedup_trips": Q.DEDUP_TRIPS_SQL,
    "duplicate_trip_report": Q.DUPLICATE_TRIP_REPORT_SQL,
    "null_profile": Q.NULL_PROFILE_SQL,
    "amount_consistency_check": Q.AMOUNT_CONSISTENCY_CHECK_SQL,
    "out_of_period_trips": Q.OUT_OF_PERIOD_TRIPS_SQL,
    "shared_zone_names": Q.SHARED_ZONE_NAMES_SQL,
    "unknown_zone_codes": Q.UNKNOWN_ZONE_CODES_SQL,
    "reversed_amounts_by_payment": Q.REVERSED_AMOUNTS_BY_PAYMENT_SQL,
    "store_forward_share": Q.STORE_FORWARD_SHARE_SQL,
    "ingest_row_count": Q.INGEST_ROW_COUNT_SQL,
    "build_silver": C.BUILD_SILVER_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    out = {name: over_silver(sql) for name, sql in SILVER_QUERIES.items()}
    out.update(RAW_QUERIES)
    return out
