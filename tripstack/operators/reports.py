"""Dashboard and API reads over the marts: pages, charts, top-k and display text.

Pages sort on a total order (every mart has a unique key in its sort) so
consecutive pages rebuild the mart exactly; Spark plans ``orderBy`` followed by
``offset``/``limit`` as one take-ordered step that keeps only
``skip + limit`` rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import cents, format_grouped, round_half_even_2


def page(ordered: DataFrame, skip: int = 0, limit: int = 10) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + limit`` of an ordered frame.

    A negative skip acts as 0, a negative limit means no limit, and a limit of
    0 or a skip at or past the end gives no rows.
    """
    skip = max(int(skip), 0)
    limit = int(limit)
    out = ordered.offset(skip) if skip else ordered
    if limit >= 0:
        out = out.limit(limit)
    return out


def demand_curve(hourly: DataFrame) -> DataFrame:
    """Trips per hour of day for the demand chart, in hour order."""
    return hourly.orderBy("pickup_hour").select("pickup_hour", "total_trips").limit(24)


def payment_mix(payments: DataFrame, n: int = 10) -> DataFrame:
    """Trips per payment label for the payment chart, counts not shares."""
    return (
        payments.orderBy(F.col("total_trips").desc(), "payment_method")
        .limit(n)
        .select("payment_method", "total_trips")
    )


def top_revenue_zones(zone_ordered: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the highest revenue, in zone performance order.

    Expects zone totals with exact ``revenue_cents``; the sort and the limit
    plan as a single take-ordered step.
    """
    return (
        zone_ordered.orderBy(F.col("revenue_cents").desc(), "pickup_borough", "pickup_zone")
        .limit(max(int(k), 0))
        .select(
            (F.col("revenue_cents") / 100.0).alias("total_revenue"),
            "pickup_zone",
            "total_trips",
        )
    )


def top_zones_display(top: DataFrame) -> DataFrame:
    """Top zones as display text with thousands grouped by spaces."""
    return top.select(
        format_grouped("total_revenue", 2).alias("revenue_text"),
        "pickup_zone",
        format_grouped("total_trips", 0).alias("trips_text"),
    )


def hourly_fare_profile(hourly: DataFrame) -> DataFrame:
    """Rounded mean fare per hour beside the baseline (mean of the rounded means).

    The baseline is a window over the hourly mart rows (at most 24), not over
    trips, and is not rounded again.
    """
    rounded = round_half_even_2("avg_fare")
    return (
        hourly.select("pickup_hour", rounded.alias("avg_fare"))
        .withColumn("baseline", F.avg("avg_fare").over(Window.partitionBy()))
        .orderBy("pickup_hour")
    )


def hourly_fare_baseline(hourly: DataFrame) -> DataFrame:
    """Unweighted mean of the hourly mean fares, each rounded to 2 places first.

    Null when there are no hours.
    """
    return hourly.agg(F.avg(round_half_even_2("avg_fare")).alias("baseline"))


def marts_in_one(zones: DataFrame, hourly: DataFrame, payments: DataFrame) -> DataFrame:
    """All rows of the three marts in the same columns, to compare or export them together."""
    none, revenue = F.lit(""), F.col("total_revenue")
    marts = [
        ("zone_performance", zones, F.col("pickup_borough"), "pickup_zone", revenue),
        ("hourly_demand", hourly, none, "pickup_hour", F.lit(None).cast("double")),
        ("payment_analysis", payments, none, "payment_method", revenue),
    ]
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("mart"), borough.alias("borough"), F.col(label).cast("string").alias("label"), "total_trips", "avg_fare", total.alias("total_revenue"))
        for name, rows, borough, label, total in marts
    ))


def dashboard_panels(zones: DataFrame, hourly: DataFrame, payments: DataFrame) -> DataFrame:
    """The rows of all four dashboard panels from the three marts, numbered in panel order.

    Columns that a panel does not use are null, and a panel whose mart is empty has no
    rows.  The numbering sorts the few rows of one panel at a time.
    """
    revenue = [F.col("revenue_cents").desc(), "pickup_borough", "pickup_zone"]
    top = zones.withColumn("revenue_cents", cents("total_revenue")).orderBy(*revenue).limit(10)
    hour, busiest = ["pickup_hour"], [F.col("total_trips").desc(), "payment_method"]
    panels = [
        ("demand_curve", demand_curve(hourly), hour, {"label": "pickup_hour", "trips": "total_trips"}),
        ("payment_mix", payment_mix(payments), busiest, {"label": "payment_method", "trips": "total_trips"}),
        ("top_revenue_zones", top, revenue, {"label": "pickup_zone", "trips": "total_trips", "amount": "total_revenue"}),
        ("hourly_fare_profile", hourly_fare_profile(hourly), hour, {"label": "pickup_hour", "amount": "avg_fare", "baseline": "baseline"}),
    ]
    types = {"label": "string", "trips": "long", "amount": "double", "baseline": "double"}
    parts = [
        rows.select(
            F.lit(panel).alias("panel"), F.row_number().over(Window.orderBy(*order)).alias("position"),
            *[(F.col(source[c]) if c in source else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
        )
        for panel, rows, order, source in panels
    ]
    return reduce(DataFrame.unionByName, parts)


DEMAND_CURVE_SQL = """
SELECT pickup_hour, count(*) AS total_trips FROM silver GROUP BY pickup_hour ORDER BY pickup_hour
"""

PAYMENT_MIX_SQL = """
SELECT payment_method, count(*) AS total_trips FROM silver GROUP BY payment_method
ORDER BY total_trips DESC, payment_method LIMIT 10
"""

TOP_REVENUE_ZONES_SQL = """
SELECT sum(fare_amount) AS total_revenue, pickup_zone, count(*) AS total_trips
FROM silver GROUP BY pickup_borough, pickup_zone
ORDER BY sum(round(fare_amount * 100)) DESC, pickup_borough, pickup_zone LIMIT 10
"""

HOURLY_FARE_PROFILE_SQL = """
WITH h AS (SELECT pickup_hour, round_even(avg(fare_amount) * 100, 0) / 100 AS avg_fare
           FROM silver GROUP BY pickup_hour)
SELECT pickup_hour, avg_fare, avg(avg_fare) OVER () AS baseline FROM h ORDER BY pickup_hour
"""

HOURLY_FARE_BASELINE_SQL = """
SELECT avg(avg_fare) AS baseline FROM (
    SELECT round_even(avg(fare_amount) * 100, 0) / 100 AS avg_fare FROM silver GROUP BY pickup_hour
)
"""

PAGE_ZONE_PERFORMANCE_SQL = """
SELECT pickup_borough, pickup_zone, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue
FROM silver GROUP BY pickup_borough, pickup_zone
ORDER BY sum(round(fare_amount * 100)) DESC, pickup_borough, pickup_zone LIMIT 10
"""

PAGE_HOURLY_DEMAND_SQL = """
SELECT pickup_hour, count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM silver GROUP BY pickup_hour ORDER BY pickup_hour LIMIT 10
"""

PAGE_PAYMENT_ANALYSIS_SQL = """
SELECT payment_method, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue
FROM silver GROUP BY payment_method ORDER BY total_trips DESC, payment_method LIMIT 10
"""

DASHBOARD_PANELS_SQL = f"""
SELECT 'demand_curve' AS panel, CAST(row_number() OVER (ORDER BY pickup_hour) AS INTEGER) AS position,
       CAST(pickup_hour AS VARCHAR) AS label, total_trips AS trips,
       CAST(NULL AS DOUBLE) AS amount, CAST(NULL AS DOUBLE) AS baseline
FROM ({DEMAND_CURVE_SQL})
UNION ALL
SELECT 'payment_mix', row_number() OVER (ORDER BY total_trips DESC, payment_method), payment_method, total_trips, NULL, NULL
FROM ({PAYMENT_MIX_SQL})
UNION ALL
SELECT 'top_revenue_zones', row_number() OVER (), pickup_zone, total_trips, total_revenue, NULL
FROM ({TOP_REVENUE_ZONES_SQL})
UNION ALL
SELECT 'hourly_fare_profile', row_number() OVER (ORDER BY pickup_hour), CAST(pickup_hour AS VARCHAR), NULL, avg_fare, baseline
FROM ({HOURLY_FARE_PROFILE_SQL})
"""

MARTS_IN_ONE_SQL = """
SELECT 'zone_performance' AS mart, pickup_borough AS borough, pickup_zone AS label, count(*) AS total_trips,
       avg(fare_amount) AS avg_fare, sum(fare_amount) AS total_revenue
FROM silver GROUP BY pickup_borough, pickup_zone
UNION ALL
SELECT 'hourly_demand', '', CAST(pickup_hour AS VARCHAR), count(*), avg(fare_amount), NULL FROM silver GROUP BY pickup_hour
UNION ALL
SELECT 'payment_analysis', '', payment_method, count(*), avg(fare_amount), sum(fare_amount) FROM silver GROUP BY payment_method
"""
