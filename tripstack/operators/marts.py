"""Gold marts and the two silver summaries.

Every aggregate keeps fares as exact cents (``revenue_cents``) until the last
projection: sums are then independent of how partial aggregates meet, and
orderings and ranks on revenue compare exact integers.  Spark plans each
``groupBy`` as a partial aggregate on every task followed by one shuffle of
at most (keys x tasks) rows, so skewed keys are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import cents, dollars


def fare_totals(rows: DataFrame):
    """Aggregates shared by the marts: trips and fare cents of a group of trips or of :func:`daily_parts`."""
    if "revenue_cents" in rows.columns:
        return [F.sum("total_trips").alias("total_trips"), F.sum("revenue_cents").alias("revenue_cents")]
    return [F.count(F.lit(1)).alias("total_trips"), F.sum(cents("fare_amount")).alias("revenue_cents")]


def _avg(n="total_trips", c="revenue_cents"):
    return (F.col(c) / F.col(n) / 100.0).alias("avg_fare")


def zone_totals(silver: DataFrame) -> DataFrame:
    """Trips and fare cents per (pickup_borough, pickup_zone) name pair."""
    return silver.groupBy("pickup_borough", "pickup_zone").agg(*fare_totals(silver))


def zone_performance_ordered(silver: DataFrame) -> DataFrame:
    """Zone totals in mart order, keeping the exact cents column for later steps."""
    return zone_totals(silver).orderBy(
        F.col("revenue_cents").desc(), F.col("pickup_borough").asc(), F.col("pickup_zone").asc()
    )


def zone_performance(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and fare revenue per pickup borough and zone name.

    Ordered by revenue descending, then borough and zone ascending; zones that
    share both names form one row.  Only ``fare_amount`` counts as revenue.
    """
    return zone_performance_ordered(silver).select(
        "pickup_borough",
        "pickup_zone",
        "total_trips",
        _avg(),
        dollars("revenue_cents").alias("total_revenue"),
    )


def dropoff_zone_performance(silver: DataFrame) -> DataFrame:
    """The destination side of zone performance, per dropoff borough and zone name."""
    return (
        silver.groupBy("dropoff_borough", "dropoff_zone")
        .agg(*fare_totals(silver))
        .orderBy(F.col("revenue_cents").desc(), "dropoff_borough", "dropoff_zone")
        .select(
            "dropoff_borough",
            "dropoff_zone",
            "total_trips",
            _avg(),
            dollars("revenue_cents").alias("total_revenue"),
        )
    )


def hourly_demand(silver: DataFrame) -> DataFrame:
    """Trips and mean fare per hour of day over all dates, in hour order."""
    return (
        silver.groupBy("pickup_hour")
        .agg(*fare_totals(silver))
        .orderBy("pickup_hour")
        .select("pickup_hour", "total_trips", _avg())
    )


def payment_analysis(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and fare revenue per payment label, busiest first."""
    return (
        silver.groupBy("payment_method")
        .agg(*fare_totals(silver))
        .orderBy(F.col("total_trips").desc(), "payment_method")
        .select(
            "payment_method",
            "total_trips",
            _avg(),
            dollars("revenue_cents").alias("total_revenue"),
        )
    )


MARTS = {
    "zone_performance": (zone_performance, ["pickup_borough", "pickup_zone"]),
    "hourly_demand": (hourly_demand, ["pickup_hour"]),
    "payment_analysis": (payment_analysis, ["payment_method"]),
}


def daily_parts(silver: DataFrame) -> DataFrame:
    """Trips and fare cents per pickup date for every group of the three marts, in one scan.

    A mart is the sum of its parts, so a day that changes costs a scan of that day only.
    There are at most as many rows as days times groups, however many trips there are.
    """
    keys = [key for _, own in MARTS.values() for key in own]
    sets = [["pickup_date", *own] for _, own in MARTS.values()]
    grouped = silver.groupingSets(sets, "pickup_date", *keys).agg(*fare_totals(silver), F.grouping_id().alias("others"))
    # The bits of the grouping id mark, first key first, what a row is not grouped by.
    mart = F.lit(None).cast("string")
    for name, (_, own) in MARTS.items():
        mart = F.when(F.col("others") == sum(1 << i for i, key in enumerate(reversed(keys)) if key not in own), F.lit(name)).otherwise(mart)
    return grouped.select("pickup_date", mart.alias("mart"), *keys, "total_trips", "revenue_cents")


def mart_of_parts(parts: DataFrame, name: str) -> DataFrame:
    """One of the three marts from its daily parts."""
    return MARTS[name][0](parts.where(F.col("mart") == name))


def zone_hour_fare_rank(silver: DataFrame) -> DataFrame:
    """Mean fare per zone name and hour, with the hours ranked inside each zone.

    The rank is 1 plus the number of hours of the zone with a strictly higher
    mean, so ties share a rank and leave a gap.  Means are compared as the
    correctly rounded double of cents over trips, so equal fractions tie.
    The window runs after aggregation, on at most zones x 24 rows.
    """
    per_hour = silver.groupBy("pickup_zone", "pickup_hour").agg(*fare_totals(silver))
    mean_cents = F.col("revenue_cents") / F.col("total_trips")
    w = Window.partitionBy("pickup_zone").orderBy(mean_cents.desc())
    return per_hour.select(
        "pickup_zone",
        "pickup_hour",
        (mean_cents / 100.0).alias("revenu_moyen"),
        F.rank().over(w).cast("int").alias("rang_rentabilite"),
    )


def daily_borough_trips(silver: DataFrame) -> DataFrame:
    """Cleaned trips per pickup date and pickup borough."""
    return silver.groupBy("pickup_date", "pickup_borough").agg(F.count(F.lit(1)).alias("nb_courses"))


# Reference SQL (DuckDB, over the silver CTE) for the marts.
ZONE_PERFORMANCE_SQL = """
SELECT pickup_borough, pickup_zone, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue
FROM silver GROUP BY pickup_borough, pickup_zone
ORDER BY sum(round(fare_amount * 100)) DESC, pickup_borough, pickup_zone
"""

DROPOFF_ZONE_PERFORMANCE_SQL = """
SELECT dropoff_borough, dropoff_zone, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue
FROM silver GROUP BY dropoff_borough, dropoff_zone
ORDER BY sum(round(fare_amount * 100)) DESC, dropoff_borough, dropoff_zone
"""

HOURLY_DEMAND_SQL = """
SELECT pickup_hour, count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM silver GROUP BY pickup_hour ORDER BY pickup_hour
"""

PAYMENT_ANALYSIS_SQL = """
SELECT payment_method, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) AS total_revenue
FROM silver GROUP BY payment_method ORDER BY total_trips DESC, payment_method
"""

ZONE_HOUR_FARE_RANK_SQL = """
SELECT pickup_zone, pickup_hour, revenu_moyen,
       CAST(rank() OVER (PARTITION BY pickup_zone ORDER BY mean_cents DESC) AS INTEGER) AS rang_rentabilite
FROM (
    SELECT pickup_zone, pickup_hour, avg(fare_amount) AS revenu_moyen,
           sum(CAST(round(fare_amount * 100) AS BIGINT)) / count(*) AS mean_cents
    FROM silver GROUP BY pickup_zone, pickup_hour
)
"""

DAILY_BOROUGH_TRIPS_SQL = """
SELECT pickup_date, pickup_borough, count(*) AS nb_courses
FROM silver GROUP BY pickup_date, pickup_borough
"""
