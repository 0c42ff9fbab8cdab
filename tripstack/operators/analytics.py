"""Analytic aggregates over silver: flows, time profiles, mixes and rollups.

All are declarative ``groupBy``/window plans.  Windows only ever run on
already aggregated rows (at most dates x boroughs, or zones x hours), never on
trip rows, so no single task has to hold a skewed key's raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import cents, dollars, duration_minutes

def _trips():
    return F.count(F.lit(1))


def _fare_cents():
    return F.sum(cents("fare_amount"))


def od_counts(silver: DataFrame) -> DataFrame:
    """Trips, fare cents and mean distance per (PU_LocID, DO_LocID) code pair.

    A code has one name, so the names can be keys too; text among the aggregates
    would make Spark sort all trips instead of hashing them.
    """
    return silver.groupBy("PU_LocID", "DO_LocID", "pickup_zone", "dropoff_zone").agg(
        _trips().alias("trips"),
        _fare_cents().alias("fare_cents"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def od_matrix(silver: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, fare revenue and mean distance per zone pair."""
    return od_counts(silver).select(
        "PU_LocID", "DO_LocID", "pickup_zone", "dropoff_zone", "trips",
        dollars("fare_cents").alias("total_fare"), "avg_distance",
    )


def top_od_pairs(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest zone pairs by trips, ties by pickup then dropoff code."""
    return (
        od_counts(silver)
        .orderBy(F.col("trips").desc(), "PU_LocID", "DO_LocID")
        .limit(max(int(k), 0))
        .select("PU_LocID", "DO_LocID", "pickup_zone", "dropoff_zone", "trips")
    )


def borough_flow(silver: DataFrame) -> DataFrame:
    """Trips and fare revenue between each pickup and dropoff borough."""
    return silver.groupBy("pickup_borough", "dropoff_borough").agg(
        _trips().alias("trips"), dollars(_fare_cents()).alias("total_fare")
    )


def zone_hour_heatmap(silver: DataFrame) -> DataFrame:
    """Trips per pickup zone name and hour; absent combinations have no row."""
    return silver.groupBy("pickup_zone", "pickup_hour").agg(_trips().alias("trips"))


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Trips, fare revenue and mean fare per pickup date."""
    return silver.groupBy("pickup_date").agg(
        _trips().alias("trips"), _fare_cents().alias("c")
    ).select("pickup_date", "trips", dollars("c").alias("total_fare"),
             (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"))


def weekday_hour_demand(silver: DataFrame) -> DataFrame:
    """Trips and mean fare per ISO weekday (1 Monday to 7 Sunday) and hour."""
    return (
        silver.withColumn("weekday", (F.weekday("pickup_date") + 1).cast("int"))
        .groupBy("weekday", "pickup_hour")
        .agg(_trips().alias("trips"), _fare_cents().alias("c"))
        .select("weekday", "pickup_hour", "trips", (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"))
    )


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per calendar month of pickup."""
    return (
        silver.groupBy("year", "month")
        .agg(_trips().alias("trips"), _fare_cents().alias("c"), F.avg("trip_distance").alias("avg_distance"))
        .select("year", "month", "trips", dollars("c").alias("total_fare"),
                (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"), "avg_distance")
    )


def airport_trip_summary(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance starting or ending at each airport zone.

    Each trip is expanded into its pickup and dropoff role (two rows, inside
    the same codegen stage), then matched with the bounded list of airport
    zones in a broadcast join, so a trip between two airports counts in both.
    """
    airports = F.broadcast(
        zones.where(F.col("service_zone").isin("Airports", "Airfield"))
        .select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"))
    )
    roles = silver.select(
        F.explode(
            F.array(
                F.struct(F.col("PU_LocID").alias("location_id"), F.lit("pickup").alias("direction")),
                F.struct(F.col("DO_LocID").alias("location_id"), F.lit("dropoff").alias("direction")),
            )
        ).alias("r"),
        "fare_amount",
        "trip_distance",
    ).select("r.location_id", "r.direction", "fare_amount", "trip_distance")
    return (
        roles.join(airports, "location_id")
        .groupBy("location_id", "zone", "direction")
        .agg(_trips().alias("trips"), _fare_cents().alias("c"),
             F.avg("trip_distance").alias("avg_distance"))
        .select("location_id", "zone", "direction", "trips",
                (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"), "avg_distance")
    )


def fare_per_mile_by_zone(silver: DataFrame) -> DataFrame:
    """Fare revenue per mile driven per pickup zone name (a ratio of sums)."""
    return (
        silver.groupBy("pickup_zone")
        .agg(_trips().alias("trips"), _fare_cents().alias("c"), F.sum("trip_distance").alias("total_miles"))
        .select("pickup_zone", "trips", dollars("c").alias("total_fare"), "total_miles",
                (dollars("c") / F.col("total_miles")).alias("fare_per_mile"))
    )


def duration_by_hour(silver: DataFrame) -> DataFrame:
    """Mean and longest trip duration in minutes per pickup hour."""
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return silver.groupBy("pickup_hour").agg(
        _trips().alias("trips"), F.avg(minutes).alias("avg_minutes"), F.max(minutes).alias("max_minutes")
    )


def hourly_demand_by_borough(silver: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup borough and hour."""
    return (
        silver.groupBy("pickup_borough", "pickup_hour")
        .agg(_trips().alias("total_trips"), _fare_cents().alias("c"))
        .select("pickup_borough", "pickup_hour", "total_trips",
                (F.col("c") / F.col("total_trips") / 100.0).alias("avg_fare"))
    )


def distance_histogram(silver: DataFrame, top_band: int = 50) -> DataFrame:
    """Trips and revenue per one-mile distance band; the last band is open-ended."""
    band = F.when(F.col("trip_distance") >= top_band, F.lit(top_band)).otherwise(
        F.floor("trip_distance")
    ).cast("int")
    return (
        silver.groupBy(band.alias("band"))
        .agg(_trips().alias("trips"), _fare_cents().alias("c"))
        .select("band", "trips", dollars("c").alias("total_fare"),
                (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"))
    )


def passenger_mix(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and share of all trips per passenger count."""
    per = (
        silver.groupBy(F.col("passenger_count").cast("int").alias("passengers"))
        .agg(_trips().alias("trips"), _fare_cents().alias("c"))
    )
    # The window spans the aggregated rows only (at most six passenger counts).
    total = F.sum("trips").over(Window.partitionBy())
    return per.select("passengers", "trips", (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"),
                      (F.col("trips") / total).alias("share"))


def rate_code_summary(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per rate code; null is its own row."""
    return (
        silver.groupBy(F.col("RatecodeID").cast("int").alias("rate_code"))
        .agg(_trips().alias("trips"), _fare_cents().alias("c"), F.avg("trip_distance").alias("avg_distance"))
        .select("rate_code", "trips", (F.col("c") / F.col("trips") / 100.0).alias("avg_fare"), "avg_distance")
    )


def payment_share_by_borough(silver: DataFrame) -> DataFrame:
    """Share of each payment label among the trips of each pickup borough."""
    per = silver.groupBy("pickup_borough", "payment_method").agg(_trips().alias("trips"))
    borough_total = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return per.select("pickup_borough", "payment_method", "trips", (F.col("trips") / borough_total).alias("share"))


def vendor_monthly(silver: DataFrame) -> DataFrame:
    """Cleaned trips and fare revenue per meter vendor and pickup month."""
    return silver.groupBy("VendorID", "year", "month").agg(
        _trips().alias("trips"), dollars(_fare_cents()).alias("total_fare")
    )


def tip_share_by_hour(silver: DataFrame) -> DataFrame:
    """Tip rate of card-paid trips per hour: tips over fares, and tipped trips."""
    card = silver.where(F.col("payment_method") == "Credit card")
    return (
        card.groupBy("pickup_hour")
        .agg(_trips().alias("trips"), F.count_if(F.col("tip_amount") > 0).alias("tipped"),
             F.sum(cents("tip_amount")).alias("tip_c"), _fare_cents().alias("fare_c"))
        .select("pickup_hour", "trips", "tipped", (F.col("tip_c") / F.col("fare_c")).alias("tip_rate"))
    )


def congestion_fees_by_borough(silver: DataFrame) -> DataFrame:
    """Congestion surcharge collected per pickup borough and month."""
    return (
        silver.groupBy("pickup_borough", "year", "month")
        .agg(_trips().alias("trips"), F.count_if(F.col("congestion_surcharge") > 0).alias("charged"),
             F.sum(cents("congestion_surcharge")).alias("s"))
        .select("pickup_borough", "year", "month", "trips", "charged",
                dollars(F.coalesce(F.col("s"), F.lit(0))).alias("surcharge_total"))
    )


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Trips and revenue per zone, per borough and in total, in one result.

    Aggregates to zones first, then rolls the small zone table up, so the
    grouping-set expansion runs on zone rows rather than trip rows.
    """
    zones = silver.groupBy("pickup_borough", "pickup_zone").agg(
        _trips().alias("n"), _fare_cents().alias("c")
    )
    rolled = zones.rollup("pickup_borough", "pickup_zone").agg(
        F.sum("n").alias("trips"), F.sum("c").alias("c"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "zone").when(F.col("g") == 1, "borough").otherwise("total")
    return rolled.select(level.alias("level"), "pickup_borough", "pickup_zone",
                         F.col("trips").cast("long").alias("trips"), dollars("c").alias("total_fare"))


def borough_hour_pivot(silver: DataFrame) -> DataFrame:
    """One row per pickup borough with its trip count in each hour h00 to h23."""
    return silver.groupBy("pickup_borough").agg(
        *[F.count_if(F.col("pickup_hour") == h).alias(f"h{h:02d}") for h in range(24)]
    )


def zone_rank_in_borough(zone_perf: DataFrame) -> DataFrame:
    """Rank zones by fare revenue inside their borough (ties share, gaps follow).

    Expects zone totals with exact ``revenue_cents``.
    """
    w = Window.partitionBy("pickup_borough").orderBy(F.col("revenue_cents").desc())
    return zone_perf.select(
        "pickup_borough", "pickup_zone", dollars("revenue_cents").alias("total_revenue"),
        F.rank().over(w).cast("int").alias("revenue_rank"),
    )


def daily_change_by_borough(daily: DataFrame) -> DataFrame:
    """Day-over-day change in trips per borough, against its previous active date."""
    w = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    prev = F.lag("nb_courses").over(w)
    return daily.select("pickup_borough", "pickup_date", "nb_courses",
                        prev.alias("prev_trips"), (F.col("nb_courses") - prev).alias("change"))


def rolling_7day_trips(daily: DataFrame) -> DataFrame:
    """Trips per borough over the seven calendar days ending on each active date."""
    w = (Window.partitionBy("pickup_borough").orderBy(F.unix_date("pickup_date"))
         .rangeBetween(-6, 0))
    return daily.select("pickup_borough", "pickup_date", "nb_courses",
                        F.sum("nb_courses").over(w).alias("trips_7d"))


def cumulative_revenue(silver: DataFrame) -> DataFrame:
    """Fare revenue per pickup date and its running total from the first date.

    The running sum is a window over the per-date totals (one row per date),
    summed in exact cents.
    """
    daily = silver.groupBy("pickup_date").agg(_fare_cents().alias("c"))
    w = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("pickup_date", dollars("c").alias("total_fare"),
                        dollars(F.sum("c").over(w)).alias("running_fare"))


def fare_median_by_hour(silver: DataFrame) -> DataFrame:
    """Exact median (mean of the middle pair when even) and nearest-rank p90 fare.

    ``percentile`` interpolates at position (n - 1) / 2, which is the middle
    value or the mean of the two middle values; ``percentile_disc(0.9)`` is
    the value at position ceil(0.9 n).  Both aggregate a value-to-count map,
    so their buffers grow with distinct fares, not with trips.
    """
    return silver.groupBy("pickup_hour").agg(
        _trips().alias("trips"),
        F.percentile("fare_amount", F.lit(0.5)).alias("median_fare"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY fare_amount)").alias("p90_fare"),
    )


OD_MATRIX_SQL = """
SELECT PU_LocID, DO_LocID, any_value(pickup_zone) AS pickup_zone, any_value(dropoff_zone) AS dropoff_zone,
       count(*) AS trips, sum(fare_amount) AS total_fare, avg(trip_distance) AS avg_distance
FROM silver GROUP BY PU_LocID, DO_LocID
"""

TOP_OD_PAIRS_SQL = """
SELECT PU_LocID, DO_LocID, any_value(pickup_zone) AS pickup_zone, any_value(dropoff_zone) AS dropoff_zone,
       count(*) AS trips
FROM silver GROUP BY PU_LocID, DO_LocID ORDER BY trips DESC, PU_LocID, DO_LocID LIMIT 20
"""

BOROUGH_FLOW_SQL = """
SELECT pickup_borough, dropoff_borough, count(*) AS trips, sum(fare_amount) AS total_fare
FROM silver GROUP BY pickup_borough, dropoff_borough
"""

ZONE_HOUR_HEATMAP_SQL = """
SELECT pickup_zone, pickup_hour, count(*) AS trips FROM silver GROUP BY pickup_zone, pickup_hour
"""

DAILY_REVENUE_SQL = """
SELECT pickup_date, count(*) AS trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM silver GROUP BY pickup_date
"""

WEEKDAY_HOUR_DEMAND_SQL = """
SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, pickup_hour, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM silver GROUP BY 1, 2
"""

MONTHLY_SUMMARY_SQL = """
SELECT year, month, count(*) AS trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM silver GROUP BY year, month
"""

AIRPORT_TRIP_SUMMARY_SQL = """
WITH airports AS (SELECT LocationID, Zone FROM taxi_zones WHERE service_zone IN ('Airports', 'Airfield')),
roles AS (
    SELECT PU_LocID AS location_id, 'pickup' AS direction, fare_amount, trip_distance FROM silver
    UNION ALL
    SELECT DO_LocID, 'dropoff', fare_amount, trip_distance FROM silver
)
SELECT r.location_id, a.Zone AS zone, r.direction, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM roles r JOIN airports a ON r.location_id = a.LocationID
GROUP BY r.location_id, a.Zone, r.direction
"""

FARE_PER_MILE_BY_ZONE_SQL = """
SELECT pickup_zone, count(*) AS trips, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM silver GROUP BY pickup_zone
"""

DURATION_BY_HOUR_SQL = """
SELECT pickup_hour, count(*) AS trips,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS avg_minutes,
       max(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS max_minutes
FROM silver GROUP BY pickup_hour
"""

HOURLY_DEMAND_BY_BOROUGH_SQL = """
SELECT pickup_borough, pickup_hour, count(*) AS total_trips, avg(fare_amount) AS avg_fare
FROM silver GROUP BY pickup_borough, pickup_hour
"""

DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_distance >= 50 THEN 50 ELSE floor(trip_distance) END AS INTEGER) AS band,
       count(*) AS trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM silver GROUP BY 1
"""

PASSENGER_MIX_SQL = """
SELECT CAST(passenger_count AS INTEGER) AS passengers, count(*) AS trips, avg(fare_amount) AS avg_fare,
       count(*) / (SELECT count(*) FROM silver) AS share
FROM silver GROUP BY 1
"""

RATE_CODE_SUMMARY_SQL = """
SELECT CAST(RatecodeID AS INTEGER) AS rate_code, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1
"""

PAYMENT_SHARE_BY_BOROUGH_SQL = """
SELECT pickup_borough, payment_method, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share
FROM silver GROUP BY pickup_borough, payment_method
"""

VENDOR_MONTHLY_SQL = """
SELECT VendorID, year, month, count(*) AS trips, sum(fare_amount) AS total_fare
FROM silver GROUP BY VendorID, year, month
"""

TIP_SHARE_BY_HOUR_SQL = """
SELECT pickup_hour, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM silver WHERE payment_method = 'Credit card' GROUP BY pickup_hour
"""

CONGESTION_FEES_BY_BOROUGH_SQL = """
SELECT pickup_borough, year, month, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
       coalesce(sum(congestion_surcharge), 0) AS surcharge_total
FROM silver GROUP BY pickup_borough, year, month
"""

REVENUE_ROLLUP_SQL = """
SELECT CASE WHEN grouping(pickup_borough, pickup_zone) = 0 THEN 'zone'
            WHEN grouping(pickup_borough, pickup_zone) = 1 THEN 'borough' ELSE 'total' END AS level,
       pickup_borough, pickup_zone, count(*) AS trips, sum(fare_amount) AS total_fare
FROM silver GROUP BY ROLLUP (pickup_borough, pickup_zone)
"""

BOROUGH_HOUR_PIVOT_SQL = "SELECT pickup_borough, " + ", ".join(
    f"count(*) FILTER (WHERE pickup_hour = {h}) AS h{h:02d}" for h in range(24)
) + " FROM silver GROUP BY pickup_borough"

ZONE_RANK_IN_BOROUGH_SQL = """
SELECT pickup_borough, pickup_zone, sum(fare_amount) AS total_revenue,
       CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY sum(round(fare_amount * 100)) DESC) AS INTEGER)
         AS revenue_rank
FROM silver GROUP BY pickup_borough, pickup_zone
"""

DAILY_CHANGE_BY_BOROUGH_SQL = """
WITH d AS (SELECT pickup_date, pickup_borough, count(*) AS nb_courses FROM silver GROUP BY 1, 2)
SELECT pickup_borough, pickup_date, nb_courses,
       lag(nb_courses) OVER (PARTITION BY pickup_borough ORDER BY pickup_date) AS prev_trips,
       nb_courses - lag(nb_courses) OVER (PARTITION BY pickup_borough ORDER BY pickup_date) AS change
FROM d
"""

ROLLING_7DAY_TRIPS_SQL = """
WITH d AS (SELECT pickup_date, pickup_borough, count(*) AS nb_courses FROM silver GROUP BY 1, 2)
SELECT a.pickup_borough, a.pickup_date, a.nb_courses, sum(b.nb_courses) AS trips_7d
FROM d a JOIN d b ON a.pickup_borough = b.pickup_borough
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_borough, a.pickup_date, a.nb_courses
"""

CUMULATIVE_REVENUE_SQL = """
WITH d AS (SELECT pickup_date, sum(fare_amount) AS total_fare,
                  sum(CAST(round(fare_amount * 100) AS BIGINT)) AS c FROM silver GROUP BY 1)
SELECT pickup_date, total_fare, sum(c) OVER (ORDER BY pickup_date) / 100.0 AS running_fare FROM d
"""

FARE_MEDIAN_BY_HOUR_SQL = """
SELECT pickup_hour, count(*) AS trips, median(fare_amount) AS median_fare,
       list_sort(list(fare_amount))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90_fare
FROM silver GROUP BY pickup_hour
"""
