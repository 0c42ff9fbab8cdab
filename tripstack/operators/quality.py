"""Data-quality checks on raw trip records and the zone lookup.

These read landed records before cleaning, so they see repeats, nulls, NaN,
stray dates and unknown codes.  Each is one scan with partial aggregation; the
only joins are against the bounded zone lookup, broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.functions import cents, dollars
from tripstack.operators.cleaning import bounded_broadcast
from tripstack.schemas import TRIP_COLUMNS, TRIPS_SCHEMA


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per group of identical records (null equals null, NaN equals NaN).

    ``dropDuplicates`` is an aggregate on all columns: every task removes its
    local copies before the shuffle, so even a record repeated on a third of
    the rows sends one row per task.  Idempotent on its own output.
    """
    return trips.select(TRIP_COLUMNS).dropDuplicates()


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """trip_ids that occur on more than one row, with their number of copies."""
    return (
        trips.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def null_profile(trips: DataFrame) -> DataFrame:
    """Nulls and NaN per trip column, from one aggregate over the batch."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in TRIPS_SCHEMA.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{f.name}"))
    counts = trips.agg(*aggs)
    pairs = ", ".join(f"'{c}', `n_{c}`, `x_{c}`" for c in TRIP_COLUMNS)
    return counts.selectExpr(
        f"stack({len(TRIP_COLUMNS)}, {pairs}) AS (column_name, null_count, nan_count)", "total_rows"
    ).select("column_name", "total_rows", F.col("null_count").cast("long"), F.col("nan_count").cast("long"))


# Fare components whose sum should equal total_amount; the last two may be null.
AMOUNT_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee",
]
NULLABLE_COMPONENTS = {"congestion_surcharge", "Airport_fee"}


def amount_consistency_check(trips: DataFrame) -> DataFrame:
    """Raw trips whose total differs from the sum of its parts by a cent or more.

    Compared in exact cents; a NaN anywhere flags the row with a null
    difference.
    """
    amounts = ["total_amount"] + AMOUNT_COMPONENTS

    def part(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if c in NULLABLE_COMPONENTS else F.col(c)

    any_nan = F.lit(False)
    for c in amounts:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    comp_cents = None
    comp_plain = None
    for c in AMOUNT_COMPONENTS:
        cc = cents(part(c))
        comp_cents = cc if comp_cents is None else comp_cents + cc
        comp_plain = part(c) if comp_plain is None else comp_plain + part(c)
    total_cents = cents("total_amount")
    diff_cents = total_cents - comp_cents
    return (
        trips.select(
            "trip_id",
            "total_amount",
            F.when(any_nan, comp_plain).otherwise(dollars(comp_cents)).alias("component_sum"),
            F.when(any_nan, F.lit(None)).otherwise(dollars(diff_cents)).alias("difference"),
            any_nan.alias("_nan"),
            diff_cents.alias("_dc"),
        )
        .where(F.col("_nan") | (F.col("_dc") != 0))
        .drop("_nan", "_dc")
    )


def out_of_period_trips(
    trips: DataFrame,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Raw trips per pickup date whose pickup lies outside [start, end)."""
    pu = F.col("tpep_pickup_datetime")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (
        trips.where((pu < lo) | (pu >= hi))
        .groupBy(F.to_date(pu).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names carried by more than one zone code, with their codes and boroughs."""
    return (
        zones.groupBy(F.col("Zone").alias("zone"))
        .agg(
            F.sort_array(F.collect_list("LocationID")).alias("location_ids"),
            F.sort_array(F.collect_set("Borough")).alias("boroughs"),
            F.count(F.lit(1)).alias("codes"),
        )
        .where(F.col("codes") >= 2)
    )


def unknown_zone_codes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw trips per pickup or dropoff code that the zone lookup lacks.

    Each trip yields its two (role, code) pairs; a broadcast anti join with
    the lookup's codes keeps the unknown ones.
    """
    codes = bounded_broadcast(zones.select(F.col("LocationID").alias("location_id")).distinct())
    roles = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id").where(F.col("location_id").isNotNull())
    return (
        roles.join(codes, "location_id", "left_anti")
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def reversed_amounts_by_payment(trips: DataFrame) -> DataFrame:
    """Trips with a negative fare per payment code, with fare and total sums."""
    neg = trips.where(F.col("fare_amount") < 0)
    total = F.when(F.count_if(F.isnan("total_amount")) > 0, F.lit(float("nan"))).otherwise(
        dollars(F.sum(cents("total_amount")))
    )
    return neg.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        dollars(F.sum(cents("fare_amount"))).alias("fare_total"),
        total.alias("total_sum"),
    )


def store_forward_share(trips: DataFrame) -> DataFrame:
    """Share of each vendor's records that the meter stored before sending."""
    return (
        trips.groupBy("VendorID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("store_and_fwd_flag") == "Y").alias("flagged"),
            F.count("store_and_fwd_flag").alias("known"),
        )
        .withColumn("share", F.try_divide(F.col("flagged").cast("double"), F.col("known").cast("double")))
    )


DEDUP_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

DUPLICATE_TRIP_REPORT_SQL = """
SELECT trip_id, count(*) AS copies FROM trips GROUP BY trip_id HAVING count(*) > 1
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE (NOT isfinite({c}) AND NOT isinf({c}))) AS nan_count FROM trips"
       if isinstance(t, T.DoubleType) else "CAST(0 AS BIGINT) AS nan_count FROM trips")
    for c, t in [(f.name, f.dataType) for f in TRIPS_SCHEMA.fields]
)

AMOUNT_CONSISTENCY_CHECK_SQL = """
WITH a AS (
    SELECT trip_id, total_amount,
           fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
             + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0) AS plain,
           round(fare_amount * 100) + round(extra * 100) + round(mta_tax * 100) + round(tip_amount * 100)
             + round(tolls_amount * 100) + round(improvement_surcharge * 100)
             + round(coalesce(congestion_surcharge, 0) * 100) + round(coalesce(Airport_fee, 0) * 100) AS cc,
           (NOT isfinite(total_amount) AND NOT isinf(total_amount)) OR (NOT isfinite(plain) AND NOT isinf(plain)) AS has_nan
    FROM trips
)
SELECT trip_id, total_amount,
       CASE WHEN has_nan THEN plain ELSE cc / 100 END AS component_sum,
       CASE WHEN has_nan THEN NULL ELSE (round(total_amount * 100) - cc) / 100 END AS difference
FROM a WHERE has_nan OR round(total_amount * 100) <> cc
"""

OUT_OF_PERIOD_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM trips
WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
   OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
"""

SHARED_ZONE_NAMES_SQL = """
SELECT Zone AS zone, list_sort(list(LocationID)) AS location_ids, list_sort(list(DISTINCT Borough)) AS boroughs,
       count(*) AS codes
FROM taxi_zones GROUP BY Zone HAVING count(*) >= 2
"""

UNKNOWN_ZONE_CODES_SQL = """
SELECT role, location_id, count(*) AS trips FROM (
    SELECT 'pickup' AS role, PULocationID AS location_id FROM trips
    UNION ALL SELECT 'dropoff', DOLocationID FROM trips
) r WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY role, location_id
"""

REVERSED_AMOUNTS_BY_PAYMENT_SQL = """
SELECT payment_type, count(*) AS trips, sum(fare_amount) AS fare_total, sum(total_amount) AS total_sum
FROM trips WHERE fare_amount < 0 AND (isfinite(fare_amount) OR isinf(fare_amount)) GROUP BY payment_type
"""

STORE_FORWARD_SHARE_SQL = """
SELECT VendorID, count(*) AS rows, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS flagged,
       count(store_and_fwd_flag) AS known,
       CASE WHEN count(store_and_fwd_flag) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE store_and_fwd_flag = 'Y')) / count(store_and_fwd_flag) END AS share
FROM trips GROUP BY VendorID
"""

INGEST_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM trips"
