"""Silver: the six quality rules, zone and payment enrichment, time features.

A raw trip reaches silver only if all six rules hold, in this order:

1. ``positive_fare``     fare_amount > 0 and not NaN
2. ``positive_distance`` trip_distance > 0 and not NaN
3. ``chronological``     both times present and dropoff strictly after pickup
4. ``passenger_range``   passenger_count from 1 to 6
5. ``known_zones``       pickup and dropoff codes both in the zone lookup
6. ``known_payment``     payment_type is one of the six payment codes

Null fails every rule.  Repeated records are all kept and no date range is
imposed.  Rule 5 and the zone enrichment are one broadcast inner join per
role, and rule 6 with the payment label is an inner join with the six-row
code list, so the big table is never shuffled: the two dimensions are bounded
(checked before they are broadcast) and every executor gets a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions import date_parts
from tripstack.schemas import BRONZE_COLUMNS, PAYMENT_METHODS, SILVER_COLUMNS, TRIP_COLUMNS

# Largest dimension we are willing to copy to every executor.
MAX_BROADCAST_ROWS = 1_000_000

RULE_NAMES = [
    "positive_fare",
    "positive_distance",
    "chronological",
    "passenger_range",
    "known_zones",
    "known_payment",
]


def payment_lookup(spark: SparkSession) -> DataFrame:
    """The six payment codes and their labels as a relation."""
    values = ", ".join(f"({code}L, '{label}')" for code, label in PAYMENT_METHODS)
    return spark.sql(f"SELECT * FROM VALUES {values} AS payment(payment_id, payment_method)")


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so the planner falls back to a shuffled join instead of shipping
    an unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The zone lookup renamed for its pickup (``PU``) or dropoff (``DO``) role."""
    names = {"PU": ("PU_LocID", "pickup_borough", "pickup_zone"),
             "DO": ("DO_LocID", "dropoff_borough", "dropoff_zone")}[role]
    return zones.select(
        F.col("LocationID").alias(names[0]),
        F.col("Borough").alias(names[1]),
        F.col("Zone").alias(names[2]),
    )


def row_rules() -> dict[str, Column]:
    """Rules 1 to 4 and 6 as predicates over one trip row (null means fail)."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    pax, pay = F.col("passenger_count"), F.col("payment_type")
    return {
        "positive_fare": (fare > 0) & ~F.isnan(fare),
        "positive_distance": (dist > 0) & ~F.isnan(dist),
        "chronological": pu.isNotNull() & do.isNotNull() & (do > pu),
        "passenger_range": (pax >= 1) & (pax <= 6),
        "known_payment": pay.isin([code for code, _ in PAYMENT_METHODS]),
    }


def with_date_parts(trips: DataFrame) -> DataFrame:
    """Add year, month and day of the pickup time (bronze partition columns)."""
    return trips.withColumns(date_parts("tpep_pickup_datetime"))


def clean_trips(trips: DataFrame, zones: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Silver rows: trips that pass all six rules, enriched with zones and payment.

    ``trips`` may be raw records or bronze rows (date parts are added when
    missing).  Output columns follow the silver layout; columns that it lacks
    come after it.
    """
    if "year" not in trips.columns:
        trips = with_date_parts(trips)
    cleaned = clean_and_enrich(trips, zones, spark)
    return cleaned.select(SILVER_COLUMNS + [c for c in cleaned.columns if c not in SILVER_COLUMNS])


def clean_and_enrich(records: DataFrame, zones: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Apply the six rules and add zone, payment and time columns, keeping all columns.

    Works on batch and streaming frames alike: the zone lookup and the code
    list are static, bounded sides of broadcast inner joins.
    """
    spark = spark or records.sparkSession
    rules = row_rules()
    # Rule 6 is also enforced by the payment join; stating it here lets the
    # scan skip row groups without a valid payment code.
    kept = records.where(
        rules["positive_fare"]
        & rules["positive_distance"]
        & rules["chronological"]
        & rules["passenger_range"]
        & rules["known_payment"]
    )
    zones = bounded_broadcast(zones.select("LocationID", "Borough", "Zone"))
    pickup = zone_role(zones, "PU")
    dropoff = zone_role(zones, "DO")
    payments = F.broadcast(payment_lookup(spark))
    joined = (
        kept.join(pickup, F.col("PULocationID") == F.col("PU_LocID"), "inner")
        .join(dropoff, F.col("DOLocationID") == F.col("DO_LocID"), "inner")
        .join(payments, F.col("payment_type") == F.col("payment_id"), "inner")
    )
    return joined.withColumns(
        {
            "pickup_hour": F.hour("tpep_pickup_datetime"),
            "pickup_date": F.to_date("tpep_pickup_datetime"),
        }
    )


def rule_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with one boolean column per rule (``ok_<rule>``), null read as false.

    The zone rule is evaluated with two broadcast left joins against the
    distinct zone codes, so every input row is kept exactly once.
    """
    rules = row_rules()
    ids = bounded_broadcast(zones.select("LocationID").distinct())
    pu_ids = ids.select(F.col("LocationID").alias("_pu_known"))
    do_ids = ids.select(F.col("LocationID").alias("_do_known"))
    flagged = (
        trips.join(pu_ids, F.col("PULocationID") == F.col("_pu_known"), "left")
        .join(do_ids, F.col("DOLocationID") == F.col("_do_known"), "left")
    )
    rules["known_zones"] = F.col("_pu_known").isNotNull() & F.col("_do_known").isNotNull()
    return flagged.withColumns(
        {f"ok_{name}": F.coalesce(rules[name], F.lit(False)) for name in RULE_NAMES}
    ).drop("_pu_known", "_do_known")


def first_failed_rule() -> Column:
    """Name of the first rule a flagged row fails, or null when it passes all."""
    expr = F.lit(None).cast("string")
    for name in reversed(RULE_NAMES):
        expr = F.when(~F.col(f"ok_{name}"), F.lit(name)).otherwise(expr)
    return expr


def quarantine_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every raw trip failing a rule, unchanged, tagged with the first rule it fails.

    Quarantined rows plus silver rows give back the input multiset.
    """
    flagged = rule_flags(trips.select(TRIP_COLUMNS), zones)
    return (
        flagged.withColumn("failed_rule", first_failed_rule())
        .where(F.col("failed_rule").isNotNull())
        .select(TRIP_COLUMNS + ["failed_rule"])
    )


def quality_rule_funnel(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows in, out and removed at each rule, applying the rules in order.

    One pass: each row counts toward the rules it reaches, i.e. up to the
    first one it fails.  The counts are a single global aggregate with partial
    aggregation on every task, then unpivoted into one row per rule.
    """
    flagged = rule_flags(trips.select(TRIP_COLUMNS), zones)
    passed_through = []
    running = F.lit(True)
    for name in RULE_NAMES:
        running = running & F.col(f"ok_{name}")
        passed_through.append(F.count_if(running).alias(f"out_{name}"))
    counts = flagged.agg(F.count(F.lit(1)).alias("rows_total"), *passed_through)
    stack_args = []
    previous = "rows_total"
    for i, name in enumerate(RULE_NAMES, start=1):
        stack_args.append(f"{i}, '{name}', {previous}, out_{name}")
        previous = f"out_{name}"
    return counts.selectExpr(
        f"stack({len(RULE_NAMES)}, {', '.join(stack_args)}) AS (rule_order, rule_name, rows_in, rows_out)"
    ).select(
        F.col("rule_order").cast("int"),
        "rule_name",
        F.col("rows_in").cast("long"),
        F.col("rows_out").cast("long"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("rows_removed"),
    )


# Silver rows as a DuckDB SQL common table expression over the views ``trips``
# and ``taxi_zones``; used to check the DataFrame operators.  A NaN is tested
# as a value that is neither finite nor infinite, which holds for every NaN
# bit pattern a Parquet writer may produce.
SILVER_SQL = """
silver AS (
    SELECT t.*,
           CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year,
           CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
           CAST(day(t.tpep_pickup_datetime) AS INTEGER) AS day,
           pz.LocationID AS PU_LocID, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
           dz.LocationID AS DO_LocID, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
           p.payment_id, p.payment_method,
           CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date
    FROM trips t
    JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
    JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
    JOIN (VALUES (1::BIGINT, 'Credit card'), (2, 'Cash'), (3, 'No charge'),
                 (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS p(payment_id, payment_method)
      ON t.payment_type = p.payment_id
    WHERE t.fare_amount > 0 AND (isfinite(t.fare_amount) OR isinf(t.fare_amount))
      AND t.trip_distance > 0 AND (isfinite(t.trip_distance) OR isinf(t.trip_distance))
      AND t.tpep_dropoff_datetime > t.tpep_pickup_datetime
      AND t.passenger_count BETWEEN 1 AND 6
)
"""

BUILD_SILVER_SQL = "WITH " + SILVER_SQL + " SELECT * FROM silver"

QUALITY_RULE_FUNNEL_SQL = """
WITH flags AS (
    SELECT coalesce(fare_amount > 0 AND (isfinite(fare_amount) OR isinf(fare_amount)), false) AS r1,
           coalesce(trip_distance > 0 AND (isfinite(trip_distance) OR isinf(trip_distance)), false) AS r2,
           coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS r3,
           coalesce(passenger_count BETWEEN 1 AND 6, false) AS r4,
           coalesce(PULocationID IN (SELECT LocationID FROM taxi_zones)
                    AND DOLocationID IN (SELECT LocationID FROM taxi_zones), false) AS r5,
           coalesce(payment_type BETWEEN 1 AND 6, false) AS r6
    FROM trips
), c AS (
    SELECT count(*) AS n0,
           count(*) FILTER (WHERE r1) AS n1,
           count(*) FILTER (WHERE r1 AND r2) AS n2,
           count(*) FILTER (WHERE r1 AND r2 AND r3) AS n3,
           count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) AS n4,
           count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) AS n5,
           count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6) AS n6
    FROM flags
)
SELECT *, rows_in - rows_out AS rows_removed FROM (
    SELECT 1 AS rule_order, 'positive_fare' AS rule_name, n0 AS rows_in, n1 AS rows_out FROM c
    UNION ALL SELECT 2, 'positive_distance', n1, n2 FROM c
    UNION ALL SELECT 3, 'chronological', n2, n3 FROM c
    UNION ALL SELECT 4, 'passenger_range', n3, n4 FROM c
    UNION ALL SELECT 5, 'known_zones', n4, n5 FROM c
    UNION ALL SELECT 6, 'known_payment', n5, n6 FROM c
)
"""

QUARANTINE_REJECTED_TRIPS_SQL = """
WITH flags AS (
    SELECT t.*,
           coalesce(fare_amount > 0 AND (isfinite(fare_amount) OR isinf(fare_amount)), false) AS r1,
           coalesce(trip_distance > 0 AND (isfinite(trip_distance) OR isinf(trip_distance)), false) AS r2,
           coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS r3,
           coalesce(passenger_count BETWEEN 1 AND 6, false) AS r4,
           coalesce(PULocationID IN (SELECT LocationID FROM taxi_zones)
                    AND DOLocationID IN (SELECT LocationID FROM taxi_zones), false) AS r5,
           coalesce(payment_type BETWEEN 1 AND 6, false) AS r6
    FROM trips t
)
SELECT * EXCLUDE (r1, r2, r3, r4, r5, r6, failed_rule), failed_rule FROM (
    SELECT *, CASE WHEN NOT r1 THEN 'positive_fare' WHEN NOT r2 THEN 'positive_distance'
                   WHEN NOT r3 THEN 'chronological' WHEN NOT r4 THEN 'passenger_range'
                   WHEN NOT r5 THEN 'known_zones' WHEN NOT r6 THEN 'known_payment' END AS failed_rule
    FROM flags
) WHERE failed_rule IS NOT NULL
"""

__all__ = [
    "BRONZE_COLUMNS",
    "RULE_NAMES",
    "bounded_broadcast",
    "clean_and_enrich",
    "clean_trips",
    "payment_lookup",
    "quality_rule_funnel",
    "quarantine_trips",
    "rule_flags",
    "with_date_parts",
    "zone_role",
]
