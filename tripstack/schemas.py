"""Declared schemas and fixed code lists of the trip data model."""

from pyspark.sql import types as T

# Columns of a raw trip record, in file order, with their Spark types.
TRIP_FIELDS = [
    ("trip_id", T.LongType()),
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
TRIPS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

# Date parts added when trips land in bronze; also the bronze partition columns.
DATE_PART_COLUMNS = ["year", "month", "day"]
BRONZE_SCHEMA = T.StructType(
    TRIPS_SCHEMA.fields + [T.StructField(c, T.IntegerType(), True) for c in DATE_PART_COLUMNS]
)
BRONZE_COLUMNS = TRIP_COLUMNS + DATE_PART_COLUMNS

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# Columns that cleaning and enrichment add to a bronze row.
ENRICHMENT_FIELDS = [
    ("PU_LocID", T.IntegerType()),
    ("pickup_borough", T.StringType()),
    ("pickup_zone", T.StringType()),
    ("DO_LocID", T.IntegerType()),
    ("dropoff_borough", T.StringType()),
    ("dropoff_zone", T.StringType()),
    ("payment_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("pickup_hour", T.IntegerType()),
    ("pickup_date", T.DateType()),
]
SILVER_COLUMNS = BRONZE_COLUMNS + [n for n, _ in ENRICHMENT_FIELDS]
SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField(n, t, True) for n, t in ENRICHMENT_FIELDS]
)

# Payment codes and their labels; codes outside this list never reach silver.
PAYMENT_METHODS = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# The live meter feed: one row per received message.
FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("vendor_id", T.IntegerType(), True),
    T.StructField("feed_partition", T.IntegerType(), True),
    T.StructField("feed_offset", T.LongType(), True),
    T.StructField("sent_at", T.TimestampNTZType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("payload", T.StringType(), True),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Trip fields a feed payload carries (every trip column except trip_id).
PAYLOAD_FIELDS = [(n, t) for n, t in TRIP_FIELDS if n != "trip_id"]
