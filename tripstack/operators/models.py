"""Learned and statistical models over silver: fares, tips, demand and zone profiles.

Training and scoring use Spark ML estimators, which fit with distributed
passes over the training rows; features are built from built-in column
functions, so no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.functions import duration_minutes
from tripstack.session import stored

TRAIN_END = dt.date(2024, 11, 1)
TEST_END = dt.date(2025, 1, 1)


def trip_features(silver: DataFrame) -> DataFrame:
    """Numeric trip features available before the fare is known."""
    airports = F.col("pickup_zone").contains("Airport") | F.col("dropoff_zone").contains("Airport")
    return silver.withColumns({
        "f_distance": F.col("trip_distance"),
        "f_minutes": duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "f_hour": F.col("pickup_hour").cast("double"),
        "f_weekday": F.weekday("pickup_date").cast("double"),
        "f_pu": F.col("PU_LocID").cast("double"),
        "f_do": F.col("DO_LocID").cast("double"),
        "f_rate": F.coalesce(F.col("RatecodeID"), F.lit(0.0)),
        "f_passengers": F.col("passenger_count"),
        "f_vendor": F.col("VendorID").cast("double"),
        "f_same_zone": (F.col("PU_LocID") == F.col("DO_LocID")).cast("double"),
        "f_airport": airports.cast("double"),
        "f_payment": F.col("payment_type").cast("double"),
    })


FARE_FEATURES = ["f_distance", "f_minutes", "f_hour", "f_weekday", "f_pu", "f_do", "f_rate",
                 "f_passengers", "f_vendor", "f_same_zone", "f_airport"]


def split_by_date(silver: DataFrame, train_end: dt.date = TRAIN_END, test_end: dt.date = TEST_END):
    """Training rows before ``train_end``; test rows from it up to ``test_end``."""
    train = silver.where(F.col("pickup_date") < F.lit(train_end))
    test = silver.where((F.col("pickup_date") >= F.lit(train_end)) & (F.col("pickup_date") < F.lit(test_end)))
    return train, test


#: Training rows that one task keeps in memory, about, at most.
TASK_ROWS = 1_000_000


def dealt_for_training(train: DataFrame, rows: int = TASK_ROWS) -> DataFrame:
    """The same rows, dealt evenly over tasks if there are more than ``rows``.

    Training keeps its rows in memory, where those of one well-compressed file take many times its size.
    """
    tasks = -(-train.count() // rows)
    return train.repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism)) if tasks > 1 else train


def fare_model(silver: DataFrame, seed: int = 7) -> DataFrame:
    """Fit gradient-boosted trees on trips before November; predict fares after.

    Trees with absolute loss fit the median fare of each feature region, so a
    few absurd fares do not pull predictions.  Returns trip_id, the true fare
    and the prediction for every test row.
    """
    feats = trip_features(silver)
    train, test = split_by_date(feats)
    assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare",
                       lossType="absolute", maxIter=20, maxDepth=5, maxBins=64, stepSize=0.3, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(dealt_for_training(train.select("fare_amount", *FARE_FEATURES)))
    return model.transform(test).select("trip_id", "fare_amount", "predicted_fare")


TIP_FEATURES = ["f_distance", "f_minutes", "f_hour", "f_weekday", "f_rate", "f_passengers",
                "f_vendor", "f_same_zone", "f_airport", "f_fare"]


def tip_model(silver: DataFrame) -> DataFrame:
    """Logistic regression for the chance a card-paid trip is tipped.

    Trained on card trips before November, scored on card trips after.
    Returns trip_id, the label and the predicted probability.
    """
    card = trip_features(silver.where(F.col("payment_method") == "Credit card")).withColumns({
        "f_fare": F.col("fare_amount"),
        "label": (F.col("tip_amount") > 0).cast("double"),
    })
    train, test = split_by_date(card)
    stages = [
        OneHotEncoder(inputCols=["f_hour", "f_weekday"], outputCols=["oh_hour", "oh_weekday"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=TIP_FEATURES + ["oh_hour", "oh_weekday"], outputCol="raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "trip_id",
        (F.col("label") > 0).alias("tipped"),
        vector_to_array("probability")[1].alias("probability"),
    )


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Trips per pickup borough and pickup hour (hour truncated wall-clock time)."""
    return silver.groupBy(
        "pickup_borough", F.date_trunc("hour", "tpep_pickup_datetime").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))


def demand_forecast(silver: DataFrame, start: dt.datetime = dt.datetime(2024, 12, 25),
                    hours: int = 168, weeks: int = 8) -> DataFrame:
    """Forecast hourly trips per borough as the mean of the same hour in earlier weeks.

    Every forecast hour looks back 1 to ``weeks`` whole weeks, all before
    ``start``; hours without trips count as 0.  Averaging several weeks of
    the same weekday and hour removes most of the noise of a single week.
    The hourly counts are written once; all steps read them, not the trips.
    """
    counts = stored(hourly_counts(silver), "hourly_counts")
    boroughs = counts.select("pickup_borough").distinct()
    start_ts = F.lit(start).cast("timestamp_ntz")
    grid = boroughs.select(
        "pickup_borough",
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("i"),
    ).select("pickup_borough", F.timestamp_add("HOUR", F.col("i"), start_ts).alias("hour_start"))
    lags = grid.select(
        "pickup_borough", "hour_start",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"),
    ).withColumn("lag_start", F.timestamp_add("DAY", -7 * F.col("k"), F.col("hour_start")))
    history = counts.where(F.col("hour_start") < start_ts).select(
        "pickup_borough", F.col("hour_start").alias("lag_start"), F.col("trips").alias("lag_trips")
    )
    forecast = (
        lags.join(history, ["pickup_borough", "lag_start"], "left")
        .groupBy("pickup_borough", "hour_start")
        .agg(F.avg(F.coalesce(F.col("lag_trips"), F.lit(0))).alias("forecast"))
    )
    actual = counts.select("pickup_borough", "hour_start", F.col("trips").alias("actual"))
    return forecast.join(actual, ["pickup_borough", "hour_start"], "left").select(
        "pickup_borough", "hour_start", F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"),
        "forecast",
    )


def zone_demand_clusters(silver: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by the shape of their 24-hour demand.

    Each zone's profile is its share of trips in every hour, so busy and quiet
    zones with the same daily rhythm land together.  K-means runs on the
    profiles (one row per zone).  Returns each zone with its cluster, trip
    count and busiest hour.
    """
    per_zone = silver.groupBy("PU_LocID", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(F.col("pickup_hour") == h).alias(f"h{h:02d}") for h in range(24)],
    )
    hours = [f"h{h:02d}" for h in range(24)]
    shares = per_zone.withColumns({h: F.col(h) / F.col("trips") for h in hours})
    vec = VectorAssembler(inputCols=hours, outputCol="profile").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster").fit(vec)
    peak = F.array_position(F.array(*[F.col(h) for h in hours]), F.array_max(F.array(*[F.col(h) for h in hours])))
    return model.transform(vec).select(
        F.col("PU_LocID").alias("location_id"), "pickup_zone", "trips",
        F.col("cluster").cast("int").alias("cluster"), (peak - 1).cast("int").alias("peak_hour"),
    )


def fare_anomalies(silver: DataFrame, min_trips: int = 20, factor: float = 5.0) -> DataFrame:
    """Trips whose fare per mile is over ``factor`` times or under 1/``factor`` of their pair's median.

    The median is exact (middle value, or mean of the two middle values) and
    only pairs with at least ``min_trips`` trips flag anything.  It is
    computed with bounded memory per pair (:func:`exact_median`), since fare
    per mile is close to unique per trip and one pair may hold a large share
    of all trips.  The narrow fare-per-mile rows are written once for all steps, and
    so are the pair medians: one row per zone pair, bounded by the zone lookup
    squared, and broadcast to the trips after a size check.
    """
    from tripstack.operators.cleaning import bounded_broadcast
    from tripstack.operators.quantiles import exact_median

    fare_per_mile = (F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile")
    fpm = stored(silver.select("trip_id", "PU_LocID", "DO_LocID", fare_per_mile), "fare_per_mile")
    medians = (
        exact_median(fpm, ["PU_LocID", "DO_LocID"], "fare_per_mile", "pair_median")
        .where(F.col("n") >= min_trips)
        .drop("n")
    )
    return (
        fpm.join(bounded_broadcast(stored(medians, "pair_medians")), ["PU_LocID", "DO_LocID"])
        .where((F.col("fare_per_mile") > factor * F.col("pair_median"))
               | (F.col("fare_per_mile") < F.col("pair_median") / factor))
        .select("trip_id", "PU_LocID", "DO_LocID", "fare_per_mile", "pair_median")
    )


FARE_ANOMALIES_SQL = """
WITH f AS (SELECT trip_id, PU_LocID, DO_LocID, fare_amount / trip_distance AS fare_per_mile FROM silver),
m AS (SELECT PU_LocID, DO_LocID, median(fare_per_mile) AS pair_median FROM f
      GROUP BY PU_LocID, DO_LocID HAVING count(*) >= 20)
SELECT f.trip_id, f.PU_LocID, f.DO_LocID, f.fare_per_mile, m.pair_median
FROM f JOIN m USING (PU_LocID, DO_LocID)
WHERE f.fare_per_mile > 5 * m.pair_median OR f.fare_per_mile < m.pair_median / 5
"""
