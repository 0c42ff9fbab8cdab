"""The tariff that meters really charge, read off the fares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.functions import duration_minutes
from tripstack.session import stored

#: Average speed in miles per hour above which a distance is misrecorded.
MAX_SPEED = 100
#: Trips of a rate code, on average, from which the search starts, and passes over all trips that follow.
STARTING_TRIPS, PASSES = 20_000, 6
#: Error in dollars below which a trip weighs no more.
LEAST_ERROR = 1e-4


def _solve(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(gram.diagonal(), 1e-300))
    return np.linalg.lstsq(gram / np.outer(scale, scale), target / scale, rcond=1e-12)[0] / scale


def _least_absolute(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Prices with the least sum of absolute errors, approached with ever sharper weights."""
    prices, least = _solve(x.T @ x, x.T @ y), max(1.0, float(np.abs(y).max()))
    while least > LEAST_ERROR:
        for _ in range(30):
            weighted = x / np.maximum(np.abs(y - x @ prices), least)[:, None]
            before, prices = prices, _solve(weighted.T @ x, weighted.T @ y)
            if np.allclose(before, prices, rtol=1e-7, atol=1e-9):
                break
        least /= 2
    return prices


def tariff_fit(silver: DataFrame) -> DataFrame:
    """Base fare, price per mile and per minute of each rate code with the least mean absolute error.

    Absolute errors keep a few odd fares from shifting the prices.  They are found by weighted
    least squares, where a trip weighs the less, the further its fare is off, over and over.
    The search starts on a sample, which holds all trips of a rare code.  Each pass over all
    trips then adds up a few products for all codes at once, and the prices of the best pass
    are returned with their error over all trips.
    """
    minutes, code = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"), F.col("RatecodeID").cast("int").alias("code")
    trips = silver.select(code, F.col("trip_distance").alias("x1"), minutes.alias("x2"), F.col("fare_amount").alias("y"))
    trips = stored(trips.where(F.col("x1") * 60 <= MAX_SPEED * F.col("x2")), "tariff_trips")
    spark, x = silver.sparkSession, (F.lit(1.0), F.col("x1"), F.col("x2"))

    def with_values(values: list[tuple], names: str) -> DataFrame:
        table = spark.createDataFrame(values, f"own_code int, {names}")
        return trips.join(F.broadcast(table), F.col("code").eqNullSafe(F.col("own_code"))).drop("own_code")

    counts = [(r["code"], r["count"]) for r in trips.groupBy("code").count().collect()]
    share = with_values([(c, min(1.0, STARTING_TRIPS / n)) for c, n in counts], "share double")
    sample = share.where(F.rand(7) < F.col("share")).select("code", "x1", "x2", "y").toPandas()
    prices = {}
    for c, _ in counts:
        own = sample[sample["code"].isna() if c is None else sample["code"] == c]
        prices[c] = _least_absolute(np.column_stack([np.ones(len(own)), own["x1"], own["x2"]]), own["y"].to_numpy()) if len(own) else np.zeros(3)

    best: dict[int | None, tuple[float, np.ndarray, int]] = {}
    for _ in range(PASSES if counts else 0):
        priced = with_values([(c, *map(float, p)) for c, p in prices.items()], "p0 double, p1 double, p2 double")
        priced = priced.withColumn("off", F.abs(F.col("y") - F.col("p0") - F.col("p1") * F.col("x1") - F.col("p2") * F.col("x2")))
        weight = 1 / F.greatest("off", F.lit(100 * LEAST_ERROR))
        products = [F.sum(weight * a * b) for i, a in enumerate(x) for b in (*x[i:], F.col("y"))]
        for c, n, error, *sums in priced.groupBy("code").agg(F.count(F.lit(1)), F.avg("off"), *products).collect():
            if c not in best or error < best[c][0]:
                best[c] = (error, prices[c], n)
            gram = np.array([[sums[0], sums[1], sums[2]], [sums[1], sums[4], sums[5]], [sums[2], sums[5], sums[7]]])
            prices[c] = _solve(gram, np.array([sums[3], sums[6], sums[8]]))

    rows = [(code, n, *map(float, p), float(error)) for code, (error, p, n) in best.items()]
    return spark.createDataFrame(rows, "rate_code int, trips long, base_fare double, per_mile double, per_minute double, mean_abs_error double")
