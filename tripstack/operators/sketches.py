"""Approximate and sampled answers that stay cheap at any size.

Each runs as one pass with mergeable per-task summaries: Spark's
``percentile_approx`` (a Greenwald-Khanna sketch whose rank error is at most
1/accuracy), ``approx_count_distinct`` (HyperLogLog++), partial counts for
heavy hitters, and Bernoulli sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import seconds_between

# Rank error of the quantile sketches is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile fare per hour, with the exact count."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return silver.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "pickup_hour", "trips", F.col("q")[0].alias("median_fare"), F.col("q")[1].alias("p90_fare")
    )


def approx_distinct_destinations(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct dropoff zones reached from each pickup zone."""
    return silver.groupBy("PU_LocID").agg(
        F.approx_count_distinct("DO_LocID", rsd).cast("double").alias("distinct_dropoffs")
    )


def heavy_od_pairs(silver: DataFrame, share: float = 0.002) -> DataFrame:
    """Zone pairs carrying at least ``share`` of all trips, with their trip counts.

    One pass: counts are combined per task before the shuffle (one row per
    task and pair), and the grand total is a window over the pair rows, which
    the zone lookup bounds to zones squared.
    """
    pairs = silver.groupBy("PU_LocID", "DO_LocID").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy())
    return pairs.withColumn("n", total).where(F.col("c") >= F.lit(share) * F.col("n")).select(
        "PU_LocID", "DO_LocID", F.col("c").cast("double").alias("est_trips")
    )


def sampled_revenue_estimate(silver: DataFrame, fraction: float = 0.1, seed: int = 20240101) -> DataFrame:
    """Estimate total fare revenue from a Bernoulli sample of silver rows.

    Every row enters the sample independently with probability ``fraction``;
    the estimate is the sample fare sum divided by ``fraction`` (unbiased).
    """
    sample = silver.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(
        F.lit(float(fraction)).alias("fraction"),
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("fare_amount"), F.lit(0.0)) / F.lit(float(fraction))).alias("estimate"),
    )


def approx_feed_latency(feed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile delivery delay per vendor, in seconds."""
    delay = seconds_between("sent_at", "received_at")
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return feed.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q")).select(
        "vendor_id", "deliveries", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p99_delay")
    )
