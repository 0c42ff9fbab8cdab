"""Exact medians with bounded memory per group.

Spark's exact ``percentile`` keeps a value-to-count map per group, which
grows with the number of distinct values: fine for fares in cents, not for a
continuous measure in a hot group.  :func:`exact_median` instead

1. sketches each group with ``percentile_approx`` (rank error at most
   n / accuracy) to find a narrow value band [lo, hi] that must contain the
   middle ranks,
2. counts, in one pass, the rows below the band and the rows per distinct value
   inside it (a band holds about 6 n / accuracy rows), and
3. walks the cumulative counts with a window to pick the middle value, or the
   mean of the two middle values when n is even.

The bands, one row per group, are written once and broadcast if they are few, so
the rows themselves are only shuffled as counts.  No group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.operators.cleaning import bounded_broadcast
from tripstack.session import stored

ACCURACY = 10_000


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 accuracy: int = ACCURACY) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (nulls ignored), plus the count ``n``."""
    delta = 2.0 / accuracy
    vals = df.select(*keys, F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("_q"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
    ).select(
        *keys, "n",
        # Small groups need no band: take every value.
        F.when(F.col("n") <= 4 * accuracy, F.col("_min")).otherwise(F.col("_q")[0]).alias("_lo"),
        F.when(F.col("n") <= 4 * accuracy, F.col("_max")).otherwise(F.col("_q")[1]).alias("_hi"),
    )
    # Rows below the band are counted under a null value, which sorts first.
    counts = (
        vals.join(bounded_broadcast(stored(bounds, "median_bands")), keys)
        .where(F.col("_x") <= F.col("_hi"))
        .groupBy(*keys, "n", F.when(F.col("_x") >= F.col("_lo"), F.col("_x")).alias("_x"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return _middle(counts, keys, out)


def median_of_counts(df: DataFrame, keys: list[str], value: str, count: str, out: str = "median") -> DataFrame:
    """Exact median per group of ``keys`` where each row stands for ``count`` equal values, plus the count ``n``.

    Rows without a value don't count.  A group is as large as its number of different rows.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_x"), F.col(count).alias("_c"))
    return _middle(rows.withColumn("n", F.sum("_c").over(Window.partitionBy(*keys))), keys, out)


def _middle(counts: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Walk each group's values ``_x``, ``_c`` of each, to the middle of its ``n``."""
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_x")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = counts.withColumn("_upto", F.sum("_c").over(w)).withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    # Middle ranks (1-based): (n + 1) / 2 twice when n is odd, n / 2 and n / 2 + 1 when even.
    r1 = F.floor((F.col("n") + 1) / 2)
    r2 = F.floor(F.col("n") / 2) + 1
    picks = walked.select(
        *keys, "n",
        F.when((F.col("_from") <= r1) & (r1 <= F.col("_upto")), F.col("_x")).alias("_v1"),
        F.when((F.col("_from") <= r2) & (r2 <= F.col("_upto")), F.col("_x")).alias("_v2"),
    )
    return picks.groupBy(*keys).agg(
        F.first("n").alias("n"),
        ((F.max("_v1") + F.max("_v2")) / 2.0).alias(out),
    )
