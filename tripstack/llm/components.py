"""Connected components of a graph of any size, as a loop of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for all nodes of edges ``(a, b)`` of longs.

    Every round hangs the larger neighbours of each node under its smallest
    neighbour, then the smaller ones under theirs, which halves long chains.  Each
    step reads tables that the one before wrote to the session's shared folder, so
    no plan grows and a lost executor costs one step.  Nodes without an edge to
    another node are not in the result.
    """
    spark = edges.sparkSession
    root, step = new_run_dir(spark, "components"), 0

    def stored(rows: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        rows.write.parquet(f"{root}/{step}")
        return spark.read.parquet(f"{root}/{step}")

    def least(pairs: DataFrame) -> DataFrame:
        """Smallest neighbour ``m`` of each ``a``, or itself."""
        return stored(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))

    def summary(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    down = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = summary(down)
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(both.join(least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = least(large)
        joined = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        down = stored(joined.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        now = summary(down)
        if now == seen:
            break
        seen = now
    roots = down.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
