"""Zone importance in the trip flow graph: weighted PageRank as DataFrame iterations.

Trips are aggregated into weighted edges (at most zones squared), then ranks
are iterated as joins and aggregations.  Each step references the previous
ranks once (a zero-weight self edge per node carries the node and its
dangling mass through the join), so the plan grows linearly, and the ranks
are checkpointed every few steps to the shared checkpoint folder to cut the
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.session import shared_root


def flow_edges(silver: DataFrame) -> DataFrame:
    """Trips from zone ``src`` to a different zone ``dst`` as weighted edges."""
    return (
        silver.where(F.col("PU_LocID") != F.col("DO_LocID"))
        .groupBy(F.col("PU_LocID").alias("src"), F.col("DO_LocID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def flow_nodes(silver: DataFrame) -> DataFrame:
    """Zone codes appearing as a pickup or a dropoff."""
    return silver.select(F.explode(F.array("PU_LocID", "DO_LocID")).alias("id")).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling nodes spread their rank evenly.

    r(v) = (1 - d)/N + d * (sum over u of r(u) w(u,v)/W(u) + D/N), where D is
    the rank held by nodes without outgoing weight.  Iterates until the
    largest change over ``check_every`` steps falls below ``tol``.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    info = nodes.join(out_w, nodes["id"] == out_w["src"], "left").select(
        "id", F.col("out_weight").isNull().alias("dangling")
    )
    # Real edges carry a share of their source's rank; the self row of every
    # node carries nothing but keeps the node present and reports dangling mass.
    moves = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("frac"),
                                            F.lit(False).alias("self_row"))
    selves = info.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("frac"),
                         F.lit(True).alias("self_row"))
    steps = moves.unionByName(selves).join(
        info.select(F.col("id").alias("src"), "dangling"), "src"
    ).checkpoint()
    n = steps.where("self_row").count()
    if n == 0:
        return spark.createDataFrame([], "id int, rank double")
    ranks = steps.where("self_row").select(F.col("src").alias("id"), F.lit(1.0 / n).alias("rank"))
    previous = ranks.checkpoint()
    ranks = previous
    for i in range(1, max_iter + 1):
        joined = steps.join(F.broadcast(ranks.withColumnRenamed("id", "src")), "src")
        agg = joined.groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("frac")).alias("c"),
            F.sum(F.when(F.col("self_row") & F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        )
        # The window runs over one row per node.
        dangling_mass = F.sum("dm").over(Window.partitionBy())
        ranks = agg.select(
            "id", (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("c") + dangling_mass / n)).alias("rank")
        )
        if i % check_every == 0 or i == max_iter:
            ranks = ranks.checkpoint()
            change = (
                ranks.alias("a").join(previous.alias("b"), "id")
                .agg(F.max(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
            )
            previous = ranks
            if change is not None and change < tol:
                break
    return ranks


def zone_flow_rank(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """PageRank of every zone code in the pickup-to-dropoff trip graph, with its name."""
    ranks = pagerank(flow_nodes(silver), flow_edges(silver))
    names = F.broadcast(zones.select(F.col("LocationID").alias("id"), F.col("Zone").alias("zone")))
    return ranks.join(names, "id", "left").select(F.col("id").cast("int").alias("location_id"), "zone", "rank")
