"""Lasting changes of demand: the weeks in which a zone's trips moved to a new level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.session import stored

#: What a further level costs; only a change that explains more of the counts is worth it.
LEVEL_COST = 12.0


def _misfit(total: Column, weeks: Column) -> Column:
    """How badly one level fits some weeks with ``total`` trips, but for what all levels share (Poisson counts)."""
    return F.when(total == 0, F.lit(0.0)).otherwise(-2 * total * F.ln(total / weeks))


def demand_change_points(silver: DataFrame, zones: DataFrame, first_week: dt.date = dt.date(2024, 1, 1), weeks: int = 52) -> DataFrame:
    """Cut each pickup zone's weekly trips into levels at the least total cost.

    The best cut up to a week is the best cut up to some earlier one and a level from there
    on.  An earlier week that falls behind once, even without the cost of a further level,
    can never be the best again and is forgotten, so long series stay cheap.  Trips meet as
    counts per zone and week; after that, the work depends on zones and weeks alone.
    """
    week = F.floor(F.date_diff("pickup_date", F.lit(first_week)) / 7).cast("int")
    counts = silver.select(F.col("PU_LocID").alias("location_id"), week.alias("week")).where(F.col("week").between(0, weeks - 1))
    counts = counts.groupBy("location_id", "week").agg(F.count(F.lit(1)).alias("trips"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "trips")))
    series = counts.groupBy("location_id").agg(by_week.alias("trips"))
    # Trips before each week, and before the end of the last.
    upto = F.aggregate(
        F.sequence(F.lit(0), F.lit(weeks - 1)), F.array(F.lit(0).cast("long")),
        lambda so_far, w: F.array_append(so_far, F.element_at(so_far, -1) + F.coalesce(F.try_element_at("trips", w), F.lit(0))),
    )
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = stored(series.select("location_id", upto.alias("upto")), "weekly_trips").repartition(tasks, "location_id")

    def fit(start: Column, end: Column) -> Column:
        return _misfit(F.get("upto", end) - F.get("upto", start), end - start)

    def step(state: Column, end: Column) -> Column:
        options = F.transform(state["open"], lambda s: F.struct((F.get(state["cost"], s) + fit(s, end)).alias("cost"), s.alias("start")))
        # Lists of one element hold what the next step uses more than once, so that it is worked out once.
        found = F.transform(F.array(options), lambda x: F.struct(x.alias("options"), F.array_min(x).alias("best")))
        return F.transform(found, lambda x: F.struct(
            F.array_append(state["cost"], x["best"]["cost"] + LEVEL_COST).alias("cost"), F.array_append(state["start"], x["best"]["start"]).alias("start"),
            F.array_append(F.transform(F.filter(x["options"], lambda o: o["cost"] <= x["best"]["cost"] + LEVEL_COST), lambda o: o["start"]), end).alias("open"),
        ))[0].cast("struct<cost:array<double>,start:array<int>,open:array<int>>")

    nothing = F.struct(F.array(F.lit(0.0)).alias("cost"), F.array(F.lit(0)).alias("start"), F.array(F.lit(0)).alias("open"))
    ends = F.sequence(F.lit(1), F.lit(weeks))
    cuts = F.aggregate(ends, nothing.cast("struct<cost:array<double>,start:array<int>,open:array<int>>"), step, lambda state: state["start"])
    series = stored(series.select("location_id", "upto", cuts.alias("start")), "demand_levels")

    # Walk back from the end: each level begins where its best cut says.
    def back(edges: Column, _: Column) -> Column:
        return F.when(F.element_at(edges, -1) > 0, F.array_append(edges, F.get("start", F.element_at(edges, -1)))).otherwise(edges)

    edges = F.array_sort(F.aggregate(ends, F.array(F.lit(weeks)), back))
    levels = series.select("location_id", "upto", edges.alias("edges")).select("location_id", "upto", F.posexplode("edges").alias("i", "start"), F.col("edges"))
    levels = levels.withColumn("end", F.get("edges", F.col("i") + 1)).where(F.col("end").isNotNull())
    total, length = F.get("upto", F.col("end")) - F.get("upto", F.col("start")), F.col("end") - F.col("start")
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"))
    return levels.join(names, "location_id").select(
        "location_id", F.date_add(F.lit(first_week), F.col("start") * 7).alias("first_week"), "zone",
        length.alias("weeks"), total.alias("trips"), (total / length).alias("weekly_trips"),
    )
