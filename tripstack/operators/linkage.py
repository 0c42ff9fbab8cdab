"""Links trips that were typed in a second time to their originals, without a common record number."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import cents, wall_clock_instant
from tripstack.session import stored

#: Seconds to which times typed in by hand are cut, and the error of a clock that is an hour off, in such steps.
STEP, HOUR_OFF = 300, 12
#: Least probability of a link.
MIN_PROBABILITY = 0.5
FIELDS = ("destination", "times", "distance", "fare")


def _records(trips: DataFrame, side: str) -> DataFrame:
    def step(time: str):
        return F.floor(F.unix_seconds(wall_clock_instant(time)) / STEP)

    return trips.select(
        F.col("trip_id").alias(f"{side}_id"), F.col("PU_LocID").alias(f"{side}_pickup"), F.col("DO_LocID").alias(f"{side}_destination"),
        step("tpep_pickup_datetime").alias(f"{side}_start"), step("tpep_dropoff_datetime").alias(f"{side}_end"),
        F.round(F.col("trip_distance") * 100).cast("long").alias(f"{side}_distance"), cents("fare_amount").alias(f"{side}_fare"),
    )


def match_probabilities(
    counts: dict[tuple[int, ...], int], chance: list[tuple[float, ...]], others: float, rounds: int = 50
) -> dict[tuple[int, ...], float]:
    """How likely pairs are the same trip, for each pattern of how their fields compare.

    ``chance`` has the rate at which each field compares in each way between different trips,
    and ``others`` counts all pairs of them that share a pickup zone.  The rates for same
    trips come from the pairs themselves by expectation-maximisation, which starts from the
    share of fields that agree (0).
    """
    likely = {pattern: (sum(x == 0 for x in pattern) + 0.5) / (len(pattern) + 1) for pattern in counts}
    for _ in range(rounds):
        same = sum(n * likely[pattern] for pattern, n in counts.items())
        rates: list[dict[int, float]] = [defaultdict(float) for _ in FIELDS]
        for pattern, n in counts.items():
            for rate, how in zip(rates, pattern):
                rate[how] += n * likely[pattern] / same
        for pattern in counts:
            yes = same * math.prod(rate[how] for rate, how in zip(rates, pattern))
            no = others * math.prod(rate[how] for rate, how in zip(chance, pattern))
            likely[pattern] = yes / (yes + no + 1e-12)
    return likely


def _chance(a: DataFrame, b: DataFrame, pairs: int, *fields: str) -> float:
    """Share of all pairs that agree in some fields."""
    def values(trips: DataFrame, side: str) -> DataFrame:
        names = [F.col(f"{side}_{x}").alias(x) for x in fields]
        return trips.groupBy(*names).agg(F.count(F.lit(1)).alias(side))

    both = values(a, "a").join(values(b, "b"), list(fields))
    return (both.agg(F.sum(F.col("a").cast("double") * F.col("b"))).first()[0] or 0.0) / max(1, pairs)


def link_trips(originals: DataFrame, reentered: DataFrame) -> DataFrame:
    """The original of each trip that was typed in again, if it has one: ``reentered_id``, ``original_id``.

    Both tables hold ``trip_id``, which only names the links, pickup and dropoff times and
    zones, distance and fare.  Only pairs that share a pickup zone and either all of route and
    times, or distance, fare and a start at most an hour off, are compared.  An agreement
    means the more, the rarer it is between trips at large.  Each trip has one link at
    most, to the partner that suits it best.
    """
    a, b = stored(_records(originals, "a"), "original_trips"), stored(_records(reentered, "b"), "reentered_trips")
    route = (F.col("a_pickup") == F.col("b_pickup")) & (F.col("a_destination") == F.col("b_destination")) & (F.col("a_start") == F.col("b_start")) & (F.col("a_end") == F.col("b_end"))
    shifted = b.withColumn("near", F.explode(F.array(*(F.col("b_start") + F.lit(k) for k in (-HOUR_OFF, 0, HOUR_OFF)))))
    price = (F.col("a_pickup") == F.col("b_pickup")) & (F.col("a_distance") == F.col("b_distance")) & (F.col("a_fare") == F.col("b_fare")) & (F.col("a_start") == F.col("near"))

    late, late_end = F.abs(F.col("a_start") - F.col("b_start")), F.col("a_end") - F.col("b_end") == F.col("a_start") - F.col("b_start")
    times = F.when(late_end & (late == 0), 0).when(late_end & (late == HOUR_OFF), 1).otherwise(2)
    differ = [(F.col(f"a_{x}") != F.col(f"b_{x}")).cast("int") for x in ("destination", "distance", "fare")]
    pattern = F.array(differ[0], times, *differ[1:]).alias("pattern")
    pairs = a.join(b, route).select("a_id", "b_id", pattern).union(a.join(shifted, price).select("a_id", "b_id", pattern))
    pairs = stored(pairs.distinct(), "trip_pairs")

    counts = {tuple(r["pattern"]): r["count"] for r in pairs.groupBy("pattern").count().collect()}
    everything = a.count() * b.count()
    agree = {x: _chance(a, b, everything, *x.split()) for x in ("pickup", "destination", "start end", "distance", "fare")}
    chance = [(agree[x], 1 - agree[x]) for x in ("destination", "distance", "fare")]
    at_once = agree["start end"]
    chance.insert(1, (at_once, 2 * at_once, 1 - 3 * at_once))
    likely = match_probabilities(counts, chance, everything * agree["pickup"])
    rows = [(list(p), x) for p, x in likely.items() if x >= MIN_PROBABILITY]
    likely = originals.sparkSession.createDataFrame(rows, "pattern array<int>, likely double")
    linked = pairs.join(F.broadcast(likely), "pattern")
    for one, other in (("b_id", "a_id"), ("a_id", "b_id")):
        best = F.row_number().over(Window.partitionBy(one).orderBy(F.desc("likely"), other))
        linked = linked.withColumn("nth", best).where("nth = 1")
    return linked.select(F.col("b_id").alias("reentered_id"), F.col("a_id").alias("original_id"))
