"""Levels of weekly demand against plain dynamic programming, on series made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

from tripstack.operators.demand import LEVEL_COST, demand_change_points

FIRST = dt.date(2024, 1, 1)


def _cost(counts):
    total = sum(counts)
    return LEVEL_COST - (2 * total * math.log(total / len(counts)) if total else 0)


def _least(counts):
    best = [0.0]
    for end in range(1, len(counts) + 1):
        best.append(min(best[s] + _cost(counts[s:end]) for s in range(end)))
    return best[-1]


def test_levels_have_the_least_cost_and_find_planted_changes(spark):
    r = random.Random(4)
    series = {1: [9] * 20 + [40] * 32, 2: [0] * 30 + [25] * 22, 3: [1] + [0] * 51, 4: [7] * 52}
    series |= {z: [r.randint(0, r.choice([3, 30])) for _ in range(52)] for z in range(5, 12)}
    days = [(z, FIRST + dt.timedelta(7 * w + r.randrange(7))) for z, counts in series.items() for w, n in enumerate(counts) for _ in range(n)]
    days += [(1, FIRST - dt.timedelta(1)), (2, FIRST + dt.timedelta(364)), (12, FIRST - dt.timedelta(1))]
    silver = spark.createDataFrame(days, "PU_LocID int, pickup_date date")
    zones = spark.createDataFrame([(z, f"zone {z}") for z in range(1, 14)], "LocationID int, Zone string")
    found = {}
    for row in sorted(demand_change_points(silver, zones).collect()):
        found.setdefault(row.location_id, []).append(row)
    assert found.keys() == series.keys()
    for zone, rows in found.items():
        at = 0
        for row in rows:
            own = series[zone][at : at + row.weeks]
            assert (row.first_week, row.trips, row.zone) == (FIRST + dt.timedelta(7 * at), sum(own), f"zone {zone}")
            assert math.isclose(row.weekly_trips, sum(own) / len(own))
            at += row.weeks
        assert at == 52
        edges = [(row.first_week - FIRST).days // 7 for row in rows] + [52]
        cost = sum(_cost(series[zone][a:b]) for a, b in zip(edges, edges[1:]))
        assert math.isclose(cost, _least(series[zone]), abs_tol=1e-6)
    assert [r.weeks for r in found[1]] == [20, 32] and [r.weeks for r in found[2]] == [30, 22] and len(found[4]) == 1
    assert demand_change_points(silver.limit(0), zones).collect() == []
