"""Waits, drive times, service areas and tariffs on trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tripstack.operators.communities import zone_communities
from tripstack.operators.fleet import zone_idle_time, zone_travel_times
from tripstack.operators.tariff import tariff_fit

SCHEMA = (
    "trip_id long, PU_LocID int, DO_LocID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, RatecodeID double, fare_amount double"
)
START = dt.datetime(2024, 3, 1)


def trips(spark, rows):
    """Trips of (from, to, start and end in seconds, and if given miles, rate code and fare)."""
    made = []
    for i, (a, b, start, end, *rest) in enumerate(rows):
        times = (START + dt.timedelta(seconds=x) for x in (start, end))
        made.append((i, a, b, *times, *(rest or (1.0, 1.0, 5.0))))
    return spark.createDataFrame(made, SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(z, f"zone {z}", "even" if z % 2 == 0 else "odd") for z in range(1, 41)], "LocationID int, Zone string, Borough string")


def test_idle_time_takes_the_last_dropoff_of_any_day(spark, zones):
    r, day = random.Random(2), 86_400
    rows = [(1, 2, 0, 100), (2, 1, 100, 200), (2, 3, 3 * day, 3 * day + 5), (3, 3, 5 * day, 5 * day + 9), (4, 4, 50, 60)]
    rows += [(r.randint(5, 8), r.randint(5, 8), s, s + r.randint(1, 5000)) for s in (r.randrange(6 * day) for _ in range(400))]
    waits = {}
    for a, _, start, _ in rows:
        ends = [end for _, b, _, end in rows if b == a and end <= start]
        waits.setdefault((a, start % day // 3600), []).append(start - max(ends) if ends else None)
    silver = trips(spark, rows)
    got = {(x.location_id, x.pickup_hour): x for x in zone_idle_time(silver.union(silver.limit(50)), zones).collect()}
    assert got.keys() == waits.keys()
    for key, own in waits.items():
        known = [x for x in own if x is not None]
        median = float(np.median(known)) if known else None
        assert tuple(got[key])[2:] == (f"zone {key[0]}", len(own), len(own) - len(known), median)
    assert got[2, 0].median_idle_seconds == (0 + 3 * day - 100) / 2


def test_travel_times_go_by_way_of_other_zones(spark):
    rows = [(a, a + 1, 0, 60 + a) for a in range(1, 20)] + [(1, 3, 0, 500), (1, 3, 0, 700), (30, 31, 0, 5), (5, 5, 0, 1), (20, 1, 0, 10)]
    got = {(x.from_id, x.to_id): (x.direct_seconds, x.seconds) for x in zone_travel_times(trips(spark, rows)).collect()}
    assert got[1, 3] == (600.0, 123.0) and got[1, 2] == (61.0, 61.0) and got[30, 31] == (5.0, 5.0)
    assert got[1, 20] == (None, float(sum(60 + a for a in range(1, 20)))) and got[3, 2] == (None, got[3, 20][1] + 10 + 61)
    assert len(got) == 20 * 19 + 1
    assert zone_travel_times(trips(spark, rows).limit(0)).collect() == []


def test_communities_find_planted_groups_whatever_the_boroughs(spark, zones):
    r = random.Random(3)
    groups = [range(1, 11), range(11, 26), range(26, 40)]
    rows = [(r.choice(g), r.choice(g if r.random() < 0.8 else range(1, 40)), 0, 60) for g in groups for _ in range(1500)]
    got = {x.location_id: x.community for x in zone_communities(trips(spark, rows), zones).collect()}
    assert got == {z: g[0] for g in groups for z in g}
    assert zone_communities(trips(spark, rows).orderBy("PU_LocID").repartition(3), zones).count() == 39
    assert zone_communities(trips(spark, rows).limit(0), zones).collect() == []


def test_tariff_is_recovered_from_fares_of_which_some_are_odd(spark):
    r, rows = random.Random(6), []
    for code, prices in ((1.0, (3.0, 2.8, 0.35)), (2.0, (70.0, 0.0, 0.0)), (None, (4.0, 1.0, -0.1))):
        for _ in range(600):
            seconds, miles = r.randint(60, 4000), r.uniform(0.1, 1.0)
            fare = prices[0] + prices[1] * miles + prices[2] * seconds / 60
            rows.append((1, 1, 0, seconds, miles, code, fare if r.random() < 0.8 else r.uniform(1, 500)))
    rows += [(1, 1, 0, 60, 900.0, 1.0, 3.0)] * 50  # faster than any taxi
    rows += [(1, 1, 0, 200_000, 2000.0, 1.0, 9.0)] * 5  # slow enough, but far off the tariff
    got = {x.rate_code: x for x in tariff_fit(trips(spark, rows)).collect()}
    assert {c: x.trips for c, x in got.items()} == {1: 605, 2: 600, None: 600}
    for code, prices in ((1, (3.0, 2.8, 0.35)), (2, (70.0, 0.0, 0.0)), (None, (4.0, 1.0, -0.1))):
        own = [(m, s / 60, f) for _, _, _, s, m, c, f in rows if c == code and m != 900]
        found, planted = (sum(abs(f - p[0] - p[1] * m - p[2] * t) for m, t, f in own) / len(own) for p in (tuple(got[code])[2:5], prices))
        assert got[code].mean_abs_error == pytest.approx(found)
        assert found <= planted * 1.001 + 0.001
    assert tariff_fit(trips(spark, rows).limit(0)).collect() == []
