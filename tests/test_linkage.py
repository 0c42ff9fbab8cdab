"""Links of re-entered trips, on trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from tripstack.operators.linkage import link_trips

SCHEMA = (
    "trip_id long, PU_LocID int, DO_LocID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, fare_amount double"
)


def test_links_need_no_common_number(spark):
    r, hour, originals, again = random.Random(9), dt.timedelta(hours=1), [], []
    for i in range(600):
        start = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=5 * r.randrange(3000))
        end, miles = start + dt.timedelta(minutes=5 * r.randint(1, 9)), r.randint(20, 900) / 100
        trip = [i, r.randint(1, 20), r.randint(1, 20), start, end, miles, round(3 + 2.8 * miles, 2)]
        typed, kind = [10_000 - i, *trip[1:]], i % 6
        if kind == 1:
            typed[6] += 10
        elif kind == 2:
            typed[2] = 264
        elif kind == 3:
            typed[3:5] = [start - hour, end - hour]
        elif kind == 4:
            typed[5] = 0.0
        again += [typed] if i < 400 else []
        originals += [trip] if kind != 5 else []  # the others' originals are missing
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (originals, again))
    links = {x.reentered_id: x.original_id for x in link_trips(a, b).collect()}
    wanted = {10_000 - i: i for i in range(400) if i % 6 != 5}
    right = sum(links.get(i) == original for i, original in wanted.items())
    assert right >= 0.98 * len(wanted) and right >= 0.98 * len(links)
    assert link_trips(a.limit(0), b).collect() == link_trips(a, b.limit(0)).collect() == []
