"""Use of the fleet on trips made up for the test, at the edges of hours and of the sharing gap."""

from __future__ import annotations

import datetime as dt

from tripstack.operators.fleet import shared_ride_potential, taxis_in_use, zone_shift_value

SCHEMA = "trip_id long, PU_LocID int, DO_LocID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, fare_amount double"


def trips(spark, *rows):
    """Trips of (id, from, to, start minute, end minute, passengers, fare)."""
    start = dt.datetime(2024, 3, 1, 10)
    made = [(i, a, b, start + dt.timedelta(minutes=s), start + dt.timedelta(minutes=e), float(p), float(f)) for i, a, b, s, e, p, f in rows]
    return spark.createDataFrame(made, SCHEMA)


def test_taxis_in_use_at_the_edges_of_hours(spark):
    silver = trips(
        spark, (1, 1, 1, 0, 60, 1, 5), (1, 1, 1, 0, 60, 1, 5),  # a repeat, over on the hour
        (2, 1, 1, 30, 45, 1, 5), (3, 1, 1, 45, 50, 1, 5),  # one ends as the other starts
        (4, 1, 1, 150, 330, 1, 5),  # from 12:30 to 15:30, nothing changes in two hours of it
    )
    got = {r.hour_start.hour: (r.peak_taxis, round(r.taxi_hours, 9)) for r in taxis_in_use(silver).collect()}
    assert got == {10: (2, round(80 / 60, 9)), 12: (1, 0.5), 13: (1, 1.0), 14: (1, 1.0), 15: (1, 0.5)}
    assert taxis_in_use(silver.limit(0)).collect() == []


def test_shared_rides_count_gap_seats_and_repeats(spark):
    silver = trips(
        spark, (1, 1, 2, 0, 5, 3, 5), (2, 1, 2, 10, 15, 3, 5), (3, 1, 2, 21, 30, 1, 5),  # exactly ten minutes, then eleven
        (4, 3, 4, 0, 5, 4, 5), (5, 3, 4, 1, 5, 3, 5), (6, 3, 4, 2, 5, 6, 5),  # no two fit
        (7, 5, 6, 0, 5, 1, 5), (7, 5, 6, 0, 5, 1, 5),  # a repeat is no partner
        (8, 7, 8, 0, 5, 5, 5), (9, 7, 8, 0, 5, 1, 5), (10, 7, 8, 0, 5, 5, 5),
    )
    got = {(r.PU_LocID, r.DO_LocID): (r.trips, r.shareable_trips) for r in shared_ride_potential(silver).collect()}
    assert got == {(1, 2): (3, 2), (3, 4): (3, 0), (5, 6): (1, 0), (7, 8): (3, 3)}


def test_shift_ends_where_no_trip_starts(spark):
    silver = trips(spark, (1, 1, 2, 0, 30, 1, 10), (2, 2, 2, 0, 60, 1, 20), (3, 2, 3, 0, 60, 1, 20))
    zones = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "LocationID int, Zone string")
    got = {r.zone: (r.expected_fare, r.expected_hours) for r in zone_shift_value(silver, zones, trips=3).collect()}
    assert got == {"A": (10 + 20 + 10, 0.5 + 1 + 0.5), "B": (20 + 10 + 5, 1 + 0.5 + 0.25)}
