"""A hand-made set of 23 trips and 7 zones with known results.

The rows are made up for the tests.  Trips 1 to 8 reach silver; trips 9 to 23
are copies of trip 1 with one change each, so that every quality rule removes
at least one row.
"""

from __future__ import annotations

import datetime as dt

from tripstack.schemas import TRIP_COLUMNS, TRIPS_SCHEMA, ZONES_SCHEMA

D = dt.datetime
NAN = float("nan")

ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (56, "Queens", "Corona", "Boro Zone"),
    (57, "Queens", "Corona", "Boro Zone"),
    (132, "Queens", "JFK Airport", "Airports"),
    (161, "Manhattan", "Midtown Center", "Yellow Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Outside of NYC", "N/A"),
]


def _trip(trip_id, pickup, dropoff, pax, dist, pu, do, pay, fare):
    row = dict.fromkeys(TRIP_COLUMNS)
    row.update(trip_id=trip_id, VendorID=1, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff,
               passenger_count=pax, trip_distance=dist, PULocationID=pu, DOLocationID=do,
               payment_type=pay, fare_amount=fare, extra=0.0, mta_tax=0.5, tip_amount=0.0,
               tolls_amount=0.0, improvement_surcharge=1.0, total_amount=None if fare is None else fare + 1.5,
               RatecodeID=1.0, store_and_fwd_flag="N", congestion_surcharge=0.0, Airport_fee=0.0)
    return row


KEPT = [
    _trip(1, D(2024, 1, 1, 8, 0), D(2024, 1, 1, 8, 20), 1.0, 2.0, 161, 132, 1, 20.0),
    _trip(2, D(2024, 1, 1, 8, 30), D(2024, 1, 1, 8, 50), 6.0, 1.0, 161, 161, 2, 10.0),
    _trip(3, D(2024, 1, 1, 9, 0), D(2024, 1, 1, 9, 10), 2.0, 1.5, 161, 56, 1, 15.0),
    _trip(4, D(2024, 1, 1, 23, 55), D(2024, 1, 2, 0, 10), 1.0, 1.0, 161, 1, 1, 5.0),
    _trip(5, D(2024, 1, 2, 8, 0), D(2024, 1, 2, 8, 10), 1.0, 1.0, 56, 161, 3, 8.0),
    _trip(6, D(2024, 1, 2, 8, 15), D(2024, 1, 2, 8, 25), 1.0, 1.0, 57, 161, 4, 12.0),
    _trip(7, D(2024, 2, 29, 0, 0), D(2024, 2, 29, 0, 40), 1.0, 17.0, 264, 265, 6, 70.0),
    _trip(8, D(2009, 1, 1, 9, 0), D(2009, 1, 1, 9, 30), 1.0, 3.0, 132, 161, 5, 30.0),
]

# Copies of trip 1, each with one change, in the order of the rule that drops it.
CHANGES = [
    (9, {"fare_amount": 0.0}), (10, {"fare_amount": -5.0}), (11, {"fare_amount": None}),
    (12, {"fare_amount": NAN}), (13, {"trip_distance": 0.0}),
    (14, {"tpep_dropoff_datetime": D(2024, 1, 1, 8, 0)}), (15, {"tpep_dropoff_datetime": D(2024, 1, 1, 7, 59)}),
    (16, {"tpep_pickup_datetime": None}),
    (17, {"passenger_count": 0.0}), (18, {"passenger_count": 7.0}), (19, {"passenger_count": None}),
    (20, {"PULocationID": 999}), (21, {"DOLocationID": None}),
    (22, {"payment_type": 0}), (23, {"payment_type": None}),
]


def rejected():
    rows = []
    for trip_id, change in CHANGES:
        row = dict(KEPT[0])
        row.update(change, trip_id=trip_id)
        rows.append(row)
    return rows


def trips_df(spark):
    rows = [tuple(r[c] for c in TRIP_COLUMNS) for r in KEPT + rejected()]
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def zones_df(spark):
    return spark.createDataFrame(ZONES, ZONES_SCHEMA)
