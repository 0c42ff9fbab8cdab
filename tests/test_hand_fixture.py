"""Known results on the hand-made trips: rules, ranks with ties, marts and the baseline."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixture_trips import trips_df, zones_df
from tripstack.operators import cleaning as C
from tripstack.operators import marts as M
from tripstack.operators import reports as R


@pytest.fixture(scope="module")
def silver(spark):
    return C.clean_trips(trips_df(spark), zones_df(spark), spark).cache()


def test_six_rules_keep_eight_trips(silver):
    assert sorted(r.trip_id for r in silver.select("trip_id").collect()) == list(range(1, 9))


def test_funnel_counts_each_rule(spark):
    rows = C.quality_rule_funnel(trips_df(spark), zones_df(spark)).orderBy("rule_order").collect()
    assert [r.rows_out for r in rows] == [19, 18, 15, 12, 10, 8]
    assert rows[0].rows_in == 23
    assert [r.rows_removed for r in rows] == [4, 1, 3, 3, 2, 2]


def test_quarantine_plus_silver_is_the_input(spark, silver):
    q = C.quarantine_trips(trips_df(spark), zones_df(spark))
    tags = {r.trip_id: r.failed_rule for r in q.collect()}
    assert len(tags) == 15
    assert tags[12] == "positive_fare" and tags[16] == "chronological" and tags[21] == "known_zones"
    assert set(tags) | {r.trip_id for r in silver.collect()} == set(range(1, 24))


def test_zone_hour_rank_ties_leave_gap(silver):
    rows = {(r.pickup_zone, r.pickup_hour): (r.revenu_moyen, r.rang_rentabilite)
            for r in M.zone_hour_fare_rank(silver).collect()}
    assert rows == {
        ("Corona", 8): (10.0, 1), ("JFK Airport", 9): (30.0, 1), ("Midtown Center", 8): (15.0, 1),
        ("Midtown Center", 9): (15.0, 1), ("Midtown Center", 23): (5.0, 3), ("N/A", 0): (70.0, 1),
    }


def test_daily_borough_trips(silver):
    rows = {tuple(r) for r in M.daily_borough_trips(silver).collect()}
    assert rows == {
        (dt.date(2009, 1, 1), "Queens", 1), (dt.date(2024, 1, 1), "Manhattan", 4),
        (dt.date(2024, 1, 2), "Queens", 2), (dt.date(2024, 2, 29), "Unknown", 1),
    }


def test_zone_performance_in_revenue_order(silver):
    rows = [tuple(r) for r in M.zone_performance(silver).collect()]
    assert rows == [
        ("Unknown", "N/A", 1, 70.0, 70.0), ("Manhattan", "Midtown Center", 4, 12.5, 50.0),
        ("Queens", "JFK Airport", 1, 30.0, 30.0), ("Queens", "Corona", 2, 10.0, 20.0),
    ]


def test_hourly_demand_in_hour_order(silver):
    assert [tuple(r) for r in M.hourly_demand(silver).collect()] == [
        (0, 1, 70.0), (8, 4, 12.5), (9, 2, 22.5), (23, 1, 5.0)]


def test_payment_analysis_by_trip_count(silver):
    rows = [tuple(r) for r in M.payment_analysis(silver).collect()]
    assert [r[0] for r in rows] == ["Credit card", "Cash", "Dispute", "No charge", "Unknown", "Voided trip"]
    assert rows[0][1:] == (3, pytest.approx(40.0 / 3), 40.0)


def test_baseline_is_mean_of_rounded_hourly_means(silver):
    baseline = R.hourly_fare_baseline(M.hourly_demand(silver)).first().baseline
    assert baseline == pytest.approx(27.5)
