"""Held-out acceptance of the models and a brute-force check of the flow ranks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tripstack import jobs


@pytest.fixture(scope="module")
def silver_pd(spark, sf01):
    return jobs.silver_of(spark, sf01).toPandas()


def test_fare_model_halves_the_median_baseline(spark, sf01, silver_pd):
    scored = jobs.fare_model(spark, sf01).toPandas()
    train = silver_pd[silver_pd.pickup_date < pd.Timestamp("2024-11-01").date()]
    test = silver_pd[(silver_pd.pickup_date >= pd.Timestamp("2024-11-01").date())
                     & (silver_pd.pickup_date < pd.Timestamp("2025-01-01").date())]
    assert len(scored) == len(test)
    baseline = (scored.fare_amount - train.fare_amount.median()).abs().mean()
    assert (scored.fare_amount - scored.predicted_fare).abs().mean() <= 0.5 * baseline


def test_tip_model_beats_the_share_baseline(spark, sf01, silver_pd):
    scored = jobs.tip_model(spark, sf01).toPandas()
    card = silver_pd[(silver_pd.payment_method == "Credit card")
                     & (silver_pd.pickup_date < pd.Timestamp("2024-11-01").date())]
    share = (card.tip_amount > 0).mean()
    y = scored.tipped.astype(float).to_numpy()
    p = np.clip(scored.probability.to_numpy(), 1e-15, 1 - 1e-15)
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    base = -(y * np.log(share) + (1 - y) * np.log(1 - share)).mean()
    assert ((p >= 0) & (p <= 1)).all() and loss <= base + 0.01


def test_forecast_beats_last_week(spark, sf01, silver_pd):
    fc = jobs.demand_forecast(spark, sf01).toPandas()
    s = silver_pd.assign(hour_start=pd.to_datetime(silver_pd.tpep_pickup_datetime).dt.floor("h"))
    counts = s.groupby(["pickup_borough", "hour_start"]).size()
    naive = np.array([counts.get((b, h - pd.Timedelta(days=7)), 0) for b, h in zip(fc.pickup_borough, fc.hour_start)])
    actual = np.array([counts.get((b, h), 0) for b, h in zip(fc.pickup_borough, fc.hour_start)])
    assert len(fc) == 168 * silver_pd.pickup_borough.nunique()
    assert (fc.actual.to_numpy() == actual).all()
    assert np.abs(actual - fc.forecast).sum() <= 1.1 * np.abs(actual - naive).sum()


def test_flow_rank_equals_dense_power_iteration(spark, sf001):
    silver = jobs.silver_of(spark, sf001).toPandas()
    got = jobs.zone_flow_rank(spark, sf001).toPandas()
    nodes = sorted(set(silver.PU_LocID) | set(silver.DO_LocID))
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    moves = silver[silver.PU_LocID != silver.DO_LocID].groupby(["PU_LocID", "DO_LocID"]).size()
    for (u, v), c in moves.items():
        w[idx[u], idx[v]] = c
    out = w.sum(axis=1)
    share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (share.T @ r + r[out == 0].sum() / n)
    ref = {z: r[idx[z]] for z in nodes}
    assert len(got) == n and abs(got["rank"].sum() - 1.0) < 1e-9
    for row in got.itertuples():
        assert abs(row.rank - ref[row.location_id]) <= 1e-4 * ref[row.location_id]


def test_clusters_cover_every_pickup_zone(spark, sf001):
    got = jobs.zone_demand_clusters(spark, sf001).toPandas()
    silver = jobs.silver_of(spark, sf001).select("PU_LocID").distinct().count()
    assert len(got) == silver and got.cluster.between(0, 3).all() and got.peak_hour.between(0, 23).all()


def test_sampled_estimate_within_bound(spark, sf01, silver_pd):
    got = jobs.sampled_revenue_estimate(spark, sf01).first()
    exact = silver_pd.fare_amount.sum()
    bound = 4 * np.sqrt((1 - 0.1) / 0.1 * (silver_pd.fare_amount ** 2).sum())
    assert got.fraction == 0.1 and abs(got.estimate - exact) <= bound


def test_approximate_quantiles_within_rank_tolerance(spark, sf01, silver_pd):
    got = jobs.approx_fare_quantiles(spark, sf01).toPandas()
    for row in got.itertuples():
        fares = np.sort(silver_pd[silver_pd.pickup_hour == row.pickup_hour].fare_amount.to_numpy())
        n = len(fares)
        tol = int(np.ceil(0.01 * n))
        for value, q in ((row.median_fare, 0.5), (row.p90_fare, 0.9)):
            target = int(np.ceil(q * n))
            lo, hi = np.searchsorted(fares, value, "left") + 1, np.searchsorted(fares, value, "right")
            assert row.trips == n and lo <= target + tol and hi >= target - tol


def test_distinct_destinations_within_five_percent(spark, sf01, silver_pd):
    got = jobs.approx_distinct_destinations(spark, sf01).toPandas().set_index("PU_LocID")
    exact = silver_pd.groupby("PU_LocID").DO_LocID.nunique()
    assert set(got.index) == set(exact.index)
    assert ((got.distinct_dropoffs - exact).abs() <= 0.05 * exact).all()


def test_heavy_pairs_cover_the_threshold(spark, sf01, silver_pd):
    got = jobs.approx_top_od_pairs(spark, sf01).toPandas()
    counts = silver_pd.groupby(["PU_LocID", "DO_LocID"]).size()
    n = len(silver_pd)
    must = set(counts[counts >= 0.002 * n].index)
    listed = set(zip(got.PU_LocID, got.DO_LocID))
    assert must <= listed and all(counts[p] >= 0.001 * n for p in listed)


def test_training_rows_are_dealt_over_tasks(spark):
    from tripstack.operators.models import dealt_for_training

    one_task = spark.range(1000).coalesce(1)
    dealt = dealt_for_training(one_task, rows=100)
    held = dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(held) == 1000 and max(held) <= 110
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    assert dealt_for_training(one_task, rows=1000).rdd.getNumPartitions() == 1
