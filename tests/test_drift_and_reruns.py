"""Monthly files whose schemas drift, and layer runs that share nothing but their stores."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from tripstack import jobs
from tripstack.operators import cleaning as C
from tripstack.plans import layers as L
from tripstack.sources import read_bronze, read_trips, read_zones
from tripstack.sources.tables import TripSchemaError

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="module")
def drifted(spark, sf001):
    """Two made-up deliveries: counts as integers, and a fee spelled otherwise beside a new column."""
    root = tempfile.mkdtemp(prefix="tripstack-drift-")
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    old, new = trips.where("trip_id % 2 = 0"), trips.where("trip_id % 2 = 1")
    old.withColumn("passenger_count", F.col("passenger_count").cast("long")).coalesce(1).write.parquet(f"{root}/in/m=1")
    new = new.withColumnRenamed("Airport_fee", "airport_fee").withColumn("cbd_fee", F.lit(0.75))
    new.coalesce(1).write.parquet(f"{root}/in/m=2")
    zones = read_zones(spark, f"{sf001}/taxi_zones.parquet")
    zones.coalesce(1).write.option("header", "true").option("quoteAll", "true").csv(f"{root}/zones.csv")
    cfg = L.LayerConfig(f"{root}/bronze", "d_silver", "d_gold", f"{root}/silver.db", f"{root}/gold.db")
    L.layer_refresh(spark, f"{root}/in/*/*.parquet", f"{root}/zones.csv", cfg).collect()
    return cfg, root


def test_no_column_or_value_is_lost(spark, sf001, drifted):
    cfg, _ = drifted
    bronze, trips = read_bronze(spark, f"{cfg.bronze_root}/trips"), read_trips(spark, f"{sf001}/trips.parquet")
    check = [F.count("*"), F.sum("Airport_fee"), F.count("Airport_fee"), F.sum("passenger_count")]
    assert bronze.agg(*check).first() == trips.agg(*check).first()
    assert bronze.where("cbd_fee = 0.75").count() == trips.where("trip_id % 2 = 1").count()
    silver = spark.table("`d_silver`.`trips_cleaned`")
    clean = C.clean_trips(trips, read_zones(spark, f"{sf001}/taxi_zones.parquet"))
    assert silver.count() == clean.count()
    assert silver.where("cbd_fee = 0.75").count() == clean.where("trip_id % 2 = 1").count()


def test_a_file_without_a_needed_column_stops_the_load(spark, sf001):
    root = tempfile.mkdtemp(prefix="tripstack-missing-")
    spark.read.parquet(f"{sf001}/trips.parquet").drop("fare_amount").write.parquet(f"{root}/in")
    with pytest.raises(TripSchemaError, match="fare_amount"):
        L.build_bronze(spark, f"{root}/in/*.parquet", f"{sf001}/taxi_zones.parquet", f"{root}/bronze")
    assert not os.path.exists(f"{root}/bronze")


def test_reload_empties_a_day_without_clean_trips(spark, sf001, drifted):
    cfg, _ = drifted
    table = "`d_silver`.`trips_cleaned`"
    before = {r[0]: r[1] for r in spark.table(table).groupBy("pickup_date").count().collect()}
    day = max(before, key=before.get)
    batch = read_trips(spark, f"{sf001}/trips.parquet").where(F.to_date("tpep_pickup_datetime") == F.lit(day))
    L.load_trip_days(spark, batch.withColumn("fare_amount", F.lit(-1.0)), cfg.bronze_root, table)
    after = {r[0]: r[1] for r in spark.table(table).groupBy("pickup_date").count().collect()}
    assert after == {d: n for d, n in before.items() if d != day}
    daily = spark.table("`d_silver`.`daily_borough_trips`").agg(F.sum("nb_courses")).first()[0]
    assert daily == sum(after.values())


def _refresh(root: str, sf001: str, *more: str) -> str:
    inputs = ["--trips", f"{sf001}/trips.parquet", "--zones", f"{sf001}/taxi_zones.parquet", "--bronze-root", f"{root}/bronze"]
    return _run(root, "layer-refresh", *inputs, "--silver-location", f"{root}/silver.db", *more)


def _run(root: str, *arguments: str) -> str:
    command = [sys.executable, "-m", "tripstack", *arguments, "--gold-location", f"{root}/gold.db"]
    options = f"--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 --conf spark.sql.warehouse.dir={root}/warehouse pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": options, "PYTHONPATH": ROOT}
    done = subprocess.run(command, cwd=root, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_layers_rerun_in_separate_processes(sf001):
    root = tempfile.mkdtemp(prefix="tripstack-processes-")
    first = _refresh(root, sf001)
    assert first.count("|") > 20
    os.makedirs(f"{root}/gold.db/hourly_demand/_temporary/0", exist_ok=True)  # what a killed write leaves
    for start in ("bronze", "gold"):
        assert _refresh(root, sf001, "--start-at", start) == first
    panels = _run(root, "refresh-dashboard")
    assert panels.count("demand_curve") == 24 and panels.count("top_revenue_zones") == 10
    assert _run(root, "refresh-dashboard") == panels


def test_dashboard_of_marts_without_trips_is_empty(spark, sf001):
    root = tempfile.mkdtemp(prefix="tripstack-no-trips-")
    read_trips(spark, f"{sf001}/trips.parquet").withColumn("fare_amount", F.lit(-1.0)).write.parquet(f"{root}/trips.parquet")
    spark.read.parquet(f"{sf001}/taxi_zones.parquet").write.parquet(f"{root}/taxi_zones.parquet")
    assert jobs.dashboard_from_stored_marts(spark, root).collect() == []


def test_corrections_reach_both_stores_and_no_other_day(spark, sf001):
    """Made-up corrections: one trip withdrawn, one moved from a day that it leaves empty, one sent twice."""
    root = tempfile.mkdtemp(prefix="tripstack-corrections-")
    day = F.to_date("tpep_pickup_datetime")
    clean = C.clean_trips(read_trips(spark, f"{sf001}/trips.parquet"), read_zones(spark, f"{sf001}/taxi_zones.parquet"))
    trip = clean.select(read_trips(spark, f"{sf001}/trips.parquet").columns).where("month(tpep_pickup_datetime) = 5").limit(1)
    starts = {1: "2024-06-01 10:00:00", 2: "2024-06-01 23:00:00", 3: "2024-06-02 10:00:00", 4: "2024-06-03 10:00:00"}

    def record(trip_id, start):
        start = F.lit(start).cast("timestamp_ntz")
        return trip.withColumns({"trip_id": F.lit(trip_id).cast("long"), "tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + F.expr("INTERVAL 5 MINUTES")})

    trips = record(1, starts[1])
    for trip_id in (2, 3, 3, 4, 4):  # trips 3 and 4 were delivered twice
        trips = trips.union(record(trip_id, starts[trip_id]))
    trips.coalesce(1).write.parquet(f"{root}/in")
    b = L.build_bronze(spark, f"{root}/in/*.parquet", f"{sf001}/taxi_zones.parquet", f"{root}/bronze")
    table = L.build_silver(spark, b.trips_path, b.zones_path, "c_silver", f"{root}/silver.db")
    untouched = [f"{root}/{place}" for place in ("bronze/trips/year=2024/month=6/day=3", "silver.db/trips_cleaned/pickup_date=2024-06-03")]
    before = [sorted(os.listdir(folder)) for folder in untouched]

    moved = record(3, "2024-06-05 08:00:00").withColumns({"revision": F.lit(2), "withdrawn": F.lit(False)})
    wrong = record(3, starts[3]).withColumns({"revision": F.lit(1), "withdrawn": F.lit(False)})
    gone = record(1, starts[1]).withColumns({"revision": F.lit(1), "withdrawn": F.lit(True)})
    for _ in range(2):
        L.apply_corrections(spark, moved.union(moved).union(gone).union(wrong), f"{root}/bronze", table)
        for stored in (read_bronze(spark, b.trips_path), spark.table(table)):
            rows = stored.select("trip_id", day.cast("string")).collect()
            assert sorted(map(tuple, rows)) == [(2, "2024-06-01"), (3, "2024-06-05"), (4, "2024-06-03"), (4, "2024-06-03")]
    assert [sorted(os.listdir(folder)) for folder in untouched] == before
