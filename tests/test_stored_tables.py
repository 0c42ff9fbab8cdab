"""Stored tables when a write is killed, a day changes or files differ."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rowcompare import duck_rows, same_rows
from tripstack.operators import reports as R
from tripstack.oracle import over_silver
from tripstack.plans import layers as L
from tripstack.sources import read_trips
from tripstack.sources.tables import files_by_schema, validate_trip_schema


@pytest.fixture(scope="module")
def stores(spark, sf001):
    root = tempfile.mkdtemp(prefix="tripstack-stored-")
    cfg = L.LayerConfig(f"{root}/bronze", "s_silver", "s_gold", f"{root}/silver.db", f"{root}/gold.db")
    L.layer_refresh(spark, f"{sf001}/trips.parquet", f"{sf001}/taxi_zones.parquet", cfg)
    return cfg


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _marts(spark):
    return _rows(R.marts_in_one(*(spark.table(f"`s_gold`.`{mart}`") for mart in L.GOLD_MARTS)))


def test_a_killed_write_leaves_the_old_table(spark, stores):
    name = "`s_gold`.`hourly_demand`"
    before = _rows(spark.table(name))
    broken = spark.table(name).withColumn("total_trips", F.raise_error(F.lit("killed")).cast("long"))
    for _ in range(2):
        with pytest.raises(Exception, match="killed"):
            L._save_table(broken, name, None)
        spark.catalog.refreshTable(name)
        assert _rows(spark.table(name)) == before
    # Another session knows only the files, and finds the complete ones.
    spark.sql(f"DROP TABLE {name}")
    L.attach_tables(spark, "s_gold", stores.gold_location, dict.fromkeys(L.GOLD_MARTS))
    assert _rows(spark.table(name)) == before
    L._save_table(spark.createDataFrame([(1, "x")], "pickup_hour int, other string"), name, None)
    assert _rows(spark.table(name)) == [(1, "x")]
    L.build_gold(spark, "`s_silver`.`trips_cleaned`", "s_gold", stores.gold_location)
    assert _rows(spark.table(name)) == before


def test_marts_follow_one_changed_day(spark, sf001, stores):
    silver = "`s_silver`.`trips_cleaned`"
    assert same_rows(_marts(spark), duck_rows(sf001, over_silver(R.MARTS_IN_ONE_SQL))[1]) is None
    whole = _marts(spark)
    day = spark.table(silver).groupBy("pickup_date").count().orderBy(F.desc("count")).first()[0]
    trips = read_trips(spark, f"{sf001}/trips.parquet").where(F.to_date("tpep_pickup_datetime") == F.lit(day))
    L.load_trip_days(spark, trips.withColumns({"PULocationID": F.lit(1), "fare_amount": F.lit(7.0)}), stores.bronze_root, silver)
    L.refresh_marts(spark, silver, "s_gold", [day])
    changed = _marts(spark)
    L.build_gold(spark, silver, "s_gold", stores.gold_location)
    assert changed == _marts(spark) != whole
    L.load_trip_days(spark, trips, stores.bronze_root, silver)
    for _ in range(2):
        L.refresh_marts(spark, silver, "s_gold", [day])
        assert _marts(spark) == whole
    scan = L.read_silver(spark, silver).where(F.col("pickup_date").isin([day]))
    assert len(scan.inputFiles()) < len(spark.table(silver).inputFiles()) / 10


def test_a_killed_correction_is_completed_by_the_next(spark, stores, monkeypatch):
    silver, trips = "`s_silver`.`trips_cleaned`", L.read_bronze(spark, f"{stores.bronze_root}/trips")
    before, raw = spark.table(silver).count(), trips.count()
    day = spark.table(silver).groupBy("pickup_date").count().orderBy(F.desc("count")).first()[0]
    ids = [r[0] for r in spark.table(silver).where(F.col("pickup_date") == day).select("trip_id").distinct().limit(2).collect()]
    batch = trips.where(F.col("trip_id").isin(ids)).drop("year", "month", "day").withColumns({"revision": F.lit(1), "withdrawn": F.lit(True)})
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    gone = trips.where(F.col("trip_id").isin(ids)).count()
    load = L.load_trip_days

    def killed(*_):
        # The day has lost its trips, and their replacement is not there yet.
        none = batch.drop("revision", "withdrawn").limit(0)
        none.write.mode("overwrite").parquet(f"{stores.bronze_root}/trips/year={day.year}/month={day.month}/day={day.day}")
        raise RuntimeError("killed")

    monkeypatch.setattr(L, "load_trip_days", killed)
    with pytest.raises(RuntimeError, match="killed"):
        L.apply_corrections(spark, batch.where(F.col("trip_id") == ids[0]), stores.bronze_root, silver)
    monkeypatch.setattr(L, "load_trip_days", load)
    L.apply_corrections(spark, batch, stores.bronze_root, silver)
    spark.catalog.refreshTable(silver)
    assert L.read_bronze(spark, f"{stores.bronze_root}/trips").count() == raw - gone
    assert spark.table(silver).count() == before - gone


def test_files_are_grouped_by_names_and_types(spark):
    root = tempfile.mkdtemp(prefix="tripstack-footers-")
    kinds = ["a long", "a double", "A long", "a long, b string"]
    for i in range(12):
        values = (1.0 if i % 4 == 1 else 1, "x")[: 1 + (i % 4 == 3)]
        spark.createDataFrame([values], kinds[i % 4]).coalesce(1).write.parquet(f"{root}/{i}")
    groups = files_by_schema(spark, [f"{root}/{i}" for i in range(12)])
    assert sorted(len(x) for x in groups) == [3, 3, 3, 3]
    files = [f for i in range(12) for f in spark.read.parquet(f"{root}/{i}").inputFiles()]
    groups = files_by_schema(spark, files)
    assert sorted(len(x) for x in groups) == [3, 3, 3, 3] and sorted(sum(groups, [])) == sorted(files)
    assert files_by_schema(spark, []) == [] and files_by_schema(spark, files[:1]) == [files[:1]]


def test_required_names_match_exactly(spark, sf001):
    schema = read_trips(spark, f"{sf001}/trips.parquet").withColumnRenamed("PULocationID", "pulocationid").schema
    found = {r.column_name: (r.found_type, r.accepted) for r in validate_trip_schema(spark, schema).collect()}
    assert found["PULocationID"] == (None, False) and found["DOLocationID"] == ("int", True)
    assert all(r.accepted for r in validate_trip_schema(spark, schema, any_case=True).collect())
