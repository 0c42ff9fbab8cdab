"""Layer jobs: round trips through storage, reruns, pruned reads and maintenance."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rowcompare import duck_rows, same_rows
from tripstack import jobs
from tripstack.operators import cleaning as C
from tripstack.operators import reports as R
from tripstack.plans import layers as L
from tripstack.plans import maintenance as MT
from tripstack.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, TRIP_COLUMNS
from tripstack.sources import read_bronze, read_trips, read_zones


@pytest.fixture(scope="module")
def stores(spark, odd):
    root = tempfile.mkdtemp(prefix="tripstack-layers-")
    cfg = L.LayerConfig(f"{root}/bronze", "t_silver", "t_gold", f"{root}/silver.db", f"{root}/gold.db")
    counts = {r.table_name: r.row_count for r in
              L.layer_refresh(spark, f"{odd}/trips.parquet", f"{odd}/taxi_zones.parquet", cfg).collect()}
    return cfg, counts, root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_bronze_keeps_every_row(spark, odd, stores):
    cfg, counts, _ = stores
    bronze = read_bronze(spark, f"{cfg.bronze_root}/trips")
    expected = C.with_date_parts(read_trips(spark, f"{odd}/trips.parquet"))
    assert counts["bronze_trips"] == expected.count()
    assert same_rows(_rows(bronze), _rows(expected.select(BRONZE_COLUMNS))) is None
    assert counts["bronze_zones"] == 265


def test_null_pickup_lands_with_null_date_parts(spark, stores):
    cfg, _, _ = stores
    bronze = read_bronze(spark, f"{cfg.bronze_root}/trips")
    nulls = bronze.where(F.col("tpep_pickup_datetime").isNull())
    assert nulls.count() > 0
    assert nulls.where(F.col("year").isNotNull() | F.col("day").isNotNull()).count() == 0


def test_silver_table_equals_in_memory_silver(spark, odd, stores):
    cfg, counts, _ = stores
    stored = L.read_silver(spark, f"`{cfg.silver_database}`.`trips_cleaned`")
    direct = C.clean_trips(read_trips(spark, f"{odd}/trips.parquet"), read_zones(spark, f"{odd}/taxi_zones.parquet"))
    assert counts["silver_trips"] == direct.count()
    assert same_rows(_rows(stored), _rows(direct)) is None


def test_zone_names_read_back_unchanged(spark, stores):
    cfg, _, _ = stores
    stored = {r.pickup_zone for r in spark.table(f"`{cfg.silver_database}`.`zone_hour_fare_rank`").collect()}
    silver = {r.pickup_zone for r in spark.table(f"`{cfg.silver_database}`.`trips_cleaned`")
              .select("pickup_zone").distinct().collect()}
    assert stored == silver
    assert any("/" in z for z in stored)


def test_gold_marts_reconcile(spark, stores):
    cfg, counts, _ = stores
    checks = L.mart_reconciliation(spark, f"`{cfg.silver_database}`.`trips_cleaned`",
                                   cfg.silver_database, cfg.gold_database).collect()
    assert len(checks) == 6 and all(c.passed for c in checks)
    assert counts["hourly_demand"] <= 24 and counts["payment_analysis"] <= 6


def test_rerun_changes_nothing(spark, odd, stores):
    cfg, counts, _ = stores
    again = {r.table_name: r.row_count for r in
             L.layer_refresh(spark, f"{odd}/trips.parquet", f"{odd}/taxi_zones.parquet", cfg,
                             start_at="silver").collect()}
    assert again == counts


def test_day_slice_reads_only_matching_partitions(spark, stores):
    cfg, _, _ = stores
    sliced = L.bronze_day_slice(spark, f"{cfg.bronze_root}/trips")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "make_date" in plan
    listed = set(re.findall(r"year=\d+/month=\d+", sliced._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation().location().rootPaths().mkString(" ")))
    assert listed == {"year=2024/month=3"}
    dates = {r[0] for r in sliced.select(F.to_date("tpep_pickup_datetime")).distinct().collect()}
    assert dates and all(d.year == 2024 and d.month == 3 for d in dates)
    whole = read_bronze(spark, f"{cfg.bronze_root}/trips")
    assert sliced.columns == whole.columns and sliced.count() == whole.where("year = 2024 and month = 3").count()
    assert L.bronze_day_slice(spark, f"{cfg.bronze_root}/trips", dt.date(1950, 1, 1), dt.date(1950, 1, 3)).count() == 0


def test_pages_of_stored_marts_do_not_read_trips(spark, odd, stores):
    cfg, _, _ = stores
    fresh = {"zone_performance": jobs.page_zone_performance, "hourly_demand": jobs.page_hourly_demand,
             "payment_analysis": jobs.page_payment_analysis}
    for mart, page in fresh.items():
        stored = R.page(L.read_mart(spark, cfg.gold_database, mart), 2, 5)
        assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in page(spark, odd, 2, 5).collect()]
        assert all(f"/{mart}/" in path for path in stored.inputFiles())


def test_summaries_alone_are_stored_by_partition(spark, odd, stores):
    cfg, _, _ = stores
    for name, query in (("zone_hour_fare_rank", jobs.zone_hour_fare_rank), ("daily_borough_trips", jobs.daily_borough_trips)):
        alone = query(spark, odd)
        assert all("/pickup_" in path for path in alone.inputFiles())
        assert same_rows(_rows(alone), _rows(spark.table(f"`{cfg.silver_database}`.`{name}`").select(alone.columns))) is None


def test_incremental_load_is_idempotent(spark, odd, stores):
    cfg, counts, _ = stores
    table = f"`{cfg.silver_database}`.`trips_cleaned`"
    before = _rows(L.read_silver(spark, table))
    pu = F.col("tpep_pickup_datetime")
    march = read_trips(spark, f"{odd}/trips.parquet").where(
        (pu >= F.lit("2024-03-01").cast("timestamp_ntz")) & (pu < F.lit("2024-04-01").cast("timestamp_ntz")))
    for _ in range(2):
        L.load_trip_days(spark, march, cfg.bronze_root, table)
        spark.catalog.refreshTable(table)
        assert same_rows(_rows(L.read_silver(spark, table)), before) is None
    assert read_bronze(spark, f"{cfg.bronze_root}/trips").count() == counts["bronze_trips"]


def test_compaction_keeps_rows_and_shrinks_files(spark, odd):
    root = tempfile.mkdtemp(prefix="tripstack-compact-")
    small = C.with_date_parts(read_trips(spark, f"{odd}/trips.parquet"))
    small.repartition(6).write.partitionBy("year", "month", "day").parquet(f"{root}/small")
    out = MT.compact_bronze_days(spark, f"{root}/small", f"{root}/compact")
    assert same_rows(_rows(out), _rows(read_bronze(spark, f"{root}/small"))) is None
    for day_dir in glob.glob(f"{root}/compact/year=*/month=*/day=*"):
        rel = os.path.relpath(day_dir, f"{root}/compact")
        before = glob.glob(os.path.join(root, "small", rel, "*.parquet"))
        after = glob.glob(os.path.join(day_dir, "*.parquet"))
        assert len(after) == 1 <= len(before)
    # A table over the store turns to the compacted files at once, with all its rows.
    spark.sql(f"CREATE TABLE compacted USING parquet LOCATION '{root}/small'")
    MT.swap_table_location(spark, "compacted", f"{root}/compact")
    spark.catalog.recoverPartitions("compacted")
    assert spark.table("compacted").count() == out.count()
    assert all(f"{root}/compact/" in f for f in spark.table("compacted").inputFiles())


def test_recompression_skips_converted_files(spark, sf001):
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="tripstack-codec-")
    trips = read_trips(spark, f"{sf001}/trips.parquet")
    trips.coalesce(1).write.option("compression", "zstd").parquet(f"{root}/a")
    trips.limit(5).coalesce(1).write.option("compression", "snappy").parquet(f"{root}/b")
    src = glob.glob(f"{root}/a/*.parquet")[0]
    done = os.path.join(root, "already_snappy.parquet")
    os.rename(glob.glob(f"{root}/b/*.parquet")[0], done)
    before = open(src, "rb").read()
    converted = MT.recompress_parquet(spark, [src, done], f"{root}/out")
    assert converted == [src]
    assert open(src, "rb").read() == before
    out = read_trips(spark, f"{root}/out")
    assert same_rows(_rows(out), _rows(trips)) is None
    for f in glob.glob(f"{root}/out/*.parquet"):
        assert pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "SNAPPY"


def test_mixed_integer_and_double_files_read_as_one(spark, sf001):
    root = tempfile.mkdtemp(prefix="tripstack-drift-")
    trips = read_trips(spark, f"{sf001}/trips.parquet")
    trips.where("trip_id % 2 = 0").withColumn("passenger_count", F.col("passenger_count").cast("long")) \
        .write.parquet(f"{root}/ints")
    trips.where("trip_id % 2 = 1").write.parquet(f"{root}/doubles")
    from tripstack.sources import read_trip_files

    files = glob.glob(f"{root}/ints/*.parquet") + glob.glob(f"{root}/doubles/*.parquet")
    out = read_trip_files(spark, files)
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert same_rows(_rows(out.select(TRIP_COLUMNS)), _rows(trips)) is None


def test_zone_csv_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="tripstack-csv-")
    zones = read_zones(spark, f"{sf001}/taxi_zones.parquet")
    zones.coalesce(1).write.option("header", "true").option("quoteAll", "true").csv(f"{root}/csv")
    csv_file = glob.glob(f"{root}/csv/*.csv")[0]
    out = MT.ingest_zone_csv(spark, csv_file, f"{root}/parquet")
    cols, ref = duck_rows(sf001, "SELECT * FROM taxi_zones")
    assert same_rows(_rows(out), ref) is None


def test_silver_columns_layout():
    assert SILVER_COLUMNS[-1] == "pickup_date" and SILVER_COLUMNS[:20] == TRIP_COLUMNS


def test_command_line_runs_the_layers(spark, sf001, capsys):
    from tripstack.__main__ import main

    root = tempfile.mkdtemp(prefix="tripstack-cli-")
    main(["layer-refresh", "--trips", f"{sf001}/trips.parquet", "--zones", f"{sf001}/taxi_zones.parquet",
          "--bronze-root", f"{root}/bronze", "--silver-db", "cli_silver", "--gold-db", "cli_gold",
          "--silver-location", f"{root}/silver.db", "--gold-location", f"{root}/gold.db"])
    out = capsys.readouterr().out
    assert "bronze_trips" in out and "payment_analysis" in out


def test_bronze_stops_on_a_bad_schema(spark, sf001):
    from tripstack.sources.tables import TripSchemaError

    root = tempfile.mkdtemp(prefix="tripstack-badschema-")
    bad = read_trips(spark, f"{sf001}/trips.parquet").drop("fare_amount")
    bad.write.parquet(f"{root}/trips")
    with pytest.raises(TripSchemaError):
        L.build_bronze(spark, f"{root}/trips", f"{sf001}/taxi_zones.parquet", f"{root}/bronze")
    assert not os.path.exists(f"{root}/bronze")


def test_silver_date_slice_prunes_partitions(spark, stores):
    cfg, _, _ = stores
    sliced = L.silver_date_slice(spark, f"`{cfg.silver_database}`.`trips_cleaned`")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_date" in plan
    dates = {r.pickup_date for r in sliced.select("pickup_date").distinct().collect()}
    assert dates and all(dt.date(2024, 7, 1) <= d < dt.date(2024, 7, 8) for d in dates)
