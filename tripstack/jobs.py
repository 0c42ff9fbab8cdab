"""Runnable queries: each takes a Spark session and a data folder.

A data folder holds one Parquet table per name (``trips.parquet``,
``taxi_zones.parquet``, ``trip_feed.parquet``, ``documents.parquet``).  Every
function reads what it needs from there, builds the plan from the operators
and returns a DataFrame without running it, except for the layer jobs and those
that store a summary, which write first and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.operators import analytics as A
from tripstack.operators import cleaning as C
from tripstack.operators import fleet as FL
from tripstack.operators import marts as M
from tripstack.operators import quality as Q
from tripstack.operators import reports as R
from tripstack.session import table_path
from tripstack.sources import read_trips, read_zones


def trips_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records of a data folder."""
    return read_trips(spark, table_path(data_dir, "trips"))


def zones_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of a data folder."""
    return read_zones(spark, table_path(data_dir, "taxi_zones"))


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from the raw tables of a data folder."""
    return C.clean_trips(trips_of(spark, data_dir), zones_of(spark, data_dir), spark)


# Silver summaries and gold marts ---------------------------------------------------------

def zone_performance(spark, data_dir):
    return M.zone_performance(silver_of(spark, data_dir))


def hourly_demand(spark, data_dir):
    return M.hourly_demand(silver_of(spark, data_dir))


def payment_analysis(spark, data_dir):
    return M.payment_analysis(silver_of(spark, data_dir))


def zone_hour_fare_rank(spark, data_dir):
    """Hours ranked by mean fare in each zone, stored by zone and read back."""
    return _summary(M.zone_hour_fare_rank(silver_of(spark, data_dir)), "zone_hour_fare_rank")


def daily_borough_trips(spark, data_dir):
    """Trips per date and borough, stored by date and read back."""
    return _summary(M.daily_borough_trips(silver_of(spark, data_dir)), "daily_borough_trips")


def _summary(rows: DataFrame, table: str) -> DataFrame:
    from tripstack.plans.layers import ensure_database, store_summary

    cfg = _layer_config(rows.sparkSession, table)
    ensure_database(rows.sparkSession, cfg.silver_database, cfg.silver_location)
    return store_summary(rows, cfg.silver_database, table)


def dropoff_zone_performance(spark, data_dir):
    return M.dropoff_zone_performance(silver_of(spark, data_dir))


# Analytics over silver ---------------------------------------------------------------------

def od_matrix(spark, data_dir):
    return A.od_matrix(silver_of(spark, data_dir))


def top_od_pairs(spark, data_dir, k: int = 20):
    return A.top_od_pairs(silver_of(spark, data_dir), k)


def borough_flow(spark, data_dir):
    return A.borough_flow(silver_of(spark, data_dir))


def zone_hour_heatmap(spark, data_dir):
    return A.zone_hour_heatmap(silver_of(spark, data_dir))


def daily_revenue(spark, data_dir):
    return A.daily_revenue(silver_of(spark, data_dir))


def weekday_hour_demand(spark, data_dir):
    return A.weekday_hour_demand(silver_of(spark, data_dir))


def monthly_summary(spark, data_dir):
    return A.monthly_summary(silver_of(spark, data_dir))


def airport_trip_summary(spark, data_dir):
    return A.airport_trip_summary(silver_of(spark, data_dir), zones_of(spark, data_dir))


def fare_per_mile_by_zone(spark, data_dir):
    return A.fare_per_mile_by_zone(silver_of(spark, data_dir))


def duration_by_hour(spark, data_dir):
    return A.duration_by_hour(silver_of(spark, data_dir))


def zone_rank_in_borough(spark, data_dir):
    return A.zone_rank_in_borough(M.zone_totals(silver_of(spark, data_dir)))


def daily_change_by_borough(spark, data_dir):
    return A.daily_change_by_borough(M.daily_borough_trips(silver_of(spark, data_dir)))


def rolling_7day_trips(spark, data_dir):
    return A.rolling_7day_trips(M.daily_borough_trips(silver_of(spark, data_dir)))


def cumulative_revenue(spark, data_dir):
    return A.cumulative_revenue(silver_of(spark, data_dir))


def fare_median_by_hour(spark, data_dir):
    return A.fare_median_by_hour(silver_of(spark, data_dir))


def revenue_rollup(spark, data_dir):
    return A.revenue_rollup(silver_of(spark, data_dir))


def borough_hour_pivot(spark, data_dir):
    return A.borough_hour_pivot(silver_of(spark, data_dir))


def vendor_monthly(spark, data_dir):
    return A.vendor_monthly(silver_of(spark, data_dir))


def tip_share_by_hour(spark, data_dir):
    return A.tip_share_by_hour(silver_of(spark, data_dir))


def congestion_fees_by_borough(spark, data_dir):
    return A.congestion_fees_by_borough(silver_of(spark, data_dir))


def hourly_demand_by_borough(spark, data_dir):
    return A.hourly_demand_by_borough(silver_of(spark, data_dir))


def distance_histogram(spark, data_dir):
    return A.distance_histogram(silver_of(spark, data_dir))


def passenger_mix(spark, data_dir):
    return A.passenger_mix(silver_of(spark, data_dir))


def rate_code_summary(spark, data_dir):
    return A.rate_code_summary(silver_of(spark, data_dir))


def payment_share_by_borough(spark, data_dir):
    return A.payment_share_by_borough(silver_of(spark, data_dir))


# Use of the fleet -----------------------------------------------------------------------------

def taxis_in_use(spark, data_dir):
    return FL.taxis_in_use(silver_of(spark, data_dir))


def shared_ride_potential(spark, data_dir):
    return FL.shared_ride_potential(silver_of(spark, data_dir))


def zone_shift_value(spark, data_dir):
    return FL.zone_shift_value(silver_of(spark, data_dir), zones_of(spark, data_dir))


def zone_idle_time(spark, data_dir):
    return FL.zone_idle_time(silver_of(spark, data_dir), zones_of(spark, data_dir))


def zone_travel_times(spark, data_dir):
    return FL.zone_travel_times(silver_of(spark, data_dir))


def daily_taxi_plan(spark, data_dir):
    """Who drives which trip, with as few taxis a day as possible."""
    from tripstack.operators.dispatch import plan_taxis

    silver = silver_of(spark, data_dir)
    return plan_taxis(silver, FL.zone_travel_times(silver))


def demand_change_points(spark, data_dir):
    from tripstack.operators.demand import demand_change_points as run

    return run(silver_of(spark, data_dir), zones_of(spark, data_dir))


def zone_communities(spark, data_dir):
    from tripstack.operators.communities import zone_communities as run

    return run(silver_of(spark, data_dir), zones_of(spark, data_dir))


def tariff_fit(spark, data_dir):
    from tripstack.operators.tariff import tariff_fit as run

    return run(silver_of(spark, data_dir))


# Reports, pages and display ---------------------------------------------------------------

def page_zone_performance(spark, data_dir, skip: int = 0, limit: int = 10):
    return R.page(M.zone_performance(silver_of(spark, data_dir)), skip, limit)


def page_hourly_demand(spark, data_dir, skip: int = 0, limit: int = 10):
    return R.page(M.hourly_demand(silver_of(spark, data_dir)), skip, limit)


def page_payment_analysis(spark, data_dir, skip: int = 0, limit: int = 10):
    return R.page(M.payment_analysis(silver_of(spark, data_dir)), skip, limit)


def demand_curve(spark, data_dir):
    return R.demand_curve(M.hourly_demand(silver_of(spark, data_dir)))


def payment_mix(spark, data_dir):
    return R.payment_mix(M.payment_analysis(silver_of(spark, data_dir)))


def top_revenue_zones(spark, data_dir, k: int = 10):
    return R.top_revenue_zones(M.zone_totals(silver_of(spark, data_dir)), k)


def top_zones_display(spark, data_dir):
    return R.top_zones_display(R.top_revenue_zones(M.zone_totals(silver_of(spark, data_dir)), 10))


def hourly_fare_profile(spark, data_dir):
    return R.hourly_fare_profile(M.hourly_demand(silver_of(spark, data_dir)))


def hourly_fare_baseline(spark, data_dir):
    return R.hourly_fare_baseline(M.hourly_demand(silver_of(spark, data_dir)))


# Raw-record quality ------------------------------------------------------------------------

def ingest_row_count(spark, data_dir):
    return trips_of(spark, data_dir).groupBy().count().withColumnRenamed("count", "row_count")


def quality_rule_funnel(spark, data_dir):
    return C.quality_rule_funnel(trips_of(spark, data_dir), zones_of(spark, data_dir))


def dedup_trips(spark, data_dir):
    return Q.dedup_trips(trips_of(spark, data_dir))


def duplicate_trip_report(spark, data_dir):
    return Q.duplicate_trip_report(trips_of(spark, data_dir))


def null_profile(spark, data_dir):
    return Q.null_profile(trips_of(spark, data_dir))


def amount_consistency_check(spark, data_dir):
    return Q.amount_consistency_check(trips_of(spark, data_dir))


def out_of_period_trips(spark, data_dir):
    return Q.out_of_period_trips(trips_of(spark, data_dir))


def shared_zone_names(spark, data_dir):
    return Q.shared_zone_names(zones_of(spark, data_dir))


def unknown_zone_codes(spark, data_dir):
    return Q.unknown_zone_codes(trips_of(spark, data_dir), zones_of(spark, data_dir))


def reversed_amounts_by_payment(spark, data_dir):
    return Q.reversed_amounts_by_payment(trips_of(spark, data_dir))


def store_forward_share(spark, data_dir):
    return Q.store_forward_share(trips_of(spark, data_dir))


def validate_trip_schema(spark, data_dir):
    from tripstack.sources import validate_trip_schema as validate

    return validate(spark, spark.read.parquet(table_path(data_dir, "trips")).schema)


# Layer jobs and stores ---------------------------------------------------------------------

def _layer_config(spark: SparkSession, name: str):
    from tripstack.plans.layers import LayerConfig
    from tripstack.session import new_run_dir

    run = new_run_dir(spark, name)
    tag = run.rstrip("/").rsplit("/", 1)[-1][:12]
    return LayerConfig(
        bronze_root=f"{run}/bronze",
        silver_database=f"silver_{tag}",
        gold_database=f"gold_{tag}",
        silver_location=f"{run}/silver.db",
        gold_location=f"{run}/gold.db",
    )


def _bronze(spark, data_dir, cfg):
    from tripstack.plans.layers import build_bronze as run_bronze

    return run_bronze(spark, table_path(data_dir, "trips"), table_path(data_dir, "taxi_zones"), cfg.bronze_root)


def build_bronze(spark, data_dir):
    """Land trips and zones; return the bronze trip store read back."""
    from tripstack.sources import read_bronze

    cfg = _layer_config(spark, "build_bronze")
    result = _bronze(spark, data_dir, cfg)
    return read_bronze(spark, result.trips_path)


def build_silver(spark, data_dir):
    """Land bronze, clean it into the silver database; return the cleaned trips table."""
    from tripstack.plans.layers import build_silver as run_silver
    from tripstack.plans.layers import read_silver

    cfg = _layer_config(spark, "build_silver")
    b = _bronze(spark, data_dir, cfg)
    table = run_silver(spark, b.trips_path, b.zones_path, cfg.silver_database, cfg.silver_location)
    return read_silver(spark, table)


def _through_silver(spark, data_dir, name):
    from tripstack.plans.layers import build_silver as run_silver

    cfg = _layer_config(spark, name)
    b = _bronze(spark, data_dir, cfg)
    table = run_silver(spark, b.trips_path, b.zones_path, cfg.silver_database, cfg.silver_location)
    return cfg, table


def build_gold(spark, data_dir):
    """Run bronze and silver, publish the marts; return the zone performance mart."""
    from tripstack.plans.layers import build_gold as run_gold

    cfg, table = _through_silver(spark, data_dir, "build_gold")
    return run_gold(spark, table, cfg.gold_database, cfg.gold_location)


def layer_refresh(spark, data_dir):
    """Run the three layers in order; return one row count per written table."""
    from tripstack.plans.layers import layer_refresh as refresh

    cfg = _layer_config(spark, "layer_refresh")
    return refresh(spark, table_path(data_dir, "trips"), table_path(data_dir, "taxi_zones"), cfg)


def dashboard_from_stored_marts(spark, data_dir):
    """Store each layer in a run of its own, then the dashboard table from the stored marts.

    The runs share no database names, so each finds what the others stored by its place alone.
    """
    from tripstack.plans import layers as L

    runs = [_layer_config(spark, f"dashboard_{run}") for run in ("bronze", "silver", "gold", "panels")]
    root, silver_at, gold_at = runs[0].bronze_root, runs[1].silver_location, runs[2].gold_location
    b = _bronze(spark, data_dir, runs[0])
    L.build_silver(spark, b.trips_path, f"{root}/zones", runs[1].silver_database, silver_at)
    L.attach_tables(spark, runs[2].silver_database, silver_at, L.SILVER_PARTITIONS)
    L.build_gold(spark, f"`{runs[2].silver_database}`.`{L.SILVER_TRIPS}`", runs[2].gold_database, gold_at)
    return L.refresh_dashboard(spark, runs[3].gold_database, gold_at)


def bronze_day_slice(spark, data_dir):
    """Land bronze, then read March 2024 from it by partition."""
    from tripstack.plans.layers import bronze_day_slice as day_slice

    cfg = _layer_config(spark, "bronze_day_slice")
    b = _bronze(spark, data_dir, cfg)
    return day_slice(spark, b.trips_path)


def silver_date_slice(spark, data_dir):
    """Build silver, then read the first week of July 2024 from it by partition."""
    from tripstack.plans.layers import silver_date_slice as date_slice

    cfg, table = _through_silver(spark, data_dir, "silver_date_slice")
    return date_slice(spark, table)


def mart_reconciliation(spark, data_dir):
    """Build all layers, then check that silver and the marts agree."""
    from tripstack.plans.layers import build_gold as run_gold
    from tripstack.plans.layers import mart_reconciliation as reconcile

    cfg, table = _through_silver(spark, data_dir, "mart_reconciliation")
    run_gold(spark, table, cfg.gold_database, cfg.gold_location)
    return reconcile(spark, table, cfg.silver_database, cfg.gold_database)


def ingest_preview(spark, data_dir, n: int = 10):
    """A handful of raw trip rows with their date parts."""
    return C.with_date_parts(trips_of(spark, data_dir)).limit(n)


def quarantine_rejected_trips(spark, data_dir):
    """Write every rejected raw trip with its first failed rule; return the quarantine table."""
    from tripstack.session import new_run_dir

    out = f"{new_run_dir(spark, 'quarantine')}/rejected_trips"
    C.quarantine_trips(trips_of(spark, data_dir), zones_of(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedup_trips_store(spark, data_dir):
    """Write the deduplicated trip store and return it read back."""
    from tripstack.session import new_run_dir

    out = f"{new_run_dir(spark, 'dedup')}/trips"
    Q.dedup_trips(trips_of(spark, data_dir)).write.mode("overwrite").parquet(out)
    return read_trips(spark, out)


# Approximate answers, models, graph and text -----------------------------------------------

def approx_fare_quantiles(spark, data_dir):
    from tripstack.operators.sketches import approx_fare_quantiles as run

    return run(silver_of(spark, data_dir))


def approx_distinct_destinations(spark, data_dir):
    from tripstack.operators.sketches import approx_distinct_destinations as run

    return run(silver_of(spark, data_dir))


def approx_top_od_pairs(spark, data_dir):
    from tripstack.operators.sketches import heavy_od_pairs

    return heavy_od_pairs(silver_of(spark, data_dir))


def sampled_revenue_estimate(spark, data_dir, fraction: float = 0.1):
    from tripstack.operators.sketches import sampled_revenue_estimate as run

    return run(silver_of(spark, data_dir), fraction)


def approx_feed_latency(spark, data_dir):
    from tripstack.operators.sketches import approx_feed_latency as run
    from tripstack.sources import read_feed

    return run(read_feed(spark, table_path(data_dir, "trip_feed")))


def word_count(spark, data_dir):
    from tripstack.operators.text import word_count as run

    return run(spark.read.parquet(table_path(data_dir, "documents")).select("text"))


def fare_anomalies(spark, data_dir):
    from tripstack.operators.models import fare_anomalies as run

    return run(silver_of(spark, data_dir))


def fare_model(spark, data_dir):
    from tripstack.operators.models import fare_model as run

    return run(silver_of(spark, data_dir))


def tip_model(spark, data_dir):
    from tripstack.operators.models import tip_model as run

    return run(silver_of(spark, data_dir))


def demand_forecast(spark, data_dir):
    from tripstack.operators.models import demand_forecast as run

    return run(silver_of(spark, data_dir))


def zone_demand_clusters(spark, data_dir):
    from tripstack.operators.models import zone_demand_clusters as run

    return run(silver_of(spark, data_dir))


def zone_flow_rank(spark, data_dir):
    from tripstack.operators.graph import zone_flow_rank as run

    return run(silver_of(spark, data_dir), zones_of(spark, data_dir))
