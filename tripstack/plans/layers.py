"""Bronze, silver and gold layer jobs.

* **bronze** lands raw trips unfiltered, partitioned by pickup year, month and
  day, plus the zone lookup.  Rows are rebalanced on the partition columns
  before the write so adaptive execution splits a hot day into several tasks
  and packs quiet days together, instead of a fixed ``repartition(n)``.
* **silver** cleans and enriches bronze, writes the cleaned trips partitioned by
  pickup date, then computes its two summaries from the written table (a
  narrow, pruned scan) rather than caching the full enriched rows.
* **gold** computes the three marts from silver and replaces each whole.

Every write replaces its target, so a stopped run is recovered by running the
same layer again; a layer starts only after the previous one returned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.functions import cents as cents_col
from tripstack.operators import cleaning as C
from tripstack.operators import marts as M
from tripstack.operators import reports as R
from tripstack.schemas import BRONZE_COLUMNS, DATE_PART_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, TRIPS_SCHEMA
from tripstack.session import new_run_dir, stored
from tripstack.sources import read_bronze, read_trip_files, read_zones
from tripstack.sources.tables import conform

SILVER_TRIPS = "trips_cleaned"
SILVER_ZONE_HOUR = "zone_hour_fare_rank"
SILVER_DAILY = "daily_borough_trips"
GOLD_MARTS = ("zone_performance", "hourly_demand", "payment_analysis")
GOLD_PARTS = "daily_parts"
DASHBOARD = "dashboard_panels"
SILVER_PARTITIONS = {SILVER_TRIPS: "pickup_date", SILVER_ZONE_HOUR: "pickup_zone", SILVER_DAILY: "pickup_date"}


@dataclass(frozen=True)
class BronzeResult:
    trips_path: str
    zones_path: str
    row_count: int


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if missing, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def write_bronze_trips(trips: DataFrame, path: str, replace_days_only: bool = False) -> int:
    """Write trips with date parts into the day-partitioned store; return the stored row count.

    With ``replace_days_only`` only the day partitions present in ``trips``
    are replaced (dynamic partition overwrite); otherwise the whole store is.
    The count is read back from the written files, which Parquet answers from
    its footers without reading the data.
    """
    rows = C.with_date_parts(trips)
    writer = rows.hint("rebalance", *DATE_PART_COLUMNS).write.mode("overwrite")
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*DATE_PART_COLUMNS).parquet(path)
    return trips.sparkSession.read.parquet(path).count()


def build_bronze(spark: SparkSession, trips_path: str, zones_path: str, root: str) -> BronzeResult:
    """Land raw trips and the zone lookup unfiltered under ``root``.

    Trips go to ``root/trips`` partitioned by year, month and day of pickup
    (null date parts for a null pickup); the lookup goes to ``root/zones``.
    Both replace earlier content.  ``trips_path`` may be a glob over files whose
    schemas differ, and the lookup a CSV file; every column of every trip file is
    kept.  The load stops before it writes if a file lacks a column the cleaning
    job needs or has it in an unaccepted type.  Returns the paths and the ingested row count.
    """
    trips_out, zones_out = f"{root}/trips", f"{root}/zones"
    files = spark.read.format("binaryFile").load(trips_path).inputFiles()
    count = write_bronze_trips(read_trip_files(spark, files, check=True), trips_out)
    read_zones(spark, zones_path).write.mode("overwrite").parquet(zones_out)
    return BronzeResult(trips_out, zones_out, count)


def _save_table(df: DataFrame, name: str, partition_col: str | None, bounded: bool = False) -> None:
    """Replace a table: write the new files beside the old ones, then turn the catalog to them.

    A table has two folders and lives in one of them, so readers keep the old version until
    the new one is complete, also if the write is killed.  The next write replaces the
    folder that is not in use.

    Trip-level tables are rebalanced on the partition column, so adaptive
    execution splits a hot partition value over several tasks.  ``bounded``
    summary tables (one row per key, at most zones x hours or dates x
    boroughs) are hashed on the partition column into a fixed number of
    tasks instead, so their many small partition folders are written in
    parallel even though the data is tiny.
    """
    if partition_col and bounded:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(tasks, partition_col)
    elif partition_col:
        df = df.hint("rebalance", partition_col)
    spark = df.sparkSession
    folders = _table_folders(spark, name)
    path = folders[1] if _folder_in_use(spark, name) == folders[0] else folders[0]
    writer = df.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    if spark.catalog.tableExists(name):
        following = f"{name.removesuffix('`')}__next`"
        spark.sql(f"DROP TABLE IF EXISTS {following}")
        _register(spark, following, df.schema, partition_col, path)
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {following} RENAME TO {name}")
    else:
        _register(spark, name, df.schema, partition_col, path)


def _table_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """The two places where a table of a database may keep its files: under the database's folder."""
    database, table = (part.strip("`") for part in name.split("."))
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return f"{root}/{table}", f"{root}/second_copy/{table}"


def _folder_in_use(spark: SparkSession, name: str) -> str | None:
    """Which of its folders a table lives in: what the catalog says, or else the one completed last."""
    folders = _table_folders(spark, name)
    if spark.catalog.tableExists(name):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        return folders["/second_copy/" in details["data_type"]]
    completed = []
    for folder in folders:
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        files = mark.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(mark):
            completed.append((files.getFileStatus(mark).getModificationTime(), folder))
    return max(completed)[1] if completed else None


def _register(spark: SparkSession, name: str, schema: T.StructType, partition_col: str | None, path: str) -> None:
    columns = [f for f in schema.fields if f.name != partition_col] + [f for f in schema.fields if f.name == partition_col]
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    parts = f" PARTITIONED BY (`{partition_col}`)" if partition_col else ""
    spark.sql(f"CREATE TABLE {name} ({listed}) USING parquet{parts} LOCATION '{path}'")
    if partition_col:
        spark.catalog.recoverPartitions(name)


def attach_tables(spark: SparkSession, database: str, location: str | None, partition_cols: dict[str, str | None]) -> None:
    """Register the stored tables of a database that this session's catalog does not know yet."""
    ensure_database(spark, database, location)
    for table, partition_col in partition_cols.items():
        name = f"`{database}`.`{table}`"
        if not spark.catalog.tableExists(name):
            path = _folder_in_use(spark, name) or _table_folders(spark, name)[0]
            _register(spark, name, _stored_schema(spark, path, table), partition_col, path)


def _stored_schema(spark: SparkSession, path: str, table: str) -> T.StructType:
    """Schema of a table's files; a partitioned table without rows has no files, but is one of silver."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    silver = spark.createDataFrame([], SILVER_SCHEMA)
    return {SILVER_TRIPS: silver, SILVER_ZONE_HOUR: M.zone_hour_fare_rank(silver), SILVER_DAILY: M.daily_borough_trips(silver)}[table].schema


def build_silver(spark: SparkSession, bronze_trips: str, bronze_zones: str, database: str,
                 location: str | None = None) -> str:
    """Clean bronze into ``database``: cleaned trips and two summaries.

    Tables: ``trips_cleaned`` (partitioned by pickup_date),
    ``zone_hour_fare_rank`` (partitioned by pickup_zone) and
    ``daily_borough_trips`` (partitioned by pickup_date).  Each replaces any
    earlier version.  Returns the qualified name of the cleaned trips table.
    """
    ensure_database(spark, database, location)
    silver = C.clean_trips(read_bronze(spark, bronze_trips), read_zones(spark, bronze_zones), spark)
    trips_table = f"`{database}`.`{SILVER_TRIPS}`"
    _save_table(silver, trips_table, "pickup_date")
    write_summaries(spark, database)
    return trips_table


def write_summaries(spark: SparkSession, database: str) -> None:
    """Replace both summary tables of a silver database by those of its stored trips."""
    stored = read_silver(spark, f"`{database}`.`{SILVER_TRIPS}`")
    store_summary(M.zone_hour_fare_rank(stored), database, SILVER_ZONE_HOUR)
    store_summary(M.daily_borough_trips(stored), database, SILVER_DAILY)


def store_summary(rows: DataFrame, database: str, table: str) -> DataFrame:
    """Replace one summary table of a silver database and return it read back."""
    name = f"`{database}`.`{table}`"
    _save_table(rows, name, SILVER_PARTITIONS[table], bounded=True)
    return rows.sparkSession.table(name).select(rows.columns)


def read_silver(spark: SparkSession, table: str, others: bool = False) -> DataFrame:
    """Cleaned trips from the silver table, columns in silver order, then any ``others`` it holds."""
    trips = spark.table(table)
    return trips.select(SILVER_COLUMNS + [c for c in trips.columns if others and c not in SILVER_COLUMNS])


def build_gold(spark: SparkSession, silver_table: str, database: str, location: str | None = None) -> DataFrame:
    """Publish the zone, hourly and payment marts into ``database``.

    One scan of silver gives the totals of each day, which are stored too, so that
    :func:`refresh_marts` can bring single days up to date.  Each mart replaces its earlier
    version whole, and is written even when empty.  Returns the zone performance mart read
    back, in revenue order.
    """
    ensure_database(spark, database, location)
    _publish_marts(M.daily_parts(read_silver(spark, silver_table)), database)
    return read_mart(spark, database, "zone_performance")


def _publish_marts(parts: DataFrame, database: str) -> None:
    """Store daily parts, then the marts that they add up to."""
    spark, name = parts.sparkSession, f"`{database}`.`{GOLD_PARTS}`"
    _save_table(parts, name, None)
    for mart in GOLD_MARTS:
        _save_table(M.mart_of_parts(spark.table(name), mart), f"`{database}`.`{mart}`", None)


def refresh_marts(spark: SparkSession, silver_table: str, database: str, days: Sequence[dt.date]) -> None:
    """Bring the stored marts up to date after the trips of some pickup days changed in silver.

    Reads only the silver partitions of these days.  What they added to the marts before goes,
    and groups without any trip left disappear.  Refreshing again changes nothing, and a run
    that was stopped can be repeated.
    """
    changed = F.coalesce(F.col("pickup_date").isin(list(days)), F.lit(False))
    new = M.daily_parts(read_silver(spark, silver_table).where(changed))
    _publish_marts(spark.table(f"`{database}`.`{GOLD_PARTS}`").where(~changed).unionByName(new), database)


def read_mart(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A stored mart in its own order, for pages and reports that need not see the trips again.

    Zones come by revenue (exact cents, then names), hours by hour, and payment
    methods by trips.
    """
    order = {
        "zone_performance": [F.round(F.col("total_revenue") * 100).desc(), "pickup_borough", "pickup_zone"],
        "hourly_demand": ["pickup_hour"],
        "payment_analysis": [F.desc("total_trips"), "payment_method"],
    }
    return spark.table(f"`{database}`.`{name}`").orderBy(*order[name])


def refresh_dashboard(spark: SparkSession, database: str, location: str | None = None) -> DataFrame:
    """Replace the table ``dashboard_panels`` of a gold database by what its stored marts say.

    Needs only the three marts, which any earlier run may have stored, and reads no trips.
    """
    attach_tables(spark, database, location, dict.fromkeys(GOLD_MARTS))
    name = f"`{database}`.`{DASHBOARD}`"
    _save_table(R.dashboard_panels(*(spark.table(f"`{database}`.`{mart}`") for mart in GOLD_MARTS)), name, None)
    return spark.table(name)


@dataclass(frozen=True)
class LayerConfig:
    """Where each layer keeps its stores."""

    bronze_root: str
    silver_database: str
    gold_database: str
    silver_location: str | None = None
    gold_location: str | None = None


LAYERS = ("bronze", "silver", "gold")


def layer_refresh(spark: SparkSession, trips_path: str, zones_path: str, cfg: LayerConfig,
                  start_at: str = "bronze") -> DataFrame:
    """Run bronze, silver and gold in order and report every table's row count.

    ``start_at`` resumes from a later layer after a stop; since every layer
    replaces its outputs whole, resuming or rerunning gives the same tables as
    one uninterrupted run.
    """
    first = LAYERS.index(start_at)
    trips_out, zones_out = f"{cfg.bronze_root}/trips", f"{cfg.bronze_root}/zones"
    if first <= 0:
        build_bronze(spark, trips_path, zones_path, cfg.bronze_root)
    silver_table = f"`{cfg.silver_database}`.`{SILVER_TRIPS}`"
    if first <= 1:
        silver_table = build_silver(spark, trips_out, zones_out, cfg.silver_database, cfg.silver_location)
    else:
        attach_tables(spark, cfg.silver_database, cfg.silver_location, SILVER_PARTITIONS)
    if first <= 2:
        build_gold(spark, silver_table, cfg.gold_database, cfg.gold_location)
    return table_counts(spark, cfg)


def table_counts(spark: SparkSession, cfg: LayerConfig) -> DataFrame:
    """Row count of each of the eight layer tables, one row per table."""
    sources = {
        "bronze_trips": read_bronze(spark, f"{cfg.bronze_root}/trips"),
        "bronze_zones": spark.read.parquet(f"{cfg.bronze_root}/zones"),
        "silver_trips": spark.table(f"`{cfg.silver_database}`.`{SILVER_TRIPS}`"),
        "zone_hour_fare_rank": spark.table(f"`{cfg.silver_database}`.`{SILVER_ZONE_HOUR}`"),
        "daily_borough_trips": spark.table(f"`{cfg.silver_database}`.`{SILVER_DAILY}`"),
    }
    for mart in GOLD_MARTS:
        sources[mart] = spark.table(f"`{cfg.gold_database}`.`{mart}`")
    counts = None
    for name, df in sources.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def load_trip_days(spark: SparkSession, batch: DataFrame, bronze_root: str, silver_table: str,
                   emptied_days: Sequence[dt.date] = ()) -> None:
    """Reload a batch of trips, replacing only the pickup days it contains.

    Bronze day partitions and silver ``pickup_date`` partitions present in the
    batch are overwritten (dynamic partition overwrite).  A day of the batch
    whose trips all fail cleaning ends up empty in silver.  Every other partition,
    including the null-pickup partition, is untouched, so loading the same batch
    twice changes nothing.  Days of ``emptied_days`` lose their trips in both stores.
    The silver summaries are computed anew.
    """
    write_bronze_trips(batch, f"{bronze_root}/trips", replace_days_only=True)
    for d in emptied_days:
        no_trips = batch.drop(*DATE_PART_COLUMNS).limit(0)
        no_trips.write.mode("overwrite").parquet(f"{bronze_root}/trips/year={d.year}/month={d.month}/day={d.day}")
    zones = read_zones(spark, f"{bronze_root}/zones")
    cleaned = C.clean_trips(batch, zones, spark)
    known = {c.lower() for c in spark.table(silver_table).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in cleaned.schema if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {silver_table} ADD COLUMNS ({', '.join(new)})")
    stored_schema = spark.table(silver_table).schema
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        conform(cleaned, stored_schema).hint("rebalance", "pickup_date").write.insertInto(silver_table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    day = F.to_date("tpep_pickup_datetime").alias("pickup_date")
    emptied = batch.select(day).dropna().distinct().join(cleaned.select("pickup_date").distinct(), "pickup_date", "left_anti")
    found = spark.table(silver_table).select("pickup_date").distinct()
    in_silver = {row["pickup_date"] for row in found.where(F.col("pickup_date").isin(list(emptied_days))).union(found.join(emptied, "pickup_date")).collect()}
    no_row = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored_schema if f.name != "pickup_date")
    for date in sorted(in_silver):
        spark.sql(f"INSERT OVERWRITE {silver_table} PARTITION (pickup_date = DATE '{date}') SELECT {no_row} WHERE false")
    write_summaries(spark, silver_table.split(".")[0].strip("`"))


def apply_corrections(spark: SparkSession, corrections: DataFrame, bronze_root: str, silver_table: str) -> None:
    """Apply corrected, late and withdrawn trips to the raw and the cleaned store.

    ``corrections`` holds whole trip records with two more columns: ``revision`` (the highest
    of a trip_id counts) and ``withdrawn``.  A trip of the batch is stored once afterwards, or
    not at all if withdrawn; repeats of other trips stay.  Only days that hold or held a trip
    of the batch are written, each with all its trips, so applying a batch again changes
    nothing.  Old days are looked up in both stores, so a run that stopped between them can
    be repeated.

    The new content of the days is staged and noted under ``bronze_root/replacements`` before
    any day is touched.  If a run is killed while it replaces day folders, the next one
    first completes that replacement.
    """
    _finish_replacements(spark, bronze_root, silver_table)
    record = F.struct(*corrections.columns)
    latest = stored(corrections.groupBy("trip_id").agg(F.max_by(record, "revision").alias("r")).select("r.*"), "corrections")
    ids = C.bounded_broadcast(latest.select("trip_id"))
    new = C.with_date_parts(conform(latest.where("NOT withdrawn").drop("revision", "withdrawn"), TRIPS_SCHEMA, keep_others=True))
    trips = read_bronze(spark, f"{bronze_root}/trips")

    # One value per calendar day, so the list is short; a null stands for trips without a pickup time.
    date = F.make_date("year", "month", "day")
    found = trips.join(ids, "trip_id", "left_semi").select(date.alias("day")).union(new.select(date))
    found = found.union(spark.table(silver_table).join(ids, "trip_id", "left_semi").select("pickup_date"))
    days = {row["day"] for row in found.distinct().collect()}
    touched = date.isin([d for d in days if d]) | (date.isNull() if None in days else F.lit(False))

    content = trips.where(touched).join(ids, "trip_id", "left_anti").unionByName(new, allowMissingColumns=True)
    staged = new_run_dir(spark, "corrected_days")
    content.write.parquet(staged)
    content = spark.read.parquet(staged)
    filled = {row["day"] for row in content.select(date.alias("day")).distinct().collect()}
    _note_replacement(spark, bronze_root, staged, sorted(d for d in days - filled if d), done=False)
    _finish_replacements(spark, bronze_root, silver_table)


def _note_replacement(spark: SparkSession, bronze_root: str, staged: str, emptied: list[dt.date], done: bool) -> None:
    row = spark.createDataFrame([(staged, emptied, done)], "staged string, emptied array<date>, done boolean")
    row.coalesce(1).write.mode("append").parquet(f"{bronze_root}/replacements")


def _finish_replacements(spark: SparkSession, bronze_root: str, silver_table: str) -> None:
    """Load the staged days of every replacement that is noted but not done."""
    try:
        noted = spark.read.parquet(f"{bronze_root}/replacements")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    for row in noted.groupBy("staged").agg(F.bool_or("done").alias("done"), F.first("emptied").alias("emptied")).where("NOT done").collect():
        load_trip_days(spark, spark.read.parquet(row["staged"]), bronze_root, silver_table, row["emptied"])
        _note_replacement(spark, bronze_root, row["staged"], row["emptied"], done=True)


def bronze_day_slice(spark: SparkSession, bronze_trips: str,
                     start: dt.date = dt.date(2024, 3, 1), end: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Bronze rows with pickup date in [start, end), listing only the folders of these days.

    If the store has none of them, the same predicate on the partition columns
    leaves no row of the whole store.
    """
    days = (start + dt.timedelta(n) for n in range((end - start).days))
    folders = ",".join(f"year={d.year}/month={d.month}/day={d.day}" for d in days)
    try:
        rows = read_bronze(spark, bronze_trips, f"/{{{folders}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = read_bronze(spark, bronze_trips)
    day = F.make_date("year", "month", "day")
    return rows.where((day >= F.lit(start)) & (day < F.lit(end)))


def silver_date_slice(spark: SparkSession, silver_table: str,
                      start: dt.date = dt.date(2024, 7, 1), end: dt.date = dt.date(2024, 7, 8)) -> DataFrame:
    """Silver rows with pickup_date in [start, end), reading matching partitions only."""
    return read_silver(spark, silver_table).where(
        (F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(end))
    )


def mart_reconciliation(spark: SparkSession, silver_table: str, silver_database: str,
                        gold_database: str, rel_tol: float = 1e-9) -> DataFrame:
    """Check that silver and the stored marts agree on trips and revenue.

    Each side is one aggregate over a stored table; the six comparisons are
    scalar subqueries of a single one-row plan, unpivoted to one row per check.
    """
    silver = spark.table(silver_table)
    zone = spark.table(f"`{gold_database}`.`zone_performance`")
    hour = spark.table(f"`{gold_database}`.`hourly_demand`")
    pay = spark.table(f"`{gold_database}`.`payment_analysis`")
    daily = spark.table(f"`{silver_database}`.`{SILVER_DAILY}`")
    n = silver.agg(F.count(F.lit(1)).cast("double")).scalar()
    fare = silver.agg(F.sum(cents_col("fare_amount")).cast("double") / 100.0).scalar()
    checks = [
        ("zone_trips", n, zone.agg(F.sum("total_trips").cast("double")).scalar()),
        ("hour_trips", n, hour.agg(F.sum("total_trips").cast("double")).scalar()),
        ("payment_trips", n, pay.agg(F.sum("total_trips").cast("double")).scalar()),
        ("daily_trips", n, daily.agg(F.sum("nb_courses").cast("double")).scalar()),
        ("zone_revenue", fare, zone.agg(F.sum("total_revenue")).scalar()),
        ("payment_revenue", fare, pay.agg(F.sum("total_revenue")).scalar()),
    ]
    rows = spark.range(1).select(
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("check_name"), left.alias("left_value"), right.alias("right_value"))
                for name, left, right in checks
            ])
        ).alias("c")
    ).select("c.*")
    left, right = F.coalesce(F.col("left_value"), F.lit(0.0)), F.coalesce(F.col("right_value"), F.lit(0.0))
    passed = F.abs(left - right) <= F.lit(rel_tol) * F.greatest(F.abs(left), F.abs(right))
    return rows.withColumn("passed", passed)


__all__ = [
    "BRONZE_COLUMNS",
    "mart_reconciliation",
    "BronzeResult",
    "LayerConfig",
    "apply_corrections",
    "bronze_day_slice",
    "build_bronze",
    "build_gold",
    "build_silver",
    "ensure_database",
    "layer_refresh",
    "load_trip_days",
    "read_mart",
    "read_silver",
    "refresh_dashboard",
    "refresh_marts",
    "silver_date_slice",
    "store_summary",
    "table_counts",
    "write_bronze_trips",
]


# Reference SQL (DuckDB over the table views; silver queries take the silver CTE).
BUILD_BRONZE_SQL = """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day
FROM trips
"""

BRONZE_DAY_SLICE_SQL = """
SELECT * FROM (""" + BUILD_BRONZE_SQL + """)
WHERE CAST(tpep_pickup_datetime AS DATE) >= DATE '2024-03-01'
  AND CAST(tpep_pickup_datetime AS DATE) < DATE '2024-04-01'
"""

SILVER_DATE_SLICE_SQL = """
SELECT * FROM silver WHERE pickup_date >= DATE '2024-07-01' AND pickup_date < DATE '2024-07-08'
"""

LAYER_REFRESH_SQL = """
SELECT 'bronze_trips' AS table_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'bronze_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'silver_trips', count(*) FROM silver
UNION ALL SELECT 'zone_hour_fare_rank', count(*) FROM (SELECT DISTINCT pickup_zone, pickup_hour FROM silver)
UNION ALL SELECT 'daily_borough_trips', count(*) FROM (SELECT DISTINCT pickup_date, pickup_borough FROM silver)
UNION ALL SELECT 'zone_performance', count(*) FROM (SELECT DISTINCT pickup_borough, pickup_zone FROM silver)
UNION ALL SELECT 'hourly_demand', count(*) FROM (SELECT DISTINCT pickup_hour FROM silver)
UNION ALL SELECT 'payment_analysis', count(*) FROM (SELECT DISTINCT payment_method FROM silver)
"""

MART_RECONCILIATION_SQL = """
SELECT check_name, CAST(left_value AS DOUBLE) AS left_value, CAST(right_value AS DOUBLE) AS right_value,
       true AS passed
FROM (
    SELECT 'zone_trips' AS check_name, count(*) AS left_value, count(*) AS right_value FROM silver
    UNION ALL SELECT 'hour_trips', count(*), count(*) FROM silver
    UNION ALL SELECT 'payment_trips', count(*), count(*) FROM silver
    UNION ALL SELECT 'daily_trips', count(*), count(*) FROM silver
    UNION ALL SELECT 'zone_revenue', sum(fare_amount), sum(fare_amount) FROM silver
    UNION ALL SELECT 'payment_revenue', sum(fare_amount), sum(fare_amount) FROM silver
)
"""
