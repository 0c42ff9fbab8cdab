"""Store maintenance: recompression, compaction and the zone lookup ingest."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.schemas import DATE_PART_COLUMNS, ZONES_SCHEMA
from tripstack.sources import read_bronze, read_trip_files, read_zone_csv

# Marker in a file name that says the file was already rewritten.
CONVERTED_MARKER = "_snappy"


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Data files matched by a path or glob, listed by Spark's file index."""
    return sorted(spark.read.format("binaryFile").load(pattern).inputFiles())


def recompress_parquet(spark: SparkSession, source_files: list[str], target_dir: str,
                       codec: str = "snappy") -> list[str]:
    """Rewrite trip Parquet files with ``codec`` into ``target_dir``.

    Files whose name already carries the converted marker are skipped; the
    originals are only read.  Files whose column types drift (integer in one,
    double in another) are reconciled to the declared trip schema, and NaN,
    nulls and repeated rows pass through unchanged.  The rewrite is one
    distributed job rather than a loop of single-file conversions.  Returns the
    files that were converted.
    """
    pending = [p for p in source_files if CONVERTED_MARKER not in posixpath.basename(p)]
    if not pending:
        return []
    trips = read_trip_files(spark, pending)
    trips.write.mode("overwrite").option("compression", codec).parquet(target_dir)
    return pending


def ingest_zone_csv(spark: SparkSession, csv_path: str, target_dir: str) -> DataFrame:
    """Read the quoted zone CSV with its declared types and store it as Parquet."""
    read_zone_csv(spark, csv_path).write.mode("overwrite").parquet(target_dir)
    return spark.read.schema(ZONES_SCHEMA).parquet(target_dir)


def compact_bronze_days(spark: SparkSession, bronze_trips: str, target_dir: str,
                        target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the day partitions of a bronze store into fewer, larger files.

    Each day's size comes from its files' sizes; a day gets
    ``ceil(size / target_file_bytes)`` output buckets (one for a day under the
    target, never more than the files it had).  Rows are hashed into their
    day's buckets and shuffled on (day, bucket), so a hot day is spread over
    several tasks while every quiet day ends as a single file.  The compacted
    copy is written to ``target_dir``; readers keep reading the old copy until they are pointed
    at the new one (see :func:`swap_table_location`), so no reader sees a row
    twice or misses one.  Rows and partition values are unchanged.
    """
    store = read_bronze(spark, bronze_trips)
    # One row per file, from the listing alone: neither rows nor file contents are read.
    files = spark.read.format("binaryFile").option("basePath", bronze_trips).load(bronze_trips)
    per_day = files.groupBy(*[F.col(c).cast("int").alias(c) for c in DATE_PART_COLUMNS]).agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files")
    ).cache()
    # A day never ends with more files than it had, and a small day gets one.
    wanted = F.ceil(F.col("bytes") / F.lit(float(target_file_bytes)))
    buckets = per_day.select(
        *DATE_PART_COLUMNS,
        F.least(F.col("files"), F.greatest(F.lit(1), wanted)).cast("int").alias("_buckets"),
    )
    day_key = [store[c].eqNullSafe(buckets[c]) for c in DATE_PART_COLUMNS]
    cond = day_key[0] & day_key[1] & day_key[2]
    tagged = store.join(F.broadcast(buckets), cond, "inner").select(
        *[store[c] for c in store.columns], buckets["_buckets"]
    )
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in store.columns]), F.col("_buckets"))
    n_tasks = max(1, int(buckets.agg(F.sum("_buckets")).first()[0] or 1))
    (
        tagged.withColumn("_bucket", bucket)
        .repartition(n_tasks, *DATE_PART_COLUMNS, "_bucket")
        .drop("_bucket", "_buckets")
        .write.mode("overwrite")
        .partitionBy(*DATE_PART_COLUMNS)
        .parquet(target_dir)
    )
    per_day.unpersist()
    return read_bronze(spark, target_dir)


def swap_table_location(spark: SparkSession, table: str, new_location: str) -> None:
    """Point a catalog table at a new copy of its files in one metadata change."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)


__all__ = [
    "CONVERTED_MARKER",
    "compact_bronze_days",
    "ingest_zone_csv",
    "list_files",
    "recompress_parquet",
    "swap_table_location",
]
