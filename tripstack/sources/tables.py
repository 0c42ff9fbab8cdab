"""Batch sources.

Trip files come from many monthly deliveries whose column types drift: a
count can be an integer in one file and a double in the next.  Spark's
``mergeSchema`` cannot reconcile long with double, so files are read in groups
of like schema, each group is cast to the declared schema, and the groups are
combined with ``unionByName``.  Readers select columns by name so Catalyst
prunes the scan to what the query needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    FEED_COLUMNS,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
)


def conform(df: DataFrame, schema: T.StructType, keep_others: bool = False) -> DataFrame:
    """Cast the columns of ``schema`` to their declared types, by name in any case.

    Columns missing from ``df`` become typed nulls.  With ``keep_others`` the columns
    that ``schema`` lacks follow as they are; otherwise they are dropped.
    """
    present = {name.lower(): name for name in df.columns}
    known = {f.name.lower() for f in schema.fields}
    columns = [
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(columns + [name for name in df.columns if keep_others and name.lower() not in known])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records from Parquet, conformed to the declared trip schema."""
    return conform(spark.read.parquet(path), TRIPS_SCHEMA)


def files_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Parquet files in groups of equal column names and types.

    Tasks read the footers, so the reads on the driver grow with the number of distinct
    schemas and not with the number of files.  A file on a file system that only Spark's own
    readers can open gets its footer read through Spark instead.
    """

    def footers(batches):
        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                try:
                    files, name = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
                    with files.open_input_file(name) as file:
                        found.append(str(pq.read_schema(file).remove_metadata()))
                except (pa.ArrowException, OSError):
                    found.append(None)
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(found, pa.string())], names=["path", "columns"])

    if len(paths) < 2:
        return [paths] if paths else []
    tasks = min(len(paths), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(tasks)
    groups: dict[str, list[str]] = {}
    for path, columns in sorted(listed.mapInArrow(footers, "path string, columns string").collect()):
        groups.setdefault(columns or spark.read.parquet(path).schema.json(), []).append(path)
    return [groups[columns] for columns in sorted(groups)]


def read_trip_files(spark: SparkSession, paths: Iterable[str], check: bool = False) -> DataFrame:
    """Read trip files whose schemas drift: other number types, other case, more columns.

    Files are grouped by their physical schema, each group is read in one scan and
    cast to the declared types, and the groups are unioned by name.  No row or column is dropped; a
    column that only some files have is null in the others' rows.  With ``check``,
    a file that lacks a column the cleaning job needs stops the read.
    """
    frames = [spark.read.parquet(*ps) for ps in files_by_schema(spark, list(paths))]
    if check:
        for f in frames:
            validate_trip_schema(spark, f.schema, fail=True, any_case=True)
    frames = [conform(f, TRIPS_SCHEMA, keep_others=True) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet, or from CSV if the path ends in ``.csv``."""
    if path.lower().endswith(".csv"):
        return read_zone_csv(spark, path)
    return conform(spark.read.parquet(path), ZONES_SCHEMA)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a CSV file with a header and quoted strings.

    The schema is declared rather than inferred, so the placeholders ``N/A``
    and ``Unknown`` stay text and no extra pass over the file is needed.
    """
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema(ZONES_SCHEMA)
        .csv(path)
    )


def read_bronze(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """The day-partitioned bronze trip store: the declared columns, then any others that it holds.

    ``folders`` is a pattern of partition folders under ``path``; no others are listed.

    The others are found by merging the schemas of all files, which Spark does in
    tasks; a store without rows has no files and so only the declared columns.
    """
    try:
        found = spark.read.options(basePath=path, mergeSchema=True).parquet(path + folders).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        found = BRONZE_SCHEMA
    others = [f for f in found.fields if f.name not in BRONZE_COLUMNS]
    schema = T.StructType(BRONZE_SCHEMA.fields + others)
    return spark.read.schema(schema).option("basePath", path).parquet(path + folders).select(schema.fieldNames())


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The meter feed as a batch table."""
    return spark.read.parquet(path).select(FEED_COLUMNS)


# Columns the cleaning job needs and the physical types it accepts for each.
REQUIRED_TRIP_TYPES = [
    ("tpep_pickup_datetime", ["timestamp", "timestamp_ntz"]),
    ("tpep_dropoff_datetime", ["timestamp", "timestamp_ntz"]),
    ("passenger_count", ["bigint", "int", "double"]),
    ("trip_distance", ["double"]),
    ("PULocationID", ["int", "bigint"]),
    ("DOLocationID", ["int", "bigint"]),
    ("payment_type", ["bigint", "int", "double"]),
    ("fare_amount", ["double"]),
]


class TripSchemaError(ValueError):
    """Raised when landed trip files lack a required column or type."""


def validate_trip_schema(spark: SparkSession, schema: T.StructType, fail: bool = False, any_case: bool = False) -> DataFrame:
    """One row per required trip column: the type found and whether it is accepted.

    Names match exactly, or in any case with ``any_case``, as :func:`read_trip_files` reads them.
    With ``fail=True`` the load stops with :class:`TripSchemaError` when any
    required column is missing or of an unaccepted type.  Only the schema is
    inspected; no data is read.
    """
    fold = str.lower if any_case else str
    found = {fold(f.name): f.dataType.simpleString() for f in schema.fields}
    rows = []
    for name, accepted in REQUIRED_TRIP_TYPES:
        t = found.get(fold(name))
        rows.append((name, t, t is not None and t in accepted))
    bad = [r[0] for r in rows if not r[2]]
    if fail and bad:
        raise TripSchemaError(f"trip files are missing or mistype: {', '.join(bad)}")
    return spark.createDataFrame(rows, "column_name string, found_type string, accepted boolean")


__all__ = [
    "conform",
    "files_by_schema",
    "read_bronze",
    "read_feed",
    "read_trip_files",
    "read_trips",
    "read_zone_csv",
    "read_zones",
    "validate_trip_schema",
]
