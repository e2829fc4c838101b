"""Table names, schemas and readers.

Every table lives as ``<root>/<name>.parquet``. Readers pass an explicit schema so a job
never depends on schema inference, and Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLAGS = [T.StructField(f"s{i}", T.BooleanType()) for i in range(1, 7)]

SCHEMAS: dict[str, T.StructType] = {
    "quarters": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()), T.StructField("is_current", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "tribes": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "apps": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "resources": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]),
    "reservations": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("quarter_id", T.IntegerType()),
        T.StructField("tribe_id", T.LongType()), T.StructField("app_id", T.LongType()),
        T.StructField("tribe_name", T.StringType()), T.StructField("app_name", T.StringType()),
        T.StructField("resource_id", T.LongType()), T.StructField("resource_name", T.StringType()),
        T.StructField("role", T.StringType()), T.StructField("assign_type", T.StringType()),
        T.StructField("reserved_sprints", T.IntegerType()),
    ]),
    "bookings": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("quarter_id", T.IntegerType()),
        T.StructField("tribe_name", T.StringType()), T.StructField("app_name", T.StringType()),
        T.StructField("resource_name", T.StringType()), T.StructField("role", T.StringType()),
        T.StructField("assignment_type", T.StringType()), *FLAGS,
        T.StructField("edited", T.BooleanType()), T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "booking_requests": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("quarter_id", T.IntegerType()), T.StructField("kind", T.StringType()),
        T.StructField("target_id", T.LongType()), T.StructField("body", T.StringType()),
    ]),
    "plan_rows": T.StructType([
        T.StructField("quarter_id", T.IntegerType()), T.StructField("source_file", T.StringType()),
        T.StructField("row_no", T.LongType()), T.StructField("tribe", T.StringType()),
        T.StructField("app", T.StringType()), T.StructField("role", T.StringType()),
        T.StructField("resource", T.StringType()), T.StructField("reserved_sprints", T.StringType()),
        T.StructField("assignment_type", T.StringType()),
    ]),
    "booking_history": T.StructType([
        T.StructField("quarter_id", T.IntegerType()), T.StructField("orig_id", T.LongType()),
        T.StructField("tribe_name", T.StringType()), T.StructField("app_name", T.StringType()),
        T.StructField("resource_name", T.StringType()), T.StructField("role", T.StringType()),
        T.StructField("assignment_type", T.StringType()), *FLAGS,
        T.StructField("edited", T.BooleanType()), T.StructField("updated_at", T.TimestampNTZType()),
    ]),
}

BOOKING_COLUMNS = [f.name for f in SCHEMAS["bookings"].fields]
HISTORY_COLUMNS = [f.name for f in SCHEMAS["booking_history"].fields]
RESERVATION_COLUMNS = [f.name for f in SCHEMAS["reservations"].fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
