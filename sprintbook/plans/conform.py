"""Backfill legacy table shapes into the current ones, written below a new root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sprintbook.operators import catalog as cat
from sprintbook.tables import Tables, table_path


def conform_legacy(spark: SparkSession, root: str, out_root: str) -> None:
    """Write ``quarters`` with titles from the legacy label and ``bookings`` with NULL flags as false."""
    t = Tables(spark, root)
    cat.conform_quarters(t.quarters).write.mode("errorifexists").parquet(table_path(out_root, "quarters"))
    cat.conform_bookings(t.bookings).write.mode("errorifexists").parquet(table_path(out_root, "bookings"))
