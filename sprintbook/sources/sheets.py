"""Reading uploaded plan sheets: CSV files and workbooks, with header mapping and row numbers.

A sheet's header names its columns in any order and case. Row numbers count the header
as row 1 and are captured at the scan, because later rules keep the first row of a group.
Spark lists the files and deals them to tasks; a task parses one file at a time.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.functions.text import strip_ws
from sprintbook.sources.xlsx import read_first_sheet

PLAN_COLUMNS = ["tribe", "app", "role", "resource", "reserved_sprints"]
REQUIRED = ["tribe", "app", "role", "reserved_sprints", "resource"]
# Header text (trimmed, lower-cased) to plan column.
HEADER_NAMES = {
    "tribe": "tribe",
    "app": "app",
    "role": "role",
    "resource": "resource",
    "reserved sprints": "reserved_sprints",
    "reserved_sprints": "reserved_sprints",
    "assignment type": "assign_type",
    "assign_type": "assign_type",
}
SHEET_SCHEMA = ("source_file string, row_no bigint, tribe string, app string, role string, resource string, "
                "reserved_sprints string, error string")


def header_column(header: Column) -> Column:
    """The plan column a header maps to, or NULL."""
    key = F.lower(strip_ws(header))
    out = F.lit(None).cast("string")
    for text, column in reversed(list(HEADER_NAMES.items())):
        out = F.when(key == text, F.lit(column)).otherwise(out)
    return out


def conform_plan_headers(headers: DataFrame) -> DataFrame:
    """Per file: which required columns no header maps to, and the mapped names in header order.

    ``headers`` has (source_file, position, header). When two headers map to one column the
    first position wins.
    """
    mapped = headers.withColumn("column", header_column(F.col("header"))).where(F.col("column").isNotNull())
    first = mapped.groupBy("source_file", "column").agg(F.min("position").alias("position"))
    per_file = first.groupBy("source_file").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "column"))), lambda s: s["column"]).alias("mapped"))
    files = headers.select("source_file").distinct().join(per_file, "source_file", "left")
    mapped_cols = F.coalesce(F.col("mapped"), F.array().cast("array<string>"))
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(mapped_cols, c))
    return files.select("source_file", (F.size(missing) == 0).alias("ok"), missing.alias("missing"),
                        mapped_cols.alias("mapped"))


def _strip_scheme(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def _regex_escape(text: str) -> str:
    import re

    return re.escape(text)


def _records(kind: str, content: bytes) -> Iterator[list[str | None]]:
    """The rows of a sheet, blank ones included; a line break in a quoted cell doesn't begin a new row."""
    if kind == "xlsx":
        yield from read_first_sheet(content)
        return
    csv.field_size_limit(1 << 31)
    for cells in csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")):
        yield [x or None for x in cells]


def _plan_positions(header: list[str | None]) -> dict[str, int]:
    """Where each plan column stands; the first of equal headers counts."""
    index: dict[str, int] = {}
    for at, name in enumerate(header):
        column = HEADER_NAMES.get((name or "").strip().lower())
        if column:
            index.setdefault(column, at)
    missing = [c for c in REQUIRED if c not in index]
    if missing:
        raise ValueError("missing columns: " + ", ".join(missing))
    return index


def _parser(rows: bool):
    """Parses files to plan rows, or only their headers; a file that can't be read gives a row with the error."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, kind, content in zip(files["source_file"], files["kind"], files["content"]):
                out = []
                try:
                    records = _records(kind, bytes(content))
                    header = next(records, None)
                    if header is None:
                        raise ValueError("empty sheet")
                    at = _plan_positions(header)
                    for row_no, cells in enumerate(records if rows else (), 2):
                        if cells:
                            out.append((path, row_no, *(cells[at[c]] if at[c] < len(cells) else None for c in PLAN_COLUMNS), None))
                except Exception as error:  # whatever is wrong with one upload must not stop the others
                    out = [(path, None, *[None] * len(PLAN_COLUMNS), f"{type(error).__name__}: {error}")]
                frame = pd.DataFrame(out, columns=["source_file", "row_no", *PLAN_COLUMNS, "error"])
                yield frame.astype({"row_no": "Int64"})

    return parse


def _sheet_files(spark: SparkSession, folder: str, glob: str, kind: Column) -> DataFrame:
    from sprintbook.shipping import ship_task_code

    ship_task_code()
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(folder)
    name = F.regexp_replace("path", r"^.*?" + _regex_escape(_strip_scheme(folder.rstrip("/") + "/")), "")
    return files.select(name.alias("source_file"), kind.alias("kind"), "content")


def _complete(files: DataFrame) -> DataFrame:
    """Rows of all files; raises before any row is read if a file can't be used."""
    bad = files.mapInPandas(_parser(False), SHEET_SCHEMA).select("source_file", "error").limit(20).collect()
    if bad:
        raise ValueError("plan sheets can't be read: " + "; ".join(f"{r['source_file']}: {r['error']}" for r in bad))
    return files.mapInPandas(_parser(True), SHEET_SCHEMA)


def read_plan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All-text plan rows from every file below ``folder``, read as CSV, tagged with file and row number.

    Cells keep their text; an empty one is NULL. Blank lines give no row but count in ``row_no``. A
    file without a required column stops the job before any row is read.
    """
    return _complete(_sheet_files(spark, folder, "*", F.lit("csv"))).drop("error")


def read_plan_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all CSV files and workbooks below ``folder``, as ``read_plan_csv`` gives them."""
    kind = F.when(F.lower("path").endswith(".csv"), "csv").otherwise("xlsx")
    return _complete(_sheet_files(spark, folder, "*.{csv,CSV,xlsx,XLSX}", kind)).drop("error")


def read_plan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first worksheet of every workbook below ``folder``; an unreadable file gives an error row."""
    return _sheet_files(spark, folder, glob, F.lit("xlsx")).mapInPandas(_parser(True), SHEET_SCHEMA)


# Reference SQL (DuckDB) for tests: reading the plan sheets back gives plan_rows' own values,
# with blank cells as NULL.
READ_PLAN_CSV_SQL = """
SELECT source_file, row_no, nullif(tribe, '') AS tribe, nullif(app, '') AS app, nullif(role, '') AS role,
       nullif(resource, '') AS resource, nullif(reserved_sprints, '') AS reserved_sprints
FROM plan_rows
"""
