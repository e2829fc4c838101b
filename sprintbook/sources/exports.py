"""Exports: filtered bookings as CSV, one workbook per quarter and tribe, availability as JSON Lines."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.operators.ranking import dense_positions
from sprintbook.sources.xlsx import write_workbook

EXPORT_COLUMNS = ["tribe_name", "app_name", "resource_name", "role", "assignment_type",
                  "s1", "s2", "s3", "s4", "s5", "s6", "edited", "updated_at"]


def export_order() -> list:
    """Tribe, resource, role ascending with NULLs last."""
    return [F.col("tribe_name").asc_nulls_last(), F.col("resource_name").asc_nulls_last(),
            F.col("role").asc_nulls_last()]

SHEET_NAME = "assignments"
WORKBOOK_SCHEMA = "quarter_id int, tribe_name string, file_name string, n_rows bigint, content binary"


def export_rows(found: DataFrame) -> DataFrame:
    """The export columns (no ids) with ``pos`` in tribe, resource, role order, NULLs last."""
    return dense_positions(found.select(*EXPORT_COLUMNS), export_order()).select("pos", *EXPORT_COLUMNS)


def write_bookings_csv(rows: DataFrame, path: str) -> None:
    """Write the export as one CSV file with a header; an empty selection is an error."""
    if rows.isEmpty():
        raise ValueError("nothing to export: the selection is empty")
    (rows.orderBy("pos").drop("pos").coalesce(1).write.mode("errorifexists").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def workbook_file_name(quarter_id: int, tribe: str | None) -> str:
    """A file name unique per quarter and tribe."""
    label = re.sub(r"[^A-Za-z0-9]+", "_", tribe or "none").strip("_") or "tribe"
    digest = hashlib.sha1((tribe or "").encode("utf-8")).hexdigest()[:8]
    return f"assignments_q{quarter_id}_{label}_{digest}.xlsx"


def _cells(rec: tuple) -> list:
    """One booking as workbook cells."""
    cells = []
    for name, value in zip(EXPORT_COLUMNS, rec):
        if value is None or (not isinstance(value, str) and pd.isna(value)):
            cells.append(None)
        elif name == "updated_at":
            cells.append(pd.Timestamp(value).isoformat(sep=" "))
        elif isinstance(value, (bool,)) or name in ("s1", "s2", "s3", "s4", "s5", "s6", "edited"):
            cells.append(bool(value))
        else:
            cells.append(str(value))
    return cells


def _workbook_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
    quarter_id, tribe = key
    frame = pdf.sort_values(["pos"])[EXPORT_COLUMNS]
    content = write_workbook(SHEET_NAME, EXPORT_COLUMNS, map(_cells, zip(*(frame[name] for name in EXPORT_COLUMNS))))
    return pd.DataFrame({"quarter_id": [int(quarter_id)], "tribe_name": [tribe],
                         "file_name": [workbook_file_name(int(quarter_id), tribe)],
                         "n_rows": [len(frame)], "content": [content]})


def booking_workbooks(bookings: DataFrame) -> DataFrame:
    """One workbook per (quarter, tribe): header row, then that tribe's bookings in export order.

    Rows are numbered in export order per quarter and tribe by Spark, then each group is
    written into a workbook inside one task.
    """
    from sprintbook.shipping import ship_task_code

    ship_task_code()
    ranked = dense_positions(bookings.select("quarter_id", *EXPORT_COLUMNS), export_order(),
                             groups=["quarter_id", "tribe_name"])
    return ranked.groupBy("quarter_id", "tribe_name").applyInPandas(_workbook_group, WORKBOOK_SCHEMA)


def _write_files(folder: str):
    import os

    def write(batches):
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                target = os.path.join(folder, name)
                with open(target, "wb") as fh:
                    fh.write(bytes(content))
            yield pd.DataFrame({"file_name": pdf["file_name"]})

    return write


def write_workbook_files(workbooks: DataFrame, folder: str) -> DataFrame:
    """Write each workbook as a file in ``folder``, a new folder every executor can reach.

    The folder must not exist yet, so everything in it belongs to this run and a retried
    task may rewrite its own file.
    """
    import os

    from sprintbook.session import ensure_dir, local_path

    if os.path.exists(local_path(folder)):
        raise FileExistsError(f"export folder already exists: {folder}")
    ensure_dir(folder)
    return workbooks.select("file_name", "content").mapInPandas(_write_files(local_path(folder)), "file_name string")


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON Lines text files."""
    records.select("json").write.mode("errorifexists").text(path)
