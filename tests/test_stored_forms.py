"""Results do not depend on how a table is stored, and no character or column is lost."""

import os
import shutil

import pytest

from sprintbook.functions.text import matches
from sprintbook.operators.ranking import dense_positions
from sprintbook.sources.sheets import read_plan_csv
from sprintbook.sources.xlsx import read_first_sheet, write_workbook
from sprintbook.tables import read_table


@pytest.fixture(scope="module")
def split_root(spark, data_dir, tmp_path_factory):
    """The smallest tables, with the request log as three files whose ages run against ``seq``."""
    from pyspark.sql import functions as F

    root = str(tmp_path_factory.mktemp("split"))
    small = f"{data_dir}/sf0.001"
    for name in ("quarters", "tribes", "apps", "resources", "reservations", "bookings"):
        shutil.copy(f"{small}/{name}.parquet", f"{root}/{name}.parquet")
    log = read_table(spark, small, "booking_requests")
    for k, part in enumerate((F.col("seq") > 2000, F.col("seq").between(1001, 2000), F.col("seq") <= 1000)):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{root}/booking_requests.parquet")
        for name in os.listdir(f"{root}/booking_requests.parquet"):
            path = f"{root}/booking_requests.parquet/{name}"
            os.utime(path, (1e9 + 60 * k, 1e9 + 60 * k)) if os.path.getmtime(path) > 1.2e9 else None
    return root


def test_workbook_keeps_characters_and_long_numbers():
    cells = ["a\x1fb", "x\r\ny", "_x001F_", "12345678901234567", ""]
    rows = read_first_sheet(write_workbook("s", ["h"], [cells, [12345678901234567]]))
    assert rows[1:] == [[*cells[:4], None], ["12345678901234567"]]


def test_csv_with_many_columns_spaces_and_padded_headers(spark, tmp_path):
    names = [f"c{i}" for i in range(40)] + ["Tribe\t", "App", "Role", "Resource", "Reserved Sprints"]
    values = ["x"] * 40 + ["t", "a", "r", "p", "3"]
    (tmp_path / "Plan Q1+2.csv").write_text(",".join(names) + "\n" + ",".join(values) + "\n")
    row = read_plan_csv(spark, str(tmp_path)).first()
    assert (row["source_file"], row["tribe"], row["reserved_sprints"]) == ("Plan Q1+2.csv", "t", "3")


def test_positions_keep_rows_without_a_group(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, v int")
    assert sorted((r["g"] or "", r["v"], r["pos"]) for r in dense_positions(df, [df["v"]], ["g"]).collect()) == [
        ("", 1, 1), ("", 2, 2), ("a", 5, 1)]


@pytest.mark.parametrize("term,found", [("a\\b", ["a\\b"]), ("A%b", ["a\\b", "ab"]), ("a_b", ["a\\b"]), ("\\", ["a\\b"])])
def test_search_terms(spark, term, found):
    df = spark.createDataFrame([("a\\b",), ("ab",), (None,)], "v string")
    assert sorted(r["v"] for r in df.where(matches(df["v"], term)).collect()) == found
