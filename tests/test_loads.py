"""Sheets of both kinds, loads into a new quarter, history by quarter, and the reports around them."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from sprintbook.jobs import intake
from sprintbook.operators.catalog import current_quarter_id
from sprintbook.operators.trends import role_forecast
from sprintbook.sources.sheets import read_plan_csv
from sprintbook.sources.xlsx import write_workbook
from sprintbook.tables import Tables

HEADER = ["Tribe", "App", "Role", "Resource", "Reserved Sprints"]


def test_csv_records_with_line_breaks_and_blank_lines(spark, tmp_path):
    cell = '"a\nb"'
    names = [f'"note\n{i}"' for i in range(6)]
    (tmp_path / "plan.csv").write_text(",".join([*names, *HEADER]) + "\n\n" + ",".join([cell] * 11) + "\n\n" + ",".join([""] * 6 + ["t", "", "r", "p", "3"]) + "\n")
    rows = sorted(map(tuple, read_plan_csv(spark, str(tmp_path)).drop("source_file").collect()))
    assert rows == [(3, *["a\nb"] * 5), (5, "t", None, "r", "p", "3")]


def test_a_missing_header_stops_the_reader(spark, tmp_path):
    (tmp_path / "plan.csv").write_text("Tribe,App,Role\na,b,c\n")
    with pytest.raises(ValueError, match="reserved_sprints, resource"):
        read_plan_csv(spark, str(tmp_path))


def _upload(folder):
    """A plan made up for the test: a CSV file and a workbook."""
    folder.mkdir()
    (folder / "a.csv").write_text(",".join(HEADER) + "\nWeb,CRM,Tester,Ann,4\nWeb,CRM,Tester,Ann,3\nweb ops,CRM,Tester,ann,3\n,CRM,Tester,Bo,1\n")
    (folder / "b.xlsx").write_bytes(write_workbook("Plan", HEADER[::-1], [["6", "Cy", "Designer", "ERP", "Web"]]))
    return str(folder)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_load_report_adds_up(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    rows = intake.load_report(spark, root).collect()
    n = Counter()
    for r in rows:
        n[r["outcome"]] += r["n"]
        assert (r["outcome"] == "rejected") == bool(r["missing"]) == (r["row_no"] is not None)
    t = Tables(spark, root)
    assert sum(n.values()) == t.plan_rows.where(f"quarter_id = {current_quarter_id(t.quarters)}").count()
    assert n["loaded"] == intake.load_quarter_plan(spark, root).count() > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_booking_history_slices(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    slices = defaultdict(list)
    for r in Tables(spark, root).booking_history.collect():
        slices[r["quarter_id"]].append(tuple(r))
    want = {}
    for q, rows in slices.items():
        versions = Counter(r[1] for r in set(rows))
        want[q] = (len(rows), len(versions), len(rows) - len(set(rows)), sum(n > 1 for n in versions.values()))
    assert {r[0]: tuple(r)[1:] for r in intake.booking_history_slices(spark, root).collect()} == want


def test_role_forecast(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    q = current_quarter_id(t.quarters)
    demand, quarters = defaultdict(Counter), set()
    for r in {tuple(r) for r in t.booking_history.where(f"quarter_id < {q}").collect()}:
        demand[r[5]][r[0]] += sum(map(bool, r[7:13]))
        quarters.add(r[0])
    for r in t.bookings.where(f"quarter_id = {q}").collect():
        demand[r["role"]][q] += sum(bool(r[f"s{i}"]) for i in range(1, 7))
        quarters.add(q)
    people = Counter(r["role"] for r in t.resources.collect())
    x = sorted(quarters)
    rows = {r["role"]: r for r in role_forecast(t.booking_history, t.bookings, t.resources, q).collect()}
    assert rows.keys() == demand.keys() | people.keys()
    for role, r in rows.items():
        want = max(0, np.polyval(np.polyfit(x, [demand[role][i] for i in x], 1), q + 1))
        assert r["forecast"] == pytest.approx(want, abs=1e-6) and r["capacity"] == 6 * people[role]
        assert r["shortfall"] == pytest.approx(max(0, want - r["capacity"]), abs=1e-6)
    one = role_forecast(t.booking_history.where("false"), t.bookings, t.resources, q).where("role = 'Tester'").first()
    assert one["forecast"] == demand["Tester"][q]
