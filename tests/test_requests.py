"""Request body parsing on made-up payloads, including malformed ones."""

from datetime import datetime

import pyarrow as pa

from sprintbook.operators.admission import fold_function, incoming_bookings, merge_bookings, resolve_log
from sprintbook.operators.requests import normalize_requests
from sprintbook.tables import SCHEMAS

ROWS = [
    (1, "add", 5, '{"sprints": [2, 1, 2]}'),
    (2, "add", 5, '{"sprints": ["3", 2.9, true, 0, 7]}'),
    (3, "add", 5, '{"sprints": ["x"]}'),
    (4, "add", 5, '{"sprints": [5,'),
    (5, "replace", None, '{"tribe": " Risk ", "resource_id": 7, "s1": true, "s2": " YES ", "s3": 1.0}'),
    (6, "replace", None, '{"tribe": "  ", "resource_id": 7}'),
    (7, "replace", None, '{"tribe": "Risk", "resource_id": "7"}'),
    (8, "edit", 9, '{"s1": "no", "s2": 1, "s3": null, "resource_id": 4}'),
    (9, "add", 5, '{}'),
]


def test_normalize(spark):
    df = spark.createDataFrame([(s, datetime(2026, 1, 1), 1, k, t, b) for s, k, t, b in ROWS],
                               "seq bigint, ts timestamp_ntz, quarter_id int, kind string, target_id bigint, body string")
    got = {r.seq: r for r in normalize_requests(df).collect()}
    def flags(r):
        return tuple(getattr(r, f"s{i}") for i in range(1, 7))
    assert got[1].valid and flags(got[1]) == (True, True, False, False, False, False)
    assert got[2].valid and flags(got[2]) == (True, True, True, False, False, False)
    assert not got[3].valid and flags(got[3]) == (None,) * 6
    assert not got[4].valid
    assert got[5].valid and got[5].tribe_name == "Risk" and got[5].resource_id == 7
    assert flags(got[5]) == (True, True, False, False, False, False)
    assert not got[6].valid and not got[7].valid
    assert got[8].valid and got[8].booking_id == 9 and got[8].resource_id == 4
    assert flags(got[8]) == (False, True, False, None, None, None)
    assert got[9].valid and flags(got[9]) == (False,) * 6


def test_a_kind_needs_only_its_own_lookup(spark):
    log = spark.createDataFrame([(1, datetime(2026, 1, 1), 9, "edit", 7, "{}"), (2, datetime(2026, 1, 1), 9, "add", 5, '{"sprints": [2]}')],
                                "seq bigint, ts timestamp_ntz, quarter_id int, kind string, target_id bigint, body string")
    adds = spark.createDataFrame([(5, 9, "Ann", "Risk", "Pay", "Tester", "Shared", 3, 1)],
                                 "reservation_id bigint, quarter_id int, a_res string, a_tribe string, a_app string, a_role string, a_type string, a_cap int, a_rid bigint")
    found = resolve_log(log, {"adds": adds}, ("add",)).collect()
    assert [(r.seq, r.resource_name, r.tribe_name, r.cap, r.want, r.target_id) for r in found] == [(2, "Ann", "Risk", 3, 2, 5)]


def test_a_repeated_delivery_is_decided_once():
    """Made-up adds of one person, the first delivered twice."""
    fixed = {"quarter_id": 9, "resource_name": "Ann", "rtype": "R", "kind": "add", "valid": True, "id": 5, "tribe_name": "Risk", "app_name": "Pay",
             "role": "Tester", "type": "Shared", "mask": 1, "sent": 0, "edited": None, "ts": datetime(2026, 1, 1), "cap": 3, "_salt": 0}
    rows = pa.RecordBatch.from_pylist([fixed | {"seq": seq, "ord": seq} for seq in (1, 1, 2)])
    decided = pa.Table.from_batches(fold_function(100)(iter([rows.slice(0, 1), rows.slice(1)]))).to_pylist()
    assert [(r["seq"], r["status"]) for r in decided if r["out"] == "D"] == [(1, "created"), (2, "updated")]
    assert [r["updated_at"] for r in decided if r["out"] == "B"] == [datetime(2026, 1, 1)]


def test_fractions_are_told_from_whole_numbers_without_reading_all_bodies_twice(spark):
    """Made-up edits; only the second needs its numbers as written."""
    log = spark.createDataFrame([(1, datetime(2026, 1, 1), 9, "edit", 7, '{"s1": 2, "s2": "2"}'), (2, datetime(2026, 1, 1), 9, "edit", 7, '{"s1": 2.0, "s2": 2}')],
                                SCHEMAS["booking_requests"])
    parsed = normalize_requests(log)
    assert [(r.s1, r.s2) for r in parsed.orderBy("seq").collect()] == [(True, False), (False, True)]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and plan.count("variant_get") < 40


def test_merge_reads_the_log_once_and_keeps_every_rule(spark, tmp_path):
    """Made-up adds: two for a booked key through two reservations, stamped alike, and one for a new key."""
    at = datetime(2026, 1, 1)
    spark.createDataFrame([(1, at, 9, "add", 5, '{"sprints": [1]}'), (2, at, 9, "add", 6, '{"sprints": [2]}'), (2, at, 9, "add", 6, '{"sprints": [2]}'),
                           (3, at, 9, "add", 7, '{"sprints": [3]}'), (4, at, 9, "add", 8, '{"sprints": [3]}')], SCHEMAS["booking_requests"]).write.parquet(f"{tmp_path}/log")
    log = spark.read.schema(SCHEMAS["booking_requests"]).parquet(f"{tmp_path}/log")
    reservations = spark.createDataFrame([(i, 9, 1, 1, tribe, app, 1, "Ann", "Tester", kind, 3) for i, tribe, app, kind in
                                          ((5, "Risk", "Pay", "Shared"), (6, "Risk", "Bill", "Dedicated"), (7, "Care", "Desk", "Shared"))], SCHEMAS["reservations"])
    resources = spark.createDataFrame([(1, "Ann", "Tester")], SCHEMAS["resources"])
    off = (False,) * 6
    bookings = spark.createDataFrame([(i, 9, "Risk", "Own", "Ann", "Tester", "Shared", *off, True, None) for i in (10, 11)], SCHEMAS["bookings"])
    merged = merge_bookings(bookings, incoming_bookings(log, reservations, resources))
    assert [(r.id, r.tribe_name, r.app_name, r.assignment_type, r.s1, r.s2, r.s3, r.edited, r.updated_at) for r in merged.orderBy("id").collect()] == [
        (10, "Risk", "Own", "Dedicated", True, True, False, True, at), (11, "Risk", "Own", "Shared", False, False, False, True, None),
        (15, "Care", "Desk", "Shared", False, False, True, False, at)]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FileScan") + plan.count("Relation [") == 1 and plan.count("parseJson") == 1
