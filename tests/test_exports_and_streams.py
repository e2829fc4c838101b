"""Exports read back exactly; approximations stay within their bounds; streams survive restarts."""

import os
import tracemalloc
import uuid

import pandas as pd
from pyspark.sql import functions as F

from sprintbook.jobs import requests
from sprintbook.session import local_path, shared_dir
from sprintbook.sources.xlsx import read_first_sheet, write_workbook
from sprintbook.streaming import admission as sa
from sprintbook.tables import Tables


def _work(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_a_long_sheet_is_not_held_as_text():
    tracemalloc.start()
    content = write_workbook("long", ["a", "b"], ([f"row {i}", "x" * 500] for i in range(20_000)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000  # the sheet's text has over 10 MB
    assert read_first_sheet(content)[-1] == ["row 19999", "x" * 500]


def test_approximations_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    log = requests.dedupe_request_log(spark, root)
    exact = log.groupBy("quarter_id", "kind").agg(F.count_distinct("target_id").alias("exact"))
    got = requests.approx_request_reach(spark, root).join(exact, ["quarter_id", "kind"])
    for r in got.collect():
        assert abs(r.distinct_targets - r.exact) <= 0.05 * max(r.exact, 1)
    q = requests.approx_demand_quantiles(spark, root).collect()
    per = requests._request_resources(Tables(spark, root)).groupBy("quarter_id", "resource_id").count().toPandas()
    for r in q:
        counts = sorted(per[per.quarter_id == r.quarter_id]["count"])
        assert r.resources == len(counts) and r.max_count == counts[-1]
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for c in counts if c < value) / len(counts)
            hi = sum(1 for c in counts if c <= value) / len(counts)
            assert lo - 0.01 <= p <= hi + 0.01


def _split_log(root, folder, parts):
    """Write the request log as several files in seq order, as a stream would deliver them."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(root, "booking_requests.parquet")).sort_by("seq")
    os.makedirs(local_path(folder), exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(local_path(folder), f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_stream_restart_matches_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    work = _work(spark, "restart")
    staging = f"{work}/staging"
    paths = _split_log(root, staging, 4)
    incoming = f"{work}/incoming"
    os.makedirs(local_path(incoming), exist_ok=True)
    sink, checkpoint = f"{work}/decisions", f"{work}/checkpoint"
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, os.path.join(local_path(incoming), os.path.basename(p)))
        sa.run_admission(spark, incoming, "*.parquet", t.reservations, t.resources, t.tribes, t.bookings,
                         sink, checkpoint)
    got = sa.decisions_view(spark.read.parquet(sink))
    assert got.count() == pd.read_parquet(os.path.join(root, "booking_requests.parquet")).shape[0]
    batch = requests.replay_request_log(spark, root)
    first = got.where(F.col("status") != "late")
    assert batch.exceptAll(first).count() == 0 and first.exceptAll(batch).count() == 0


def test_one_call_decides_many_resources():
    """Invented requests of two people: each has a ledger and a last seq of its own, which later calls go on from."""
    def requests(*rows):
        fixed = {"quarter_id": 9, "rtype": "R", "ts": pd.Timestamp("2026-01-01"), "kind": "add", "valid": True, "id": None, "tribe_name": "Risk",
                 "app_name": "Pay", "role": "Tester", "type": "Shared", "cap": 1, "sent": 0}
        return pd.DataFrame([fixed | {"resource_name": name, "seq": seq, "mask": mask} for name, seq, mask in rows])

    ledgers = {}
    first = sa._decide_rows(requests(("Ann", 3, 2), ("Bo", 2, 1), ("Ann", 1, 1), ("Ann", 1, 1)), ledgers, 100, 3)
    assert sorted(zip(first["seq"], first["status"])) == [(1, "created"), (1, "late"), (2, "created"), (3, "over_cap")]
    later = sa._decide_rows(requests(("Bo", 3, 1), ("Ann", 3, 1)), ledgers, 100, 3)
    assert list(zip(later["resource_name"], later["status"])) == [(None, "late"), ("Bo", "updated")]


def test_requests_come_as_text():
    """An invented request, with quotes and without a cap, is read back from its text."""
    text = '{"quarter_id":9,"resource_name":"Ann \\"A\\"","seq":4,"ts":"2026-01-01 10:00:00.000001","valid":true}'
    frame = sa._request_frame(iter([pd.DataFrame({"request": [text]}), pd.DataFrame({"request": [text]})]))
    assert len(frame) == 2 and frame["ts"][1] == pd.Timestamp("2026-01-01 10:00:00.000001")
    assert (frame["resource_name"][0], frame["seq"][0], frame["valid"][0], frame["cap"][0]) == ('Ann "A"', 4, True, None)


def test_a_backlog_takes_few_batches():
    assert [sa.files_per_batch(n) for n in (1, 8, 9, 800)] == [1, 1, 2, 100]


def test_state_stores_follow_the_cores(spark, data_dir):
    """A session with many shuffle partitions doesn't make a stream open as many state stores for every batch."""
    t, work = Tables(spark, os.path.join(data_dir, "sf0.001")), _work(spark, "stores")
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    sa.deliver_in_order(t.booking_requests.where("seq < 200"), f"{work}/inbox")
    spark.conf.set(name, "64")
    try:
        sa.run_admission(spark, f"{work}/inbox", "*.parquet", t.reservations, t.resources, t.tribes, t.bookings,
                         f"{work}/decisions", f"{work}/checkpoint")
        assert spark.conf.get(name) == "64"
    finally:
        spark.conf.set(name, before)
    stores = [f for f in os.listdir(local_path(f"{work}/checkpoint/state/0")) if f.isdigit()]
    assert len(stores) == 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{work}/decisions").count() == t.booking_requests.where("seq < 200").count()
