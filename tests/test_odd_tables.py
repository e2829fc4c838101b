"""Laws that must hold on tables with NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from sprintbook.jobs import capacity, catalog, intake, requests
from sprintbook.tables import Tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_request_log_dedupe_keeps_one_row_per_seq(spark, odd):
    raw = Tables(spark, odd).booking_requests
    got = requests.dedupe_request_log(spark, odd)
    assert got.count() == raw.select("seq").distinct().count() == got.select("seq").distinct().count()


def test_dedupe_plan_has_unique_keys(spark, odd):
    d = intake.dedupe_plan(spark, odd)
    key = ["quarter_id", "tribe", "app", "resource", "role"]
    assert d.count() == d.select(*key).distinct().count()


def test_dense_ids_have_no_gaps(spark, odd):
    ids = intake.assign_dense_ids(spark, odd)
    per = ids.groupBy("quarter_id").agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
                                        F.count_distinct("id").alias("d")).collect()
    for r in per:
        assert r.lo == 1 and r.hi == r.n == r.d


def test_replay_laws(spark, odd):
    d = requests.replay_request_log(spark, odd)
    assert d.count() == d.select("seq").distinct().count() == requests.dedupe_request_log(spark, odd).count()
    changed = requests.diff_bookings(spark, odd).select("id")
    written = d.where(F.col("status").isin("created", "updated")).select(F.col("booking_id").alias("id"))
    assert changed.join(written, "id", "left_anti").count() == 0


def test_availability_arithmetic(spark, odd):
    a = capacity.availability_report(spark, odd)
    bad = a.where((F.col("remaining") < 0)
                  | (F.col("remaining") != F.greatest(F.lit(0), F.col("max_for_tribe") - F.col("booked_by_tribe"))))
    assert bad.count() == 0
    assert a.count() == a.select("quarter_id", "resource_id", "tribe_name").distinct().count()


def test_audit_counts_are_non_negative(spark, odd):
    rows = catalog.audit_constraints(spark, odd).collect()
    assert len(rows) == 19 and all(r.n >= 0 for r in rows)
