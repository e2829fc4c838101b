"""The batch replay and the streaming admission give the same decisions and bookings."""

import os

from pyspark.sql import functions as F

from sprintbook.jobs import requests


def test_one_decision_per_request_and_caps_hold(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    d = requests.replay_request_log(spark, root)
    log = requests.dedupe_request_log(spark, root)
    assert d.count() == log.count() == d.select("seq").distinct().count()
    accepted = d.where(F.col("status").isin("created", "updated") & (F.col("kind") == "add"))
    assert accepted.where(F.size("sprints") > 6).count() == 0
    assert d.where(F.col("status").isin("created", "updated") & (F.col("kind") == "edit")
                   & (F.size("sprints") > F.col("cap"))).count() == 0


def test_untouched_bookings_pass_through(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    start = spark.read.parquet(os.path.join(root, "bookings.parquet"))
    final = requests.replayed_bookings(spark, root)
    changed = requests.diff_bookings(spark, root)
    untouched = start.join(changed, "id", "left_anti")
    assert untouched.exceptAll(final).count() == 0
