"""Ranged replay equals one replay; a plan load writes the expected tables."""

import os
import uuid

from pyspark.sql import functions as F

from sprintbook.jobs import intake, requests
from sprintbook.plans.replay import replay_in_ranges
from sprintbook.session import shared_dir
from sprintbook.tables import Tables


def test_ranges_equal_one_pass(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    out = f"{shared_dir(spark)}/ranges-{uuid.uuid4().hex[:8]}"
    decisions, final = replay_in_ranges(spark, t.booking_requests, t.reservations, t.resources, t.tribes,
                                        t.bookings, out, n_ranges=3)
    one = requests._replay(spark, root)
    cols = ["seq", "quarter_id", "kind", "status", "booking_id", "cap", "conflict_sprints", "sprints"]
    assert decisions.select(*cols).exceptAll(one.decisions.select(*cols)).count() == 0
    assert one.decisions.select(*cols).exceptAll(decisions.select(*cols)).count() == 0
    assert final.exceptAll(one.bookings).count() == 0 and one.bookings.exceptAll(final).count() == 0


def test_conform_bookings_reads_null_flags_as_false(spark):
    from sprintbook.operators.catalog import conform_bookings

    # A legacy-shaped row made up for the test: integer flags, one NULL, the old type column.
    legacy = spark.createDataFrame(
        [(1, 9, "T1", "A", "R", "Dev", "Shared", 1, None, 0, 1, 0, 0)],
        "id bigint, quarter_id int, tribe_name string, app_name string, resource_name string, role string, "
        "assign_type string, s1 smallint, s2 smallint, s3 smallint, s4 smallint, s5 smallint, s6 smallint")
    row = conform_bookings(legacy).collect()[0]
    assert (row.s1, row.s2, row.s3, row.s4) == (True, False, False, True)
    assert row.assignment_type == "Shared" and row.edited is False and row.updated_at is None


def test_dense_ids_are_one_to_n_in_sheet_order(spark, data_dir):
    from pyspark.sql import Window

    root = os.path.join(data_dir, "sf0.01")
    ids = intake.assign_dense_ids(spark, root)
    w = Window.partitionBy("quarter_id").orderBy("source_file", "row_no")
    expected = ids.select("quarter_id", "source_file", "row_no").withColumn("id", F.row_number().over(w).cast("long"))
    assert ids.exceptAll(expected).count() == 0 and expected.exceptAll(ids).count() == 0


def test_resource_positions_follow_names(spark, data_dir):
    from sprintbook.jobs import catalog

    root = os.path.join(data_dir, "sf0.01")
    rows = catalog.list_resources(spark, root).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.name for r in rows] == sorted(r.name for r in rows)
