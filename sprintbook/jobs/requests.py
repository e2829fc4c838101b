"""Request log jobs: normalization, admission replay and request analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.jobs._schema import conform
from sprintbook.operators import admission as adm
from sprintbook.operators import requests as rq
from sprintbook.operators.alternatives import suggest_alternatives as alternatives
from sprintbook.plans import replay as ranges
from sprintbook.session import new_work_dir
from sprintbook.tables import Tables

REQUEST_ROW = "seq bigint, ts timestamp_ntz, quarter_id int, kind string, target_id bigint, body string"
DEDUPE_REQUEST_LOG = REQUEST_ROW
NORMALIZE_REQUESTS = ("seq bigint, ts timestamp_ntz, quarter_id int, kind string, valid boolean, "
                      "reservation_id bigint, booking_id bigint, tribe_name string, resource_id bigint, "
                      "s1 boolean, s2 boolean, s3 boolean, s4 boolean, s5 boolean, s6 boolean")
DECISIONS = ("seq bigint, quarter_id int, kind string, status string, booking_id bigint, cap int, "
             "conflict_sprints array<int>, sprints array<int>")
BOOKINGS = ("id bigint, quarter_id int, tribe_name string, app_name string, resource_name string, role string, "
            "assignment_type string, s1 boolean, s2 boolean, s3 boolean, s4 boolean, s5 boolean, s6 boolean, "
            "edited boolean, updated_at timestamp_ntz")
UNMATCHED_REQUESTS = "seq bigint, kind string, quarter_id int, target_id bigint"
DIFF_BOOKINGS = "id bigint, change string"
DECISION_SUMMARY = "quarter_id int, kind string, status string, dedicated boolean, n bigint"
SPRINT_DEMAND = "quarter_id int, kind string, sprint int, n bigint"
LATE_REQUEST_REPORT = ("seq bigint, ts timestamp_ntz, quarter_id int, prior_max_ts timestamp_ntz, "
                       "lag_seconds bigint, outside_quarter boolean")
APPROX_REQUEST_REACH = "quarter_id int, kind string, n_requests bigint, distinct_targets double"
APPROX_DEMAND_QUANTILES = "quarter_id int, resources bigint, p50 bigint, p90 bigint, p99 bigint, max_count bigint"
SUGGEST_ALTERNATIVES = "seq bigint, rank int, reservation_id bigint, resource_id bigint, resource_name string, quota_left int"
REJECTION_HOTSPOTS = "quarter_id int, rank int, resource_id bigint, rejected bigint, conflicts bigint, over_caps bigint"


def dedupe_request_log(spark: SparkSession, root: str) -> DataFrame:
    """The request log with one row per arrival number."""
    return conform(rq.dedupe_request_log(Tables(spark, root).booking_requests), DEDUPE_REQUEST_LOG)


def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows with sprint flags and a validity mark."""
    log = Tables(spark, root).booking_requests
    return conform(rq.normalize_requests(rq.dedupe_request_log(log)), NORMALIZE_REQUESTS)


def _replay(spark: SparkSession, root: str, kinds=("add", "replace", "edit")) -> adm.Replay:
    """Replay the log once; decisions and bookings are both read from the written outcome."""
    t = Tables(spark, root)
    replay = adm.replay(t.booking_requests, t.reservations, t.resources, t.tribes, t.bookings, kinds=kinds)
    return replay.written(new_work_dir(spark, "replay"))


def admit_add_requests(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for the add requests alone, in arrival order."""
    return conform(_replay(spark, root, ("add",)).decisions, DECISIONS)


def admit_replace_requests(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for the replace requests alone, in arrival order."""
    return conform(_replay(spark, root, ("replace",)).decisions, DECISIONS)


def admit_edit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for the edit requests alone, in arrival order."""
    return conform(_replay(spark, root, ("edit",)).decisions, DECISIONS)


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for the whole mixed log, each seeing all earlier accepted requests of its resource."""
    return conform(_replay(spark, root).decisions, DECISIONS)


def replay_in_ranges(spark: SparkSession, root: str, n_ranges: int = 4) -> DataFrame:
    """The decisions of ``replay_request_log``, reached range by range, each with its bookings written."""
    t = Tables(spark, root)
    decisions, _ = ranges.replay_in_ranges(spark, t.booking_requests, t.reservations, t.resources, t.tribes, t.bookings,
                                           new_work_dir(spark, "ranges"), n_ranges)
    return conform(decisions, DECISIONS)


def suggest_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Other people for every add that the replay refused, judged against the bookings it leaves."""
    t = Tables(spark, root)
    replay = _replay(spark, root)
    refused = replay.decisions.where("kind = 'add' and status in ('conflict', 'over_cap')").select(
        "seq", F.col("target_id").alias("reservation_id"), "want")
    return conform(alternatives(refused, t.reservations, t.resources, replay.bookings), SUGGEST_ALTERNATIVES)


def replayed_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The bookings table after the whole log."""
    return conform(_replay(spark, root).bookings, BOOKINGS)


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replayed decisions counted per quarter, kind and status; conflicts split by type."""
    d = _replay(spark, root).decisions
    return conform(d.groupBy("quarter_id", "kind", "status", "dedicated").agg(F.count(F.lit(1)).alias("n")),
                   DECISION_SUMMARY)


def diff_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated or deleted by the request log."""
    return conform(adm.diff_bookings(Tables(spark, root).bookings, _replay(spark, root).bookings), DIFF_BOOKINGS)


def merge_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings after upserting every valid add with an existing reservation, without admission checks."""
    t = Tables(spark, root)
    incoming = adm.incoming_bookings(t.booking_requests, t.reservations, t.resources)
    return conform(adm.merge_bookings(t.bookings, incoming), BOOKINGS)


def unmatched_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests whose target does not exist in the starting tables."""
    t = Tables(spark, root)
    req = rq.normalize_requests(rq.dedupe_request_log(t.booking_requests))
    return conform(rq.unmatched_requests(req, t.reservations, t.tribes, t.bookings), UNMATCHED_REQUESTS)


def sprint_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, kind and sprint: valid requests asking for it."""
    req = rq.normalize_requests(rq.dedupe_request_log(Tables(spark, root).booking_requests))
    return conform(rq.sprint_demand(req), SPRINT_DEMAND)


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests stamped before earlier arrivals, and how far behind they are."""
    t = Tables(spark, root)
    return conform(rq.late_request_report(t.booking_requests, t.reservations), LATE_REQUEST_REPORT)


def approx_request_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and kind: requests and an estimate of distinct targets."""
    return conform(rq.approx_request_reach(Tables(spark, root).booking_requests), APPROX_REQUEST_REACH)


def _request_resources(t: Tables) -> DataFrame:
    # Repeated deliveries are equal, so they can go after the bodies have been read and dropped.
    req = rq.normalize_requests(t.booking_requests).select(
        "seq", "quarter_id", "kind", "reservation_id", "booking_id", "resource_id").distinct()
    return rq.request_resources(req, t.reservations, t.bookings, t.resources)


def approx_demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: approximate percentiles of requests per resource."""
    t = Tables(spark, root)
    return conform(rq.approx_demand_quantiles(_request_resources(t)), APPROX_DEMAND_QUANTILES)


def rejection_hotspots(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per quarter, the resources with the most requests rejected for conflict or over cap."""
    from pyspark.sql import Window

    t = Tables(spark, root)
    d = _replay(spark, root).decisions
    asked = [F.when(F.col("kind") == kind, F.col("target_id")).alias(name) for kind, name in
             (("add", "reservation_id"), ("edit", "booking_id"), ("replace", "resource_id"))]
    rejected = d.where(F.col("status").isin("conflict", "over_cap")).select("seq", "quarter_id", "kind", "status", *asked)
    per = rq.request_resources(rejected, t.reservations, t.bookings, t.resources, "status")
    counts = per.groupBy("quarter_id", "resource_id").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_if(F.col("status") == "conflict").alias("conflicts"),
        F.count_if(F.col("status") == "over_cap").alias("over_caps"))
    w = Window.partitionBy("quarter_id").orderBy(F.col("rejected").desc(), F.col("resource_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return conform(ranked, REJECTION_HOTSPOTS)
