"""Plan intake and quarter load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.jobs._schema import conform
from sprintbook.operators import catalog as cat
from sprintbook.operators import plan as pl
from sprintbook.operators.trends import history_slices, role_forecast
from sprintbook.plans.history import archive_quarter, read_history
from sprintbook.plans.load import load_plan
from sprintbook.session import new_work_dir
from sprintbook.tables import Tables, read_table

PLAN_ROW = ("quarter_id int, source_file string, row_no bigint, tribe string, app string, role string, "
            "resource string, reserved_sprints int")
CLEAN_PLAN = PLAN_ROW
DEDUPE_PLAN = PLAN_ROW
CLASSIFY_RESOURCES = ("quarter_id int, source_file string, row_no bigint, resource string, tribe string, "
                      "total_reserved bigint, tribes bigint, assign_type string")
VALIDATE_PLAN_OVERBOOKING = ("quarter_id int, resource string, total_reserved bigint, n_rows bigint, "
                             "rows array<struct<source_file:string,row_no:bigint,tribe:string,app:string,"
                             "role:string,reserved_sprints:bigint>>")
RESOURCE_FIRST_ROLE = "quarter_id int, name string, role string"
BUILD_DIMENSIONS = "quarter_id int, dim string, id bigint, name string, role string"
ASSIGN_DENSE_IDS = "quarter_id int, source_file string, row_no bigint, id bigint"
BUILD_RESERVATIONS = ("id bigint, quarter_id int, tribe_id bigint, app_id bigint, tribe_name string, "
                      "app_name string, resource_id bigint, resource_name string, role string, assign_type string, "
                      "reserved_sprints int, source_file string, row_no bigint")
UPSERT_RESOURCES = "id bigint, name string, role string"
PLAN_VS_RESERVATIONS_DIFF = ("quarter_id int, tribe string, app string, resource string, role string, "
                             "change string, old_quota int, new_quota int")
RESERVATIONS = ("id bigint, quarter_id int, tribe_id bigint, app_id bigint, tribe_name string, app_name string, "
                "resource_id bigint, resource_name string, role string, assign_type string, reserved_sprints int")
LOAD_REPORT = "quarter_id int, outcome string, n bigint, source_file string, row_no bigint, missing array<string>"
SPLIT_PEOPLE = "quarter_id int, name string, spellings array<string>, n_rows bigint, total_reserved bigint, hidden_overrun boolean"
HISTORY_SLICES = "quarter_id int, n_rows bigint, bookings bigint, repeats bigint, conflicts bigint"
ROLE_FORECAST = "quarter_id int, role string, forecast double, capacity bigint, shortfall double"
HISTORY = ("quarter_id int, orig_id bigint, tribe_name string, app_name string, resource_name string, role string, "
           "assignment_type string, s1 boolean, s2 boolean, s3 boolean, s4 boolean, s5 boolean, s6 boolean, "
           "edited boolean, updated_at timestamp_ntz")


def _deduped(t: Tables, quarter_id: int | None = None) -> DataFrame:
    sheet = t.plan_rows
    if quarter_id is not None:
        sheet = sheet.where(F.col("quarter_id") == F.lit(quarter_id))
    return pl.dedupe_plan(pl.clean_plan(sheet))


def _quarter(t: Tables, quarter_id: int | None) -> int:
    return quarter_id if quarter_id is not None else cat.current_quarter_id(t.quarters)


def clean_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every plan row cleaned: white space, ``ops``, capitals and clamped quotas."""
    return conform(pl.clean_plan(Tables(spark, root).plan_rows), CLEAN_PLAN)


def dedupe_plan(spark: SparkSession, root: str) -> DataFrame:
    """The first cleaned row per quarter, tribe, app, resource and role."""
    return conform(_deduped(Tables(spark, root)), DEDUPE_PLAN)


def classify_resources(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated plan rows marked Dedicated or Shared."""
    return conform(pl.classify_resources(_deduped(Tables(spark, root))), CLASSIFY_RESOURCES)


def validate_plan_overbooking(spark: SparkSession, root: str) -> DataFrame:
    """Resources whose typed quotas exceed six sprints in a quarter's plan."""
    return conform(pl.validate_plan_overbooking(Tables(spark, root).plan_rows), VALIDATE_PLAN_OVERBOOKING)


def resource_first_role(spark: SparkSession, root: str) -> DataFrame:
    """Each plan resource with the role of its first row."""
    return conform(pl.resource_first_role(_deduped(Tables(spark, root))), RESOURCE_FIRST_ROLE)


def build_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Per-quarter tribe, app and resource dimensions with dense ids."""
    return conform(pl.build_dimensions(_deduped(Tables(spark, root))), BUILD_DIMENSIONS)


def assign_dense_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reservation ids 1..n per quarter in sheet order."""
    return conform(pl.assign_dense_ids(_deduped(Tables(spark, root))), ASSIGN_DENSE_IDS)


def build_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Kept plan rows with tribe, app and resource ids from the dimension tables."""
    t = Tables(spark, root)
    numbered = pl.assign_dense_ids(pl.classify_resources(_deduped(t)))
    return conform(pl.build_reservations(numbered, t.tribes, t.apps, t.resources), BUILD_RESERVATIONS)


def upsert_resources(spark: SparkSession, root: str, quarter_id: int | None = None) -> DataFrame:
    """The resource dimension merged with one quarter's plan resources (the current quarter by default)."""
    t = Tables(spark, root)
    deduped = _deduped(t, _quarter(t, quarter_id))
    incoming = pl.resource_first_role(deduped).select("name", "role")
    first_seen = deduped.where(F.col("resource").isNotNull() & F.col("role").isNotNull()).groupBy(
        F.col("resource").alias("name")).agg(F.min(F.struct("source_file", "row_no")).alias("first"))
    return conform(pl.upsert_resources(t.resources, incoming, first_seen), UPSERT_RESOURCES)


def plan_vs_reservations_diff(spark: SparkSession, root: str, quarter_id: int | None = None) -> DataFrame:
    """What loading a quarter's plan would change in its reservations."""
    t = Tables(spark, root)
    q = _quarter(t, quarter_id)
    new_rows = pl.complete_rows(_deduped(t, q)).select(*pl.PLAN_KEY, F.col("reserved_sprints").alias("quota"))
    old = cat.denormalize_reservations(t.reservations.where(F.col("quarter_id") == F.lit(q)), t.tribes, t.apps)
    old_rows = old.groupBy("quarter_id", F.col("tribe_name").alias("tribe"), F.col("app_name").alias("app"),
                           F.col("resource_name").alias("resource"), "role").agg(
        F.min(F.struct("id", "reserved_sprints")).alias("r")).select(
        *pl.PLAN_KEY, F.col("r.reserved_sprints").alias("quota"))
    return conform(pl.plan_vs_reservations(new_rows, old_rows), PLAN_VS_RESERVATIONS_DIFF)


def load_quarter_plan(spark: SparkSession, root: str, quarter_id: int | None = None, out: str | None = None) -> DataFrame:
    """Load one quarter's plan (the current one by default) into new tables; returns its reservations."""
    out = out or new_work_dir(spark, "quarter-load")
    load_plan(spark, root, out, quarter_id)
    return conform(read_table(spark, out, "reservations"), RESERVATIONS)


def load_report(spark: SparkSession, root: str, quarter_id: int | None = None) -> DataFrame:
    """How many rows of a quarter's plan (the current one by default) a load takes, and why it rejects others."""
    t = Tables(spark, root)
    q = _quarter(t, quarter_id)
    return conform(pl.load_outcomes(pl.clean_plan(t.plan_rows.where(F.col("quarter_id") == F.lit(q))), q), LOAD_REPORT)


def split_people(spark: SparkSession, root: str) -> DataFrame:
    """People whom a plan names in different case, with the sprints reserved for them under all spellings."""
    return conform(pl.people_by_spelling(_deduped(Tables(spark, root))), SPLIT_PEOPLE)


def snapshot_quarter_history(spark: SparkSession, root: str, quarter_id: int | None = None, history: str | None = None) -> DataFrame:
    """Archive the working tables under one quarter (the current one by default); returns the booking history."""
    t = Tables(spark, root)
    history = history or new_work_dir(spark, "history")
    archive_quarter(t, history, _quarter(t, quarter_id))
    return conform(read_history(spark, history, "bookings"), HISTORY)


def booking_history_slices(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bookings, repeats and conflicting copies in each archived quarter."""
    return conform(history_slices(Tables(spark, root).booking_history), HISTORY_SLICES)


def forecast_role_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Sprints likely to be booked next quarter, and people available, for each role."""
    t = Tables(spark, root)
    return conform(role_forecast(t.booking_history, t.bookings, t.resources, cat.current_quarter_id(t.quarters)), ROLE_FORECAST)
