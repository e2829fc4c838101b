"""Catalog, quarter, search and audit jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.jobs._schema import conform
from sprintbook.operators import catalog as cat
from sprintbook.tables import Tables

BOOKING_ROW = ("id bigint, quarter_id int, tribe_name string, app_name string, resource_name string, role string, "
               "assignment_type string, s1 boolean, s2 boolean, s3 boolean, s4 boolean, s5 boolean, s6 boolean, "
               "edited boolean, updated_at timestamp_ntz")
CURRENT_QUARTER = "id int, title string"
LIST_QUARTERS = "pos int, id int, title string, is_current boolean, created_at timestamp_ntz"
LIST_RESOURCES = "pos bigint, id bigint, name string"
ACTIVE_TRIBES = "quarter_id int, id bigint, name string"
RESOURCES_FOR_TRIBE = "quarter_id int, tribe_id bigint, tribe_name string, resource_id bigint, resource_name string"
TRIBES_FOR_RESOURCE = "quarter_id int, resource_id bigint, tribes array<string>"
RESOLVE_RESOURCE = "resource_name string, role string, resource_id bigint, by_name_id bigint"
RESERVATION_DETAIL = ("id bigint, quarter_id int, tribe_name string, app_name string, resource_id bigint, "
                      "resource_name string, resource_role string, assign_type string, reserved_sprints int")
RESOURCE_BOOKINGS = "booking_id bigint, resource_id bigint, quarter_id int, tribe_name string"
DENORMALIZE_RESERVATIONS = ("id bigint, quarter_id int, tribe_id bigint, app_id bigint, tribe_name string, "
                            "app_name string, resource_id bigint, resource_name string, role string, "
                            "assign_type string, reserved_sprints int")
SEARCH_BOOKINGS = "pos bigint, " + BOOKING_ROW + ", sprint_label string"
SEARCH_RESERVATIONS = ("pos bigint, temp_id bigint, tribe string, type string, app string, resource_name string, "
                       "role string, resource_id bigint, reserved int")
CONFORM_LEGACY_TABLES = "id int, name string, is_current boolean, created_at timestamp_ntz"
SET_CURRENT_QUARTER = "id int, name string, label string, is_current boolean, created_at timestamp_ntz"
AUDIT_CONSTRAINTS = "table_name string, rule string, n bigint"


def current_quarter(spark: SparkSession, root: str) -> DataFrame:
    """The current quarter and its title, which every data job scopes to."""
    return conform(cat.current_quarter(Tables(spark, root).quarters), CURRENT_QUARTER)


def list_quarters(spark: SparkSession, root: str) -> DataFrame:
    """All quarters, newest first, for the admin view."""
    return conform(cat.list_quarters(Tables(spark, root).quarters), LIST_QUARTERS)


def list_resources(spark: SparkSession, root: str) -> DataFrame:
    """All resources by name."""
    return conform(cat.list_resources(Tables(spark, root).resources), LIST_RESOURCES)


def scan_quarter(spark: SparkSession, root: str, quarter_id: int | None = None) -> DataFrame:
    """One quarter of bookings; the current quarter unless one is given."""
    t = Tables(spark, root)
    q = quarter_id if quarter_id is not None else cat.current_quarter_id(t.quarters)
    return conform(cat.scan_quarter(t.bookings, q), BOOKING_ROW)


def active_tribes(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, the tribes holding at least one reservation."""
    t = Tables(spark, root)
    return conform(cat.active_tribes(t.reservations, t.tribes), ACTIVE_TRIBES)


def resources_for_tribe(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and tribe, the distinct reserved resources."""
    t = Tables(spark, root)
    return conform(cat.resources_for_tribe(t.reservations, t.resources, t.tribes), RESOURCES_FOR_TRIBE)


def tribes_for_resource(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and resource, the sorted names of reserving tribes."""
    t = Tables(spark, root)
    return conform(cat.tribes_for_resource(t.reservations, t.tribes), TRIBES_FOR_RESOURCE)


def resolve_resource(spark: SparkSession, root: str) -> DataFrame:
    """Map booked resource names and roles to resource ids."""
    t = Tables(spark, root)
    return conform(cat.resolve_resource(t.bookings, t.resources), RESOLVE_RESOURCE)


def reservation_detail(spark: SparkSession, root: str) -> DataFrame:
    """Reservations with the resource dimension's name and role."""
    t = Tables(spark, root)
    return conform(cat.reservation_detail(t.reservations, t.resources), RESERVATION_DETAIL)


def resource_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings attached to resource ids by name."""
    t = Tables(spark, root)
    return conform(cat.resource_bookings(t.bookings, t.resources), RESOURCE_BOOKINGS)


def denormalize_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Reservations with current tribe and app names."""
    t = Tables(spark, root)
    return conform(cat.denormalize_reservations(t.reservations, t.tribes, t.apps), DENORMALIZE_RESERVATIONS)


def search_bookings(spark: SparkSession, root: str, tribe: str | None = None, app: str | None = None,
                    resource: str | None = None, role: str | None = None,
                    assignment_type: str | None = None) -> DataFrame:
    """Current-quarter bookings matching the optional terms, newest first."""
    t = Tables(spark, root)
    q = cat.current_quarter_id(t.quarters)
    return conform(cat.search_bookings(t.bookings, q, tribe, app, resource, role, assignment_type), SEARCH_BOOKINGS)


def search_reservations(spark: SparkSession, root: str, tribe: str | None = None, assign_type: str | None = None,
                        app: str | None = None, resource: str | None = None, role: str | None = None) -> DataFrame:
    """Current-quarter reservations matching the optional terms."""
    t = Tables(spark, root)
    q = cat.current_quarter_id(t.quarters)
    return conform(cat.search_reservations(t.reservations, t.resources, q, tribe, assign_type, app, resource, role),
                   SEARCH_RESERVATIONS)


def conform_legacy_tables(spark: SparkSession, root: str) -> DataFrame:
    """Quarter rows in the current shape (title from the legacy label)."""
    return conform(cat.conform_quarters(Tables(spark, root).quarters), CONFORM_LEGACY_TABLES)


def next_quarter_title(title: str) -> str:
    """``2026Q4`` gives ``2027Q1``."""
    year, q = title.strip().split("Q")
    y, n = int(year), int(q)
    return f"{y + 1}Q1" if n >= 4 else f"{y}Q{n + 1}"


def set_current_quarter(spark: SparkSession, root: str, name: str | None = None,
                        now: datetime | None = None) -> DataFrame:
    """Find or create a quarter by title and make it the only current one.

    Without arguments it opens the quarter after the newest titled one, stamped one quarter
    after that quarter's creation time.
    """
    t = Tables(spark, root)
    quarters = t.quarters
    if name is None or now is None:
        newest = (quarters.where(F.col("name").isNotNull())
                  .agg(F.max(F.struct("id", "name", "created_at")).alias("q")).first()["q"])
        name = name if name is not None else next_quarter_title(newest["name"])
        if now is None:
            created = newest["created_at"]
            now = created.replace(year=created.year + (1 if created.month > 9 else 0),
                                  month=(created.month + 2) % 12 + 1, day=min(created.day, 28))
    return conform(cat.set_current_quarter(quarters, name, now), SET_CURRENT_QUARTER)


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows breaking each declared table rule."""
    t = Tables(spark, root)
    return conform(cat.audit_constraints(t.quarters, t.tribes, t.apps, t.resources, t.reservations, t.bookings),
                   AUDIT_CONSTRAINTS)
