"""Capacity views over bookings and reservations, one job per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintbook.operators import availability as av
from sprintbook.operators import bookings as bk
from sprintbook.jobs._schema import conform
from sprintbook.tables import Tables

AVAILABILITY_REPORT = "quarter_id int, resource_id bigint, tribe_name string, resource_name string, reservation_id bigint, assign_type string, max_for_tribe int, blocked array<int>, mine array<int>, booked_by_tribe bigint, remaining bigint"
BLOCKED_SPRINTS = "quarter_id int, resource_name string, blocked array<int>, n_rows bigint"
OWN_SPRINTS = "quarter_id int, resource_name string, tribe_name string, mine array<int>"
BLOCKED_BY_OTHERS = "quarter_id int, resource_name string, tribe_name string, others array<int>"
BOOKED_COUNT = "quarter_id int, resource_name string, tribe_name string, role string, n bigint, n_all_roles bigint"
BOOKING_DETAIL = "id bigint, quarter_id int, tribe_name string, resource_name string, role string, type string, sprints array<int>"
BOOKING_FOR_PAIR = "quarter_id int, resource_name string, tribe_name string, first_id bigint, last_id bigint, n_rows bigint"
SPRINT_OCCUPANCY = "quarter_id int, resource_name string, sprint int, n bigint, taken_by array<string>, n_tribes bigint"
RESOURCE_UTILIZATION = "quarter_id int, resource_name string, sprints_held int, coheld int, tribes bigint, n_rows bigint, fill double"
COHELD_SPRINTS = "quarter_id int, resource_name string, sprint int, tribes array<string>, dedicated boolean"
HISTORY_BOOKING_TREND = "quarter_id int, tribe_name string, bookings bigint, resources bigint, sprints bigint"
FAIR_SHARE_CAP = "id bigint, n_tribes bigint, cap int"
LATEST_RESERVATION_CAP = "quarter_id int, resource_id bigint, tribe_name string, latest_id bigint, quota int"
ALLOWED_TRIBES = "id bigint, tribes array<string>"
SPRINT_BOARD = "reservation_id bigint, sprint int, blocked boolean, taken_by array<string>, type string, can_book boolean"
BOOKING_OPTIONS = "reservation_id bigint, booked_sprints array<int>, reserved int, booked_by_tribe bigint, picks_left bigint"
EDIT_OPTIONS = "id bigint, locked array<int>, type string, cap int, base_used bigint"
RESOLVE_RESERVATION = "booking_id bigint, reservation_id bigint, n_candidates bigint"
ORPHAN_BOOKINGS = "id bigint, quarter_id int, tribe_name string, resource_name string, role string, n_sprints int"
QUOTA_OVERRUNS = "quarter_id int, tribe_name string, resource_name string, booked bigint, cap int, excess bigint, has_reservation boolean"
UNUSED_RESERVATIONS = "id bigint, quarter_id int, tribe string, resource_name string, reserved int"
TRIBE_QUOTA_USAGE = "quarter_id int, tribe string, reserved bigint, booked bigint, over boolean"


def availability_report(spark: SparkSession, root: str) -> DataFrame:
    """Every tribe and reserved resource of every quarter: taken, own and remaining sprints."""
    t = Tables(spark, root)
    return conform(av.availability(t.reservations, t.resources, t.tribes, t.bookings), AVAILABILITY_REPORT)


def blocked_sprints(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and resource, the sprints held by any tribe."""
    return conform(bk.blocked_sprints(Tables(spark, root).bookings), BLOCKED_SPRINTS)


def own_sprints(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, resource and tribe, the sprints that tribe holds."""
    return conform(bk.own_sprints(Tables(spark, root).bookings), OWN_SPRINTS)


def blocked_by_others(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, resource and tribe, the sprints some other tribe holds."""
    return conform(bk.blocked_by_others(Tables(spark, root).bookings), BLOCKED_BY_OTHERS)


def booked_count(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, resource, tribe and role, the number of sprint flags set."""
    return conform(bk.booked_count(Tables(spark, root).bookings), BOOKED_COUNT)


def booking_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each booking with its effective type and sprint list."""
    return conform(bk.booking_detail(Tables(spark, root).bookings), BOOKING_DETAIL)


def booking_for_pair(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, resource and tribe, the lowest and highest booking ids."""
    return conform(bk.booking_for_pair(Tables(spark, root).bookings), BOOKING_FOR_PAIR)


def sprint_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, resource and sprint: rows holding it and their tribes."""
    return conform(bk.sprint_occupancy(Tables(spark, root).bookings), SPRINT_OCCUPANCY)


def resource_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and resource: sprints held, co-held, tribes and fill."""
    return conform(bk.resource_utilization(Tables(spark, root).bookings), RESOURCE_UTILIZATION)


def coheld_sprints(spark: SparkSession, root: str) -> DataFrame:
    """Sprints held by two or more tribes, flagging Dedicated resources."""
    t = Tables(spark, root)
    return conform(bk.coheld_sprints(t.bookings, t.reservations), COHELD_SPRINTS)


def history_booking_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot quarter and tribe: historical bookings, resources and sprints."""
    return conform(bk.history_booking_trend(Tables(spark, root).booking_history), HISTORY_BOOKING_TREND)


def fair_share_cap(spark: SparkSession, root: str) -> DataFrame:
    """Per reservation, the fair-share cap used by replace requests."""
    return conform(av.fair_share_cap(Tables(spark, root).reservations), FAIR_SHARE_CAP)


def latest_reservation_cap(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, resource and stored tribe, the newest reservation's quota."""
    return conform(av.latest_reservation_cap(Tables(spark, root).reservations), LATEST_RESERVATION_CAP)


def allowed_tribes(spark: SparkSession, root: str) -> DataFrame:
    """Per reservation, the tribes that may share its resource."""
    return conform(av.allowed_tribes(Tables(spark, root).reservations), ALLOWED_TRIBES)


def sprint_board(spark: SparkSession, root: str) -> DataFrame:
    """Six rows per reservation: taken, by whom, and bookable by this tribe."""
    t = Tables(spark, root)
    return conform(av.sprint_board(t.reservations, t.resources, t.bookings), SPRINT_BOARD)


def booking_options(spark: SparkSession, root: str) -> DataFrame:
    """Per reservation: booked sprints and picks left, as the booking page advises."""
    t = Tables(spark, root)
    return conform(av.booking_options(t.reservations, t.resources, t.bookings), BOOKING_OPTIONS)


def edit_options(spark: SparkSession, root: str) -> DataFrame:
    """Per booking row: locked sprints, cap and the tribe's other usage."""
    t = Tables(spark, root)
    return conform(av.edit_options(t.bookings, t.reservations, t.resources), EDIT_OPTIONS)


def resolve_reservation(spark: SparkSession, root: str) -> DataFrame:
    """Link each booking row to the reservation granting its quota."""
    t = Tables(spark, root)
    return conform(av.resolve_reservation(t.bookings, t.reservations, t.resources, t.tribes), RESOLVE_RESERVATION)


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Booking rows that no reservation grants."""
    t = Tables(spark, root)
    return conform(av.orphan_bookings(t.bookings, t.reservations, t.resources, t.tribes), ORPHAN_BOOKINGS)


def quota_overruns(spark: SparkSession, root: str) -> DataFrame:
    """Tribe/resource pairs booked beyond their newest reservation's cap."""
    t = Tables(spark, root)
    return conform(av.quota_overruns(t.bookings, t.reservations, t.tribes), QUOTA_OVERRUNS)


def unused_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Reservations with quota whose tribe holds nothing on the resource."""
    t = Tables(spark, root)
    return conform(av.unused_reservations(t.reservations, t.resources, t.tribes, t.bookings), UNUSED_RESERVATIONS)


def tribe_quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and tribe: reserved quota against booked sprints."""
    t = Tables(spark, root)
    return conform(av.tribe_quota_usage(t.reservations, t.tribes, t.bookings), TRIBE_QUOTA_USAGE)
