"""Aggregates over the bookings fact table.

``K`` is ``(quarter_id, resource_name)``; names compare exactly. Every aggregate starts
from a per-(K, tribe) partial so Spark combines map-side before the shuffle, and the
per-resource views are rolled up from that partial instead of rescanning bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintbook.functions.sprints import (
    SPRINTS, flags_to_mask, mask_size, mask_to_array, sprint_bit,
)

K = ["quarter_id", "resource_name"]


def with_mask(bookings: DataFrame, name: str = "mask") -> DataFrame:
    return bookings.withColumn(name, flags_to_mask())


def tribe_masks(bookings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (K, extra keys, tribe_name): OR of held sprints, summed flag count and row count."""
    keys = [*K, *extra_keys, "tribe_name"]
    return (
        with_mask(bookings.select(*keys, *[f"s{i}" for i in SPRINTS]))
        .groupBy(*keys)
        .agg(
            F.bit_or("mask").alias("mask"),
            F.sum(mask_size(F.col("mask"))).alias("n_flags"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def _bit(mask: Column, i: int) -> Column:
    return (mask.bitwiseAND(F.lit(1 << (i - 1))) != 0).cast("int")


def _holder_counts(tm: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: for each sprint, how many distinct non-NULL tribes hold it."""
    named = F.col("tribe_name").isNotNull()
    return tm.groupBy(*keys).agg(
        F.bit_or("mask").alias("any_mask"),
        F.sum("n_rows").alias("n_rows"),
        *[F.sum(F.when(named, _bit(F.col("mask"), i)).otherwise(0)).alias(f"h{i}") for i in SPRINTS],
    )


def _others_mask(has_own: Column) -> Column:
    """Mask of sprints held by a tribe other than the current row's, from holder counts."""
    total = F.lit(0)
    for i in SPRINTS:
        own = F.when(has_own & (_bit(F.col("mask"), i) == 1), 1).otherwise(0)
        total = total + F.when(F.col(f"h{i}") - own > 0, F.lit(1 << (i - 1))).otherwise(0)
    return total.cast("int")


def blocked_sprints(bookings: DataFrame) -> DataFrame:
    """Per K, the sprints held by any row, and the number of rows."""
    return (
        with_mask(bookings.select(*K, *[f"s{i}" for i in SPRINTS]))
        .groupBy(*K)
        .agg(F.bit_or("mask").alias("mask"), F.count(F.lit(1)).alias("n_rows"))
        .select(*K, mask_to_array(F.col("mask")).alias("blocked"), "n_rows")
    )


def own_sprints(bookings: DataFrame) -> DataFrame:
    """Per K and tribe, the sprints that tribe holds (all roles and apps)."""
    return tribe_masks(bookings).select(*K, "tribe_name", mask_to_array(F.col("mask")).alias("mine"))


def blocked_by_others(bookings: DataFrame) -> DataFrame:
    """Per K and tribe, the sprints held by some other named tribe.

    A sprint co-held by this tribe and another appears, so this is not ``blocked - mine``.
    Counting holders per sprint avoids a self-join of bookings.
    """
    tm = tribe_masks(bookings)
    counts = _holder_counts(tm, K)
    joined = tm.join(counts.drop("n_rows"), K)
    return joined.select(
        *K, "tribe_name",
        mask_to_array(_others_mask(F.col("tribe_name").isNotNull())).alias("others"),
    )


def booked_count(bookings: DataFrame) -> DataFrame:
    """Per K, tribe and role: true flags summed over rows, and the same over all roles."""
    per_role = tribe_masks(bookings, ("role",))
    all_roles = per_role.groupBy(*K, "tribe_name").agg(F.sum("n_flags").alias("n_all_roles"))
    return per_role.join(all_roles, [*K, "tribe_name"], "left").select(
        *K, "tribe_name", "role",
        F.col("n_flags").cast("long").alias("n"), F.col("n_all_roles").cast("long").alias("n_all_roles"),
    )


def booking_detail(bookings: DataFrame) -> DataFrame:
    """Each booking with its effective type (blank is Shared) and its sprints as a list."""
    t = F.trim(F.col("assignment_type"))
    return bookings.select(
        "id", "quarter_id", "tribe_name", "resource_name", "role",
        F.when(t.isNull() | (t == ""), F.lit("Shared")).otherwise(t).alias("type"),
        mask_to_array(flags_to_mask()).alias("sprints"),
    )


def booking_for_pair(bookings: DataFrame) -> DataFrame:
    """Per K and tribe: lowest and highest booking id; replace writes to the lowest."""
    return bookings.groupBy(*K, "tribe_name").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def sprint_occupancy(bookings: DataFrame) -> DataFrame:
    """Six rows per K: rows holding each sprint, their tribes (sorted, repeats kept), distinct count."""
    per_sprint = (
        with_mask(bookings.select(*K, "tribe_name", *[f"s{i}" for i in SPRINTS]))
        .select(*K, "tribe_name", "mask", F.explode(F.array(*[F.lit(i) for i in SPRINTS])).alias("sprint"))
        .withColumn("held", F.col("mask").bitwiseAND(sprint_bit(F.col("sprint"))) != 0)
    )
    holder = F.when(F.col("held"), F.col("tribe_name"))
    return per_sprint.groupBy(*K, "sprint").agg(
        F.count_if(F.col("held")).alias("n"),
        F.sort_array(F.collect_list(holder)).alias("taken_by"),
        F.count_distinct(holder).alias("n_tribes"),
    ).select(*K, F.col("sprint").cast("int").alias("sprint"), "n", "taken_by", "n_tribes")


def resource_utilization(bookings: DataFrame) -> DataFrame:
    """Per K: sprints held, co-held sprints, tribes holding something, rows and fill ratio."""
    tm = tribe_masks(bookings)
    named = F.col("tribe_name").isNotNull()
    agg = tm.groupBy(*K).agg(
        F.bit_or("mask").alias("mask"),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(F.when(named & (F.col("mask") != 0), F.col("tribe_name"))).alias("tribes"),
        *[F.sum(F.when(named, _bit(F.col("mask"), i)).otherwise(0)).alias(f"h{i}") for i in SPRINTS],
    )
    coheld = sum((F.when(F.col(f"h{i}") >= 2, 1).otherwise(0) for i in SPRINTS), F.lit(0))
    held = F.bit_count(F.col("mask"))
    return agg.select(
        *K, held.cast("int").alias("sprints_held"), coheld.cast("int").alias("coheld"),
        F.col("tribes").cast("long").alias("tribes"), F.col("n_rows").cast("long").alias("n_rows"),
        (held / F.lit(6.0)).alias("fill"),
    )


def coheld_sprints(bookings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Sprints held by two or more tribes, flagged when the resource has a Dedicated reservation."""
    occ = (
        with_mask(bookings.select(*K, "tribe_name", *[f"s{i}" for i in SPRINTS]))
        .where(F.col("mask") != 0)
        .select(*K, "tribe_name", F.explode(mask_to_array(F.col("mask"))).alias("sprint"))
        .where(F.col("tribe_name").isNotNull())
        .groupBy(*K, "sprint")
        .agg(F.sort_array(F.collect_set("tribe_name")).alias("tribes"))
        .where(F.size("tribes") >= 2)
    )
    dedicated = (
        reservations.select(*K, "assign_type")
        .groupBy(*K)
        .agg(F.bool_or(F.coalesce(F.col("assign_type") == "Dedicated", F.lit(False))).alias("dedicated"))
    )
    return occ.join(dedicated, K, "left").select(
        *K, F.col("sprint").cast("int").alias("sprint"), "tribes",
        F.coalesce(F.col("dedicated"), F.lit(False)).alias("dedicated"),
    )


def history_booking_trend(history: DataFrame) -> DataFrame:
    """Per snapshot quarter and tribe: distinct rows, distinct resources and sprints held."""
    distinct_rows = history.distinct()
    return distinct_rows.groupBy("quarter_id", "tribe_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("resource_name").alias("resources"),
        F.coalesce(F.sum(mask_size(flags_to_mask())), F.lit(0)).cast("long").alias("sprints"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
_MASK_SQL = ("(CASE WHEN s1 THEN 1 ELSE 0 END + CASE WHEN s2 THEN 2 ELSE 0 END + CASE WHEN s3 THEN 4 ELSE 0 END"
             " + CASE WHEN s4 THEN 8 ELSE 0 END + CASE WHEN s5 THEN 16 ELSE 0 END + CASE WHEN s6 THEN 32 ELSE 0 END)")

BLOCKED_SPRINTS_SQL = f"""
WITH m AS (SELECT quarter_id, resource_name, {_MASK_SQL} AS mask FROM bookings)
SELECT quarter_id, resource_name,
       CAST(list_filter(range(1, 7), lambda x: (bit_or(mask) >> (x - 1)) & 1 = 1) AS INT[]) AS blocked,
       count(*) AS n_rows
FROM m GROUP BY quarter_id, resource_name
"""

OWN_SPRINTS_SQL = f"""
WITH m AS (SELECT quarter_id, resource_name, tribe_name, {_MASK_SQL} AS mask FROM bookings)
SELECT quarter_id, resource_name, tribe_name,
       CAST(list_filter(range(1, 7), lambda x: (bit_or(mask) >> (x - 1)) & 1 = 1) AS INT[]) AS mine
FROM m GROUP BY quarter_id, resource_name, tribe_name
"""

BOOKED_COUNT_SQL = f"""
WITH m AS (SELECT quarter_id, resource_name, tribe_name, role, bit_count({_MASK_SQL}) AS n FROM bookings),
r AS (SELECT quarter_id, resource_name, tribe_name, role, CAST(sum(n) AS BIGINT) AS n FROM m GROUP BY ALL)
SELECT *, CAST(sum(n) OVER (PARTITION BY quarter_id, resource_name, tribe_name) AS BIGINT) AS n_all_roles FROM r
"""

BOOKING_FOR_PAIR_SQL = """
SELECT quarter_id, resource_name, tribe_name, min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows
FROM bookings GROUP BY quarter_id, resource_name, tribe_name
"""

BLOCKED_BY_OTHERS_SQL = f"""
WITH t AS (SELECT quarter_id, resource_name, tribe_name, bit_or({_MASK_SQL}) AS mask FROM bookings GROUP BY ALL),
o AS (SELECT a.quarter_id, a.resource_name, a.tribe_name, bit_or(b.mask) AS others
      FROM t a LEFT JOIN t b ON b.quarter_id = a.quarter_id AND b.resource_name = a.resource_name
           AND b.tribe_name IS NOT NULL AND b.tribe_name <> a.tribe_name
      GROUP BY ALL)
SELECT quarter_id, resource_name, tribe_name,
       CAST(list_filter(range(1, 7), lambda x: (coalesce(others, 0) >> (x - 1)) & 1 = 1) AS INT[]) AS others
FROM o
"""

SPRINT_OCCUPANCY_SQL = f"""
WITH s AS (SELECT quarter_id, resource_name, tribe_name, {_MASK_SQL} AS mask, unnest(range(1, 7)) AS sprint
           FROM bookings),
h AS (SELECT *, (mask >> (sprint - 1)) & 1 = 1 AS held FROM s)
SELECT quarter_id, resource_name, CAST(sprint AS INT) AS sprint, count(*) FILTER (WHERE held) AS n,
       coalesce(list_sort(list(tribe_name) FILTER (WHERE held)), CAST([] AS VARCHAR[])) AS taken_by,
       count(DISTINCT tribe_name) FILTER (WHERE held) AS n_tribes
FROM h GROUP BY quarter_id, resource_name, sprint
"""

RESOURCE_UTILIZATION_SQL = f"""
WITH t AS (SELECT quarter_id, resource_name, tribe_name, bit_or({_MASK_SQL}) AS m, count(*) AS n
           FROM bookings GROUP BY ALL)
SELECT quarter_id, resource_name, CAST(bit_count(bit_or(m)) AS INT) AS sprints_held,
       CAST((sum(CASE WHEN tribe_name IS NOT NULL AND m & 1 <> 0 THEN 1 ELSE 0 END) >= 2)::INT
          + (sum(CASE WHEN tribe_name IS NOT NULL AND m & 2 <> 0 THEN 1 ELSE 0 END) >= 2)::INT
          + (sum(CASE WHEN tribe_name IS NOT NULL AND m & 4 <> 0 THEN 1 ELSE 0 END) >= 2)::INT
          + (sum(CASE WHEN tribe_name IS NOT NULL AND m & 8 <> 0 THEN 1 ELSE 0 END) >= 2)::INT
          + (sum(CASE WHEN tribe_name IS NOT NULL AND m & 16 <> 0 THEN 1 ELSE 0 END) >= 2)::INT
          + (sum(CASE WHEN tribe_name IS NOT NULL AND m & 32 <> 0 THEN 1 ELSE 0 END) >= 2)::INT AS INT) AS coheld,
       count(DISTINCT tribe_name) FILTER (WHERE m <> 0) AS tribes, CAST(sum(n) AS BIGINT) AS n_rows,
       bit_count(bit_or(m)) / 6.0 AS fill
FROM t GROUP BY quarter_id, resource_name
"""

COHELD_SPRINTS_SQL = f"""
WITH s AS (SELECT quarter_id, resource_name, tribe_name,
                  unnest(list_filter(range(1, 7), lambda x: ({_MASK_SQL} >> (x - 1)) & 1 = 1)) AS sprint
           FROM bookings WHERE tribe_name IS NOT NULL),
g AS (SELECT quarter_id, resource_name, sprint, list_sort(list(DISTINCT tribe_name)) AS tribes
      FROM s GROUP BY ALL HAVING count(DISTINCT tribe_name) >= 2),
d AS (SELECT quarter_id, resource_name, bool_or(assign_type = 'Dedicated') AS dedicated
      FROM reservations GROUP BY ALL)
SELECT g.quarter_id, g.resource_name, CAST(g.sprint AS INT) AS sprint, g.tribes,
       coalesce(d.dedicated, false) AS dedicated
FROM g LEFT JOIN d ON d.quarter_id = g.quarter_id AND d.resource_name = g.resource_name
"""

BOOKING_DETAIL_SQL = f"""
SELECT id, quarter_id, tribe_name, resource_name, role,
       CASE WHEN trim(assignment_type) IS NULL OR trim(assignment_type) = '' THEN 'Shared'
            ELSE trim(assignment_type) END AS type,
       CAST(list_filter(range(1, 7), lambda x: ({_MASK_SQL} >> (x - 1)) & 1 = 1) AS INT[]) AS sprints
FROM bookings
"""

HISTORY_BOOKING_TREND_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM booking_history)
SELECT quarter_id, tribe_name, count(*) AS bookings, count(DISTINCT resource_name) AS resources,
       CAST(coalesce(sum(bit_count({_MASK_SQL})), 0) AS BIGINT) AS sprints
FROM d GROUP BY quarter_id, tribe_name
"""
