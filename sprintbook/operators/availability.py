"""Availability: who holds each sprint and how much quota a tribe has left.

Each function answers for every reservation, tribe and resource at once. Reservations
link to resources by id and to bookings by name, so lookups become joins on
``(quarter_id, resource_name)``. Bookings are aggregated once per tribe and rolled up per
resource before they meet the reservations, which keeps the join inputs small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintbook.functions.sprints import SPRINTS, mask_to_array, mask_to_vector, sprint_bit
from sprintbook.operators.bookings import K, _bit, _holder_counts, tribe_masks

SHARED = "Shared"
DEDICATED = "Dedicated"


def effective_type(col: Column) -> Column:
    """A reservation or booking type with NULL or empty read as Shared."""
    return F.when(col.isNull() | (col == ""), F.lit(SHARED)).otherwise(col)


def trimmed_type(col: Column) -> Column:
    """Type trimmed, with NULL or blank read as Shared."""
    t = F.trim(col)
    return F.when(t.isNull() | (t == ""), F.lit(SHARED)).otherwise(t)


def with_resource(reservations: DataFrame, resources: DataFrame) -> DataFrame:
    """Reservations that have a resources row, with that row's name and role."""
    res = resources.select(
        F.col("id").alias("_rid"), F.col("name").alias("res_name"), F.col("role").alias("res_role")
    )
    return reservations.join(res, reservations["resource_id"] == res["_rid"]).drop("_rid")


def tribe_candidates(reservations: DataFrame, tribes: DataFrame) -> DataFrame:
    """Reservations with one row per tribe name they answer to: the dimension's and the stored one."""
    t = tribes.select(F.col("id").alias("_tid"), F.col("name").alias("dim_tribe"))
    joined = reservations.join(F.broadcast(t), reservations["tribe_id"] == t["_tid"], "left").drop("_tid")
    names = F.array_distinct(F.filter(F.array(F.col("dim_tribe"), F.col("tribe_name")), lambda x: x.isNotNull()))
    return joined.withColumn("cand_tribe", F.explode(names))


def bookings_by_tribe(bookings: DataFrame) -> DataFrame:
    """Per (quarter_id, resource_name, tribe_name): held mask and summed flags."""
    return tribe_masks(bookings).select(*K, "tribe_name", "mask", "n_flags")


def bookings_by_resource(by_tribe: DataFrame) -> DataFrame:
    """Per (quarter_id, resource_name): mask of sprints held by any row."""
    return by_tribe.groupBy(*K).agg(F.bit_or("mask").alias("blocked_mask"))


def availability(reservations: DataFrame, resources: DataFrame, tribes: DataFrame,
                 bookings: DataFrame) -> DataFrame:
    """One row per (quarter, resource, tribe name) a reservation answers to.

    ``blocked`` is every held sprint of the resource, ``mine`` the tribe's, ``booked_by_tribe``
    sums the tribe's flags (a sprint in two rows counts twice), and ``remaining`` is what the
    quota still allows. The reservation is the lowest-id one that matches.
    """
    cand = tribe_candidates(with_resource(reservations, resources), tribes)
    pick = cand.groupBy("quarter_id", "resource_id", F.col("cand_tribe").alias("tribe_name")).agg(
        F.min(F.struct("id", "res_name", "assign_type", "reserved_sprints")).alias("r")
    )
    by_tribe = bookings_by_tribe(bookings)
    by_res = bookings_by_resource(by_tribe)
    base = pick.select(
        "quarter_id", "resource_id", "tribe_name",
        F.col("r.res_name").alias("resource_name"), F.col("r.id").alias("reservation_id"),
        effective_type(F.col("r.assign_type")).alias("assign_type"),
        F.coalesce(F.col("r.reserved_sprints"), F.lit(0)).cast("int").alias("max_for_tribe"),
    )
    out = (
        base.join(by_res, K, "left")
        .join(by_tribe.select(*K, "tribe_name", F.col("mask").alias("mine_mask"), "n_flags"),
              [*K, "tribe_name"], "left")
    )
    booked = F.coalesce(F.col("n_flags"), F.lit(0)).cast("long")
    return out.select(
        "quarter_id", "resource_id", "tribe_name", "resource_name", "reservation_id", "assign_type",
        "max_for_tribe",
        mask_to_array(F.coalesce(F.col("blocked_mask"), F.lit(0))).alias("blocked"),
        mask_to_array(F.coalesce(F.col("mine_mask"), F.lit(0))).alias("mine"),
        booked.alias("booked_by_tribe"),
        F.greatest(F.lit(0).cast("long"), F.col("max_for_tribe") - booked).alias("remaining"),
    )


def availability_json(report: DataFrame) -> DataFrame:
    """Availability rows as JSON objects shaped like the booking page's answers."""
    def vector(arr: str) -> Column:
        mask = F.aggregate(F.col(arr), F.lit(0), lambda acc, x: acc.bitwiseOR(sprint_bit(x)))
        return mask_to_vector(mask)

    obj = F.struct(
        "quarter_id", "resource_id", "resource_name", F.col("tribe_name").alias("tribe"), "assign_type",
        "max_for_tribe", F.col("max_for_tribe").alias("cap_per_tribe"), F.col("max_for_tribe").alias("shared_cap"),
        "booked_by_tribe", "remaining",
        vector("blocked").alias("blocked"), vector("blocked").alias("sprints"), vector("mine").alias("mine"),
    )
    return report.select(F.to_json(obj).alias("json"))


def _with_sharers(reservations: DataFrame, sharers: Column) -> DataFrame:
    """Each reservation with an aggregate over all reservations of its quarter and resource.

    The aggregate is combined before the shuffle and joined back, so a resource with very many
    reservations is never gathered in one task.
    """
    per = reservations.groupBy(F.col("quarter_id").alias("_q"), F.col("resource_id").alias("_r")).agg(sharers.alias("sharers"))
    return reservations.join(per, F.col("quarter_id").eqNullSafe(F.col("_q")) & F.col("resource_id").eqNullSafe(F.col("_r")))


def fair_share_cap(reservations: DataFrame) -> DataFrame:
    """Replace's cap per reservation: 6 when Dedicated, else 6 divided among the resource's tribes."""
    n = F.greatest(F.col("sharers"), F.lit(1).cast("long"))
    return _with_sharers(reservations, F.count_distinct("tribe_id")).select(
        "id", n.alias("n_tribes"),
        F.when(F.col("assign_type") == DEDICATED, F.lit(6))
        .otherwise(F.greatest(F.lit(1).cast("long"), F.floor(F.lit(6) / n).cast("long"))).cast("int").alias("cap"),
    )


def latest_reservation_cap(reservations: DataFrame) -> DataFrame:
    """Per quarter, resource id and stored tribe name: the newest reservation's quota (NULL as 0)."""
    latest = (
        reservations.where(F.col("tribe_name").isNotNull())
        .groupBy("quarter_id", "resource_id", "tribe_name")
        .agg(F.max(F.struct("id", "reserved_sprints")).alias("r"))
    )
    return latest.select(
        "quarter_id", "resource_id", "tribe_name", F.col("r.id").alias("latest_id"),
        F.coalesce(F.col("r.reserved_sprints"), F.lit(0)).cast("int").alias("quota"),
    )


def allowed_tribes(reservations: DataFrame) -> DataFrame:
    """Per reservation, the tribes that may share its resource: all when Shared, else its own."""
    names = F.sort_array(F.collect_set("tribe_name"))
    unnamed = F.when(F.bool_or(F.col("tribe_name").isNull()), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    return _with_sharers(reservations, F.concat(names, unnamed)).select(
        "id", F.when(F.col("assign_type") == SHARED, F.col("sharers")).otherwise(F.array(F.col("tribe_name"))).alias("tribes"))


def sprint_board(reservations: DataFrame, resources: DataFrame, bookings: DataFrame) -> DataFrame:
    """Six rows per reservation: is the sprint taken, by whom, and may this tribe book it."""
    from sprintbook.operators.bookings import sprint_occupancy

    occ = sprint_occupancy(bookings).select(*K, "sprint", "taken_by")
    res = with_resource(reservations, resources).select(
        F.col("id").alias("reservation_id"), "quarter_id", F.col("res_name").alias("resource_name"),
        "tribe_name", F.col("assign_type").alias("type"),
    ).withColumn("sprint", F.explode(F.array(*[F.lit(i) for i in SPRINTS])))
    joined = res.join(occ, [*K, "sprint"], "left")
    taken = F.coalesce(F.col("taken_by"), F.array().cast("array<string>"))
    blocked = F.size(taken) > 0
    mine = F.coalesce(F.array_contains(taken, F.col("tribe_name")), F.lit(False))
    return joined.select(
        "reservation_id", F.col("sprint").cast("int").alias("sprint"), blocked.alias("blocked"),
        taken.alias("taken_by"), "type",
        ((~blocked) | (F.coalesce(F.col("type") == DEDICATED, F.lit(False)) & mine)).alias("can_book"),
    )


def booking_options(reservations: DataFrame, resources: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per reservation: sprints already booked on its resource and picks left (6 when quota is 0)."""
    by_tribe = bookings_by_tribe(bookings)
    by_res = bookings_by_resource(by_tribe)
    res = with_resource(reservations, resources).select(
        F.col("id").alias("reservation_id"), "quarter_id", F.col("res_name").alias("resource_name"),
        "tribe_name", F.coalesce(F.col("reserved_sprints"), F.lit(0)).cast("int").alias("reserved"),
    )
    joined = res.join(by_res, K, "left").join(by_tribe.select(*K, "tribe_name", "n_flags"),
                                              [*K, "tribe_name"], "left")
    booked = F.coalesce(F.col("n_flags"), F.lit(0)).cast("long")
    return joined.select(
        "reservation_id", mask_to_array(F.coalesce(F.col("blocked_mask"), F.lit(0))).alias("booked_sprints"),
        "reserved", booked.alias("booked_by_tribe"),
        F.when(F.col("reserved") == 0, F.lit(6).cast("long"))
        .otherwise(F.greatest(F.lit(0).cast("long"), F.col("reserved") - booked)).alias("picks_left"),
    )


def edit_options(bookings: DataFrame, reservations: DataFrame, resources: DataFrame) -> DataFrame:
    """Per booking row: sprints locked by other tribes, the tribe's cap, and what its other rows use.

    The scope is the booking's quarter, resource and role. The reservation is the newest one
    with the same stored tribe whose resource has this name and role.
    """
    from sprintbook.functions.sprints import flags_to_mask

    scope = [*K, "role"]
    tm = tribe_masks(bookings, ("role",))
    counts = _holder_counts(tm, scope).drop("n_rows", "any_mask")
    tribe_scope = tm.join(counts, scope).select(
        *scope, "tribe_name", F.col("mask").alias("tribe_mask"), F.col("n_flags").alias("tribe_flags"),
        *[(F.col(f"h{i}") - F.when(F.col("tribe_name").isNotNull() & (_bit(F.col("mask"), i) == 1), 1)
           .otherwise(0)).alias(f"o{i}") for i in SPRINTS],
    )
    res = with_resource(reservations, resources)
    latest = (
        res.where(F.col("tribe_name").isNotNull())
        .groupBy("quarter_id", F.col("res_name").alias("resource_name"), F.col("res_role").alias("role"), "tribe_name")
        .agg(F.max(F.struct("id", "assign_type", "reserved_sprints")).alias("r"))
    )
    rows = bookings.select("id", *scope, "tribe_name", "assignment_type", flags_to_mask().alias("row_mask"))
    joined = (
        rows.join(tribe_scope, [*scope, "tribe_name"], "left")
        .join(latest, [*scope, "tribe_name"], "left")
    )
    others = F.lit(0)
    for i in SPRINTS:
        others = others + F.when(F.coalesce(F.col(f"o{i}"), F.lit(0)) > 0, F.lit(1 << (i - 1))).otherwise(0)
    tribe_mask = F.coalesce(F.col("tribe_mask"), F.lit(0))
    locked = others.bitwiseAND(F.bitwise_not(tribe_mask)).bitwiseAND(F.bitwise_not(F.col("row_mask")))
    typ = F.when(F.col("r").isNotNull(), effective_type(F.col("r.assign_type"))).otherwise(
        effective_type(F.col("assignment_type")))
    quota = F.col("r.reserved_sprints")
    cap = F.when((typ == DEDICATED) | quota.isNull() | (quota == 0), F.lit(6)).otherwise(quota).cast("int")
    base = F.greatest(F.lit(0).cast("long"),
                      F.coalesce(F.col("tribe_flags"), F.lit(0)).cast("long") - F.bit_count(F.col("row_mask")).cast("long"))
    return joined.select("id", mask_to_array(locked.cast("int")).alias("locked"), typ.alias("type"),
                         cap.alias("cap"), base.alias("base_used"))


def resolve_reservation(bookings: DataFrame, reservations: DataFrame, resources: DataFrame,
                        tribes: DataFrame) -> DataFrame:
    """Per booking row: the lowest-id reservation granting it, and how many candidates there are."""
    cand = tribe_candidates(with_resource(reservations, resources), tribes)
    per_key = cand.groupBy("quarter_id", F.col("res_name").alias("resource_name"),
                           F.col("cand_tribe").alias("tribe_name")).agg(
        F.min("id").alias("reservation_id"), F.count_distinct("id").alias("n_candidates"))
    return bookings.select(F.col("id").alias("booking_id"), *K, "tribe_name").join(
        per_key, [*K, "tribe_name"], "left"
    ).select("booking_id", "reservation_id",
             F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long").alias("n_candidates"))


def orphan_bookings(bookings: DataFrame, reservations: DataFrame, resources: DataFrame,
                    tribes: DataFrame) -> DataFrame:
    """Booking rows that no reservation grants, with their held sprint count."""
    from sprintbook.functions.sprints import flags_to_mask

    linked = resolve_reservation(bookings, reservations, resources, tribes).where(
        F.col("reservation_id").isNull()).select(F.col("booking_id").alias("id"))
    return bookings.join(linked, "id", "left_semi").select(
        "id", "quarter_id", "tribe_name", "resource_name", "role",
        F.bit_count(flags_to_mask()).cast("int").alias("n_sprints"),
    )


def quota_overruns(bookings: DataFrame, reservations: DataFrame, tribes: DataFrame) -> DataFrame:
    """Tribe/resource pairs whose booked sprints exceed the newest matching reservation's cap."""
    booked = bookings_by_tribe(bookings).select(*K, "tribe_name", F.col("n_flags").alias("booked"))
    cand = tribe_candidates(reservations, tribes)
    latest = cand.groupBy("quarter_id", "resource_name", F.col("cand_tribe").alias("tribe_name")).agg(
        F.max(F.struct("id", "assign_type", "reserved_sprints")).alias("r"))
    joined = booked.join(latest, [*K, "tribe_name"], "left")
    quota = F.coalesce(F.col("r.reserved_sprints"), F.lit(0))
    cap = F.when(F.col("r").isNull(), F.lit(0)).when(
        F.trim(F.col("r.assign_type")) == DEDICATED, F.greatest(quota, F.lit(6))).otherwise(quota).cast("int")
    return joined.select(
        "quarter_id", "tribe_name", "resource_name", F.col("booked").cast("long").alias("booked"),
        cap.alias("cap"), (F.col("booked") - cap).cast("long").alias("excess"),
        F.col("r").isNotNull().alias("has_reservation"),
    ).where(F.col("booked") > F.col("cap"))


def unused_reservations(reservations: DataFrame, resources: DataFrame, tribes: DataFrame,
                        bookings: DataFrame) -> DataFrame:
    """Reservations with a positive quota whose tribe holds no sprint on that resource."""
    t = tribes.select(F.col("id").alias("_tid"), F.col("name").alias("dim_tribe"))
    r = resources.select(F.col("id").alias("_rid"), F.col("name").alias("dim_res"))
    res = (
        reservations.join(F.broadcast(t), reservations["tribe_id"] == t["_tid"], "left")
        .join(r, reservations["resource_id"] == r["_rid"], "left")
        .select("id", "quarter_id", F.coalesce("dim_tribe", "tribe_name").alias("tribe"),
                F.coalesce("dim_res", "resource_name").alias("resource_name"),
                F.coalesce(F.col("reserved_sprints"), F.lit(0)).cast("int").alias("reserved"))
        .where(F.col("reserved") > 0)
    )
    holding = bookings_by_tribe(bookings).where(F.col("mask") != 0).select(
        *K, F.col("tribe_name").alias("tribe"))
    return res.join(holding, [*K, "tribe"], "left_anti")


def tribe_quota_usage(reservations: DataFrame, tribes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per quarter and tribe: total reserved quota against total sprints booked."""
    t = tribes.select(F.col("id").alias("_tid"), F.col("name").alias("dim_tribe"))
    reserved = (
        reservations.join(F.broadcast(t), reservations["tribe_id"] == t["_tid"], "left")
        .select("quarter_id", F.coalesce("dim_tribe", "tribe_name").alias("tribe"),
                F.coalesce(F.col("reserved_sprints"), F.lit(0)).alias("q"))
        .where(F.col("tribe").isNotNull())
        .groupBy("quarter_id", "tribe").agg(F.sum("q").alias("reserved"))
    )
    booked = (
        bookings_by_tribe(bookings).where(F.col("tribe_name").isNotNull())
        .groupBy("quarter_id", F.col("tribe_name").alias("tribe")).agg(F.sum("n_flags").alias("booked"))
    )
    joined = reserved.join(booked, ["quarter_id", "tribe"], "full")
    rsv = F.coalesce(F.col("reserved"), F.lit(0)).cast("long")
    bkd = F.coalesce(F.col("booked"), F.lit(0)).cast("long")
    return joined.select("quarter_id", "tribe", rsv.alias("reserved"), bkd.alias("booked"), (bkd > rsv).alias("over"))


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
FAIR_SHARE_CAP_SQL = """
WITH n AS (SELECT quarter_id, resource_id, greatest(count(DISTINCT tribe_id), 1) AS n_tribes
           FROM reservations GROUP BY quarter_id, resource_id)
SELECT r.id, n.n_tribes,
       CAST(CASE WHEN r.assign_type = 'Dedicated' THEN 6 ELSE greatest(1, 6 // n.n_tribes) END AS INT) AS cap
FROM reservations r JOIN n USING (quarter_id, resource_id)
"""

LATEST_RESERVATION_CAP_SQL = """
SELECT quarter_id, resource_id, tribe_name, max(id) AS latest_id,
       CAST(coalesce(arg_max_null(reserved_sprints, id), 0) AS INT) AS quota
FROM reservations WHERE tribe_name IS NOT NULL GROUP BY quarter_id, resource_id, tribe_name
"""

AVAILABILITY_REPORT_SQL = """
WITH cand AS (
  SELECT r.id, r.quarter_id, r.resource_id, s.name AS resource_name, r.assign_type, r.reserved_sprints,
         unnest(list_distinct(list_filter([t.name, r.tribe_name], lambda x: x IS NOT NULL))) AS tribe_name
  FROM reservations r JOIN resources s ON s.id = r.resource_id LEFT JOIN tribes t ON t.id = r.tribe_id),
pick AS (SELECT quarter_id, resource_id, tribe_name, min(id) AS reservation_id FROM cand GROUP BY ALL),
base AS (SELECT p.*, c.resource_name, c.assign_type, c.reserved_sprints FROM pick p
         JOIN cand c ON c.id = p.reservation_id AND c.tribe_name = p.tribe_name),
m AS (SELECT quarter_id, resource_name, tribe_name,
             (CASE WHEN s1 THEN 1 ELSE 0 END + CASE WHEN s2 THEN 2 ELSE 0 END + CASE WHEN s3 THEN 4 ELSE 0 END
              + CASE WHEN s4 THEN 8 ELSE 0 END + CASE WHEN s5 THEN 16 ELSE 0 END
              + CASE WHEN s6 THEN 32 ELSE 0 END) AS mask FROM bookings),
bt AS (SELECT quarter_id, resource_name, tribe_name, bit_or(mask) AS mine, sum(bit_count(mask)) AS n
       FROM m GROUP BY ALL),
br AS (SELECT quarter_id, resource_name, bit_or(mask) AS blocked FROM m GROUP BY ALL)
SELECT b.quarter_id, b.resource_id, b.tribe_name, b.resource_name, b.reservation_id,
       CASE WHEN b.assign_type IS NULL OR b.assign_type = '' THEN 'Shared' ELSE b.assign_type END AS assign_type,
       CAST(coalesce(b.reserved_sprints, 0) AS INT) AS max_for_tribe,
       CAST(list_filter(range(1, 7), lambda x: (coalesce(br.blocked, 0) >> (x - 1)) & 1 = 1) AS INT[]) AS blocked,
       CAST(list_filter(range(1, 7), lambda x: (coalesce(bt.mine, 0) >> (x - 1)) & 1 = 1) AS INT[]) AS mine,
       CAST(coalesce(bt.n, 0) AS BIGINT) AS booked_by_tribe,
       CAST(greatest(0, coalesce(b.reserved_sprints, 0) - coalesce(bt.n, 0)) AS BIGINT) AS remaining
FROM base b
LEFT JOIN br ON br.quarter_id = b.quarter_id AND br.resource_name = b.resource_name
LEFT JOIN bt ON bt.quarter_id = b.quarter_id AND bt.resource_name = b.resource_name AND bt.tribe_name = b.tribe_name
"""

_MASK = ("(CASE WHEN s1 THEN 1 ELSE 0 END + CASE WHEN s2 THEN 2 ELSE 0 END + CASE WHEN s3 THEN 4 ELSE 0 END"
         " + CASE WHEN s4 THEN 8 ELSE 0 END + CASE WHEN s5 THEN 16 ELSE 0 END + CASE WHEN s6 THEN 32 ELSE 0 END)")
_CANDIDATES = """
cand AS (SELECT r.*, s.name AS res_name,
                unnest(list_distinct(list_filter([t.name, r.tribe_name], lambda x: x IS NOT NULL))) AS cand_tribe
         FROM reservations r JOIN resources s ON s.id = r.resource_id LEFT JOIN tribes t ON t.id = r.tribe_id)"""

RESOLVE_RESERVATION_SQL = f"""
WITH {_CANDIDATES},
k AS (SELECT quarter_id, res_name, cand_tribe, min(id) AS reservation_id, count(DISTINCT id) AS n FROM cand GROUP BY ALL)
SELECT b.id AS booking_id, k.reservation_id, coalesce(k.n, 0) AS n_candidates
FROM bookings b LEFT JOIN k ON k.quarter_id = b.quarter_id AND k.res_name = b.resource_name
     AND k.cand_tribe = b.tribe_name
"""

ORPHAN_BOOKINGS_SQL = f"""
WITH {_CANDIDATES}
SELECT b.id, b.quarter_id, b.tribe_name, b.resource_name, b.role, CAST(bit_count({_MASK}) AS INT) AS n_sprints
FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE c.quarter_id = b.quarter_id AND c.res_name = b.resource_name
                  AND c.cand_tribe = b.tribe_name)
"""

QUOTA_OVERRUNS_SQL = f"""
WITH b AS (SELECT quarter_id, tribe_name, resource_name, CAST(sum(bit_count({_MASK})) AS BIGINT) AS booked
           FROM bookings GROUP BY ALL),
c AS (SELECT r.id, r.quarter_id, r.resource_name, r.assign_type, r.reserved_sprints,
             unnest(list_distinct(list_filter([t.name, r.tribe_name], lambda x: x IS NOT NULL))) AS cand_tribe
      FROM reservations r LEFT JOIN tribes t ON t.id = r.tribe_id),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY quarter_id, resource_name, cand_tribe ORDER BY id DESC) = 1),
j AS (SELECT b.*, l.id AS rid,
             CAST(CASE WHEN l.id IS NULL THEN 0
                       WHEN trim(l.assign_type) = 'Dedicated' THEN greatest(coalesce(l.reserved_sprints, 0), 6)
                       ELSE coalesce(l.reserved_sprints, 0) END AS INT) AS cap
      FROM b LEFT JOIN l ON l.quarter_id = b.quarter_id AND l.resource_name = b.resource_name
           AND l.cand_tribe = b.tribe_name)
SELECT quarter_id, tribe_name, resource_name, booked, cap, booked - cap AS excess, rid IS NOT NULL AS has_reservation
FROM j WHERE booked > cap
"""

UNUSED_RESERVATIONS_SQL = f"""
WITH r AS (SELECT r.id, r.quarter_id, coalesce(t.name, r.tribe_name) AS tribe,
                  coalesce(s.name, r.resource_name) AS resource_name,
                  CAST(coalesce(r.reserved_sprints, 0) AS INT) AS reserved
           FROM reservations r LEFT JOIN tribes t ON t.id = r.tribe_id LEFT JOIN resources s ON s.id = r.resource_id)
SELECT * FROM r WHERE reserved > 0 AND NOT EXISTS (
  SELECT 1 FROM bookings b WHERE b.quarter_id = r.quarter_id AND b.resource_name = r.resource_name
         AND b.tribe_name = r.tribe AND {_MASK} <> 0)
"""

TRIBE_QUOTA_USAGE_SQL = f"""
WITH rv AS (SELECT r.quarter_id, coalesce(t.name, r.tribe_name) AS tribe, sum(coalesce(r.reserved_sprints, 0)) AS reserved
            FROM reservations r LEFT JOIN tribes t ON t.id = r.tribe_id
            WHERE coalesce(t.name, r.tribe_name) IS NOT NULL GROUP BY ALL),
bk AS (SELECT quarter_id, tribe_name AS tribe, sum(bit_count({_MASK})) AS booked FROM bookings
       WHERE tribe_name IS NOT NULL GROUP BY ALL)
SELECT coalesce(rv.quarter_id, bk.quarter_id) AS quarter_id, coalesce(rv.tribe, bk.tribe) AS tribe,
       CAST(coalesce(reserved, 0) AS BIGINT) AS reserved, CAST(coalesce(booked, 0) AS BIGINT) AS booked,
       coalesce(booked, 0) > coalesce(reserved, 0) AS over
FROM rv FULL JOIN bk ON rv.quarter_id = bk.quarter_id AND rv.tribe = bk.tribe
"""

BOOKING_OPTIONS_SQL = f"""
WITH m AS (SELECT quarter_id, resource_name, tribe_name, {_MASK} AS mask FROM bookings),
bt AS (SELECT quarter_id, resource_name, tribe_name, sum(bit_count(mask)) AS n FROM m GROUP BY ALL),
br AS (SELECT quarter_id, resource_name, bit_or(mask) AS b FROM m GROUP BY ALL)
SELECT r.id AS reservation_id,
       CAST(list_filter(range(1, 7), lambda x: (coalesce(br.b, 0) >> (x - 1)) & 1 = 1) AS INT[]) AS booked_sprints,
       CAST(coalesce(r.reserved_sprints, 0) AS INT) AS reserved, CAST(coalesce(bt.n, 0) AS BIGINT) AS booked_by_tribe,
       CAST(CASE WHEN coalesce(r.reserved_sprints, 0) = 0 THEN 6
                 ELSE greatest(0, coalesce(r.reserved_sprints, 0) - coalesce(bt.n, 0)) END AS BIGINT) AS picks_left
FROM reservations r JOIN resources s ON s.id = r.resource_id
LEFT JOIN br ON br.quarter_id = r.quarter_id AND br.resource_name = s.name
LEFT JOIN bt ON bt.quarter_id = r.quarter_id AND bt.resource_name = s.name AND bt.tribe_name = r.tribe_name
"""

SPRINT_BOARD_SQL = f"""
WITH s AS (SELECT quarter_id, resource_name, tribe_name, {_MASK} AS mask, unnest(range(1, 7)) AS sprint FROM bookings),
occ AS (SELECT quarter_id, resource_name, sprint,
               list_sort(list(tribe_name) FILTER (WHERE (mask >> (sprint - 1)) & 1 = 1)) AS taken_by
        FROM s GROUP BY ALL),
rs AS (SELECT r.id, r.quarter_id, x.name AS resource_name, r.tribe_name, r.assign_type, unnest(range(1, 7)) AS sprint
       FROM reservations r JOIN resources x ON x.id = r.resource_id),
j AS (SELECT rs.*, coalesce(occ.taken_by, CAST([] AS VARCHAR[])) AS taken
      FROM rs LEFT JOIN occ ON occ.quarter_id = rs.quarter_id AND occ.resource_name = rs.resource_name
           AND occ.sprint = rs.sprint)
SELECT id AS reservation_id, CAST(sprint AS INT) AS sprint, len(taken) > 0 AS blocked, taken AS taken_by,
       assign_type AS type,
       len(taken) = 0 OR (coalesce(assign_type = 'Dedicated', false) AND coalesce(list_contains(taken, tribe_name), false))
         AS can_book
FROM j
"""

ALLOWED_TRIBES_SQL = """
WITH g AS (SELECT quarter_id, resource_id,
                  coalesce(list_sort(list(DISTINCT tribe_name) FILTER (WHERE tribe_name IS NOT NULL)),
                           CAST([] AS VARCHAR[])) AS names,
                  bool_or(tribe_name IS NULL) AS has_null
           FROM reservations GROUP BY ALL)
SELECT r.id,
       CASE WHEN r.assign_type = 'Shared'
            THEN (CASE WHEN g.has_null THEN list_append(g.names, NULL) ELSE g.names END)
            ELSE [r.tribe_name] END AS tribes
FROM reservations r JOIN g ON g.quarter_id = r.quarter_id AND g.resource_id = r.resource_id
"""

EDIT_OPTIONS_SQL = f"""
WITH m AS (SELECT *, {_MASK} AS mask FROM bookings),
t AS (SELECT quarter_id, resource_name, role, tribe_name, bit_or(mask) AS tm, sum(bit_count(mask)) AS tf
      FROM m GROUP BY ALL),
o AS (SELECT a.quarter_id, a.resource_name, a.role, a.tribe_name, bit_or(b.tm) AS others
      FROM t a LEFT JOIN t b ON b.quarter_id = a.quarter_id AND b.resource_name = a.resource_name
           AND b.role = a.role AND b.tribe_name IS NOT NULL AND b.tribe_name <> a.tribe_name
      GROUP BY ALL),
r AS (SELECT x.quarter_id, s.name AS resource_name, s.role AS role, x.tribe_name, x.assign_type, x.reserved_sprints
      FROM reservations x JOIN resources s ON s.id = x.resource_id WHERE x.tribe_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY x.quarter_id, s.name, s.role, x.tribe_name ORDER BY x.id DESC) = 1),
j AS (SELECT m.id, m.mask, coalesce(o.others, 0) AS others, coalesce(t.tm, 0) AS tm, coalesce(t.tf, 0) AS tf,
             CASE WHEN r.quarter_id IS NOT NULL
                  THEN CASE WHEN r.assign_type IS NULL OR r.assign_type = '' THEN 'Shared' ELSE r.assign_type END
                  ELSE CASE WHEN m.assignment_type IS NULL OR m.assignment_type = '' THEN 'Shared'
                            ELSE m.assignment_type END END AS type,
             r.reserved_sprints AS quota
      FROM m
      LEFT JOIN t ON t.quarter_id = m.quarter_id AND t.resource_name = m.resource_name AND t.role = m.role
           AND t.tribe_name = m.tribe_name
      LEFT JOIN o ON o.quarter_id = m.quarter_id AND o.resource_name = m.resource_name AND o.role = m.role
           AND o.tribe_name = m.tribe_name
      LEFT JOIN r ON r.quarter_id = m.quarter_id AND r.resource_name = m.resource_name AND r.role = m.role
           AND r.tribe_name = m.tribe_name)
SELECT id,
       CAST(list_filter(range(1, 7), lambda x: ((others & ~tm & ~mask) >> (x - 1)) & 1 = 1) AS INT[]) AS locked,
       type,
       CAST(CASE WHEN type = 'Dedicated' OR quota IS NULL OR quota = 0 THEN 6 ELSE quota END AS INT) AS cap,
       CAST(greatest(0, tf - bit_count(mask)) AS BIGINT) AS base_used
FROM j
"""

EXPORT_RESULTS_JSON_SQL = f"""
WITH a AS ({AVAILABILITY_REPORT_SQL})
SELECT CAST(to_json({{'quarter_id': quarter_id, 'resource_id': resource_id, 'resource_name': resource_name,
                      'tribe': tribe_name, 'assign_type': assign_type, 'max_for_tribe': max_for_tribe,
                      'cap_per_tribe': max_for_tribe, 'shared_cap': max_for_tribe,
                      'booked_by_tribe': booked_by_tribe, 'remaining': remaining,
                      'blocked': list_transform(range(1, 7), lambda x: CAST(list_contains(blocked, x) AS INT)),
                      'sprints': list_transform(range(1, 7), lambda x: CAST(list_contains(blocked, x) AS INT)),
                      'mine': list_transform(range(1, 7), lambda x: CAST(list_contains(mine, x) AS INT))}}) AS VARCHAR) AS json
FROM a
"""
