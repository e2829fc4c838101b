"""Catalog lookups, quarter selection, search and table audits.

Dimensions: ``quarters``, ``tribes`` and ``apps`` are fixed, small tables and are broadcast;
``resources`` grows with the data and is joined by shuffle (adaptive execution may still
broadcast it when its measured size allows).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintbook.functions.sprints import flags_to_mask, sprint_label
from sprintbook.functions.text import matches
from sprintbook.operators.ranking import dense_positions

TYPES = ("Dedicated", "Shared")


def current_quarter(quarters: DataFrame) -> DataFrame:
    """The current quarter (lowest id if several) and its stored title; no row when none."""
    return (
        quarters.where(F.col("is_current"))
        .groupBy()
        .agg(F.min(F.struct("id", "name")).alias("q"))
        .where(F.col("q").isNotNull())
        .select(F.col("q.id").alias("id"), F.col("q.name").alias("title"))
    )


def current_quarter_id(quarters: DataFrame) -> int:
    """Id of the current quarter; raises when there is none, since data jobs must not guess.

    ``quarters`` is a small fixed dimension, so this reads at most one value.
    """
    row = current_quarter(quarters).first()
    if row is None:
        raise ValueError("no current quarter is set")
    return int(row["id"])


def list_quarters(quarters: DataFrame) -> DataFrame:
    """All quarters, newest first (NULL creation time first), with their title."""
    cols = quarters.columns
    title = F.coalesce(F.col("name"), F.col("label")) if "label" in cols else F.col("name")
    ranked = dense_positions(
        quarters.select("id", title.alias("title"), "is_current", "created_at"),
        [F.col("created_at").desc_nulls_first(), F.col("id").asc()], partitions=1,
    )
    return ranked.select(F.col("pos").cast("int").alias("pos"), "id", "title", "is_current", "created_at")


def list_resources(resources: DataFrame) -> DataFrame:
    """All resources by name in code-point order."""
    return dense_positions(resources.select("id", "name"), [F.col("name").asc(), F.col("id").asc()]).select(
        "pos", "id", "name")


def scan_quarter(bookings: DataFrame, quarter_id: int) -> DataFrame:
    """One quarter of the bookings fact table; the literal filter reaches the Parquet scan."""
    return bookings.where(F.col("quarter_id") == F.lit(quarter_id))


def active_tribes(reservations: DataFrame, tribes: DataFrame) -> DataFrame:
    """Per quarter, the tribes dimension rows that hold at least one reservation."""
    pairs = reservations.select("quarter_id", F.col("tribe_id").alias("id")).distinct()
    return pairs.join(F.broadcast(tribes.select("id", "name")), "id").select("quarter_id", "id", "name")


def resources_for_tribe(reservations: DataFrame, resources: DataFrame, tribes: DataFrame) -> DataFrame:
    """Per quarter and tribe, the distinct reserved resources, with dimension names."""
    pairs = reservations.select("quarter_id", "tribe_id", "resource_id").distinct()
    t = tribes.select(F.col("id").alias("tribe_id"), F.col("name").alias("tribe_name"))
    r = resources.select(F.col("id").alias("resource_id"), F.col("name").alias("resource_name"))
    return pairs.join(F.broadcast(t), "tribe_id").join(r, "resource_id").select(
        "quarter_id", "tribe_id", "tribe_name", "resource_id", "resource_name")


def tribes_for_resource(reservations: DataFrame, tribes: DataFrame) -> DataFrame:
    """Per quarter and resource, the sorted distinct dimension names of the reserving tribes."""
    t = tribes.select(F.col("id").alias("tribe_id"), F.col("name").alias("tname"))
    return (
        reservations.select("quarter_id", "resource_id", "tribe_id")
        .join(F.broadcast(t), "tribe_id", "left")
        .groupBy("quarter_id", "resource_id")
        .agg(F.sort_array(F.collect_set("tname")).alias("tribes"))
    )


def resolve_resource(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """Per booked (name, role): the lowest resource id matching both, and matching the name alone."""
    pairs = bookings.select("resource_name", "role").distinct()
    by_both = resources.groupBy(F.col("name").alias("resource_name"), "role").agg(F.min("id").alias("resource_id"))
    by_name = resources.groupBy(F.col("name").alias("resource_name")).agg(F.min("id").alias("by_name_id"))
    return (
        pairs.join(by_both, ["resource_name", "role"], "left")
        .join(by_name, "resource_name", "left")
        .select("resource_name", "role", "resource_id", "by_name_id")
    )


def reservation_detail(reservations: DataFrame, resources: DataFrame) -> DataFrame:
    """Reservations with their resource's name and role from the dimension."""
    r = resources.select(F.col("id").alias("resource_id"), F.col("name").alias("res_name"),
                         F.col("role").alias("resource_role"))
    return reservations.join(r, "resource_id").select(
        "id", "quarter_id", "tribe_name", "app_name", "resource_id", F.col("res_name").alias("resource_name"),
        "resource_role", "assign_type", "reserved_sprints")


def resource_bookings(bookings: DataFrame, resources: DataFrame) -> DataFrame:
    """Bookings attached to resource ids through an exact name match."""
    r = resources.select(F.col("id").alias("resource_id"), F.col("name").alias("resource_name"))
    return bookings.select(F.col("id").alias("booking_id"), "quarter_id", "tribe_name", "resource_name").join(
        r, "resource_name").select("booking_id", "resource_id", "quarter_id", "tribe_name")


def denormalize_reservations(reservations: DataFrame, tribes: DataFrame, apps: DataFrame) -> DataFrame:
    """Reservations with current dimension names, falling back to the stored names."""
    t = tribes.select(F.col("id").alias("_tid"), F.col("name").alias("_tname"))
    a = apps.select(F.col("id").alias("_aid"), F.col("name").alias("_aname"))
    joined = (
        reservations.join(F.broadcast(t), reservations["tribe_id"] == t["_tid"], "left")
        .join(F.broadcast(a), reservations["app_id"] == a["_aid"], "left")
    )
    return joined.select(
        "id", "quarter_id", "tribe_id", "app_id",
        F.when(F.col("_tid").isNotNull(), F.col("_tname")).otherwise(F.col("tribe_name")).alias("tribe_name"),
        F.when(F.col("_aid").isNotNull(), F.col("_aname")).otherwise(F.col("app_name")).alias("app_name"),
        "resource_id", "resource_name", "role", "assign_type", "reserved_sprints",
    )


def _term_filter(df: DataFrame, terms: dict[str, str | None], trim: bool) -> DataFrame:
    for column, term in terms.items():
        if term is None:
            continue
        value = term.strip() if trim else term
        if value == "":
            continue
        df = df.where(matches(F.col(column), value))
    return df


def search_bookings(bookings: DataFrame, quarter_id: int, tribe: str | None = None, app: str | None = None,
                    resource: str | None = None, role: str | None = None,
                    assignment_type: str | None = None) -> DataFrame:
    """Current-quarter bookings matching every given term, newest first.

    Terms are trimmed and blank ones skipped; ``%`` and ``_`` act as wildcards.
    """
    scoped = scan_quarter(bookings, quarter_id)
    found = _term_filter(scoped, {"tribe_name": tribe, "app_name": app, "resource_name": resource,
                                  "role": role, "assignment_type": assignment_type}, trim=True)
    labelled = found.withColumn("sprint_label", sprint_label(flags_to_mask()))
    return dense_positions(labelled, [F.col("updated_at").desc_nulls_last(), F.col("id").desc()])


def search_reservations(reservations: DataFrame, resources: DataFrame, quarter_id: int,
                        tribe: str | None = None, assign_type: str | None = None, app: str | None = None,
                        resource: str | None = None, role: str | None = None) -> DataFrame:
    """Current-quarter reservations with a resource, filtered by untrimmed terms, by tribe then name."""
    r = resources.select(F.col("id").alias("resource_id"), F.col("name").alias("resource_name_dim"),
                         F.col("role").alias("role_dim"))
    scoped = reservations.where(F.col("quarter_id") == F.lit(quarter_id)).drop("resource_name", "role").join(
        r, "resource_id")
    rows = scoped.select(
        F.col("id").alias("temp_id"), F.col("tribe_name").alias("tribe"), F.col("assign_type").alias("type"),
        F.col("app_name").alias("app"), F.col("resource_name_dim").alias("resource_name"),
        F.col("role_dim").alias("role"), "resource_id", F.col("reserved_sprints").alias("reserved"),
    )
    found = _term_filter(rows, {"tribe": tribe, "type": assign_type, "app": app, "resource_name": resource,
                                "role": role}, trim=False)
    return dense_positions(found, [F.col("tribe").asc_nulls_last(), F.col("resource_name").asc_nulls_last(),
                                   F.col("temp_id").asc()])


def conform_quarters(quarters: DataFrame) -> DataFrame:
    """Quarter rows in the current shape: the title from ``label`` when ``name`` is NULL."""
    name = F.coalesce(F.col("name"), F.col("label")) if "label" in quarters.columns else F.col("name")
    return quarters.select("id", name.alias("name"), "is_current", "created_at")


def set_current_quarter(quarters: DataFrame, name: str, now: datetime) -> DataFrame:
    """Find the quarter titled ``name`` (trimmed) or add it, and make it the only current one."""
    title = (name or "").strip()
    if not title:
        raise ValueError("a quarter name is required")
    found = quarters.agg(
        F.min(F.when(F.col("name") == F.lit(title), F.col("id"))).alias("hit"),
        (F.max("id") + 1).alias("next_id"),
    ).withColumn("_k", F.lit(1))
    new_row = found.where(F.col("hit").isNull()).select(
        F.col("next_id").cast("int").alias("id"), F.lit(title).alias("name"),
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("is_current"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"))
    chosen = found.select("_k", F.coalesce("hit", "next_id").cast("int").alias("chosen"))
    merged = quarters.select("id", "name", "label", "is_current", "created_at").unionByName(new_row)
    return merged.withColumn("_k", F.lit(1)).join(F.broadcast(chosen), "_k").select(
        "id", "name", "label", (F.col("id") == F.col("chosen")).alias("is_current"), "created_at")


def _by_key(df: DataFrame, keys: list[str], **counts) -> DataFrame:
    """Per key value, how many rows repeat it (``dup``, 0 for a NULL or single one), and further ``counts``."""
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup"), *[c.alias(name) for name, c in counts.items()])
    return groups.withColumn("dup", F.when(whole & (F.col("dup") > 1), F.col("dup")).otherwise(0))


def _rules(table: str, rows: DataFrame, **counts) -> DataFrame:
    """One output row per rule, all counted in one pass over ``rows``."""
    totals = rows.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(rule) for rule, n in counts.items()])
    pairs = [x for rule in counts for x in (F.lit(rule), F.col(rule))]
    return totals.select(F.lit(table).alias("table_name"), F.stack(F.lit(len(counts)), *pairs).alias("rule", "n"))


def audit_constraints(quarters: DataFrame, tribes: DataFrame, apps: DataFrame, resources: DataFrame,
                      reservations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Rows breaking each declared rule: keys, required values, links, domains, one current quarter.

    Each table is read once for all of its rules; duplicates and the other rules of a table
    come from the same groups.
    """
    title = F.coalesce(F.col("name"), F.col("label")) if "label" in quarters.columns else F.col("name")
    dup, current = F.sum("dup"), F.sum("current")
    parts = [_rules("quarters", _by_key(quarters.withColumn("title", title), ["title"], current=F.count_if("is_current")),
                    title_dup=dup, many_current=F.when(current > 1, current))]
    for name, dim in (("tribes", tribes), ("apps", apps)):
        parts.append(_rules(name, _by_key(dim, ["name"], rows=F.count(F.lit(1))),
                            name_null=F.sum(F.when(F.col("name").isNull(), F.col("rows"))), name_dup=dup))
    parts.append(_rules("resources", _by_key(resources, ["name"], no_role=F.count_if(F.col("role").isNull())),
                        name_dup=dup, role_null=F.sum("no_role")))

    def ids(dim: DataFrame, name: str) -> DataFrame:
        return dim.select(F.col("id").alias(name), F.lit(True).alias(f"{name}_known")).distinct()

    def unknown(name: str) -> Column:
        return F.col(name).isNotNull() & F.col(f"{name}_known").isNull()

    linked = (reservations.join(F.broadcast(ids(tribes, "tribe_id")), "tribe_id", "left")
              .join(F.broadcast(ids(apps, "app_id")), "app_id", "left")
              .join(F.broadcast(ids(quarters, "quarter_id")), "quarter_id", "left")
              .join(ids(resources, "resource_id"), "resource_id", "left"))
    quota = F.col("reserved_sprints")
    parts.append(_rules(
        "reservations", linked, tribe_fk=F.count_if(unknown("tribe_id")), app_fk=F.count_if(unknown("app_id")),
        resource_fk=F.count_if(unknown("resource_id")), quarter_fk=F.count_if(unknown("quarter_id")),
        quota_null=F.count_if(quota.isNull()), quota_range=F.count_if((quota < 0) | (quota > 6)),
        type_domain=F.count_if(~F.coalesce(F.col("assign_type").isin(*TYPES), F.lit(False)))))

    any_null = reduce(Column.__or__, [F.col(f"s{i}").isNull() for i in range(1, 7)])
    keyed = _by_key(bookings, ["quarter_id", "tribe_name", "app_name", "resource_name", "role"], rows=F.count(F.lit(1)),
                    other_type=F.count_if(~F.coalesce(F.col("assignment_type").isin(*TYPES), F.lit(False))),
                    no_flag=F.count_if(any_null)).join(F.broadcast(ids(quarters, "quarter_id")), "quarter_id", "left")
    parts.append(_rules("bookings", keyed, quarter_fk=F.sum(F.when(unknown("quarter_id"), F.col("rows"))),
                        type_domain=F.sum("other_type"), flag_null=F.sum("no_flag"), key_dup=dup))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
ACTIVE_TRIBES_SQL = """
SELECT DISTINCT r.quarter_id, t.id, t.name FROM reservations r JOIN tribes t ON t.id = r.tribe_id
"""

TRIBES_FOR_RESOURCE_SQL = """
SELECT r.quarter_id, r.resource_id,
       coalesce(list_sort(list_distinct(list(t.name) FILTER (WHERE t.name IS NOT NULL))), []) AS tribes
FROM reservations r LEFT JOIN tribes t ON t.id = r.tribe_id GROUP BY r.quarter_id, r.resource_id
"""

DENORMALIZE_RESERVATIONS_SQL = """
SELECT r.id, r.quarter_id, r.tribe_id, r.app_id,
       CASE WHEN t.id IS NOT NULL THEN t.name ELSE r.tribe_name END AS tribe_name,
       CASE WHEN a.id IS NOT NULL THEN a.name ELSE r.app_name END AS app_name,
       r.resource_id, r.resource_name, r.role, r.assign_type, r.reserved_sprints
FROM reservations r LEFT JOIN tribes t ON t.id = r.tribe_id LEFT JOIN apps a ON a.id = r.app_id
"""


def conform_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings in the current shape: legacy ``assign_type`` renamed, integer flags read as
    ``<> 0``, NULL flags and ``edited`` as false, missing columns with their defaults."""
    from sprintbook.tables import BOOKING_COLUMNS, SCHEMAS

    df = bookings
    if "assignment_type" not in df.columns and "assign_type" in df.columns:
        df = df.withColumnRenamed("assign_type", "assignment_type")
    types = {f.name: f.dataType for f in SCHEMAS["bookings"].fields}
    cols = []
    for name in BOOKING_COLUMNS:
        if name in ("s1", "s2", "s3", "s4", "s5", "s6", "edited"):
            if name in df.columns:
                raw = F.col(name)
                value = raw if dict(df.dtypes)[name] == "boolean" else (raw.cast("int") != 0)
                cols.append(F.coalesce(value, F.lit(False)).alias(name))
            else:
                cols.append(F.lit(False).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(types[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*cols)

RESOURCES_FOR_TRIBE_SQL = """
SELECT DISTINCT r.quarter_id, r.tribe_id, t.name AS tribe_name, r.resource_id, s.name AS resource_name
FROM reservations r JOIN tribes t ON t.id = r.tribe_id JOIN resources s ON s.id = r.resource_id
"""

RESERVATION_DETAIL_SQL = """
SELECT r.id, r.quarter_id, r.tribe_name, r.app_name, r.resource_id, s.name AS resource_name, s.role AS resource_role,
       r.assign_type, r.reserved_sprints
FROM reservations r JOIN resources s ON s.id = r.resource_id
"""

RESOURCE_BOOKINGS_SQL = """
SELECT b.id AS booking_id, s.id AS resource_id, b.quarter_id, b.tribe_name
FROM bookings b JOIN resources s ON s.name = b.resource_name
"""

RESOLVE_RESOURCE_SQL = """
WITH p AS (SELECT DISTINCT resource_name, role FROM bookings)
SELECT p.resource_name, p.role,
       (SELECT min(id) FROM resources s WHERE s.name = p.resource_name AND s.role = p.role) AS resource_id,
       (SELECT min(id) FROM resources s WHERE s.name = p.resource_name) AS by_name_id
FROM p
"""

CURRENT_QUARTER_SQL = """
SELECT id, name AS title FROM quarters WHERE is_current ORDER BY id LIMIT 1
"""

CONFORM_LEGACY_TABLES_SQL = """
SELECT id, coalesce(name, label) AS name, is_current, created_at FROM quarters
"""

SCAN_QUARTER_SQL = """
SELECT * FROM bookings WHERE quarter_id = (SELECT min(id) FROM quarters WHERE is_current)
"""

LIST_QUARTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INT) AS pos, id,
       coalesce(name, label) AS title, is_current, created_at
FROM quarters
"""

LIST_RESOURCES_SQL = """
SELECT row_number() OVER (ORDER BY name, id) AS pos, id, name FROM resources
"""

SEARCH_BOOKINGS_SQL = """
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id DESC) AS pos, *,
       coalesce(nullif(concat_ws(', ', CASE WHEN s1 THEN 'S1' END, CASE WHEN s2 THEN 'S2' END,
                                 CASE WHEN s3 THEN 'S3' END, CASE WHEN s4 THEN 'S4' END,
                                 CASE WHEN s5 THEN 'S5' END, CASE WHEN s6 THEN 'S6' END), ''), '—') AS sprint_label
FROM bookings WHERE quarter_id = (SELECT min(id) FROM quarters WHERE is_current)
"""

SEARCH_RESERVATIONS_SQL = """
SELECT row_number() OVER (ORDER BY r.tribe_name NULLS LAST, s.name NULLS LAST, r.id) AS pos, r.id AS temp_id,
       r.tribe_name AS tribe, r.assign_type AS type, r.app_name AS app, s.name AS resource_name, s.role AS role,
       r.resource_id, r.reserved_sprints AS reserved
FROM reservations r JOIN resources s ON s.id = r.resource_id
WHERE r.quarter_id = (SELECT min(id) FROM quarters WHERE is_current)
"""

SNAPSHOT_QUARTER_HISTORY_SQL = """
SELECT * FROM booking_history WHERE quarter_id <> (SELECT min(id) FROM quarters WHERE is_current)
UNION ALL
SELECT (SELECT min(id) FROM quarters WHERE is_current), id, tribe_name, app_name, resource_name, role,
       assignment_type, s1, s2, s3, s4, s5, s6, edited, updated_at
FROM bookings
"""

AUDIT_CONSTRAINTS_SQL = """
SELECT 'quarters' AS table_name, 'title_dup' AS rule,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM quarters WHERE coalesce(name, label) IS NOT NULL
                                         GROUP BY coalesce(name, label) HAVING count(*) > 1)) AS n
UNION ALL SELECT 'quarters', 'many_current',
       (SELECT CASE WHEN count(*) > 1 THEN count(*) ELSE 0 END FROM quarters WHERE is_current)
UNION ALL SELECT 'tribes', 'name_null', (SELECT count(*) FROM tribes WHERE name IS NULL)
UNION ALL SELECT 'tribes', 'name_dup', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM tribes
       WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))
UNION ALL SELECT 'apps', 'name_null', (SELECT count(*) FROM apps WHERE name IS NULL)
UNION ALL SELECT 'apps', 'name_dup', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM apps
       WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))
UNION ALL SELECT 'resources', 'name_dup', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM resources
       WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1))
UNION ALL SELECT 'resources', 'role_null', (SELECT count(*) FROM resources WHERE role IS NULL)
UNION ALL SELECT 'reservations', 'tribe_fk', (SELECT count(*) FROM reservations r
       WHERE tribe_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tribes t WHERE t.id = r.tribe_id))
UNION ALL SELECT 'reservations', 'app_fk', (SELECT count(*) FROM reservations r
       WHERE app_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM apps a WHERE a.id = r.app_id))
UNION ALL SELECT 'reservations', 'resource_fk', (SELECT count(*) FROM reservations r
       WHERE resource_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resources s WHERE s.id = r.resource_id))
UNION ALL SELECT 'reservations', 'quarter_fk', (SELECT count(*) FROM reservations r
       WHERE quarter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quarters q WHERE q.id = r.quarter_id))
UNION ALL SELECT 'reservations', 'quota_null', (SELECT count(*) FROM reservations WHERE reserved_sprints IS NULL)
UNION ALL SELECT 'reservations', 'quota_range',
       (SELECT count(*) FROM reservations WHERE reserved_sprints < 0 OR reserved_sprints > 6)
UNION ALL SELECT 'reservations', 'type_domain', (SELECT count(*) FROM reservations
       WHERE assign_type IS NULL OR assign_type NOT IN ('Dedicated', 'Shared'))
UNION ALL SELECT 'bookings', 'quarter_fk', (SELECT count(*) FROM bookings b
       WHERE quarter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quarters q WHERE q.id = b.quarter_id))
UNION ALL SELECT 'bookings', 'type_domain', (SELECT count(*) FROM bookings
       WHERE assignment_type IS NULL OR assignment_type NOT IN ('Dedicated', 'Shared'))
UNION ALL SELECT 'bookings', 'flag_null', (SELECT count(*) FROM bookings
       WHERE s1 IS NULL OR s2 IS NULL OR s3 IS NULL OR s4 IS NULL OR s5 IS NULL OR s6 IS NULL)
UNION ALL SELECT 'bookings', 'key_dup', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM bookings
       WHERE quarter_id IS NOT NULL AND tribe_name IS NOT NULL AND app_name IS NOT NULL AND resource_name IS NOT NULL
         AND role IS NOT NULL
       GROUP BY quarter_id, tribe_name, app_name, resource_name, role HAVING count(*) > 1))
"""
