"""The booking request log: dedupe, typed parsing of JSON bodies, and request analytics.

Bodies are dynamically typed JSON. They are parsed once with ``try_parse_json`` into a
VARIANT, so an integer, a float, a numeric string and a boolean stay distinguishable, and
everything runs as native expressions: no Python touches a request row here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.functions.sprints import SPRINTS, flags_to_mask, mask_to_array
from sprintbook.functions.text import strip_ws

KINDS = ("add", "replace", "edit")
TRUE_WORDS = ("1", "true", "t", "yes", "y")
INTEGER_TEXT = r"^-?[0-9]+$"
FRACTION_OR_EXPONENT = "[0-9][.eE]"
# A sprint given as text: optional sign and digits, with outer white space.
INTEGER_STRING = r"(?U)^[\s\x1c-\x1f]*[+-]?[0-9]+[\s\x1c-\x1f]*$"


def dedupe_request_log(raw: DataFrame) -> DataFrame:
    """One row per arrival number.

    Repeated deliveries of a ``seq`` are identical copies, so a hash-based ``distinct`` (with
    map-side combine) keeps exactly one row per ``seq``.
    """
    return raw.distinct()


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _written_as_integer(name: Column) -> Column:
    """Whether the number under this name is written without fraction and exponent."""
    return F.col("_integers") | F.coalesce(F.col("_raw")[name].rlike(INTEGER_TEXT), F.lit(False))


def with_parsed_body(log: DataFrame) -> DataFrame:
    """The log with its body parsed once: ``_v`` (VARIANT), ``_items`` (the numbers in an add's
    ``sprints`` list), ``_flags`` (the truth of s1 to s6), ``_tribe`` and ``_rid``. Later expressions
    read these columns instead of parsing the text again.

    A VARIANT stores 1 and 1.0 alike. Only bodies with a number that may have a fraction or an exponent
    are read a second time, for their values as written (``_raw``).
    """
    kind, v = F.col("kind"), F.col("_v")
    tribe, rid, sprints = (F.variant_get(v, f"$.{name}", "variant") for name in ("tribe", "resource_id", "sprints"))
    items = F.when(_vtype(sprints) == "ARRAY<BIGINT>", F.try_variant_get(sprints, "$", "array<bigint>")).otherwise(
        F.transform(F.try_variant_get(sprints, "$", "array<variant>"), _item_value))
    sent = F.array(*[F.variant_get(v, f"$.s{i}", "variant") for i in SPRINTS])
    return (
        log.withColumns({"_v": F.try_parse_json(F.col("body")), "_integers": ~F.col("body").rlike(FRACTION_OR_EXPONENT)})
        .withColumn("_raw", F.when((kind != "add") & ~F.col("_integers"), F.from_json(F.col("body"), "map<string,string>")))
        .withColumns({
            "_items": F.when(kind == "add", items),
            "_flags": F.when(kind != "add", F.transform(sent, _flag)),
            "_tribe": F.when((kind == "replace") & (_vtype(tribe) == "STRING"), strip_ws(F.try_variant_get(tribe, "$", "string"))),
            "_rid": F.when(kind.isin("replace", "edit") & ~_vtype(rid).isin("STRING", "BOOLEAN") & _written_as_integer(F.lit("resource_id")),
                           F.try_variant_get(rid, "$", "bigint")),
        })
    )


def _item_value(x: Column) -> Column:
    """A ``sprints`` item as a whole number: JSON numbers, booleans as 1 or 0 and text of an integer, else NULL.

    Fractions are rounded down, which keeps every sprint and makes none of a number below 1.
    """
    s = F.try_variant_get(x, "$", "string")
    return F.floor(F.when(_vtype(x) == "STRING", F.when(s.rlike(INTEGER_STRING), strip_ws(s).try_cast("double"))).otherwise(
        F.try_variant_get(x, "$", "double")))


def _flag(x: Column, i: Column) -> Column:
    """Value of the flag at place ``i``: NULL when not sent, else its truth as the booking screen reads it."""
    text = F.try_variant_get(x, "$", "string")
    number = F.try_variant_get(x, "$", "double")
    truth = (
        F.when(_vtype(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(_vtype(x) == "STRING", text.isin(*TRUE_WORDS) | F.lower(strip_ws(text)).isin(*TRUE_WORDS))
        .otherwise(F.coalesce(number != 0, F.lit(False)) & _written_as_integer(F.concat(F.lit("s"), (i + 1).cast("string"))))
    )
    return F.when(x.isNotNull(), truth)


def _sprint_items() -> tuple[Column, Column]:
    """(all items usable, array of sprint numbers) for an add body's ``sprints`` list."""
    present = F.variant_get(F.col("_v"), "$.sprints", "variant").isNotNull()
    values = F.col("_items")
    usable = F.when(~present, F.lit(True)).when(values.isNull(), F.lit(False)).otherwise(
        F.forall(values, lambda d: d.isNotNull()))
    return usable, F.coalesce(values, F.array().cast("array<bigint>"))


def _parsed_body() -> dict[str, Column]:
    """Typed fields as expressions over the columns added by ``with_parsed_body``."""
    is_object = F.coalesce(_vtype(F.col("_v")).startswith("OBJECT"), F.lit(False))
    kind = F.col("kind")
    usable, numbers = _sprint_items()
    tribe = F.when(F.col("_tribe") != "", F.col("_tribe"))
    valid = (
        is_object
        & F.when(kind == "add", usable)
        .when(kind == "replace", tribe.isNotNull() & F.col("_rid").isNotNull())
        .when(kind == "edit", F.lit(True))
        .otherwise(F.lit(False))
    )
    return {"is_object": is_object, "numbers": numbers, "tribe": tribe, "valid": valid}


def normalize_requests(log: DataFrame) -> DataFrame:
    """Typed request rows: target ids, tribe, resource id and sprint flags, with a validity mark.

    add: each ``sprints`` item becomes an integer (integers, truncated floats, booleans as 1/0,
    digit strings); any other item makes the request invalid; numbers outside 1..6 are dropped.
    replace: needs a non-blank ``tribe`` and an integer ``resource_id``; unsent flags are false.
    edit: unsent flags stay NULL; ``resource_id`` is taken when it is an integer.
    Invalid rows carry NULL flags.
    """
    parsed = with_parsed_body(log)
    p = _parsed_body()
    kind = F.col("kind")
    fields = parsed.select(
        "seq", "ts", "quarter_id", "kind", F.coalesce(p["valid"], F.lit(False)).alias("valid"),
        F.when(kind == "add", F.col("target_id")).alias("reservation_id"),
        F.when(kind == "edit", F.col("target_id")).alias("booking_id"),
        F.when(kind == "replace", p["tribe"]).alias("tribe_name"),
        F.col("_rid").alias("resource_id"),
        p["numbers"].alias("_numbers"),
        "_flags",
    )
    flags = []
    for i in SPRINTS:
        value = (F.when(kind == "add", F.array_contains(F.col("_numbers"), F.lit(i).cast("bigint")))
                 .when(kind == "replace", F.coalesce(F.col("_flags")[i - 1], F.lit(False)))
                 .when(kind == "edit", F.col("_flags")[i - 1]))
        flags.append(F.when(F.col("valid"), value).alias(f"s{i}"))
    return fields.select("seq", "ts", "quarter_id", "kind", "valid", "reservation_id", "booking_id", "tribe_name",
                         "resource_id", *flags)


def payload_status(log: DataFrame) -> DataFrame:
    """Each delivered row with ``status``: bad_kind, bad_json, invalid or ok."""
    p = _parsed_body()
    status = (F.when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind"))
              .when(~p["is_object"], F.lit("bad_json"))
              .when(~F.coalesce(p["valid"], F.lit(False)), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    return with_parsed_body(log).withColumn("status", status).select(*log.columns, "status")


def unmatched_requests(requests: DataFrame, reservations: DataFrame, tribes: DataFrame,
                       bookings: DataFrame) -> DataFrame:
    """Valid requests whose reservation or booking does not exist in the starting tables."""
    valid = requests.where(F.col("valid"))
    adds = valid.where(F.col("kind") == "add").join(
        reservations.select(F.col("id").alias("reservation_id"), "quarter_id"),
        ["reservation_id", "quarter_id"], "left_anti").select("seq", "kind", "quarter_id",
                                                              F.col("reservation_id").alias("target_id"))
    edits = valid.where(F.col("kind") == "edit").join(
        bookings.select(F.col("id").alias("booking_id"), "quarter_id"),
        ["booking_id", "quarter_id"], "left_anti").select("seq", "kind", "quarter_id",
                                                          F.col("booking_id").alias("target_id"))
    t = tribes.select(F.col("id").alias("tribe_id"), F.col("name").alias("tribe_name"))
    named = reservations.select("quarter_id", "resource_id", "tribe_id").join(F.broadcast(t), "tribe_id")
    replaces = valid.where(F.col("kind") == "replace").join(
        named.select("quarter_id", "resource_id", "tribe_name").distinct(),
        ["quarter_id", "resource_id", "tribe_name"], "left_anti").select(
        "seq", "kind", "quarter_id", F.lit(None).cast("bigint").alias("target_id"))
    return adds.unionByName(edits).unionByName(replaces)


def sprint_demand(requests: DataFrame) -> DataFrame:
    """Per quarter, kind and sprint: how many valid requests ask for it."""
    valid = requests.where(F.col("valid")).select("quarter_id", "kind", flags_to_mask().alias("mask"))
    asked = valid.select("quarter_id", "kind", F.explode(mask_to_array(F.col("mask"))).alias("sprint"))
    return asked.groupBy("quarter_id", "kind", "sprint").agg(F.count(F.lit(1)).alias("n"))


def late_request_report(log: DataFrame, reservations: DataFrame, buckets: int | None = None) -> DataFrame:
    """Requests stamped earlier than some request that arrived before them.

    The running maximum of ``ts`` over arrival order is computed in two passes over
    equal-width ranges of ``seq``: the running maximum inside each range, and per range the
    maximum of all earlier ranges. Range numbers are computed from ``seq`` itself, so every
    branch of the plan agrees on them, and only one row per range crosses the second step.
    """
    requests = log.select("seq", "ts", "quarter_id").distinct()
    n = buckets or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = log.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    width = max(1, -(-(hi - lo + 1) // n))
    ranged = requests.withColumn("_part", F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("long"))
    w_local = Window.partitionBy("_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_prior", F.max("ts").over(w_local))
    part_max = ranged.groupBy("_part").agg(F.max("ts").alias("_pmax"))
    w_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.withColumn("_carry", F.max("_pmax").over(w_parts)).select("_part", "_carry")
    prior = local.join(F.broadcast(carried), "_part").withColumn(
        "prior_max_ts", F.greatest(F.col("_local_prior"), F.col("_carry")))
    quarters = reservations.select("quarter_id").distinct().withColumn("_held", F.lit(True))
    late = prior.where(F.col("ts") < F.col("prior_max_ts")).join(F.broadcast(quarters), "quarter_id", "left")
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("prior_max_ts")) / F.lit(1_000_000)).cast("long")
    return late.select("seq", "ts", "quarter_id", "prior_max_ts", lag.alias("lag_seconds"),
                       F.col("_held").isNull().alias("outside_quarter"))


def approx_request_reach(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per quarter and kind: exact request count and an estimate of distinct targets."""
    requests = log.select("seq", "quarter_id", "kind", "target_id").distinct()
    return requests.groupBy("quarter_id", "kind").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("target_id", rsd).cast("double").alias("distinct_targets"),
    )


def request_resources(requests: DataFrame, reservations: DataFrame, bookings: DataFrame,
                      resources: DataFrame, *more: str) -> DataFrame:
    """Each request with the resource id it concerns and the columns ``more``; requests without one are left out.

    add: the target reservation's resource; edit: the lowest resource id named like the
    target booking's resource; replace: the body's ``resource_id``.
    """
    by_name = resources.groupBy(F.col("name").alias("resource_name")).agg(F.min("id").alias("rid"))
    adds = requests.where(F.col("kind") == "add").join(
        reservations.select(F.col("id").alias("reservation_id"), F.col("resource_id").alias("rid")),
        "reservation_id")
    edits = requests.where(F.col("kind") == "edit").join(
        bookings.select(F.col("id").alias("booking_id"), "resource_name"), "booking_id").join(
        by_name, "resource_name")
    replaces = requests.where((F.col("kind") == "replace") & F.col("resource_id").isNotNull()).withColumn(
        "rid", F.col("resource_id"))
    cols = ["seq", "quarter_id", "kind", F.col("rid").alias("resource_id"), *more]
    return adds.select(*cols).unionByName(edits.select(*cols)).unionByName(replaces.select(*cols))


def approx_demand_quantiles(per_request: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per quarter: p50, p90 and p99 of requests per resource (rank error within 1%), exact max."""
    counts = per_request.groupBy("quarter_id", "resource_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("quarter_id").agg(
        F.count(F.lit(1)).alias("resources"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("p"),
        F.max("n").alias("max_count"),
    ).select("quarter_id", "resources", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
             F.col("p")[2].alias("p99"), "max_count")


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
DEDUPE_REQUEST_LOG_SQL = """
SELECT DISTINCT * FROM booking_requests
"""

LATE_REQUEST_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, quarter_id FROM booking_requests),
p AS (SELECT seq, ts, quarter_id,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM d)
SELECT seq, ts, quarter_id, prior_max_ts,
       CAST(floor(date_diff('microsecond', ts, prior_max_ts) / 1000000) AS BIGINT) AS lag_seconds,
       quarter_id NOT IN (SELECT DISTINCT quarter_id FROM reservations) AS outside_quarter
FROM p WHERE ts < prior_max_ts
"""

# White space for the reference SQL: DuckDB's regular expressions treat \s as ASCII only.
_WS_SQL = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _sql_flag(i: int) -> str:
    path = f"'$.s{i}'"
    t = f"json_type(jb, {path})"
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(jb, {path}) AS BOOLEAN)"
            f" WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(jb, {path}) AS DOUBLE) <> 0"
            f" WHEN {t} = 'VARCHAR' THEN lower({_sql_strip(f'json_extract_string(jb, {path})')})"
            f" IN ('1', 'true', 't', 'yes', 'y') ELSE false END")


NORMALIZED_REQUESTS_CTE = f"""
d AS (SELECT DISTINCT * FROM booking_requests),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS jb FROM d),
p AS (SELECT *, json_type(jb) = 'OBJECT' AS is_object FROM j),
q AS (SELECT *,
        CASE WHEN is_object THEN json_type(jb, '$.sprints') END AS sprints_t,
        CASE WHEN is_object AND json_type(jb, '$.sprints') = 'ARRAY'
             THEN list_transform(CAST(json_extract(jb, '$.sprints[*]') AS JSON[]), lambda x:
                  CASE json_type(x)
                    WHEN 'BOOLEAN' THEN CASE WHEN CAST(x AS BOOLEAN) THEN 1.0 ELSE 0.0 END
                    WHEN 'BIGINT' THEN CAST(x AS DOUBLE) WHEN 'UBIGINT' THEN CAST(x AS DOUBLE)
                    WHEN 'DOUBLE' THEN CAST(x AS DOUBLE)
                    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(x, '$'),
                                                  '{_WS_SQL}*[+-]?[0-9]+{_WS_SQL}*')
                                             THEN CAST({_sql_strip("json_extract_string(x, '$')")} AS DOUBLE) END
                  END) END AS vals,
        CASE WHEN is_object AND json_type(jb, '$.tribe') = 'VARCHAR'
             THEN nullif({_sql_strip("json_extract_string(jb, '$.tribe')")}, '') END AS tribe,
        CASE WHEN is_object AND json_type(jb, '$.resource_id') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(jb, '$.resource_id') AS BIGINT) END AS rid
      FROM p),
v AS (SELECT *,
        coalesce(is_object AND CASE kind
          WHEN 'add' THEN sprints_t IS NULL OR (sprints_t = 'ARRAY' AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) IS NOT false)
          WHEN 'replace' THEN tribe IS NOT NULL AND rid IS NOT NULL
          WHEN 'edit' THEN true ELSE false END, false) AS valid,
        coalesce(list_transform(list_filter(vals, lambda x: x >= 1 AND x < 7), lambda x: CAST(trunc(x) AS INT)), []) AS nums
      FROM q),
normalized AS (
  SELECT seq, ts, quarter_id, kind, valid,
         CASE WHEN kind = 'add' THEN target_id END AS reservation_id,
         CASE WHEN kind = 'edit' THEN target_id END AS booking_id,
         CASE WHEN kind = 'replace' THEN tribe END AS tribe_name,
         CASE WHEN kind IN ('replace', 'edit') THEN rid END AS resource_id,
         {", ".join(f"CASE WHEN valid THEN CASE kind WHEN 'add' THEN list_contains(nums, {i}) WHEN 'replace' THEN coalesce({_sql_flag(i)}, false) WHEN 'edit' THEN {_sql_flag(i)} END END AS s{i}" for i in range(1, 7))}
  FROM v)"""

NORMALIZE_REQUESTS_SQL = f"WITH {NORMALIZED_REQUESTS_CTE} SELECT * FROM normalized"

SPRINT_DEMAND_SQL = f"""
WITH {NORMALIZED_REQUESTS_CTE},
asks AS ({" UNION ALL ".join(f"SELECT quarter_id, kind, {i} AS sprint FROM normalized WHERE valid AND s{i}" for i in range(1, 7))})
SELECT quarter_id, kind, sprint, count(*) AS n FROM asks GROUP BY ALL
"""

UNMATCHED_REQUESTS_SQL = f"""
WITH {NORMALIZED_REQUESTS_CTE}
SELECT seq, kind, quarter_id, reservation_id AS target_id FROM normalized n
WHERE valid AND kind = 'add'
  AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.id = n.reservation_id AND r.quarter_id = n.quarter_id)
UNION ALL
SELECT seq, kind, quarter_id, booking_id FROM normalized n
WHERE valid AND kind = 'edit'
  AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.id = n.booking_id AND b.quarter_id = n.quarter_id)
UNION ALL
SELECT seq, kind, quarter_id, CAST(NULL AS BIGINT) FROM normalized n
WHERE valid AND kind = 'replace'
  AND NOT EXISTS (SELECT 1 FROM reservations r JOIN tribes t ON t.id = r.tribe_id
                  WHERE r.quarter_id = n.quarter_id AND r.resource_id = n.resource_id AND t.name = n.tribe_name)
"""

MERGE_BOOKINGS_SQL = f"""
WITH {NORMALIZED_REQUESTS_CTE},
adds AS (
  SELECT n.seq, n.ts, n.quarter_id, r.tribe_name, r.app_name, s.name AS resource_name, s.role,
         CASE WHEN trim(r.assign_type) IS NULL OR trim(r.assign_type) = '' THEN 'Shared'
              ELSE trim(r.assign_type) END AS assignment_type,
         {" + ".join(f"CASE WHEN n.s{i} THEN {1 << (i - 1)} ELSE 0 END" for i in range(1, 7))} AS mask
  FROM normalized n JOIN reservations r ON r.id = n.reservation_id AND r.quarter_id = n.quarter_id
  JOIN resources s ON s.id = r.resource_id
  WHERE n.valid AND n.kind = 'add'),
inc AS (
  SELECT quarter_id, tribe_name, resource_name, role, bit_or(mask) AS in_mask,
         arg_max_null(assignment_type, (ts, seq)) AS last_type, max(ts) AS last_ts,
         arg_min_null(app_name, seq) AS first_app, arg_min_null(assignment_type, seq) AS first_type,
         min(seq) AS first_seq
  FROM adds GROUP BY ALL),
firsts AS (SELECT quarter_id, tribe_name, resource_name, role, min(id) AS id FROM bookings GROUP BY ALL),
t AS (SELECT f.id, i.* FROM firsts f JOIN inc i ON i.quarter_id = f.quarter_id AND i.tribe_name = f.tribe_name
      AND i.resource_name = f.resource_name AND i.role = f.role)
SELECT b.id, b.quarter_id, b.tribe_name, b.app_name, b.resource_name, b.role,
       CASE WHEN t.id IS NOT NULL THEN t.last_type ELSE b.assignment_type END AS assignment_type,
       {", ".join(f"CASE WHEN t.id IS NOT NULL THEN coalesce(b.s{i}, false) OR (t.in_mask & {1 << (i - 1)} <> 0) ELSE b.s{i} END AS s{i}" for i in range(1, 7))},
       b.edited, CASE WHEN t.id IS NOT NULL THEN t.last_ts ELSE b.updated_at END AS updated_at
FROM bookings b LEFT JOIN t ON t.id = b.id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) + 1 FROM bookings) + i.first_seq, i.quarter_id, i.tribe_name, i.first_app, i.resource_name,
       i.role, i.first_type, {", ".join(f"i.in_mask & {1 << (i - 1)} <> 0" for i in range(1, 7))}, false, i.last_ts
FROM inc i
WHERE NOT EXISTS (SELECT 1 FROM firsts f WHERE f.quarter_id = i.quarter_id AND f.tribe_name = i.tribe_name
                  AND f.resource_name = i.resource_name AND f.role = i.role)
"""

INGEST_REQUEST_LOG_SQL = f"""
WITH {NORMALIZED_REQUESTS_CTE}
SELECT seq, ts, quarter_id, kind, target_id, body,
       CASE WHEN kind IS NULL OR kind NOT IN ('add', 'replace', 'edit') THEN 'bad_kind'
            WHEN NOT is_object THEN 'bad_json' WHEN NOT valid THEN 'invalid' ELSE 'ok' END AS status
FROM v
"""
