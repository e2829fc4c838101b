"""Batch admission: replay a request log against reservations and bookings.

The plan:

1. Normalize the log (native expressions), each kind of request on its own.
2. Resolve every request's target, scope key ``K = (quarter_id, resource_name)`` and cap with
   joins. Requests that are invalid or whose target cannot exist need no state; they travel
   with the rest but are spread over many groups by ``seq``, so they never crowd one task.
3. Shuffle the requests, the starting booking rows and the edit caps by ``K``,
   sort each partition by ``K`` then ``seq``, and walk it with ``mapInArrow``: one Python
   call per partition, one ``ResourceLedger`` per key at a time. Records stream through in
   Arrow batches, so even a resource drawing a large share of all requests is held as one
   small ledger, never as one in-memory group. Repeated deliveries of a request meet here and
   are dropped.
4. Decisions come out of that one pass; final bookings are the untouched
   starting rows plus the touched rows as the fold left them.

New booking ids are ``id_base + seq`` of the creating request, with ``id_base`` above every
starting id: unique, rising with ``seq``, and the same in batch and streaming runs.
"""

from functools import reduce
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.functions.sprints import SPRINTS, flags_to_mask, mask_to_array, mask_to_flags
from sprintbook.operators.availability import DEDICATED, fair_share_cap, trimmed_type, tribe_candidates
from sprintbook.operators.ledger import DEFAULT_SHARED_CAP, Decision, ResourceLedger, Row
from sprintbook.operators.requests import KINDS, normalize_requests
from sprintbook.tables import BOOKING_COLUMNS

K = ["quarter_id", "resource_name"]

# Unroutable requests (no resource) are spread over this many fold groups by seq.
UNROUTED_SALT = 64
FOLD_OUTPUT = (
    "out string, quarter_id int, resource_name string, seq long, kind string, status string, booking_id long, "
    "cap int, conflict_mask int, sprints_mask int, dedicated boolean, id long, tribe_name string, "
    "app_name string, role string, assignment_type string, mask int, edited boolean, updated_at timestamp_ntz"
)
_OUT_FIELDS = [f.strip().split(" ")[0] for f in FOLD_OUTPUT.split(",")]

def id_base_of(bookings: DataFrame) -> int:
    """One above the highest starting booking id (a single aggregated value)."""
    top = bookings.agg(F.max("id").alias("m")).first()["m"]
    return int(top or 0) + 1


def with_wanted_masks(norm: DataFrame) -> DataFrame:
    """Normalized requests with the masks of the flags sent and of those wanted."""
    sent = F.lit(0)
    values = F.lit(0)
    for i in SPRINTS:
        sent = sent + F.when(F.col(f"s{i}").isNotNull(), F.lit(1 << (i - 1))).otherwise(0)
        values = values + F.when(F.col(f"s{i}"), F.lit(1 << (i - 1))).otherwise(0)
    return norm.withColumn("sent", sent.cast("int")).withColumn("want", values.cast("int"))


def _resources(resources: DataFrame) -> DataFrame:
    return resources.select(F.col("id").alias("rid"), F.col("name").alias("res_name"),
                            F.col("role").alias("res_role"))


def add_targets(reservations: DataFrame, resources: DataFrame) -> DataFrame:
    """Per reservation: its stored tribe and app, effective type, resource name and role, and add cap.

    The cap is the quota of the newest reservation of the same quarter, resource and stored
    tribe (NULL as 0), raised to 6 when this reservation is Dedicated.
    """
    latest = (
        reservations.where(F.col("tribe_name").isNotNull())
        .groupBy("quarter_id", "resource_id", "tribe_name")
        .agg(F.max(F.struct("id", "reserved_sprints")).alias("latest"))
    )
    rsv = reservations.select(
        F.col("id").alias("reservation_id"), "quarter_id", "resource_id", "tribe_name",
        F.col("app_name").alias("a_app"), trimmed_type(F.col("assign_type")).alias("a_type"),
    ).join(latest, ["quarter_id", "resource_id", "tribe_name"], "left").join(
        _resources(resources), F.col("resource_id") == F.col("rid"))
    quota = F.coalesce(F.col("latest.reserved_sprints"), F.lit(0))
    cap = F.when(F.col("a_type") == DEDICATED, F.greatest(quota, F.lit(6))).otherwise(quota)
    return rsv.select("reservation_id", "quarter_id", F.col("res_name").alias("a_res"),
                      F.col("tribe_name").alias("a_tribe"), "a_app", F.col("res_role").alias("a_role"), "a_type",
                      cap.cast("int").alias("a_cap"), F.col("resource_id").alias("a_rid"))


def replace_targets(reservations: DataFrame, resources: DataFrame, tribes: DataFrame) -> DataFrame:
    """Per (quarter, resource id, tribes name): the lowest-id reservation's app, type and fair-share cap."""
    t = tribes.select(F.col("id").alias("tribe_id"), F.col("name").alias("t_name"))
    caps = fair_share_cap(reservations).select(F.col("id").alias("rsv_id"), F.col("cap").alias("p_cap"))
    named = reservations.join(F.broadcast(t), "tribe_id").groupBy(
        "quarter_id", "resource_id", F.col("t_name").alias("tribe_name")
    ).agg(F.min(F.struct("id", "app_name", "assign_type")).alias("r"))
    named = named.join(caps, named["r.id"] == caps["rsv_id"]).join(
        _resources(resources), F.col("resource_id") == F.col("rid"))
    return named.select("quarter_id", "resource_id", "tribe_name", F.col("res_name").alias("p_res"),
                        F.col("r.app_name").alias("p_app"), F.col("res_role").alias("p_role"),
                        F.col("r.assign_type").alias("p_type"), "p_cap")


def request_lookups(reservations: DataFrame, resources: DataFrame, tribes: DataFrame,
                    bookings: DataFrame) -> dict[str, DataFrame]:
    """The lookup tables request resolution joins against, keyed by name."""
    reps = replace_targets(reservations, resources, tribes).withColumnRenamed("quarter_id", "p_q").withColumnRenamed(
        "resource_id", "p_rid").withColumnRenamed("tribe_name", "p_tribe")
    return {
        "adds": add_targets(reservations, resources),
        "replaces": reps,
        "starts": bookings.select(F.col("id").alias("e_id"), F.col("quarter_id").alias("e_q"),
                                  F.col("resource_name").alias("e_res")),
        "resource_names": resources.select(F.col("id").alias("b_rid"), F.col("name").alias("b_res")),
    }


def _lookup_key(column: str):
    """The id to look up; requests without one get an id of their own that matches nothing.

    NULL keys would all meet in one task once the lookups are too large to broadcast.
    """
    return F.coalesce(F.col(column), -1 - F.col("seq"))


def _resolve_adds(req: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    adds = lookups["adds"].withColumnRenamed("reservation_id", "_add")
    return req.withColumn("_add", _lookup_key("reservation_id")).join(adds, ["_add", "quarter_id"], "left").select(
        "seq", "ts", "quarter_id", "kind", "valid", F.col("a_res").alias("resource_name"), F.col("a_tribe").alias("tribe_name"),
        F.col("a_app").alias("app_name"), F.col("a_role").alias("role"), F.col("a_type").alias("type"), F.col("a_cap").alias("cap"),
        "want", "sent", F.col("reservation_id").alias("target_id"))


def _resolve_replaces(req: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    keyed = req.withColumn("_replace", _lookup_key("resource_id"))
    return keyed.join(lookups["replaces"], (F.col("_replace") == F.col("p_rid")) & (F.col("quarter_id") == F.col("p_q"))
                      & (F.col("tribe_name") == F.col("p_tribe")), "left").select(
        "seq", "ts", "quarter_id", "kind", "valid", F.col("p_res").alias("resource_name"), "tribe_name",
        F.col("p_app").alias("app_name"), F.col("p_role").alias("role"), F.col("p_type").alias("type"), F.col("p_cap").alias("cap"),
        "want", "sent", F.col("resource_id").alias("target_id"))


def _resolve_edits(req: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    keyed = req.withColumns({"_start": _lookup_key("booking_id"), "_edit": _lookup_key("resource_id")})
    found = keyed.join(lookups["starts"], (F.col("_start") == F.col("e_id")) & (F.col("quarter_id") == F.col("e_q")), "left").join(
        lookups["resource_names"], F.col("_edit") == F.col("b_rid"), "left")
    return _without_terms(found, F.coalesce("e_res", "b_res"))


def _without_terms(req: DataFrame, resource_name) -> DataFrame:
    """Requests that bring no tribe, app, role, type or cap of their own."""
    none = F.lit(None).cast("string")
    return req.select(
        "seq", "ts", "quarter_id", "kind", "valid", resource_name.alias("resource_name"), none.alias("tribe_name"),
        none.alias("app_name"), none.alias("role"), none.alias("type"), F.lit(None).cast("int").alias("cap"),
        "want", "sent", F.col("booking_id").alias("target_id"))


_RESOLVERS = {"add": _resolve_adds, "replace": _resolve_replaces, "edit": _resolve_edits}


def resolve_log(log: DataFrame, lookups: dict[str, DataFrame], kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Every delivered request of ``kinds`` with its scope key, tribe, app, role, type, cap and wanted sprints.

    add: its reservation; replace: the lowest-id reservation of its tribe (dimension name) and
    resource; edit: its starting booking's resource, else the body's ``resource_id``. A NULL
    ``resource_name`` means the target cannot exist. ``target_id`` is the reservation, resource or booking
    asked for. Each kind is read on its own, so that its requests are parsed for and joined with only what it
    needs. Repeated deliveries stay.
    """
    def of(kind: str) -> DataFrame:
        requests = log.where(F.col("kind") == kind).withColumn("kind", F.lit(kind))
        return _RESOLVERS[kind](with_wanted_masks(normalize_requests(requests)), lookups)

    return reduce(DataFrame.unionByName, [of(kind) for kind in kinds])


def unknown_requests(log: DataFrame) -> DataFrame:
    """The requests of no known kind, in the form of ``resolve_log``; none of them is valid."""
    unknown = log.where(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)))
    return _without_terms(with_wanted_masks(normalize_requests(unknown)), F.lit(None).cast("string"))


def edit_cap_rows(reservations: DataFrame, resources: DataFrame, tribes: DataFrame) -> DataFrame:
    """Per key and tribe name (dimension or stored): the newest reservation's quota, for edits."""
    rsv = reservations.join(_resources(resources), reservations["resource_id"] == F.col("rid"))
    cand = tribe_candidates(rsv, tribes)
    return cand.groupBy("quarter_id", F.col("res_name").alias("resource_name"), F.col("cand_tribe").alias("tribe")
                        ).agg(F.max(F.struct("id", "reserved_sprints")).alias("r")).select(
        *K, "tribe", F.coalesce(F.col("r.reserved_sprints"), F.lit(0)).cast("int").alias("quota"))


def replay_lookups(reservations: DataFrame, resources: DataFrame, tribes: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """All that a replay reads besides the log and the bookings it starts from."""
    return request_lookups(reservations, resources, tribes, bookings) | {"caps": edit_cap_rows(reservations, resources, tribes)}


def _fold_rows(requests: DataFrame, bookings: DataFrame, caps: DataFrame) -> DataFrame:
    """One input frame for the fold: state rows first (ord -1), then requests in seq order."""
    null = F.lit(None)
    b = bookings.select(
        "quarter_id", "resource_name", F.lit("B").alias("rtype"), F.lit(-1).cast("long").alias("ord"),
        null.cast("long").alias("seq"), null.cast("string").alias("kind"), F.lit(True).alias("valid"), F.col("id"),
        "tribe_name", "app_name", "role", F.col("assignment_type").alias("type"), flags_to_mask().alias("mask"),
        null.cast("int").alias("sent"), "edited", F.col("updated_at").alias("ts"), null.cast("int").alias("cap"))
    c = caps.select(
        "quarter_id", "resource_name", F.lit("C").alias("rtype"), F.lit(-1).cast("long").alias("ord"),
        null.cast("long").alias("seq"), null.cast("string").alias("kind"), F.lit(True).alias("valid"),
        null.cast("long").alias("id"), F.col("tribe").alias("tribe_name"), null.cast("string").alias("app_name"), null.cast("string").alias("role"),
        null.cast("string").alias("type"), null.cast("int").alias("mask"), null.cast("int").alias("sent"),
        null.cast("boolean").alias("edited"), null.cast("timestamp_ntz").alias("ts"), F.col("quota").alias("cap"))
    r = requests.select(
        "quarter_id", "resource_name", F.lit("R").alias("rtype"), F.col("seq").alias("ord"), "seq", "kind",
        F.col("valid"), F.col("target_id").alias("id"), "tribe_name", "app_name", "role", "type", F.col("want").alias("mask"),
        "sent", null.cast("boolean").alias("edited"), "ts", "cap")
    salt = F.when(F.col("resource_name").isNull(), F.col("seq") % F.lit(UNROUTED_SALT)).otherwise(F.lit(0))
    return b.unionByName(c).unionByName(r).withColumn("_salt", salt.cast("int"))


_OUT_SCHEMA = pa.schema([
    ("out", pa.string()), ("quarter_id", pa.int32()), ("resource_name", pa.string()), ("seq", pa.int64()),
    ("kind", pa.string()), ("status", pa.string()), ("booking_id", pa.int64()), ("cap", pa.int32()),
    ("conflict_mask", pa.int32()), ("sprints_mask", pa.int32()), ("dedicated", pa.bool_()),
    ("id", pa.int64()), ("tribe_name", pa.string()), ("app_name", pa.string()), ("role", pa.string()),
    ("assignment_type", pa.string()), ("mask", pa.int32()), ("edited", pa.bool_()),
    ("updated_at", pa.timestamp("us")),
])


class _Output:
    """Decision ('D') and touched-row ('B') records, one tuple each, turned into Arrow batches."""

    def __init__(self):
        self.records: list[tuple] = []

    def decision(self, quarter, resource, seq, kind, target, want, d) -> None:
        self.records.append(("D", quarter, resource, seq, kind, d.status, d.booking_id, d.cap, d.conflict,
                             d.sprints, d.dedicated, target, None, None, None, None, want, None, None))

    def rows(self, quarter, resource, ledger: ResourceLedger) -> None:
        for rid in sorted(ledger.touched):
            row = ledger.rows[rid]
            self.records.append(("B", quarter, resource, None, None, None, None, None, None, None, None, row.id,
                                 row.tribe, row.app, row.role, row.type, row.mask, row.edited, row.updated_at))

    def flush(self) -> pa.RecordBatch | None:
        if not self.records:
            return None
        columns = list(zip(*self.records))
        self.records = []
        return pa.RecordBatch.from_arrays(
            [pa.array(col, type=pa.int64()).cast(field.type) if pa.types.is_timestamp(field.type) else pa.array(col, type=field.type)
             for col, field in zip(columns, _OUT_SCHEMA)], schema=_OUT_SCHEMA)


def apply_record(ledger: ResourceLedger, cols: dict, i: int):
    """Feed one fold input record to a ledger; returns the decision for a request, else None."""
    rtype = cols["rtype"][i]
    if rtype == "B":
        ledger.load_row(Row(cols["id"][i], cols["tribe_name"][i], cols["app_name"][i], cols["role"][i],
                            cols["type"][i], cols["mask"][i] or 0, cols["edited"][i], cols["ts"][i]))
        return None
    if rtype == "C":
        ledger.load_edit_cap(cols["tribe_name"][i], cols["cap"][i] or 0)
        return None
    kind = cols["kind"][i]
    seq = cols["seq"][i]
    ts = cols["ts"][i]
    if not cols["valid"][i]:
        return Decision("invalid")
    if cols["resource_name"][i] is None:
        return Decision("not_found")
    if kind == "add":
        return ledger.add(seq, ts, cols["tribe_name"][i], cols["app_name"][i], cols["role"][i],
                          cols["type"][i], cols["cap"][i], cols["mask"][i])
    if kind == "replace":
        return ledger.replace(seq, ts, cols["tribe_name"][i], cols["app_name"][i], cols["role"][i],
                              cols["type"][i], cols["cap"][i], cols["mask"][i])
    return ledger.edit(seq, ts, cols["id"][i], cols["sent"][i] or 0, cols["mask"][i] or 0)


def column_values(column: pa.Array) -> list:
    """The column as Python values; times as microseconds, which convert much faster than date objects."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us")).cast(pa.int64())
    return column.to_pandas(integer_object_nulls=True).tolist()


def fold_function(id_base: int, shared_cap: int = DEFAULT_SHARED_CAP):
    """Fold a partition sorted by (quarter, resource, ord), one ledger per key at a time.

    Only the current key's ledger is held in memory; its touched rows are emitted when the
    key changes. Records must arrive sorted, which the function checks. Repeated deliveries of a
    request then follow each other, and only the first is decided.
    """
    from sprintbook.shipping import ship_task_code

    ship_task_code()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Output()
        ledger = None
        current = None
        last_ord = None
        delivered: list[tuple] = []  # the different requests seen under the current seq
        for batch in batches:
            cols = {name: column_values(column) for name, column in zip(batch.schema.names, batch.columns)}
            values = list(cols.values())
            quarters, resources, salts, ords = cols["quarter_id"], cols["resource_name"], cols["_salt"], cols["ord"]
            for i in range(batch.num_rows):
                key = (quarters[i], resources[i], salts[i])
                if key != current:
                    if ledger is not None:
                        out.rows(current[0], current[1], ledger)
                    ledger = ResourceLedger(id_base, shared_cap)
                    current = key
                    last_ord = None
                if last_ord is not None and ords[i] < last_ord:
                    raise RuntimeError("fold input is not sorted by seq within its key")
                if ords[i] != last_ord:
                    delivered = []
                elif ords[i] >= 0 and any(all(a[i] == b[k] for a, b in zip(values, earlier)) for earlier, k in delivered):
                    continue
                delivered.append((values, i))
                last_ord = ords[i]
                d = apply_record(ledger, cols, i)
                if d is not None:
                    out.decision(quarters[i], resources[i], cols["seq"][i], cols["kind"][i], cols["id"][i], cols["mask"][i], d)
            flushed = out.flush()
            if flushed is not None:
                yield flushed
        if ledger is not None:
            out.rows(current[0], current[1], ledger)
        flushed = out.flush()
        if flushed is not None:
            yield flushed

    return fold


class Replay:
    """Decisions and final bookings of one replay; both come from the same fold output."""

    def __init__(self, folded: DataFrame, bookings: DataFrame, resolved: DataFrame):
        self.folded = folded
        self.start = bookings
        self.resolved = resolved

    def written(self, path: str) -> "Replay":
        """Write the fold output once to ``path`` and read both results from there.

        Without this, asking for decisions and for bookings runs the fold twice.
        """
        self.folded.write.mode("errorifexists").parquet(path)
        return Replay(self.folded.sparkSession.read.parquet(path), self.start, self.resolved)

    @property
    def raw_decisions(self) -> DataFrame:
        return self.folded.where(F.col("out") == "D").select(
            "seq", "quarter_id", "kind", "status", "booking_id", "cap", "conflict_mask", "sprints_mask", "dedicated",
            F.col("id").alias("target_id"), F.col("mask").alias("want"))

    @property
    def touched(self) -> DataFrame:
        return self.folded.where(F.col("out") == "B").select(
            "id", "quarter_id", "tribe_name", "app_name", "resource_name", "role", "assignment_type", "mask",
            "edited", "updated_at")

    @property
    def decisions(self) -> DataFrame:
        """One row per request: status, booking, cap, conflicting sprints and the row's sprints after.

        ``target_id`` and ``want`` (a mask) tell what was asked for: a reservation, resource or booking, and its sprints.
        """
        d = self.raw_decisions
        return d.select(
            "seq", "quarter_id", "kind", "status", "booking_id", "cap",
            mask_to_array(F.col("conflict_mask")).alias("conflict_sprints"),
            mask_to_array(F.col("sprints_mask")).alias("sprints"),
            "dedicated", "target_id", "want",
        )

    @property
    def bookings(self) -> DataFrame:
        """Final bookings: untouched starting rows unchanged, touched rows as the log left them."""
        touched = self.touched
        rows = touched.select(
            "id", "quarter_id", "tribe_name", "app_name", "resource_name", "role", "assignment_type",
            *mask_to_flags(F.col("mask")), "edited", "updated_at")
        kept = self.start.join(touched.select("id"), "id", "left_anti")
        return kept.select(*BOOKING_COLUMNS).unionByName(rows.select(*BOOKING_COLUMNS))


def replay(log: DataFrame, reservations: DataFrame, resources: DataFrame, tribes: DataFrame,
           bookings: DataFrame, kinds: tuple[str, ...] = ("add", "replace", "edit"),
           shared_cap: int = DEFAULT_SHARED_CAP, id_base: int | None = None,
           lookups: dict[str, DataFrame] | None = None) -> Replay:
    """Apply the request log in arrival order per (quarter, resource); see the module docstring.

    ``lookups`` are those of ``replay_lookups`` (default: made from ``bookings``); a replay split into
    ranges passes the ones of the original starting bookings, so every range routes edits alike.
    """
    base = id_base if id_base is not None else id_base_of(bookings)
    lookups = lookups or replay_lookups(reservations, resources, tribes, bookings)
    resolved = resolve_log(log, lookups, kinds)
    fold_in = _fold_rows(resolved, bookings, lookups["caps"])
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = fold_in.repartition(n, *K, "_salt").sortWithinPartitions(*K, "_salt", "ord")
    folded = ordered.mapInArrow(fold_function(base, shared_cap), FOLD_OUTPUT)

    return Replay(folded, bookings, resolved)


def incoming_bookings(log: DataFrame, reservations: DataFrame, resources: DataFrame) -> DataFrame:
    """What the valid adds of each reservation ask for together, as one row for ``merge_bookings``.

    Requests are put together by reservation before they meet its names, so only numbers are shuffled
    for each request. Repeated deliveries change nothing here.
    """
    adds = with_wanted_masks(normalize_requests(log.where(F.col("kind") == "add").withColumn("kind", F.lit("add"))))
    valid = F.col("valid")
    asked = adds.groupBy("reservation_id", "quarter_id").agg(
        F.bit_or(F.when(valid, F.col("want"))).alias("mask"), F.min(F.when(valid, F.col("seq"))).alias("first"),
        F.max(F.when(valid, F.struct("ts", "seq"))).alias("latest")).where(F.col("first").isNotNull())  # a filter on requests would parse bodies again
    return asked.join(add_targets(reservations, resources), ["reservation_id", "quarter_id"]).where(F.col("a_res").isNotNull()).select(
        "quarter_id", F.col("a_tribe").alias("tribe_name"), F.col("a_app").alias("app_name"), F.col("a_res").alias("resource_name"),
        F.col("a_role").alias("role"), F.col("a_type").alias("assignment_type"), "mask", "first", "latest")


def merge_bookings(bookings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows on (quarter, tribe, resource, role), OR-ing sprint flags.

    An existing key's lowest-id row takes the OR of its flags and all incoming flags, and the
    type and time of the latest incoming row; it keeps its id, app and ``edited``. A new key
    becomes one row with the app and type of its first incoming row. Other rows pass unchanged.
    ``incoming`` has the key, ``app_name``, ``assignment_type`` and ``mask``; a row may stand for several
    requests, of which ``first`` is the lowest ``seq`` and ``latest`` the newest (``ts``, ``seq``).

    Both sides meet once, dealt by the key.
    """
    key = ["quarter_id", "tribe_name", "resource_name", "role"]
    inc = incoming.groupBy(*[F.col(k).alias(f"in_{k}") for k in key]).agg(
        F.bit_or("mask").alias("in_mask"),
        F.max(F.struct("latest", "assignment_type")).alias("last"),
        F.min(F.struct("first", "app_name", "assignment_type")).alias("new"),
    )
    base = id_base_of(bookings)
    b = bookings.withColumn("lowest", F.min("id").over(Window.partitionBy(*key)))
    same_key = reduce(Column.__and__, [F.col(k) == F.col(f"in_{k}") for k in key])
    j = b.join(inc, same_key & (F.col("id") == F.col("lowest")), "full")
    hit, created = F.col("in_mask").isNotNull(), F.col("id").isNull()
    mask = F.when(created, F.lit(0)).otherwise(flags_to_mask()).bitwiseOR(F.col("in_mask"))

    def kept(column: str, value: Column) -> Column:
        return F.when(created, value).otherwise(F.col(column)).alias(column)

    return j.select(
        kept("id", F.lit(base) + F.col("new.first")), *[kept(k, F.col(f"in_{k}")) for k in key], kept("app_name", F.col("new.app_name")),
        F.when(created, F.col("new.assignment_type")).when(hit, F.col("last.assignment_type")).otherwise(F.col("assignment_type")).alias("assignment_type"),
        *[F.when(hit, mask.bitwiseAND(F.lit(1 << (i - 1))) != 0).otherwise(F.col(f"s{i}")).alias(f"s{i}") for i in SPRINTS],
        kept("edited", F.lit(False)), F.when(hit, F.col("last.latest.ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*BOOKING_COLUMNS)


def diff_bookings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserted, updated and deleted rows by id; a row differs when any column differs (NULL-safe)."""
    cols = [c for c in BOOKING_COLUMNS if c != "id"]
    o = old.select("id", F.struct(*cols).alias("o"), F.lit(True).alias("_o"))
    n = new.select("id", F.struct(*cols).alias("n"), F.lit(True).alias("_n"))
    j = o.join(n, "id", "full")
    change = (F.when(F.col("_o").isNull(), F.lit("inserted"))
              .when(F.col("_n").isNull(), F.lit("deleted"))
              .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("updated")))
    return j.select("id", change.alias("change")).where(F.col("change").isNotNull())


# Reference SQL (DuckDB, tables registered as views under their names) for tests: the same
# admission rules as a recursive CTE, one step per request of each (quarter, resource).
_ROW_T = ("STRUCT(id BIGINT, tribe VARCHAR, app VARCHAR, role VARCHAR, type VARCHAR, mask INTEGER, edited BOOLEAN, "
          "ts TIMESTAMP)")
_MASK_SQL = " + ".join(f"CASE WHEN s{i} THEN {1 << (i - 1)} ELSE 0 END" for i in range(1, 7))
_SENT_SQL = " + ".join(f"CASE WHEN s{i} IS NOT NULL THEN {1 << (i - 1)} ELSE 0 END" for i in range(1, 7))


def _replay_cte(kinds: tuple[str, ...]) -> str:
    """Recursive CTEs ending in ``decisions``, for the requests of the given kinds."""
    from sprintbook.operators.requests import NORMALIZED_REQUESTS_CTE

    kind_list = ", ".join(f"'{k}'" for k in kinds)
    MASK, SENT, ROW_T = _MASK_SQL, _SENT_SQL, _ROW_T
    return f"""{NORMALIZED_REQUESTS_CTE},
nm AS (SELECT *, CAST({MASK} AS INTEGER) AS want, CAST({SENT} AS INTEGER) AS sent FROM normalized
       WHERE kind IN ({kind_list})),
latest AS (SELECT quarter_id, resource_id, tribe_name, arg_max_null(reserved_sprints, id) AS quota
           FROM reservations WHERE tribe_name IS NOT NULL GROUP BY ALL),
ntr AS (SELECT quarter_id, resource_id, greatest(count(DISTINCT tribe_id), 1) AS n FROM reservations GROUP BY ALL),
rep AS (SELECT r.quarter_id, r.resource_id, t.name AS tname, min(r.id) AS rid_min,
               arg_min_null(r.app_name, r.id) AS app, arg_min_null(r.assign_type, r.id) AS type
        FROM reservations r JOIN tribes t ON t.id = r.tribe_id GROUP BY ALL),
cand AS (SELECT r.id, r.quarter_id, s.name AS res_name, r.reserved_sprints,
                unnest(list_distinct(list_filter([t.name, r.tribe_name], lambda x: x IS NOT NULL))) AS tribe
         FROM reservations r JOIN resources s ON s.id = r.resource_id LEFT JOIN tribes t ON t.id = r.tribe_id),
ecap AS (SELECT quarter_id, res_name, map_from_entries(list((tribe, quota))) AS caps
         FROM (SELECT quarter_id, res_name, tribe, coalesce(arg_max_null(reserved_sprints, id), 0) AS quota
               FROM cand GROUP BY ALL) GROUP BY ALL),
routed AS (
  SELECT n.seq, n.quarter_id, n.kind, n.valid, n.ts, n.booking_id, n.want, n.sent,
         CASE n.kind WHEN 'add' THEN sa.name WHEN 'replace' THEN sp.name
                     WHEN 'edit' THEN coalesce(bk.resource_name, se.name) END AS resource_name,
         CASE n.kind WHEN 'add' THEN ra.tribe_name WHEN 'replace' THEN n.tribe_name END AS tribe,
         CASE n.kind WHEN 'add' THEN ra.app_name WHEN 'replace' THEN rp.app END AS app,
         CASE n.kind WHEN 'add' THEN sa.role WHEN 'replace' THEN sp.role END AS role,
         CASE n.kind WHEN 'add' THEN CASE WHEN trim(ra.assign_type) IS NULL OR trim(ra.assign_type) = '' THEN 'Shared'
                                          ELSE trim(ra.assign_type) END
                     WHEN 'replace' THEN rp.type END AS type,
         CASE n.kind WHEN 'add' THEN CASE WHEN trim(ra.assign_type) = 'Dedicated' THEN greatest(coalesce(la.quota, 0), 6)
                                          ELSE coalesce(la.quota, 0) END
                     WHEN 'replace' THEN CASE WHEN rp.type = 'Dedicated' THEN 6 ELSE greatest(1, 6 // nt.n) END END AS cap
  FROM nm n
  LEFT JOIN reservations ra ON n.kind = 'add' AND ra.id = n.reservation_id AND ra.quarter_id = n.quarter_id
  LEFT JOIN resources sa ON sa.id = ra.resource_id
  LEFT JOIN latest la ON la.quarter_id = ra.quarter_id AND la.resource_id = ra.resource_id AND la.tribe_name = ra.tribe_name
  LEFT JOIN rep rp ON n.kind = 'replace' AND rp.quarter_id = n.quarter_id AND rp.resource_id = n.resource_id
       AND rp.tname = n.tribe_name
  LEFT JOIN resources sp ON rp.rid_min IS NOT NULL AND sp.id = n.resource_id
  LEFT JOIN ntr nt ON nt.quarter_id = n.quarter_id AND nt.resource_id = n.resource_id
  LEFT JOIN bookings bk ON n.kind = 'edit' AND bk.id = n.booking_id AND bk.quarter_id = n.quarter_id
  LEFT JOIN resources se ON n.kind = 'edit' AND se.id = n.resource_id),
req AS (SELECT r.*, row_number() OVER (PARTITION BY r.quarter_id, r.resource_name ORDER BY r.seq) AS rn,
               coalesce(e.caps, MAP {{}}) AS caps, (SELECT coalesce(max(id), 0) + 1 FROM bookings) AS base
        FROM routed r LEFT JOIN ecap e ON e.quarter_id = r.quarter_id AND e.res_name = r.resource_name
        WHERE r.valid AND r.resource_name IS NOT NULL),
init AS (SELECT quarter_id, resource_name,
                list({{'id': id, 'tribe': tribe_name, 'app': app_name, 'role': role, 'type': assignment_type,
                       'mask': CAST({MASK} AS INTEGER), 'edited': edited, 'ts': updated_at}}) AS rows
         FROM bookings GROUP BY ALL),
walk AS (
  SELECT k.quarter_id, k.resource_name, CAST(0 AS BIGINT) AS step,
         coalesce(i.rows, CAST([] AS {ROW_T}[])) AS rows,
         CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS VARCHAR) AS status,
         CAST(NULL AS BIGINT) AS booking_id, CAST(NULL AS INTEGER) AS cap, CAST(NULL AS INTEGER) AS conflict,
         CAST(NULL AS INTEGER) AS sprints, CAST(NULL AS BOOLEAN) AS dedicated
  FROM (SELECT DISTINCT quarter_id, resource_name FROM req) k
  LEFT JOIN init i ON i.quarter_id = k.quarter_id AND i.resource_name = k.resource_name
  UNION ALL
  SELECT quarter_id, resource_name, step, c_new_rows, seq, kind, c_status, c_booking_id, c_out_cap, c_conflict, c_sprints,
         c_dedicated FROM (
    SELECT w.quarter_id, w.resource_name, w.step + 1 AS step, r.seq, r.kind,
      list_filter(w.rows, lambda x: r.kind <> 'add' OR x.role = r.role) AS c_scope,
      list_filter(w.rows, lambda x: x.tribe = r.tribe AND (r.kind <> 'add' OR x.role = r.role)) AS c_mine,
      coalesce(list_aggregate(list_transform(c_mine, lambda x: x.mask), 'bit_or'), 0) AS c_has,
      coalesce(list_sum(list_transform(c_mine, lambda x: bit_count(x.mask))), 0) AS c_already,
      list_min(list_transform(c_mine, lambda x: x.id)) AS c_target,
      list_filter(w.rows, lambda x: x.id = c_target)[1].mask AS c_tmask,
      coalesce(list_aggregate(list_transform(list_filter(w.rows, lambda x: x.tribe IS NOT NULL AND x.tribe <> r.tribe),
               lambda x: x.mask), 'bit_or'), 0) AS c_others,
      list_filter(w.rows, lambda x: x.id = r.booking_id)[1] AS c_erow,
      CASE WHEN c_erow IS NULL THEN 0 ELSE (struct_extract(c_erow, 'mask') & ~r.sent) | (r.want & r.sent) END AS c_ewant,
      coalesce(list_aggregate(list_transform(list_filter(w.rows, lambda x: x.tribe IS NOT NULL AND c_erow IS NOT NULL
               AND x.tribe <> struct_extract(c_erow, 'tribe')), lambda x: x.mask), 'bit_or'), 0) AS c_eothers,
      CASE r.kind
        WHEN 'add' THEN CAST(coalesce(list_sum(list_transform(range(0, 6), lambda b: CASE WHEN ((r.want & ~c_has) >> b) & 1 = 1
                 AND len(list_filter(c_scope, lambda y: (y.mask >> b) & 1 = 1)) >= CASE WHEN r.type = 'Dedicated' THEN 1 ELSE 3 END
                 THEN 1 << b ELSE 0 END)), 0) AS INTEGER)
        WHEN 'replace' THEN r.want & c_others
        ELSE CASE WHEN c_erow IS NULL THEN 0 ELSE c_ewant & c_eothers END END AS c_clash,
      CASE WHEN r.kind = 'edit' THEN
        CASE WHEN coalesce(nullif(trim(coalesce(struct_extract(c_erow, 'type'), '')), ''), 'Shared') = 'Dedicated'
             THEN greatest(coalesce(r.caps[struct_extract(c_erow, 'tribe')], 0), 6) ELSE coalesce(r.caps[struct_extract(c_erow, 'tribe')], 0) END
        ELSE r.cap END AS c_xcap,
      CASE
        WHEN r.kind = 'edit' AND c_erow IS NULL THEN 'not_found'
        WHEN r.kind = 'edit' AND c_ewant = struct_extract(c_erow, 'mask') THEN 'unchanged'
        WHEN c_clash <> 0 THEN 'conflict'
        WHEN r.kind = 'edit' AND bit_count(c_ewant) > c_xcap THEN 'over_cap'
        WHEN r.kind = 'add' AND c_already + bit_count(r.want & ~c_has) > c_xcap THEN 'over_cap'
        WHEN r.kind = 'replace' AND c_already + bit_count(r.want) > c_xcap THEN 'over_cap'
        WHEN r.kind = 'edit' OR c_target IS NOT NULL THEN 'updated'
        ELSE 'created' END AS c_status,
      CASE WHEN c_status <> 'conflict' THEN NULL
           WHEN r.kind = 'edit' THEN coalesce(nullif(trim(coalesce(struct_extract(c_erow, 'type'), '')), ''), 'Shared') = 'Dedicated'
           ELSE coalesce(r.type = 'Dedicated', false) END AS c_dedicated,
      CASE WHEN r.kind = 'edit' THEN struct_extract(c_erow, 'id') WHEN c_status = 'created' THEN r.base + r.seq
           ELSE c_target END AS c_booking_id,
      CASE WHEN c_status IN ('not_found', 'unchanged', 'conflict') THEN NULL ELSE c_xcap END AS c_out_cap,
      CASE WHEN c_status IN ('not_found', 'unchanged') THEN NULL WHEN c_status = 'conflict' THEN c_clash ELSE 0 END AS c_conflict,
      CASE WHEN c_status = 'created' THEN r.want
           WHEN c_status = 'updated' THEN CASE r.kind WHEN 'add' THEN c_tmask | r.want WHEN 'replace' THEN r.want ELSE c_ewant END
           WHEN r.kind = 'edit' THEN struct_extract(c_erow, 'mask') ELSE c_tmask END AS c_sprints,
      CASE WHEN c_status = 'created' THEN list_append(w.rows, {{'id': c_booking_id, 'tribe': r.tribe, 'app': r.app,
                    'role': r.role, 'type': r.type, 'mask': r.want, 'edited': false, 'ts': r.ts}})
           WHEN c_status = 'updated' THEN list_transform(w.rows, lambda x: CASE WHEN x.id = c_booking_id THEN
                    {{'id': x.id, 'tribe': x.tribe, 'app': x.app, 'role': x.role,
                      'type': CASE WHEN r.kind = 'add' THEN r.type ELSE x.type END,
                      'mask': CAST(c_sprints AS INTEGER),
                      'edited': CASE WHEN r.kind = 'edit' THEN true ELSE x.edited END, 'ts': r.ts}} ELSE x END)
           ELSE w.rows END AS c_new_rows
    FROM walk w JOIN req r ON r.quarter_id = w.quarter_id AND r.resource_name = w.resource_name AND r.rn = w.step + 1
  )
),
decisions AS (
SELECT seq, quarter_id, kind, status, booking_id, cap,
       CASE WHEN conflict IS NOT NULL
            THEN CAST(list_filter(range(1, 7), lambda b: (conflict >> (b - 1)) & 1 = 1) AS INT[]) END AS conflict_sprints,
       CASE WHEN sprints IS NOT NULL
            THEN CAST(list_filter(range(1, 7), lambda b: (sprints >> (b - 1)) & 1 = 1) AS INT[]) END AS sprints,
       dedicated
FROM walk WHERE seq IS NOT NULL
UNION ALL
SELECT seq, quarter_id, kind, CASE WHEN NOT valid THEN 'invalid' ELSE 'not_found' END, NULL, NULL, NULL, NULL, NULL
FROM routed WHERE NOT valid OR resource_name IS NULL),
last_state AS (SELECT quarter_id, resource_name, rows FROM walk
               QUALIFY row_number() OVER (PARTITION BY quarter_id, resource_name ORDER BY step DESC) = 1),
touched AS (SELECT DISTINCT booking_id AS id FROM decisions WHERE status IN ('created', 'updated')),
state_rows AS (SELECT quarter_id, resource_name, unnest(rows) AS r FROM last_state),
final_bookings AS (
  SELECT * FROM bookings WHERE id NOT IN (SELECT id FROM touched)
  UNION ALL
  SELECT struct_extract(r, 'id') AS id, quarter_id, struct_extract(r, 'tribe') AS tribe_name,
         struct_extract(r, 'app') AS app_name, resource_name, struct_extract(r, 'role') AS role,
         struct_extract(r, 'type') AS assignment_type, struct_extract(r, 'mask') & 1 <> 0 AS s1, struct_extract(r, 'mask') & 2 <> 0 AS s2, struct_extract(r, 'mask') & 4 <> 0 AS s3, struct_extract(r, 'mask') & 8 <> 0 AS s4, struct_extract(r, 'mask') & 16 <> 0 AS s5, struct_extract(r, 'mask') & 32 <> 0 AS s6,
         struct_extract(r, 'edited') AS edited, CAST(struct_extract(r, 'ts') AS TIMESTAMP) AS updated_at
  FROM state_rows WHERE struct_extract(r, 'id') IN (SELECT id FROM touched))"""


_DECISION_COLUMNS_SQL = "seq, quarter_id, kind, status, booking_id, cap, conflict_sprints, sprints"
_ALL_KINDS = ("add", "replace", "edit")
REPLAY_REQUEST_LOG_SQL = f"WITH RECURSIVE {_replay_cte(_ALL_KINDS)} SELECT {_DECISION_COLUMNS_SQL} FROM decisions"
ADMIT_ADD_REQUESTS_SQL = f"WITH RECURSIVE {_replay_cte(('add',))} SELECT {_DECISION_COLUMNS_SQL} FROM decisions"
ADMIT_REPLACE_REQUESTS_SQL = f"WITH RECURSIVE {_replay_cte(('replace',))} SELECT {_DECISION_COLUMNS_SQL} FROM decisions"
ADMIT_EDIT_REQUESTS_SQL = f"WITH RECURSIVE {_replay_cte(('edit',))} SELECT {_DECISION_COLUMNS_SQL} FROM decisions"
DECISION_SUMMARY_SQL = (f"WITH RECURSIVE {_replay_cte(_ALL_KINDS)} "
                        "SELECT quarter_id, kind, status, dedicated, count(*) AS n FROM decisions GROUP BY ALL")
REJECTION_HOTSPOTS_SQL = f"""WITH RECURSIVE {_replay_cte(_ALL_KINDS)},
target AS (
  SELECT n.seq, n.quarter_id,
         CASE n.kind WHEN 'add' THEN (SELECT min(resource_id) FROM reservations x WHERE x.id = n.reservation_id)
                     WHEN 'edit' THEN (SELECT min(s.id) FROM bookings b JOIN resources s ON s.name = b.resource_name
                                       WHERE b.id = n.booking_id)
                     ELSE n.resource_id END AS resource_id
  FROM normalized n),
counts AS (
  SELECT t.quarter_id, t.resource_id, count(*) AS rejected, count(*) FILTER (WHERE d.status = 'conflict') AS conflicts,
         count(*) FILTER (WHERE d.status = 'over_cap') AS over_caps
  FROM decisions d JOIN target t ON t.seq = d.seq
  WHERE d.status IN ('conflict', 'over_cap') AND t.resource_id IS NOT NULL GROUP BY ALL)
SELECT quarter_id, CAST(rk AS INT) AS rank, resource_id, rejected, conflicts, over_caps FROM (
  SELECT *, row_number() OVER (PARTITION BY quarter_id ORDER BY rejected DESC, resource_id) AS rk FROM counts)
WHERE rk <= 10
"""

REPLAYED_BOOKINGS_SQL = f"WITH RECURSIVE {_replay_cte(_ALL_KINDS)} SELECT * FROM final_bookings"
STREAM_BOOKING_VIEW_SQL = REPLAYED_BOOKINGS_SQL
DIFF_BOOKINGS_SQL = f"""WITH RECURSIVE {_replay_cte(_ALL_KINDS)}
SELECT coalesce(b.id, f.id) AS id,
       CASE WHEN b.id IS NULL THEN 'inserted' WHEN f.id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM bookings b FULL JOIN final_bookings f ON f.id = b.id
WHERE b.id IS NULL OR f.id IS NULL
   OR (b.quarter_id, b.tribe_name, b.app_name, b.resource_name, b.role, b.assignment_type, b.s1, b.s2, b.s3, b.s4,
       b.s5, b.s6, b.edited, b.updated_at) IS DISTINCT FROM
      (f.quarter_id, f.tribe_name, f.app_name, f.resource_name, f.role, f.assignment_type, f.s1, f.s2, f.s3, f.s4,
       f.s5, f.s6, f.edited, f.updated_at)
"""
_STREAMED = f"""WITH RECURSIVE {_replay_cte(_ALL_KINDS)},
copies AS (SELECT seq, quarter_id, kind, count(*) AS c FROM booking_requests GROUP BY ALL),
streamed AS (
  SELECT {_DECISION_COLUMNS_SQL} FROM decisions
  UNION ALL
  SELECT seq, quarter_id, kind, 'late', NULL, NULL, NULL, NULL
  FROM (SELECT seq, quarter_id, kind, unnest(range(c - 1)) AS k FROM copies WHERE c > 1))"""
STREAM_ADMISSION_SQL = f"{_STREAMED} SELECT * FROM streamed"
STREAM_DECISION_COUNTS_SQL = f"{_STREAMED} SELECT quarter_id, kind, status, count(*) AS n FROM streamed GROUP BY ALL"
