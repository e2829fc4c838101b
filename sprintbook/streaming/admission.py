"""Streaming admission: decide booking requests as they arrive, with durable per-resource state.

Requests are joined to the static reservations, resources and bookings (a stream-static
join) to find their scope key ``(quarter_id, resource_name)``, then dealt by that key to the shards
of ``transformWithStateInPandas``, so that one call decides the requests of many resources. The
state of a key is its ledger (booking rows and edit caps) plus the last ``seq`` decided; it is
seeded once from the static bookings through the operator's initial state. The rules are ``ResourceLedger``'s, the same as the batch replay, so a stream of the
log in ``seq`` order gives the batch decisions. A delivery whose ``seq`` is at or below the
key's last decided ``seq`` (a repeat, or a straggler) is marked ``late`` and changes nothing.

One query and one checkpoint belong to one plan load (``sprintbook.streaming.loads``), which also
bounds the state without a watermark.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sprintbook.functions.sprints import flags_to_mask, mask_to_array, mask_to_flags
from sprintbook.operators.admission import K, apply_record, edit_cap_rows, request_lookups, resolve_log, unknown_requests
from sprintbook.operators.ledger import DEFAULT_SHARED_CAP, ResourceLedger, Row
from sprintbook.tables import BOOKING_COLUMNS, SCHEMAS

STATE_SCHEMA = "ledgers string"
# Resources share this many state entries; a checkpoint holds only with the number it began with.
SHARDS = 256
BACKLOG_BATCHES = 8
# Per-key state with an initial state needs the RocksDB state store.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
DECISION_STREAM = (
    "seq long, quarter_id int, kind string, status string, booking_id long, cap int, conflict_mask int, "
    "sprints_mask int, dedicated boolean, id long, tribe_name string, app_name string, resource_name string, "
    "role string, assignment_type string, mask int, edited boolean, updated_at timestamp_ntz"
)
BOOKING_VERSIONS = (
    "seq long, id long, quarter_id int, tribe_name string, app_name string, resource_name string, role string, "
    "assignment_type string, s1 boolean, s2 boolean, s3 boolean, s4 boolean, s5 boolean, s6 boolean, edited boolean, "
    "updated_at timestamp_ntz"
)
_DECISION_FIELDS = [f.split()[0] for f in DECISION_STREAM.split(",")]
_REQUEST_FIELDS = [*K, "seq", "ts", "kind", "valid", "id", "tribe_name", "app_name", "role", "type", "cap", "mask", "sent"]
_NO_TIME = np.iinfo("int64").min  # how NumPy writes a missing time
_NO_OUTCOME = (None,) * 5
_NO_BOOKING = (None,) * 9
ACCEPTED = ("created", "updated")


def _dump(ledger: ResourceLedger) -> str:
    rows = [[r.id, r.tribe, r.app, r.role, r.type, r.mask, r.edited, r.updated_at]
            for r in ledger.rows.values()]
    return json.dumps({"rows": rows, "caps": ledger.edit_caps})


def _load(text: str, id_base: int, shared_cap: int) -> ResourceLedger:
    """A ledger from saved state, or from a seed whose row fields Spark wrote as text.

    ``updated_at`` stays as saved: a row that a request changes gets the time of the request.
    """
    data = json.loads(text)
    ledger = ResourceLedger(id_base, shared_cap)
    for r in data["rows"]:
        edited = r[6] if not isinstance(r[6], str) else r[6] == "true"
        ledger.load_row(Row(int(r[0]), r[1], r[2], r[3], r[4], int(r[5]), edited, r[7]))
    for tribe, quota in data["caps"].items():
        ledger.load_edit_cap(tribe, quota)
    return ledger


def _request_frame(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Requests, which come as one text each since the rows of a stateful call are handed over cell by cell."""
    records = json.loads(f"[{','.join([text for frame in frames for text in frame['request'].tolist()])}]")
    columns = {name: [r.get(name) for r in records] for name in _REQUEST_FIELDS}
    times = np.array(columns.pop("ts"), dtype="datetime64[us]")
    return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in columns.items()}).assign(ts=times)


def _decide_rows(frame: pd.DataFrame, ledgers: dict, id_base: int, shared_cap: int) -> pd.DataFrame:
    """Decide the requests of many resources, each resource's in seq order.

    ``ledgers`` maps (quarter, resource) to its last decided seq and its saved ledger; the entries
    of resources with requests are replaced by what the requests leave.
    """
    cols = {name: column.tolist() for name, column in frame.drop(columns="ts").items()}
    times = frame["ts"].to_numpy("datetime64[us]").astype("int64").tolist()
    cols |= {"rtype": ["R"] * len(frame), "ts": [None if x == _NO_TIME else x for x in times]}
    requests: dict[tuple, list[tuple]] = {}
    for i, (quarter, resource, seq) in enumerate(zip(cols["quarter_id"], cols["resource_name"], cols["seq"])):
        requests.setdefault((quarter, resource), []).append((seq, i))
    out = []
    kinds = cols["kind"]
    for key in sorted(requests, key=str):
        quarter, resource = key
        last_seq, text = ledgers.get(key, (None, None))
        ledger = _load(text, id_base, shared_cap) if text else ResourceLedger(id_base, shared_cap)
        for seq, i in sorted(requests[key]):
            if last_seq is not None and seq <= last_seq:
                out.append((seq, quarter, kinds[i], "late", *_NO_OUTCOME, *_NO_BOOKING))
                continue
            last_seq = seq
            d = apply_record(ledger, cols, i)
            booking = _NO_BOOKING
            if d.status in ACCEPTED:
                b = ledger.rows[d.booking_id]
                booking = (b.id, b.tribe, b.app, resource, b.role, b.type, b.mask, b.edited, b.updated_at)
            out.append((seq, quarter, kinds[i], d.status, d.booking_id, d.cap, d.conflict, d.sprints, d.dedicated, *booking))
        ledgers[key] = (last_seq, None if resource is None else _dump(ledger))
    columns = dict(zip(_DECISION_FIELDS, zip(*out)))
    times = np.array([_NO_TIME if x is None else x for x in columns["updated_at"]], dtype="int64").view("datetime64[us]")
    return pd.DataFrame({name: pd.Series(times if name == "updated_at" else columns[name], dtype=None if name == "updated_at" else object)
                         for name in _DECISION_FIELDS})


class LedgerProcessor(StatefulProcessor):
    """Per shard of resources: each resource's ledger and last decided seq, seeded once from bookings.

    A shard's ledgers are saved as text and only those of resources with requests are opened.
    """

    def __init__(self, id_base: int, shared_cap: int = DEFAULT_SHARED_CAP):
        self.id_base = id_base
        self.shared_cap = shared_cap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("ledgers", STATE_SCHEMA)

    def _saved(self) -> dict:
        entries = json.loads(self.state.get()[0]) if self.state.exists() else []
        return {(quarter, resource): (last_seq, text) for quarter, resource, last_seq, text in entries}

    def _save(self, ledgers: dict) -> None:
        self.state.update((json.dumps([[*key, *value] for key, value in ledgers.items()], ensure_ascii=False),))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        seeds = initialState.dropna(subset=["seed"])
        self._save(self._saved() | {(int(quarter), resource): (None, seed) for quarter, resource, seed in
                                    zip(seeds["quarter_id"], seeds["resource_name"], seeds["seed"])})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        ledgers = self._saved()
        decided = _decide_rows(_request_frame(rows), ledgers, self.id_base, self.shared_cap)
        self._save(ledgers)
        yield decided

    def close(self) -> None:
        pass


def seed_ledgers(bookings: DataFrame, reservations: DataFrame, resources: DataFrame,
                 tribes: DataFrame) -> DataFrame:
    """Per key: the starting booking rows and edit caps, as the JSON a ledger loads from."""
    rows = bookings.groupBy(*K).agg(F.collect_list(F.array(
        F.col("id").cast("string"), "tribe_name", "app_name", "role", "assignment_type",
        flags_to_mask().cast("string"), F.col("edited").cast("string"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))).alias("rows"))
    caps = edit_cap_rows(reservations, resources, tribes).groupBy(*K).agg(
        F.map_from_entries(F.collect_list(F.struct("tribe", "quota"))).alias("caps"))
    joined = rows.join(caps, K, "full")
    return joined.select(*K, F.to_json(F.struct(
        F.coalesce("rows", F.array().cast("array<array<string>>")).alias("rows"),
        F.coalesce("caps", F.create_map().cast("map<string,int>")).alias("caps"))).alias("seed"))


def _shard() -> Column:
    return F.pmod(F.hash(*K), F.lit(SHARDS)).alias("shard")


def stage_lookups(spark: SparkSession, reservations: DataFrame, resources: DataFrame, tribes: DataFrame,
                  bookings: DataFrame, staging: str) -> dict[str, DataFrame]:
    """Compute the static lookups once and read them back from ``staging``.

    A stream-static join evaluates its static side again for every micro-batch; writing the
    aggregated lookups once turns each batch's work into plain joins.
    """
    tables = dict(request_lookups(reservations, resources, tribes, bookings))
    tables["seeds"] = seed_ledgers(bookings, reservations, resources, tribes)
    staged = {}
    for name, df in tables.items():
        path = f"{staging}/{name}"
        df.write.mode("errorifexists").parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def decision_stream(requests_stream: DataFrame, lookups: dict[str, DataFrame], id_base: int,
                    shared_cap: int = DEFAULT_SHARED_CAP) -> DataFrame:
    """Streaming decisions, one per delivered request row, including repeats (as ``late``).

    The ledgers are seeded once from the staged seed table through the initial state
    of ``transformWithStateInPandas``; requests carry no seed themselves.
    """
    from sprintbook.shipping import ship_task_code

    ship_task_code()
    spread = requests_stream.repartition("seq")  # a file of requests is read by one task
    keyed = resolve_log(spread, lookups).unionByName(unknown_requests(spread))
    request = F.struct(*K, "seq", F.col("ts").cast("string").alias("ts"), "kind", "valid", F.col("target_id").alias("id"),
                       "tribe_name", "app_name", "role", "type", "cap", F.col("want").alias("mask"), "sent")
    requests = keyed.select(F.to_json(request).alias("request"), _shard())
    return requests.groupBy("shard").transformWithStateInPandas(
        statefulProcessor=LedgerProcessor(id_base, shared_cap), outputStructType=DECISION_STREAM,
        outputMode="Append", timeMode="None", initialState=lookups["seeds"].withColumn("shard", _shard()).groupBy("shard"))


def decisions_view(decisions: DataFrame) -> DataFrame:
    """Decision records in the batch replay's shape, plus ``late`` rows."""
    return decisions.select(
        "seq", "quarter_id", "kind", "status", "booking_id", "cap",
        mask_to_array(F.col("conflict_mask")).alias("conflict_sprints"),
        mask_to_array(F.col("sprints_mask")).alias("sprints"))


def booking_versions(decision_log: DataFrame) -> DataFrame:
    """The booking row that each accepted decision wrote, with the decision's ``seq``."""
    return decision_log.where(F.col("status").isin(*ACCEPTED)).select(
        "seq", "id", "quarter_id", "tribe_name", "app_name", "resource_name", "role", "assignment_type",
        *mask_to_flags(F.col("mask")), "edited", "updated_at")


def latest_bookings(bookings: DataFrame, versions: DataFrame) -> DataFrame:
    """Current bookings: per id, the row written last, else the starting row."""
    latest = versions.groupBy("id").agg(F.max_by(F.struct(*BOOKING_COLUMNS), F.col("seq")).alias("r")).select("r.*")
    kept = bookings.join(latest.select("id"), "id", "left_anti")
    return kept.select(*BOOKING_COLUMNS).unionByName(latest.select(*BOOKING_COLUMNS))


def booking_view(bookings: DataFrame, decision_log: DataFrame) -> DataFrame:
    """Current bookings from the decisions themselves."""
    return latest_bookings(bookings, booking_versions(decision_log))


def request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int = 1) -> DataFrame:
    """The request log read as a stream of Parquet files in ``folder`` with its fixed schema.

    New files are picked up in arrival order, ``max_files_per_trigger`` per micro-batch.
    A ``file_glob`` without wildcards names one table, stored as a file or as a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS["booking_requests"]).option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" in file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}*")


def deliver_in_order(log: DataFrame, inbox: str, rows_per_file: int = 1_000_000) -> int:
    """Write a stored log to ``inbox`` as files of consecutive ``seq``, one after the other; returns how many.

    A stream takes files by age, so it then sees requests in order however the log was stored.
    """
    size = log.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    files = max(1, -(-size["n"] // rows_per_file))
    if files == 1:
        log.repartition(1).sortWithinPartitions("seq").write.mode("append").parquet(inbox)
        return files
    width = -(-(size["high"] - size["low"] + 1) // files)
    sliced, slices = log.withColumn("slice", F.floor((F.col("seq") - size["low"]) / width).cast("int")), f"{inbox.rstrip('/')}-slices/{uuid.uuid4().hex[:12]}"
    sliced.repartitionByRange(files, "slice").sortWithinPartitions("slice", "seq").write.partitionBy("slice").parquet(slices)
    stored = log.sparkSession.read.schema(sliced.schema).parquet(slices)
    for k in range(files):  # reads its own slice only
        stored.where(F.col("slice") == k).drop("slice").coalesce(1).write.mode("append").parquet(inbox)
    return files


def files_per_batch(files: int) -> int:
    """How many files a micro-batch takes so that a backlog is worked off in a few of them.

    Each micro-batch reads the lookups again, so their number must not grow with the backlog.
    """
    return max(1, -(-files // BACKLOG_BATCHES))


def state_stores(partitions: int, cores: int) -> int:
    """Over how many state stores the shards are spread, where a shuffle has ``partitions``.

    Every micro-batch opens and commits each store, so more than two for each core only cost time.
    """
    return max(1, min(partitions, SHARDS, 2 * cores))


def run_admission(spark: SparkSession, requests_folder: str, requests_glob: str, reservations: DataFrame,
                  resources: DataFrame, tribes: DataFrame, bookings: DataFrame, sink: str, checkpoint: str,
                  id_base: int | None = None, max_files_per_trigger: int = 1) -> None:
    """Run the admission stream over everything available, appending decisions to ``sink``.

    Restarting with the same ``checkpoint`` resumes after the last committed batch: no
    request is decided twice and none is lost.
    """
    from sprintbook.operators.admission import id_base_of

    base = id_base if id_base is not None else id_base_of(bookings)
    if spark.conf.get(STATE_STORE_CONF, "") != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    run = uuid.uuid4().hex[:12]
    lookups = stage_lookups(spark, reservations, resources, tribes, bookings,
                            f"{checkpoint.rstrip('/')}-lookups/{run}")
    stream = decision_stream(request_stream(spark, requests_folder, requests_glob, max_files_per_trigger), lookups, base)
    partitions = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, str(state_stores(int(partitions), spark.sparkContext.defaultParallelism)))
    try:  # a query keeps the settings that it was started with
        query = (stream.writeStream.format("parquet").option("path", sink)
                 .option("checkpointLocation", checkpoint).outputMode("append")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(PARTITIONS_CONF, partitions)
    query.awaitTermination()


def run_counts(spark: SparkSession, decisions_path: str, sink_table: str, checkpoint: str) -> None:
    """Running decision counts per quarter, kind and status, updated batch by batch.

    Each micro-batch's counts are merged into the totals table through ``foreachBatch``;
    the batch id is written with the totals so a replayed batch is not counted twice.
    """
    schema = spark.read.parquet(decisions_path).schema
    stream = spark.readStream.schema(schema).parquet(decisions_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("quarter_id", "kind", "status").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "batch_id", F.lit(batch_id).cast("long"))
        counts.write.mode("append").partitionBy("batch_id").parquet(sink_table)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_counts(spark: SparkSession, sink_table: str) -> DataFrame:
    """Totals from the per-batch count table; a batch written twice counts once."""
    per_batch = spark.read.parquet(sink_table).dropDuplicates(["batch_id", "quarter_id", "kind", "status"])
    return per_batch.groupBy("quarter_id", "kind", "status").agg(F.sum("n").cast("long").alias("n"))
