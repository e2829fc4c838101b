"""Replay a very long request log in ranges of ``seq``.

Each range is replayed against the bookings the previous range left, and its decisions
and final bookings are written before the next range starts. Writing each range cuts the
lineage (a lost executor recomputes one range, not the whole log) and bounds each fold to
one range of requests. New ids and edit routing use the original starting bookings, so the
result equals one replay of the whole log. What requests are looked up in is the same for every
range, so it is computed and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.operators.admission import id_base_of, replay, replay_lookups


def seq_ranges(log: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    """Up to ``n_ranges`` half-open ranges covering the log's ``seq`` values, with about equally many in each."""
    shares = [i / n_ranges for i in range(1, n_ranges)]
    row = log.select("seq").distinct().agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                           F.percentile_approx("seq", shares or [1.0]).alias("cuts")).first()
    if row["lo"] is None:
        return []
    ends = sorted({c + 1 for c in row["cuts"] if c < row["hi"]} | {row["hi"] + 1})
    return list(zip([row["lo"], *ends], ends))


def replay_log(spark: SparkSession, log: DataFrame, reservations: DataFrame, resources: DataFrame,
               tribes: DataFrame, bookings: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Replay the whole log in one pass, writing decisions and final bookings below ``out``."""
    result = replay(log, reservations, resources, tribes, bookings).written(f"{out}/fold")
    result.decisions.write.mode("errorifexists").parquet(f"{out}/decisions")
    result.bookings.write.mode("errorifexists").parquet(f"{out}/bookings")
    return spark.read.parquet(f"{out}/decisions"), spark.read.parquet(f"{out}/bookings")


def replay_in_ranges(spark: SparkSession, log: DataFrame, reservations: DataFrame, resources: DataFrame,
                     tribes: DataFrame, bookings: DataFrame, out: str, n_ranges: int = 4) -> tuple[DataFrame, DataFrame]:
    """Replay ``log`` range by range into ``out``; returns (decisions, final bookings) read back."""
    base = id_base_of(bookings)
    lookups = {}
    for name, table in replay_lookups(reservations, resources, tribes, bookings).items():
        table.write.mode("errorifexists").parquet(f"{out}/lookups/{name}")
        lookups[name] = spark.read.schema(table.schema).parquet(f"{out}/lookups/{name}")
    current = bookings
    for i, (lo, hi) in enumerate(seq_ranges(log, n_ranges)):
        part = log.where((F.col("seq") >= lo) & (F.col("seq") < hi))
        result = replay(part, reservations, resources, tribes, current, id_base=base,
                        lookups=lookups).written(f"{out}/fold/range={i}")
        result.decisions.write.mode("errorifexists").parquet(f"{out}/decisions/range={i}")
        result.bookings.write.mode("errorifexists").parquet(f"{out}/bookings/range={i}")
        current = spark.read.parquet(f"{out}/bookings/range={i}")
    decisions = spark.read.parquet(f"{out}/decisions").drop("range")
    return decisions, current
