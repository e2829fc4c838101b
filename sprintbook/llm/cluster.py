"""Steps that the text operators share: shipping code, staged tables, linked groups."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.session import new_work_dir


#: Up to this many links are joined in one task, which takes a few dozen MB; more are first
#: contracted by all tasks together.
ONE_TASK_LINKS = 1_000_000


#: Lookup tables up to this size, in values, are sent to every executor; larger ones are shuffled.
BROADCAST_VALUES = 1_000_000


def ship() -> None:
    """Send this subpackage's functions along with the tasks that call them."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Executors may be lost at any time afterwards without recomputing ``df``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that a path in the shared folder lies in, and its name there, for use inside tasks."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def lookup(df: DataFrame, name: str, values: Column | int = 1) -> DataFrame:
    """A staged table to join large rows with, broadcast if its size, now known, allows it.

    ``values`` says how many values a row holds. Joining a small table this way spares the
    shuffle of all texts.
    """
    table = staged(df, name)
    size = table.agg(F.sum(values if isinstance(values, Column) else F.lit(values))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_VALUES else table


def buckets(spark: SparkSession) -> int:
    """Number of parts a shuffle is dealt to; set it in proportion to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every linked value at the smallest one it is connected to."""
    links = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()], 1) for b in batches if b.num_rows]
    if links:
        names, ends = np.unique(np.concatenate(links), return_inverse=True)
        a, b = ends.reshape(-1, 2).T
        low = np.arange(len(names))
        while (low[a] != low[b]).any():
            top, least = np.maximum(low[a], low[b]), np.minimum(low[a], low[b])
            np.minimum.at(low, top, least)
            while (low[low] != low).any():
                low = low[low]
        other = low != np.arange(len(names))
        yield pa.record_batch([pa.array(names[other]), pa.array(names[low[other]])], names=["a", "b"])


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each linked value.

    ``links`` has two bigint columns a and b. Returns (member, smallest) for every value that
    occurs in a link. Each round points every value at the smallest neighbour of its
    neighbours, so the number of rounds grows with the logarithm of the longest chain.
    Rounds are written to the shared folder; nothing is gathered on the driver.
    """
    ship()

    def both(df: DataFrame) -> DataFrame:
        ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                       F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
        return df.select(F.explode(ends).alias("e")).select("e.u", "e.v")

    def star(df: DataFrame, large: bool) -> DataFrame:
        pairs = both(df) if large else df.select(
            F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        joined = pairs.join(least, "u")
        if large:
            out = joined.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        else:
            out = joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("low").alias("b"))
        return out.where("a != b").distinct()

    current = staged(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if 0 < state[0] <= ONE_TASK_LINKS:
            current = current.repartition(1).mapInArrow(_joined, "a bigint, b bigint")
            break
        if state == before or not state[0]:
            break
        before = state
        current = staged(star(star(current, True), False), "links")
    return current.select(F.col("a").alias("member"), F.col("b").alias("smallest")).unionByName(
        current.select(F.col("b").alias("member"), F.col("b").alias("smallest")).distinct())
