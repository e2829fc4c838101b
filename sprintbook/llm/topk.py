"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length, the longest first. For a group and a query, the query's worst
result so far and the lengths give the cosine that a vector must reach. A high cosine lets
one coordinate rule out most vectors; otherwise lengths alone do. What is left is verified
by its exact product.

Queries are first compared with the longest vectors, then written to the shared folder with
their worst result. Each task holds some vectors at a time and reads the queries block by block,
so no task and not the driver ever holds all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.llm.cluster import buckets, opened, ship, staged

#: Components of the vectors that a task holds while it reads all queries once.
HELD_VALUES = 1 << 22
#: Vectors in one length group, and queries in one block.
GROUP_ROWS = 2048
#: From this local cosine on, a coordinate rules out more vectors than it costs to test.
STEEP = 0.6


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null if a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array([[int(x) for x in row] for row in vectors], object).T
    return np.clip(exact, -2**63, 2**63 - 1).astype(np.int64)


class Best:
    """The k best results of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = ids, queries, k
        self.lengths = np.sqrt((queries**2).sum(axis=1))
        self.units = queries / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.abs(self.units).argmax(axis=1) if queries.shape[1] else np.zeros(len(ids), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        self.worst = np.full(len(ids), -np.inf)

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with one group of vectors of similar length."""
        lengths = np.sqrt((vectors**2).sum(axis=1))
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        slack = 1e-6 * (1 + np.abs(self.worst))
        need = np.where(np.isfinite(self.worst), self.worst - slack, -np.inf)
        cosine = np.where(self.lengths * lengths.max() > 0, need / np.maximum(self.lengths * lengths.max(), 1e-300), np.where(need > 0, 2, -1))
        steep = np.flatnonzero((cosine >= STEEP) & (cosine <= 1 + 1e-9))
        for q in steep.tolist():
            a, b = self.units[q, self.focus[q]], units[:, self.focus[q]]
            bound = a * b + np.sqrt(np.maximum((1 - a * a) * (1 - b * b), 0))
            maybe = np.flatnonzero(bound * self.lengths[q] * lengths >= need[q])
            if len(maybe):
                self.keep(q, ids[maybe], _products(self.queries[q:q + 1], vectors[maybe])[0])
        plain = np.flatnonzero(cosine < STEEP)
        if len(plain):
            for q, scores in zip(plain.tolist(), _products(self.queries[plain], vectors)):
                maybe = scores >= self.worst[q]
                if maybe.any():
                    self.keep(q, ids[maybe], scores[maybe])

    def keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.own[q]
        ids, scores = np.concatenate([self.found[q][0], ids[other]]), np.concatenate([self.found[q][1], scores[other]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[q] = ids[best], scores[best]
        if len(best) == self.k:
            self.worst[q] = scores[best[-1]]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and worst results so far, in groups whose vectors have equally many components."""
    for batch in batches:
        sizes = batch.column("v").value_lengths().to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
        for low, high in zip(edges, edges[1:]):
            for at in range(low, high, GROUP_ROWS):
                part = batch.slice(at, min(GROUP_ROWS, high - at))
                yield (part.column("id").to_numpy(), part.column("v").flatten().to_numpy().reshape(part.num_rows, sizes[low]),
                       part.column("worst").to_numpy())


def _stored(files: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The groups of a staged table, read inside a task."""
    for path in files:
        store, name = opened(path)
        with store.open_input_file(name) as file:
            yield from _groups(pq.ParquetFile(file).iter_batches(GROUP_ROWS))


def nearest(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query with every other vector.

    ``queries`` says which rows of ``vectors`` are queries. Components are turned into whole
    numbers first, see ``whole_numbers``. Returns (query_id, rank int, vec_id, score bigint); ties
    go to the smaller id. Vectors that are null or hold null or non-finite components, and rows
    without id, take no part. Only vectors with equally many components are compared. A
    repeated query is answered once, by its smallest vector; repeated vectors are results of their own.
    """
    ship()
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), whole_numbers(F.col(vector), scale).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")).where("v is not null")
    rows = rows.withColumns({"size": F.size("v"), "length": F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)), "worst": F.lit(float("-inf"))})
    by_length = [F.col("size"), F.desc("length"), F.col("id")]
    held = ["id", "v", "worst"]

    place = F.row_number().over(Window.partitionBy("size").orderBy(F.desc("length"), "id"))
    longest = staged(rows.withColumn("place", place).where(F.col("place") <= GROUP_ROWS).select(*held), "longest").inputFiles()

    def against_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, asked, _ in _groups([batch]):
                best = Best(ids, asked, k)
                for others, group, _ in _stored(longest):
                    if group.shape[1] == asked.shape[1]:
                        best.scan(others, group)
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * asked.shape[1], pa.int32()), pa.array(asked.ravel()))
                yield pa.record_batch([pa.array(ids), values, pa.array(best.worst)], names=held)

    asked = rows.where("asks").groupBy("id").agg(F.min("v").alias("v")).withColumns({"size": F.size("v"), "worst": F.lit(float("-inf"))})
    blocks = staged(asked.sortWithinPartitions("size").select(*held).mapInArrow(against_longest, "id bigint, v array<double>, worst double"), "queries").inputFiles()

    def against_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, values = [], 0
        for group in _groups(batches):
            some.append(group[:2])
            values += group[1].size + len(group[0])
            if values >= HELD_VALUES:
                yield from answers(some)
                some, values = [], 0
        if some:
            yield from answers(some)

    def answers(some: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for ids, asked, worst in _stored(blocks):
            best = Best(ids, asked, k)
            best.worst = worst.copy()
            for others, group in some:
                if group.shape[1] == asked.shape[1]:
                    best.scan(others, group)
            owner = np.repeat(ids, [len(x) for x, _ in best.found])
            if len(owner):
                yield pa.record_batch([pa.array(owner), *(pa.array(np.concatenate([x[i] for x in best.found])) for i in (0, 1))], names=["query_id", "vec_id", "score"])

    found = rows.repartitionByRange(buckets(vectors.sparkSession), *by_length).sortWithinPartitions(*by_length).select(*held).mapInArrow(
        against_all, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
