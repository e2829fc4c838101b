"""Find rows that share a key among very many keys, and compare the rows that do.

Similarity joins give each text several keys such that similar texts share one. Tasks send
these keys packed in arrays, one array per part of the key space and slice of texts. Rows
that share a key are linked to the smallest of them, so a key that a third of all rows
share costs one link per row and, per slice, one entry in the shuffle. Linked rows form
candidate groups; a large group is compared in blocks, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintbook.llm.arrays import mix

#: Rows of a candidate group that one task compares with as many others, and their bytes.
BLOCK_ROWS = 4096
BLOCK_BYTES = 16 << 20
COUNTED = "part int, keys binary, ids binary, shared binary, known binary"
KEYED = "part int, keys binary, ids binary, links binary"


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of the key space; it grows with the key, so sorted keys lie in order of parts."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest id of each, and links from the other ids to it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    hub = np.repeat(ids[first], np.diff(np.append(first, len(keys))))
    links = np.stack([ids, hub], 1)[ids != hub]
    return keys[first], ids[first], np.unique(links, axis=0) if len(links) else links


def keyed(keys: np.ndarray, ids: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``KEYED`` for one slice of texts; ids are non-negative or negative int64."""
    keys, ids, links = _stars(keys, ids.astype(np.int64))
    part = part_of(keys, parts)
    at = np.searchsorted(part, np.arange(parts + 1))
    full = np.flatnonzero(np.diff(at))
    order = [np.argsort(ids[at[k]:at[k + 1]], kind="stable") + at[k] for k in full]  # equal ids side by side pack well
    rows = [(int(k), keys[o].tobytes(), ids[o].tobytes(), b"") for k, o in zip(full, order)]
    if len(links):
        rows.append((int(links[0, 0]) % parts, b"", b"", links.tobytes()))
    yield pa.record_batch([pa.array(list(x), t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))] if rows else
                          [pa.array([], t) for t in (pa.int32(), *[pa.binary()] * 3)], names=["part", "keys", "ids", "links"])


def links(rows: DataFrame) -> DataFrame:
    """Links (a, b) that join all ids which share a key, from rows of ``KEYED``."""
    def run(table: pa.Table) -> pa.Table:
        keys, ids, known = (np.frombuffer(b"".join(table.column(k).to_pylist()), t) for k, t in (("keys", np.uint64), ("ids", np.int64), ("links", np.int64)))
        found = np.concatenate([_stars(keys, ids)[2].reshape(-1, 2), known.reshape(-1, 2)])
        found = np.unique(found, axis=0) if len(found) else found
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return rows.groupBy("part").applyInArrow(run, "a bigint, b bigint")


def keyed_once(keys: np.ndarray, ids: np.ndarray, names: np.ndarray, need: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``COUNTED`` for one slice of texts, to find the ids that share enough keys.

    ``names`` lists the different ids, ``need`` how many keys each must share. A key that
    several ids of the slice have is counted here and sent on once.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    alone = new & np.append(new[1:], True) if len(keys) else new
    many = keys[new & ~alone]
    shared, count = np.unique(ids[~alone], return_counts=True)
    keys, ids = keys[alone], ids[alone]
    at, more = (np.searchsorted(part_of(x, parts), np.arange(parts + 1)) for x in (keys, many))
    rows = []
    for k in range(parts):
        o = np.argsort(ids[at[k]:at[k + 1]], kind="stable") + at[k]  # equal ids side by side pack well
        if len(o) or more[k] < more[k + 1]:
            rows.append((k, keys[o].tobytes(), ids[o].tobytes(), many[more[k]:more[k + 1]].tobytes(), b""))
    counts = np.zeros(len(names), np.int64)
    place = np.argsort(names)
    counts[place[np.searchsorted(names, shared, sorter=place)]] = count
    if len(names):
        rows.append((int(names[0]) % parts, b"", b"", b"", np.stack([names, counts, need], 1).tobytes()))
    yield pa.record_batch([pa.array(list(x), pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows))] if rows else
                          [pa.array([], pa.binary() if i else pa.int32()) for i in range(5)], names=["part", "keys", "ids", "shared", "known"])


def often_shared(rows: DataFrame) -> DataFrame:
    """The ids (digest) that share as many keys with others as they need, from rows of ``COUNTED``."""
    def run(table: pa.Table) -> pa.Table:
        keys, ids, shared, known = (joined(table, k, t) for k, t in (("keys", np.uint64), ("ids", np.int64), ("shared", np.uint64), ("known", np.int64)))
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        again = np.zeros(len(keys), bool)
        if len(keys):
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            first = np.flatnonzero(new)
            span = np.diff(np.append(first, len(keys)))
            again = np.repeat(np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first), span)
            again |= np.repeat(np.isin(keys[first], shared), span)
            again &= new | np.concatenate([[True], ids[1:] != ids[:-1]])
        name, count = np.unique(ids[again], return_counts=True)
        known = known.reshape(-1, 3)
        return pa.table({"digest": np.concatenate([name, known[:, 0]]), "n": np.concatenate([count, known[:, 1]]),
                         "need": pa.array(np.concatenate([np.zeros(len(name), np.int64), known[:, 2]]))})

    counts = rows.groupBy("part").applyInArrow(run, "digest bigint, n bigint, need bigint")
    return counts.groupBy("digest").agg(F.sum("n").alias("n"), F.max("need").alias("need")).where("n >= need").select("digest")


def in_blocks(members: DataFrame, group: str, row: str, block_rows: int = BLOCK_ROWS, size: str | None = None) -> DataFrame:
    """Deal groups to tasks so that any two rows of a group meet in at least one.

    Adds ``cell``. A group of up to ``block_rows`` rows is one cell. A larger one is cut into
    blocks, and each pair of blocks is a cell, so no task holds more than two blocks. If
    ``size`` names a column with the bytes of a row, blocks are bounded by bytes too.
    """
    blocks = F.ceil(F.count("*") / block_rows)
    if size:
        blocks = F.greatest(blocks, F.ceil(F.sum(size) / BLOCK_BYTES))
    sizes = members.groupBy(group).agg(blocks.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(row), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(sizes, group).withColumn("own", own).withColumn("other", other)
            .withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other", "blocks"))


def by_cell(df: DataFrame, *order: str | Column) -> DataFrame:
    """Bring the rows of each cell together in one task, in the given order."""
    return df.repartition("cell").sortWithinPartitions("cell", *order)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        if held and held[-1].column(0)[0].as_py() != cell[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(cell):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Disjoint sets of the numbers below n."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j

    def roots(self) -> np.ndarray:
        while True:
            above = self.up[self.up]
            if (above == self.up).all():
                return above
            self.up = above


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All numbers that the rows hold packed in a binary column."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def sent_home(rows: np.ndarray, parts: int, **values: np.ndarray) -> pa.Table:
    """Findings about rows, packed by the part of the rows that each belongs to."""
    home = (mix(rows.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((rows, home))
    at = np.searchsorted(home[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(at)).tolist()
    columns = {"home": pa.array(full, pa.int32())}
    for name, column in {"rows": rows, **{k: v.astype(np.int32) for k, v in values.items()}}.items():
        column = column[order]
        columns[name] = pa.array([column[at[k]:at[k + 1]].tobytes() for k in full], pa.binary())
    return pa.table(columns)


def at_home(found: DataFrame) -> DataFrame:
    """One row per row that something was found about: (row, and each finding as array<int>)."""
    names = [x for x in found.columns if x not in ("home", "rows")]

    def run(table: pa.Table) -> pa.Table:
        rows = joined(table, "rows", np.int64)
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(rows[order]) != 0])) if len(rows) else np.zeros(0, np.int64)
        at = pa.array(np.append(first, len(rows)), pa.int32())
        return pa.table({"row": rows[order][first], **{n: pa.ListArray.from_arrays(at, pa.array(joined(table, n, np.int32)[order])) for n in names}})

    return found.groupBy("home").applyInArrow(run, ", ".join(["row bigint", *(f"{n} array<int>" for n in names)]))
