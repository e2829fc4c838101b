"""Find benchmark passages in documents by multi-pattern search over words.

The patterns are all runs of ten consecutive words of the benchmark items (an item with
fewer words is one pattern). The search is Wu and Manber's, on words instead of characters:
a table of shifts, indexed by the hash of the two words at the end of the search window,
tells how far the window may move on; where the shift is zero, the hash of the window
selects a pattern, and comparing word by word confirms the occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sprintbook.llm.arrays import LOWER_CODES, NOT_WORD, Words, covered, slices, text_bytes, window_hashes, words
from sprintbook.llm.cluster import ship

WINDOW = 10
#: Benchmark text that one pass over the documents searches for.
PASS_BYTES = 16 << 20
_TABLE_BITS = 20
_LANE = 256
_FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
])


class Patterns(NamedTuple):
    """Patterns of one length, sorted by hash, with the items that contain each."""

    length: int
    block: int
    shift: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    owned: np.ndarray


def patterns(texts: list[str | None], window: int = WINDOW) -> list[Patterns]:
    """Search tables for the items' passages, one for each pattern length."""
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    found = words(data, bounds, NOT_WORD, LOWER_CODES)
    count = np.diff(found.first)
    out = []
    for length in np.unique(np.minimum(count[count > 0], window)).tolist():
        items = np.flatnonzero(count >= window) if length == window else np.flatnonzero(count == length)
        sizes = count[items] - length + 1
        starts = np.repeat(found.first[items] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = window_hashes(found.hashes, length)[starts]
        unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([which, np.repeat(items, sizes)], 1), axis=0)
        block = min(2, length)
        shift = np.full(1 << _TABLE_BITS, length - block + 1, np.int64)
        slots = _slots(found.hashes, block)
        for end in range(block, length + 1):
            np.minimum.at(shift, slots[starts[first] + end - block], length - end)
        out.append(Patterns(length, block, shift, unique, found.hashes[starts[first][:, None] + np.arange(length)],
                            np.searchsorted(pairs[:, 0], np.arange(len(unique) + 1)), pairs[:, 1]))
    return out


def _slots(hashes: np.ndarray, block: int) -> np.ndarray:
    return (window_hashes(hashes, block) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def search(hashes: np.ndarray, first: np.ndarray, table: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Places in the words of some texts where a pattern begins, and the pattern."""
    count = np.diff(first) - table.length + 1
    rows = np.flatnonzero(count > 0)
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lanes = -(-count[rows] // _LANE)
    at = np.repeat(first[rows] - (np.cumsum(lanes) - lanes) * _LANE, lanes) + np.arange(lanes.sum()) * _LANE
    end = np.minimum(at + _LANE, np.repeat(first[rows] + count[rows], lanes))
    slots, places = _slots(hashes, table.block), []
    while len(at):
        shift = table.shift[slots[at + table.length - table.block]]
        places.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < end
        at, end = at[going], end[going]
    places = np.concatenate(places)
    if not len(places):
        return places, places
    seen = hashes[places[:, None] + np.arange(table.length)]
    which = np.minimum(np.searchsorted(table.hashes, window_hashes(seen.ravel(), table.length)[::table.length]), len(table.hashes) - 1)
    same = (table.words[which] == seen).all(axis=1)
    return places[same], which[same]


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list]:
    """The benchmark's items in blocks of bounded size."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = int(total // PASS_BYTES) + 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        yield part.collect()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Where each document repeats a benchmark passage.

    Returns (key, n_words bigint, hits array<struct<start,end>>, items array<string>) for
    every row of ``docs``: the number of words, the word ranges that passages cover (merged,
    end exclusive) and the ids of the items whose passages occur. A null or wordless text
    has no words and no hits. Items without words match nothing; a repeated item counts
    once; an item without an id marks words but is not listed. A benchmark too large for
    one pass is searched in blocks, each against all documents.
    """
    ship()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    passes = 0
    for block in _passes(benchmark, item, item_text):
        found = found.mapInArrow(_searcher(docs, block, window, f"pass{passes}"),
                                 StructType([*found.schema.fields, StructField(f"pass{passes}", _FOUND)]))
        passes += 1
    if passes == 1:
        return found.select(F.col("key").alias(key), "pass0.*")
    every = [f"pass{k}" for k in range(passes)]
    return found.select(
        F.col("key").alias(key), "pass0.n_words",
        _merged(F.array_sort(F.flatten(F.array(*[f"{x}.hits" for x in every])))).alias("hits"),
        F.array_distinct(F.flatten(F.array(*[f"{x}.items" for x in every]))).alias("items"))


def _merged(ranges: Column) -> Column:
    """Join ranges that overlap or touch; they come sorted."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < x["start"])
        return F.when(apart, F.array_append(done, x)).otherwise(
            F.array_append(F.slice(done, 1, F.size(done) - 1), longer))

    return F.aggregate(ranges, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def _searcher(docs: DataFrame, block: list, window: int, name: str):
    ids = [x["item"] for x in block]
    tables = docs.sparkSession.sparkContext.broadcast([*map(tuple, patterns([x["text"] for x in block], window))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Patterns(*x) for x in tables.value]
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1)):
                found = pa.StructArray.from_arrays(_hits(data, bounds, searched, ids), ["n_words", "hits", "items"])
                part = batch.slice(row, end - row)
                yield pa.record_batch([*part.columns, found], names=[*part.schema.names, name])

    return run


def _hits(data: np.ndarray, bounds: np.ndarray, tables: list[Patterns], ids: list[str | None]) -> tuple[pa.Array, pa.Array, pa.Array]:
    found = words(data, bounds, NOT_WORD, LOWER_CODES)
    hit = np.zeros(len(found.hashes) + 2, bool)
    owners = [np.zeros((0, 2), np.int64)]
    for table in tables:
        places, which = search(found.hashes, found.first, table)
        hit[1:-1] |= covered(places, table.length, len(found.hashes))
        rows = np.searchsorted(found.first, places, "right") - 1
        pairs = np.unique(np.stack([rows, which], 1), axis=0)
        sizes = table.owners[pairs[:, 1] + 1] - table.owners[pairs[:, 1]]
        at = np.repeat(table.owners[pairs[:, 1]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owners.append(np.stack([np.repeat(pairs[:, 0], sizes), table.owned[at]], 1))
    owners = np.unique(np.concatenate(owners), axis=0)
    named = sorted({(int(r), ids[i]) for r, i in owners if ids[i] is not None})
    edge = np.zeros(len(hit), bool)
    edge[found.first + 1] = True
    starts = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[1:-1]))
    ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[2:])) + 1
    rows = np.searchsorted(found.first, starts, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts - found.first[rows]), pa.array(ends - found.first[rows])], ["start", "end"])
    texts = np.arange(len(bounds))
    return (pa.array(np.diff(found.first), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, texts), pa.int32()), spans),
            pa.ListArray.from_arrays(pa.array(np.searchsorted([r for r, _ in named], texts), pa.int32()),
                                     pa.array([i for _, i in named], pa.string())))


def _whole_lines(data: np.ndarray, found: Words, places: np.ndarray, length: int) -> np.ndarray:
    """Those places where the ``length`` words from there on are all words of one or more lines."""
    line = np.searchsorted(np.flatnonzero(data == 10), found.starts)
    edge = np.ones(len(line) + 1, bool)
    edge[1:-1] = line[1:] != line[:-1]
    edge[found.first] = True
    return places[edge[places] & edge[places + length]]


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark passage, with all their columns.

    An item of fewer than ``window`` words, such as "Yes", also occurs by chance. It counts
    only where it makes up whole lines of a text.
    """
    ship()
    place = docs.columns.index(text)
    for block in _passes(benchmark, "item_id", "text"):
        tables = docs.sparkSession.sparkContext.broadcast([*map(tuple, patterns([x["text"] for x in block], window))])

        def run(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            searched = [Patterns(*x) for x in tables.value]
            for batch in batches:
                for row, end, data, bounds in slices(batch.column(place)):
                    found = words(data, bounds, NOT_WORD, LOWER_CODES)
                    keep = np.ones(end - row, bool)
                    for table in searched:
                        places = search(found.hashes, found.first, table)[0]
                        if table.length < window:
                            places = _whole_lines(data, found, places, table.length)
                        keep[np.searchsorted(found.first, places, "right") - 1] = False
                    yield batch.slice(row, end - row).filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
