"""Find lines that repeat an earlier line of the collection, up to a few edits.

A line within k edits of another one of a given length contains at least one of the k + 1
segments that the other line is cut into, near its old place. These segments, with the
line's length, are the keys under which similar lines meet. Lines that met are compared by
a bit-parallel edit distance that keeps to a band of 2k + 1 diagonals.

In a short line a few edits make another word or number, so short lines repeat only lines
that are equal to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.llm import matching
from sprintbook.llm.arrays import WHITE_SPACE, hash_ranges, mix, range_hasher, slices
from sprintbook.llm.cluster import buckets, linked_groups, lookup, ship, staged

EDITS = 2
#: Shorter lines repeat only exact copies.
LEAST_BYTES = 40
_BLOCK = 1 << 20


def split_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number, start and end of each line; lines end at a line feed."""
    feeds = np.flatnonzero(data == 10)
    count = np.diff(np.searchsorted(feeds, bounds)) + 1
    row = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return row, number, np.sort(np.concatenate([bounds[:-1], feeds + 1])), np.sort(np.concatenate([bounds[1:], feeds]))


def segment_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) such that any two lines within ``edits`` edits share a key."""
    hashed, size = range_hasher(data), ends - starts
    lines, keys = [], []
    for less in range(edits + 1):
        other = size - less
        short, longer = other // (edits + 1), other % (edits + 1)
        for k in range(edits + 1):
            length = short + (k >= edits + 1 - longer)
            place = k * short + np.maximum(0, k - (edits + 1 - longer))
            low = np.maximum(np.maximum(place - k, place + less - (edits - k)), 0)
            high = np.minimum(np.minimum(place + k, place + less + (edits - k)), size - length)
            for step in range(2 * edits + 1):
                line = np.flatnonzero((low + step <= high) & (length > 0))
                at = starts[line] + low[line] + step
                lines.append(line)
                keys.append(mix(hashed(at, at + length[line]) + mix((other[line] * (edits + 1) + k).astype(np.uint64))))
    return np.concatenate(lines), np.concatenate(keys)


def _common(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether at most ``edits`` bytes need be inserted, deleted or replaced to turn a into b.

    One integer per number of edits holds the band: bit d + edits is set if a prefix of a
    that is d bytes longer than the prefix of b read so far can be reached.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = _common(a, b)
    a, b = a[same:][::-1], b[same:][::-1]
    same = _common(a, b)
    a, b = a[same:], b[same:]
    if not a or not b:
        return True
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i + edits
    full = (1 << 2 * edits + 1) - 1
    inside = (1 << len(a) + edits + 1) - (1 << edits)
    reach = [sum(1 << edits + d for d in range(e + 1)) for e in range(edits + 1)]
    for j, x in enumerate(b):
        equal = where.get(x, 0) >> j & full
        legal = inside >> j + 1 & full
        before, lower = 0, 0
        for e in range(edits + 1):
            now = reach[e] & equal | before | before >> 1 | lower << 1
            before, lower = reach[e], now & legal
            reach[e] = lower
        if not lower:
            return False
    return bool(reach[edits] >> len(a) - len(b) + edits & 1)


def near_earlier(texts: list[bytes], edits: int) -> list[int]:
    """The lines that are within ``edits`` edits of one that stands before them."""
    size = np.array([len(x) for x in texts])
    counts = np.stack([np.bincount(np.frombuffer(x, np.uint8) & 31, minlength=32) for x in texts]).astype(np.int32)
    out = []
    for j in range(1, len(texts)):
        maybe = np.flatnonzero(np.abs(size[:j] - size[j]) <= edits)
        maybe = maybe[np.abs(counts[maybe] - counts[j]).sum(axis=1) <= 2 * edits]
        if any(within(texts[i], texts[j], edits) for i in maybe.tolist()):
            out.append(j)
    return out


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Which lines of each text repeat an earlier line, up to ``edits`` edited bytes.

    Earlier is a line of a smaller key, or of the same text with a smaller number. Lines are
    judged on the input, not on what is left of it. Those under ``least_bytes`` bytes must be
    equal, and if they are blank, they only part paragraphs and never count as repeated. Returns (key, copy bigint, n_lines bigint, repeated
    array<bigint>) for every row: a digest of the text, its number of lines, and the numbers
    of the repeated ones, from 0 and sorted. The digest is Spark's xxhash64. A null text counts as empty and has one empty
    line. Null keys come first. Rows that repeat both key and text get the same result, as if
    they were one. Other columns are not read.
    """
    ship()
    parts = buckets(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    kind = docs.schema["key"].dataType.simpleString()

    def lines(data: np.ndarray, bounds: np.ndarray, short: bool = False):
        row, number, starts, ends = split_lines(data, bounds)
        which = ends - starts >= least_bytes
        if short:
            which |= (ends > starts) & np.logical_or.reduceat(np.append(~WHITE_SPACE[data], False), starts)
        row, number, starts, ends = row[which], number[which], starts[which], ends[which]
        return row, number, starts, ends, hash_ranges(data, starts, ends).view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1)):
                row, number, _, _, digest = lines(data, bounds, short=True)
                at = pa.array(np.searchsorted(row, np.arange(end - start + 1)), pa.int32())
                yield pa.record_batch([
                    batch.column(0).slice(start, end - start), batch.column(2).slice(start, end - start),
                    pa.array(np.diff(np.searchsorted(np.flatnonzero(data == 10), bounds)) + 1),
                    pa.ListArray.from_arrays(at, pa.array(number)), pa.ListArray.from_arrays(at, pa.array(digest))],
                    names=["key", "copy", "n_lines", "numbers", "digests"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                _, _, starts, ends, digest = lines(data, bounds)
                _, once = np.unique(digest, return_index=True)
                once.sort()
                starts, ends, digest, i = starts[once], ends[once], digest[once], 0
                while i < len(starts):
                    j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
                    line, values = segment_keys(data[starts[i]:ends[j - 1]], starts[i:j] - starts[i], ends[i:j] - starts[i], edits)
                    yield from matching.keyed(values, digest[i:j][line], parts)
                    i = j

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                _, _, starts, ends, digest = lines(data, bounds)
                _, once = np.unique(digest, return_index=True)
                yield pa.record_batch([pa.array(digest[once]), pa.array([data[starts[i]:ends[i]].tobytes() for i in once.tolist()], pa.binary())],
                                      names=["digest", "line"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in matching.cells(batches):
            digest, once = np.unique(cell.column(1).to_numpy(), return_index=True)
            once.sort()
            texts = cell.column(2).to_pylist()
            late = near_earlier([texts[i] for i in once.tolist()], edits)
            yield pa.record_batch([pa.array(cell.column(1).to_numpy()[once[late]] if late else np.zeros(0, np.int64))], names=["late"])

    described = staged(docs.mapInArrow(describe, f"key {kind}, copy bigint, n_lines bigint, numbers array<bigint>, digests array<bigint>"), "lines")
    places = described.select("key", "copy", F.explode(F.arrays_zip("numbers", "digests")).alias("line")).select(
        F.struct("key", "copy", F.col("line.numbers").alias("number")).alias("place"), F.col("line.digests").alias("digest"))
    first = staged(places.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("times")), "first")
    met = linked_groups(matching.links(docs.select("text").mapInArrow(keys, matching.KEYED)))
    members = (lookup(met.join(first, met["member"] == first["digest"]).select("digest", "smallest", "first"), "met", 5)
               .join(docs.select("text").mapInArrow(contents, "digest bigint, line binary"), "digest"))
    dealt = matching.by_cell(matching.in_blocks(members, "smallest", "digest"), "first").select("cell", "digest", "line")
    late = dealt.mapInArrow(verify, "late bigint").distinct()
    marked = first.join(late, first["digest"] == late["late"], "left").where("times > 1 or late is not null").select("digest", "first", "late")
    repeated = places.join(marked, "digest").where("late is not null or place != first").select(
        F.xxhash64("place.key", "place.copy").alias("row"), "place.number").distinct()
    repeated = repeated.groupBy("row").agg(F.array_sort(F.collect_list("number")).alias("repeated"))
    return described.withColumn("row", F.xxhash64("key", "copy")).join(repeated, "row", "left").select(
        F.col("key").alias(key), "copy", "n_lines", F.coalesce("repeated", F.array().cast("array<bigint>")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``docs`` with repeated lines cut from the texts; every row and column stays.

    A text of which nothing repeats is unchanged, null included.
    """
    found = repeated_lines(docs, key, text, edits, least_bytes).where(F.size("repeated") > 0).select(
        F.col(key).alias("key"), "copy", "repeated").distinct()
    found = lookup(found, "repeated", F.size("repeated") + 2).alias("found")
    whole = docs.alias("docs")
    joined = whole.join(found, F.col(f"docs.{key}").eqNullSafe(F.col("found.key")) & (F.xxhash64(f"docs.{text}") == F.col("found.copy")), "left")
    kept = F.filter(F.split(f"docs.{text}", "\n", -1), lambda _, i: ~F.array_contains("found.repeated", i.cast("bigint")))
    cut = F.when(F.col("found.copy").isNull(), F.col(f"docs.{text}")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[cut.alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns])
