"""Remove passages that already stand earlier in the collection.

A passage of w words contains at least one whole block of w / 2 words if texts are cut into
such blocks from their start. Only these blocks are indexed; the words of every text, as
rolling windows of a block's length, probe the index. Around the blocks that something else
repeats, whole passages are compared, which extends the hits to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.llm.arrays import WHITE_SPACE, Words, covered, slices, window_hashes, window_rows, words
from sprintbook.llm.cluster import buckets, ship
from sprintbook.llm.matching import at_home, joined, sent_home

_NONE = np.iinfo(np.int64).min


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of the key space; it grows with the hash, so sorted hashes lie in order of parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _packed(part: np.ndarray, parts: int, *columns: np.ndarray) -> list[tuple]:
    """For each part that has rows: its number and its share of each column; ``part`` is sorted."""
    at = np.searchsorted(part, np.arange(parts + 1))
    return [(k, *[c[at[k]:at[k + 1]].tobytes() for c in columns]) for k in np.flatnonzero(np.diff(at)).tolist()]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(list(x), pa.int32() if k == 0 else pa.binary()) for k, x in enumerate(columns)], names=names)


def _kept(data: np.ndarray, found: Words, gone: np.ndarray) -> pa.Array:
    """The words of each text that are not gone, joined by single spaces."""
    keep = np.flatnonzero(~gone)
    size = found.ends[keep] - found.starts[keep] + 1
    to = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(found.starts[keep] - to[:-1], size) + np.arange(to[-1])
    out = np.append(data, np.uint8(32))[np.minimum(source, len(data))]
    out[to[1:] - 1] = 32
    bounds = to[np.searchsorted(keep, found.first)]
    whole = out.tobytes()
    return pa.array([whole[a:max(a, b - 1)].decode() for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.string())


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """Cut every word that lies in a run of ``width`` words which also begins earlier.

    Earlier is in a text with a smaller key, or at an earlier word of the same text; runs are
    judged on the input. Words are parted by ASCII white space and compared as they are.
    Returns (key, n_words bigint, n_removed bigint, kept string) for every row, ``kept`` being
    the remaining words joined by single spaces. A null text has no words. Null keys come
    first; among different texts with equal keys the order is fixed but arbitrary; rows that
    repeat key and text count as one and get the same result. Other columns are not read.
    """
    ship()
    parts, block = buckets(docs.sparkSession), width // 2
    kind = docs.select(key).schema[0].dataType.simpleString()
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1)):
                found = words(data, bounds, WHITE_SPACE)
                row, hashes = window_rows(found.first, block), window_hashes(found.hashes, block)
                place = np.flatnonzero(row >= 0)
                number = place - found.first[row[place]]
                seen = np.sort(hashes[place])
                third = np.concatenate([np.zeros(min(2, len(seen)), bool), seen[2:] == seen[:-2]])
                seen = seen[~third]
                out = [(k, x, b"", b"", b"") for k, x in _packed(_part(seen, parts), parts, seen.astype(np.uint32))]
                whole = number % block == 0
                place, number = place[whole], number[whole] // block
                part = _part(hashes[place], parts)
                order = np.argsort(part, kind="stable")
                ids = batch.column(0).slice(start, end - start).to_numpy()
                out += [(k, b"", *x) for k, *x in _packed(part[order], parts, hashes[place][order].astype(np.uint32), ids[row[place]][order], number[order].astype(np.int32))]
                yield _batch(out, ["part", "seen", "blocks", "rows", "numbers"])

    def repeated_blocks(table: pa.Table) -> pa.Table:
        seen, blocks = np.sort(joined(table, "seen", np.uint32)), joined(table, "blocks", np.uint32)
        order = np.argsort(blocks)
        twice = np.empty(len(blocks), bool)
        twice[order] = np.searchsorted(seen, blocks[order], "right") - np.searchsorted(seen, blocks[order]) > 1
        return sent_home(joined(table, "rows", np.int64)[twice], parts, blocks=joined(table, "numbers", np.int32)[twice])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(2)):
                found = words(data, bounds, WHITE_SPACE)
                part = batch.slice(start, end - start)
                blocks = part.column(3)
                owner = np.repeat(np.arange(end - start), blocks.value_lengths().to_numpy())
                first = found.first[owner] + blocks.flatten().to_numpy() * block
                # Passages around a block begin up to width - block words before it.
                near = covered(first, width - block + 1, len(found.hashes) + width)[width - block:]
                row = window_rows(found.first, width)
                place = np.flatnonzero(near[:len(row)] & (row >= 0))
                row, hashes = row[place], window_hashes(found.hashes, width)[place] if len(place) else np.zeros(0, np.uint64)
                ids = part.column(0).to_numpy()[row]
                keys = part.column(1).fill_null(_NONE).to_numpy()[row]
                yield _batch(_first_and_later(hashes, keys, ids, (place - found.first[row]).astype(np.int32), parts), ["part", "hashes", "keys", "rows", "places", "later"])

    def later_passages(table: pa.Table) -> pa.Table:
        hashes, keys, rows, places = (joined(table, n, t) for n, t in (("hashes", np.uint64), ("keys", np.int64), ("rows", np.int64), ("places", np.int32)))
        order, later = _later(hashes, keys, rows, places)
        known = joined(table, "later", np.int64).reshape(-1, 2)
        return sent_home(np.concatenate([rows[order][later], known[:, 0]]), parts, places=np.concatenate([places[order][later], known[:, 1]]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1)):
                found = words(data, bounds, WHITE_SPACE)
                places = batch.column(2).slice(start, end - start)
                owner = np.repeat(np.arange(end - start), places.value_lengths().fill_null(0).to_numpy())
                gone = covered(found.first[owner] + places.flatten().to_numpy(), width, len(found.hashes))
                count = np.concatenate([[0], np.cumsum(gone)])
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(np.diff(found.first), pa.int64()),
                                       pa.array(np.diff(count[found.first]), pa.int64()), _kept(data, found, gone)], names=[key, "n_words", "n_removed", "kept"])

    blocks = at_home(docs.select("row", "text").mapInArrow(probes, "part int, seen binary, blocks binary, rows binary, numbers binary")
                     .groupBy("part").applyInArrow(repeated_blocks, "home int, rows binary, blocks binary"))
    places = at_home(docs.join(blocks, "row").select("row", "key", "text", "blocks")
                     .mapInArrow(passages, "part int, hashes binary, keys binary, rows binary, places binary, later binary")
                     .groupBy("part").applyInArrow(later_passages, "home int, rows binary, places binary"))
    return docs.join(places, "row", "left").select("key", "text", "places").mapInArrow(
        cut, f"`{key}` {kind}, n_words bigint, n_removed bigint, kept string")


def _later(hashes: np.ndarray, keys: np.ndarray, rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the passages, and which in it have an equal one that begins earlier."""
    order = np.lexsort((places, rows, keys, hashes))
    if not len(order):
        return order, np.zeros(0, bool)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    first = order[np.repeat(first, np.diff(np.append(first, len(order))))]
    return order, (keys[order] != keys[first]) | (rows[order] != rows[first]) | (places[order] != places[first])


def _first_and_later(hashes: np.ndarray, keys: np.ndarray, ids: np.ndarray, places: np.ndarray, parts: int) -> list[tuple]:
    """Of equal passages in one slice only the first is sent on to be compared; later ones are settled."""
    order, later = _later(hashes, keys, ids, places)
    first = order[~later]
    first = first[np.lexsort((first, _part(hashes[first], parts)))]
    out = [(*x, b"") for x in _packed(_part(hashes[first], parts), parts, hashes[first], keys[first], ids[first], places[first])]
    if later.any():
        later = order[later]
        later.sort()
        out += [(k, b"", b"", b"", b"", x) for k, x in _packed(np.sort(ids[later] % parts), parts, np.stack([ids[later], places[later].astype(np.int64)], 1)[np.argsort(ids[later] % parts, kind="stable")])]
    return out
