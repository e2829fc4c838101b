"""Remove long strings that occur more than once anywhere in the collection.

Each batch of texts gets a sorted array of suffixes, which is scanned against the arrays of
earlier batches; arrays of equal size are merged, so there are few of them and each suffix
is merged a logarithmic number of times. To keep the arrays small they hold only suffixes
that begin at places chosen by the text itself: in every window, where the hash of the next
bytes is smallest. Equal windows choose the same place, so no long match is missed. The
arrays are ordered by a digest of the suffix's first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.llm.arrays import CODES, covered, mix, range_hasher, slices, window_hashes
from sprintbook.llm.cluster import buckets, ship
from sprintbook.llm.matching import at_home, joined, sent_home
from sprintbook.llm.passages import _batch, _packed, _part

#: Bytes of a suffix that its place in the order depends on.
LEADING = 128
_BLOCK = 1 << 19


class Levels:
    """Sorted arrays of keys whose sizes at least double from one to the next.

    Each key carries a mark that says whether it has come more than once.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> None:
        """Sort a new batch, scan it against every level, and merge levels of equal size."""
        keys, count = np.unique(keys, return_counts=True)
        again = count > 1
        for old, marks in self.levels:
            at = np.minimum(np.searchsorted(old, keys), len(old) - 1)
            same = old[at] == keys
            again |= same
            marks[at[same]] = True
        if len(keys):
            self.levels.append((keys, again))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            keys, first = np.unique(np.concatenate([a, b]), return_index=True)
            self.levels.append((keys, np.concatenate([x, y])[first]))

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Which of these keys have come more than once."""
        out = np.zeros(len(keys), bool)
        for old, marks in self.levels:
            at = np.minimum(np.searchsorted(old, keys), len(old) - 1)
            out |= (old[at] == keys) & marks[at]
        return out


def runs(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same suffix: text, first window, windows, digests.

    The first digest is of the suffix's leading bytes, the second of all bytes in the run.
    """
    out = []
    span = width - LEADING + 1
    for low in range(0, max(len(data) - width + 1, 0), _BLOCK):
        part = data[low:low + _BLOCK + width - 1]
        lead = window_hashes(CODES[part], LEADING)
        best = lead & ~np.uint64((1 << 20) - 1) | np.arange(len(lead), dtype=np.uint64)
        size = 1
        while size < span:
            step = min(size, span - size)
            best = np.minimum(best[:-step], best[step:])
            size += step
        chosen = (best & np.uint64((1 << 20) - 1)).astype(np.int64)
        row = np.searchsorted(bounds, np.arange(low, low + len(chosen)), "right") - 1
        whole = np.arange(low, low + len(chosen)) + width <= bounds[row + 1]
        new = whole & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])])
        first = np.flatnonzero(new)
        number = np.cumsum(new)[whole]
        count = np.bincount(number, minlength=len(first) + 1)[1:]
        hashed = range_hasher(part)
        out.append((row[first], first + low - bounds[row[first]], count, lead[chosen[first]],
                    mix(hashed(first, first + count + width - 1) + count.astype(np.uint64))))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))


def without_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which occurs more than once.

    Texts are UTF-8 bytes. All occurrences are cut, the first one too; they may overlap and
    may lie in the same text, but not across texts. Strings are judged on the input. Returns
    (key, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary) for every row:
    ``n_spans`` counts maximal runs of removed bytes. A null text is empty. A repeated row is
    a second occurrence of its text, whatever its key. Other columns are not read.
    """
    ship()
    parts = buckets(docs.sparkSession)
    kind = docs.select(key).schema[0].dataType.simpleString()
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, _, data, bounds in slices(batch.column(1)):
                row, first, count, lead, whole = runs(data, bounds, width)
                part = _part(mix(lead), parts)  # chosen hashes are small ones, so their high bits tell little
                order = np.argsort(part, kind="stable")
                yield _batch(_packed(part[order], parts, lead[order], whole[order], ids[row + start][order], first[order].astype(np.int32), count[order].astype(np.int32)),
                             ["part", "leads", "wholes", "rows", "firsts", "counts"])

    def matched(table: pa.Table) -> pa.Table:
        """Runs that occur as a whole elsewhere, and runs that may do so in part (count below 0)."""
        leading, entire = Levels(), Levels()
        for lead, whole in zip(table.column("leads").to_pylist(), table.column("wholes").to_pylist()):
            leading.add(np.frombuffer(lead, np.uint64))
            entire.add(np.frombuffer(whole, np.uint64))
        lead, whole, rows, first, count = (joined(table, n, t) for n, t in (
            ("leads", np.uint64), ("wholes", np.uint64), ("rows", np.int64), ("firsts", np.int32), ("counts", np.int32)))
        same = entire.repeated(whole)
        partly = np.flatnonzero(leading.repeated(lead) & ~same)
        one = np.flatnonzero(same)
        one = one[np.unique(whole[one], return_index=True)[1]]
        one = one[np.isin(lead[one], lead[partly])]  # stands for all runs equal to it
        which = np.concatenate([np.flatnonzero(same), partly, one])
        sign = np.concatenate([count[same], -count[partly], -count[one]])
        return sent_home(rows[which], parts, firsts=first[which], counts=sign)

    def each_run(part: pa.RecordBatch, at: int, partly: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(part.num_rows), part.column(at).value_lengths().fill_null(0).to_numpy())
        first, count = part.column(at).flatten().to_numpy(), part.column(at + 1).flatten().to_numpy()
        use = (count < 0) == partly
        return owner[use], first[use].astype(np.int64), np.abs(count[use]).astype(np.int64)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1), 1 << 20):
                part = batch.slice(start, end - start)
                owner, first, count = each_run(part, 2, True)
                begin = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                owner = np.repeat(owner, count)
                at = begin + bounds[owner]
                hashes = range_hasher(data)(at, at + width)
                order = np.argsort(_part(hashes, parts), kind="stable")
                yield _batch(_packed(_part(hashes, parts)[order], parts, hashes[order], part.column(0).to_numpy()[owner][order], begin[order].astype(np.int32)),
                             ["part", "hashes", "rows", "firsts"])

    def repeated_windows(table: pa.Table) -> pa.Table:
        seen = Levels()
        for hashes in table.column("hashes").to_pylist():
            seen.add(np.frombuffer(hashes, np.uint64))
        again = seen.repeated(joined(table, "hashes", np.uint64))
        return sent_home(joined(table, "rows", np.int64)[again], parts, singles=joined(table, "firsts", np.int32)[again])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                owner, first, count = each_run(part, 2, False)
                gone = covered(bounds[owner] + first, count + width - 1, len(data))
                singles = part.column(4)
                owner = np.repeat(np.arange(end - start), singles.value_lengths().fill_null(0).to_numpy())
                gone |= covered(bounds[owner] + singles.flatten().to_numpy(), width, len(data))
                edge = np.zeros(len(data) + 1, bool)
                edge[bounds] = True
                begins = gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, begins))
                kept = data[~gone].tobytes()
                left = bounds - removed
                yield pa.record_batch([
                    part.column(0), pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
                    pa.array([kept[a:b] for a, b in zip(left.tolist(), left[1:].tolist())], pa.binary())],
                    names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    found = at_home(docs.select("row", "text").mapInArrow(suffixes, "part int, leads binary, wholes binary, rows binary, firsts binary, counts binary")
                    .groupBy("part").applyInArrow(matched, "home int, rows binary, firsts binary, counts binary"))
    partly = at_home(docs.join(found, "row").where(F.exists("counts", lambda n: n < 0)).select("row", "text", "firsts", "counts")
                     .mapInArrow(windows, "part int, hashes binary, rows binary, firsts binary")
                     .groupBy("part").applyInArrow(repeated_windows, "home int, rows binary, singles binary"))
    return docs.join(found, "row", "left").join(partly, "row", "left").select("key", "text", "firsts", "counts", "singles").mapInArrow(
        cut, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
