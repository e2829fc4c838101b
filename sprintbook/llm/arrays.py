"""Split and hash the words of many texts at once, straight from Arrow buffers.

A Spark task receives its rows as Arrow batches; the bytes of all texts of a batch lie in
one buffer. These helpers find and hash words in that buffer with numpy, so no Python
object is made per word. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A random 64-bit code for each byte value.
CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: The same codes with A-Z read as a-z.
LOWER_CODES = CODES[_LOWER]

#: Bytes between words when words are split at ASCII white space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between words when words are letters, digits and everything beyond ASCII.
NOT_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of the texts of a slice: hash, byte range, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the n + 1 bounds between them.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, end row, bytes, bounds."""
    data, bounds = text_bytes(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all of their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        row = np.full(max(n, _BLOCK + 1), base, np.uint64)
        row[0] = 1
        if n > _BLOCK + 1:
            return np.multiply.accumulate(row)
        known[base] = np.multiply.accumulate(row)
    return known[base][:n]


def range_hasher(data: np.ndarray, codes: np.ndarray = CODES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any ranges of these bytes, given their starts and ends."""
    part = codes[data]
    part *= _powers(_BASE, len(part))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
    back = _powers(_INVERSE, len(part) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """Hash of the bytes of each range; ranges are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        out[i:j] = range_hasher(data[low:ends[j - 1]], codes)(starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray, codes: np.ndarray = CODES) -> Words:
    """Find and hash the words of the texts; ``between`` marks bytes that part words."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    here = inside[1:-1]
    starts = np.flatnonzero(here & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(here & (edge[1:] | ~inside[2:])) + 1
    return Words(hash_ranges(data, starts, ends, codes), starts, ends, np.searchsorted(starts, bounds))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` values; windows may cross texts, see ``window_rows``."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    step, size = values.astype(np.uint64, copy=True), 1
    while True:
        if width & size:
            if out is None:
                out = step
            else:
                n = len(values) - done - size + 1
                out = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + step[done:done + n]
            done += size
        if done == width:
            return mix(out[:len(values) - width + 1])
        step = step[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + step[size:]
        size *= 2


def window_rows(first: np.ndarray, width: int) -> np.ndarray:
    """The text of each window of ``width`` words, -1 where it crosses into the next one."""
    total = int(first[-1] - first[0])
    if total < width:
        return np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.where(row[:total - width + 1] == row[width - 1:], row[:total - width + 1], -1)


def covered(starts: np.ndarray, width: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``width`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0
