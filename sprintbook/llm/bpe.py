"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sprintbook.llm.cluster import ship

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_RANK_BYTES = 32 << 20
LONG = 1 << 16
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")
_BOUNDARY = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")


class Codec:
    """Encode and decode texts of any length by the ranks in a rank file's bytes."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.split = self._encoding("split", PATTERN)

    def _encoding(self, name: str, pattern: str):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines()) if token}
        return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={})

    @cached_property
    def whole(self):
        """Takes a text as one match; few texts need it."""
        return self._encoding("whole", r"[\s\S]+")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text. Control strings in it are ordinary text."""
        if len(text) <= LONG:
            return self.split.encode_to_numpy(text, disallowed_special=())
        parts = [(self.whole if whole else self.split).encode_to_numpy(piece, disallowed_special=())
                 for piece, whole in pieces(text)]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; they need not be valid UTF-8."""
        return self.split.decode_bytes(ids.tolist())


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text where the split pattern must part it anyway.

    No match of the pattern goes on from a visible character into white space, so the text
    may be cut between the two. A run of thousands of white-space characters is one
    match, up to the last character before visible text; it comes out as (run, True).
    """
    at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from _ordinary(text, at, run.start())
        yield text[run.start():end], True
        at = end
    yield from _ordinary(text, at, len(text))


def _ordinary(text: str, at: int, end: int) -> Iterator[tuple[str, bool]]:
    while at < end:
        cut = _BOUNDARY.search(text, at + LONG, end) if end - at > LONG else None
        to = cut.end() if cut else end
        yield text[at:to], False
        at = to


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file; refuses files too large to send to every task."""
    if os.path.getsize(path) > MOST_RANK_BYTES:
        raise ValueError(f"{path} is larger than {MOST_RANK_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: (key, n_tokens bigint, token_ids binary).

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the form in which
    training data is stored. One row per input row, repeated rows and null keys included;
    a null text counts as empty and has no tokens. Other columns are not read.
    """
    ship()
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [codec.encode(x or "") for x in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array([len(x) for x in ids], pa.int64()),
                                       pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                                      names=[key, "n_tokens", "token_ids"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, token_ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of each text, to rows that hold ``token_ids``."""
    ship()
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    place = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(place).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")
