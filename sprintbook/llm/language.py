"""Tell the language of texts by the short letter sequences that occur in them.

Texts are compared by a string kernel: the number of different sequences of one to four
letters that both contain, over the geometric mean of their own numbers. A ridge regression
for each language against the rest is learned in the space that a few landmark texts span
(the Nyström method). Since the kernel is an inner product of presence vectors, landmarks and
regression multiply out to one weight per sequence and language, and many texts are scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.llm.arrays import mix, slices
from sprintbook.llm.cluster import ship

#: Longest letter sequences.
LONGEST = 4
#: Sequences are hashed to this many features.
FEATURES = 1 << 16
#: Texts to learn from: of each language, and of all together. The most evenly shared ones are taken.
MOST_OF_LANGUAGE, MOST_TEXTS = 400, 2000
#: Landmark texts.
LANDMARKS = 256
#: Strength of the regression's penalty.
PENALTY = 1e-2
#: Name for the language of a text without letters.
UNKNOWN = "und"
_ROWS = 64
_SLICE_BYTES = 1 << 20


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def letter_table() -> np.ndarray:
    """The small form of each code point that is a letter, 0 for all others."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(len(out)):
        if (x := chr(i)).isalpha():
            out[i] = ord(small) if len(small := x.lower()) == 1 else i
    return out


def presence(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Which sequences occur in each text, some texts at a time: (first row, rows x features, has letters).

    ``letters`` is the ``letter_table``. Whatever is not a letter parts words; sequences may begin or end with the gap between two words.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(before[bounds]))
    letter = letters[points]
    new = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    keep = (letter > 0) | np.concatenate([[True], letter[:-1] > 0])[:len(letter)] | new
    row, letter = row[keep], letter[keep].astype(np.uint64)
    at = np.searchsorted(row, np.arange(0, len(bounds) - 1 + _ROWS, _ROWS))
    for k in range(len(at) - 1):
        first, own, part = k * _ROWS, row[at[k]:at[k + 1]], letter[at[k]:at[k + 1]]
        rows = min(_ROWS, len(bounds) - 1 - first)
        found, code = np.zeros(rows * FEATURES, np.float32), np.zeros(len(part), np.uint64)
        for n in range(1, min(LONGEST, len(part)) + 1):
            code = code[:len(part) - n + 1] * np.uint64(0x110000) + part[n - 1:]
            place = (mix(code + np.uint64(n)) % np.uint64(FEATURES)).astype(np.int64) + (own[:len(code)] - first) * FEATURES
            found[place[own[:len(code)] == own[n - 1:]]] = 1
        speaks = np.bincount(own[part > 0] - first, minlength=rows) > 0
        yield first, found.reshape(rows, FEATURES), speaks


def _regression(sets: np.ndarray, language: np.ndarray, languages: int) -> np.ndarray:
    """Weights (features x languages) from packed presence vectors and the language of each."""
    def unit(rows: np.ndarray) -> np.ndarray:
        x = np.unpackbits(rows, axis=1).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    marks = unit(sets[:LANDMARKS])
    near = np.concatenate([unit(sets[i:i + _ROWS]) @ marks.T for i in range(0, len(sets), _ROWS)]).astype(float)
    values, vectors = np.linalg.eigh(near[:len(marks)])
    use = values > 1e-6 * values[-1]
    root = vectors[:, use] / np.sqrt(values[use])
    x = near @ root
    share = 1 / np.bincount(language, minlength=languages)[language]
    right = np.eye(languages)[language]
    found = np.linalg.solve((x * share[:, None]).T @ x + PENALTY * np.eye(x.shape[1]), (x * share[:, None]).T @ right)
    return (marks.T @ (root @ found)).astype(np.float32)


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> Model:
    """Learn to tell the languages that ``docs`` names.

    At most ``MOST_OF_LANGUAGE`` texts of each language and ``MOST_TEXTS`` in all are learned from,
    chosen by a hash of their key; the landmarks are among them. Rows without key, text or
    language are left out. Only the presence vectors of these texts reach the driver.
    """
    ship()
    known = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull() & F.col(language).isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = (known.select(F.col(key).alias("id"), F.col(language).alias("language")).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= MOST_OF_LANGUAGE).orderBy("rank", "language", "id").limit(MOST_TEXTS))
    texts = known.select(F.col(key).alias("id"), F.col(language).alias("language"), F.col(text).alias("text")).join(
        F.broadcast(chosen), ["id", "language"]).select("rank", "language", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            for start, _, data, bounds in slices(batch.column(3), _SLICE_BYTES):
                for first, found, _ in presence(data, bounds, letters):
                    part = batch.slice(start + first, len(found))
                    yield pa.record_batch([*part.columns[:3], pa.array([x.tobytes() for x in np.packbits(found > 0, axis=1)], pa.binary())], names=["rank", "language", "id", "found"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(run, f"rank int, language string, id {kind}, found binary").collect()
    if not rows:
        return Model([], np.zeros((FEATURES, 0), np.float32))
    rows.sort(key=lambda r: (r["rank"], r["language"], r["id"], r["found"]))
    languages = sorted({r["language"] for r in rows})
    sets = np.frombuffer(b"".join(r["found"] for r in rows), np.uint8).reshape(len(rows), -1)
    return Model(languages, _regression(sets, np.array([languages.index(r["language"]) for r in rows]), len(languages)))


def languages(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every text: (key, lang_pred string, score double).

    ``score`` is the regression's value for that language, within 0 and 1; it is low for very short
    texts. A text that is null or has no letter is ``und`` with score 0, and so is every text if
    the model knows no language. Ties go to the first language by name. Only the text is read;
    repeated rows get equal results.
    """
    ship()
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, (names, weights) = letter_table(), sent.value
        names = np.array([*names, UNKNOWN], object)
        for batch in batches:
            for start, end, data, bounds in slices(batch.column(1), _SLICE_BYTES):
                best, score = np.full(end - start, len(names) - 1), np.zeros(end - start)
                for first, found, speaks in presence(data, bounds, letters):
                    if len(names) > 1:
                        values = found @ weights / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
                        here = slice(first, first + len(found))
                        best[here] = np.where(speaks, values.argmax(axis=1), len(names) - 1)
                        score[here] = np.where(speaks, np.clip(values.max(axis=1), 0, 1), 0)
                yield pa.record_batch([batch.column(0).slice(start, end - start), pa.array(names[best], pa.string()), pa.array(score)], names=[key, "lang_pred", "score"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
