"""Find the phrases whose words occur together far more often than apart.

Phrases grow word by word from their first word. A phrase that begins with a word seen f times
in n words can't score above n / f, and its beginnings are at least as frequent as itself. So
the rarest first words are expanded first, as long as their beginnings are frequent enough;
once the last wanted score of a language is above the bound of all words not expanded
yet, that language is settled. Tasks learn which beginnings to expand from bitmaps of fixed size
that may let others pass but stop none; exact counts then decide.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintbook.llm.arrays import LOWER_CODES, mix, slices, window_hashes, words
from sprintbook.llm.cluster import buckets, ship, staged
from sprintbook.llm.matching import joined, part_of

LONGEST = 5
#: Phrases seen less often are no candidates.
LEAST = 100
#: Share of all words that the first words of the first round make up; it grows fourfold with each round.
FIRST_SHARE = 1 / 8
#: Name for the language of texts without one.
UNKNOWN = "und"
_CELLS = 1 << 24
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _STOPS.copy()
_BETWEEN[[0x09, 0x20]] = True


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each slice of (lang, text): the words' codes and pieces, then what they were made of."""
    language = batch.column(0).fill_null(UNKNOWN).dictionary_encode()
    names = np.array(language.dictionary.to_pylist(), object)
    codes = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
    kinds = language.indices.to_numpy()
    for start, end, data, bounds in slices(batch.column(1)):
        found = words(data, bounds, _BETWEEN, LOWER_CODES)
        row = np.repeat(np.arange(end - start), np.diff(found.first))
        piece = np.cumsum(_STOPS[data])[found.starts] + row if len(row) else row
        kind = kinds[start:end][row]
        yield mix(found.hashes ^ codes[kind]), piece, data, found, names[kind]


def _sieve(hashes: DataFrame) -> bytes:
    """A compressed bitmap with a bit for every value in column ``hash``; at most 2 MB, however many there are."""
    cell = F.pmod(F.col("hash"), F.lit(_CELLS))
    rows = hashes.select(F.floor(cell / 64).cast("int").alias("at"), F.pmod(cell, F.lit(64)).cast("int").alias("bit")).groupBy("at").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(_CELLS // 64, np.int64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return zlib.compress(out.tobytes(), 1)


def _bits(sieve: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sieve), np.uint8)


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = (hashes & np.uint64(_CELLS - 1)).astype(np.int64)
    return sieve[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 > 0


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of each language occurs: (lang, word, n), with all words together as null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, _, data, found, names in _tokens(batch):
                _, first, count = np.unique(codes, return_index=True, return_counts=True)
                text = _LOWER[data].tobytes()
                every, total = np.unique(names.astype(str), return_counts=True)
                yield pa.record_batch([
                    pa.array([*names[first], *every], pa.string()),
                    pa.array([*(text[a:b].decode() for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())), *[None] * len(every)], pa.string()),
                    pa.array(np.concatenate([count, total]))], names=["lang", "word", "n"])

    return docs.mapInArrow(run, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_codes(table: DataFrame) -> DataFrame:
    """Add ``code``, which stands for the word in phrases, and ``hash``, that of the phrase of this word alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in _tokens(batch))])
            yield pa.record_batch([*batch.columns, pa.array(codes.view(np.int64)), pa.array(window_hashes(codes, 1).view(np.int64))],
                                  names=["lang", "word", "n", "code", "hash"])

    return table.mapInArrow(run, "lang string, word string, n bigint, code bigint, hash bigint")


def _grown(docs: DataFrame, length: int, begun: bytes, frequent: bytes, least: int, longest: int) -> DataFrame:
    """Frequent phrases of ``length`` words whose beginning and last word pass: (hash, codes, n, whole).

    ``whole`` is false if the phrase always has the same word before it, or after it.
    """
    parts = buckets(docs.sparkSession)
    names = ["part", "hashes", "counts", "lefts", "rights", "codes"]

    def merged(hashes: np.ndarray, counts: np.ndarray, sides: list[np.ndarray], codes: np.ndarray) -> tuple:
        """One row per phrase; a side is 0 unless it is the same word everywhere."""
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(order) else np.zeros(0, np.int64)
        if not len(first):
            return hashes, counts, *sides, codes
        same = [np.where(np.minimum.reduceat(x[order], first) == np.maximum.reduceat(x[order], first), x[order][first], np.uint64(0)) for x in sides]
        return hashes[first], np.add.reduceat(counts[order], first), *same, codes[order[first]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_in, words_before = _bits(frequent), _bits(begun)
        for batch in batches:
            for codes, piece, *_ in _tokens(batch):
                if len(codes) < length:
                    continue
                at = np.flatnonzero((piece[:len(codes) - length + 1] == piece[length - 1:]) & _passes(words_in, mix(codes))[length - 1:]
                                    & _passes(words_before, window_hashes(codes, length - 1))[:len(codes) - length + 1])
                around, edge = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]]), np.concatenate([[-1], piece, [-1]])
                sides = [np.where(edge[at + i] == piece[at], around[at + i], np.uint64(0)) for i in (0, length + 1)]
                rows = merged(window_hashes(codes, length)[at], np.ones(len(at), np.int64), sides, np.stack([codes[at + i] for i in range(length)], 1))
                cut = np.searchsorted(part_of(rows[0], parts), np.arange(parts + 1))
                out = [(k, *(x[cut[k]:cut[k + 1]].tobytes() for x in rows)) for k in np.flatnonzero(np.diff(cut)).tolist()]
                if out:
                    yield pa.record_batch([pa.array(list(x), pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*out))], names=names)

    def gather(table: pa.Table) -> pa.Table:
        hashes, counts, left, right, codes = merged(
            joined(table, "hashes", np.uint64), joined(table, "counts", np.int64),
            [joined(table, x, np.uint64) for x in ("lefts", "rights")], joined(table, "codes", np.uint64).reshape(-1, length))
        use = counts >= least
        inside = (left[use] > 0) | (right[use] > 0) if length < longest else np.zeros(use.sum(), bool)
        return pa.table({"hash": hashes[use].view(np.int64), "codes": pa.array(list(codes[use].view(np.int64)), pa.list_(pa.int64())), "n": counts[use], "whole": ~inside})

    return docs.mapInArrow(run, "part int, hashes binary, counts binary, lefts binary, rights binary, codes binary").groupBy("part").applyInArrow(
        gather, "hash bigint, codes array<bigint>, n bigint, whole boolean")


def _counted(docs: DataFrame, wanted: bytes, longest: int) -> DataFrame:
    """How often phrases of two words and more occur whose hash passes: (hash, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looked_for = _bits(wanted)
        for batch in batches:
            for codes, piece, *_ in _tokens(batch):
                for length in range(2, min(longest, len(codes) + 1)):
                    hashes = window_hashes(codes, length)
                    found, count = np.unique(hashes[(piece[:len(hashes)] == piece[length - 1:]) & _passes(looked_for, hashes)], return_counts=True)
                    yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(count)], names=["hash", "n"])

    return docs.mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _cuts(phrases: DataFrame) -> DataFrame:
    """Both parts of every cut of a phrase: (hash, codes, n, k, left, right)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashed, codes, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                row = np.array(codes, np.int64).view(np.uint64)
                ks = range(1, len(row))
                yield pa.record_batch([
                    pa.array([hashed] * len(ks)), pa.array([codes] * len(ks), pa.list_(pa.int64())), pa.array([n] * len(ks)), pa.array(list(ks), pa.int32()),
                    *(pa.array([int(window_hashes(x, len(x))[0].view(np.int64)) for x in side]) for side in ([row[:k] for k in ks], [row[k:] for k in ks]))],
                    names=["hash", "codes", "n", "k", "left", "right"])

    return phrases.select("hash", "codes", "n").mapInArrow(run, "hash bigint, codes array<bigint>, n bigint, k int, left bigint, right bigint")


def _top(rows: DataFrame, most: int, *order: Column | str) -> DataFrame:
    """The first ``most`` rows of each language, with their ``rank``; chosen in parts first, so no task gets a whole language."""
    some = Window.partitionBy("lang", F.pmod("hash", F.lit(buckets(rows.sparkSession)))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", most: int = 2000, least: int = LEAST,
                 longest: int = LONGEST, first_share: float = FIRST_SHARE) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language.

    A-Z are lower-cased. Stops and line breaks cut texts into pieces, blanks and tabs these into words;
    phrases stay within a piece. A phrase seen a times scores 1000 * a * n / (l * r), rounded down: n
    counts the language's words, l and r the phrase's parts on both sides of a cut; the cut with the
    lowest score counts, the first if equal. Phrases seen less than ``least`` times are left out, and so
    is one that always stands in the same longer phrase of up to ``longest`` words.

    Returns (lang, rank, phrase, a, l, r, n, score), all numbers bigint, by score, a, then phrase. Texts
    without a language count as ``und``; a null text is empty; repeated rows count each time. Other columns
    are not read.
    """
    ship()
    docs = docs.select(F.coalesce(language, F.lit(UNKNOWN)).alias("lang"), text)
    counts = staged(_word_counts(docs).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    known = staged(_with_codes(counts.where("word is not null")), "codes")
    total = {r["lang"]: r["n"] for r in counts.where("word is null").collect()}
    # Words by frequency, in steps of a few percent: enough to choose how far each round goes.
    steps = known.groupBy("lang", F.floor(F.log2("n") * 16).alias("step")).agg(F.sum("n").alias("n"), F.max("n").alias("limit")).orderBy("lang", "step").collect()
    frequent, done, share, found = _sieve(known), dict.fromkeys(total, 0), first_share, None
    while open_ := [x for x in total if done[x] is not None]:
        limits = []
        for name in open_:
            seen, limit = 0, 0
            for step in (r for r in steps if r["lang"] == name):
                if seen <= share * total[name]:
                    seen, limit = seen + step["n"], step["limit"]
            limits.append((name, done[name], limit))
        band = docs.sparkSession.createDataFrame(limits, "lang string, low bigint, high bigint")
        firsts = staged(known.join(F.broadcast(band), "lang").where("n > low and n <= high").select("lang", "code", "hash"), "firsts")
        found = _expanded(docs, firsts, known, frequent, total, least, longest, found)
        scores = {r["lang"]: r["score"] for r in _top(found, most, F.desc("score")).where(F.col("rank") == most).collect()}
        for name, _, limit in limits:
            last = max((r["limit"] for r in steps if r["lang"] == name), default=0)
            settled = limit >= last or scores.get(name, -1) > 1000 * total[name] // (limit + 1)
            done[name] = None if settled else limit
        share *= 4
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    last = F.broadcast(_top(found, most, F.desc("score")).groupBy("lang").agg(F.min("score").alias("last")))
    close = found.join(last, "lang").where("score >= last").select("*", F.posexplode("codes").alias("at", "code"))
    spelled = close.join(known.select("code", "word"), "code").groupBy("hash", "lang", "a", "l", "r", "n", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    return _top(spelled, most, F.desc("score"), F.desc("a"), "phrase").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _expanded(docs: DataFrame, firsts: DataFrame, known: DataFrame, frequent: bytes, total: dict[str, int], least: int, longest: int,
              before: DataFrame | None) -> DataFrame:
    """All phrases that begin with one of ``firsts`` and aren't part of a longer one, scored, with those found before."""
    begun, levels = _sieve(firsts), []
    for length in range(2, longest + 1):
        grown = _grown(docs, length, begun, frequent, least, longest)
        levels.append(staged(grown.join(firsts.select("lang", "code"), F.col("codes")[0] == F.col("code")).drop("code"), f"phrases{length}"))
        begun = _sieve(levels[-1])
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    cuts = staged(_cuts(phrases.where("whole")), "cuts")
    ends = cuts.select(F.col("right").alias("hash")).distinct()
    ends = _counted(docs, _sieve(ends), longest).join(ends, "hash", "left_semi")
    single = known.select("hash", "n")
    left = single.unionByName(phrases.select("hash", "n")).select(F.col("hash").alias("left"), F.col("n").alias("l"))
    right = single.unionByName(ends).select(F.col("hash").alias("right"), F.col("n").alias("r"))
    sizes = docs.sparkSession.createDataFrame(list(total.items()), "lang string, total bigint")
    wide = [F.col(x).cast("decimal(19,0)") for x in ("n", "total", "l", "r")]
    scored = cuts.join(left, "left").join(right, "right").join(phrases.select("hash", "lang"), "hash").join(F.broadcast(sizes), "lang").withColumn(
        "score", F.call_function("div", wide[0] * wide[1] * 1000, wide[2] * wide[3]))
    best = scored.groupBy("hash").agg(F.min(F.struct("score", "k", "l", "r", F.col("n").alias("a"), F.col("total").alias("n"), "lang", "codes")).alias("best"))
    best = best.select("hash", *[f"best.{x}" for x in ("lang", "codes", "a", "l", "r", "n", "score")])
    return staged(best if before is None else before.unionByName(best), "scored")
