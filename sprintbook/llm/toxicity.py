"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

Terms are words or stems that occur far more often in texts labelled toxic. They form a
trie; its intersection with Levenshtein automata is compiled into one table of transitions,
and all words of many texts run through that table together. The words around each match
tell whether it stands in a quotation. A small logistic model turns the matches of a text
into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.llm.arrays import slices
from sprintbook.llm.cluster import ship

#: Labelled texts that a model is fitted on at most, chosen by a hash of their id.
MOST_LABELLED = 20_000
#: Terms that a lexicon holds at most, the most telling first.
MOST_TERMS = 256
#: Least log-likelihood ratio of a term; chance alone reaches it about once in a million.
LEAST_EVIDENCE = 25.0
#: Words on either side of a match that decide whether it is quoted.
CONTEXT = 12
#: Terms shorter than this must be spelled exactly.
FUZZY_LENGTH = 5
#: Chinese characters and Japanese kana, which are written without spaces between words.
_DENSE = "\u3005-\u3007\u3041-\u3096\u30A1-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF"
#: Characters that a term of such a script has at most; a word may begin at each character.
_DENSE_LENGTH = 4
_WORD = re.compile(rf"[^\W_{_DENSE}]+")
_DENSE_WORD = re.compile(rf"(?=([{_DENSE}]{{1,{_DENSE_LENGTH}}}))")
_STEMS = range(4, 9)
_QUOTES = "\"'“”„«»‘’「」『』"
_POINTS = 0x110000
#: Bytes of text that are scored at once; scoring needs about 40 times as much memory.
_SLICE_BYTES = 1 << 20


class Automaton(NamedTuple):
    """Transitions by state and letter class; the term and the edits that a state accepts."""

    letters: np.ndarray
    moves: np.ndarray
    term: np.ndarray
    edits: np.ndarray


class Model(NamedTuple):
    terms: list[str]
    evidence: np.ndarray
    weights: np.ndarray


def compile_terms(terms: list[str]) -> Automaton:
    """One automaton for all terms, each with at most one edit if it is long enough.

    A term that ends in ``*`` is a stem: it matches every word that begins with it.
    State 0 accepts nothing and is never left; state 1 is the start.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, tuple[int, bool]] = {}
    fuzzy = [False]
    for i, term in enumerate(terms):
        at, word = 0, term.rstrip("*")
        for letter in word:
            if letter not in children[at]:
                children[at][letter] = len(children)
                children.append({})
                fuzzy.append(False)
            fuzzy[at] |= len(word) >= FUZZY_LENGTH
            at = children[at][letter]
        fuzzy[at] |= len(word) >= FUZZY_LENGTH
        ends.setdefault(at, (i, term.endswith("*")))
    alphabet = sorted({x for row in children for x in row})

    def closed(nodes: set[tuple[int, int]]) -> frozenset:
        nodes |= {(child, 1) for node, edits in nodes if not edits for child in children[node].values() if fuzzy[child]}
        return frozenset((node, edits) for node, edits in nodes if not edits or (node, 0) not in nodes)

    def accepted(nodes: frozenset, stems: bool) -> tuple[int, int] | None:
        found = [(edits, ends[node][0]) for node, edits in nodes if node in ends and (ends[node][1] or not stems)]
        return min(found, default=None)

    start = closed({(0, 0)})
    states: dict = {frozenset(): 0, start: 1}
    order, moves, result = [frozenset(), start], [], []
    for nodes in order:
        stem = accepted(nodes, True) if nodes and not isinstance(nodes, tuple) else None
        if isinstance(nodes, tuple) or stem:
            result.append(stem or nodes)
            moves.append([states[nodes]] * (len(alphabet) + 1))
            continue
        result.append(accepted(nodes, False))
        row = []
        known = {x for node, _ in nodes for x in children[node]}
        for letter in [None, *alphabet]:
            if letter is not None and letter not in known:
                row.append(row[0])
                continue
            after = set()
            for node, edits in nodes:
                if letter in children[node]:
                    after.add((children[node][letter], edits))
                if not edits:
                    after.update((child, 1) for child in children[node].values() if fuzzy[child])
                    if fuzzy[node]:
                        after.add((node, 1))
            after = closed(after)
            if after not in states:
                states[after] = len(order)
                order.append(after)
            row.append(states[after])
        moves.append(row)
    letters = np.zeros(_POINTS, np.uint16)
    for k, letter in enumerate(alphabet):
        letters[ord(letter)] = k + 1
    return Automaton(letters, np.array(moves, np.int32),
                     np.array([-1 if x is None else x[1] for x in result]), np.array([0 if x is None else x[0] for x in result]))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: its small letter; 0 between words, 1 in a word, 2 if a word may begin at each; whether it quotes."""
    every = np.arange(_POINTS, dtype=np.uint32)
    text = every.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    lower, kind = every.copy(), np.zeros(_POINTS, np.uint8)
    for pattern, value in ((_WORD, 1), (re.compile(f"[{_DENSE}]+"), 2)):
        for run in pattern.finditer(text):
            kind[run.start():run.end()] = value
    for i in np.flatnonzero(kind == 1).tolist():
        small = text[i].lower()
        if len(small) == 1:
            lower[i] = ord(small)
    return lower, kind, np.isin(every, [ord(x) for x in _QUOTES])


def features(data: np.ndarray, bounds: np.ndarray, automaton: Automaton, evidence: np.ndarray, tables: tuple) -> np.ndarray:
    """What the matches in each text add up to: plain, misspelled, quoted, strongest, count."""
    lower, kind, quotes = tables
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bounds = before[bounds]
    edge = np.zeros(len(points) + 1, bool)
    edge[bounds] = True
    kinds = np.zeros(len(points) + 2, np.uint8)
    kinds[1:-1] = kind[points]
    here = kinds[1:-1]
    starts = np.flatnonzero((here > 0) & (edge[:-1] | (here != kinds[:-2]) | (here == 2)))
    stops = np.flatnonzero((here > 0) & (edge[1:] | (here != kinds[2:]))) + 1
    ends = stops[np.searchsorted(stops, starts, "right")]
    ends = np.where(here[starts] == 2, np.minimum(ends, starts + _DENSE_LENGTH), ends)
    letters = automaton.letters[lower[points]]
    word, at, end = np.arange(len(starts)), starts, ends
    state = np.ones(len(starts), np.int32)
    final = np.zeros(len(starts), np.int32)
    while len(word):
        state = automaton.moves[state, letters[at]]
        at = at + 1
        over = at == end
        final[word[over]] = state[over]
        going = ~over & (state > 0)
        word, at, end, state = word[going], at[going], end[going], state[going]
    match = np.flatnonzero(automaton.term[final] >= 0)
    first = np.searchsorted(starts, bounds)
    row = np.searchsorted(first, match, "right") - 1
    worth = evidence[automaton.term[final[match]]]
    marks = np.concatenate([[0], np.cumsum(quotes[points] & ~edge[:-1])])
    left = starts[np.maximum(match - CONTEXT, first[row])]
    right = ends[np.minimum(match + CONTEXT, first[row + 1] - 1)]
    quoted = (marks[starts[match]] > marks[left]) & (marks[right] > marks[ends[match]])
    edits = automaton.edits[final[match]] > 0
    out = np.zeros((len(bounds) - 1, 5))
    for k, part in enumerate((~quoted & ~edits, ~quoted & edits, quoted)):
        np.add.at(out[:, k], row[part], worth[part])
    np.maximum.at(out[:, 3], row[~edits], worth[~edits])
    np.add.at(out[:, 4], row, 1)
    return np.log1p(out)


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, most: int) -> DataFrame:
    """At most ``most`` labelled texts as (id, toxic, text); the labels' rows are so few that they are broadcast."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(most)
    return docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "id").select("id", "toxic", "text")


def _terms_of(text: str) -> set[str]:
    found = {*_WORD.findall(text.lower())}
    dense = {*_DENSE_WORD.findall(text)}
    return found | {f"{x[:k]}*" for x in found for k in _STEMS if len(x) > k} | {f"{x[:k + 1]}*" for x in dense for k in range(len(x))}


def _counts(known: DataFrame, only: set[str] | None) -> DataFrame:
    """In how many texts each term occurs; of ``only`` those terms if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                count.update(_terms_of(text) if only is None else only & _terms_of(text))
        yield pa.record_batch([pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())], names=["term", "n"])

    return known.select("text").mapInArrow(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = MOST_LABELLED) -> Model:
    """Fit a lexicon and a model to labelled texts.

    ``labels`` has the columns ``key`` and toxic (0 or 1); other values and null keys are
    left out, and a text with both labels counts as toxic. At most ``most`` labelled texts
    are used. With no toxic or no clean text the model gives every text the same score.
    """
    ship()
    known = _labelled(docs, labels, key, text, most)
    total = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    if not toxic or not clean:
        return Model([], np.zeros(0), np.array([3.0 if toxic else -3.0, 0, 0, 0, 0, 0]))
    often = {r["term"]: r["n"] for r in _counts(known.where("toxic = 1"), None).where("n >= 4").collect()}
    rest = {r["term"]: r["n"] for r in _counts(known.where("toxic = 0"), set(often)).collect()}

    def ratio(a: int, b: int) -> float:
        """Log-likelihood ratio of a term in a toxic and b clean texts; 0 if it is no sign of toxicity."""
        share = (a + b) / (toxic + clean)
        if a / toxic <= 4 * b / clean:
            return 0.0
        return 2 * sum(n * np.log(n / m) for n, m in ((a, toxic * share), (b, clean * share), (toxic - a, toxic * (1 - share)), (clean - b, clean * (1 - share))) if n and m)

    scored = sorted(((ratio(n, rest.get(x, 0)), len(x), x) for x, n in often.items()), key=lambda r: (-r[0], -r[1], r[2]))
    terms: list[str] = []
    for value, _, term in scored:
        if value < LEAST_EVIDENCE or len(terms) == MOST_TERMS:
            break
        stem = term.rstrip("*")
        if not any(stem.startswith(x.rstrip("*")) or x.startswith(stem) for x in terms):
            terms.append(term)
    evidence = np.array([np.log((often[x] + 0.5) / toxic) - np.log((rest.get(x, 0) + 0.5) / clean) for x in terms])
    model = Model(terms, evidence, np.zeros(6))
    rows = _scored(known.select("toxic", "text"), "toxic", "text", model, True).collect()
    x = np.array([r["features"] for r in rows]).reshape(-1, 5)
    return model._replace(weights=_fit(x, np.array([r["toxic"] for r in rows], float)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the first one its offset, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _scorer(model: Model):
    automaton, tables = compile_terms(model.terms), _tables()
    evidence = model.evidence if len(model.evidence) else np.zeros(1)

    def run(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = features(data, bounds, automaton, evidence, tables)
        return found, 1 / (1 + np.exp(-np.clip(model.weights[0] + found @ model.weights[1:], -30, 30)))

    return run


def _scored(docs: DataFrame, key: str, text: str, model: Model, with_features: bool = False) -> DataFrame:
    ship()
    parts = tuple(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(Model(*parts))
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1), _SLICE_BYTES):
                found, values = score(data, bounds)
                more = pa.array(list(found), pa.list_(pa.float64())) if with_features else pa.array(values)
                yield pa.record_batch([batch.column(0).slice(row, end - row), more], names=[key, last])

    last = "features" if with_features else "score"
    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {last} {'array<double>' if with_features else 'double'}")


def toxicity_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score double) for every row: the probability that its text is toxic.

    Only the text is read. A null text counts as empty; an empty text gets the score of a
    text without matches. Repeated rows get equal scores.
    """
    return _scored(docs, key, text, model)


def without_toxic(docs: DataFrame, model: Model, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    ship()
    parts, place = tuple(model), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(Model(*parts))
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(place), _SLICE_BYTES):
                yield batch.slice(row, end - row).filter(pa.array(score(data, bounds)[1] < threshold))

    return docs.mapInArrow(run, docs.schema)
