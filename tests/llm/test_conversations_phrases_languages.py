"""The conversation trie and phrase mining against brute force; language identification by held-out texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from sprintbook.llm import collocations, jaccard, language, matching, trie

CHAT = "conv_id bigint, turn int, role string, text string, depth int, node string"


def _nodes(chats):
    """Every beginning of {id: [(role, text), ...]} and its totals, from the definition."""
    members, below, out = defaultdict(list), defaultdict(list), {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for k in members:
        if k:
            below[k[:-1]].append(k)
    for k in sorted(members, key=len, reverse=True):
        own = members[k]
        ends = ",".join(str(c) for c in sorted(own) if len(chats[c]) == len(k))
        out[k] = (min(own), len(k), min(members[k[:-1]]) if k else None, len(own), len(below[k]), sum(out[x][5] for x in below[k]) or 1,
                  (len(own) - 1) * len(k[-1][1] if k else "") + sum(out[x][6] for x in below[k]), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("band", [2, 3, 16])
def test_prefix_trie(spark, band, monkeypatch):
    monkeypatch.setattr(trie, "_PIECE", 2)
    # Made-up turns: conversations that part late, exact copies, nulls, ties and repeated rows.
    rows = [(c, i, "user", "x" * ((i * 7 + (c % 3 if i > 4 * c else 0)) % 4)) for c in range(9) for i in range(6 + 3 * c)]
    rows += [(20 + c, i, None, t) for c in range(5) for i, t in enumerate(["a", None, "é"])] + [(30, None, "b", "late"), (30, None, "a", "x"), (30, None, "a", "x"), (None, 1, "a", "b")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], CHAT)
    silent = spark.createDataFrame([(40,), (3,), (41,), (None,)], "conv_id bigint")
    chats = defaultdict(list, {40: [], 41: []})
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            chats[c].append((role or "", text or ""))
    assert sorted(map(tuple, trie.prefix_trie(df, silent, band).collect()), key=str) == _nodes(chats)


def _phrases(rows, most, least):
    out, pieces = [], defaultdict(list)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            pieces[lang or "und"].append(re.findall("[^ \t]+", piece))
    for lang, found in pieces.items():
        f, n = Counter(tuple(w[i:i + k]) for w in found for k in range(1, 6) for i in range(len(w) - k + 1)), sum(map(len, found))
        often = [p for p, a in f.items() if len(p) > 1 and a >= least]
        part = {q for p in often for q in (p[1:], p[:-1]) if f[q] == f[p]}
        scored = []
        for p in set(often) - part:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.mark.parametrize("most, share", [(5, 0.02), (1000, 0.5)])
def test_collocations(spark, most, share):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3)
    text = lambda: "".join(rng.choice([word(), "New york city", "é à la", "b b b"]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(120))
    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(60)] + [("en", None), ("fr", ""), (None, "New york city"), (None, "New york city")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = sorted(map(tuple, collocations.collocations(df, most=most, least=8, first_share=share).collect()))
    assert got == _phrases(rows, most, 8) and got
    assert collocations.collocations(df.where("false")).count() == 0


def test_languages(spark):
    rng = random.Random(6)
    kinds = {"x1": ["ka", "to", "mi", "shi", "ru"], "x2": ["str", "ech", "and", "ung", "ö"], "x3": ["да", "не", "ст", "ов"]}  # made-up languages
    text = lambda kind, n: " ".join("".join(rng.choices(kinds[kind], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(i, kind, text(kind, rng.randint(3, 60))) for i, kind in enumerate(rng.choices([*kinds], [80, 15, 5], k=300))]
    docs = spark.createDataFrame([*rows, (None, "x1", "ka"), (900, None, "ka to"), (901, "x1", None)], "doc_id bigint, lang string, text string")
    model = language.learn(docs)
    tests = [(i, kind, text(kind, n)) for i, (kind, n) in enumerate([(k, n) for k in kinds for n in (2, 5, 40, 3000)])]
    odd = [(100, None, None), (101, None, " 12 !"), (102, None, "")]
    found = {r["doc_id"]: r for r in language.languages(spark.createDataFrame(tests + odd, docs.schema), model).collect()}
    assert all(found[i]["lang_pred"] == kind and 0 < found[i]["score"] <= 1 for i, kind, _ in tests)
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i, *_ in odd)
    assert {r["lang_pred"] for r in language.languages(docs, language.learn(docs.where("false"))).collect()} == {"und"}


def test_a_common_passage_does_not_join_candidates(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared, base = text(12), text(300)
    docs = [text(150) + " " + shared + " " + text(150) for _ in range(150)] + [base, base + " more", "less " + base]
    groups, dealt = [], matching.in_blocks

    def spy(members, group, *args, **more):
        groups.extend(r["count"] for r in members.groupBy(group).count().collect())
        return dealt(members, group, *args, **more)

    monkeypatch.setattr(matching, "in_blocks", spy)
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard.near_duplicates(df, least=Fraction(8, 10)).collect()}
    assert found == {i: min(i, 150) for i in range(153)}
    assert max(groups) == 3
