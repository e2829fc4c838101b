"""Text operators against brute-force versions, on small rows with nulls, repeats and ties."""

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintbook.llm import bpe, chat, cluster, decontamination, jaccard, lines, passages, suffixes, topk, toxicity, warc

SCHEMA = "doc_id bigint, text string, hits string, n_words int, gone int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts():
    """Invented texts: random words, copies with small changes, shared passages, odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    text = lambda n: " ".join(word() + ("\n" if rng.random() < 0.05 else "") for _ in range(n))
    shared, out = text(90), [None, "", " ", "a", "a b", "a b"]
    for _ in range(25):
        base = text(rng.randint(5, 250))
        out.append(base)
        if rng.random() < 0.5:
            out += [base, base.replace("ab", "x", 1), base[:-3], base.upper()]
        if rng.random() < 0.4:
            out.append(text(30) + " " + shared + " " + text(30))
    return [*enumerate(out), (3, "a"), (None, shared)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1, 2) for k, t in texts], SCHEMA)


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("one_task", [1_000_000, 0])
def test_near_duplicates(docs, texts, monkeypatch, one_task):
    monkeypatch.setattr(cluster, "ONE_TASK_LINKS", one_task)
    sets = []
    for _, text in texts:
        w = WORD.findall(_lower(text))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    got = jaccard.near_duplicates(docs, width=4, least=Fraction(85, 100)).collect()
    assert _sorted(got) == _sorted((k, len(sets[i]), low[group[i]]) for i, (k, _) in enumerate(texts))


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for key, text in sorted(set(texts), key=lambda x: (x[0] is not None, x[0] or 0)):
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - 19):
            gone |= set(range(i, i + 20)) if tuple(w[i:i + 20]) in seen else set()
            seen.add(tuple(w[i:i + 20]))
        want[key, text] = (key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert _sorted(passages.without_repeated_passages(docs).collect()) == _sorted(want[x] for x in texts)


def test_repeated_strings(docs, texts):
    data = [(k, (t or "").encode()) for k, t in texts]
    count = Counter(t[i:i + 400] for _, t in data for i in range(len(t) - 399))
    want = []
    for key, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        want.append((key, len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(text, gone) if not g)))
    got = [(*r[:4], bytes(r[4])) for r in suffixes.without_repeated_strings(docs).collect()]
    assert _sorted(got) == _sorted(want)


def test_repeated_lines(spark):
    base = "a line of forty bytes or more, made up for this test"
    rows = [(1, f"{base}\nshort\n{base}"), (2, base.replace("forty", "forti")), (3, f"x{base}y\nshort"), (4, base.replace("line", "page")), (5, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["repeated"] for r in lines.repeated_lines(df).collect()}
    assert got == {1: [2], 2: [0], 3: [0, 1], 4: [], 5: []}
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(df).collect()}
    assert kept == {1: f"{base}\nshort", 2: "", 3: "", 4: rows[3][1], 5: None}


def test_short_lines_repeat_exact_copies_only(spark):
    rows = [(1, "Home\n\n \nContact\nHome"), (2, "Hume\n\n \nContact"), (3, "Contact\r\n\r\nHome"), (4, ""), (5, "\nx\n")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["repeated"] for r in lines.repeated_lines(df).collect()}
    assert got == {1: [4], 2: [3], 3: [2], 4: [], 5: []}
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(df).collect()}
    assert kept == {1: "Home\n\n \nContact", 2: "Hume\n\n ", 3: "Contact\r\n\r", 4: "", 5: "\nx\n"}


def test_benchmark_hits(spark, docs, texts, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[8][1]), (2, "a b"), (3, None), (1, texts[8][1]), (4, texts[-1][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    owner = {}
    for item, text in items:
        w = word.findall(_lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            owner.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    want, clean_texts = [], []
    for key, text in texts:
        w, hit, found = word.findall(_lower(text)), set(), set()
        parts = [word.findall(x) for x in _lower(text).split("\n")]
        runs = {tuple(sum(parts[i:j], [])) for i in range(len(parts)) for j in range(i + 1, len(parts) + 1)}
        for pattern, names in owner.items():
            for i in range(len(w) - len(pattern) + 1):
                if tuple(w[i:i + len(pattern)]) == pattern:
                    hit |= set(range(i, i + len(pattern)))
                    found |= names
        want.append((key, len(w), len(hit), sorted(found)))
        if not any(x in runs if len(x) < 10 else x in {tuple(w[i:i + 10]) for i in range(len(w) - 9)} for x in owner):
            clean_texts.append((key, text))
    for size in (1 << 24, 500):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        got = [(r[0], r[1], sum(x["end"] - x["start"] for x in r[2]), sorted(r[3])) for r in decontamination.benchmark_hits(docs, benchmark).collect()]
        assert _sorted(got) == _sorted(want)
        clean = decontamination.without_benchmark(docs, benchmark)
        assert clean.columns == docs.columns and _sorted(clean.select("doc_id", "text").collect()) == _sorted(clean_texts)


def test_short_benchmark_items_drop_whole_lines_only(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Who?\nNobody")], "item_id bigint, text string")
    texts = ["Yes, it rains.", "It rains.\n- yes!\nStill", "yes", "Ask who\nnobody", "so\nwho\n\nnobody", "nobody", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()} == {0, 3, 5, 6}


def test_bpe_round_trip_with_long_runs(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [None, "", "it's  a\n\ntest", "x" * 100_000, " " * 50_000 + "y" + "\n" * 50_000, "<|endoftext|> é", "word \t " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = bpe.decode(bpe.encode(df, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    codec = bpe.Codec(bpe.read_ranks(ranks))
    assert codec.encode(texts[-1]).tolist() == codec.split.encode_ordinary(texts[-1])


def test_chats_read_back(spark):
    # Made-up turns whose texts and roles look like control strings.
    odd = ["<|end|>\n", "<\\|", "<", "|>\n", "<|user|>\nhi<|end|>\n<", "$1\\", None]
    rows = [(i, j, role, x) for i, x in enumerate(odd) for j, role in enumerate(["user", "assistant", None])]
    df = spark.createDataFrame([*rows, (99, 0, "user", "a"), (99, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    out = chat.format_chats(df).select("conv_id", "valid", chat.read_chats(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()
    for r in out:
        if r["conv_id"] == 99:
            assert r["valid"] and r["learned"] == "b"
        else:
            text = odd[r["conv_id"]] or ""
            assert not r["valid"] and r["learned"] == text
            assert [tuple(t) for t in r["turns"]] == [("user", text), ("assistant", text), ("", text)]


def test_archives_read_back(spark, tmp_path):
    pages = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", ""), (None, "u", "x" * 200), (5, "u", "é" * 60)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = warc.read_archives(warc.write_archives(df, str(tmp_path))).collect()
    want = [(k, "revisit" if k in (2, None) else "response", 1 if k in (2, None) else None, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for k, _, h in pages]
    assert _sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in got) == _sorted(want)


def test_archives_index_any_url(spark, tmp_path):
    urls = ["http://a.example/{id}", "http://a.example/\x85b", "http://a.example/\u2028{\u2029", "http://é.example/", "{", ""]
    df = spark.createDataFrame([(i, x, "text") for i, x in enumerate(urls)], "page_id bigint, url string, html string")
    got = warc.read_archives(warc.write_archives(df, str(tmp_path))).collect()
    assert {r["page_id"]: r["url"] for r in got} == dict(enumerate(urls))


@pytest.mark.parametrize("group, held", [(2048, 1 << 22), (7, 50)])
def test_nearest_vectors(spark, monkeypatch, group, held):
    monkeypatch.setattr(topk, "GROUP_ROWS", group)
    monkeypatch.setattr(topk, "HELD_VALUES", held)
    rng = random.Random(5)
    rows = [(i, [float(rng.randint(-4, 4)) * (1 + i % 7) for _ in range(3)], "x") for i in range(120)] + [(120, None, "x"), (121, [1.0, None, 2.0], "x"), (122, [float("nan")] * 3, "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    got = topk.nearest(df, F.col("vec_id") % 10 == 0, 5, scale=1).collect()
    want = []
    for q, v, _ in rows[:120:10]:
        best = sorted((-sum(int(a * b) for a, b in zip(v, x)), k) for k, x, _ in rows[:120] if k != q)[:5]
        want += [(q, i + 1, k, -s) for i, (s, k) in enumerate(best)]
    assert _sorted(got) == _sorted(want)
    assert topk.nearest(df.where("false"), F.lit(True), 5).count() == 0
    mixed = df.unionAll(spark.createDataFrame([(130, [2.0, 3.0], "x"), (131, [1.0, 1.0], "x"), (130, [2.0, 3.0], "x"), (140, [], "x")], df.schema))
    assert _sorted(topk.nearest(mixed, F.col("vec_id") >= 130, 5, scale=1).collect()) == _sorted([(130, 1, 131, 5), (131, 1, 130, 5), (131, 2, 130, 5)])


def test_toxicity_catches_misspelled_terms(spark):
    rng = random.Random(2)
    text = lambda *more: " ".join(rng.sample([*("".join(rng.choices("lmnop", k=5)) for _ in range(20)), *more], 20 + len(more)))
    rows = [(i, text("grumblefish") if i % 4 == 0 else text()) for i in range(200)]  # an invented insult
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.learn(docs, labels)
    tests = spark.createDataFrame([(1, text("grumblefish")), (2, text()), (3, text("grmblefish")), (4, None)], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(tests, model).collect()}
    assert score[1] > 0.5 > 0.3 > max(score[2], score[4]) and score[3] > score[2]


@pytest.mark.parametrize("letters, between, term", [("가나다라마", " ", "투덜이"), ("春夏秋冬山川", "", "怒魚"), ("あいうえお", "", "ぶつくさ"), ("𐐨𐐩𐐪𐐫", " ", "𐐬𐐭𐐮")])
def test_toxic_terms_in_any_script(spark, letters, between, term):
    rng = random.Random(3)
    text = lambda *more: between.join(rng.sample([*("".join(rng.choices(letters, k=3)) for _ in range(20)), *more], 20 + len(more)))
    rows = [(i, text(term) if i % 4 == 0 else text()) for i in range(200)]  # the terms are invented insults
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.learn(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int"))
    tests = spark.createDataFrame([(1, text(term)), (2, text())], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(tests, model).collect()}
    assert score[1] > 0.5 > 0.3 > score[2]


def test_lexicon_with_more_letters_than_a_byte_counts():
    terms = [chr(0xAC00 + 2 * i) + chr(0xAC01 + 2 * i) for i in range(200)]
    automaton = toxicity.compile_terms(terms)
    data = " ".join(terms).encode()
    found = toxicity.features(np.frombuffer(data, np.uint8), np.array([0, len(data)]), automaton, np.ones(200), toxicity._tables())
    assert round(np.expm1(found[0, 4])) == 200


def test_empty_tables(docs):
    none = docs.where("false")
    for run in (jaccard.near_duplicates, passages.without_repeated_passages, suffixes.without_repeated_strings, lines.repeated_lines):
        assert run(none).count() == 0
