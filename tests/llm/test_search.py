"""Hard negatives, ranked search and removal of repeats against plain Python, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import hard_negatives, lexical_search, passage_dedup
from eventflow.llm.burrows_wheeler import repeated_starts
from eventflow.llm.hard_negatives import mine_hard_negatives
from eventflow.llm.lexical_search import rank_texts
from eventflow.llm.passage_dedup import remove_repeats

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_negatives(rows, anchors, positives=5, negatives=3):
    rows = [(k, np.floor(256 * np.array(v, dtype=float)).astype(int).tolist(), y) for k, v, y in rows
            if k is not None and v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for key, own, label in rows:
        if not anchors(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, y) for k, v, y in rows if k != key)
        for score, near, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(k, s) for s, k, y in scored if y != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            out |= {(key, near, rank + 1, k, -score, -s) for rank, (k, s) in enumerate(fits)}
    return out


@pytest.mark.parametrize("anchors_at_once", [1 << 15, 3])
def test_hard_negatives_match_all_scores(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.2, 1) for _ in range(11)], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[i % 7][1], i % 3) for i in range(40)]  # ties
    rows += [(400, None, 1), (401, [1.0, None] + [0.0] * 9, 1), (402, [float("nan")] * 11, 1), (405, [0.0] * 11, 2),
             (406, [1.0] * 11, None), (407, [float("inf")] + [0.0] * 10, 0), (410, [-0.001] * 11, 0), (500, [0.5] * 11, 9)]
    df = spark.createDataFrame(rows, "id long, v array<float>, label int").repartition(5)
    got = mine_hard_negatives(df, "id", "v", "label", F.col("id") % 5 == 0).collect()
    exact = [(k, v and [x if x is None else float(np.float32(x)) for x in v], y) for k, v, y in rows]
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_negatives(exact, lambda k: k % 5 == 0)


def test_hard_negatives_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], "id long, v array<float>, label int")
    one = spark.createDataFrame([(1, [1.0], 1), (1, [1.0], 1)], "id long, v array<float>, label int")
    for df, anchors in ((empty, F.lit(True)), (one, F.lit(False)), (one, F.lit(True))):
        assert mine_hard_negatives(df, "id", "v", "label", anchors).collect() == []


def plain_ranks(docs, queries, k):
    def terms(text):
        return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(key, Counter(terms(text))) for key, text in docs if key is not None]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked, out = {}, set()
    for key, text in queries:
        if key is not None:
            asked.setdefault(key, set()).update(terms(text))
    for query, wanted in asked.items():
        scored = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            scored.append((-score, key))
        out |= {(query, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k]) if score < 0}
    return out


@pytest.mark.parametrize("index_texts, query_terms", [(1 << 14, 1 << 19), (50, 20)])
def test_ranks_match_all_scores(spark, monkeypatch, index_texts, query_terms):
    monkeypatch.setattr(lexical_search, "INDEX_TEXTS", index_texts)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    rng = random.Random(7)
    words = ["The", "the", "é", "Éa", "x1", "ü　z", "a-b", "q_r"] + [f"w{i}" for i in range(60)]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, [60 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 3, 10, 40, 400]))) for i in range(600)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " -,"), (None, "w1 w2"), (2003, "w1 " * 5000)]
    queries = [(f"q{i}", text(rng.choice([1, 4, 12]))) for i in range(25)]
    queries += [("none", None), ("empty", ""), (None, "w1"), ("unknown", "zzz"), ("twice", "w1"), ("twice", "w2 w1"), ("all", " ".join(words))]
    got = rank_texts(spark.createDataFrame(docs, "key long, text string").repartition(4), "key", "text",
                     spark.createDataFrame(queries, "id string, text string"), "id", "text").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_ranks(docs, queries, 10)


def test_search_in_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "key long, text string") for rows in ([], [(1, "a"), (2, "b")]))
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert rank_texts(docs, "key", "text", queries, "key", "text").collect() == []


def plain_repeats(texts, length):
    """What is left, the number of removed bytes and the removed runs of each text."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        spans = [i for i in sorted(gone) if i - 1 not in gone], [i + 1 for i in sorted(gone) if i + 1 not in gone]
        out.append((bytes(b for i, b in enumerate(d) if i not in gone), len(gone), list(zip(*spans))))
    return out


def passages(rng):
    """Random texts that share passages, with loops, copies and odd rows."""
    text = lambda n, of="abcdé \n": "".join(rng.choice(of) for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 45, 300)]
    out = [text(rng.randrange(60)) + rng.choice(shared) + text(rng.randrange(60)) + rng.choice(shared + [""]) for _ in range(150)]
    return out + [None, "", "a", shared[1], shared[0], "ab" * 200, "x" * 19, "y" * 20, "z" * 21, out[0], out[0], text(3000)] + ["q" * 500] * 3


def test_transform_finds_repeated_strings():
    rng = random.Random(3)
    for length in (2, 7, 20):
        texts = [(t or "").encode() for t in passages(rng)]
        times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
        want = [[i for i in range(len(t) - length + 1) if times[t[i:i + length]] > 1] for t in texts]
        assert [f.tolist() for f in repeated_starts([np.frombuffer(t, dtype=np.uint8) for t in texts], length)] == want


@pytest.mark.parametrize("block", [1 << 20, 600])
def test_repeated_passages_are_removed(spark, monkeypatch, block):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", block)
    texts = passages(random.Random(4))
    df = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "id long, text string, _spans int").repartition(6)
    got = {r["_spans"]: r["cleaned"] for r in remove_repeats(df, "id", "text", 20).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, (left, n, spans) in enumerate(plain_repeats(texts, 20)):
        assert (bytes(got[i]["kept"]), got[i]["n_removed"], [tuple(s) for s in got[i]["spans"]]) == (left, n, spans), texts[i]


def test_repeats_in_an_empty_table(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert remove_repeats(df, "id", "text", 20).collect() == []


def test_kept_bytes_hash_like_the_text(spark):
    df = spark.createDataFrame([(1, "é" * 30), (2, None)], "id long, text string")
    got = {r["id"]: r["h"] for r in remove_repeats(df, "id", "text", 400).select("id", F.sha2("cleaned.kept", 256).alias("h")).collect()}
    assert got == {1: hashlib.sha256(("é" * 30).encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
