"""Text operators against plain Python on small rows made up for the tests."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm import ngram_join, piece_lattice
from eventflow.llm.piece_lattice import PieceModel, decode_pieces, encode_pieces, sample_pieces
from eventflow.llm.statistics import text_statistics
from eventflow.llm.textscan import chunks
from eventflow.llm.token_counts import count_tokens
from eventflow.session import passing, store

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " ", "\n\n", "a", "a b", "a b c a b c", "x\nx\nx ", " a\n a\n", "é ü　é", "#*$%&|<> a\x0bb", "a b c d " * 5, "w" * 5000]


def plain_counts(text):
    text = text or ""
    words, seen, copies, covered = re.findall(WORD, text), set(), 0, set()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if times[w] > 1 else set()
    for line in text.split("\n"):
        if re.search(WORD, line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def test_statistics_match_plain_counts():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["a", "b", " ", "\n", "é", "#"]) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    got = [row for _, _, t in chunks(pa.array(texts)) for row in zip(*(a.to_pylist() for a in text_statistics(t)[:5]))]
    assert got == [plain_counts(t) for t in texts]


def plain_components(rows, width, percent):
    sets, group = {}, {}
    for key, text in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}
        sets[key], group[key] = grams, key
    for a in sets:
        for b in sets:
            x, y = sets[a], sets[b]
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("block", [1024, 16])
def test_similar_texts_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng, texts = random.Random(3), [None, "", " ", "A b C", "a B c"]
    for size in (3, 4, 30, 90):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(size)]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(size)] = rng.choice("ABCXYZ")
            texts.append(rng.choice(" \n").join(words))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    found = ngram_join.similar_texts(spark.createDataFrame(rows, "id long, size string"), "id", "size", 4, 85)
    assert {r.id: (r["size"], r.component) for r in found.collect()} == plain_components(rows, 4, 85)


def test_similar_texts_do_not_depend_on_what_is_broadcast(spark, monkeypatch):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(40)] for _ in range(30)]
    texts = [" ".join(words[:k] + ["x"] + words[k:]) for words in base for k in (0, 1, 20)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:5], "id long, text string")  # some rows repeat
    monkeypatch.setattr(ngram_join, "MAX_BROADCAST", 0)
    found = ngram_join.similar_texts(df, "id", "text", 4, 85).collect()
    assert len(found) == len(rows) + 5
    assert {r.id: (r["size"], r.component) for r in found} == plain_components(rows, 4, 85)


def test_only_wanted_texts_move_when_keys_are_many(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "MAX_BROADCAST", 0)
    df = spark.range(-3000, 3000).select(F.col("id").alias("key"), F.col("id").cast("string").alias("text"))
    wanted = spark.range(-3000, 3000, 7).select(F.col("id").alias("key"))
    found = ngram_join.texts_of(df, wanted)
    assert sorted(r.key for r in found.collect()) == list(range(-3000, 3000, 7))
    # The texts are filtered by the broadcast bits before the join that shuffles them.
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_passing_files_are_removed(spark):
    with passing(spark.range(10)) as kept:
        assert kept.count() == 10
        folder = kept.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_shuffle_files_go_when_a_step_is_stored(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return set(re.findall(r"shuffle_\d+_\S*", files))

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffle_files(), spark.conf.get(setting, None)
    kept = store(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert sum(r["count"] for r in kept.collect()) == 1000
    assert spark.conf.get(setting, None) == was


def test_similar_texts_of_an_empty_table(spark):
    assert ngram_join.similar_texts(spark.createDataFrame([], "id long, text string"), "id", "text", 5, 80).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_decode_to_the_text_and_follow_the_key(spark, pieces):
    texts = [*ODD, "▁", "  Hello  wörld\n\t▁x", "日本語 テスト\U0001F600 x"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("seed", F.lit(1))
    coded = encode_pieces(df, "id", "text", pieces, "pieces")
    same = F.col("text").eqNullSafe(decode_pieces(F.col("pieces"), pieces, df))
    first = {r.id: (r.pieces, r.same) for r in coded.select("id", "pieces", same.alias("same")).collect()}
    assert all(ok for _, ok in first.values()) and first[0][0] is None and first[1][0] == []
    again = encode_pieces(df.repartition(3), "id", "text", pieces, "pieces").collect()
    assert {r.id: r.pieces for r in again} == {k: v[0] for k, v in first.items()}


def test_pieces_come_up_as_often_as_their_chances_say(pieces):
    n = 20_000
    ids, counts = sample_pieces(pieces, [" ab"] * n, np.zeros(n, dtype=np.int64), np.arange(n), 1.0)
    ends = np.cumsum(counts)
    got = Counter(tuple(ids[e - c:e].tolist()) for e, c in zip(ends, counts))
    of = {s: i for i, s in enumerate(pieces.pieces) if s}
    cuts = [c for c in (["▁ab"], ["▁a", "b"], ["▁", "ab"], ["▁", "a", "b"]) if all(p in of for p in c)]
    chance = {tuple(of[p] for p in c): float(np.exp(sum(pieces.scores[of[p]] for p in c))) for c in cuts}
    assert set(got) <= set(chance)
    assert all(abs(got[k] / n - v / sum(chance.values())) < 0.02 for k, v in chance.items())


def test_long_texts_have_the_same_pieces_in_parts(pieces, monkeypatch):
    text = "  ab cd\n  x  " * 300 + "é" * 700
    found = []
    for size in (1 << 16, 50):
        monkeypatch.setattr(piece_lattice, "CHUNK_CHARS", size)
        parts = list(piece_lattice.parts_of(text))
        places, keys = np.array([p for p, _ in parts]), np.full(len(parts), 7)
        found.append((len(parts), sample_pieces(pieces, [t for _, t in parts], places, keys, 1.0)[0].tolist()))
    assert found[0][0] == 1 < found[1][0] and found[0][1] == found[1][1]


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = [*ODD, "it's  we'll<|endoftext|> x", "x  y", "1234 abc"] + \
        ["".join(rng.choice("ab '\n\t.1é sd<") for _ in range(rng.randint(0, 40))) for _ in range(500)]
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text", path, "n").collect()
    library = Tokenizer.from_file(path)
    assert {r.id: r.n for r in got} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
