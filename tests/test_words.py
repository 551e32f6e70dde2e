import collections
import math
import tempfile
import unicodedata

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from eventflow.operators import words as wd
from eventflow.plans import words as pw
from eventflow.schemas import ENVELOPE, WORD_TOTAL
from eventflow.sources import tables
from eventflow.sources.keyed_table import KeyedTable
from eventflow.sources.topics import read_envelope_stream
from eventflow.streaming.word_count import start_strict_word_count
from tests import model
from tests.helpers import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    rec = model.records(root)
    texts = model.text_records(rec)
    toks = [(r.partition, r.offset, i, w, r.timestamp) for r in texts.itertuples()
            for i, w in enumerate(model.java_split(r.name))]
    return root, rec, texts, toks


def totals(root, toks):
    counts = collections.Counter(w for *_, w, _ in toks if w != "")
    stored = model.seed(root)
    out = {w: (a or 0) for w, a in stored.items()}
    for w, n in counts.items():
        out[w] = out.get(w, 0) + n
    return out


def test_tokenize(spark, case):
    root, _, _, toks = case
    want = pd.DataFrame([t[:4] for t in toks], columns=["partition", "offset", "pos", "word"])
    assert_same_rows(pw.tokenize(spark, root), want)


def test_word_count_and_totals(spark, case):
    root, _, _, toks = case
    counts = collections.Counter(w for *_, w, _ in toks if w != "")
    assert_same_rows(pw.word_count(spark, root), pd.DataFrame(list(counts.items()), columns=["word", "amount"]))
    tot = totals(root, toks)
    want = pd.DataFrame(list(tot.items()), columns=["word", "amount"])
    assert_same_rows(pw.count_words(spark, root), want)
    stored = model.seed(root)
    over = [(w, stored.get(w) or 0, a) for w, a in tot.items() if a > 2147483647]
    assert_same_rows(pw.word_total_overflow(spark, root), pd.DataFrame(over, columns=["word", "stored", "amount"]))
    ranked = sorted(tot.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    top = pd.DataFrame([(i + 1, w, a) for i, (w, a) in enumerate(ranked)], columns=["rank", "word", "amount"])
    assert_same_rows(pw.top_words(spark, root), top)
    seen = set(counts)
    only = pd.DataFrame([(w, a) for w, a in stored.items() if w not in seen], columns=["word", "amount"])
    assert_same_rows(pw.seed_only_words(spark, root), only)


def _ranked(root, rec):
    r = model.batch_ranks(root, rec, "word-counter")
    t = r[r.defect.isna() & r.name.notna()]
    rows = [(b, bid, p, o, i, w) for b, bid, p, o, name in zip(t.batch_rank, t.batch_id, t.partition, t.offset, t.name)
            for i, w in enumerate(model.java_split(name)) if w != ""]
    return sorted(rows, key=lambda x: (x[0], x[2], x[3], x[4]))


def test_running_and_batch_totals(spark, case):
    root, rec, _, _ = case
    stored = model.seed(root)
    seen = collections.Counter()
    running, per_batch = [], {}
    for b, _, p, o, i, w in _ranked(root, rec):
        seen[w] += 1
        amount = (stored.get(w) or 0) + seen[w]
        running.append((p, o, i, w, amount))
        per_batch[(b, w)] = amount
    assert_same_rows(pw.running_count(spark, root),
                     pd.DataFrame(running, columns=["partition", "offset", "pos", "word", "amount"]))
    assert_same_rows(pw.micro_batch_totals(spark, root),
                     pd.DataFrame([(b, w, a) for (b, w), a in per_batch.items()], columns=["batch_id", "word", "amount"]))


def test_resume_word_count(spark, case):
    root, rec, _, toks = case
    tot = totals(root, toks)
    pending = collections.Counter(w for b, bid, *_, w in _ranked(root, rec) if pd.isna(bid))
    want = pd.DataFrame([(w, tot[w], n) for w, n in pending.items()], columns=["word", "amount", "pending"])
    assert_same_rows(pw.resume_word_count_after_stop(spark, root), want)


def test_bigrams_and_hours(spark, case):
    root, _, texts, toks = case
    pairs = collections.Counter()
    for name in texts.name:
        ws = [w for w in model.java_split(name) if w != ""]
        pairs.update(zip(ws, ws[1:]))
    want = pd.DataFrame([(a, b, n) for (a, b), n in pairs.items()], columns=["first", "second", "pairs"])
    assert_same_rows(pw.word_bigrams(spark, root), want)
    hourly = collections.Counter((ts.floor("h"), w) for *_, w, ts in toks if w != "")
    want_h = pd.DataFrame([(h, w, n) for (h, w), n in hourly.items()], columns=["window_start", "word", "amount"])
    assert_same_rows(pw.words_per_hour(spark, root), want_h)
    h0 = min(h for h, _ in hourly)
    rows = []
    for (h, w), n in hourly.items():
        if h < h0 + pd.Timedelta(hours=24) or n < 20:
            continue
        base = sum(hourly.get((h - pd.Timedelta(hours=k), w), 0) for k in range(1, 25)) / 24
        score = (n - base) / math.sqrt(base + 1)
        if score >= 5:
            rows.append((h, w, n, base, score))
    assert_same_rows(pw.trending_words(spark, root),
                     pd.DataFrame(rows, columns=["window_start", "word", "amount", "baseline", "score"]))


def _fold(w):
    t = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", w).lower())
    while t and unicodedata.category(t[0]).startswith("P"):
        t = t[1:]
    while t and unicodedata.category(t[-1]).startswith("P"):
        t = t[:-1]
    return t


def test_normalized_count(spark, case):
    root, _, texts, _ = case
    ws = "\t\n\x0b\x0c\r \x85\xa0                　"
    out = collections.Counter()
    for w, a in model.seed(root).items():
        out[_fold(w)] += a or 0
    for name in texts.name:
        piece = []
        for ch in name + " ":
            if ch in ws:
                if piece:
                    out[_fold("".join(piece))] += 1
                piece = []
            else:
                piece.append(ch)
    out.pop("", None)
    assert_same_rows(pw.normalized_word_count(spark, root), pd.DataFrame(list(out.items()), columns=["word", "amount"]))


def test_retry_free_count(spark, case):
    root, rec, _, _ = case
    t = rec[rec.topic == "texts"].copy()
    t["vkey"] = [None if v is None else bytes(v) for v in t.value]
    t = t.sort_values("offset").drop_duplicates(["partition", "vkey", "timestamp"])
    t = t[t.defect.isna() & t.name.notna()]
    counts = collections.Counter(w for name in t.name for w in model.java_split(name) if w != "")
    out = {w: (a or 0) for w, a in model.seed(root).items()}
    for w, n in counts.items():
        out[w] = out.get(w, 0) + n
    assert_same_rows(pw.retry_free_word_count(spark, root), pd.DataFrame(list(out.items()), columns=["word", "amount"]))


def test_sketch_bounds(spark, case):
    root, _, _, toks = case
    counts = collections.Counter(w for *_, w, _ in toks if w != "")
    n = sum(counts.values())
    got = dict(pw.heavy_hitter_words_approx(spark, root).toPandas().itertuples(index=False, name=None))
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0009 * n and counts[w] <= est <= counts[w] + 0.0001 * n
    days = collections.defaultdict(set)
    for *_, w, ts in toks:
        if w != "":
            days[ts.floor("D")].add(w)
    est = pw.distinct_words_per_day_approx(spark, root).toPandas()
    assert len(est) == len(days)
    for d, e in zip(est.day, est.words_estimate):
        exact = len(days[pd.Timestamp(d)])
        assert abs(e - exact) <= 0.05 * exact


def test_strict_ids_reject_only_bad_ids(spark):
    from eventflow.operators import words as wd
    from eventflow.plans import events as pe
    from eventflow.sources import tables

    root = data_dir("odd")
    lenient = wd.text_records(tables.messages(spark, root), ["partition", "offset"])
    strict = wd.text_records(tables.messages(spark, root), ["partition", "offset"], strict_ids=True)
    checked = pe.decode_text_events(spark, root).filter("good and name is not null").select("partition", "offset")
    assert_same_rows(strict.select("partition", "offset").distinct(), checked.distinct().toPandas())
    assert strict.count() <= lenient.count()


def test_strict_count_sets_bad_records_aside_once(spark):
    # Made-up text events: two good ones, a copy that comes later, and three that don't fit.
    work = tempfile.mkdtemp(prefix="strict-", dir="/tmp")
    values = ['{"id":1,"name":"a b  a"}', '{"name":"b"}', '{"id":"x","name":"a"}', '{"id":2}', "broken"]
    rows = [(None, v.encode(), "texts", 0, k, None, 0) for k, v in enumerate(values)]
    table = KeyedTable.create(spark, f"{work}/table", "word", WORD_TOTAL)
    table.upsert(spark.createDataFrame([("a", 5), ("c", None)], WORD_TOTAL), run=0, batch=0)
    trigger = {"availableNow": True}
    for part in (rows[:3], [rows[0], *rows[3:]], []):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{work}/in")
        start_strict_word_count(read_envelope_stream(spark, f"{work}/in"), table, f"{work}/c", f"{work}/q", trigger=trigger).awaitTermination(300)
    assert {r.word: r.amount for r in table.read().collect()} == {"a": 7, "b": 2, "c": None}
    aside = spark.read.parquet(f"{work}/q")
    assert sorted((r.offset, r.reason) for r in aside.collect()) == [(2, "bad_id"), (3, "null_name"), (4, "unparseable")]

    failing = start_strict_word_count(read_envelope_stream(spark, f"{work}/in"), table, f"{work}/c2", None, trigger=trigger)
    with pytest.raises(StreamingQueryException, match="rejected record"):
        failing.awaitTermination(300)
    assert {r.word: r.amount for r in table.read().collect()} == {"a": 7, "b": 2, "c": None}


def test_strict_count_of_the_log(spark):
    root = data_dir("odd")
    records = wd.text_records(tables.messages(spark, root), ["partition", "offset"], strict_ids=True)
    want = wd.seeded_totals(wd.count_words(wd.words(records, [])), tables.word_totals(spark, root))
    assert_same_rows(pw.count_words_strict(spark, root), want.toPandas())
