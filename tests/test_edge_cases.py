"""Hand-built rows for the corner cases of tokenizing, upserts, seeding and ids."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.functions.events import strict_int_id
from eventflow.functions.text import split_at_spaces, utf8_text
from eventflow.operators import words as wd
from eventflow.operators.envelopes import parse_topic_list
from eventflow.schemas import ENVELOPE, EVENT, WORD_TOTAL
from eventflow.sources.keyed_table import KeyedTable
from eventflow.streaming.ingest import apply_batch

TOKENS = [("one two one", ["one", "two", "one"]), ("One one,", ["One", "one,"]), ("a  b", ["a", "", "b"]),
          (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("   ", []), ("a\tb\nc", ["a\tb\nc"]), ("a \n", ["a", "\n"])]


def test_split_at_single_spaces(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "name string")
    got = {r.name: list(r.t) for r in df.select("name", split_at_spaces(F.col("name")).alias("t")).collect()}
    assert got == dict(TOKENS)


def test_bytes_repair_and_topic_lists(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF]),), (b"",), (None,)], "value binary")
    assert [r.t for r in df.select(utf8_text("value").alias("t")).collect()] == ["a\ufffd", "", None]
    assert parse_topic_list("click, view,click") == ["click", "view"]
    with pytest.raises(ValueError):
        parse_topic_list(" , ")


def test_integer_ids(spark):
    cases = [("7", 7, True), ("7.0", 7, True), (None, None, True), ("2147483648", None, False),
             ("00000000-0000-4000-8000-000000000001", None, False), ("1.5", None, False), ("-2147483648", -2147483648, True)]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "id string")
    value, ok = strict_int_id(F.col("id"))
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [(v, k) for _, v, k in cases]


def _envelopes(spark, rows, start_offset):
    # Made-up payloads for the test.
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    data = [(None, p.encode() if p is not None else None, "events", 0, start_offset + i,
             base + dt.timedelta(seconds=start_offset + i), 0) for i, p in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE)


def test_upserts_follow_batches_and_replays_change_nothing(spark):
    work = tempfile.mkdtemp(prefix="upserts-", dir="/tmp")
    table = KeyedTable.create(spark, f"{work}/table", "id", EVENT)
    quarantine = f"{work}/q"
    b0 = _envelopes(spark, ['{"id":"a","name":"one"}', '{"id":"b","name":"two"}', '{"id":"a","name":"three"}'], 0)
    b1 = _envelopes(spark, ['{"id":"b","name":null}', '{"id":"c","name":"four"}', '{"name":"x"}', None], 10)
    apply_batch(b0, table, 0, 0, quarantine, ["events"])
    apply_batch(b1, table, 0, 1, quarantine, ["events"])
    first = {r.id: r.name for r in table.read().collect()}
    assert first == {"a": "three", "b": None, "c": "four"}
    apply_batch(b1, table, 0, 1, quarantine, ["events"])
    assert {r.id: r.name for r in table.read().collect()} == first
    apply_batch(_envelopes(spark, ['{"id":"c","name":"five"}'], 20), table, 1, 0, quarantine, ["events"])
    assert {r.id: r.name for r in table.read().collect()} == {"a": "three", "b": None, "c": "five"}
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).select("reason").distinct().collect())
    assert reasons == ["missing_id", "tombstone"]
    assert table.reset().read().count() == 0


def test_seeded_running_and_batch_totals(spark):
    seed = spark.createDataFrame([("one", 10), ("ten", 7)], WORD_TOTAL)
    names = [(0, 0, "one two one"), (0, 1, "two"), (1, 2, "one three"), (2, 3, "three one")]
    records = spark.createDataFrame(names, "batch_rank long, offset long, name string").withColumn(
        "partition", F.lit(0)).withColumn("batch_id", F.col("batch_rank"))
    occ = wd.words(records, ["batch_rank", "batch_id", "partition", "offset"])
    running = [(r.word, r.amount) for r in wd.running_totals(occ, seed).orderBy("offset", "pos").collect()]
    assert running == [("one", 11), ("two", 1), ("one", 12), ("two", 2), ("one", 13), ("three", 1),
                       ("three", 2), ("one", 14)]
    per_batch = {(r.batch_id, r.word): r.amount for r in wd.batch_totals(occ, seed).collect()}
    assert per_batch == {(0, "one"): 12, (0, "two"): 2, (1, "one"): 13, (1, "three"): 1, (2, "one"): 14,
                         (2, "three"): 2}
    totals = {r.word: r.amount for r in wd.seeded_totals(wd.count_words(occ), seed).collect()}
    assert totals == {"one": 14, "two": 2, "three": 2, "ten": 7}
    assert sum(totals.values()) == 10 + 7 + occ.count()


def test_totals_do_not_wrap(spark):
    seed = spark.createDataFrame([("w", 2147483647)], WORD_TOTAL)
    counts = spark.createDataFrame([("w", 1)], "word string, amount long")
    assert wd.seeded_totals(counts, seed).first().amount == 2147483648


def test_ingest_applies_its_rules_to_every_subscribed_topic(spark):
    work = tempfile.mkdtemp(prefix="ingest-topics-", dir="/tmp")
    table = KeyedTable.create(spark, f"{work}/table", "id", EVENT)
    base = dt.datetime(2026, 3, 2)
    # Made-up payloads: a text event without a name is still a valid event for the ingest job.
    data = [(None, b'{"id":"e1","name":"one"}', "events", 0, 1, base, 0),
            (None, b'{"id":7}', "texts", 0, 1, base, 0),
            (None, b'{"name":"no id"}', "texts", 0, 2, base, 0)]
    apply_batch(spark.createDataFrame(data, ENVELOPE), table, 0, 0, f"{work}/q", ["events", "texts"])
    assert {r.id: r.name for r in table.read().collect()} == {"e1": "one", "7": None}
    assert [r.reason for r in spark.read.parquet(f"{work}/q").collect()] == ["missing_id"]
