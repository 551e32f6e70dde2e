import os
import shutil
import tempfile
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.plans import ingest as pi
from eventflow.plans import words as pw
from eventflow.schemas import ENVELOPE, EVENT, WORD_TOTAL
from eventflow.sources.keyed_table import KeyedTable
from eventflow.sources.topics import read_envelope_stream
from eventflow.streaming.ingest import start_ingest
from eventflow.streaming.word_count import start_word_count
from tests import model
from tests.helpers import assert_same_rows, data_dir

ROOT = data_dir("odd")


def stage_batches(root: str, query: str, folder: str) -> list[str]:
    """Write the log as one file per committed batch of ``query`` (pending last), with rising times."""
    rec = model.records(root)
    ranked = model.batch_ranks(root, rec, query)
    rank_of = {(p, o): b for p, o, b in zip(ranked.partition, ranked.offset, ranked.batch_rank)}
    table = pq.read_table(f"{root}/messages.parquet")
    topic = model.QUERY_TOPIC[query]
    parts = table.column("partition").to_pylist()
    offs = table.column("offset").to_pylist()
    topics = table.column("topic").to_pylist()
    ranks = np.array([rank_of.get((p, o), 0) if t == topic else 0 for t, p, o in zip(topics, parts, offs)])
    files = []
    base = time.time() - 1000
    for i, b in enumerate(sorted(set(ranks))):
        path = os.path.join(folder, f"batch-{b:05d}.parquet")
        pq.write_table(table.filter(pa.array(ranks == b)), path)
        os.utime(path, (base + i, base + i))
        files.append(path)
    return files


def run_stream(start, spark, folder):
    stream = (spark.readStream.schema(spark.read.parquet(f"{ROOT}/messages.parquet").schema)
              .option("maxFilesPerTrigger", "1").parquet(folder))
    query = start(stream)
    query.awaitTermination(600)
    assert query.exception() is None


def test_ingest_stream_with_restart_matches_replay(spark):
    work = tempfile.mkdtemp(prefix="ingest-stream-", dir="/tmp")
    staging, live = os.path.join(work, "staging"), os.path.join(work, "live")
    os.makedirs(staging), os.makedirs(live)
    files = stage_batches(ROOT, "event-ingest", staging)
    table = KeyedTable.create(spark, f"{work}/table", "id", EVENT, base=f"{ROOT}/event_store.parquet")

    def start(stream):
        return start_ingest(stream, table, f"{work}/checkpoint", f"{work}/quarantine", " events,events",
                            run=0, trigger={"availableNow": True})

    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run_stream(start, spark, live)
    for f in files[half:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run_stream(start, spark, live)
    assert_same_rows(KeyedTable.open(spark, f"{work}/table").read(), pi.ingest_events(spark, ROOT).toPandas())
    quarantined = spark.read.parquet(f"{work}/quarantine").select("topic", "partition", "offset", "reason")
    rec = model.records(ROOT)
    bad = rec[rec.topic == "events"].copy()
    bad["reason"] = [model.ingest_reason(r) for r in bad.itertuples()]
    assert_same_rows(quarantined, bad[bad.reason.notna()][["topic", "partition", "offset", "reason"]])


def test_a_new_checkpoint_on_an_old_table_loses_no_update(spark):
    # Made-up events; the second job starts from scratch with the same table and quarantine.
    work = tempfile.mkdtemp(prefix="two-checkpoints-", dir="/tmp")
    table = KeyedTable.create(spark, f"{work}/table", "id", EVENT)
    for n, name in enumerate(["old", "new"]):
        rows = [(None, v.encode(), "events", 0, 10 * n + k, None, 0) for k, v in enumerate([f'{{"id":"a","name":"{name}"}}', "broken"])]
        spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", F.timestamp_seconds(F.lit(n))).write.parquet(f"{work}/in-{n}")
        start_ingest(read_envelope_stream(spark, f"{work}/in-{n}"), table, f"{work}/checkpoint-{n}", f"{work}/q",
                     trigger={"availableNow": True}).awaitTermination(300)
    assert [tuple(r) for r in table.read().collect()] == [("a", "new")]
    assert spark.read.parquet(f"{work}/q").count() == 2


def test_word_count_stream_with_restart_matches_replay(spark):
    work = tempfile.mkdtemp(prefix="words-stream-", dir="/tmp")
    staging, live = os.path.join(work, "staging"), os.path.join(work, "live")
    os.makedirs(staging), os.makedirs(live)
    files = stage_batches(ROOT, "word-counter", staging)
    table = KeyedTable.create(spark, f"{work}/table", "word", WORD_TOTAL, base=f"{ROOT}/word_totals.parquet")

    def start(stream):
        return start_word_count(stream, table, f"{work}/checkpoint", "texts", run=0, trigger={"availableNow": True})

    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run_stream(start, spark, live)
    for f in files[half:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run_stream(start, spark, live)
    got = KeyedTable.open(spark, f"{work}/table").read().select(
        "word", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))
    assert_same_rows(got, pw.count_words(spark, ROOT).toPandas())


def test_running_count_stream_with_restart_matches_batch(spark):
    from eventflow.streaming.running_count import start_running_count

    work = tempfile.mkdtemp(prefix="running-stream-", dir="/tmp")
    staging, live = os.path.join(work, "staging"), os.path.join(work, "live")
    os.makedirs(staging), os.makedirs(live)
    files = stage_batches(ROOT, "word-counter", staging)
    table = KeyedTable.create(spark, f"{work}/table", "word", WORD_TOTAL, base=f"{ROOT}/word_totals.parquet")

    def start(stream):
        return start_running_count(stream, table, f"{work}/checkpoint", f"{work}/out", "texts",
                                   trigger={"availableNow": True})

    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run_stream(start, spark, live)
    for f in files[half:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run_stream(start, spark, live)
    got = spark.read.parquet(f"{work}/out")
    assert_same_rows(got.select("partition", "offset", "pos", "word", "amount"),
                     pw.running_count(spark, ROOT).toPandas())


def test_quarantine_keeps_the_records_of_every_checkpoint(spark):
    from eventflow.streaming.quarantine import start_quarantine

    work = tempfile.mkdtemp(prefix="quarantine-stream-", dir="/tmp")
    live = os.path.join(work, "live")
    os.makedirs(live)
    shutil.copyfile(f"{ROOT}/messages.parquet", f"{live}/messages.parquet")

    def rejected(checkpoint, run):
        run_stream(lambda stream: start_quarantine(stream, f"{work}/q", f"{work}/{checkpoint}", "texts",
                                                   {"availableNow": True}, "words", run), spark, live)
        return spark.read.parquet(f"{work}/q").count()

    once = rejected("first", 0)
    assert once > 0
    assert rejected("second", 1) == 2 * once
    assert rejected("third", 1) == 3 * once  # another job with an equal run
    for name in ("0", ".0.crc"):
        os.remove(f"{work}/third/commits/{name}")
    assert rejected("third", 1) == 3 * once  # the batch is replayed
