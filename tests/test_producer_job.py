import datetime as dt
import os
import tempfile
import time

import pandas as pd

from eventflow.cli import main
from eventflow.operators import producer as pr
from eventflow.plans import producer as pp
from eventflow.sources.topics import read_envelope_stream
from eventflow.streaming.producer import start_producer, stop_after
from tests.helpers import data_dir

RUN = "run_id long, topic string, vocabulary array<string>, events long, pause_ms int, seed long, started_at timestamp"


def test_each_event_is_published_once_when_it_is_due(spark):
    # Made-up runs: one without end and one with three events, both started 60 s ago, and one that starts later.
    start = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=60)
    runs = spark.createDataFrame([(5, " events ", ["one", "two"], None, 500, 1, start),
                                  (6, "events", ["one"], 3, 0, 2, start),
                                  (7, "events", ["one"], 1, 500, 3, start + dt.timedelta(hours=1))], RUN)
    work = tempfile.mkdtemp(prefix="producer-job-", dir="/tmp")
    for _ in range(2):  # stopped and started again
        query, moment = start_producer(runs, f"{work}/topics", f"{work}/checkpoint"), time.time() + 3
        stop_after(query, int(moment * 1e6))
    end = time.time()
    got = spark.read.parquet(f"{work}/topics").toPandas()
    assert set(got.topic) == {"events"} and set(got.partition) == {0, 1}
    endless = got[got.partition == 0]
    assert sorted(endless.offset) == list(range(len(endless)))
    assert 2 * (moment - start.timestamp()) <= len(endless) <= 2 * (end - start.timestamp()) + 1
    assert sorted(got[got.partition == 1].offset) == [0, 1, 2]
    want = {(r.run_id, r.seq): (r.event_time, r.name) for r in pr.paced_events(runs.where("run_id < 7")).toPandas().itertuples()}
    for r in got.itertuples():
        at, name = want[5 + r.partition, r.offset]
        assert r.timestamp == at and f'"name":"{name}"' in bytes(r.value).decode()


def test_table_after_producer_and_ingest(spark):
    root = data_dir("sf0.001")
    got = pp.produce_and_ingest(spark, root).toPandas()
    runs = pd.read_parquet(f"{root}/producer_runs.parquet")
    topic = {r.run_id: r.topic.strip() for r in runs.itertuples()}
    events = pp.generate_event_stream(spark, root).toPandas()
    events = events[events.run_id.map(topic) == "events"]
    store = pd.read_parquet(f"{root}/event_store.parquet")
    assert len(got) == len(store) + len(events) and got.id.is_unique
    rows = set(zip(got.id, got.name.where(got.name.notna(), None)))
    assert set(zip(store.id, store.name.where(store.name.notna(), None))) <= rows
    seeded = events[events.run_id.isin(runs[runs.seed.notna()].run_id)]
    assert len(seeded) and set(zip(seeded.id, seeded.name)) <= rows


def test_command(spark):
    # Made-up run.
    work = tempfile.mkdtemp(prefix="producer-command-", dir="/tmp")
    spark.createDataFrame([(1, "texts", ["one"], 4, 10, 1, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))], RUN).write.parquet(f"{work}/runs")
    for _ in range(2):
        assert main(["produce", "--runs", f"{work}/runs", "--folder", f"{work}/topics", "--checkpoint", f"{work}/c", "--once"]) == 0
    assert os.path.isdir(f"{work}/topics/topic=texts")
    query = read_envelope_stream(spark, f"{work}/topics").writeStream.format("memory").queryName("published").trigger(availableNow=True).start()
    query.awaitTermination(100)
    assert [r["offset"] for r in spark.table("published").orderBy("offset").collect()] == [0, 1, 2, 3]
