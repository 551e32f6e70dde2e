import collections
import math
import re

import pandas as pd
import pytest

from eventflow.functions.lenient_json import read_event
from eventflow.operators import producer as pr
from eventflow.plans import producer as pp
from tests.helpers import assert_same_rows, data_dir, duck

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_check_and_conflicts_match_sql(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same_rows(pp.producer_run_check(spark, root), con.sql(pp.PRODUCER_RUN_CHECK_SQL).df())
    assert_same_rows(pp.checkpoint_conflicts(spark, root), con.sql(pp.CHECKPOINT_CONFLICTS_SQL).df())
    assert_same_rows(pp.validate_launch_args(spark, root), con.sql(pp.VALIDATE_LAUNCH_ARGS_SQL).df())


def _names(text):
    return [p.strip() for p in text.split(",") if p.strip()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_launch_args(spark, scale):
    root = data_dir(scale)
    launches = pd.read_parquet(f"{root}/launches.parquet")
    rows = []
    for r in launches.itertuples():
        args = list(r.args)
        brokers = _names(args[0]) if len(args) >= 1 else None
        topics = list(dict.fromkeys(_names(args[1]))) if len(args) >= 2 else None
        error = ("missing arguments" if len(args) < 2 else "too many arguments" if len(args) > 2
                 else "no brokers" if not brokers else "no topics" if not topics else None)
        rows.append((r.launch_id, r.app, brokers, topics, error is None, error))
    want = pd.DataFrame(rows, columns=["launch_id", "app", "brokers", "topics", "valid", "error"])
    assert_same_rows(pp.validate_launch_args(spark, root), want)


def test_produced_events(spark):
    root = data_dir("sf0.01")
    runs = pd.read_parquet(f"{root}/producer_runs.parquet")
    out = pp.produce_events(spark, root).toPandas()
    expected = {r.run_id: (int(r.events) if not pd.isna(r.events) else 0)
                for r in runs.itertuples()
                if r.vocabulary is not None and any(w is not None for w in r.vocabulary)}
    got = out.groupby("run_id").size().to_dict()
    assert got == {k: v for k, v in expected.items() if v > 0}
    decoded = [read_event(v) for v in out.value]
    assert all(d[2] is None for d in decoded)
    ids = [d[0] for d in decoded]
    assert len(set(ids)) == len(ids) and all(UUID4.fullmatch(i) for i in ids)
    for r in runs.itertuples():
        if r.run_id not in got:
            continue
        words = [w for w in r.vocabulary if w is not None]
        part = out[out.run_id == r.run_id]
        assert set(part.topic) == {r.topic.strip()}
        assert sorted(part.seq) == list(range(len(part)))
        if len(part) >= 1000:
            names = collections.Counter(read_event(v)[1] for v in part.value)
            n, k = len(part), len(words)
            for w in set(words):
                p = words.count(w) / k
                assert abs(names[w] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1e-9


def test_generation_is_independent_of_partitioning(spark):
    runs = spark.read.parquet(f"{data_dir('sf0.01')}/producer_runs.parquet").filter("seed is not null")
    a = pr.generated_events(runs, chunk_rows=97).toPandas()
    b = pr.generated_events(runs.repartition(5), chunk_rows=1000).toPandas()
    key = ["run_id", "seq"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_paced_stream(spark):
    root = data_dir("sf0.01")
    runs = pd.read_parquet(f"{root}/producer_runs.parquet")
    out = pp.generate_event_stream(spark, root).toPandas()
    for r in runs.itertuples():
        usable = r.vocabulary is not None and any(w is not None for w in r.vocabulary)
        events = None if pd.isna(r.events) else int(r.events)
        pause = r.pause_ms if r.pause_ms > 0 else 500 if events is None else 0
        if not usable:
            expect = 0
        elif pause == 0:
            expect = max(events, 0)
        else:
            due = math.ceil(600000 / pause)
            expect = due if events is None else min(due, events)
        part = out[out.run_id == r.run_id]
        assert len(part) == expect
        if expect:
            start = pd.Timestamp(r.started_at).tz_convert("UTC").tz_localize(None)
            assert (part.event_time < start + pd.Timedelta("10min")).all()
    produced = pr.generated_events(spark.read.parquet(f"{root}/producer_runs.parquet")).toPandas()
    merged = out.merge(produced, on=["run_id", "seq"], suffixes=("", "_p"))
    seeded = set(runs[runs.seed.notna()].run_id)
    m = merged[merged.run_id.isin(seeded)]
    assert (m.id == m.id_p).all() and (m.name == m.name_p).all()


def test_runs_without_a_positive_pause(spark):
    # Made-up runs: the pause and the number of events vary.
    start = pd.Timestamp("2026-03-02", tz="UTC").to_pydatetime()
    runs = spark.createDataFrame([(i, "events", ["one"], n, pause, 1, start) for i, (n, pause) in enumerate([(3, 0), (3, -5), (None, 0), (None, -5), (0, 0), (3, 5000)])],
                                 "run_id long, topic string, vocabulary array<string>, events long, pause_ms int, seed long, started_at timestamp")
    out = pr.paced_events(runs).toPandas()
    late = {i: sorted((part.event_time - part.event_time.min()).dt.total_seconds()) for i, part in out.groupby("run_id")}
    endless = [k / 2 for k in range(1200)]
    assert late == {0: [0] * 3, 1: [0] * 3, 2: endless, 3: endless, 5: [0, 5, 10]}
