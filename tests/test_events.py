import datetime as dt

import pandas as pd
import pytest

from eventflow.functions.events import decode_events as decode
from eventflow.functions.lenient_json import read_event
from eventflow.operators import events as ev
from eventflow.plans import events as pe
from tests import model
from tests.helpers import assert_same_rows, data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    root = data_dir(request.param)
    return root, model.records(root)


def test_decode_matches_brute_force(spark, case):
    root, _ = case
    m = pd.read_parquet(f"{root}/messages.parquet")
    dec = [model.decode_value(v) for v in m["value"]]
    want = pd.DataFrame({"topic": m.topic, "partition": m.partition, "offset": m.offset,
                         "id": [d[0] for d in dec], "name": [d[1] for d in dec],
                         "good": [d[2] is None for d in dec]})
    assert_same_rows(pe.decode_events(spark, root), want)


def test_latest_by_key(spark, case):
    root, rec = case
    g = model.good_events(rec).sort_values(["timestamp", "partition", "offset"])
    want = g.groupby("id", as_index=False).last()[["id", "name", "timestamp", "partition", "offset"]]
    # groupby.last skips nulls; take the last row instead
    want = g.drop_duplicates("id", keep="last")[["id", "name", "timestamp", "partition", "offset"]]
    assert_same_rows(pe.latest_by_key(spark, root), want)


def test_unexpected_names_and_malformed_ids(spark, case):
    root, rec = case
    g = model.good_events(rec)
    vocab = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten"]
    u = g[g.name.notna() & ~g.name.isin(vocab)].groupby("name").size().reset_index(name="messages")
    u["name_length"] = u["name"].str.len()
    assert_same_rows(pe.unexpected_names(spark, root), u)
    bad = g[~g.id.str.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")]
    want = bad.groupby("id").agg(messages=("offset", "size"), first_seen=("timestamp", "min"),
                                 last_seen=("timestamp", "max")).reset_index()
    assert_same_rows(pe.malformed_event_ids(spark, root), want)


def test_hot_ids(spark, case):
    root, rec = case
    g = model.good_events(rec)
    c = g.groupby("id").size().reset_index(name="messages")
    c = c.sort_values(["messages", "id"], ascending=[False, True]).head(20).reset_index(drop=True)
    c["rank"] = range(1, len(c) + 1)
    c["share"] = c["messages"] / len(g)
    assert_same_rows(pe.hot_ids(spark, root), c[["rank", "id", "messages", "share"]])


def test_first_last_seen(spark, case):
    root, rec = case
    g = model.good_events(rec)
    want = g.groupby("id").agg(first_seen=("timestamp", "min"), last_seen=("timestamp", "max"),
                               messages=("offset", "size"), distinct_names=("name", "nunique")).reset_index()
    assert_same_rows(pe.id_first_last_seen(spark, root), want)


def test_windows(spark, case):
    root, rec = case
    g = model.good_events(rec)
    g["window_start"] = g.timestamp.dt.floor("5min")
    want = g.groupby(["window_start", "name"], dropna=False).size().reset_index(name="messages")
    assert_same_rows(pe.name_counts_5min(spark, root), want)
    both = pd.concat([g.assign(window_start=g.window_start), g.assign(window_start=g.window_start - pd.Timedelta("5min"))])
    want2 = both.groupby(["window_start", "name"], dropna=False).size().reset_index(name="messages")
    want2["window_end"] = want2.window_start + pd.Timedelta("10min")
    assert_same_rows(pe.sliding_name_counts(spark, root), want2)


def _sessions(df, key, gap):
    out = []
    for k, grp in df.sort_values("timestamp").groupby(key):
        ts = list(grp.timestamp)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return out


def test_sessions(spark, case):
    root, rec = case
    g = model.good_events(rec)
    rows = _sessions(g, "id", pd.Timedelta("30min"))
    want = pd.DataFrame(rows, columns=["id", "session_start", "session_end", "messages"])
    assert_same_rows(pe.id_sessions(spark, root), want)


def test_heartbeat_gaps(spark, case):
    root, rec = case
    s = rec[(rec.topic == "signals") & rec.defect.isna() & rec.id.notna() & (rec.id != "")]
    rows = []
    for node, grp in s.sort_values("timestamp").groupby("id"):
        ts = list(grp.timestamp)
        for a, b in zip(ts, ts[1:]):
            if b - a > pd.Timedelta("10min"):
                rows.append((node, a, b, (b - a).total_seconds()))
    want = pd.DataFrame(rows, columns=["id", "gap_start", "gap_end", "gap_seconds"])
    assert_same_rows(pe.heartbeat_gaps(spark, root), want)


def test_quarantine_and_rates(spark, case):
    root, rec = case
    r = rec[rec.topic.isin(["events", "texts"])].copy()

    def reason(row):
        if row.defect is not None:
            return row.defect
        if row.topic == "events":
            return model.ingest_reason(row)
        return "null_name" if row.name is None else None

    r["reason"] = [reason(x) for x in r.itertuples()]
    q = r[r.reason.notna()][["topic", "partition", "offset", "timestamp", "reason", "value"]]
    assert_same_rows(pe.quarantine_bad_messages(spark, root), q)
    r["hour"] = r.timestamp.dt.floor("h")
    rates = r.groupby(["topic", "partition", "hour"]).agg(messages=("offset", "size"),
                                                         bad=("reason", "count")).reset_index()
    rates["rate"] = rates.bad / rates.messages
    assert_same_rows(pe.bad_record_rates(spark, root), rates)


def test_encode_round_trip(spark, case):
    root, _ = case
    store = pd.read_parquet(f"{root}/event_store.parquet")
    enc = pe.encode_events(spark, root).toPandas()
    back = {i: read_event(v) for i, v in zip(enc.id, enc.value)}
    for i, n in zip(store.id, store.name):
        got = back[i]
        assert got[2] is None and got[0] == i and got[1] == (None if pd.isna(n) else n)


def test_distinct_ids_estimate_within_bounds(spark, case):
    root, rec = case
    g = model.good_events(rec)
    exact = g.groupby(g.timestamp.dt.floor("h")).id.nunique()
    est = pe.distinct_ids_per_hour_approx(spark, root).toPandas().set_index("hour").ids_estimate
    assert len(est) == len(exact)
    errors = [abs(est[pd.Timestamp(h)] - n) / n for h, n in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_lenient_reader_cases():
    # Payloads below are made up for the test.
    assert read_event('{"id":"a","name":"one"}') == ("a", "one", None)
    assert read_event("{id:a,name:one}") == ("a", "one", None)
    assert read_event('{"id":1.50,"name":"one"}') == ("1.50", "one", None)
    assert read_event('{"id":"a","name":"one"} x')[2] == "unparseable"
    assert read_event('{"id":"a","name":{"x":1}}')[2] == "nested_value"
    assert read_event('{"id":"a", # note\n "name":"b"}') == ("a", "b", None)
    assert read_event('{"id":"a","id":"b","name":"one"}') == ("b", "one", None)
    assert read_event('{"ID":"a","Name":"one"}') == (None, None, None)
    assert read_event("[1]")[2] == "unparseable"
    assert read_event("null")[2] == "unparseable"
    assert read_event('{"id":"a","name":"x","extra":[1,{"y":[2]}]}') == ("a", "x", None)
    assert read_event("{'id':'it\\'s','name':null}") == ("it's", None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_history_orders_records_by_time(spark, scale):
    root = data_dir(scale)
    good = model.good_events(model.records(root)).sort_values(["timestamp", "partition", "offset"])
    store = pd.read_parquet(f"{root}/event_store.parquet")
    entries = {i: [(None, None if pd.isna(n) else n)] for i, n in zip(store.id, store.name)}
    for r in good.drop_duplicates(["id", "timestamp"], keep="last").itertuples():
        entries.setdefault(r.id, []).append((r.timestamp, r.name))
    want = []
    for key, found in entries.items():
        starts = [e for k, e in enumerate(found) if not k or found[k - 1][1] != e[1]]
        want += [(key, k + 1, name, at, starts[k + 1][0] if k + 1 < len(starts) else None) for k, (at, name) in enumerate(starts)]
    assert_same_rows(pe.event_name_history(spark, root), pd.DataFrame(want, columns=["id", "version", "name", "valid_from", "valid_to"]))


def test_name_history_sorts_its_entries_once_and_splits_hot_ids(spark):
    rows = [(f"id{i % 3}", "events", i % 2, i, dt.datetime(2026, 3, 1, 0, i * 7 % 60, i % 5), [None, "one", "two"][i * i % 5 % 3]) for i in range(120)]
    good = spark.createDataFrame(rows + rows[:9], "id string, topic string, partition int, offset long, timestamp timestamp, name string")
    stored = spark.createDataFrame([("id0", "one"), ("other", None)], "id string, name string")
    whole, split = ev.name_versions(good, stored), ev.name_versions(good, stored, most=10)
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))


def test_only_white_space_may_surround_an_object(spark):
    # Made-up payloads: characters that line ends match, but JSON does not know.
    df = spark.createDataFrame([(v.encode(),) for v in ('{"id":"7"}', '{"id":"7"}\n', '{"id":"7"}\x85', '{"id":"7"}\u2028')], "value binary")
    assert [r.good for r in decode(df, []).select("good").collect()] == [True, True, False, False]
