import pandas as pd
import pytest

from eventflow.plans import ingest as pi
from tests import model
from tests.helpers import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    rec = model.records(root)
    return root, rec, model.ingest(root, rec)


def test_ingest_events(spark, case):
    root, _, table = case
    want = pd.DataFrame({"id": list(table), "name": list(table.values())})
    assert_same_rows(pi.ingest_events(spark, root), want)
    assert_same_rows(pi.compact_event_table(spark, root), want)


def test_event_changes_replay_to_ingest(spark, case):
    root, rec, table = case
    g = model.good_events(model.batch_ranks(root, rec, "event-ingest"))
    g = g.sort_values(["batch_rank", "timestamp", "topic", "partition", "offset"])
    store = pd.read_parquet(f"{root}/event_store.parquet")
    state = {i: (None if pd.isna(n) else n) for i, n in zip(store.id, store.name)}
    rows = []
    for r in g.itertuples():
        if r.id not in state:
            change, old = "insert", None
        else:
            old = state[r.id]
            change = "noop" if old == r.name else "update"
        rows.append((r.partition, r.offset, r.id, old, r.name, change))
        state[r.id] = r.name
    want = pd.DataFrame(rows, columns=["partition", "offset", "id", "old_name", "new_name", "change"])
    assert_same_rows(pi.event_changes(spark, root), want)
    assert state == table


def test_diff_and_distribution(spark, case):
    root, _, table = case
    store = pd.read_parquet(f"{root}/event_store.parquet")
    before = {i: (None if pd.isna(n) else n) for i, n in zip(store.id, store.name)}
    rows = []
    for i, new in table.items():
        if i not in before:
            rows.append((i, None, new, "added"))
        elif before[i] != new:
            rows.append((i, before[i], new, "cleared" if new is None and before[i] is not None else "changed"))
    want = pd.DataFrame(rows, columns=["id", "old_name", "new_name", "status"])
    assert_same_rows(pi.event_table_diff(spark, root), want)
    names = pd.Series(list(table.values()), dtype="object")
    dist = names.value_counts(dropna=False).reset_index()
    dist.columns = ["name", "ids"]
    dist["share"] = dist.ids / len(table)
    assert_same_rows(pi.name_distribution(spark, root), dist)


def test_replay_by_batch(spark, case):
    root, rec, _ = case
    g = model.good_events(model.batch_ranks(root, rec, "event-ingest"))
    g = g.sort_values(["batch_rank", "timestamp", "topic", "partition", "offset"])
    store = pd.read_parquet(f"{root}/event_store.parquet")
    state = {i: (None if pd.isna(n) else n) for i, n in zip(store.id, store.name)}
    c = pd.read_parquet(f"{root}/committed_offsets.parquet")
    c = c[c.query_name == "event-ingest"]
    batches = sorted(set(c.batch_id)) + [c.batch_id.max() + 1]
    rows = []
    for b in batches:
        part = g[g.batch_rank == b]
        winners = part.drop_duplicates("id", keep="last")
        ins = upd = same = 0
        for r in winners.itertuples():
            if r.id not in state:
                ins += 1
            elif state[r.id] != r.name:
                upd += 1
            else:
                same += 1
            state[r.id] = r.name
        rows.append((b, len(state), ins, upd, same))
    want = pd.DataFrame(rows, columns=["batch_id", "table_rows", "inserted", "updated", "unchanged"])
    assert_same_rows(pi.replay_event_table_by_batch(spark, root), want)


def test_resume_after_stop(spark, case):
    root, rec, _ = case
    g = model.good_events(model.batch_ranks(root, rec, "event-ingest"))
    p = g[g.batch_id.isna()].sort_values(["timestamp", "topic", "partition", "offset"])
    want = p.drop_duplicates("id", keep="last")[["id", "name", "timestamp", "partition", "offset"]]
    assert_same_rows(pi.resume_ingest_after_stop(spark, root), want)


def test_watermarked_counts(spark, case):
    root, rec, _ = case
    g = model.good_events(model.batch_ranks(root, rec, "event-ingest"))
    mx = g.groupby("batch_rank").timestamp.max().sort_index()
    wm, seen = {}, None
    for b, m in mx.items():
        wm[b] = None if seen is None else seen - pd.Timedelta("10min")
        seen = m if seen is None else max(seen, m)
    g["window_start"] = g.timestamp.dt.floor("5min")
    g["late"] = [wm[b] is not None and ws + pd.Timedelta("5min") <= wm[b]
                 for b, ws in zip(g.batch_rank, g.window_start)]
    want = g.groupby(["window_start", "name"], dropna=False).agg(
        messages=("late", lambda s: int((~s).sum())), dropped=("late", "sum")).reset_index()
    assert_same_rows(pi.watermarked_window_counts(spark, root), want)


@pytest.mark.parametrize("last", [1, 2, None])
def test_live_table_and_snapshots_follow_the_committed_batches(spark, case, last):
    root, rec, _ = case
    good = model.good_events(model.batch_ranks(root, rec, "event-ingest"))
    good = good[good.batch_id.notna()].sort_values(["batch_rank", "timestamp", "topic", "partition", "offset"])
    log = pd.read_parquet(f"{root}/committed_offsets.parquet")
    times = log[log.query_name == "event-ingest"].groupby("batch_id").committed_at.max()
    batches = sorted(times.index)
    store = pd.read_parquet(f"{root}/event_store.parquet")
    if last is None:
        want = {i: (i, None if pd.isna(n) else n, None, None) for i, n in zip(store.id, store.name)}
        want |= {r.id: (r.id, r.name, r.batch_rank, times[r.batch_rank]) for r in good.itertuples()}
        want = pd.DataFrame(want.values(), columns=["id", "name", "batch_id", "committed_at"]).astype({"batch_id": "Int64"})
        assert_same_rows(pi.read_live_event_table(spark, root), want)
        with pytest.raises(ValueError, match="never committed"):
            pi.event_table_snapshot_at_batch(spark, root, batches[-1] + 1)
        return
    held = {i: None if pd.isna(n) else n for i, n in zip(store.id, store.name)}
    held |= {r.id: r.name for r in good[good.batch_rank <= batches[-last]].itertuples()}
    got = pi.event_table_snapshot_at_batch(spark, root, *([] if last == 2 else [batches[-last]]))
    assert_same_rows(got, pd.DataFrame({"id": list(held), "name": list(held.values())}))
