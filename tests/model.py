"""A plain pandas model of decoding and the ingest rules, for brute-force checks."""

from __future__ import annotations

import pandas as pd

from eventflow.functions.lenient_json import read_event

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def decode_value(value):
    """(id, name, defect) of one payload."""
    if value is None:
        return None, None, "tombstone"
    text = bytes(value).decode("utf-8", "replace")
    if text.strip(WS) == "" or all(c in WS for c in text):
        return None, None, "blank"
    return read_event(text)


def records(root: str) -> pd.DataFrame:
    """Distinct records of messages, decoded."""
    m = pd.read_parquet(f"{root}/messages.parquet")
    m = m.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)
    dec = [decode_value(v) for v in m["value"]]
    m["id"] = [d[0] for d in dec]
    m["name"] = [d[1] for d in dec]
    m["defect"] = [d[2] for d in dec]
    m["timestamp"] = pd.to_datetime(m["timestamp"]).dt.tz_convert("UTC").dt.tz_localize(None)
    return m


def ingest_reason(row) -> str | None:
    if row.defect is not None:
        return row.defect
    if row.id is None:
        return "missing_id"
    if row.id == "":
        return "empty_id"
    return None


def good_events(rec: pd.DataFrame) -> pd.DataFrame:
    ev = rec[rec.topic == "events"].copy()
    ev["reason"] = [ingest_reason(r) for r in ev.itertuples()]
    return ev[ev.reason.isna()].copy()


QUERY_TOPIC = {"event-ingest": "events", "word-counter": "texts"}


def batch_ranks(root: str, rec: pd.DataFrame, query: str) -> pd.DataFrame:
    """Records of the query's topic with batch_id (null when pending) and batch_rank."""
    c = pd.read_parquet(f"{root}/committed_offsets.parquet").drop_duplicates()
    c = c[c.query_name == query]
    topic = QUERY_TOPIC[query]
    r = rec[rec.topic == topic].copy()
    ranges = {}
    for row in c.itertuples():
        ranges.setdefault(row.partition, []).append((row.start_offset, row.end_offset, row.batch_id))
    out = []
    for row in r.itertuples():
        b = None
        for s, e, bid in ranges.get(row.partition, []):
            if s <= row.offset < e:
                b = bid
        out.append(b)
    r["batch_id"] = pd.array(out, dtype="Int64")
    last = c.batch_id.max() if len(c) else -1
    r["batch_rank"] = r["batch_id"].fillna(last + 1).astype("int64")
    return r


def ingest(root: str, rec: pd.DataFrame) -> dict:
    """The event table after applying every good record in order."""
    g = good_events(batch_ranks(root, rec, "event-ingest"))
    g = g.sort_values(["batch_rank", "timestamp", "topic", "partition", "offset"])
    store = pd.read_parquet(f"{root}/event_store.parquet")
    table = {i: (None if pd.isna(n) else n) for i, n in zip(store.id, store.name)}
    for row in g.itertuples():
        table[row.id] = row.name
    return table


def java_split(name: str) -> list[str]:
    """Tokens as Java's String.split(" ") returns them."""
    if name == "":
        return [""]
    parts = name.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def text_records(rec: pd.DataFrame) -> pd.DataFrame:
    t = rec[(rec.topic == "texts") & rec.defect.isna()]
    return t[t.name.notna()].copy()


def seed(root: str) -> dict:
    s = pd.read_parquet(f"{root}/word_totals.parquet")
    return {w: (None if pd.isna(a) else int(a)) for w, a in zip(s.word, s.amount)}
