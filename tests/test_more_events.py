import decimal
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.functions.lenient_json import read_event
from eventflow.plans import events as pe
from eventflow.plans import log_health as lh
from eventflow.schemas import ENVELOPE
from tests import model
from tests.helpers import assert_same_rows, data_dir

ROOT = data_dir("odd")


@pytest.fixture(scope="module")
def rec():
    return model.records(ROOT)


def test_message_values(spark):
    m = pd.read_parquet(f"{ROOT}/messages.parquet")
    want = pd.DataFrame({"topic": m.topic, "partition": m.partition, "offset": m.offset,
                         "value_text": [None if v is None else bytes(v).decode("utf-8", "replace") for v in m.value]})
    assert_same_rows(lh.message_values(spark, ROOT), want)
    with pytest.raises(ValueError):
        from eventflow.operators.envelopes import subscribe
        subscribe(spark.read.parquet(f"{ROOT}/messages.parquet"), " ,, ")


def test_key_id_mismatch(spark, rec):
    e = rec[(rec.topic == "events") & rec.key.notna()].copy()
    e["key_text"] = [bytes(k).decode("utf-8", "replace") for k in e.key]
    bad = e[e.defect.notna() | e.id.isna() | (e.id != e.key_text)]
    want = pd.DataFrame({"partition": bad.partition, "offset": bad.offset, "key_text": bad.key_text,
                         "id": [None if d is not None else i for d, i in zip(bad.defect, bad.id)]})
    assert_same_rows(pe.key_id_mismatch(spark, ROOT), want)


def _int_id(text):
    if text is None:
        return True, None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return False, None
    value = decimal.Decimal(text)
    if value != value.to_integral_value() or not (-2**31 <= value <= 2**31 - 1):
        return False, None
    return True, int(value)


def test_decode_text_events(spark):
    m = pd.read_parquet(f"{ROOT}/messages.parquet")
    t = m[m.topic == "texts"]
    rows = []
    for p, o, v in zip(t.partition, t.offset, t.value):
        i, n, d = model.decode_value(v)
        ok, value = _int_id(i) if d is None else (False, None)
        good = d is None and ok
        rows.append((p, o, value if good else None, n if good else None, good))
    want = pd.DataFrame(rows, columns=["partition", "offset", "id", "name", "good"]).astype({"id": "Int64"})
    assert_same_rows(pe.decode_text_events(spark, ROOT), want)


def test_backfill_rebuilds_the_stored_table(spark):
    from eventflow.operators import events as ev
    from eventflow.streaming.ingest import reduce_winners

    records = pe.backfill_events_topic(spark, ROOT).withColumn("offset", F.monotonically_increasing_id())
    envelopes = records.select("key", F.encode("value", "UTF-8").alias("value"), "topic",
                               F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
                               F.lit(0).alias("timestampType"))
    envelopes = spark.createDataFrame(envelopes.rdd, ENVELOPE)
    rebuilt = reduce_winners(ev.good_events(envelopes))
    store = pd.read_parquet(f"{ROOT}/event_store.parquet")
    assert_same_rows(rebuilt, store[["id", "name"]])


def test_republished_records_decode_to_their_source(spark, rec):
    out = pe.republish_clean_events(spark, ROOT).toPandas()
    good = model.good_events(rec).set_index(["partition", "offset"])
    assert len(out) == len(good)
    for p, o, key, value, topic in zip(out.source_partition, out.source_offset, out.key, out.value, out.topic):
        src = good.loc[(p, o)]
        assert topic == "events-clean" and bytes(key).decode() == src.id
        assert read_event(value) == (src.id, src["name"], None)


def test_uniformity_statistic(spark, rec):
    vocab = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten"]
    g = model.good_events(rec)
    g = g[g.name.isin(vocab)]
    g["hour"] = g.timestamp.dt.floor("h")
    got = pe.name_uniformity_test(spark, ROOT).toPandas().set_index("hour")
    expected_hours = 0
    for hour, part in g.groupby("hour"):
        n = len(part)
        if n < 50:
            continue
        expected_hours += 1
        counts = part.name.value_counts()
        chi = sum((counts.get(w, 0) - n / 10) ** 2 / (n / 10) for w in vocab)
        row = got.loc[pd.Timestamp(hour)]
        assert row.messages == n and math.isclose(row.chi_square, chi, rel_tol=1e-9)
        assert row.skewed == (row.p_value < 0.001)
    assert expected_hours == len(got)
