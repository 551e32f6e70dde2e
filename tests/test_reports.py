import math
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from eventflow.operators import envelopes as env
from eventflow.plans import log_health as lh
from eventflow.sources.topics import read_envelope_stream
from eventflow.streaming.archive import read_archive, start_archive
from tests.helpers import assert_same_rows, data_dir

ROOT = data_dir("odd")


def _distinct_messages():
    m = pd.read_parquet(f"{ROOT}/messages.parquet")
    return m.drop_duplicates(["topic", "partition", "offset"])


def test_payload_size_quantiles_within_rank_bounds(spark):
    m = _distinct_messages()
    m = m[m.value.notna()]
    got = lh.payload_size_quantiles_approx(spark, ROOT).toPandas().set_index("topic")
    for topic, part in m.groupby("topic"):
        sizes = sorted(len(v) for v in part.value)
        n = len(sizes)
        row = got.loc[topic]
        assert row.messages == n and row.max_bytes == sizes[-1]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1


def test_sample_is_repeatable_and_binomial(spark):
    messages = spark.read.parquet(f"{ROOT}/messages.parquet")
    a = env.sample_records(messages, 0.01, 7).toPandas()
    b = env.sample_records(messages.repartition(7), 0.01, 7).toPandas()
    key = ["topic", "partition", "offset"]
    assert a.sort_values(key).reset_index(drop=True)[key].equals(b.sort_values(key).reset_index(drop=True)[key])
    assert not a.duplicated(key).any()
    m = _distinct_messages()
    for topic, part in m.groupby("topic"):
        n, k = len(part), int((a.topic == topic).sum())
        assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_forecast_shape(spark):
    f = lh.forecast_topic_volume(spark, ROOT).toPandas()
    topics = set(_distinct_messages().topic)
    assert set(f.topic) == topics
    assert (f.groupby("topic").size() == 60).all()
    assert ((f.lower <= f.forecast) & (f.forecast <= f.upper) & (f.lower >= 0)).all()


def test_archive_is_idempotent_across_runs(spark):
    work = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    for run in range(2):
        # A second run with a fresh checkpoint reads the same input again.
        query = start_archive(read_envelope_stream(spark, ROOT, glob="messages.parquet"), f"{work}/data",
                              f"{work}/checkpoint-{run}", {"availableNow": True})
        query.awaitTermination(600)
    got = read_archive(spark, f"{work}/data")
    want = lh.dedup_messages(spark, ROOT).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int")))
    assert_same_rows(got, want.toPandas())
    assert os.path.isdir(f"{work}/data")


def test_invalid_utf8_payloads(spark):
    m = _distinct_messages()
    m = m[m.value.notna()].copy()

    def valid(v):
        try:
            bytes(v).decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    m["ok"] = [valid(v) for v in m.value]
    m["hour"] = pd.to_datetime(m.timestamp).dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    want = m.groupby(["topic", "partition", "hour"]).agg(messages=("ok", "size"),
                                                        invalid=("ok", lambda s: int((~s).sum()))).reset_index()
    want["rate"] = want.invalid / want.messages
    assert_same_rows(lh.invalid_utf8_payloads(spark, ROOT), want)
    assert want.invalid.sum() > 0
