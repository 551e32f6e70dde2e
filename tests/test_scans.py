"""The chunked ordered scans with chunks much smaller than a key, against brute force."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.operators import envelopes as env
from eventflow.operators import offsets
from eventflow.operators import words as wd
from eventflow.operators.scans import asof_backward, previous_value, running_aggregate
from eventflow.plans import log_health as lh
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    data = []
    for key in ["a", "b", "hot"]:
        n = 400 if key == "hot" else 40
        offsets_ = sorted(rng.sample(range(2000), n))
        for o in offsets_:
            data.append((key, o, rng.randint(0, 100)))
    return spark.createDataFrame(data, "k string, o long, v long")


@pytest.mark.parametrize("width", [1, 3, 7, 1000])
def test_previous_and_running(spark, rows, width):
    pdf = rows.toPandas().sort_values(["k", "o"])
    pdf["prev"] = pdf.groupby("k").o.shift(1)
    pdf["run"] = pdf.groupby("k").v.cumsum()
    pdf["prior_max"] = pdf.groupby("k").v.transform(lambda s: s.shift(1).cummax())
    got_prev = previous_value(rows, ["k"], "o", "prev", chunk_width=width)
    assert_same_rows(got_prev.select("k", "o", "prev"), pdf[["k", "o", "prev"]].astype({"prev": "Int64"}))
    staged = rows.withColumn("c", F.floor(F.col("o") / width))
    run = running_aggregate(staged, ["k"], ["c"], ["o"], "v", "sum", "run")
    assert_same_rows(run.select("k", "o", "run"), pdf[["k", "o", "run"]])
    prior = running_aggregate(staged, ["k"], ["c"], ["o"], "v", "max", "prior_max", inclusive=False)
    assert_same_rows(prior.select("k", "o", "prior_max"), pdf[["k", "o", "prior_max"]].astype({"prior_max": "Int64"}))


@pytest.mark.parametrize("width", [2, 5, 64])
def test_asof(spark, rows, width):
    markers = spark.createDataFrame([("a", 0, 1), ("a", 500, 2), ("a", 501, 3), ("hot", 10, 9), ("hot", 1999, 10)],
                                    "k string, at long, label long")
    got = asof_backward(rows, markers, ["k"], "o", "at", ["label"], chunk_width=width)
    m = markers.toPandas()
    want = rows.toPandas()
    want["label"] = [next((lab for at, lab in sorted(zip(m[m.k == k]["at"], m[m.k == k]["label"]), reverse=True)
                           if at <= o), None) for k, o in zip(want.k, want.o)]
    assert_same_rows(got.select("k", "o", "v", "label"), want.astype({"label": "Int64"}))


@pytest.mark.parametrize("width", [3, 17])
def test_log_queries_with_small_chunks(spark, width):
    root = data_dir("odd")
    con = duck(root)
    messages = spark.read.parquet(f"{root}/messages.parquet")
    committed = spark.read.parquet(f"{root}/committed_offsets.parquet")
    assert_same_rows(env.offset_gaps(messages, width), con.sql(lh.OFFSET_GAPS_SQL).df())
    assert_same_rows(env.late_messages(messages, 60.0, width), con.sql(lh.LATE_MESSAGES_SQL).df())
    assigned = offsets.assign_batches(messages.select("topic", "partition", "offset").distinct(), committed,
                                      chunk_width=width)
    assert_same_rows(assigned.select("query_name", "topic", "partition", "offset", "batch_id", "committed_at"),
                     con.sql(lh.MESSAGE_BATCHES_SQL).df())
    assert_same_rows(offsets.batch_sizes(messages, committed, width), con.sql(lh.BATCH_SIZES_SQL).df())


def test_running_totals_with_small_chunks(spark):
    occ = spark.createDataFrame(
        [(b, 0, o, p, w) for b in range(3) for o in range(b * 50, b * 50 + 50) for p, w in enumerate(["x", "y", "x"])],
        "batch_rank long, partition int, offset long, pos int, word string")
    seed = spark.createDataFrame([("x", 5)], "word string, amount long")
    got = wd.running_totals(occ, seed, chunk_width=4).toPandas().sort_values(["offset", "pos"])
    xs = got[got.word == "x"].amount.tolist()
    ys = got[got.word == "y"].amount.tolist()
    assert xs == list(range(6, 6 + len(xs))) and ys == list(range(1, 1 + len(ys)))
    assert isinstance(got, pd.DataFrame)
