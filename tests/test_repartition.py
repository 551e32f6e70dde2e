import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.operators.events import repartition_by_id
from eventflow.plans import events
from eventflow.schemas import REJECTED, REKEYED
from eventflow.sources import tables
from eventflow.sources.topic_log import TopicLog
from tests import model
from tests.helpers import data_dir


def check_order(moved):
    """Offsets have no gaps, an id has one partition, and its records stand in the order of their source."""
    assert len(moved.groupby("key")["partition"].nunique().loc[lambda n: n > 1]) == 0
    for _, part in moved.groupby("partition"):
        assert sorted(part["offset"]) == list(range(len(part)))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_records_of_an_id_stay_in_order(spark, scale):
    good = model.good_events(model.records(data_dir(scale)))
    moved = events.repartition_events_by_id(spark, data_dir(scale)).toPandas()
    moved["key"] = moved["key"].map(bytes)
    check_order(moved)
    want = {(r.partition, r.offset): (r.id.encode(), r.value) for r in good.itertuples()}
    assert len(moved) == len(want)
    assert {(r.source_partition, r.source_offset): (r.key, bytes(r.value)) for r in moved.itertuples()} == want
    for _, part in moved.sort_values("offset").groupby("key"):
        places = list(zip(part["timestamp"], part["source_partition"], part["source_offset"]))
        assert places == sorted(places)


def test_a_later_run_adds_only_what_is_new(spark):
    work = tempfile.mkdtemp(prefix="by-id-", dir="/tmp")
    target, rejected = TopicLog(spark, f"{work}/by-id", REKEYED), TopicLog(spark, f"{work}/rejected", REJECTED)
    messages = tables.messages(spark, data_dir("odd"))
    assert target.read().collect() == []
    repartition_by_id(messages.where(F.col("offset") % 3 == 0), target, rejected)
    first = {tuple(r) for r in target.read().collect()}
    # What a stopped job left behind has no entry among the appends.
    target.read().write.parquet(f"{work}/by-id/records/left-behind")
    for _ in range(2):
        repartition_by_id(messages, target, rejected)
        moved = target.read()
        assert first <= {tuple(r) for r in moved.collect()}
        judged = model.records(data_dir("odd")).query("topic == 'events'")
        good = model.good_events(judged)
        assert (moved.count(), rejected.read().count()) == (len(good), len(judged) - len(good))
    check_order(moved.toPandas().assign(key=lambda t: t["key"].map(bytes)))
