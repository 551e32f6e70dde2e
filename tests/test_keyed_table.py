import tempfile

import pytest

from eventflow.schemas import EVENT
from eventflow.sources.keyed_table import KeyedTable


def _rows(table):
    return {r.id: r.name for r in table.read().collect()}


def test_compaction_switches_readers_and_keeps_later_upserts(spark):
    # Made-up ids and names for the test.
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t"
    table = KeyedTable.create(spark, path, "id", EVENT)
    table.upsert(spark.createDataFrame([("a", "one"), ("b", "two")], EVENT), run=0, batch=0)
    table.upsert(spark.createDataFrame([("b", None), ("c", "three")], EVENT), run=0, batch=1)
    before = KeyedTable.open(spark, path)
    assert _rows(before) == {"a": "one", "b": None, "c": "three"}

    compacted = table.compact()
    assert _rows(KeyedTable.open(spark, path)) == {"a": "one", "b": None, "c": "three"}
    assert KeyedTable.open(spark, path).gen == compacted.gen == 1
    # A reader opened before the switch keeps reading its own generation.
    assert _rows(before) == {"a": "one", "b": None, "c": "three"}

    compacted.upsert(spark.createDataFrame([("a", "four")], EVENT), run=1, batch=0)
    assert _rows(KeyedTable.open(spark, path)) == {"a": "four", "b": None, "c": "three"}
    assert KeyedTable.open(spark, path).reset().read().count() == 0
    assert KeyedTable.open(spark, path).gen == 2


def test_upserts_of_a_handle_opened_before_a_compaction_are_seen(spark):
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t"
    job = KeyedTable.create(spark, path, "id", EVENT)
    job.upsert(spark.createDataFrame([("a", "one")], EVENT), run=0, batch=0)
    KeyedTable.open(spark, path).compact()
    job.upsert(spark.createDataFrame([("a", "two"), ("b", "one")], EVENT), run=0, batch=1)
    assert _rows(KeyedTable.open(spark, path)) == {"a": "two", "b": "one"}


def test_a_batch_is_seen_once_it_is_committed(spark):
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t"
    table = KeyedTable.create(spark, path, "id", EVENT)
    rows = [spark.createDataFrame(r, EVENT) for r in ([("a", "one"), ("b", "one")], [("a", "two"), ("c", "two")], [("a", "three")])]
    table.upsert(rows[0], run=0, batch=0)
    # An upsert that has written only some of its rows yet, as a crash would leave it.
    rows[1].limit(1).write.parquet(f"{path}/changes/run=0/batch=1")
    assert _rows(table) == {"a": "one", "b": "one"}
    compacted = table.compact()
    table.upsert(rows[1], run=0, batch=1)
    table.upsert(rows[2], run=0, batch=1)  # a replay changes nothing
    assert _rows(KeyedTable.open(spark, path)) == _rows(table) == {"a": "two", "b": "one", "c": "two"}
    assert compacted.retired() == [f"{path}/changes/run=0/batch=0"]
    assert {r.id: r.batch for r in compacted.rows().collect()} == {"a": 1, "b": 0, "c": 1}


def test_every_committed_batch_can_be_asked_for(spark):
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t"
    table = KeyedTable.create(spark, path, "id", EVENT)
    want = {}
    for run, batch in [(0, 0), (0, 1), (1, 0), (1, 1)]:
        table.upsert(spark.createDataFrame([("a", f"{run}-{batch}"), (f"{run}-{batch}", None)], EVENT), run, batch)
        want[run, batch] = _rows(table)
        table = table.reset() if (run, batch) == (1, 0) else table.compact() if batch else table
    for (run, batch), rows in want.items():
        assert {r.id: r.name for r in table.read_at(batch, run).collect()} == rows
    with pytest.raises(ValueError, match="never committed"):
        table.read_at(2, 1)


def test_the_table_counts_the_checkpoints(spark):
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp")
    table = KeyedTable.create(spark, f"{path}/t", "id", EVENT)
    assert table.run_of(f"{path}/a") == 0
    table.upsert(spark.createDataFrame([("a", "one")], EVENT), run=0, batch=7)
    assert (table.run_of(f"{path}/b"), table.run_of(f"{path}/a")) == (1, 0)
