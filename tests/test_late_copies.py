import datetime as dt
import random
import tempfile

from eventflow.schemas import ENVELOPE, EVENT
from eventflow.sources.keyed_table import KeyedTable
from eventflow.streaming.ingest import applied_copies, apply_batch, merge_ranges

RANGE = "topic string, partition int, first long, end long"


def test_ranges_hold_just_the_offsets_applied(spark):
    pick = random.Random(3)
    offsets = {(t, p): {pick.randrange(300_000) // pick.choice([1, 1000]) for _ in range(400)} for t in "ab" for p in (0, 1)}
    units = [(t, p, o, o + 1) for (t, p), held in offsets.items() for o in held]
    pick.shuffle(units)
    half = merge_ranges(spark.createDataFrame(units[:900], RANGE))
    merged = merge_ranges(half.unionByName(spark.createDataFrame(units[700:], RANGE))).collect()
    for (t, p), held in offsets.items():
        found = sorted((r["first"], r["end"]) for r in merged if (r["topic"], r["partition"]) == (t, p))
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))
        assert {o for first, end in found for o in range(first, end)} == held
    asked = spark.createDataFrame([("a", 0, o) for o in range(0, 400)] + [("c", 0, 1)], "topic string, partition int, offset long")
    copies = applied_copies(asked, spark.createDataFrame(merged, RANGE)).collect()
    assert sorted(r["offset"] for r in copies) == sorted(o for o in offsets["a", 0] if o < 400)


def test_a_late_copy_changes_nothing(spark):
    # Made-up events: each batch brings copies of records that came before.
    def record(offset, value):
        return None, value.encode(), "events", 0, offset, dt.datetime(2026, 3, 2, 0, 0, offset), 0

    first, second, bad = record(1, '{"id":"a","name":"old"}'), record(2, '{"id":"a","name":"new"}'), record(4, "broken")
    work = tempfile.mkdtemp(prefix="late-copies-", dir="/tmp")
    table = KeyedTable.create(spark, f"{work}/table", "id", EVENT)
    batches = [[first, bad], [second, first], [first, bad], [], [bad, record(3, '{"id":"b","name":"late"}')]]
    for replayed in (False, True):
        for n, rows in enumerate(batches):
            apply_batch(spark.createDataFrame(rows, ENVELOPE), table, 0, n, f"{work}/rejected", ["events"], applied_path=f"{work}/applied")
        assert sorted(map(tuple, table.read().collect())) == [("a", "new"), ("b", "late")], replayed
        assert spark.read.parquet(f"{work}/rejected").count() == 1
    kept = spark.read.schema(RANGE).parquet(f"{work}/applied/batch=4").collect()
    assert [tuple(r) for r in kept] == [("events", 0, 1, 5)]
