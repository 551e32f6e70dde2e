"""Hand-written expectations for lenient records and whole-number ids."""

import tempfile

from pyspark.sql import functions as F

from eventflow.functions.events import strict_int_id
from eventflow.functions.lenient_json import read_event
from eventflow.schemas import WORD_TOTAL
from eventflow.sources.keyed_table import KeyedTable
from eventflow.streaming.word_count import freeze_seed


def test_comments_and_deep_nesting():
    assert read_event('{"id":7#c\n,"name":"one"}') == ("7", "one", None)
    assert read_event('{"x":' + "[" * 5000 + "]" * 5000 + ',"id":1}') == ("1", None, None)
    assert read_event('{"x":{"b":[1,{"c":2},[]],"d":{}},"id":"x"}') == ("x", None, None)
    assert read_event('{"x":[1,],"id":1}')[2] == "unparseable"


def test_ids_are_whole_by_their_digits(spark):
    want = {"7": 7, "7.0": 7, "70e-1": 7, "0.7e1": 7, "-2147483648": -2147483648, "2147483648": None, "7\n": None, "0.0e-9": 0,
            "7.0000000000000000000000001": None, "7.5": None, "x": None, "": None, "1e99999999999": None}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    value, ok = strict_int_id(F.col("t"))
    got = df.select("t", value.alias("v"), ok.alias("ok")).collect()
    assert {r.t: r.v for r in got} == want and all(r.ok == (r.v is not None) for r in got)


def test_a_half_written_seed_does_not_count(spark):
    path = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    table = KeyedTable.create(spark, f"{path}/t", "word", WORD_TOTAL)
    table.upsert(spark.createDataFrame([("a", 5)], WORD_TOTAL), run=0, batch=0)
    spark.range(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/seed/attempt-0")
    assert [tuple(r) for r in freeze_seed(spark, table, f"{path}/seed").collect()] == [("a", 5)]
    table.upsert(spark.createDataFrame([("a", 9)], WORD_TOTAL), run=0, batch=1)
    assert [tuple(r) for r in freeze_seed(spark, table, f"{path}/seed").collect()] == [("a", 5)]
