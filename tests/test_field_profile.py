import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.functions.events import field_types
from eventflow.functions.lenient_json import read_types
from eventflow.operators.envelopes import field_profile
from eventflow.plans import log_health
from eventflow.sources import tables
from tests.helpers import data_dir

# Made-up payloads and the fields that each of them holds; None: not an object.
PAYLOADS = {
    '{"id":"a","name":null}': {"id": "string", "name": "null"},
    ' { "n" : -1.50e3 , "b" : true } ': {"n": "number", "b": "boolean"},
    '{"i":99999999999999999999999999999999999999999999999999}': {"i": "number"},
    '{"\\u0069d":1,"ID":2,"":3}': {"id": "number", "ID": "number", "": "number"},
    '{"id":1,"id":"x"}': {"id": "string"},
    '{"id":1,"\\u0069d":[1]}': {"id": "array"},
    '{"o":{"x":1},"a":[1,{"y":2}]}': {"o": "object", "a": "array"},
    "{id: 007, name: 'x', t: yes, u: 'null'} // note": {"id": "string", "name": "string", "t": "string", "u": "string"},
    "/* c */{a:1.,b:-0,c:.5}": {"a": "string", "b": "number", "c": "string"},
    "{}": {},
    '{"a":1} x': None, '{"a":1}}': None, "[1]": None, '"a"': None, "null": None, "": None, " ": None, '{"a":1,}': None,
}


def test_types_of_each_payload(spark):
    rows = spark.createDataFrame([(k, v.encode()) for k, v in enumerate(PAYLOADS)] + [(-1, None)], "k int, value binary")
    got = {r["k"]: r["fields"] for r in field_types(rows, ["k"]).collect()}
    assert got.pop(-1) is None
    for k, (payload, want) in enumerate(PAYLOADS.items()):
        assert (got[k] if got[k] is None else {f["field"]: f["type"] for f in got[k]}) == want, payload
        assert read_types(payload) == want, payload


def test_a_payload_of_thousands_of_fields(spark):
    # Made up: as long as no real payload is.
    fields = {f"f{k}": "x\n" * 50 for k in range(20_000)}
    rows = spark.createDataFrame([(json.dumps(fields).encode(),)], "value binary")
    assert field_types(rows, []).select(F.size("fields")).first()[0] == len(fields)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_profile_matches_a_plain_count(spark, scale):
    root = data_dir(scale)
    records = pd.read_parquet(f"{root}/messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    want, times = Counter(), {}
    for topic, value, at in zip(records["topic"], records["value"], records["timestamp"]):
        for field in (read_types(None if value is None else value.decode("utf-8", "replace")) or {}).items():
            want[topic, *field] += 1
            times.setdefault((topic, *field), []).append(at.timestamp())
    got = log_health.payload_field_profile(spark, root).collect()
    assert {tuple(r)[:3]: r["records"] for r in got} == want
    assert all((r["first_seen"].timestamp(), r["last_seen"].timestamp()) == (min(t), max(t)) for r in got for t in [times[tuple(r)[:3]]])


def test_no_messages(spark):
    assert field_profile(tables.messages(spark, data_dir("odd")).limit(0)).collect() == []
