import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.functions.events import CANONICAL_EVENT, decode_events, encode_event
from eventflow.functions.lenient_json import read_event

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
ids = st.one_of(text, st.integers(min_value=-(2**40), max_value=2**40).map(str))


@settings(max_examples=300, deadline=None)
@given(event_id=text, name=st.one_of(st.none(), text))
def test_reader_agrees_with_json(event_id, name):
    for payload in (json.dumps({"id": event_id, "name": name}),
                    json.dumps({"name": name, "extra": [1, {"a": None}], "id": event_id}, ensure_ascii=False)):
        assert read_event(payload) == (event_id, name, None)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text, st.one_of(st.none(), text)), min_size=1, max_size=40))
def test_fast_and_lenient_paths_agree(spark, rows):
    payloads = []
    for i, (event_id, name) in enumerate(rows):
        compact = json.dumps({"id": event_id, "name": name}, separators=(",", ":"), ensure_ascii=False)
        spaced = json.dumps({"id": event_id, "name": name}, ensure_ascii=True)
        payloads += [(compact.encode(), 2 * i), (spaced.encode(), 2 * i + 1)]
    df = spark.createDataFrame(payloads, "value binary, offset long").withColumn("topic", F.lit("t")) \
        .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp())
    got = {r.offset: (r.id, r.name, r.good) for r in decode_events(df, ["offset"]).collect()}
    for i, (event_id, name) in enumerate(rows):
        assert got[2 * i] == (event_id, name, True)
        assert got[2 * i + 1] == (event_id, name, True)


def test_encoding_round_trips_through_both_paths(spark):
    # Made-up names with quotes, backslashes, control characters and non-BMP text.
    names = ['plain', 'q"uote', 'back\\slash', 'tab\tnew\nline', '\x01\x1f', 'é é', '\U0001F600', '', None]
    df = spark.createDataFrame([(f"id-{i}", n) for i, n in enumerate(names)], "id string, name string")
    encoded = df.select("id", "name", encode_event(F.col("id"), F.col("name")).alias("text"))
    for row in encoded.collect():
        assert read_event(row.text) == (row.id, row.name, None)
    shaped = encoded.select(F.col("text").rlike(CANONICAL_EVENT).alias("canonical")).collect()
    assert all(r.canonical for r in shaped)
