"""Schemas shared by the jobs."""

from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_KEY = ["topic", "partition", "offset"]

# Records of a topic that was dealt anew, with the place each had in its old one.
REKEYED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
])

REJECTED = T.StructType([
    *(f for f in ENVELOPE.fields if f.name in ("topic", "partition", "offset", "timestamp", "value")),
    T.StructField("reason", T.StringType()),
])

EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

WORD_TOTAL = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("amount", T.LongType()),
])

COMMITTED_OFFSETS = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Which topic each consumer query reads.
INGEST_QUERY = "event-ingest"
WORD_COUNT_QUERY = "word-counter"
QUERY_TOPIC = {INGEST_QUERY: "events", WORD_COUNT_QUERY: "texts"}
