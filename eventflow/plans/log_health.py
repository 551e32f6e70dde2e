"""Health reports over the raw topic log and the consumers' offset log.

Each function takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in SQL over tables
named ``messages`` and ``committed_offsets``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import envelopes as env
from eventflow.operators import forecast, offsets
from eventflow.session import new_work_dir, store
from eventflow.sources import tables
from eventflow.sources.topics import read_envelope_stream
from eventflow.streaming.archive import read_archive, start_archive

SUBSCRIBED_TOPICS = "events, signals,events"


def subscribe_topics(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of the topics a consumer subscribed to 'events, signals,events' receives."""
    return env.subscribe(tables.messages(spark, root), SUBSCRIBED_TOPICS)


SUBSCRIBE_TOPICS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM messages WHERE topic IN ('events', 'signals')
"""


def message_values(spark: SparkSession, root: str) -> DataFrame:
    """Each envelope's value as UTF-8 text with invalid bytes replaced."""
    return env.message_values(tables.messages(spark, root))


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each topic record once, written to a folder for the consumers and read back."""
    return store(env.distinct_records(tables.messages(spark, root)))


DEDUP_MESSAGES_SQL = "SELECT DISTINCT * FROM messages"


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once and their number of copies."""
    return env.duplicate_deliveries(tables.messages(spark, root))


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM messages GROUP BY ALL HAVING count(*) > 1
"""


def republished_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: one payload and producer time at several offsets of a partition."""
    return env.republished_payloads(tables.messages(spark, root))


REPUBLISHED_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM messages WHERE value IS NOT NULL)
SELECT topic, "partition", min("offset") AS first_offset, "timestamp", count(*) AS copies,
       list_sort(list("offset")) AS offsets
FROM r GROUP BY topic, "partition", value, "timestamp" HAVING count(*) >= 2
"""


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return env.offset_gaps(tables.messages(spark, root))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records more than 60 s behind the producer time already seen in their partition."""
    return env.late_messages(tables.messages(spark, root), 60.0)


LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us("timestamp") > 60000000
"""


def throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records and payload bytes per topic per minute."""
    return env.throughput(tables.messages(spark, root), "minute")


THROUGHPUT_PER_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM messages)
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM r GROUP BY ALL
"""


def invalid_utf8_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that are not valid UTF-8, per topic, partition and hour."""
    return env.invalid_utf8(tables.messages(spark, root))


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each topic's records spread over its partitions."""
    return env.partition_skew(tables.messages(spark, root))


PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
p AS (SELECT topic, "partition", count(*) AS n FROM r GROUP BY ALL)
SELECT topic, count(*) AS partitions, sum(n)::BIGINT AS messages, max(n) AS max_partition,
       max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY topic
"""


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and value types the producers of each topic really send, to notice a drifting schema."""
    return env.field_profile(tables.messages(spark, root))


def sample_messages_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 1% sample of records (seed 7)."""
    return env.sample_records(tables.messages(spark, root), 0.01, 7)


def payload_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payload size quantiles and the exact maximum per topic."""
    return env.payload_size_quantiles(tables.messages(spark, root))


def volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Minutes whose volume on a topic is more than 4 standard deviations off its mean."""
    return env.volume_anomalies(tables.messages(spark, root), 4.0)


VOLUME_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
c AS (SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS messages FROM r GROUP BY ALL),
b AS (SELECT topic, min(minute) AS lo, max(minute) AS hi FROM c GROUP BY ALL),
g AS (SELECT topic, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM b),
f AS (SELECT g.topic, g.minute, coalesce(c.messages, 0) AS messages FROM g LEFT JOIN c USING (topic, minute)),
s AS (SELECT *, avg(messages) OVER (PARTITION BY topic) AS mean,
             stddev_pop(messages) OVER (PARTITION BY topic) AS stddev FROM f)
SELECT topic, minute, messages, mean, stddev, (messages - mean) / stddev AS z
FROM s WHERE stddev > 0 AND abs(messages - mean) > 4 * stddev
"""


def message_batches(spark: SparkSession, root: str) -> DataFrame:
    """The committed micro-batch of each consumed record, or null when pending."""
    assigned = offsets.assign_batches(
        tables.messages(spark, root).select("topic", "partition", "offset").distinct(),
        tables.committed_offsets(spark, root))
    return assigned.select("query_name", "topic", "partition", "offset", "batch_id", "committed_at")


MESSAGE_BATCHES_SQL = """
WITH c AS (SELECT DISTINCT * FROM committed_offsets),
q AS (SELECT * FROM (VALUES ('event-ingest', 'events'), ('word-counter', 'texts')) t(query_name, topic)),
r AS (SELECT DISTINCT q.query_name, m.topic, m."partition", m."offset" FROM messages m JOIN q USING (topic))
SELECT r.query_name, r.topic, r."partition", r."offset", c.batch_id, c.committed_at
FROM r LEFT JOIN c ON c.query_name = r.query_name AND c.topic = r.topic AND c."partition" = r."partition"
 AND r."offset" >= c.start_offset AND r."offset" < c.end_offset
"""


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer's committed position trails the log end."""
    return offsets.consumer_lag(tables.messages(spark, root), tables.committed_offsets(spark, root))


CONSUMER_LAG_SQL = """
WITH c AS (SELECT DISTINCT * FROM committed_offsets),
pp AS (SELECT query_name, topic, "partition", max(end_offset) AS committed_end, max(committed_at) AS last_commit
       FROM c GROUP BY ALL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
le AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM o GROUP BY ALL),
pe AS (SELECT pp.query_name, pp.topic, pp."partition", count(o."offset") AS pending
       FROM pp LEFT JOIN o ON o.topic = pp.topic AND o."partition" = pp."partition" AND o."offset" >= pp.committed_end
       GROUP BY ALL)
SELECT pp.query_name, pp.topic, pp."partition", pp.committed_end, coalesce(le.log_end, pp.committed_end) AS log_end,
       coalesce(le.log_end, pp.committed_end) - pp.committed_end AS lag, pe.pending, pp.last_commit
FROM pp LEFT JOIN le ON le.topic = pp.topic AND le."partition" = pp."partition"
JOIN pe ON pe.query_name = pp.query_name AND pe.topic = pp.topic AND pe."partition" = pp."partition"
"""


def batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each committed micro-batch: offsets claimed and records, bytes and times present."""
    return offsets.batch_sizes(tables.messages(spark, root), tables.committed_offsets(spark, root))


BATCH_SIZES_SQL = """
WITH c AS (SELECT DISTINCT * FROM committed_offsets),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", coalesce(octet_length(value), 0) AS b FROM messages),
cl AS (SELECT query_name, batch_id, count(*) AS partitions, sum(end_offset - start_offset)::BIGINT AS claimed,
              max(committed_at) AS committed_at FROM c GROUP BY ALL),
f AS (SELECT c.query_name, c.batch_id, count(*) AS messages, sum(b)::BIGINT AS bytes,
             min(r."timestamp") AS min_ts, max(r."timestamp") AS max_ts
      FROM c JOIN r ON r.topic = c.topic AND r."partition" = c."partition"
       AND r."offset" >= c.start_offset AND r."offset" < c.end_offset GROUP BY ALL)
SELECT cl.query_name, cl.batch_id, cl.partitions, cl.claimed, coalesce(f.messages, 0) AS messages,
       coalesce(f.bytes, 0) AS bytes, f.min_ts, f.max_ts, cl.committed_at
FROM cl LEFT JOIN f ON f.query_name = cl.query_name AND f.batch_id = cl.batch_id
"""


def forecast_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per-topic minute volumes forecast for the hour after the data ends, with 95% intervals."""
    return forecast.forecast(tables.messages(spark, root))


def archive_messages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the topic log by topic and day as a checkpointed stream, restart it,
    and read the archive back: each record once."""
    base = new_work_dir(spark, "archive")
    for _attempt in range(2):
        # As a pattern, the path may be one file or a folder of part files.
        stream = read_envelope_stream(spark, f"{root.rstrip('/')}/messages.parque[t]")
        query = start_archive(stream, f"{base}/data", f"{base}/checkpoint", {"availableNow": True})
        query.awaitTermination()
    return read_archive(spark, f"{base}/data")


def commit_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per committed micro-batch: seconds from its newest (and oldest) record to the commit."""
    return offsets.commit_latency(batch_sizes(spark, root))


COMMIT_LATENCY_SQL = f"""
WITH s AS ({BATCH_SIZES_SQL})
SELECT query_name, batch_id, messages, max_ts, committed_at,
       (epoch_us(committed_at) - epoch_us(max_ts)) / 1e6 AS latency_seconds,
       (epoch_us(committed_at) - epoch_us(min_ts)) / 1e6 AS max_wait_seconds
FROM s WHERE messages > 0
"""
