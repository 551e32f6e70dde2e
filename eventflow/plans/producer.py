"""The event producer and consumer launch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import launches as ln
from eventflow.operators import producer as pr
from eventflow.schemas import EVENT
from eventflow.session import new_work_dir
from eventflow.sources import tables, topics
from eventflow.sources.keyed_table import KeyedTable
from eventflow.streaming.ingest import start_ingest
from eventflow.streaming.producer import start_producer, stop_after

PRODUCED_SCHEMA = "run_id bigint, seq bigint, value string, topic string"


def produce_events(spark: SparkSession, root: str) -> DataFrame:
    """Generate each run's events, encode them as JSON and publish them to the
    run's topic folder; the published records are read back."""
    folder = new_work_dir(spark, "produced")
    topics.publish_folder(pr.produced_records(tables.producer_runs(spark, root)), folder)
    return topics.read_folder(spark, folder, PRODUCED_SCHEMA).select("run_id", "seq", "topic", "value")


def generate_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """The events each run's paced stream emits in its first ten minutes."""
    return pr.paced_events(tables.producer_runs(spark, root)).drop("topic")


def produce_and_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The event table after both jobs ran: the producer publishes the first ten minutes of
    each run at its pace, and the ingest applies what comes to the topic 'events'."""
    base, runs = new_work_dir(spark, "produce-and-ingest"), tables.producer_runs(spark, root)
    table = KeyedTable.create(spark, f"{base}/table", "id", EVENT, base=f"{root.rstrip('/')}/event_store.parquet")
    last_start = runs.agg(F.max(F.unix_micros("started_at"))).first()[0] or 0
    producer = start_producer(runs, f"{base}/topics", f"{base}/producer", pr.TEN_MINUTES_MS)
    stop_after(producer, last_start + pr.TEN_MINUTES_MS * 1000)
    ingest = start_ingest(topics.read_envelope_stream(spark, f"{base}/topics"), table, f"{base}/ingest", f"{base}/rejected",
                          trigger={"availableNow": True})
    ingest.awaitTermination()
    return table.read()


def producer_run_check(spark: SparkSession, root: str) -> DataFrame:
    """Validation of each producer run's settings."""
    return pr.run_check(tables.producer_runs(spark, root))


def validate_launch_args(spark: SparkSession, root: str) -> DataFrame:
    """Broker and topic lists parsed from each consumer launch's arguments."""
    return ln.launch_args(tables.launches(spark, root))


def checkpoint_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Launches that share a checkpoint folder unsafely."""
    return ln.checkpoint_conflicts(tables.launches(spark, root))


PRODUCER_RUN_CHECK_SQL = """
WITH r AS (
  SELECT run_id, trim(topic, E' \\t\\n\\r\\x0b\\x0c') AS t, topic, events, seed,
         list_filter(vocabulary, lambda x: x IS NOT NULL) AS w
  FROM producer_runs)
SELECT run_id, t AS topic, coalesce(len(w), 0)::INT AS words, coalesce(len(list_distinct(w)), 0)::INT AS distinct_words,
       seed IS NOT NULL AS repeatable,
       CASE WHEN coalesce(len(w), 0) = 0 THEN 'no vocabulary'
            WHEN coalesce(events, 0) = 0 THEN 'no events'
            WHEN t <> topic THEN 'topic changed by trimming'
            WHEN len(list_distinct(w)) < len(w) THEN 'repeated words'
            WHEN list_contains(w, '') THEN 'empty word' END AS issue
FROM r
"""

CHECKPOINT_CONFLICTS_SQL = """
SELECT a.checkpoint, a.launch_id AS launch_a, b.launch_id AS launch_b, a.app = b.app AS same_app,
       (b.stopped_at IS NULL OR a.started_at < b.stopped_at) AND (a.stopped_at IS NULL OR b.started_at < a.stopped_at)
         AS overlapping
FROM launches a JOIN launches b ON a.checkpoint = b.checkpoint AND a.launch_id < b.launch_id
WHERE a.app <> b.app
   OR ((b.stopped_at IS NULL OR a.started_at < b.stopped_at) AND (a.stopped_at IS NULL OR b.started_at < a.stopped_at))
"""

VALIDATE_LAUNCH_ARGS_SQL = """
WITH p AS (
  SELECT launch_id, app, len(args) AS n,
         CASE WHEN len(args) >= 1 THEN list_filter(list_transform(string_split(args[1], ','),
              lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda x: x <> '') END
           AS brokers,
         CASE WHEN len(args) >= 2 THEN list_filter(list_transform(string_split(args[2], ','),
              lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda x: x <> '') END
           AS all_topics
  FROM launches),
q AS (
  SELECT *, list_filter(all_topics, lambda x, i: list_position(all_topics, x) = i) AS topics,
         CASE WHEN n < 2 THEN 'missing arguments' WHEN n > 2 THEN 'too many arguments'
              WHEN len(brokers) = 0 THEN 'no brokers'
              WHEN len(list_filter(all_topics, lambda x, i: list_position(all_topics, x) = i)) = 0 THEN 'no topics'
         END AS error
  FROM p)
SELECT launch_id, app, brokers, topics, error IS NULL AS valid, error FROM q
"""
