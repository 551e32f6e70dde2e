"""Reports and exports over decoded event records.

Each function takes a session and the folder holding the tables. Records are
decoded leniently; the ingest rules reject unreadable records and records
whose id is null or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.events import decode_events as decode
from eventflow.functions.events import encode_event, strict_int_id
from eventflow.functions.stats import chi_square_p_value
from eventflow.functions.time import truncate
from eventflow.operators import events as ev
from eventflow.schemas import REJECTED, REKEYED
from eventflow.session import new_work_dir
from eventflow.sources import tables
from eventflow.sources.topic_log import TopicLog
from eventflow.sources.topics import publish_folder, read_folder


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into a string id and name, with a readable flag."""
    decoded = decode(tables.messages(spark, root), ["topic", "partition", "offset"])
    return decoded.select("topic", "partition", "offset", "id", "name", "good")


def decode_text_events(spark: SparkSession, root: str) -> DataFrame:
    """Text-event messages decoded strictly: the id must be a 32-bit integer or null."""
    texts = tables.messages(spark, root).filter(F.col("topic") == "texts")
    decoded = decode(texts, ["partition", "offset"])
    int_id, ok = strict_int_id(F.col("id"))
    good = F.col("good") & ok
    return decoded.select("partition", "offset", F.when(good, int_id).alias("id"),
                          F.when(good, F.col("name")).alias("name"), good.alias("good"))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records the ingest and word-count jobs reject, with the reason, written to
    their own folder and read back."""
    judged = ev.judged_records(tables.messages(spark, root), ["events", "texts"],
                               ["topic", "partition", "offset", "timestamp", "value"])
    path = new_work_dir(spark, "quarantine")
    ev.quarantine(judged).write.parquet(path)
    return spark.read.parquet(path)


def bad_record_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per topic, partition and hour."""
    judged = ev.judged_records(tables.messages(spark, root), ["events", "texts"])
    return ev.bad_record_rates(judged)


def key_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Keyed event records whose key disagrees with the payload id."""
    return ev.key_id_mismatch(tables.messages(spark, root))


def malformed_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids that are not lower-case version-4 UUIDs."""
    return ev.malformed_ids(ev.good_events(tables.messages(spark, root)))


def unexpected_names(spark: SparkSession, root: str) -> DataFrame:
    """Event names outside the producer's ten words."""
    return ev.unexpected_names(ev.good_events(tables.messages(spark, root)))


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest event per id by (timestamp, partition, offset)."""
    return ev.latest_by_key(ev.good_events(tables.messages(spark, root), once=False))


def hot_ids(spark: SparkSession, root: str) -> DataFrame:
    """The twenty ids with most records and their share of all good records."""
    return ev.top_ids(ev.good_events(tables.messages(spark, root)), 20)


def id_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per id: first and last time, records and distinct names."""
    return ev.id_first_last_seen(ev.good_events(tables.messages(spark, root)))


def name_counts_5min(spark: SparkSession, root: str) -> DataFrame:
    """Events per name in tumbling five-minute windows."""
    return ev.tumbling_counts(ev.good_events(tables.messages(spark, root)), 300)


def sliding_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per name in ten-minute windows sliding every five minutes."""
    return ev.sliding_counts(ev.good_events(tables.messages(spark, root)), "10 minutes", "5 minutes")


def id_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per id, activity sessions split by more than thirty minutes of silence."""
    return ev.sessions(ev.good_events(tables.messages(spark, root)), 1800)


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than ten minutes in each node's signal stream."""
    records = tables.messages(spark, root).filter(F.col("topic") == "signals")
    decoded = decode(records, ["topic", "partition", "offset", "timestamp"])
    nodes = (decoded.filter(F.col("good") & F.col("id").isNotNull() & (F.col("id") != ""))
             .select("topic", "partition", "offset", "timestamp", "id").distinct())
    return ev.silences(nodes, 600).select("id", "gap_start", "gap_end", "gap_seconds")


def name_uniformity_test(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, a chi-square test that event names are uniform over the ten words."""
    vocabulary = ev.PRODUCER_VOCABULARY
    good = ev.good_events(tables.messages(spark, root)).filter(F.col("name").isin(vocabulary))
    counts = good.groupBy(truncate("timestamp", "hour").alias("hour")).pivot("name", vocabulary).count()
    n = sum(F.coalesce(F.col(w), F.lit(0)) for w in vocabulary)
    staged = counts.withColumn("messages", n.cast("long")).filter(F.col("messages") >= 50)
    expected = F.col("messages") / F.lit(len(vocabulary))
    chi = sum((F.coalesce(F.col(w), F.lit(0)) - expected) ** 2 / expected for w in vocabulary)
    tested = staged.withColumn("chi_square", chi.cast("double"))
    tested = tested.withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.lit(len(vocabulary) - 1)))
    return tested.select("hour", "messages", "chi_square", "p_value", (F.col("p_value") < 0.001).alias("skewed"))


def distinct_ids_per_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ids per hour (HyperLogLog++, 1% relative error)."""
    good = ev.good_events(tables.messages(spark, root), once=False)
    return (good.groupBy(truncate("timestamp", "hour").alias("hour"))
            .agg(F.approx_count_distinct("id", 0.01).alias("ids_estimate")))


def read_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored event table as a poller sees it."""
    return tables.event_store(spark, root)


READ_EVENT_TABLE_SQL = "SELECT id, name FROM event_store"


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event as the compact JSON payload the producer sends."""
    store = tables.event_store(spark, root)
    return store.select("id", encode_event(F.col("id"), F.col("name")).alias("value"))


def backfill_events_topic(spark: SparkSession, root: str) -> DataFrame:
    """The stored event table published as keyed records to a folder of the events topic, and read back."""
    store, folder = tables.event_store(spark, root), new_work_dir(spark, "backfill")
    publish_folder(store.select(F.lit("events").alias("topic"), F.encode("id", "UTF-8").alias("key"),
                                encode_event(F.col("id"), F.col("name")).alias("value")), folder)
    return read_folder(spark, folder, "topic string, key binary, value string").select("topic", "key", "value")


def republish_clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Good event records re-encoded and keyed by id for the topic 'events-clean';
    rejected records go to quarantine. Both are written and the clean topic read back."""
    judged = ev.judged_records(tables.messages(spark, root), ["events"],
                               ["topic", "partition", "offset", "timestamp", "value"])
    base = new_work_dir(spark, "republish")
    ev.quarantine(judged).write.parquet(f"{base}/quarantine")
    clean = judged.filter(F.col("reason").isNull()).select(
        F.lit("events-clean").alias("topic"), F.encode("id", "UTF-8").alias("key"),
        encode_event(F.col("id"), F.col("name")).alias("value"), "timestamp",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    clean.write.parquet(f"{base}/events-clean")
    return spark.read.parquet(f"{base}/events-clean")


def event_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name that each event id has had, with the time from which it held and when the next replaced it."""
    return ev.name_versions(ev.good_events(tables.messages(spark, root), once=False), tables.event_store(spark, root))


def repartition_events_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The events topic dealt anew by id, so that the updates of an id share a partition and no longer race."""
    base = new_work_dir(spark, "events-by-id")
    target = TopicLog(spark, f"{base}/records", REKEYED)
    ev.repartition_by_id(tables.messages(spark, root), target, TopicLog(spark, f"{base}/rejected", REJECTED))
    return target.read()
