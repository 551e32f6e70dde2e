"""Operators on raw topic envelopes: subscription, copies, offsets and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.events import field_types
from eventflow.functions.text import utf8_text
from eventflow.functions.time import truncate
from eventflow.operators.scans import DEFAULT_CHUNK, previous_value, running_aggregate
from eventflow.schemas import ENVELOPE_COLUMNS, RECORD_KEY


def parse_topic_list(topics: str | list[str]) -> list[str]:
    """Split a comma-separated topic list, trim names, drop empty ones and repeats.

    Names stay case-sensitive. An empty result is an error.
    """
    parts = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for part in parts:
        name = part.strip()
        if name and name not in seen:
            seen.append(name)
    if not seen:
        raise ValueError(f"no topic in the topic list {topics!r}")
    return seen


def subscribe(envelopes: DataFrame, topics: str | list[str]) -> DataFrame:
    """The envelopes a consumer subscribed to ``topics`` receives, copies included."""
    return envelopes.filter(F.col("topic").isin(parse_topic_list(topics)))


def message_values(envelopes: DataFrame) -> DataFrame:
    """Value bytes as text (invalid UTF-8 replaced by U+FFFD); the key is dropped."""
    return envelopes.select("topic", "partition", "offset", utf8_text("value").alias("value_text"))


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once.

    Copies of a record are identical in every column, so a distinct over the
    rows (a hash aggregate) removes them.
    """
    return envelopes.select(*ENVELOPE_COLUMNS).distinct()


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return (envelopes.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def republished_payloads(envelopes: DataFrame) -> DataFrame:
    """Groups of records with equal topic, partition, value bytes and timestamp
    at two or more offsets: producer retries.

    Candidate groups are found on a 64-bit hash of the value, so only the
    records of candidate groups ship their value bytes through the exact
    grouping.
    """
    records = (envelopes.filter(F.col("value").isNotNull())
               .select(*RECORD_KEY, "timestamp", "value")
               .distinct()
               .withColumn("_h", F.xxhash64("value")))
    group = ["topic", "partition", "timestamp", "_h"]
    candidates = (records.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).drop("_n"))
    exact = records.join(candidates, on=group, how="left_semi")
    return (exact.groupBy("topic", "partition", "timestamp", "_h", "value")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_list("offset")).alias("offsets"))
            .filter(F.col("copies") > 1)
            .select("topic", "partition", "first_offset", "timestamp", "copies", "offsets"))


def offset_gaps(envelopes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Maximal runs of absent offsets between the least and greatest offset of each partition."""
    offsets = envelopes.select("topic", "partition", "offset").distinct()
    with_prev = previous_value(offsets, ["topic", "partition"], "offset", "_prev", chunk_width)
    return (with_prev.filter(F.col("offset") - F.col("_prev") > 1)
            .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("missing")))


def late_messages(envelopes: DataFrame, allowed_seconds: float = 60.0,
                  chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Records whose producer time is more than ``allowed_seconds`` behind the
    greatest time of earlier offsets of the same partition."""
    records = envelopes.select(*RECORD_KEY, "timestamp").distinct()
    staged = records.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_width)))
    scanned = running_aggregate(staged, ["topic", "partition"], ["_chunk"], ["offset"],
                                "timestamp", "max", "_prior", inclusive=False)
    lateness = (F.unix_micros("_prior") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (scanned.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > F.lit(allowed_seconds))
            .select(*RECORD_KEY, "timestamp", "lateness_seconds"))


def throughput(envelopes: DataFrame, unit: str = "minute") -> DataFrame:
    """Records and payload bytes per topic per ``unit`` of message time."""
    records = (envelopes.select(*RECORD_KEY, "timestamp", F.coalesce(F.length("value"), F.lit(0)).alias("_bytes"))
               .distinct())
    return (records.groupBy("topic", truncate("timestamp", unit).alias(unit))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("bytes")))


def invalid_utf8(envelopes: DataFrame) -> DataFrame:
    """Per topic, partition and UTC hour: records with a value, and how many of
    those values are not valid UTF-8 (consumers replace such bytes with U+FFFD)."""
    records = (envelopes.filter(F.col("value").isNotNull())
               .select(*RECORD_KEY, "timestamp", F.is_valid_utf8(F.col("value").cast("string")).alias("_ok"))
               .distinct())
    return (records.groupBy("topic", "partition", truncate("timestamp", "hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("_ok"), 1)).alias("invalid"))
            .withColumn("rate", F.col("invalid") / F.col("messages")))


def field_profile(envelopes: DataFrame) -> DataFrame:
    """Per topic, the fields that payloads hold and the JSON types of their values, with the number of
    records and their first and last time. Payloads that are no object are left out."""
    records = field_types(envelopes, [*RECORD_KEY, "timestamp"]).where(F.size("fields") > 0).distinct()
    return (records.select("topic", "timestamp", F.inline("fields")).groupBy("topic", "field", "type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def partition_skew(envelopes: DataFrame) -> DataFrame:
    """Per topic: partitions with records, records, the largest partition and max/mean."""
    per_partition = (envelopes.select(*RECORD_KEY).distinct()
                     .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n")))
    return (per_partition.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("long").alias("messages"),
                 F.max("n").alias("max_partition"))
            .withColumn("skew", F.col("max_partition") / (F.col("messages") / F.col("partitions"))))


def sample_records(envelopes: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each distinct record kept independently with probability ``fraction``.

    The decision is a hash of the seed and the record's (topic, partition,
    offset), so copies agree and the sample does not depend on partitioning.
    Sampling before removing copies keeps the de-duplication shuffle small.
    """
    scale = 1 << 52
    u = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(scale)) / F.lit(float(scale))
    return envelopes.filter(u < F.lit(fraction)).select(*ENVELOPE_COLUMNS).distinct()


def payload_size_quantiles(envelopes: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate p50, p90 and p99 and the exact maximum of payload bytes per topic."""
    sizes = (envelopes.filter(F.col("value").isNotNull())
             .select(*RECORD_KEY, F.length("value").cast("long").alias("size"))
             .distinct())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("size").alias("max_bytes"))
            .select("topic", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_bytes"))


def volume_anomalies(envelopes: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Minutes whose record count on a topic is more than ``threshold`` population
    standard deviations from the topic's mean per-minute count.

    Every minute from a topic's first to last counts, empty ones as 0. The
    minute grid grows with the time span, not with the data.
    """
    counts = throughput(envelopes, "minute").select("topic", "minute", "messages")
    bounds = counts.groupBy("topic").agg(F.min("minute").alias("_lo"), F.max("minute").alias("_hi"))
    grid = bounds.select("topic", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    full = (grid.join(counts, ["topic", "minute"], "left")
            .withColumn("messages", F.coalesce("messages", F.lit(0)).cast("long")))
    w = Window.partitionBy("topic")
    stats = (full.withColumn("mean", F.avg("messages").over(w))
             .withColumn("stddev", F.stddev_pop("messages").over(w)))
    return (stats.filter((F.col("stddev") > 0) & (F.abs(F.col("messages") - F.col("mean")) > threshold * F.col("stddev")))
            .withColumn("z", (F.col("messages") - F.col("mean")) / F.col("stddev"))
            .select("topic", "minute", "messages", "mean", "stddev", "z"))
