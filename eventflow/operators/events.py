"""Operators on decoded event records of the ingest job's topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.events import decode_events, strict_int_id
from eventflow.functions.text import utf8_text
from eventflow.functions.time import floor_time, truncate
from eventflow.operators.scans import previous_value, running_aggregate
from eventflow.schemas import RECORD_KEY
from eventflow.session import materialize, store
from eventflow.sources.topic_log import TopicLog

MISSING_ID = "missing_id"
EMPTY_ID = "empty_id"
NULL_NAME = "null_name"
BAD_ID = "bad_id"

# The producer's vocabulary, in the order it lists the words.
PRODUCER_VOCABULARY = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten"]

# A lower-case version-4 UUID as the producer writes ids.
UUID_V4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# The time of what was stored before all records, in microseconds.
BEFORE_ALL = -(1 << 62)

# The order in which an upsert table applies records of one batch.
APPLY_ORDER = ["timestamp", "topic", "partition", "offset"]


def ingest_defect(decoded: DataFrame) -> Column:
    """Why the ingest job rejects a decoded record, or null when it applies it."""
    return (F.when(~F.col("good"), F.col("defect"))
            .when(F.col("id").isNull(), F.lit(MISSING_ID))
            .when(F.col("id") == "", F.lit(EMPTY_ID)))


def word_count_defect(decoded: DataFrame, strict_ids: bool = False) -> Column:
    """Why the word-count job rejects a decoded record, or null when it counts it.

    With ``strict_ids`` an id that is not null and not a whole number in the
    32-bit range (``bad_id``) also rejects the record.
    """
    reason = F.when(~F.col("good"), F.col("defect"))
    if strict_ids:
        reason = reason.when(~strict_int_id(F.col("id"))[1], F.lit(BAD_ID))
    return reason.when(F.col("name").isNull(), F.lit(NULL_NAME))


def judged_records(envelopes: DataFrame, topics: list[str], keep: list[str] | None = None,
                   rules: str | None = None) -> DataFrame:
    """Distinct records of ``topics`` decoded, with ``reason`` set by the rules of
    the job that reads them: ``rules="ingest"`` or ``"words"`` for one job's
    subscription, or by topic when None (texts: word count; others: ingest).

    Records are decoded in the scan stage and de-duplicated afterwards, so the
    shuffle carries decoded fields rather than raw payloads. Copies of a record
    are identical and decode identically, so ``distinct`` over the projected
    columns (a hash aggregate) removes them. ``keep`` must include the record
    key (topic, partition, offset).
    """
    keep = list(dict.fromkeys([*RECORD_KEY, *(keep or ["timestamp"])]))
    decoded = decode_events(envelopes.filter(F.col("topic").isin(topics)), keep)
    if rules == "ingest":
        reason = ingest_defect(decoded)
    elif rules == "words":
        reason = word_count_defect(decoded)
    else:
        reason = F.when(F.col("topic") == "texts", word_count_defect(decoded)).otherwise(ingest_defect(decoded))
    return decoded.withColumn("reason", reason).select(
        *keep, "id", "name", "good", "defect", "reason").distinct()


def good_events(envelopes: DataFrame, topic: str = "events", keep: list[str] | None = None, once: bool = True) -> DataFrame:
    """Distinct records of ``topic`` that the ingest job applies: readable, with a
    non-empty id. Columns: ``keep`` + id, name. ``once=False`` leaves copies in, for
    results that they can't change, and saves a shuffle."""
    keep = keep or ["topic", "partition", "offset", "timestamp"]
    cols = list(dict.fromkeys([*RECORD_KEY, *keep]))
    decoded = decode_events(envelopes.filter(F.col("topic") == topic), cols)
    accepted = decoded.filter(ingest_defect(decoded).isNull())
    records = accepted.select(*cols, "id", "name")
    return (records.distinct() if once else records).select(*keep, "id", "name")


def quarantine(judged: DataFrame) -> DataFrame:
    """Rejected records with their reason and raw value bytes."""
    return judged.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reason", "value")


def bad_record_rates(judged: DataFrame) -> DataFrame:
    """Per topic, partition and hour: records, rejected records and their rate."""
    return (judged.groupBy("topic", "partition", truncate("timestamp", "hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.col("reason")).alias("bad"))
            .withColumn("rate", F.col("bad") / F.col("messages")))


def key_id_mismatch(envelopes: DataFrame) -> DataFrame:
    """Keyed event records whose key text differs from the payload id (or that are unreadable)."""
    records = (envelopes.filter((F.col("topic") == "events") & F.col("key").isNotNull())
               .withColumn("key_text", utf8_text("key")))
    decoded = decode_events(records, [*RECORD_KEY, "key_text"]).distinct()
    differs = ~F.col("good") | F.col("id").isNull() | (F.col("id") != F.col("key_text"))
    return decoded.filter(differs).select("partition", "offset", "key_text", "id")


def latest_by_key(good: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """Per key, the record with the greatest ``order`` (default timestamp,
    partition, offset); its name may be null."""
    order = order or ["timestamp", "partition", "offset"]
    winner = F.max_by(F.struct("name", *order), F.struct(*order))
    return (good.groupBy(key).agg(winner.alias("_w"))
            .select(key, F.col("_w.name").alias("name"), *[F.col(f"_w.{c}").alias(c) for c in order]))


def malformed_ids(good: DataFrame) -> DataFrame:
    """Ids not shaped as lower-case version-4 UUIDs, with record count and time range."""
    return (good.filter(~F.col("id").rlike(UUID_V4)).groupBy("id")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def unexpected_names(good: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Non-null names outside the vocabulary, exact comparison."""
    vocabulary = vocabulary or PRODUCER_VOCABULARY
    return (good.filter(F.col("name").isNotNull() & ~F.col("name").isin(vocabulary))
            .groupBy("name").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("name_length", F.char_length("name").cast("int")))


def top_ids(good: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with most records (ties by id) and their share of all records."""
    counts = materialize(good.groupBy("id").agg(F.count(F.lit(1)).alias("messages")))
    total = counts.select(F.sum("messages")).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("messages").desc(), F.col("id").asc())).cast("int"))
    return ranked.select("rank", "id", "messages", (F.col("messages") / total).alias("share"))


def id_first_last_seen(good: DataFrame) -> DataFrame:
    return (good.groupBy("id")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("messages"), F.count_distinct("name").alias("distinct_names")))


def tumbling_counts(good: DataFrame, seconds: int = 300) -> DataFrame:
    """Records per name per tumbling window; null names form their own group."""
    return (good.groupBy(floor_time("timestamp", seconds).alias("window_start"), "name")
            .agg(F.count(F.lit(1)).alias("messages")))


def sliding_counts(good: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Records per name per sliding window aligned to the epoch."""
    w = F.window("timestamp", length, slide)
    return (good.groupBy(w.alias("w"), "name").agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "name", "messages"))


def _bucket_summaries(df: DataFrame, key: str, bucket_seconds: int) -> DataFrame:
    """Per key and time bucket: first and last time and the number of records.

    Consecutive records inside one bucket are less than ``bucket_seconds``
    apart, so silences longer than that only occur between buckets. This keeps
    a hot key to one row per bucket before any ordered scan.
    """
    width = bucket_seconds * 1_000_000
    return (df.groupBy(key, F.floor(F.unix_micros("timestamp") / F.lit(width)).alias("_bucket"))
            .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                 F.count(F.lit(1)).alias("_n")))


def sessions(good: DataFrame, gap_seconds: int = 1800, key: str = "id") -> DataFrame:
    """Activity sessions per key, split where records are more than ``gap_seconds`` apart."""
    summaries = _bucket_summaries(good, key, gap_seconds)
    w = Window.partitionBy(key).orderBy("_bucket")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w))
    starts = summaries.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(key, "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").cast("long").alias("messages"))
            .drop("_session"))


def silences(records: DataFrame, gap_seconds: int = 600, key: str = "id") -> DataFrame:
    """Pairs of consecutive records of a key more than ``gap_seconds`` apart."""
    summaries = _bucket_summaries(records, key, gap_seconds)
    w = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    pairs = summaries.select(key, prev_last.alias("gap_start"), F.col("_first").alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (pairs.filter(F.col("gap_start").isNotNull()).withColumn("gap_seconds", seconds)
            .filter(F.col("gap_seconds") > gap_seconds))


def previous_in_apply_order(applied: DataFrame, key: str, order: list[str], value: str, out: str,
                            chunk_seconds: int = 10) -> DataFrame:
    """Add ``out``: ``value`` of the previous record of the same key in ``order``
    (``batch_rank`` then time, topic, partition, offset), or null for the first.

    Chunks are (batch, 10-second bucket), so a hot key is scanned in bounded pieces.
    """
    staged = (applied.withColumn("_c1", F.floor(F.unix_micros("timestamp") / F.lit(chunk_seconds * 1_000_000)))
              .withColumn("_ordv", F.struct(*[F.col(c) for c in order], F.col(value).alias("_val"))))
    scanned = running_aggregate(staged, [key], ["batch_rank", "_c1"], order, "_ordv", "max", "_prev",
                                inclusive=False)
    return (scanned.withColumn(out, F.col("_prev._val"))
            .withColumn("_has_prev", F.col("_prev").isNotNull())
            .drop("_c1", "_ordv", "_prev"))


def name_versions(good: DataFrame, stored: DataFrame, chunk_seconds: int = 10, most: int = 1 << 18) -> DataFrame:
    """The history of each id's name: one row per version, with the time from which it held and that of the next.

    Records count in the order of their time, so late ones split or join
    versions where they belong; of those of one time only the greatest (partition,
    offset) counts, and copies change nothing. The row of ``stored`` comes before
    all records and has no time. Equal names in a row form one version. All
    entries of an id are sorted together, but those of an id with more than
    ``most`` are scanned in chunks of ``chunk_seconds``.
    """
    records = good.select("id", F.unix_micros("timestamp").alias("_at"), "name", "partition", "offset")
    entries = store(records.unionByName(stored.select("id", F.lit(BEFORE_ALL).alias("_at"), "name"), allowMissingColumns=True))
    hashed = F.xxhash64("id").alias("_hash")
    hot = [r._hash for r in entries.groupBy(hashed).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select("_hash").collect()]
    if not hot:
        return _sorted_versions(entries)
    marked = entries.withColumn("_hash", hashed)
    listed = F.broadcast(entries.sparkSession.createDataFrame([(h,) for h in hot], "_hash long"))
    return _sorted_versions(marked.join(listed, "_hash", "left_anti").drop("_hash")).unionByName(
        _chunked_versions(marked.join(listed, "_hash", "left_semi").drop("_hash"), chunk_seconds))


def _sorted_versions(entries: DataFrame) -> DataFrame:
    """Versions by windows over each id; one shuffle by id and one sort by time serve them all."""
    of_time = Window.partitionBy("id", "_at").orderBy(F.desc("partition"), F.desc("offset"))
    by_time = Window.partitionBy("id").orderBy("_at")
    last = entries.repartition("id").withColumn("_rank", F.rank().over(of_time)).where("_rank = 1").select("id", "_at", "name")
    starts = last.withColumn("_prev", F.lag(F.struct("name")).over(by_time)).where(F.col("_prev").isNull() | ~F.col("_prev.name").eqNullSafe(F.col("name")))
    return _version_rows(starts.select("id", "name", "_at", F.row_number().over(by_time).cast("long").alias("version"), F.lead("_at").over(by_time).alias("_next")))


def _chunked_versions(entries: DataFrame, chunk_seconds: int) -> DataFrame:
    """The same versions, with no task that sees all entries of an id."""
    width = chunk_seconds * 1_000_000
    named = entries.groupBy("id", "_at").agg(F.max_by(F.struct("name"), F.struct("partition", "offset")).alias("_n")).select("id", "_at", "_n.name")
    named = named.withColumn("_chunk", F.floor(F.col("_at") / F.lit(width))).withColumn("_entry", F.struct("_at", "name"))
    scanned = running_aggregate(named, ["id"], ["_chunk"], ["_at"], "_entry", "max", "_prev", inclusive=False)
    starts = materialize(scanned.where(F.col("_prev").isNull() | ~F.col("_prev.name").eqNullSafe(F.col("name")))
                         .select("id", "name", "_at", "_chunk", F.lit(1).cast("long").alias("_one"), (-F.col("_at")).alias("_back")))
    numbered = running_aggregate(starts, ["id"], ["_chunk"], ["_at"], "_one", "sum", "version")
    # Backwards in time, the start before this one is that of the next version.
    closed = previous_value(numbered.drop("_chunk"), ["id"], "_back", "_next", width)
    return _version_rows(closed.withColumn("_next", -F.col("_next")))


def _version_rows(versions: DataFrame) -> DataFrame:
    return versions.select("id", "version", "name", F.when(F.col("_at") != BEFORE_ALL, F.timestamp_micros("_at")).alias("valid_from"),
                           F.timestamp_micros("_next").alias("valid_to"))


def repartition_by_id(envelopes: DataFrame, target: TopicLog, rejected: TopicLog, topic: str = "events", partitions: int = 2) -> None:
    """Copy the good records of ``topic`` to ``target``, keyed by event id and with all records of an id in one partition.

    They stand there in the order of their source (timestamp, partition,
    offset). Records that the ingest rejects go to ``rejected`` with a reason.
    A later run adds only what is new, behind the records that are there.
    """
    judged = materialize(judged_records(envelopes, [topic], ["timestamp", "value"], rules="ingest"))
    rejected.append(rejected.missing(quarantine(judged), RECORD_KEY))
    good = judged.where(F.col("reason").isNull()).select(
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"), F.encode("id", "UTF-8").alias("key"), "value",
        "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    source = ["source_partition", "source_offset"]
    target.append_ordered(target.missing(good, source), ["timestamp", *source])
