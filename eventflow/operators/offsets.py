"""Operators over the consumers' committed offset log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scans import DEFAULT_CHUNK, asof_backward
from eventflow.schemas import QUERY_TOPIC, RECORD_KEY


def committed_ranges(committed: DataFrame) -> DataFrame:
    """The offset log with identical repeated rows counted once."""
    return committed.select("query_name", "batch_id", "topic", "partition", "start_offset", "end_offset",
                            "committed_at").distinct()


def assign_batches(records: DataFrame, committed: DataFrame, query_topics: dict[str, str] | None = None,
                   chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """The micro-batch of each distinct record of the consumers' topics.

    ``query_topics`` maps a consumer query to the topic it reads. A record gets
    the batch whose committed range ``[start_offset, end_offset)`` holds its
    offset; records at or past the query's last committed end are pending and
    get null ``batch_id`` and ``committed_at``.

    Result columns: query_name, topic, partition, offset, batch_id, committed_at
    and any other columns of ``records``.
    """
    query_topics = query_topics or QUERY_TOPIC
    mapping = records.sparkSession.createDataFrame(
        sorted(query_topics.items()), "query_name string, topic string")
    rows = records.join(F.broadcast(mapping), "topic")
    ranges = (committed_ranges(committed).join(F.broadcast(mapping), ["query_name", "topic"], "left_semi")
              .filter(F.col("end_offset") > F.col("start_offset")))
    assigned = asof_backward(rows, ranges, ["query_name", "topic", "partition"], "offset", "start_offset",
                             ["batch_id", "end_offset", "committed_at"], chunk_width)
    inside = F.col("offset") < F.col("end_offset")
    return (assigned.withColumn("batch_id", F.when(inside, F.col("batch_id")))
            .withColumn("committed_at", F.when(inside, F.col("committed_at")))
            .drop("end_offset"))


def batch_order(assigned: DataFrame, committed: DataFrame) -> DataFrame:
    """Add ``batch_rank``: the record's batch, with pending records in the batch
    after the query's greatest committed batch_id."""
    last = (committed_ranges(committed).groupBy("query_name")
            .agg(F.max("batch_id").alias("_last_batch")))
    return (assigned.join(last, "query_name", "left")
            .withColumn("batch_rank", F.coalesce("batch_id", F.coalesce("_last_batch", F.lit(-1)) + 1))
            .drop("_last_batch"))


def commit_times(committed: DataFrame, query: str, pending: bool = True) -> DataFrame:
    """(batch, committed_at) of every batch of ``query``, the last logged time each; ``pending`` adds one more batch, committed now."""
    times = (committed.where(F.col("query_name") == query).groupBy(F.col("batch_id").alias("batch"))
             .agg(F.max("committed_at").alias("committed_at")))
    if not pending:
        return times
    return times.unionByName(times.select((F.coalesce(F.max("batch"), F.lit(-1)) + 1).alias("batch"),
                                          F.current_timestamp().alias("committed_at")))


def consumer_lag(envelopes: DataFrame, committed: DataFrame) -> DataFrame:
    """Per (query, topic, partition): committed end, log end, lag and pending records."""
    per_partition = (committed_ranges(committed).groupBy("query_name", "topic", "partition")
                     .agg(F.max("end_offset").alias("committed_end"), F.max("committed_at").alias("last_commit")))
    offsets = envelopes.select(*RECORD_KEY).distinct()
    log_end = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_log_end"))
    pending = (offsets.join(per_partition.select("query_name", "topic", "partition", "committed_end"),
                            ["topic", "partition"])
               .filter(F.col("offset") >= F.col("committed_end"))
               .groupBy("query_name", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    out = (per_partition.join(log_end, ["topic", "partition"], "left")
           .join(pending, ["query_name", "topic", "partition"], "left")
           .withColumn("log_end", F.coalesce("_log_end", "committed_end"))
           .withColumn("lag", F.col("log_end") - F.col("committed_end"))
           .withColumn("pending", F.coalesce("pending", F.lit(0)).cast("long")))
    return out.select("query_name", "topic", "partition", "committed_end", "log_end", "lag", "pending",
                      "last_commit")


def batch_sizes(envelopes: DataFrame, committed: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Per committed micro-batch: partitions, offsets claimed, and the records,
    bytes and time range actually present in its ranges."""
    ranges = committed_ranges(committed)
    claimed = (ranges.groupBy("query_name", "batch_id")
               .agg(F.count(F.lit(1)).alias("partitions"),
                    F.sum(F.col("end_offset") - F.col("start_offset")).cast("long").alias("claimed"),
                    F.max("committed_at").alias("committed_at")))
    queries = ranges.select("query_name", "topic").distinct()
    records = (envelopes.select(*RECORD_KEY, "timestamp", F.coalesce(F.length("value"), F.lit(0)).alias("_bytes"))
               .distinct())
    present = _assign_all_queries(records, ranges, queries, chunk_width)
    found = (present.filter(F.col("batch_id").isNotNull())
             .groupBy("query_name", "batch_id")
             .agg(F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("bytes"),
                  F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts")))
    out = (claimed.join(found, ["query_name", "batch_id"], "left")
           .withColumn("messages", F.coalesce("messages", F.lit(0)).cast("long"))
           .withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("long")))
    return out.select("query_name", "batch_id", "partitions", "claimed", "messages", "bytes", "min_ts", "max_ts",
                      "committed_at")


def commit_latency(sizes: DataFrame) -> DataFrame:
    """Per committed batch with records: seconds from its newest and oldest
    record to its commit, from the output of :func:`batch_sizes`."""
    committed = F.unix_micros("committed_at")
    return (sizes.filter(F.col("messages") > 0)
            .select("query_name", "batch_id", "messages", "max_ts", "committed_at",
                    ((committed - F.unix_micros("max_ts")) / F.lit(1e6)).alias("latency_seconds"),
                    ((committed - F.unix_micros("min_ts")) / F.lit(1e6)).alias("max_wait_seconds")))


def _assign_all_queries(records: DataFrame, ranges: DataFrame, queries: DataFrame, chunk_width: int) -> DataFrame:
    """Like :func:`assign_batches`, for every (query, topic) pair in the log."""
    rows = records.join(queries, "topic")
    live = ranges.filter(F.col("end_offset") > F.col("start_offset"))
    assigned = asof_backward(rows, live, ["query_name", "topic", "partition"], "offset", "start_offset",
                             ["batch_id", "end_offset"], chunk_width)
    return assigned.withColumn("batch_id", F.when(F.col("offset") < F.col("end_offset"), F.col("batch_id")))
