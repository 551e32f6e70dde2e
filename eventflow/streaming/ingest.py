"""The streaming ingest job: topic envelopes in, keyed event table kept current.

Each micro-batch is subscribed, de-duplicated by (topic, partition, offset),
decoded, judged (bad records go to the quarantine folder with a reason),
reduced to one winner per id and upserted into a :class:`KeyedTable` as batch
``batch_id`` of run ``run``. Progress lives in the checkpoint, so a restarted
query resumes after the last committed batch, and a replayed batch changes
nothing. A copy of a record that an earlier batch applied is left out; what was
applied is kept beside the checkpoint, as ranges of offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import events as ev
from eventflow.operators.envelopes import parse_topic_list
from eventflow.operators.events import APPLY_ORDER
from eventflow.operators.scans import DEFAULT_CHUNK, asof_backward, running_aggregate
from eventflow.schemas import RECORD_KEY
from eventflow.session import is_complete
from eventflow.sources.keyed_table import KeyedTable


def reduce_winners(good: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per id (and ``group``): the name of the greatest (timestamp, topic,
    partition, offset). A null name wins like any other."""
    group = group or []
    winner = F.max_by(F.struct("name"), F.struct(*APPLY_ORDER))
    return good.groupBy(*group, "id").agg(winner.alias("_w")).select(*group, "id", F.col("_w.name").alias("name"))


_APPLIED = "topic string, partition int, first long, end long"


def _ranges_through(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The ranges of offsets [first, end) that batches before ``batch_id`` applied."""
    if batch_id == 0 or not is_complete(spark, f"{path}/batch={batch_id - 1}"):
        return spark.createDataFrame([], _APPLIED)
    return spark.read.schema(_APPLIED).parquet(f"{path}/batch={batch_id - 1}")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets that overlap or touch joined into one, per topic partition."""
    reached = running_aggregate(ranges.withColumn("_chunk", F.floor(F.col("first") / F.lit(DEFAULT_CHUNK))), ["topic", "partition"],
                                ["_chunk"], ["first", "end"], "end", "max", "_reached", inclusive=False)
    starts = F.col("_reached").isNull() | (F.col("first") > F.col("_reached"))
    numbered = running_aggregate(reached.withColumn("_new", starts.cast("long")), ["topic", "partition"], ["_chunk"],
                                 ["first", "end"], "_new", "sum", "_range")
    return (numbered.groupBy("topic", "partition", "_range").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .drop("_range"))


def applied_copies(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The topic, partition and offset of those records whose offset is in ``ranges``."""
    # One row per topic partition. Most records lie past all that was applied and go no further.
    ends = ranges.groupBy("topic", "partition").agg(F.max("end").alias("_last"))
    old = records.select(*RECORD_KEY).join(F.broadcast(ends), ["topic", "partition"]).where("offset < _last").drop("_last")
    found = asof_backward(old, ranges, ["topic", "partition"], "offset", "first", ["end"])
    return found.where("offset < end").select(*RECORD_KEY)


def apply_batch(batch: DataFrame, table: KeyedTable, run: int, batch_id: int, quarantine_path: str,
                topics: list[str], on_error: str = "drop", applied_path: str | None = None) -> None:
    """Apply one micro-batch of envelopes to ``table``.

    ``applied_path`` keeps the offsets that batches have applied; copies of those records are left out.
    ``on_error="fail"`` raises on the first rejected record instead of
    quarantining it.
    """
    judged = ev.judged_records(batch, topics, ["topic", "partition", "offset", "timestamp", "value"], rules="ingest")
    spark = batch.sparkSession
    if applied_path:
        ranges = _ranges_through(spark, applied_path, batch_id)
        judged = judged.join(applied_copies(batch, ranges), RECORD_KEY, "left_anti")
    judged = judged.persist()
    try:
        rejected = ev.quarantine(judged)
        if on_error == "fail":
            first = rejected.select("topic", "partition", "offset", "reason").first()
            if first is not None:
                raise ValueError(f"rejected record {first.asDict()}")
        else:
            # A batch that is replayed after its rejected records were written adds none.
            own = f"{quarantine_path.rstrip('/')}/run={run}/batch={batch_id}"
            if not is_complete(spark, own):
                rejected.write.mode("append").parquet(own)
        good = judged.filter(F.col("reason").isNull())
        table.upsert(reduce_winners(good), run, batch_id)
        if applied_path and not is_complete(spark, f"{applied_path}/batch={batch_id}"):
            own_offsets = judged.select("topic", "partition", F.col("offset").alias("first"), (F.col("offset") + 1).alias("end"))
            merged = merge_ranges(ranges.unionByName(own_offsets.distinct()))
            merged.coalesce(1).write.mode("append").parquet(f"{applied_path}/batch={batch_id}")
    finally:
        judged.unpersist()


def start_ingest(envelopes: DataFrame, table: KeyedTable, checkpoint: str, quarantine_path: str,
                 topics: str | list[str] = "events", run: int | None = None, on_error: str = "drop",
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest query over a streaming DataFrame of envelopes.

    ``run`` must rise with every new checkpoint (batch ids restart there); by default the table counts them.
    ``trigger`` defaults to a micro-batch every five seconds; pass
    ``{"availableNow": True}`` to process what is there and stop.
    """
    wanted = parse_topic_list(topics)
    subscribed = envelopes.filter(F.col("topic").isin(wanted))

    run = table.run_of(checkpoint) if run is None else run

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, table, run, batch_id, quarantine_path, wanted, on_error, f"{checkpoint.rstrip('/')}-applied")

    return (subscribed.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .queryName(f"event-ingest-{run}")
            .start())
