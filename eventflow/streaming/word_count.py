"""The streaming word count: text events in, seeded word totals kept current.

Words are counted by a stateful streaming aggregate in update mode (per-word
state in the RocksDB state store, restored from the checkpoint on restart).
Each micro-batch's changed counts are added to the seed and upserted into the
word table. The seed is read once from the word table and frozen beside the
checkpoint, so a restart never applies it twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.events import decode_events
from eventflow.operators import events as ev
from eventflow.operators import words as wd
from eventflow.operators.envelopes import parse_topic_list
from eventflow.schemas import RECORD_KEY, WORD_TOTAL
from eventflow.session import is_complete, materialize
from eventflow.sources.keyed_table import KeyedTable


def freeze_seed(spark: SparkSession, table: KeyedTable, seed_path: str) -> DataFrame:
    """The frozen seed under ``seed_path``, copied from ``table`` on the first call only.

    Each attempt to copy has a folder of its own, and only one that was written
    to its end counts; the job starts after it, so the table has not moved on.
    """
    attempt = 0
    while not is_complete(spark, f"{seed_path}/attempt-{attempt}"):
        try:
            table.read().write.mode("errorifexists").parquet(f"{seed_path}/attempt-{attempt}")
        except AnalysisException as err:
            if "PATH_ALREADY_EXISTS" not in str(err):
                raise
            attempt += 1  # what a crash left behind
    return spark.read.schema(WORD_TOTAL).parquet(f"{seed_path}/attempt-{attempt}")


def stream_words(envelopes: DataFrame, topics: list[str], dedupe: bool = True, strict_ids: bool = False) -> DataFrame:
    """Non-empty words of the accepted text events of a stream of envelopes.

    ``dedupe`` removes re-delivered copies of a (topic, partition, offset); it
    keeps one state entry per record, so a source that never re-delivers (a
    Kafka subscription) can turn it off.
    """
    records = envelopes.filter(F.col("topic").isin(topics))
    if dedupe:
        records = records.dropDuplicates(RECORD_KEY)
    decoded = decode_events(records, ["partition", "offset"])
    accepted = decoded.filter(ev.word_count_defect(decoded, strict_ids).isNull())
    return wd.words(accepted, [])


def start_word_count(envelopes: DataFrame, table: KeyedTable, checkpoint: str, topics: str | list[str] = "texts",
                     run: int | None = None, trigger: dict | None = None, dedupe: bool = True,
                     strict_ids: bool = False) -> StreamingQuery:
    """Start the word count over a streaming DataFrame of envelopes.

    ``run`` must rise with every new checkpoint (by default the table counts
    them); ``trigger`` defaults to a micro-batch every five seconds. ``strict_ids`` rejects text events whose
    id is not a 32-bit integer.
    """
    spark = envelopes.sparkSession
    seed = freeze_seed(spark, table, f"{checkpoint.rstrip('/')}-seed")
    counts = stream_words(envelopes, parse_topic_list(topics), dedupe, strict_ids).groupBy("word").count()

    run = table.run_of(checkpoint) if run is None else run

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        totals = (batch.join(seed.withColumnRenamed("amount", "_stored"), "word", "left")
                  .select("word", (F.coalesce("_stored", F.lit(0)) + F.col("count")).cast("long").alias("amount")))
        table.upsert(totals, run, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .queryName(f"word-counter-{run}")
            .start())


def apply_strict_batch(batch: DataFrame, table: KeyedTable, run: int, batch_id: int, quarantine_path: str | None) -> None:
    """Add the words of one micro-batch to the totals in ``table`` and set the records aside that don't fit.

    Without ``quarantine_path`` the first such record ends the job before any total changes.
    """
    spark = batch.sparkSession
    decoded = decode_events(batch, [*RECORD_KEY, "timestamp", "value"])
    judged = materialize(decoded.withColumn("reason", ev.word_count_defect(decoded, strict_ids=True)))
    if quarantine_path is None:
        first = judged.where("reason is not null").select(*RECORD_KEY, "reason").first()
        if first is not None:
            raise ValueError(f"rejected record {first.asDict()}")
    else:
        own = f"{quarantine_path.rstrip('/')}/run={run}/batch={batch_id}"
        if not is_complete(spark, own):  # a replayed batch adds nothing
            ev.quarantine(judged).write.mode("append").parquet(own)
    counts = wd.count_words(wd.words(judged.where("reason is null"), []))
    stored = table.read().select("word", F.col("amount").alias("_stored"))
    table.upsert(counts.join(stored, "word", "left").select("word", (F.coalesce("_stored", F.lit(0)) + F.col("amount")).alias("amount")), run, batch_id)


def start_strict_word_count(envelopes: DataFrame, table: KeyedTable, checkpoint: str, quarantine_path: str | None,
                            topics: str | list[str] = "texts", trigger: dict | None = None) -> StreamingQuery:
    """Start a word count that accepts only records of the strict event type.

    An id must be missing or a 32-bit integer, and a name must be there. Other records go to
    ``quarantine_path`` with a reason, once each; without it the first one fails the job.
    Each batch is decoded once and committed once, so restarts and replays count nothing twice.
    """
    run = table.run_of(checkpoint)
    records = envelopes.where(F.col("topic").isin(parse_topic_list(topics))).dropDuplicates(RECORD_KEY)
    return (records.writeStream.foreachBatch(lambda batch, batch_id: apply_strict_batch(batch, table, run, batch_id, quarantine_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())
