"""Landing raw topic records in a folder partitioned by topic and day.

A batch (or micro-batch) is reduced to distinct (topic, partition, offset)
records and appended only where the archive lacks them: the anti-join reads
just the (topic, day) folders the batch touches, thanks to partition pruning.
Re-running a batch, restarting a stream or running a backfill over the same
input therefore adds nothing twice. The streaming form keeps its progress in a
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import utc_date
from eventflow.schemas import ENVELOPE_COLUMNS

ARCHIVE_SCHEMA = ("key binary, value binary, partition int, offset bigint, timestamp timestamp, "
                  "timestampType int, topic string, day date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records with their day, in envelope column order."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS, "day")


def _held_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Keys of the archived records, or None before the first write."""
    try:
        return read_archive(spark, path).select("topic", "day", "partition", "offset")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def archive_new_records(batch: DataFrame, path: str) -> None:
    """Append the batch's records that the archive at ``path`` does not hold yet."""
    spark = batch.sparkSession
    staged = (batch.select(*ENVELOPE_COLUMNS).distinct()
              .withColumn("day", utc_date("timestamp")))
    held = _held_records(spark, path)
    if held is not None:
        # A batch touches few topics and days; as literals they keep the scan to those folders.
        touched = staged.select("topic", "day").distinct().collect()
        held = held.where(F.col("topic").isin({r["topic"] for r in touched}) & F.col("day").isin({r["day"] for r in touched}))
        staged = staged.join(held, ["topic", "day", "partition", "offset"], "left_anti")
    staged.write.mode("append").partitionBy("topic", "day").parquet(path)


def start_archive(envelopes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start archiving a stream of envelopes; progress is kept in ``checkpoint``."""
    return (envelopes.writeStream
            .foreachBatch(lambda batch, _batch_id: archive_new_records(batch, path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
