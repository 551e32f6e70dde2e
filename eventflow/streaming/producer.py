"""The event producer as a job that runs until it is stopped.

Each micro-batch publishes the events of all runs that came since the last
one, with the same ids and names as the batch generator gives. What is due is
read off the clock, so a restarted job publishes what came meanwhile, and nothing twice.
"""

from __future__ import annotations

from ast import literal_eval
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventflow.functions.events import encode_event
from eventflow.operators import producer as pr
from eventflow.schemas import ENVELOPE_COLUMNS
from eventflow.sources.clock import read_clock


def due_records(runs: DataFrame, horizon_ms: int | None = None) -> DataFrame:
    """A stream of the runs' events as topic records, each once its time has come.

    Every run is a partition of its topic, and an event's place in the run is its
    offset. ``horizon_ms`` ends each run so long after its start.
    """
    # Runs are a table that people write; it does not grow with the events.
    numbered = runs.select("run_id", (F.row_number().over(
        Window.partitionBy(pr.trim_white_space(F.col("topic"))).orderBy("run_id")) - 1).alias("partition"))
    spans = read_clock(runs.sparkSession)
    events = pr.paced_events(spans.crossJoin(runs), horizon_ms, due=(F.col("after"), F.col("until")))  # one span a micro-batch
    return events.join(F.broadcast(numbered), "run_id").select(
        F.lit(None).cast("binary").alias("key"), F.encode(encode_event(F.col("id"), F.col("name")), "UTF-8").alias("value"),
        "topic", "partition", F.col("seq").alias("offset"), F.col("event_time").alias("timestamp"), F.lit(0).alias("timestampType"))


def start_producer(runs: DataFrame, sink: str | Callable[[DataFrame], DataStreamWriter], checkpoint: str,
                   horizon_ms: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish the events of ``runs`` to a folder of topics or to the writer that ``sink`` makes
    (see :func:`eventflow.sources.topics.kafka_stream_sink`).

    A stop waits for what was handed to the sink. A folder gets each event once, a broker at least once.
    """
    records = due_records(runs, horizon_ms)
    if isinstance(sink, str):
        writer = records.select(*ENVELOPE_COLUMNS).writeStream.format("parquet").option("path", sink).partitionBy("topic")
    else:
        writer = sink(records.select("topic", "key", "value"))
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def stop_after(query: StreamingQuery, moment: int) -> None:
    """Stop a producer once it has published all events up to ``moment`` (microseconds since 1970)."""
    published = None
    while published is None or published < moment:
        if query.awaitTermination(0.2):
            return
        progress = query.lastProgress
        if progress and progress["sources"][0]["endOffset"]:
            published = literal_eval(progress["sources"][0]["endOffset"])["us"]
    query.stop()
