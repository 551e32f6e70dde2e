"""A streaming query that sets rejected records aside with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import events as ev
from eventflow.operators.envelopes import parse_topic_list
from eventflow.session import is_complete


def start_quarantine(envelopes: DataFrame, path: str, checkpoint: str, topics: str | list[str],
                     trigger: dict | None = None, rules: str | None = None, run: int = 0) -> StreamingQuery:
    """Append the records a consuming job rejects to ``path``, partitioned by run, batch, query and topic.

    ``rules`` names that job (``"ingest"`` or ``"words"``); when None each topic
    is judged by the job that usually reads it (texts: word count, others: ingest).
    ``run`` is that job's run. Batch ids restart with every new checkpoint, so the
    id that Spark keeps in the checkpoint tells queries on one folder apart even
    when their runs are equal.
    """
    wanted = parse_topic_list(topics)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        judged = ev.judged_records(batch, wanted, ["topic", "partition", "offset", "timestamp", "value"], rules)
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        own = f"{path.rstrip('/')}/run={run}/batch={batch_id}/query={query}"
        if not is_complete(batch.sparkSession, own):  # a replayed batch adds nothing
            ev.quarantine(judged).write.mode("append").partitionBy("topic").parquet(own)

    return (envelopes.filter(F.col("topic").isin(wanted)).writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())
