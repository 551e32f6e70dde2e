"""The per-occurrence running word count as a stateful stream.

For every word occurrence the job emits the word's total at that point: its
stored amount (read once from the frozen seed) plus the occurrences seen so
far. State is one 64-bit total per word, kept in the state store and restored
from the checkpoint. Within a micro-batch a word's occurrences are ordered by
(partition, offset, pos), so totals rise by one along that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.functions.events import decode_events
from eventflow.operators import events as ev
from eventflow.operators import words as wd
from eventflow.operators.envelopes import parse_topic_list
from eventflow.schemas import RECORD_KEY
from eventflow.sources.keyed_table import KeyedTable
from eventflow.streaming.word_count import freeze_seed

OUTPUT_SCHEMA = "partition int, offset long, pos int, word string, amount long"
STATE_SCHEMA = "total long"


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (word,) = key
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["partition", "offset", "pos"])
    start = state.get[0] if state.exists else int(rows["_stored"].iloc[0])
    totals = start + pd.RangeIndex(1, len(rows) + 1).to_numpy()
    state.update((int(totals[-1]),))
    yield pd.DataFrame({"partition": rows["partition"].to_numpy(), "offset": rows["offset"].to_numpy(),
                        "pos": rows["pos"].to_numpy(), "word": word, "amount": totals})


def start_running_count(envelopes: DataFrame, table: KeyedTable, checkpoint: str, sink: str,
                        topics: str | list[str] = "texts", trigger: dict | None = None,
                        dedupe: bool = True) -> StreamingQuery:
    """Start emitting per-occurrence totals of a stream of envelopes to the Parquet folder ``sink``.

    ``dedupe`` removes re-delivered copies of a record, as in the word count.
    """
    spark = envelopes.sparkSession
    seed = freeze_seed(spark, table, f"{checkpoint.rstrip('/')}-seed")
    wanted = parse_topic_list(topics)
    records = envelopes.filter(F.col("topic").isin(wanted))
    if dedupe:
        records = records.dropDuplicates(RECORD_KEY)
    decoded = decode_events(records, ["partition", "offset"])
    accepted = decoded.filter(ev.word_count_defect(decoded).isNull())
    occurrences = wd.words(accepted, ["partition", "offset"])
    seeded = occurrences.join(seed.select("word", F.coalesce("amount", F.lit(0)).alias("_stored")), "word", "left")
    seeded = seeded.withColumn("_stored", F.coalesce("_stored", F.lit(0)).cast("long"))
    totals = seeded.groupBy("word").applyInPandasWithState(
        _advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (totals.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .outputMode("append").start())
