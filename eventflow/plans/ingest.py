"""The ingest job over the recorded log, and reports about what it changed.

The ingest job keeps the keyed event table current: each micro-batch's good
records are reduced to one winner per id (greatest timestamp, topic,
partition, offset) and upserted, so a later batch wins and a null name
overwrites. Replaying the log applies every record in the batch the consumer
committed it in (pending records form one batch after the last), which gives
the table the running job leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import floor_time
from eventflow.operators import events as ev
from eventflow.operators import offsets
from eventflow.operators.events import APPLY_ORDER
from eventflow.schemas import EVENT, INGEST_QUERY
from eventflow.session import materialize, new_work_dir
from eventflow.sources import tables
from eventflow.sources.keyed_table import KeyedTable
from eventflow.streaming.ingest import reduce_winners


def applied_events(spark: SparkSession, root: str) -> DataFrame:
    """Good event records with ``batch_rank``: the committed batch, pending last.

    The decoded records are checkpointed before the two-pass batch assignment,
    and the ranked records after it: every caller reads them more than once
    (the keyed-table upsert samples its input to range-partition batches).
    """
    committed = tables.committed_offsets(spark, root)
    good = materialize(ev.good_events(tables.messages(spark, root)))
    assigned = offsets.assign_batches(good, committed, {INGEST_QUERY: "events"})
    return materialize(offsets.batch_order(assigned, committed))


def _replayed_table(spark: SparkSession, root: str, purpose: str, pending: bool = True) -> KeyedTable:
    """The event table after the committed batches, each with its logged commit time, and the pending records as one more."""
    table = KeyedTable.create(spark, new_work_dir(spark, purpose), "id", EVENT,
                              base=f"{root.rstrip('/')}/event_store.parquet")
    applied = applied_events(spark, root)
    committed = offsets.commit_times(tables.committed_offsets(spark, root), INGEST_QUERY, pending)
    if not pending:
        applied = applied.where(F.col("batch_id").isNotNull())
    table.upsert(reduce_winners(applied, ["batch_rank"]), run=0, batch_col="batch_rank", commits=committed)
    return table


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table after upserting the recorded log over the stored table."""
    return _replayed_table(spark, root, "event-table").read()


def compact_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table rewritten as one snapshot after the ingest, read back."""
    return _replayed_table(spark, root, "event-table").compact().read()


def read_live_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table as a poller sees it while the ingest runs: committed batches
    only, with the batch that last wrote each row and when that was committed."""
    table = _replayed_table(spark, root, "live-table", pending=False)
    return table.rows().select("id", "name", F.col("batch").alias("batch_id"), "committed_at")


def event_table_snapshot_at_batch(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The event table as it stood after a committed batch, for audits and for rolling a bad batch back.

    By default that is the last but one, which undoes the last; with fewer than
    two batches it is the stored table. A batch that was never committed is an error.
    """
    table = _replayed_table(spark, root, "versioned-table", pending=False)
    if batch_id is None:
        newest = table.commits().orderBy(F.desc("batch")).take(2)
        if len(newest) < 2:
            return tables.event_store(spark, root)
        batch_id = newest[1]["batch"]
    return table.read_at(batch_id)


def event_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each applied record classified as insert, update or no-op against the table before it."""
    applied = applied_events(spark, root)
    order = ["batch_rank", *APPLY_ORDER]
    scanned = ev.previous_in_apply_order(applied, "id", order, "name", "_prev_name")
    store = tables.event_store(spark, root).select("id", F.col("name").alias("_stored"), F.lit(True).alias("_known"))
    first = scanned.filter(~F.col("_has_prev")).join(store, "id", "left")
    first = first.select(*scanned.columns, F.col("_stored").alias("old_name"),
                         F.coalesce("_known", F.lit(False)).alias("_present"))
    later = scanned.filter("_has_prev").select(*scanned.columns, F.col("_prev_name").alias("old_name"),
                                               F.lit(True).alias("_present"))
    both = first.unionByName(later)
    change = (F.when(~F.col("_present"), F.lit("insert"))
              .when(F.col("old_name").eqNullSafe(F.col("name")), F.lit("noop"))
              .otherwise(F.lit("update")))
    return both.select("partition", "offset", "id", "old_name", F.col("name").alias("new_name"),
                       change.alias("change"))


def event_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids the ingest added, changed or cleared, compared with the stored table."""
    before = tables.event_store(spark, root).select("id", F.col("name").alias("old_name"), F.lit(True).alias("_b"))
    after = ingest_events(spark, root).select("id", F.col("name").alias("new_name"))
    joined = after.join(before, "id", "left")
    status = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("old_name").isNotNull() & F.col("new_name").isNull(), F.lit("cleared"))
              .otherwise(F.lit("changed")))
    differs = F.col("_b").isNull() | ~F.col("old_name").eqNullSafe(F.col("new_name"))
    return joined.filter(differs).select("id", "old_name", "new_name", status.alias("status"))


def name_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many ids hold each name in the event table after the ingest."""
    table = ingest_events(spark, root)
    total = table.select(F.count(F.lit(1))).scalar()
    return (table.groupBy("name").agg(F.count(F.lit(1)).alias("ids"))
            .withColumn("share", F.col("ids") / total))


def replay_event_table_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """After each batch: table size and ids inserted, updated or left unchanged."""
    committed = offsets.committed_ranges(tables.committed_offsets(spark, root)).filter(
        F.col("query_name") == INGEST_QUERY)
    winners = materialize(reduce_winners(applied_events(spark, root), ["batch_rank"]))
    w = Window.partitionBy("id").orderBy("batch_rank")
    staged = (winners.withColumn("_prev", F.lag("name").over(w))
              .withColumn("_first", F.row_number().over(w) == 1))
    store = tables.event_store(spark, root).select("id", F.col("name").alias("_stored"), F.lit(True).alias("_known"))
    first = staged.filter("_first").join(store, "id", "left").select(
        "batch_rank", "name", F.col("_stored").alias("_before"), F.coalesce("_known", F.lit(False)).alias("_present"))
    later = staged.filter(~F.col("_first")).select("batch_rank", "name", F.col("_prev").alias("_before"),
                                                  F.lit(True).alias("_present"))
    per_id = first.unionByName(later)
    same = F.col("_before").eqNullSafe(F.col("name"))
    counts = per_id.groupBy(F.col("batch_rank").alias("batch_id")).agg(
        F.count(F.when(~F.col("_present"), 1)).alias("inserted"),
        F.count(F.when(F.col("_present") & ~same, 1)).alias("updated"),
        F.count(F.when(F.col("_present") & same, 1)).alias("unchanged"))
    batch_ids = committed.select("batch_id").distinct()
    pending = committed.select((F.max("batch_id") + 1).alias("batch_id"))
    all_batches = batch_ids.unionByName(pending).filter(F.col("batch_id").isNotNull())
    stored_rows = tables.event_store(spark, root).select(F.count(F.lit(1))).scalar()
    report = (all_batches.join(counts, "batch_id", "left")
              .fillna(0, ["inserted", "updated", "unchanged"]))
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return report.select("batch_id", (stored_rows + F.sum("inserted").over(running)).cast("long").alias("table_rows"),
                         F.col("inserted").cast("long"), F.col("updated").cast("long"),
                         F.col("unchanged").cast("long"))


def resume_ingest_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """What a restarted ingest must still upsert: the winning pending record per id."""
    committed = tables.committed_offsets(spark, root)
    good = materialize(ev.good_events(tables.messages(spark, root)))
    assigned = offsets.assign_batches(good, committed, {INGEST_QUERY: "events"})
    pending = assigned.filter(F.col("batch_id").isNull())
    winner = F.max_by(F.struct("name", "timestamp", "partition", "offset"), F.struct(*APPLY_ORDER))
    return (pending.groupBy("id").agg(winner.alias("_w"))
            .select("id", "_w.name", "_w.timestamp", "_w.partition", "_w.offset"))


def watermarked_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute name counts with a ten-minute watermark advanced batch by batch;
    records whose window closed before their batch arrived count as dropped."""
    applied = applied_events(spark, root)
    batch_max = applied.groupBy("batch_rank").agg(F.max("timestamp").alias("_max"))
    earlier = Window.orderBy("batch_rank").rowsBetween(Window.unboundedPreceding, -1)
    marks = batch_max.select("batch_rank", (F.max("_max").over(earlier) - F.expr("INTERVAL 10 MINUTES")).alias("_wm"))
    staged = applied.join(marks, "batch_rank", "left").withColumn("window_start", floor_time("timestamp", 300))
    late = F.col("_wm").isNotNull() & ((F.col("window_start") + F.expr("INTERVAL 5 MINUTES")) <= F.col("_wm"))
    return (staged.groupBy("window_start", "name")
            .agg(F.count(F.when(~late, 1)).alias("messages"), F.count(F.when(late, 1)).alias("dropped")))
