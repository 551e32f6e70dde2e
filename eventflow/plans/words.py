"""The word-count job over the recorded log, and reports on words.

The word counter splits each accepted text event's name at single spaces and
adds the occurrences of every non-empty word to totals seeded once from the
stored word table. Totals are 64-bit. Replaying the log applies the records
batch by batch as the consumer committed them (pending records last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import truncate
from eventflow.operators import offsets
from eventflow.operators import words as wd
from eventflow.schemas import WORD_COUNT_QUERY, WORD_TOTAL
from eventflow.session import materialize, new_work_dir
from eventflow.sources import tables
from eventflow.sources.keyed_table import KeyedTable
from eventflow.sources.topics import read_envelope_stream
from eventflow.streaming.word_count import start_strict_word_count

INT32_MAX = 2147483647


def _words(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    return wd.words(wd.text_records(tables.messages(spark, root), keep), keep)


def _ranked_words(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty tokens with the batch_rank of their record."""
    committed = tables.committed_offsets(spark, root)
    records = materialize(wd.text_records(tables.messages(spark, root), ["topic", "partition", "offset"]))
    assigned = offsets.assign_batches(records, committed, {WORD_COUNT_QUERY: "texts"})
    ranked = materialize(offsets.batch_order(assigned, committed))
    return wd.words(ranked, ["batch_rank", "batch_id", "partition", "offset"])


def _totals(spark: SparkSession, root: str) -> DataFrame:
    counts = wd.count_words(_words(spark, root, ["partition", "offset"]))
    return wd.seeded_totals(counts, tables.word_totals(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every accepted text event, split at single spaces, with positions."""
    records = wd.text_records(tables.messages(spark, root), ["partition", "offset"])
    return wd.tokens(records, ["partition", "offset"]).select("partition", "offset", "pos", "word")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each non-empty word, without a seed."""
    return wd.count_words(_words(spark, root, ["partition", "offset"]))


def count_words(spark: SparkSession, root: str) -> DataFrame:
    """The word table after the recorded log: seeded totals kept current batch by batch.

    The per-batch totals are upserted into a keyed table on top of the stored
    totals; a word the log never mentions keeps its stored amount (null read as 0).
    """
    seed = tables.word_totals(spark, root)
    table = KeyedTable.create(spark, new_work_dir(spark, "word-table"), "word", WORD_TOTAL,
                              base=f"{root.rstrip('/')}/word_totals.parquet")
    table.upsert(wd.batch_totals(_ranked_words(spark, root), seed), run=0, batch_col="batch_id",
                 commits=offsets.commit_times(tables.committed_offsets(spark, root), WORD_COUNT_QUERY))
    return table.read().select("word", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"))


def count_words_strict(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """The word table after a stream over the recorded log that accepts only the strict event type.

    Other records are set aside with a reason; with ``on_error="fail"`` the first of them ends the job.
    """
    work = new_work_dir(spark, "strict-words")
    table = KeyedTable.create(spark, f"{work}/table", "word", WORD_TOTAL, base=f"{root.rstrip('/')}/word_totals.parquet")
    aside = {"quarantine": f"{work}/quarantine", "fail": None}[on_error]
    stream = read_envelope_stream(spark, f"{root.rstrip('/')}/messages.parque[t]")  # as a pattern, it can be a file or a folder
    start_strict_word_count(stream, table, f"{work}/checkpoint", aside, trigger={"availableNow": True}).awaitTermination()
    return table.read().select("word", F.coalesce("amount", F.lit(0)).alias("amount"))


def running_count(spark: SparkSession, root: str) -> DataFrame:
    """Each word occurrence with the word's seeded running total at that point."""
    return wd.running_totals(_ranked_words(spark, root), tables.word_totals(spark, root))


def micro_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the updated total of each word that occurred in it."""
    return wd.batch_totals(_ranked_words(spark, root), tables.word_totals(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The hundred words with the greatest seeded totals."""
    return wd.top_k(_totals(spark, root), 100)


def word_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Counts of adjacent word pairs within each text event."""
    return wd.bigrams(wd.text_records(tables.messages(spark, root), ["partition", "offset"]))


def words_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per hour of message time."""
    return wd.hourly_counts(_words(spark, root, ["timestamp"]))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Hours where a word jumps well above its mean over the previous day."""
    return wd.trending(materialize(wd.hourly_counts(_words(spark, root, ["timestamp"]))))


def seed_only_words(spark: SparkSession, root: str) -> DataFrame:
    """Stored words that no text event mentions."""
    seen = _words(spark, root, []).select("word").distinct()
    return tables.word_totals(spark, root).join(seen, "word", "left_anti")


def word_total_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Words whose seeded total passes the 32-bit limit."""
    stored = tables.word_totals(spark, root).select("word", F.coalesce("amount", F.lit(0)).alias("stored"))
    totals = _totals(spark, root).filter(F.col("amount") > INT32_MAX)
    return totals.join(stored, "word", "left").select(
        "word", F.coalesce("stored", F.lit(0)).cast("long").alias("stored"), "amount")


def normalized_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Totals after folding case, compatibility forms and edge punctuation."""
    records = wd.text_records(tables.messages(spark, root), ["partition", "offset"])
    return wd.normalized_totals(records, tables.word_totals(spark, root))


def retry_free_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Seeded totals counting a payload repeated with the same producer time once."""
    records = wd.text_records(tables.messages(spark, root), ["partition"],
                              distinct_on=["topic", "partition", "value", "timestamp"])
    counts = wd.count_words(wd.words(records, []))
    return wd.seeded_totals(counts, tables.word_totals(spark, root))


def resume_word_count_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Totals a restarted counter must write for words in pending records, with the pending count."""
    ranked = _ranked_words(spark, root)
    pending = ranked.filter(F.col("batch_id").isNull()).groupBy("word").agg(F.count(F.lit(1)).alias("pending"))
    totals = wd.seeded_totals(wd.count_words(ranked), tables.word_totals(spark, root))
    return pending.join(totals, "word", "left").select("word", "amount", "pending")


def distinct_words_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct words per day (HyperLogLog++, 1% relative error)."""
    return (_words(spark, root, ["timestamp"])
            .groupBy(truncate("timestamp", "day").alias("day"))
            .agg(F.approx_count_distinct("word", 0.01).alias("words_estimate")))


def heavy_hitter_words_approx(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts, in one pass.

    A frequent-items sketch of 65,536 counters per task estimates a count at most
    a ten-thousandth of all tokens too high and never too low.
    """
    words = _words(spark, root, []).agg(F.expr(f"approx_top_k(word, {int(1.2 / share)}, 65536)").alias("top"), F.count(F.lit(1)).alias("total"))
    return (words.select("total", F.explode("top").alias("of")).where(F.col("of.count") >= F.col("total") * share)
            .select(F.col("of.item").alias("word"), F.col("of.count").alias("amount_estimate")))
