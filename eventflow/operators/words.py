"""Operators on the words of text events."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.events import decode_events
from eventflow.functions.text import split_at_spaces, split_at_white_space
from eventflow.functions.time import truncate
from eventflow.operators.events import word_count_defect
from eventflow.operators.scans import running_aggregate
from eventflow.schemas import RECORD_KEY

TEXT_TOPIC = "texts"


def text_records(envelopes: DataFrame, keep: list[str] | None = None, distinct_on: list[str] | None = None,
                 strict_ids: bool = False) -> DataFrame:
    """Distinct text-event records the word count accepts (readable, non-null name).

    ``distinct_on`` defaults to (topic, partition, offset); the retry-free count
    passes (topic, partition, value, timestamp) to count a repeated payload
    once. Records are decoded before they are de-duplicated, so the shuffle
    carries names rather than raw payloads. ``strict_ids`` also rejects records
    whose id is not a 32-bit integer.
    """
    keep = keep or ["partition", "offset", "timestamp"]
    distinct_on = distinct_on or RECORD_KEY
    cols = list(dict.fromkeys([*distinct_on, *keep]))
    decoded = decode_events(envelopes.filter(F.col("topic") == TEXT_TOPIC), cols)
    accepted = decoded.filter(word_count_defect(decoded, strict_ids).isNull())
    if set(keep) <= set(distinct_on) | {"name"} or distinct_on == RECORD_KEY:
        # Rows equal in distinct_on are equal in every kept column, so a
        # hash-aggregated distinct removes them.
        return accepted.select(*cols, "name").distinct().select(*keep, "name")
    return accepted.dropDuplicates(distinct_on).select(*keep, "name")


def tokens(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token of each name, split at single spaces, with its position."""
    keep = keep if keep is not None else ["partition", "offset"]
    return records.select(*keep, F.posexplode(split_at_spaces(F.col("name"))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def words(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-empty tokens."""
    return tokens(records, keep).filter(F.length("word") > 0)


def count_words(word_rows: DataFrame) -> DataFrame:
    """Occurrences per word."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("amount"))


def seeded_totals(counts: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per word in the seed or the counts: stored amount (null as 0) plus occurrences."""
    stored = seed.select("word", F.col("amount").alias("_stored"))
    joined = counts.join(stored, "word", "full")
    return joined.select("word", (F.coalesce("_stored", F.lit(0)) + F.coalesce("amount", F.lit(0)))
                         .cast("long").alias("amount"))


def running_totals(word_rows: DataFrame, seed: DataFrame, chunk_width: int = 1 << 14) -> DataFrame:
    """Per occurrence, the word's stored amount plus its occurrences so far in the
    order (batch_rank, partition, offset, pos).

    A frequent word is scanned in chunks of ``chunk_width`` offsets of one
    partition and batch, so no task holds all occurrences of a word.
    """
    staged = (word_rows.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_width)))
              .withColumn("_one", F.lit(1).cast("long")))
    scanned = running_aggregate(staged, ["word"], ["batch_rank", "partition", "_chunk"], ["offset", "pos"],
                                "_one", "sum", "_seen")
    stored = seed.select("word", F.col("amount").alias("_stored"))
    return (scanned.join(stored, "word", "left")
            .select("partition", "offset", "pos", "word",
                    (F.coalesce("_stored", F.lit(0)) + F.col("_seen")).cast("long").alias("amount")))


def batch_totals(word_rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Per batch and word occurring in it, the word's total after that batch.

    Occurrences are first counted per (batch, word), so the running sum runs
    over at most one row per batch for each word.
    """
    per_batch = word_rows.groupBy("batch_rank", "word").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("word").orderBy("batch_rank").rowsBetween(Window.unboundedPreceding, 0)
    stored = seed.select("word", F.col("amount").alias("_stored"))
    return (per_batch.withColumn("_cum", F.sum("_n").over(w))
            .join(stored, "word", "left")
            .select(F.col("batch_rank").alias("batch_id"), "word",
                    (F.coalesce("_stored", F.lit(0)) + F.col("_cum")).cast("long").alias("amount")))


def top_k(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words with the greatest amount, ties by word (code-point order)."""
    top = totals.orderBy(F.col("amount").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "amount")


def bigrams(records: DataFrame) -> DataFrame:
    """Adjacent pairs of non-empty tokens within each name, counted."""
    kept = F.filter(split_at_spaces(F.col("name")), lambda w: F.length(w) > 0)
    pairs = F.when(F.size("_w") >= 2, F.transform(
        F.sequence(F.lit(1), F.size("_w") - 1),
        lambda i: F.struct(F.element_at("_w", i).alias("first"), F.element_at("_w", i + 1).alias("second"))))
    return (records.select(kept.alias("_w")).select(F.explode(pairs).alias("_p"))
            .groupBy(F.col("_p.first").alias("first"), F.col("_p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def hourly_counts(word_rows: DataFrame) -> DataFrame:
    """Occurrences per word per hour of message time."""
    return (word_rows.groupBy(truncate("timestamp", "hour").alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("amount")))


def trending(hourly: DataFrame, min_amount: int = 20, min_score: float = 5.0, history_hours: int = 24) -> DataFrame:
    """Hours where a word's count jumps above its mean over the previous day.

    baseline is the mean over the ``history_hours`` hours before (absent hours
    count 0) and score = (amount - baseline) / sqrt(baseline + 1). Only hours at
    least ``history_hours`` after the first hour of the data are judged.
    """
    first_hour = hourly.select(F.min("window_start")).scalar()
    hour_no = (F.unix_seconds("window_start") / 3600).cast("long")
    staged = hourly.withColumn("_h", hour_no)
    w = Window.partitionBy("word").orderBy("_h").rangeBetween(-history_hours, -1)
    baseline = F.coalesce(F.sum("amount").over(w), F.lit(0)) / F.lit(float(history_hours))
    scored = (staged.withColumn("baseline", baseline)
              .withColumn("score", (F.col("amount") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)))
    eligible = F.col("window_start") >= first_hour + F.expr(f"INTERVAL {history_hours} HOURS")
    return (scored.filter(eligible & (F.col("amount") >= min_amount) & (F.col("score") >= min_score))
            .select("window_start", "word", "amount", "baseline", "score"))


def _fold(word: str) -> str:
    """NFKC, full lower case, NFKC again, then punctuation stripped from both ends."""
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", word).lower())
    start, end = 0, len(text)
    while start < end and unicodedata.category(text[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(text[end - 1]).startswith("P"):
        end -= 1
    return text[start:end]


@F.pandas_udf(T.StringType())
def fold_word(words_in: pd.Series) -> pd.Series:
    """Column form of the word folding used by the normalised count."""
    return words_in.map(lambda w: None if w is None else _fold(w))


def normalized_totals(records: DataFrame, seed: DataFrame) -> DataFrame:
    """Counts of folded words (split at Unicode white space) plus folded stored totals.

    Pieces are counted per raw spelling first, so folding runs once per
    distinct spelling rather than once per occurrence.
    """
    pieces = records.select(F.explode(split_at_white_space(F.col("name"))).alias("piece"))
    raw = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("_n"))
    counted = (raw.withColumn("word", fold_word("piece")).groupBy("word")
               .agg(F.sum("_n").alias("_occ")))
    stored = (seed.withColumn("word", fold_word("word")).groupBy("word")
              .agg(F.sum(F.coalesce("amount", F.lit(0))).alias("_stored")))
    joined = counted.join(stored, "word", "full").filter(F.length("word") > 0)
    return joined.select("word", (F.coalesce("_stored", F.lit(0)) + F.coalesce("_occ", F.lit(0)))
                         .cast("long").alias("amount"))
