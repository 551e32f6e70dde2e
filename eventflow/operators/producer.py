"""Synthetic event generation per producer run, as a distributed Spark job.

Every generated column is a pure function of (seed, run_id, seq): the id is a
version-4 UUID built from an MD5 digest and the name is picked from the run's
usable vocabulary by a hash. The output is therefore the same under any
partitioning and under task retries. A run without a seed gets one random seed
drawn when the job is planned, so it is not repeatable across jobs but still
stable inside one.

Runs are expanded in chunks of ``chunk_rows`` sequence numbers, and chunks are
spread over tasks before they are expanded, so no task generates more than a
few chunks however large a run is.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.events import encode_event
from eventflow.functions.text import WHITE_SPACE_CLASS

CHUNK_ROWS = 100_000
#: The pause of an endless run that names none.
USUAL_PAUSE_MS = 500
TEN_MINUTES_MS = 600_000


def trim_white_space(col: Column) -> Column:
    """The text without leading or trailing Unicode white space."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def usable_vocabulary(vocabulary: Column) -> Column:
    """The non-null entries of a vocabulary, repeats and empty strings kept."""
    return F.filter(vocabulary, lambda w: w.isNotNull())


def uuid_v4(seed: Column, run_id: Column, seq: Column) -> Column:
    """A lower-case version-4 UUID derived from (seed, run_id, seq)."""
    h = F.md5(F.concat_ws(":", seed.cast("string"), run_id.cast("string"), seq.cast("string"), F.lit("id")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def pick(words: Column, seed: Column, run_id: Column, seq: Column) -> Column:
    """A uniform draw, with replacement, from the array ``words``."""
    h = F.xxhash64(seed, run_id, seq, F.lit("name"))
    scale = 1 << 40
    u = F.pmod(h, F.lit(scale)) / F.lit(float(scale))
    return F.element_at(words, (F.floor(u * F.size(words)) + 1).cast("int"))


def with_seed(runs: DataFrame) -> DataFrame:
    """Runs with ``_seed``: their seed, or one random seed drawn now for runs without."""
    fallback = random.SystemRandom().getrandbits(63)
    return runs.withColumn("_seed", F.coalesce(F.col("seed"), F.lit(fallback)))


def _expand(runs: DataFrame, count: Column, chunk_rows: int, start: Column | None = None) -> DataFrame:
    """One row per (run, seq) for ``count`` values of seq from ``start`` (default 0), generated chunk by chunk."""
    staged = runs.withColumn("_count", count).filter(F.col("_count") > 0)
    chunks = staged.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), ((F.col("_count") - 1) / F.lit(chunk_rows)).cast("long"))))
    spread = chunks.repartition("run_id", "_chunk")
    first = F.col("_chunk") * F.lit(chunk_rows)
    last = F.least(first + F.lit(chunk_rows), F.col("_count")) - 1
    start = F.lit(0) if start is None else start
    return spread.withColumn("seq", F.explode(F.sequence(start + first, start + last))).drop("_chunk")


def generated_events(runs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Events of every run with a usable vocabulary: run_id, seq, topic, id, name."""
    staged = with_seed(runs).withColumn("_words", usable_vocabulary(F.col("vocabulary")))
    usable = staged.filter(F.coalesce(F.size("_words"), F.lit(0)) > 0)
    rows = _expand(usable, F.coalesce(F.col("events"), F.lit(0)).cast("long"), chunk_rows)
    return rows.select("run_id", "seq", trim_white_space(F.col("topic")).alias("topic"),
                       uuid_v4(F.col("_seed"), F.col("run_id"), F.col("seq")).alias("id"),
                       pick(F.col("_words"), F.col("_seed"), F.col("run_id"), F.col("seq")).alias("name"))


def produced_records(runs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Generated events encoded as compact JSON values for their run's topic."""
    events = generated_events(runs, chunk_rows)
    return events.select("run_id", "seq", "topic", encode_event(F.col("id"), F.col("name")).alias("value"))


def pause_between(pause_ms: Column, events: Column) -> Column:
    """Milliseconds between a run's events. Without a positive pause, a run with a set number of
    events emits them all at once; an endless one can't, so it takes the usual pause."""
    return F.when(pause_ms > 0, pause_ms).when(events.isNull(), F.lit(USUAL_PAUSE_MS)).otherwise(F.lit(0))


def paced_events(runs: DataFrame, horizon_ms: int | None = TEN_MINUTES_MS, chunk_rows: int = CHUNK_ROWS,
                 due: tuple[Column, Column] | None = None) -> DataFrame:
    """The events each run emits in the first ``horizon_ms`` after it starts (None: without end).

    Event ``seq`` comes at started_at + seq * pause (see :func:`pause_between`).
    ``due`` keeps those that come after the first and not after the second of two times, in
    microseconds since 1970; a run without end needs it.
    """
    staged = with_seed(runs).withColumn("_words", usable_vocabulary(F.col("vocabulary")))
    usable = staged.filter(F.coalesce(F.size("_words"), F.lit(0)) > 0)
    pause = pause_between(F.col("pause_ms"), F.col("events")).cast("long")
    all_events = F.coalesce(F.col("events").cast("long"), F.lit((1 << 63) - 1))
    within = F.lit((1 << 63) - 1) if horizon_ms is None else F.ceil(F.lit(horizon_ms) / pause).cast("long")
    count = F.when(pause > 0, F.least(within, all_events)).otherwise(all_events)
    start = F.lit(0).cast("long")
    if due:
        def come(until: Column) -> Column:
            """How many events have come by then."""
            waited = until - F.unix_micros("started_at")
            steps = F.when(pause > 0, F.floor(waited / (pause * 1000)).cast("long") + 1).otherwise(count)
            return F.when(waited < 0, F.lit(0)).otherwise(F.least(steps, count))

        start, count = come(due[0]), come(due[1]) - come(due[0])
    rows = _expand(usable.withColumn("_start", start), count, chunk_rows, F.col("_start"))
    event_time = F.timestamp_micros(F.unix_micros("started_at") + F.col("seq") * pause * 1000)
    return rows.select("run_id", "seq", event_time.alias("event_time"), trim_white_space(F.col("topic")).alias("topic"),
                       uuid_v4(F.col("_seed"), F.col("run_id"), F.col("seq")).alias("id"),
                       pick(F.col("_words"), F.col("_seed"), F.col("run_id"), F.col("seq")).alias("name"))


def run_check(runs: DataFrame) -> DataFrame:
    """Per run: trimmed topic, usable and distinct words, repeatability and the first issue."""
    words = usable_vocabulary(F.col("vocabulary"))
    n = F.coalesce(F.size(words), F.lit(0))
    distinct = F.coalesce(F.size(F.array_distinct(words)), F.lit(0))
    topic = trim_white_space(F.col("topic"))
    has_empty = F.coalesce(F.exists(words, lambda w: w == ""), F.lit(False))
    issue = (F.when(n == 0, F.lit("no vocabulary"))
             .when(F.coalesce(F.col("events"), F.lit(0)) == 0, F.lit("no events"))
             .when(topic != F.col("topic"), F.lit("topic changed by trimming"))
             .when(distinct < n, F.lit("repeated words"))
             .when(has_empty, F.lit("empty word")))
    return runs.select("run_id", topic.alias("topic"), n.cast("int").alias("words"),
                       distinct.cast("int").alias("distinct_words"), F.col("seed").isNotNull().alias("repeatable"),
                       issue.alias("issue"))
