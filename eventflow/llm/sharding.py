"""Shards that each hold the mixture of the whole: proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.ranking import with_rank


def interleave(df: DataFrame, stratum: str, key: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    The rows of each stratum (null is one too) are shuffled by a seeded hash of
    ``key`` and ranked; all rows are sorted by their fractional rank, rank over
    size of stratum, and cut into shards whose counts differ by one at most. So
    each shard holds its share of every stratum, give or take a row. ``df`` must
    have no columns named shard or slot; carry wide columns by a later join.
    """
    shuffled = F.xxhash64(F.lit(seed), *key)
    ranked = with_rank(df.withColumn("_shuffled", shuffled), [F.col("_shuffled"), *map(F.col, key)], "_rank", within=stratum)
    sizes = ranked.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_size"))
    share = (2 * F.col("_rank") + 1) / (2 * F.col("_size"))
    spread = ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum"))).withColumn("_share", share).drop("_rank", "_size", "_stratum")
    total = df.count()
    placed = with_rank(spread, [F.col("_share"), F.col("_shuffled"), F.col(stratum), *map(F.col, key)], "_place")
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first) \
        .drop("_place", "_share", "_shuffled")
