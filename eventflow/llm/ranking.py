"""Positions in a sorted order over all rows, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import materialize


def with_rank(df: DataFrame, order: list[Column], into: str, within: str | None = None) -> DataFrame:
    """``df`` with the 0-based rank of each row in ``into``, over all rows or among those with its value of ``within``.

    Rows are range-partitioned and sorted; each keeps its place in its
    partition, and the counts of the partitions before it are added. A value
    of ``within`` that holds most rows spreads over many partitions like any.
    """
    group = F.lit(0) if within is None else F.col(within)
    by = [group, *order] if within else order
    # A row's id holds its partition above bit 33 and its place in the partition below.
    placed = materialize(df.withColumn("_group", group).repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    parts = placed.groupBy(F.col("_group").alias("_of"), part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_least"))
    before = Window.partitionBy("_of").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_of", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_least")).alias("_shift"))
    return placed.join(starts, F.col("_group").eqNullSafe(F.col("_of")) & (part == F.col("_part"))) \
        .withColumn(into, F.col("_id") + F.col("_shift")).drop("_group", "_id", "_of", "_part", "_shift")
