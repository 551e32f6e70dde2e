"""Ordered scans that stay bounded per task when one key holds most rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task. A topic partition, a hot event id or a frequent word can hold a large
share of all rows, so the scans here split each key into chunks that are
monotone in the order (for example ``offset div 2^16``):

1. inside a chunk, a window over ``(key, chunk)`` gives the running value;
2. one summary row per ``(key, chunk)`` (a partial aggregate) is scanned with a
   window over the chunks of a key to get what the earlier chunks carry in;
3. the carry is joined back on ``(key, chunk)``.

Step 1 holds at most one chunk of rows per task and step 2 one row per chunk,
so no task sees a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16

_AGGS = {"max": F.max, "sum": F.sum}


def _combine(agg: str, carry: Column, local: Column) -> Column:
    if agg == "max":
        return F.greatest(carry, local)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))


def running_aggregate(df: DataFrame, keys: list[str], chunk_cols: list[str], order_cols: list[str],
                      value: str, agg: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over the rows of the same ``keys`` ordered by
    ``chunk_cols + order_cols`` up to this row (or strictly before it when
    ``inclusive`` is false).

    ``agg`` is ``max`` or ``sum``; sums take non-negative values. Key and chunk
    columns must not be null, ``chunk_cols`` must not decrease along the order
    and should split each key into pieces of bounded size.
    """
    fn = _AGGS[agg]
    whole = Window.partitionBy(*keys, *chunk_cols).orderBy(*order_cols)
    running = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_through", fn(value).over(running))
    if not inclusive:
        local = local.withColumn("_local", fn(value).over(whole.rowsBetween(Window.unboundedPreceding, -1)))
    else:
        local = local.withColumn("_local", F.col("_through"))

    # The chunk summary is the greatest running value of the chunk, so it is
    # computed from the windowed rows: the input is shuffled once, by
    # (keys, chunk), and that shuffle also serves the join below.
    summaries = local.groupBy(*keys, *chunk_cols).agg(F.max("_through").alias("_chunk_agg"))
    earlier = (Window.partitionBy(*keys).orderBy(*chunk_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry_agg = F.max if agg == "max" else F.sum
    join_cols = keys + chunk_cols
    renamed = [f"_j{i}" for i in range(len(join_cols))]
    carries = summaries.select(*[F.col(c).alias(r) for c, r in zip(join_cols, renamed)],
                               carry_agg("_chunk_agg").over(earlier).alias("_carry"))

    condition = [local[c] == carries[r] for c, r in zip(join_cols, renamed)]
    joined = local.join(carries, on=condition, how="left").drop(*renamed)
    result = _combine(agg, F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, result).drop("_local", "_through", "_carry")


def previous_value(df: DataFrame, keys: list[str], order: str, out: str,
                   chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the greatest ``order`` value strictly before this row within ``keys``.

    For distinct ``order`` values this is the previous value in order.
    """
    staged = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_width)))
    return running_aggregate(staged, keys, ["_chunk"], [order], order, "max", out,
                             inclusive=False).drop("_chunk")


def asof_backward(rows: DataFrame, markers: DataFrame, keys: list[str], row_order: str,
                  marker_order: str, payload: list[str], chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Attach to each row the ``payload`` of the last marker with
    ``marker_order <= row_order`` under the same ``keys`` (an as-of join).

    Markers are merged into the row stream and carried forward with
    :func:`running_aggregate`, so the cost stays linear however many markers a
    key has and however the markers are spaced.
    """
    marker_struct = F.struct(F.col(marker_order).alias("_at"), *[F.col(c) for c in payload])
    m = markers.select(*keys, (F.col(marker_order) * 2).alias("_ord"), marker_struct.alias("_mark"))
    r = rows.withColumn("_ord", F.col(row_order) * 2 + 1).withColumn(
        "_mark", F.lit(None).cast(m.schema["_mark"].dataType))
    r = r.withColumn("_is_row", F.lit(True))
    m = m.withColumn("_is_row", F.lit(False))
    merged = r.unionByName(m, allowMissingColumns=True)
    merged = merged.withColumn("_chunk", F.floor(F.col("_ord") / F.lit(2 * chunk_width)))
    scanned = running_aggregate(merged, keys, ["_chunk"], ["_ord"], "_mark", "max", "_asof")
    out = scanned.filter("_is_row")
    return out.select(*rows.columns, *[F.col("_asof")[c].alias(c) for c in payload])
