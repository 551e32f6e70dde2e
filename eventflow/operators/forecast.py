"""Per-topic forecast of minute volumes with prediction intervals.

The level is an exponentially weighted mean of the per-minute counts (empty
minutes count 0), weighted towards the end of the data; it is computed as one
weighted aggregate per topic rather than a sequential pass. The spread is the
population standard deviation of the counts over the last ``spread_minutes``
minutes, widened with the horizon as for simple exponential smoothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.envelopes import throughput
from eventflow.session import materialize


def minute_grid(envelopes: DataFrame) -> DataFrame:
    """Per-topic counts for every minute from the topic's first minute to the last minute of the data."""
    counts = materialize(throughput(envelopes, "minute").select("topic", "minute", "messages"))
    last = counts.select(F.max("minute")).scalar()
    first = counts.groupBy("topic").agg(F.min("minute").alias("_lo"))
    grid = first.select("topic", F.explode(F.sequence("_lo", F.lit(last), F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return (grid.join(counts, ["topic", "minute"], "left")
            .withColumn("messages", F.coalesce("messages", F.lit(0)).cast("long")))


def forecast(envelopes: DataFrame, horizon_minutes: int = 60, alpha: float = 0.05,
             z: float = 1.96) -> DataFrame:
    """Forecasts for the ``horizon_minutes`` minutes after the data ends, per topic."""
    grid = materialize(minute_grid(envelopes))
    end = grid.select(F.max("minute")).scalar()
    age = (F.unix_seconds(F.lit(end)) - F.unix_seconds("minute")) / 60
    weight = F.pow(F.lit(1 - alpha), age)
    model = grid.groupBy("topic").agg(
        (F.sum(weight * F.col("messages")) / F.sum(weight)).alias("level"),
        (F.sum(weight * F.col("messages") * F.col("messages")) / F.sum(weight)).alias("_square")) \
        .withColumn("spread", F.sqrt(F.greatest(F.col("_square") - F.col("level") * F.col("level"), F.lit(0.0))))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_minutes))).alias("step")
    ahead = model.select("topic", "level", "spread", steps)
    width = z * F.coalesce(F.col("spread"), F.lit(0.0)) * F.sqrt(1 + F.lit(alpha * alpha) * F.col("step"))
    return ahead.select(
        "topic", (F.lit(end) + F.make_interval(mins=F.col("step"))).alias("minute"),
        F.col("level").alias("forecast"), F.greatest(F.col("level") - width, F.lit(0.0)).alias("lower"),
        (F.col("level") + width).alias("upper"))
