"""Checks on consumer launches: arguments and shared checkpoint folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.producer import trim_white_space


def _name_list(text: Column) -> Column:
    parts = F.transform(F.split(text, ",", -1), lambda p: trim_white_space(p))
    return F.filter(parts, lambda p: F.length(p) > 0)


def launch_args(launches: DataFrame) -> DataFrame:
    """Broker and topic lists parsed from each launch's raw arguments, with the first error."""
    n = F.size("args")
    brokers = F.when(n >= 1, _name_list(F.element_at("args", 1)))
    topics = F.when(n >= 2, F.array_distinct(_name_list(F.element_at("args", 2))))
    staged = launches.select("launch_id", "app", n.alias("_n"), brokers.alias("brokers"), topics.alias("topics"))
    error = (F.when(F.col("_n") < 2, F.lit("missing arguments"))
             .when(F.col("_n") > 2, F.lit("too many arguments"))
             .when(F.size("brokers") == 0, F.lit("no brokers"))
             .when(F.size("topics") == 0, F.lit("no topics")))
    return staged.select("launch_id", "app", "brokers", "topics", error.isNull().alias("valid"), error.alias("error"))


def checkpoint_conflicts(launches: DataFrame) -> DataFrame:
    """Pairs of launches sharing a checkpoint folder across applications or at
    overlapping times. Runs cover [started_at, stopped_at); a null stop is open."""
    staged = launches.filter(F.col("checkpoint").isNotNull()).select(
        "checkpoint", "launch_id", "app", "started_at", "stopped_at")
    a = staged.select(*[F.col(c).alias(f"a_{c}") for c in staged.columns])
    b = staged.select(*[F.col(c).alias(f"b_{c}") for c in staged.columns])
    a_before_b_ends = F.col("b_stopped_at").isNull() | (F.col("a_started_at") < F.col("b_stopped_at"))
    b_before_a_ends = F.col("a_stopped_at").isNull() | (F.col("b_started_at") < F.col("a_stopped_at"))
    overlapping = a_before_b_ends & b_before_a_ends
    same_app = F.col("a_app") == F.col("b_app")
    pairs = a.join(b, (F.col("a_checkpoint") == F.col("b_checkpoint"))
                   & (F.col("a_launch_id") < F.col("b_launch_id")) & (~same_app | overlapping))
    return pairs.select(F.col("a_checkpoint").alias("checkpoint"), F.col("a_launch_id").alias("launch_a"),
                        F.col("b_launch_id").alias("launch_b"), same_app.alias("same_app"),
                        overlapping.alias("overlapping"))
