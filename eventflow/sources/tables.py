"""Readers for the stored tables a deployment keeps as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import ship_package


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic envelopes as a topic source delivers them (may hold copies)."""
    return read_table(spark, root, "messages")


def event_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_store").select("id", "name")


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_totals").select("word", "amount")


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "committed_offsets")


def producer_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "producer_runs")


def launches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "launches")
