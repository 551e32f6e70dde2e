"""URL filters: allow and block rules for hosts and path prefixes, by an equi-join on hashes.

Each URL is expanded into its host suffixes and path prefixes; those meet the
rules on the first digits of a SHA-256 digest, and the full digest confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table (host, path, verdict) from a short list."""
    row = lambda r: F.struct(*(F.lit(v).alias(c) for v, c in zip(r, ("host", "path", "verdict"), strict=True)))
    return spark.range(1).select(F.inline(F.array(*map(row, rules))))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, url: str, rules: DataFrame, into: str, default: str = "allow") -> DataFrame:
    """``df`` with a struct ``into`` (host, path, rule, verdict) for each ``url``.

    A rule (host, path, verdict) fits its host and all subdomains where the
    URL's path starts with the rule's. The longest fitting rule decides, its
    text being host and path together; between rules of the same text the
    lower verdict in alphabetical order does. Where none fits, ``rule`` is null
    and the verdict is ``default``; so it is for null URLs and those without a host.
    """
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    lengths = F.array(*map(F.lit, sorted(shape["lengths"]))) if shape["lengths"] else F.array().cast("array<int>")
    digest = lambda c: F.sha2(c, 256)
    known = rules.select(F.concat("host", "path").alias("rule"), "verdict").withColumn("digest", digest(F.col("rule"))) \
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    seen = df.select(F.col(url).alias("url")).where("url is not null").distinct() \
        .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    suffixes = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(shape["labels"] or 1)),
                                            lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k)))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.left(F.col("path"), n))
    found = seen.withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode(prefixes)) \
        .select("url", digest(F.concat("suffix", "start")).alias("full")) \
        .withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS)) \
        .join(known, "prefix").where("full = digest") \
        .groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    judged = found.select("url", "best.rule", "best.verdict")
    # The row travels as one column, so none of its names can clash.
    rows = df.select(F.struct("*").alias("row"), F.col(url).alias("url")).join(judged, "url", "left")
    return rows.select("row.*", F.struct(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                                         F.coalesce("verdict", F.lit(default)).alias("verdict")).alias(into))
