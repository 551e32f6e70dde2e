"""Mixing documents to target weights when their domains are only known softly.

A classifier fitted on a labelled table gives each document a posterior over
domains. Nonnegative rates then say how often to read each document, so that
the expected tokens of every domain meet its target.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The classifier is fitted on so many labelled rows at most, those with the lowest hash of the key.
MAX_LABELLED = 20_000
FEATURES = 1 << 13


def words_of(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")


@dataclass(frozen=True)
class DomainClassifier:
    """Posterior over ``domains`` from the hashed words of a text."""

    domains: list[str]
    stages: PipelineModel | None

    def describe(self, df: DataFrame, text: str) -> DataFrame:
        """Adds ``_tokens`` (words of the text) and ``_posterior`` (an array in the order of ``domains``)."""
        df = df.withColumn("_words", words_of(text))
        if self.stages is None:
            sure = F.array(*(F.lit(1.0) for _ in self.domains)).cast("array<double>")
            return df.withColumn("_tokens", F.size("_words")).withColumn("_posterior", sure).drop("_words")
        return self.stages.transform(df).withColumn("_tokens", F.size("_words")) \
            .withColumn("_posterior", vector_to_array("_probability")).drop("_words", "_counts", "_shares", "_raw", "_probability", "_domain")


def fit_domains(df: DataFrame, labels: DataFrame, key: str, text: str, domain: str) -> DomainClassifier:
    """Fit on the rows of ``df`` whose ``key`` has a ``domain`` in ``labels``, at most ``MAX_LABELLED`` labels.

    With a single domain, every posterior is 1 for it; without any, posteriors are empty and all rates are 1.
    """
    some = labels.where(F.col(domain).isNotNull()).groupBy(key).agg(F.min(domain).alias("_name")) \
        .orderBy(F.xxhash64(key), key).limit(MAX_LABELLED)
    # Bounded by MAX_LABELLED rows of a key and a short name.
    some = F.broadcast(some)
    domains = [r["_name"] for r in df.select(key).join(some, key).select("_name").distinct().orderBy("_name").collect()]
    if len(domains) < 2:
        return DomainClassifier(domains, None)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("_name")) - 1
    known = df.select(key, text).join(some, key).withColumn("_domain", number.cast("double"))
    words = known.withColumn("_words", words_of(text))
    counts = HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_counts")
    shares = Normalizer(p=1.0, inputCol="_counts", outputCol="_shares")
    model = LogisticRegression(featuresCol="_shares", labelCol="_domain", probabilityCol="_probability", rawPredictionCol="_raw",
                               predictionCol="_predicted", family="multinomial", regParam=1e-4, maxIter=40)
    fitted = model.fit(shares.transform(counts.transform(words)).select("_shares", "_domain"))
    fitted.setPredictionCol("")
    return DomainClassifier(domains, PipelineModel([counts, shares, fitted]))


@dataclass(frozen=True)
class Rates:
    """Reading rates: linear in the posterior, but never below ``least``. ``shares`` are the expected shares of tokens."""

    scales: list[float]
    least: float
    shares: list[float]

    def column(self, posterior: str = "_posterior") -> Column:
        return F.greatest(F.lit(self.least), dot(self.scales, [F.col(posterior)[k] for k in range(len(self.scales))]))


def dot(numbers: Iterable[float], columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, (F.lit(float(x)) * c for x, c in zip(numbers, columns)), F.lit(0.0))


def fit_rates(described: DataFrame, weights: list[float], epochs: float = 1.0, keep_all: bool = False, tolerance: float = 1e-4) -> Rates:
    """Fit rates so that the expected tokens of domain k come to ``weights[k]`` of the total.

    The total is such that the domain with the largest weight is read ``epochs``
    times on average; a scarcer domain may be read more often. With ``keep_all``
    no rate is below 1, and the total is as much larger as that needs.

    Of all rates that meet the targets, the most even ones are linear in the
    posterior, cut off at the least rate. Their few factors minimise a convex
    function, which Newton's method descends; each step sums over all documents
    in one aggregate. It ends when every domain is within ``tolerance`` of the
    total of its target, or at the minimum. If a target is still missed there, no
    rates meet it, or only extreme ones: the nearest are returned, with a warning.
    """
    n, t = len(weights), F.col("_tokens")
    share = np.array(weights) / sum(weights)
    least, shift = (1.0, share) if keep_all else (0.0, np.zeros(n))
    pull = [F.col("_posterior")[k] - float(shift[k]) for k in range(n)]

    def sums(factors: np.ndarray | None) -> tuple[float, float, np.ndarray, np.ndarray]:
        """The convex function, the tokens read, its slope and its curvature; without factors, those of all documents read once."""
        line = F.lit(0.0) if factors is None else dot(factors, pull)
        above = F.greatest(F.lit(0.0), line)
        rate, bent = (F.lit(1.0), t) if factors is None else (least + above, F.when(above > 0, t).otherwise(0))
        row = described.agg(F.sum(t * (least * line + above * above / 2)), F.sum(t * rate), *(F.sum(t * rate * a) for a in pull),
                            *(F.sum(bent * a * b) for a in pull for b in pull)).first()
        found = np.array([x or 0.0 for x in row], dtype=float)
        return found[0], found[1], found[2:n + 2], found[n + 2:].reshape(n, n)

    _, tokens, once, overlap = sums(None) if n else (0.0, 0.0, share, share)
    if not tokens:
        return Rates([], 1.0, [])
    supply, top = once + shift * tokens, share.argmax()
    goal = np.zeros(n) if keep_all else share * epochs * supply[top] / share[top]
    inverse = lambda matrix: np.linalg.pinv(matrix, rcond=1e-10, hermitian=True)
    # A trace of the overlap keeps the minimum finite where no rates meet the targets.
    trace = 1e-6 * overlap
    height = lambda at, value: value - goal @ at + at @ trace @ at / 2
    factors = inverse(overlap) @ (goal - least * once)
    value, total, reached, curvature = sums(factors)
    while missed := np.abs(reached - goal).max() > tolerance * total:
        slope = reached - goal + trace @ factors
        step = -inverse(curvature + trace) @ slope
        if -slope @ step <= 1e-12 * tokens:
            break
        ahead = sums(factors + step)
        while not (lower := height(factors + step, ahead[0]) < height(factors, value)) and np.abs(step).max() > 1e-9:
            step = step / 2
            ahead = sums(factors + step)
        if not lower:
            break
        factors, (value, total, reached, curvature) = factors + step, ahead
    read = reached + shift * total
    if missed:
        warnings.warn(f"reading rates miss the target shares {share.round(4).tolist()}; the nearest reached are {(read / total).round(4).tolist()}")
    more = max(1.0, epochs * supply[top] / read[top]) if keep_all else 1.0
    return Rates((more * (least + factors - factors @ shift)).tolist(), more * least, (read / total).tolist())


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """How often to read a row: the rate rounded up or down at random by its key, right on average."""
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance).cast("int")
