"""Quality classifier: a sparse ensemble of readable rules over text statistics.

A small random forest proposes rules (every path from a root to a node is a
conjunction of comparisons), a lasso logistic regression keeps the few that
matter, and the result is one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.statistics import RATIOS

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the bias plus the weights of the rules that hold."""

    bias: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self, statistics: str) -> Column:
        """Probability of label 1 from the statistics in struct column ``statistics``."""
        total = reduce(lambda a, b: a + b, (F.when(holds(rule, statistics), F.lit(w)).otherwise(F.lit(0.0))
                                            for w, rule in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], statistics: str) -> Column:
    value = {"<=": lambda c, t: c <= t, ">": lambda c, t: c > t}
    return reduce(lambda a, b: a & b, (value[op](F.col(f"`{statistics}`.`{name}`"), F.lit(t)) for name, op, t in rule))


def tree_rules(described: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The distinct paths to the nodes of the trees that Spark's ``toDebugString`` describes."""
    out: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for indent, feature, op, threshold in _CONDITION.findall(described):
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (names[int(feature)], op, float(threshold)))]
        tightest: dict[tuple[str, str], float] = {}
        for _, (name, sign, t) in path:
            old = tightest.get((name, sign), t)
            tightest[name, sign] = min(old, t) if sign == "<=" else max(old, t)
        out[tuple(sorted((name, sign, t) for (name, sign), t in tightest.items()))] = None
    return list(out)


def fit_rules(labelled: DataFrame, statistics: str, label: str, trees: int = 16, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit on all rows of ``labelled`` whose ``label`` is 0 or 1.

    Without both labels the ensemble has no rule and scores every text alike:
    0 or 1 as the labels say, 0.5 without any.
    """
    known = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), statistics)
    labels = [r["label"] for r in known.select("label").distinct().collect()]
    if len(labels) < 2:
        return RuleEnsemble({0.0: -40.0, 1.0: 40.0}[labels[0]] if labels else 0.0, [])
    vector = array_to_vector(F.array(*(F.col(f"`{statistics}`.`{c}`") for c in RATIOS)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(
        known.select("label", vector.alias("features")))
    rules = tree_rules(forest.toDebugString, RATIOS)
    held = F.array(*(holds(r, statistics).cast("double") for r in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        known.select("label", array_to_vector(held).alias("features")))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), [(float(w), r) for w, r in zip(weights, rules, strict=True) if w])


def labelled_statistics(described: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """The rows of ``described`` that ``labels`` marks, each with its label; the lowest of several labels counts."""
    one = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("label"))
    return described.join(one, key)
