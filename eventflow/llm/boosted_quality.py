"""Quality rules: gradient-boosted trees over text statistics, monotone where that is known to be right.

More symbols, repeated lines or repeated passages never raise a score. The
trees are fitted with numpy on a bounded sample of labelled rows and scored as
flat node arrays, a batch of rows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.statistics import RATIOS

#: -1: a higher value never raises the score.
MONOTONE = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1}
#: The trees are fitted on so many labelled rows at most, those with the lowest hash of the key.
MAX_LABELLED = 50_000
MIN_WORDS, MAX_REPEAT_PERCENT, MIN_SCORE = 50, 50, 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """All trees as flat arrays; a leaf leads to itself."""

    bias: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.bias - self.value[node].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2,
              bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Boost trees for labels 0 and 1; ``monotone`` holds 1, -1 or 0 per column of ``x``.

    Splits are searched over quantile bins. A split on a monotone column must
    order its two values, and its middle bounds all values below it.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T] if len(x) else []
    share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
    bias = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(x) and 0 < y.mean() < 1:
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], axis=1)
        total = np.full(len(x), bias)
        value_of = lambda g, h, low, high: np.clip(-g / (h + ridge), low, high)

        def grow(rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
            at, g, h = len(nodes), grad[rows].sum(), hess[rows].sum()
            value = float(value_of(g, h, low, high))
            nodes.append([0, np.inf, at, at, rate * value])
            best = (1e-6, -1, 0, 0.0, 0.0)
            gain = lambda v, g, h: -(g * v + 0.5 * (h + ridge) * v * v)
            for f in range(x.shape[1] if level else 0):
                if not len(cuts[f]):
                    continue
                gl = np.bincount(binned[rows, f], grad[rows], len(cuts[f]) + 1).cumsum()[:-1]
                hl = np.bincount(binned[rows, f], hess[rows], len(cuts[f]) + 1).cumsum()[:-1]
                vl, vr = value_of(gl, hl, low, high), value_of(g - gl, h - hl, low, high)
                won = gain(vl, gl, hl) + gain(vr, g - gl, h - hl) - gain(value, g, h)
                won[(hl < least) | (h - hl < least) | (monotone[f] * (vr - vl) < 0)] = -np.inf
                k = int(won.argmax())
                if won[k] > best[0]:
                    best = (won[k], f, k, vl[k], vr[k])
            if best[1] < 0:
                total[rows] += rate * value
                return at
            _, f, k, vl, vr = best
            goes_left, middle = binned[rows, f] <= k, (vl + vr) / 2
            sides = [(low, high), (low, high)]
            if monotone[f]:
                sides = [(low, middle), (middle, high)][::int(monotone[f])]
            nodes[at][:2] = [f, cuts[f][k]]
            nodes[at][2] = grow(rows[goes_left], grad, hess, level - 1, *sides[0])
            nodes[at][3] = grow(rows[~goes_left], grad, hess, level - 1, *sides[1])
            return at

        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            roots.append(grow(np.arange(len(x)), p - y, p * (1 - p), depth, -np.inf, np.inf))
    flat = np.array(nodes or [[0, np.inf, 0, 0, 0.0]], dtype=np.float64).T
    whole = lambda a: a.astype(np.int64)
    return BoostedTrees(bias, np.array(roots, dtype=np.int64), whole(flat[0]), flat[1], whole(flat[2]), whole(flat[3]),
                        flat[4], depth)


def fit_quality(labelled: DataFrame, statistics: str, key: str) -> BoostedTrees:
    """Fit on ``labelled`` (columns ``label`` 0 or 1 and the statistics), at most ``MAX_LABELLED`` rows of it."""
    sample = (labelled.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64(key), key).limit(MAX_LABELLED)
              .select(F.col("label").cast("double"), *(F.col(f"`{statistics}`.`{c}`") for c in RATIOS)).toPandas())
    return fit_trees(sample[RATIOS].to_numpy(), sample["label"].to_numpy(), np.array([MONOTONE.get(c, 0) for c in RATIOS]))


def model_score(trees: BoostedTrees, statistics: str) -> Column:
    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(trees.scores(np.stack([c.to_numpy(dtype=np.float64) for c in columns], axis=1)))

    return score(*(F.col(f"`{statistics}`.`{c}`") for c in RATIOS))


def base_failed(statistics: str) -> Column:
    """Too few words, or more than half of them in passages that the text repeats."""
    n, repeats = (F.col(f"`{statistics}`.`{c}`") for c in ("n_words", "n_repeat_words"))
    return (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)


def kept(statistics: str, score: Column) -> Column:
    return ~base_failed(statistics) & (score >= MIN_SCORE)
