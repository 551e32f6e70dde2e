"""Near-duplicate vectors by counting collisions in sorted one-dimensional projections.

Two near vectors lie near each other in almost every projection, so a pair is
verified when it falls into the same query-centred window often enough. How
often is set by the wanted recall for pairs right at the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.ranking import with_rank
from eventflow.session import materialize

#: Vectors in a block; a task compares two blocks.
BLOCK = 4096
_STRIP = 64


@dataclass(frozen=True)
class Windows:
    """Random directions, the half-width of a window in steps, and the collisions that a pair needs."""

    directions: np.ndarray
    step: float
    half_width: int
    least: int

    @classmethod
    def calibrate(cls, dimensions: int, cosine: float, recall: float, projections: int = 32, seed: int = 11) -> Windows:
        """Windows of two standard deviations of a pair at the threshold, and the count it reaches with ``recall``."""
        spread = sqrt(2 * (1 - cosine))  # distance of unit vectors at the threshold; random directions see normal shares of it
        hit = erf(2 / sqrt(2))
        at_least = lambda n: sum(comb(projections, k) * hit**k * (1 - hit)**(projections - k) for k in range(n, projections + 1))
        least = max(n for n in range(projections + 1) if at_least(n) >= recall)
        directions = np.random.default_rng(seed).standard_normal((dimensions, projections))
        return cls(directions, spread / 8, 16, least)

    def project(self, unit: np.ndarray) -> np.ndarray:
        """Projections in steps, in one byte; vectors so far out that they wrap only collide more often."""
        return np.round(unit @ self.directions / self.step).astype(np.int64).astype(np.uint8)


def similar_pairs(a: np.ndarray, b: np.ndarray, windows: Windows, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors) that are at least ``cosine`` alike; of one block, each pair once."""
    left, right = windows.project(a) + np.uint8(windows.half_width), np.ascontiguousarray(windows.project(b).T)
    width, out = np.uint8(2 * windows.half_width), []
    for low in range(0, len(a), _STRIP):
        part, start = left[low:low + _STRIP], low if same else 0
        count = np.zeros((len(part), len(b) - start), dtype=np.uint8)
        gap, close = np.empty_like(count), np.empty(count.shape, dtype=bool)
        for k in range(right.shape[0]):
            np.subtract(part[:, k, None], right[k, None, start:], out=gap)
            np.less_equal(gap, width, out=close)
            count += close.view(np.uint8)
        i, j = np.nonzero(count >= windows.least)
        i, j = i + low, j + start
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 1 << 15):
            x, y = i[at:at + (1 << 15)], j[at:at + (1 << 15)]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
            out.append((x[near], y[near]))
    return tuple(np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in (list(zip(*out, strict=True)) or ([], [])))


def spanning_links(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the least node that the links (x, y) reach from it."""
    group = np.arange(size)
    while True:
        low = np.minimum(group[x], group[y])
        new = group.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def near_vectors(df: DataFrame, key: str, vector: str, cosine: float = 0.9, recall: float = 0.9999) -> DataFrame:
    """For each row its ``key``, ``n_links`` (other rows at least ``cosine`` alike) and ``component``.

    The component is the smallest key that links reach, the row's own included.
    Vectors that are null, empty, zero or hold null or non-finite values link
    with nothing; so do vectors whose length is not the most common one, with those of another length.
    Each row with a repeated key is compared as a row of its own; its links are added up by key.

    Rows are sorted by one projection and cut into blocks; every two blocks meet
    in one task, which returns link counts and one link per row at most. The
    work grows with the square of the rows, as one-dimensional windows that keep
    the recall hold a fixed share of all rows.
    """
    spark = df.sparkSession
    values = F.transform(F.col(vector), lambda v: v.cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    rows = df.select(F.col(key).alias("key"), values.alias("vector")).withColumn("length", length)
    sound = F.coalesce(F.col("length") > 0, F.lit(False)) & (F.col("length") < float("inf")) & F.col("key").isNotNull()
    good = rows.where(sound).withColumn("size", F.size("vector"))
    sizes = [r["size"] for r in good.groupBy("size").count().orderBy("size").collect()]
    found = [links_of_size(good.where(F.col("size") == n), n, cosine, recall) for n in sizes]
    none = spark.createDataFrame([], "key long, other long, n long")
    links = none
    for part in found:
        links = links.unionByName(part)
    links = materialize(links)
    counts = links.groupBy("key").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.where("key != other").select(F.col("key").alias("a"), F.col("other").alias("b")))
    return rows.select("key").join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component"))


def links_of_size(good: DataFrame, dimensions: int, cosine: float, recall: float) -> DataFrame:
    """(key, other, n): n links of ``key`` found in a task, and a row that they reach."""
    windows = Windows.calibrate(dimensions, cosine, recall)
    first = F.array(*(F.lit(float(v)) for v in windows.directions[:, 0]))
    along = F.aggregate(F.zip_with("vector", first, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v) / F.col("length")
    placed = with_rank(good.select("key", "vector", along.alias("along")), [F.col("along"), F.col("key")], "rank") \
        .withColumn("block", F.floor(F.col("rank") / BLOCK).cast("int"))
    blocks = (placed.agg(F.max("block")).first()[0] or 0) + 1
    others = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)),
                         lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    met = placed.select("key", "block", "vector", F.explode(others).alias("pair")).select("key", "block", "vector", "pair.*")

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("key", kind="stable")
        i, j = pair["i"].iloc[0], pair["j"].iloc[0]
        keys = pair["key"].to_numpy()
        unit = np.stack(pair["vector"].to_numpy())
        unit = unit / np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
        a, b = (np.flatnonzero(pair["block"].to_numpy() == k) for k in (i, j))
        x, y = similar_pairs(unit[a], unit[b], windows, cosine, i == j)
        x, y = a[x], b[y]
        n = np.bincount(np.concatenate([x, y]), minlength=len(keys))
        some = np.flatnonzero(n)
        return pd.DataFrame({"key": keys[some], "other": keys[spanning_links(x, y, len(keys))[some]], "n": n[some]})

    return met.groupBy("i", "j").applyInPandas(compare, "key long, other long, n long")
