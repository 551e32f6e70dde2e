"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import ship_package, store


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node but the smallest of each component of some edges, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, least = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while len(a):
        left, right = least[a], least[b]
        open_ = left != right
        a, b, left, right = a[open_], b[open_], left[open_], right[open_]
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while (least[least] != least).any():
            least = least[least]
    rest = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[rest], nodes[least[rest]]


def shrink(edges: DataFrame) -> DataFrame:
    """The edges (a, b) of each partition as stars: fewer edges than nodes, each node linked to its smallest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, dtype=np.int64)
        for batch in batches:
            a, b = stars(*(np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate((a, b))))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return edges.mapInArrow(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another, the component being its smallest node.

    ``edges`` has the columns a and b, both long. Each round deals the edges out by
    their greater node, joins what meets in a partition to stars, and lets nodes
    skip to the parents of their parents, until nothing changes. A node brings at
    most one edge from each partition, so no task needs all neighbours of one.
    """
    ship_package(edges.sparkSession)
    now, before = shrink(edges.select("a", "b").where("a != b")), None
    while True:
        met = store(shrink(now.repartition("a")))
        state = met.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        parents = met.select(F.col("a").alias("b"), F.col("b").alias("parent"))
        now = met.join(parents, "b", "left").select("a", F.coalesce("parent", "b").alias("b"))
    return met.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        met.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
