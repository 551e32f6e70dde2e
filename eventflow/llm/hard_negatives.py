"""Hard negatives for training vectors: for an anchor and its positives, the near rows of other labels.

Scores are exact integer inner products. For every eight dimensions of an
anchor, a table holds the sums of all 256 subsets of its components. A
candidate's components are cut into bit planes, packed to one byte for eight
dimensions; that byte picks the sum that its plane adds, and the planes are
added up with shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventflow.session import materialize, ship_package

#: Anchors that one pass over all rows scores; they are sent to every executor.
ANCHORS = 1 << 15
#: Anchors with tables at a time, and candidates that look their sums up at a time.
TABLES, LOOKUPS = 64, 1024
NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors end with zeros."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    bounds = vectors.offsets.to_numpy()
    lengths = np.diff(bounds)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))))
    place = np.arange(bounds[-1] - bounds[0]) - np.repeat(bounds[:-1] - bounds[0], lengths)
    out[np.repeat(np.arange(len(vectors)), lengths), place] = np.floor(scale * vectors.flatten().to_numpy())
    if np.abs(out).max(initial=0) >= 2.0 ** 62:
        raise ValueError("components are too large for 64-bit scores")
    return out.astype(np.int64)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, byte, anchor): the sum of those of the group's eight components whose bits the byte has."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit:bit + 1]
    return sums


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(plane, row, group): bytes of one bit of eight components each, in two's complement; the sign is last."""
    n = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits(((values >> b) & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(n)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(row, anchor): the inner products."""
    total = np.zeros((planes.shape[1], sums.shape[2]), dtype=sums.dtype)
    found = np.empty_like(total)
    for place in range(len(planes) - 1, -1, -1):
        total <<= 1
        for group, table in enumerate(sums):
            total += np.take(table, planes[place, :, group], axis=0, out=found, mode="clip")
        if place == len(planes) - 1:
            np.negative(total, out=total)
    return total


class Best:
    """The ``k`` best (score, key) of each slot: greater scores first, then smaller keys."""

    def __init__(self, slots: int, k: int):
        self.score, self.key = np.full((slots, k), NONE), np.full((slots, k), np.iinfo(np.int64).max)

    def add(self, slot: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        if not len(slot):
            return
        k, old = self.score.shape[1], np.unique(slot)
        slot = np.concatenate([slot, np.repeat(old, k)])
        score, key = np.concatenate([score, self.score[old].ravel()]), np.concatenate([key, self.key[old].ravel()])
        order = np.lexsort((key, ~score, slot))
        slot, score, key = slot[order], score[order], key[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = place < k
        self.score[slot[top], place[top]], self.key[slot[top], place[top]] = score[top], key[top]


def best_rows(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray,
              same: bool, k: int, scale: int) -> DataFrame:
    """(anchor, slot, score, key): for each anchor and slot the ``k`` best rows with a score from ``low`` to ``high``.

    ``low`` and ``high`` are (anchor, slot); the rows have the anchor's label if ``same``, else another.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        size, slots = low.shape
        width = -(-anchors["values"].shape[1] // 8) * 8
        best = Best(size * slots, k)
        for batch in batches:
            key, label = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            values = matrix(batch.column(2), scale)[:, :width]
            values = np.pad(values, ((0, 0), (0, width - values.shape[1])))
            by_label = np.argsort(label, kind="stable")
            for first in range(0, size, TABLES):
                some = slice(first, min(first + TABLES, size))
                own = np.pad(anchors["values"][some], ((0, 0), (0, width - anchors["values"].shape[1])))
                largest = float(np.abs(own).sum(axis=1).max(initial=0)) * 4 * float(np.abs(values).max(initial=0) + 1)
                if largest >= 2.0 ** 63:
                    raise ValueError("scores do not fit in 64 bits")
                sums = subset_sums(own.astype(np.int32 if largest < 2 ** 31 else np.int64))
                near = by_label[np.isin(label[by_label], anchors["label"][some])] if same else by_label
                for at in range(0, len(near), LOOKUPS):
                    part = near[at:at + LOOKUPS]
                    found = scores(sums, bit_planes(values[part]))
                    fits = (label[part, None] == anchors["label"][some]) == same
                    fits &= key[part, None] != anchors["key"][some]
                    for slot in range(slots):
                        place = np.arange(some.start, some.stop) * slots + slot
                        row, anchor = np.nonzero(fits & (found >= np.maximum(low[some, slot], best.score[place, -1])) & (found <= high[some, slot]))
                        best.add(place[anchor], found[row, anchor].astype(np.int64), key[part[row]])
        slot, place = np.nonzero(best.score != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(anchors["key"][slot // slots]), pa.array((slot % slots).astype(np.int32)),
                                          pa.array(best.score[slot, place]), pa.array(best.key[slot, place])], names=["anchor", "slot", "score", "key"])

    found = rows.mapInArrow(search, "anchor long, slot int, score long, key long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, key: str, vector: str, label: str, anchors: Column, positives: int = 5,
                        negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``least`` to ``most`` percent of the positive.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), ranks from 1. ``anchors`` says which rows are anchors.
    An anchor's positives are the best ``positives`` other rows of its label. A
    score is the inner product of the components, each times ``scale`` and
    rounded down; greater scores come first, then smaller keys. ``key`` is an
    integer column.

    Rows with a null key, label, vector or component, or a component that is
    not finite, take no part. A shorter vector counts as if it ended with
    zeros. Rows that repeat a key each count as a row, but are not compared
    with an anchor of their key; of anchors with one key, that with the
    least label and vector counts. Without rows or anchors the result is empty.

    Every row meets every anchor: a pass over the rows scores up to ``ANCHORS``
    anchors, once for the positives and once for the negatives.
    """
    spark = df.sparkSession
    ship_package(spark)
    finite = F.forall(F.col(vector), lambda x: F.abs(x.cast(DoubleType())) < float("inf"))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("long").alias("key"), F.xxhash64(F.col(label)).alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor"))
    chosen = materialize(rows.where("anchor").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("of")).select("key", "of.*"))
    passes = -(-chosen.count() // ANCHORS)
    rows, parts = rows.drop("anchor"), []
    for number in range(passes):
        part = chosen.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).orderBy("label", "key").toArrow().combine_chunks()
        if not len(part):
            continue
        own = {"key": part["key"].to_numpy(), "label": part["label"].to_numpy(), "values": matrix(part["vector"].combine_chunks(), scale)}
        every = np.full((len(part), 1), NONE + 1)
        near = best_rows(rows, own, every, -every, True, positives, scale).toArrow()
        order = np.argsort(own["key"])
        at = order[np.searchsorted(own["key"], near["anchor"].to_numpy(), sorter=order)]
        place, score = near["rank"].to_numpy() - 1, near["score"].to_numpy()
        low, high = np.full((len(part), positives), 1), np.zeros((len(part), positives), dtype=np.int64)
        low[at, place], high[at, place] = -(-least * score // 100), most * score // 100
        found = best_rows(rows, own, low, high, False, negatives, scale)
        known = spark.createDataFrame(pa.table({"anchor": near["anchor"], "slot": pa.array(place.astype(np.int32)),
                                                "positive_id": near["key"], "positive_score": near["score"]}))
        parts.append(found.join(known, ["anchor", "slot"]))
    columns = {"anchor_id": "anchor long", "positive_id": "positive_id long", "rank": "rank int", "negative_id": "key long",
               "positive_score": "positive_score long", "negative_score": "score long"}
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{name} {kind.split()[1]}" for name, kind in columns.items()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*(F.col(kind.split()[0]).alias(name) for name, kind in columns.items()))
