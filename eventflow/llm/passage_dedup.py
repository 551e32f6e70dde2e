"""Removes every passage that also stands elsewhere in the corpus, byte for byte.

A text is covered by windows of the minimum length. Each window has an anchor,
the one of its short strings with the least hash, so equal windows have equal
anchors. Neighbouring windows with one anchor form a segment. Segments whose
anchor occurs once cannot repeat; the others meet by anchor in blocks of bounded
size, in which a Burrows-Wheeler transform finds the strings that repeat. Where
too many differ around one anchor, they are cut anew by longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from eventflow.llm.burrows_wheeler import repeated_starts
from eventflow.llm.textscan import BYTE_HASHES, STEP, byte_chunks, free_name, mix64
from eventflow.session import materialize, ship_package

#: Windows that are looked at together.
PIECE = 1 << 18
#: Bytes of segments that one transform takes, about; with more of them around one anchor, they need longer anchors.
BLOCK_BYTES = 1 << 20
#: A text is known by two hashes of its key and itself.
ROW = ["row_a", "row_b"]

_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which ``span_hash`` has the hash of any part of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_HASHES[data] * np.cumprod(np.full(len(data), STEP)), out=sums[1:])
    return sums, np.cumprod(np.full(len(data) + 1, _BACK))


def span_hash(parts: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums, back = parts
    return mix64((sums[end] - sums[start]) * back[start])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, window after the last, anchor (of ``gram`` bytes) and content hash of each segment of some texts."""
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = np.flatnonzero(np.diff(bounds) >= length)
    np.add.at(inside, bounds[long], 1)
    np.add.at(inside, bounds[long + 1] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8).astype(bool)
    out: list[tuple[np.ndarray, ...]] = []
    for low in range(0, max(len(data) - length + 1, 0), PIECE):
        part = data[low:low + PIECE + length - 1]
        window = np.flatnonzero(inside[low:low + len(part) - length + 1])
        if not len(window):
            continue
        sums = rolling(part)
        at = np.arange(len(part) - gram + 1)
        grams = span_hash(sums, at, at + gram)
        bits = np.uint64(len(at).bit_length())
        least = least_in_windows(grams >> bits << bits | at.astype(np.uint64), length - gram + 1)
        anchor = (least[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)))
        first, last = window[new], window[np.append(new[1:], len(window)) - 1]
        out.append((first + low, last + 1 + low, grams[anchor[new]], span_hash(sums, first, last + length)))
    empty = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    return tuple(np.concatenate(x) for x in zip(empty, *out))


def find_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(row_a, row_b, start, end, anchor, content) of every segment."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, bounds in byte_chunks(batch.column(2)):
                first, end, anchor, content = segments(data, bounds, length, gram)
                text = np.searchsorted(bounds, first, side="right") - 1
                rows = pa.array(text + low)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first - bounds[text]), pa.array(end - bounds[text]),
                                                  pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], names=[*ROW, "start", "end", "anchor", "content"])

    return texts.mapInArrow(scan, "row_a long, row_b long, start long, end long, anchor long, content long")


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one of each run of successive numbers."""
    new = np.flatnonzero(np.append(True, starts[1:] != starts[:-1] + 1)[:len(starts)])
    return starts[new], starts[np.append(new[1:], len(starts))[:len(new)] - 1] + 1


def repeats_in_blocks(pieces: DataFrame, length: int) -> DataFrame:
    """(anchor, content, first, last) of windows that repeat, for segments (anchor, content, n, block, bytes)."""
    def search(block: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts([np.frombuffer(b, dtype=np.uint8) for b in block["bytes"]], length)
        spans = [runs(starts) if n == 1 else ([0], [len(b) - length + 1]) for starts, n, b in zip(found, block["n"], block["bytes"])]
        times = [len(first) for first, _ in spans]
        return pd.DataFrame({"anchor": np.repeat(block["anchor"].to_numpy(), times), "content": np.repeat(block["content"].to_numpy(), times),
                             "first": np.concatenate([s[0] for s in spans]).astype(np.int64), "last": np.concatenate([s[1] for s in spans]).astype(np.int64)})

    return pieces.groupBy("block").applyInPandas(search, "anchor long, content long, first long, last long")


def repeated_windows(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """(row_a, row_b, first, last): ranges of places where a window starts that repeats, for texts (row_a, row_b, text).

    Anchors are ``slack`` bytes shorter than a window. Without slack a window is its own anchor, so nothing can crowd.
    """
    every = find_segments(texts, length, length - slack)
    # What is joined below is written first, so a frequent anchor can be split between tasks.
    shared = materialize(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    found = materialize(every.join(shared, "anchor"))
    kinds = materialize(found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ROW, "start", "end")).alias("at"))
                        .select("anchor", "content", "n", "at.*", (F.col("at.end") - F.col("at.start") + length - 1).alias("size")))
    anchors = materialize(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("size").alias("all_bytes")))
    end = (F.col("size") - length + 1).alias("last")
    # An anchor with one kind of segment has nothing to compare: the copies are equal from end to end.
    repeats = kinds.join(anchors.where("kinds = 1"), "anchor").select("anchor", "content", F.lit(0).cast("long").alias("first"), end)
    pieces = materialize(texts.join(kinds.join(anchors.where("kinds > 1"), "anchor"), ROW).select(
        "anchor", "content", "n", "size", "all_bytes", F.substring("text", (F.col("start") + 1).cast("int"), F.col("size").cast("int")).alias("bytes")))
    crowded = F.col("all_bytes") > BLOCK_BYTES
    compared, left = pieces.agg(F.sum(F.when(~crowded, F.col("size"))), F.count_if(crowded)).first()
    blocks = max(1, -(-(compared or 0) // BLOCK_BYTES))
    repeats = repeats.unionByName(repeats_in_blocks(pieces.where(~crowded).withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks))), length))
    if left:
        rest = pieces.where(crowded)
        again = repeated_windows(rest.select(F.col("anchor").alias("row_a"), F.col("content").alias("row_b"), F.col("bytes").alias("text")), length, slack // 4)
        repeats = repeats.unionByName(again.select(F.col("row_a").alias("anchor"), F.col("row_b").alias("content"), "first", "last")) \
            .unionByName(rest.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("first"), end))
    return found.join(repeats, ["anchor", "content"]).select(*ROW, (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def remove_repeats(df: DataFrame, key: str, text: str, length: int, into: str = "cleaned") -> DataFrame:
    """``df`` with a struct column ``into``: what is left of each text without its repeated passages.

    Each byte is removed that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another; texts are read as UTF-8.
    ``into`` has ``kept`` (the remaining bytes; a character can be cut),
    ``n_removed`` and ``spans`` (start and end of each removed run).

    Null, empty and shorter texts lose nothing; null counts as empty. Rows that
    repeat a text each lose it, so of a repeated row nothing remains. The key may
    be null or repeat. All columns of ``df`` are kept, whatever their names, but
    for one named ``into``, which is replaced.
    """
    ship_package(df.sparkSession)
    row, spans = free_name(df, "_row"), free_name(df, "_spans")
    content, name = F.col(f"`{text}`").cast("binary"), F.col(f"`{key}`")
    known = [F.xxhash64(name, content).alias("row_a"), F.xxhash64(content, name).alias("row_b")]
    found = repeated_windows(df.select(*known, content.alias("text")), length, length * 3 // 4).groupBy(*ROW) \
        .agg(F.collect_set(F.struct("first", "last")).alias(spans)).select(F.struct(*ROW).alias(row), spans)
    joined = df.withColumn(row, F.struct(*known)).join(found, row, "left").select(*(F.col(f"`{c}`") for c in df.columns), spans)
    kept = [c for c in df.columns if c.lower() != into.lower()]
    order, at = [df.columns.index(c) for c in kept], df.columns.index(text)
    span = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
    fields = StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("spans", span)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in byte_chunks(batch.column(at)):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in order), without_spans(data, bounds, part.column(len(part.columns) - 1), length)], names=[*kept, into])

    return joined.mapInArrow(cut, StructType([*(df.schema[c] for c in kept), StructField(into, fields)]))


def without_spans(data: np.ndarray, bounds: np.ndarray, spans: pa.Array, length: int) -> pa.Array:
    """The struct of what is left of each text, from the ranges of windows that repeat."""
    spans = spans.cast(pa.large_list(spans.type.value_type))
    text = np.repeat(bounds[:-1], np.diff(spans.offsets.to_numpy()))
    flat = spans.flatten()
    change = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(change, text + flat.field("first").to_numpy(), 1)
    np.add.at(change, text + flat.field("last").to_numpy() + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    removed = np.append(0, np.cumsum(gone))[bounds]
    edge = gone.copy()
    edge[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(gone)), bounds, kind="table")
    first = np.flatnonzero(edge)
    last = np.flatnonzero(gone & np.append(~gone[1:] | edge[1:], True)[:len(gone)]) + 1
    own = np.searchsorted(bounds, first, side="right") - 1
    runs_of = pa.StructArray.from_arrays([pa.array(first - bounds[own]), pa.array(last - bounds[own])], names=["start", "end"])
    ends = np.append(0, np.cumsum(np.bincount(own, minlength=len(bounds) - 1))).astype(np.int32)
    left = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds - removed), pa.py_buffer(data[~gone])])
    return pa.StructArray.from_arrays([left.cast(pa.binary()), pa.array(np.diff(removed)), pa.ListArray.from_arrays(pa.array(ends), runs_of)], names=["kept", "n_removed", "spans"])
