"""Vectorised scans of whole texts inside Arrow batches.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r. A batch is read
in chunks of a few megabytes, each as one byte array with the bounds of its
texts, so a scan costs a fixed number of numpy passes whatever the number of
texts. Equality of words, lines and word windows is tested on 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from eventflow.session import ship_package

CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[np.frombuffer(b"#*$%&|<>", dtype=np.uint8)] = True

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so near hashes spread over the whole range."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
WORD_BYTES = np.where(SPACE, np.uint64(0), BYTE_HASHES)
FOLDED_BYTES = WORD_BYTES.copy()
FOLDED_BYTES[65:91] = WORD_BYTES[97:123]
LINE_BYTES = BYTE_HASHES.copy()
LINE_BYTES[10] = 0
_POWERS = np.cumprod(np.full(1 << 12, STEP))


def powers(n: int) -> np.ndarray:
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.cumprod(np.full(1 << int(n - 1).bit_length(), STEP))
    return _POWERS


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the 64-bit values from each start to the next; zeros at the end of a span do not count."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix64(np.add.reduceat(values[starts[0]:] * powers(int(lengths.max()))[place], starts - starts[0]))


class Texts:
    """Some texts as one byte array; text i holds ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.size = data, bounds, len(bounds) - 1
        inside = ~SPACE[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[bounds[:-1][np.diff(bounds) > 0]] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.first = np.searchsorted(self.starts, bounds)
        self.n_words = np.diff(self.first)
        self.doc = np.repeat(np.arange(self.size), self.n_words)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes((FOLDED_BYTES if fold_case else WORD_BYTES)[self.data], self.starts)

    def windows(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``width`` words that lies in one text."""
        n = len(words) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.doc[:n] == self.doc[width - 1:])
        total = np.full(len(at), width, dtype=np.uint64)
        for k in range(width):
            total += words[at + k] * _POWERS[k]
        return at, mix64(total)

    def per_text(self, docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=self.size)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether it is one of its kind beyond a single one."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def byte_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The column in chunks: first row, row after the last, the bytes of their texts and the bounds of each (null counts as empty)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK_BYTES, side="right")) - 1)
        yield low, high, data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        low = high


def chunks(column: pa.Array, recode: np.ndarray | None = None) -> Iterator[tuple[int, int, Texts]]:
    """The column in chunks: first row, row after the last, and their texts.

    With ``recode``, a table of 256 bytes, each byte is replaced before words are looked for.
    """
    for low, high, data, bounds in byte_chunks(column):
        yield low, high, Texts(data if recode is None else recode[data], bounds)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of name_1, name_2, ... that is no column of ``df`` (in any case)."""
    taken, n, out = {c.lower() for c in df.columns}, 0, name
    while out.lower() in taken:
        n += 1
        out = f"{name}_{n}"
    return out


def scan_texts(df: DataFrame, text: str, into: str, fields: StructType,
               scan: Callable[[Texts], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) with a struct column ``into`` of what ``scan`` finds in each text.

    ``scan`` takes the texts of a chunk and returns one Arrow array per field.
    """
    ship_package(df.sparkSession)
    keep = df.columns if keep is None else keep
    kept = StructType([df.schema[c] for c in keep])
    carried = [c for c in keep if c != text] + [text]
    order = [carried.index(c) for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in chunks(batch.column(len(carried) - 1)):
                found = pa.StructArray.from_arrays(scan(texts), names=fields.fieldNames())
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in order), found], names=[*keep, into])

    return df.select(*(f"`{c}`" for c in carried)).mapInArrow(run, StructType([*kept.fields, StructField(into, fields)]))
