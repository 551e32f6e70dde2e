"""Counts and ratios that describe a text, the inputs of the quality operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from eventflow.llm.textscan import LINE_BYTES, SPACE, SYMBOL, Texts, mix64, repeated, scan_texts, span_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["log_words", "word_length", "symbol_share", "upper_share", "digit_share", "stop_share", "mark_share",
          "dup_line_share", "repeat_share", "distinct_share", "line_words", "accent_share"]
FIELDS = StructType([*(StructField(c, LongType()) for c in COUNTS), *(StructField(c, DoubleType()) for c in RATIOS)])

#: Classes of bytes: 1 lower, 2 upper, 3 digit, 4 sentence stop, 5 exclamation or other mark, 6 first byte of a longer character,
#: 7 its later bytes, 8 white space, 9 symbol.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[33:127] = 5
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[ord(c) for c in ".,;:?"]] = 4
_CLASS[0xC0:], _CLASS[0x80:0xC0] = 6, 7
_CLASS[SPACE], _CLASS[SYMBOL] = 8, 9


def text_statistics(texts: Texts) -> list[pa.Array]:
    """Per text, the fields of ``FIELDS``; a text without words has ratios of 0."""
    size, doc = texts.size, texts.doc
    byte_doc = np.repeat(np.arange(size) * 10, np.diff(texts.bounds))
    of = np.bincount(byte_doc + _CLASS[texts.data], minlength=10 * size).reshape(size, 10)
    n = texts.n_words
    word_chars = of.sum(axis=1) - of[:, 7] - of[:, 8]
    own = mix64(np.arange(1, size + 1, dtype=np.uint64))

    words = texts.word_hashes()
    at, hashes = texts.windows(words, 3)
    twice, _ = repeated(hashes ^ own[doc[at]])
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[at[twice] + k] = True
    repeats = texts.per_text(doc[covered])
    _, again = repeated(words ^ own[doc])
    distinct = n - texts.per_text(doc[again])

    breaks = np.flatnonzero(texts.data == 10) + 1
    lines = np.union1d(texts.bounds[:-1], breaks)
    lines = lines[lines < len(texts.data)]
    line_hashes = span_hashes(LINE_BYTES[texts.data], lines)
    worded = np.unique(np.searchsorted(lines, texts.starts, side="right") - 1)
    line_doc = np.searchsorted(texts.bounds, lines[worded], side="right") - 1
    _, later = repeated(line_hashes[worded] ^ own[line_doc])
    n_lines, dup_lines = texts.per_text(line_doc), texts.per_text(line_doc[later])

    some, letters = np.maximum(n, 1), np.maximum(of[:, 1] + of[:, 2], 1)
    chars = np.maximum(word_chars, 1)
    ratios = [np.log1p(n), word_chars / some, of[:, 9] / some, of[:, 2] / letters, of[:, 3] / chars, of[:, 4] / some,
              of[:, 5] / some, dup_lines / np.maximum(n_lines, 1), repeats / some, distinct / some,
              n / np.maximum(n_lines, 1), of[:, 6] / chars]
    return [pa.array(x.astype(np.int64)) for x in (n, word_chars, of[:, 9], dup_lines, repeats)] + \
        [pa.array(x.astype(np.float64)) for x in ratios]


def with_statistics(df: DataFrame, text: str, into: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with the statistics of column ``text`` in the struct column ``into``."""
    return scan_texts(df, text, into, FIELDS, text_statistics, keep)
