"""Token counts of whole texts by looking up pre-tokens where the texts are.

A byte-level BPE encodes every pre-token alone, so a text's count is the sum
over its pre-tokens. Lengths come from two tiers: a broadcast table of the
pre-tokens that the vocabulary itself holds (the frequent ones; its size is
bounded by the vocabulary) and each worker's own bounded cache, filled by
encoding what the table lacks. No pre-token is shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from eventflow.session import ship_package

#: Contractions, letters, digits and other marks, each with the space before them, and white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker's cache starts anew beyond so many pre-tokens.
MAX_CACHED = 1_000_000
_WORKER: dict[str, "TokenLengths"] = {}


class TokenLengths(dict):
    """Pre-token -> number of tokens; looks up the frequent ones and encodes each other one once."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, pre_token: str) -> int:
        if len(self) > MAX_CACHED + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[pre_token] = n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        return n

    def of(self, text: str) -> int:
        if any(a in text for a in self.added):  # an added token cuts the text before pre-tokens do
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


def frequent_lengths(definition: str) -> dict[str, int]:
    """Lengths of the vocabulary's entries that are one whole pre-token."""
    tokenizer = Tokenizer.from_str(definition)
    words = {tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))}
    whole = [w for w in words if w and "�" not in w and PRE_TOKEN.findall(w) == [w]]
    return {w: len(e.ids) for w, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False), strict=True)}


def count_tokens(df: DataFrame, text: str, tokenizer_file: str, into: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) with the number of tokens of column ``text`` in ``into`` (null text: 0).

    ``tokenizer_file`` is a tokenizers JSON file with a byte-level BPE; the
    driver reads it and broadcasts what it says. Added tokens inside a text
    count as the library counts them; none is put around it.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    said, digest = json.loads(definition), hashlib.sha256(definition.encode()).hexdigest()
    splitter = said["pre_tokenizer"] or {}
    if said["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
        raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))
    keep = df.columns if keep is None else keep
    carried = [c for c in keep if c != text] + [text]
    order = [carried.index(c) for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if digest not in _WORKER:
            _WORKER.clear()
            _WORKER[digest] = TokenLengths(*shared.value)
        lengths = _WORKER[digest]
        for batch in batches:
            column = batch.column(len(carried) - 1)
            counts = pa.array([lengths.of(t.as_py() or "") for t in column], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in order), counts], names=[*keep, into])

    schema = StructType([*(df.schema[c] for c in keep), StructField(into, LongType())])
    return df.select(*(f"`{c}`" for c in carried)).mapInArrow(run, schema)
