"""Sampled SentencePiece segmentations that a row's key reproduces, and lossless decoding.

The pieces that match a text form a lattice. A forward pass sums the
probabilities of all ways to reach each character; a backward pass draws one
path, so each segmentation comes up as often as its pieces say. No piece spans
the space before a word, so the forward pass runs once per distinct word of a
chunk, and the draws of all words run side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from eventflow.llm.textscan import free_name, mix64, powers, span_hashes
from eventflow.session import ship_package

SPACE, MARK = 0x20, 0x2581  # pieces write a space as the mark
OWN_MARK = 0x110000  # the mark as a character of the text, which only bytes can spell
CHUNK_CHARS = 1 << 16
#: Where a long text can be cut: at the first space before a word.
WORD_START = re.compile("(?<! ) ")
CELLS = 1 << 18
_CHAR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceModel:
    """The pieces of a vocabulary with byte fallback, and their log probabilities."""

    pieces: list[str | None]  # None: not a piece for text
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Read a SentencePiece model. Merge ranks, which BPE models hold as scores, count as Zipf ranks."""
        p = SentencePieceProcessor(model_file=path)
        size = range(p.get_piece_size())
        byte_ids = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        if not all(p.is_byte(int(i)) for i in byte_ids):
            raise ValueError("the model has no byte fallback, so it cannot spell every text")
        plain = [not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)) for i in size]
        scores = np.array([p.get_score(i) for i in size], dtype=np.float64)
        if (scores == np.round(scores)).all():
            scores = -np.log(10 - scores)
        return cls([p.id_to_piece(i) if ok else None for i, ok in zip(size, plain, strict=True)], scores, byte_ids)

    @cached_property
    def longest(self) -> int:
        return max(len(s) for s in self.pieces if s)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """A hash table of the pieces: hashes by cell, their ids, where each cell starts, the most pieces in a cell."""
        ids = np.array([i for i, s in enumerate(self.pieces) if s], dtype=np.int32)
        chars = np.frombuffer("".join(self.pieces[i] for i in ids).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(self.pieces[i]) for i in ids])
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(chars)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(char_values(chars) * powers(self.longest)[place], starts)
        order = np.argsort(cells(hashes), kind="stable")
        held = np.bincount(cells(hashes).astype(np.int64), minlength=CELLS)
        first = (np.cumsum(held) - held).astype(np.int32)
        first[held == 0] = len(ids)
        pad = np.zeros(int(held.max()), dtype=np.uint64)
        return np.concatenate([hashes[order], pad]), np.concatenate([ids[order], pad.astype(np.int32)]), first, int(held.max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their ids."""
        known, ids, first, most = self.table
        at = first[cells(hashes)]
        some = np.flatnonzero(at < len(ids) - most)
        at, wanted = at[some], hashes[some]
        hit = known[at] == wanted
        for k in range(1, most):
            again = ~hit & (known[at + k] == wanted)
            at[again] += k
            hit |= again
        return some[hit], ids[at[hit]]

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the ids stand for in a text, as bytes one after another, and start and length of each."""
        out = [(s or "").replace("▁", " ").encode() for s in self.pieces]
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        lengths = np.array([len(b) for b in out])
        return np.frombuffer(b"".join(out), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and where each starts; text i has the pieces ``ids[bounds[i]:bounds[i + 1]]``."""
        spelled, starts, lengths = self.spelled
        start, length = starts[ids], lengths[ids]
        first = bounds[:-1][np.diff(bounds) > 0]  # its space stands for the start of the text
        start[first] += 1
        length[first] -= 1
        ends = np.concatenate([[0], np.cumsum(length)])
        return spelled[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)], ends[bounds]


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _CHAR) >> np.uint64(46)


def char_values(chars: np.ndarray) -> np.ndarray:
    return mix64((chars.astype(np.uint64) + np.uint64(1)) * _CHAR)


@dataclass
class Lattice:
    """All pieces that match, by the character they end at.

    Those of a character start at ``first`` of it and go from short to long;
    ``bound`` adds up their chances, to 1 at the last. Where a character is no piece, id -1 stands for it.
    """

    first: np.ndarray
    bound: np.ndarray
    length: np.ndarray
    ids: np.ndarray


def matches(model: PieceModel, chars: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last character, length and id of every piece that lies in one word."""
    values, power = char_values(chars), powers(model.longest)
    total = np.zeros(len(chars), dtype=np.uint64)
    found = []
    inside = np.arange(len(chars))  # where a piece of k + 1 characters may end
    for k in range(min(model.longest, int(place.max()) + 1)):
        inside = inside[place[inside] >= k]
        total = total[:len(chars) - k] + values[k:] * power[k]
        hit, ids = model.find(total[inside - k])
        found.append((inside[hit], np.full(len(hit), k + 1), ids))
        if not k:
            lone = np.ones(len(chars), dtype=bool)
            lone[inside[hit]] = False
            lone = np.flatnonzero(lone)
            found.append((lone, np.ones(len(lone), dtype=np.int64), np.full(len(lone), -1, dtype=np.int32)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def lattice(model: PieceModel, chars: np.ndarray, place: np.ndarray, spread: float) -> Lattice:
    """The lattice of some words; ``place`` is each character's position in its word.

    ``spread`` of 1 takes the pieces' probabilities as they are; lower values even them out.
    """
    end, length, ids = matches(model, chars, place)
    by_place = np.argsort(place, kind="stable")  # all first characters, then all second ones, ...
    node = np.empty(len(chars), dtype=np.int64)
    node[by_place] = np.arange(len(chars))
    order = np.argsort(node[end] * (model.longest + 1) + length)
    end, length, ids = end[order], length[order], ids[order]
    weight = spread * np.where(ids < 0, model.scores.min(), model.scores[ids])
    first = np.concatenate([[0], np.cumsum(np.bincount(node[end], minlength=len(chars)))])
    cuts = np.searchsorted(place[by_place], np.arange(place.max() + 2))
    reach = np.zeros(len(chars) + 1)  # log of the summed chances to reach the character; the last is a word's start
    before = np.where(place[end] >= length, end - length, len(chars))
    bound = np.empty(len(end))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        edges, starts = slice(first[low], first[high]), first[low:high] - first[low]
        ways = weight[edges] + reach[before[edges]]
        top = np.maximum.reduceat(ways, starts)
        times = np.diff(starts, append=len(ways))
        ways = np.exp(ways - np.repeat(top, times))
        whole = np.add.reduceat(ways, starts)
        reach[by_place[low:high]] = top + np.log(whole)
        bound[edges] = ways / np.repeat(whole, times)
    sums = np.concatenate([[0.0], np.cumsum(bound)])
    bound = np.minimum(sums[1:] - np.repeat(sums[first[:-1]], np.diff(first)), 1.0)
    bound[first[1:] - 1] = 1.0
    return Lattice(first[node], bound, length, ids)


def parts_of(text: str) -> Iterator[tuple[int, str]]:
    """The text after a space, cut before words into parts of about ``CHUNK_CHARS``, each with its place."""
    text, low = " " + text if text else "", 0
    while low < len(text):
        cut = WORD_START.search(text, low + CHUNK_CHARS) if len(text) > low + CHUNK_CHARS else None
        high = cut.start() if cut else len(text)
        yield low, text[low:high]
        low = high


def sample_pieces(model: PieceModel, parts: list[str], places: np.ndarray, keys: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts one after another, and how many each has. The keys and places of the parts seed the draws."""
    lengths = np.array([len(t) for t in parts], dtype=np.int64)
    chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    if not len(chars):
        return np.zeros(0, dtype=np.int32), lengths
    chars[chars == MARK] = OWN_MARK
    chars[chars == SPACE] = MARK
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    starts = chars == MARK
    starts[1:] &= chars[:-1] != MARK
    starts[bounds[:-1][lengths > 0]] = True
    starts = np.flatnonzero(starts)
    sizes = np.diff(starts, append=len(chars))
    _, first, word = np.unique(span_hashes(char_values(chars), starts), return_index=True, return_inverse=True)
    word_sizes = sizes[first]
    word_starts = np.concatenate([[0], np.cumsum(word_sizes)[:-1]])
    place = np.arange(word_sizes.sum()) - np.repeat(word_starts, word_sizes)
    ways = lattice(model, chars[place + np.repeat(starts[first], word_sizes)], place, spread)

    text = np.searchsorted(bounds, starts, side="right") - 1
    at, end = word_starts[word] + sizes - 1, starts + sizes - 1
    base, seed = word_starts[word], mix64(keys.astype(np.int64).view(np.uint64)[text] + np.uint64(1))
    drawn = np.full(len(chars), -2, dtype=np.int32)
    while len(at):
        draw = mix64(seed ^ mix64((end - bounds[text] + places[text]).astype(np.uint64) * _CHAR)) >> np.uint64(11)
        piece, draw = ways.first[at], draw * 2.0 ** -53
        beyond = np.flatnonzero(ways.bound[piece] <= draw)
        while len(beyond):
            piece[beyond] += 1
            beyond = beyond[ways.bound[piece[beyond]] <= draw[beyond]]
        length = ways.length[piece]
        drawn[end - length + 1] = ways.ids[piece]
        at, end = at - length, end - length
        go = at >= base
        at, end, base, seed, text = at[go], end[go], base[go], seed[go], text[go]
    return spell(model, chars, drawn, bounds)


def spell(model: PieceModel, chars: np.ndarray, drawn: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no piece (-1) by their bytes, and drop those inside a piece (-2)."""
    times = (drawn > -2).astype(np.int64)
    lost = np.flatnonzero(drawn == -1)
    kinds, which = np.unique(chars[lost], return_inverse=True)
    spelled = [("▁" if c == OWN_MARK else chr(c)).encode("utf-8", "surrogateescape") for c in kinds.tolist()]
    times[lost] = np.array([len(b) for b in spelled], dtype=np.int64)[which] if len(lost) else 0
    ends = np.concatenate([[0], np.cumsum(times)])
    out = np.repeat(drawn, times)
    for k, b in enumerate(spelled):
        at = ends[lost[which == k]]
        for j, byte in enumerate(b):
            out[at + j] = model.byte_ids[byte]
    return out, np.diff(ends[bounds])


def encode_pieces(df: DataFrame, key: str, text: str, model: PieceModel, into: str, spread: float = 1.0) -> DataFrame:
    """``df`` with a sampled segmentation of ``text`` as an array of piece ids in ``into``.

    The same key and text always give the same ids, however the rows lie. An
    empty text has no pieces, a null text a null array; a null key counts as one key.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, seeds = batch.column(len(names)), batch.column(len(names) + 1).to_numpy(zero_copy_only=False)
            counts, low, held, parts, found = np.zeros(len(column), dtype=np.int64), 0, 0, [], []
            for i, value in enumerate(column):
                for place, part in parts_of((value.as_py() or b"").decode("utf-8", "surrogateescape")):
                    parts.append((i, place, part))
                    held += len(part)
                    if held >= CHUNK_CHARS:
                        found.append(encode(parts, seeds, counts))
                        held, parts = 0, []
                if i == len(column) - 1 or found and not parts:
                    found.append(encode(parts, seeds, counts))
                    ends = pa.array(np.concatenate([[0], np.cumsum(counts[low:i + 1])]).astype(np.int32))
                    own = batch.slice(low, i + 1 - low)
                    pieces = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()), mask=own.column(len(names)).is_null())
                    yield pa.RecordBatch.from_arrays([*own.columns[:len(names)], pieces], names=[*names, into])
                    low, held, parts, found = i + 1, 0, [], []

    def encode(parts: list[tuple[int, int, str]], seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rows, places = (np.array([p[k] for p in parts], dtype=np.int64) for k in (0, 1))
        ids, n = sample_pieces(shared.value, [p[2] for p in parts], places, seeds[rows], spread)
        np.add.at(counts, rows, n)
        return ids

    schema = StructType([*df.schema.fields, StructField(into, ArrayType(IntegerType()))])
    seed, spelled = free_name(df, "seed"), free_name(df, "spelled")
    return df.select("*", F.col(text).cast("binary").alias(spelled), F.xxhash64(key).alias(seed)).mapInArrow(run, schema)


def decode_pieces(pieces: Column, model: PieceModel, df: DataFrame) -> Column:
    """The text that an array of piece ids spells, byte for byte; ``df`` names the session."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        out, low = [pa.array([], pa.binary())], 0
        bounds = ids.offsets.to_numpy().astype(np.int64)
        while low < len(ids):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK_CHARS, side="right")) - 1)
            part = ids.values[bounds[low]:bounds[high]].to_numpy(zero_copy_only=False)
            data, starts = shared.value.decode(part, bounds[low:high + 1] - bounds[low])
            known = pa.array(ids[low:high].is_valid().to_numpy(zero_copy_only=False))
            out.append(pa.Array.from_buffers(pa.binary(), high - low, [known.buffers()[1], pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]))
            low = high
        return pa.concat_arrays(out)

    return decode(pieces).cast("string")
