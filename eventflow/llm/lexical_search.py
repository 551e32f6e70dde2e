"""Ranked lexical search with an index that is grouped by text length.

How much an occurrence of a term counts depends on the length of its text, by a
whole number, the normaliser. Texts with equal normalisers form a stratum, in
which all postings of a term with one frequency have the same impact. The
greatest impacts of a query's terms bound what a stratum can score: strata are
visited from the highest bound down, until no bound reaches the results so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventflow.llm.textscan import Texts, chunks
from eventflow.session import materialize, ship_package

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = np.full(256, 0x20, dtype=np.uint8)
for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    TERM_BYTES[low:high + 1] = np.arange(low, high + 1)
TERM_BYTES[0x41:0x5B] += 0x20
#: Terms of queries that one pass over the texts looks for; they are sent to every executor.
QUERY_TERMS = 1 << 19
#: Texts, and postings, after which an index is closed and searched.
INDEX_TEXTS, INDEX_POSTINGS = 1 << 14, 1 << 21


def frequencies(texts: Texts, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the sorted hashes ``wanted`` and number of occurrences, for each of these terms in each text."""
    words = texts.word_hashes()
    at = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
    hit = np.flatnonzero(wanted[at] == words) if len(wanted) else at[:0]
    pairs, n = np.unique(texts.doc[hit] * len(wanted) + at[hit], return_counts=True)
    return pairs // max(len(wanted), 1), pairs % max(len(wanted), 1), n


def term_counts(docs: DataFrame, shared: Broadcast, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Texts with a term, all terms in them, and the texts that hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value["wanted"]
        held = np.zeros(len(wanted) + 2, dtype=np.int64)
        for batch in batches:
            for _, _, texts in chunks(batch.column(0), TERM_BYTES):
                held[:-2] += np.bincount(frequencies(texts, wanted)[1], minlength=len(wanted))
                held[-2:] += np.count_nonzero(texts.n_words), texts.n_words.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["place", "n"])

    total = np.zeros(n_terms + 2, dtype=np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).toLocalIterator():
        total[place] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


class StratifiedIndex:
    """Postings of some texts, sorted by term, stratum and frequency."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, norm: np.ndarray, weight: np.ndarray):
        norms, stratum = np.unique(norm, return_inverse=True)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        self.n_docs, self.n_strata = len(norm), len(norms)
        cell = term * len(norms) + stratum[self.doc]
        new_cell = np.append(True, cell[1:] != cell[:-1])[:len(cell)]
        runs = np.flatnonzero(new_cell | np.append(True, tf[1:] != tf[:-1])[:len(cell)])
        impact = weight[term[runs]] * (1_000_000_000 * tf[runs] // (1000 * tf[runs] + 8 * norms[stratum[self.doc[runs]]]))
        self.impact = np.repeat(impact, np.diff(runs, append=len(cell)))
        self.first = np.append(np.flatnonzero(new_cell), len(cell))
        self.stratum = cell[self.first[:-1]] % len(norms) if len(norms) else cell
        self.greatest = self.impact[self.first[1:] - 1]  # impacts rise with the frequency
        self.of_term = np.searchsorted(term[self.first[:-1]], np.arange(len(weight) + 1))
        self.score = np.zeros(self.n_docs, dtype=np.int64)

    def best(self, terms: np.ndarray, k: int, floor: int, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` texts with the highest scores of at least ``floor``, and these; equal ones by ``tie``."""
        cells = spread(self.of_term[terms], self.of_term[terms + 1])
        bound = np.zeros(self.n_strata, dtype=np.int64)
        np.add.at(bound, self.stratum[cells], self.greatest[cells])
        order = np.argsort(-bound, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        visit = place[self.stratum[cells]]
        found, at, step = np.zeros(0, dtype=np.int64), 0, 8
        while at < len(order) and bound[order[at]] >= max(floor, 1):
            stop = min(at + step, int(np.searchsorted(-bound[order], -max(floor, 1), side="right")))
            some = cells[(visit >= at) & (visit < stop)]
            postings = spread(self.first[some], self.first[some + 1])
            docs = self.doc[postings]
            np.add.at(self.score, docs, self.impact[postings])
            new = np.flatnonzero(self.score >= max(floor, 1))
            found = np.concatenate([found, new])
            value = np.concatenate([value, self.score[new]]) if at else self.score[new]
            self.score[docs] = 0
            top = np.lexsort((tie[found], -value))[:k]
            found, value = found[top], value[top]
            if len(found) == k:
                floor = max(floor, int(value[-1]))
            at, step = stop, step * 4
        return (found, value) if at else (found, found)


def rank_texts(df: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 10) -> DataFrame:
    """The ``k`` best texts of ``df`` for each query, as (query, rank, key, score), ranks from 1.

    N texts hold a term, L terms in all. A term that df texts hold weighs
    w = floor(1000 ln((2 N + 2) / (2 df + 1))); in a text with n terms, tf times that
    one, it adds w (10^9 tf div (1000 tf + 8 m)), m = 10 + 90 n N div L. Each term
    of a query counts once. Texts that score 0 are not returned; equal scores
    are ranked by ascending key.

    Null and empty texts hold no term and are never found, nor does a query
    without terms find any. Rows of ``df`` or ``queries`` with a null key take no
    part. Rows that repeat a key are texts of their own; queries that repeat a
    key count as one query with the terms of all.
    """
    spark = df.sparkSession
    ship_package(spark)
    docs = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = queries.where(F.col(query_key).isNotNull()).select(F.col(query_key).alias("query"), F.col(query_text).alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in chunks(batch.column(1), TERM_BYTES):
                own = pa.array(np.repeat(np.arange(low, high), texts.n_words))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), pa.array(texts.word_hashes().view(np.int64))], names=["query", "term"])

    kinds = {"query": asked.schema["query"].dataType, "key": docs.schema["key"].dataType}
    query_terms = materialize(asked.mapInArrow(terms, StructType([StructField("query", kinds["query"]), StructField("term", LongType())])).distinct())
    passes = max(1, -(-query_terms.count() // QUERY_TERMS))
    out = None
    for number in range(passes):
        part = query_terms.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).orderBy("query").toArrow().combine_chunks()
        found = search(docs, part, kinds, k)
        out = found if out is None else out.unionByName(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "key", "score")


def search(docs: DataFrame, query_terms: pa.Table, kinds: dict, k: int) -> DataFrame:
    """(query, key, score) of texts that can be among the ``k`` best, for sorted rows of (query, term)."""
    wanted, place = np.unique(query_terms["term"].to_numpy().view(np.uint64), return_inverse=True)
    coded = pc.dictionary_encode(query_terms["query"].combine_chunks()) if len(query_terms) else pa.array([], pa.int64()).dictionary_encode()
    starts = np.searchsorted(coded.indices.to_numpy(), np.arange(len(coded.dictionary) + 1))
    context = docs.sparkSession.sparkContext
    n_docs, n_all, held = term_counts(docs, context.broadcast({"wanted": wanted}), len(wanted))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], dtype=np.int64)
    shared = context.broadcast({"wanted": wanted, "weight": weight, "queries": coded.dictionary, "terms": np.split(place, starts[1:-1]) if len(place) else []})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        floors = np.zeros(len(asked["terms"]), dtype=np.int64)
        keys, parts, size, postings = [], [], 0, 0

        def close() -> pa.RecordBatch:
            doc, term, tf, norm = (np.concatenate(x) for x in zip(*parts))
            all_keys = pa.concat_arrays(keys)
            tie = pc.rank(all_keys, tiebreaker="dense").to_numpy()
            index = StratifiedIndex(doc, term, tf, norm, asked["weight"])
            texts, scores, of = [], [], []
            for number, terms in enumerate(asked["terms"]):
                at, score = index.best(terms, k, int(floors[number]), tie)
                if len(at) == k:
                    floors[number] = max(floors[number], score[-1])
                texts.append(at)
                scores.append(score)
                of.append(np.full(len(at), number))
            return pa.RecordBatch.from_arrays([asked["queries"].take(pa.array(np.concatenate(of))), all_keys.take(pa.array(np.concatenate(texts))),
                                               pa.array(np.concatenate(scores))], names=["query", "key", "score"])

        for batch in batches if len(floors) else ():
            for low, high, texts in chunks(batch.column(1), TERM_BYTES):
                doc, term, tf = frequencies(texts, asked["wanted"])
                parts.append((doc + size, term, tf, 10 + 90 * texts.n_words * n_docs // max(n_all, 1)))
                keys.append(batch.column(0).slice(low, high - low))
                size, postings = size + high - low, postings + len(doc)
                if size >= INDEX_TEXTS or postings >= INDEX_POSTINGS:
                    yield close()
                    keys, parts, size, postings = [], [], 0, 0
        if parts:
            yield close()

    fields = [StructField("query", kinds["query"]), StructField("key", kinds["key"]), StructField("score", LongType())]
    return docs.mapInArrow(run, StructType(fields))
