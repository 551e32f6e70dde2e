"""N-gram Jaccard join: groups of texts whose sets of word n-grams overlap enough.

The product of the document by n-gram matrix with its transpose counts the
n-grams that two texts share. Only blocks of it that can hold a link are
computed: texts meet when they share one of the rarest n-grams of both, in a
number that their sizes bound, and pairs below the bound are discarded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eventflow.llm.components import connected_components
from eventflow.llm.ranking import with_rank
from eventflow.llm.textscan import Texts, chunks, mix64, powers, scan_texts
from eventflow.session import passing, ship_package, store

#: Cells of the tables that estimate how frequent an n-gram or a word is.
GRAM_CELLS, WORD_CELLS = 1 << 20, 1 << 17
#: Parts of these tables that are summed on their own, so the driver receives the sums only.
SLICES = 72
#: An n-gram that more texts have among their rarest joins them in one candidate group, without a look at each pair.
FEW = 32
#: Up to so many rows of keys and block numbers are broadcast, so that texts need not move; beyond, the join shuffles.
MAX_BROADCAST = 500_000
#: Bits that say which of more keys are wanted, by their hashes; 16 MB, whatever the number of keys.
KEY_BITS = 1 << 27
#: N-grams in a block of the matrix; a text counts as if it had ``LEAST_SIZE`` at least, so a block has 1024 texts at most.
LEAST_SIZE = 512
BLOCK = 1024 * LEAST_SIZE


def text_sets(texts: Texts, width: int, word_levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and summed word level of each distinct n-gram, sorted by text and hash.

    A text of fewer words has its whole sequence as its one n-gram.
    """
    words = texts.word_hashes(fold_case=True)
    at, grams = texts.windows(words, width)
    level = np.zeros(len(words), dtype=np.int64) if word_levels is None else word_levels[cell_of(words, WORD_CELLS)]
    docs, found, levels = [texts.doc[at]], [grams], [sum(level[at + k] for k in range(width))]
    for n in range(1, width):
        short = np.flatnonzero(texts.n_words == n)
        total, low = np.full(len(short), n, dtype=np.uint64), np.zeros(len(short), dtype=np.int64)
        for k in range(n):
            total += words[texts.first[short] + k] * powers(width)[k]
            low += level[texts.first[short] + k]
        docs.append(short)
        found.append(mix64(total))
        levels.append(low)
    doc, gram, level = np.concatenate(docs), np.concatenate(found), np.concatenate(levels)
    order = np.lexsort((gram, doc))
    doc, gram, level = doc[order], gram[order], level[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1])
    return doc[new], gram[new], level[new]


def cell_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes % np.uint64(cells)).astype(np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def set_hashes(gram: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for the set of each text, 0 for an empty one."""
    sums, some = np.zeros(len(sizes), dtype=np.uint64), sizes > 0
    if len(gram):
        sums[some] = mix64(np.add.reduceat(mix64(gram), (np.cumsum(sizes) - sizes)[some]))
    return sums.view(np.int64)


def cell_counts(df: DataFrame, text: str, width: int) -> np.ndarray:
    """Occurrences of words, and texts with n-grams, by the cell of their hashes, over all texts; those of words come first."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = np.zeros(WORD_CELLS, dtype=np.int64), np.zeros(GRAM_CELLS, dtype=np.int64)
        for batch in batches:
            for _, _, texts in chunks(batch.column(0)):
                np.add.at(words, cell_of(texts.word_hashes(fold_case=True), WORD_CELLS), 1)
                np.add.at(grams, cell_of(text_sets(texts, width)[1], GRAM_CELLS), 1)
        parts = [zlib.compress(p.tobytes(), 1) for p in np.split(np.concatenate([words, grams]), SLICES)]  # few texts leave most cells at 0
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts)], names=["part", "cells"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(cells.as_buffer()), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([zlib.compress(c.tobytes(), 1) for c in sums.values()], pa.binary())], names=["part", "cells"])

    fields = "part int, cells binary"
    total = np.zeros((SLICES, (WORD_CELLS + GRAM_CELLS) // SLICES), dtype=np.int64)
    for row in df.select(text).mapInArrow(count, fields).repartition(8, "part").mapInArrow(add_up, fields).collect():
        total[row.part] = np.frombuffer(zlib.decompress(row.cells), dtype=np.int64)
    return total.ravel()


def rarity_levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Levels to order n-grams by, in quarters of a power of two: of words, of n-grams, and what to add for words.

    A word's level is the log of its share. The sum over an n-gram, plus the
    log of all words, says how often chance brings its words together. An
    n-gram's own level is the log of what its cell holds beyond an even spread,
    so passages that many texts share count as frequent whatever their words.
    """
    words, grams = counts[:WORD_CELLS], counts[WORD_CELLS:]
    total, even = max(int(words.sum()), 1), grams.mean()
    words = np.round(4 * np.log2(np.maximum(words, 1) / total)).astype(np.int64)
    beyond = grams - even - 3 * np.sqrt(even)
    grams = np.where(beyond > 1, np.round(4 * np.log2(np.maximum(beyond, 1))), -1000).astype(np.int64)
    return words.astype(np.int16), grams.astype(np.int16), round(4 * np.log2(total))


def describe_sets(df: DataFrame, text: str, into: str, width: int, percent: int, counts: np.ndarray, keep: list[str]) -> DataFrame:
    """Adds the size of each text's set, its hash and its rarest n-grams.

    Two sets of which ``percent`` of the union is shared have a rare n-gram in
    common: of n n-grams, all but ``percent`` of n and one more, in an order
    that is the same for all texts. Here frequent n-grams come last.
    """
    shared = df.sparkSession.sparkContext.broadcast(rarity_levels(counts))

    def scan(texts: Texts) -> list[pa.Array]:
        words, grams, total = shared.value
        doc, gram, level = text_sets(texts, width, words)
        sizes = texts.per_text(doc)
        starts = np.cumsum(sizes) - sizes
        level = np.clip(np.maximum(level + total, grams[cell_of(gram, GRAM_CELLS)]) // 2 + 64, 0, 127).astype(np.uint64)
        ranked = level << np.uint64(56) | gram >> np.uint64(8)  # never negative as a long
        ranked = ranked[np.lexsort((ranked, doc))]
        rare = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
        place = np.arange(len(doc)) - np.repeat(starts, sizes)
        return [pa.array(sizes), pa.array(set_hashes(gram, sizes)), lists(ranked[place < np.repeat(rare, sizes)], rare)]

    fields = StructType([StructField("size", LongType()), StructField("hash", LongType()), StructField("rare", ArrayType(LongType()))])
    return scan_texts(df, text, into, fields, scan, keep)


def block_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts of a block that similar pairs connect, one fewer than each group has texts."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    by_column = np.argsort(column, kind="stable")
    first = np.searchsorted(column[by_column], np.arange(column.max() + 2))
    row_of = row[by_column]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, out = np.arange(len(sets)), []
    for i in range(len(sets)):
        own = column[starts[i]:starts[i + 1]]
        counts = first[own + 1] - first[own]
        if counts.sum() == len(own):
            continue
        at = np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
        overlap = np.bincount(row_of[at], minlength=len(sets))
        similar = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        for j in np.flatnonzero(similar & (group != group[i])):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((int(ids[i]), int(ids[j])))
    return out


def similar_texts(df: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """For each row its ``key``, ``size`` (distinct n-grams), ``set_hash`` and ``component``.

    Words are lower-cased in A-Z. Two texts link when at least ``percent`` of
    the union of their n-grams is shared; the component is the smallest key that
    links reach, the row's own included. A text without words (or null) links
    with nothing; rows with a null key have a null component and link nothing.

    Texts with equal sets count as one. The others meet in candidate groups,
    the components of texts that share enough rare n-grams, formed anew by what is
    rare among the candidates alone. Groups that stay above ``BLOCK`` n-grams are cut
    into blocks by size, and each pair of blocks whose sizes are near enough is
    one product. No pair leaves its block unless it joins groups.
    """
    spark = df.sparkSession
    slim = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = describe_sets(slim, "text", "set", width, percent, cell_counts(slim, "text", width), ["key"])
    with passing(described.select("key", "set.*")) as full:
        rows = store(full.drop("rare"))
        worded = full.where("size > 0 and key is not null")
        with passing(worded.groupBy("hash", "size").agg(F.min(F.struct("key", "rare")).alias("of"))
                           .select("hash", F.col("of.key").alias("key"), "size", F.col("of.rare").alias("rare"))) as whole:
            classes = store(whole.drop("rare"))
            candidates = candidate_groups(whole, percent)
    # From here on only the texts that may link are read, one of each class.
    near = store(texts_of(slim, candidates).withColumn("copy", F.xxhash64("text")).dropDuplicates(["key", "copy"]).drop("copy"))
    links = candidate_links(near, split_groups(near, candidates, width, percent), width, percent)
    joined = connected_components(links).select(F.col("node").alias("hash"), "component")
    least = classes.select("hash", "size", "key").join(joined, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    smallest = least.groupBy("component").agg(F.min("key").alias("least"))
    found = least.join(smallest, "component").select("hash", "size", "least")
    return rows.join(found, ["hash", "size"], "left").select(
        F.col("key").alias(key), "size", F.col("hash").alias("set_hash"), F.coalesce("least", "key").alias("component"))


def candidate_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between set hashes whose components hold every pair that can link.

    Where few texts share a rare n-gram, their pairs are counted, and a pair
    stays only if the shared rare n-grams plus all that may follow them reach
    the overlap that the two sizes ask for. Where many do, all are tied to one.
    """
    postings = classes.select("hash", F.explode("rare").alias("gram"))
    # Counted and written first, so that a frequent n-gram can be split between the tasks of the join.
    shared = store(postings.groupBy("gram").agg(F.min("hash").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = store(postings.join(shared, "gram"))
    many = met.where((F.col("n") > FEW) & (F.col("hash") != F.col("first"))).select(F.col("first").alias("a"), F.col("hash").alias("b"))
    few = met.where(F.col("n") <= FEW).join(classes.select("hash", "size", F.element_at("rare", -1).alias("last")), "hash")
    # Like texts share most n-grams and so their first text; dealt by that, a pair is counted before it moves.
    groups = few.repartition("first").groupBy("first", "gram").agg(F.collect_list(F.struct("hash", "size", "last")).alias("texts"))
    both = groups.select(F.explode("texts").alias("a"), "texts").select("a", F.explode("texts").alias("b"))
    rest = F.expr(f"({percent} * if(last_a <= last_b, size_a, size_b) + 99) div 100 - 1")
    pairs = both.select(*(F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("hash", "size", "last"))) \
        .where(f"hash_a < hash_b and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)") \
        .groupBy("hash_a", "hash_b", "size_a", "size_b", "last_a", "last_b").agg(F.count(F.lit(1)).alias("shared")) \
        .where((F.col("shared") + rest) * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b")))
    return many.unionByName(pairs.select(F.col("hash_a").alias("a"), F.col("hash_b").alias("b"))).distinct()


def candidate_groups(classes: DataFrame, percent: int) -> DataFrame:
    """The texts that may link with another (hash, group, key, size); all that may link are in one group."""
    groups = connected_components(candidate_pairs(classes, percent)).select(F.col("node").alias("hash"), F.col("component").alias("group"))
    return store(groups.join(classes.select("hash", "key", "size"), "hash"))


def texts_of(df: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``df`` whose keys are in ``groups``.

    Where the keys are too many to broadcast, a bit for the hash of each is, so
    that texts which are not wanted do not move, but for a few.
    """
    keys = groups.select("key").distinct()
    if groups.count() <= MAX_BROADCAST:
        return df.join(F.broadcast(keys), "key")
    slot = F.pmod(F.xxhash64("key"), F.lit(KEY_BITS))
    bits = keys.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("place")) \
        .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    wanted = (F.bitmap_bucket_number(slot) == F.col("bucket")) & (F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1)
    return df.join(F.broadcast(bits), wanted, "left_semi").join(keys, "key")


def weight() -> Column:
    """What a text takes up of a block."""
    return F.greatest("size", F.lit(LEAST_SIZE))


def split_groups(df: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """``groups`` of the texts ``df`` formed anew, and those above ``BLOCK`` again for as long as that frees a tenth of their texts.

    An n-gram that is rare among all texts can be frequent among candidates and
    hold them together. Any order of n-grams finds every link, so candidates are
    ordered by their own counts, which puts such n-grams last.
    """
    settled, crowded, before = groups.limit(0), groups, None
    n = crowded.count()
    while n and (before is None or 10 * n <= 9 * before):
        texts = df if before is None else store(texts_of(df, crowded))
        described = describe_sets(texts, "text", "set", width, percent, cell_counts(texts, "text", width), ["key"])
        with passing(described.select("key", "set.*").join(crowded.select("key", "hash"), ["key", "hash"]).dropDuplicates(["hash"])) as classes:
            formed = candidate_groups(classes, percent)
        large = formed.groupBy("group").agg(F.sum(weight()).alias("weight")).where(F.col("weight") > BLOCK).select("group")
        settled = settled.unionByName(formed.join(large, "group", "left_anti"))
        crowded, before = store(formed.join(large, "group")), n
        n = crowded.count()
    return store(settled.unionByName(crowded))


def candidate_links(df: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between set hashes, from the block products of the candidate ``groups`` (hash, group, key, size)."""
    sizes = groups.groupBy("group").agg(F.sum(weight()).alias("weight"))
    small = sizes.where(F.col("weight") <= BLOCK)
    bins = max(1, -(-(small.agg(F.sum("weight")).first()[0] or 0) // BLOCK))
    packed = groups.join(small, "group").select("hash", "key", F.pmod(F.xxhash64("group"), F.lit(bins)).alias("group"), F.lit(-1).alias("block"))
    cut, pairs = size_blocks(groups.join(sizes.where(F.col("weight") > BLOCK), "group"), percent)
    placed = store(packed.unionByName(cut))
    placed = F.broadcast(placed) if placed.count() <= MAX_BROADCAST else placed

    def sets(texts: Texts) -> list[pa.Array]:
        doc, gram, _ = text_sets(texts, width)
        sizes = texts.per_text(doc)
        return [pa.array(set_hashes(gram, sizes)), lists(gram, sizes)]

    fields = StructType([StructField("hash", LongType()), StructField("grams", ArrayType(LongType()))])
    # Texts are smaller than their sets, so they are placed first. A key can have other texts, too.
    own = scan_texts(df.join(placed, "key"), "text", "set", fields, sets, ["hash", "group", "block"]) \
        .where("set.hash = hash").select("hash", "group", "block", "set.grams")

    def product(block: pd.DataFrame) -> pd.DataFrame:
        found = block_links(block["hash"].to_numpy(), [np.asarray(s).view(np.uint64) for s in block["grams"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # A block of small groups (-1) is in no pair of blocks, but a product of its own.
    return own.join(pairs, ["group", "block"], "left") \
        .groupBy("group", "i", "j").applyInPandas(product, "a long, b long")


def size_blocks(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The members of large groups with a block of like size each, and the pairs (i, j) of blocks that each block takes part in."""
    ranked = store(with_rank(members.select("group", "hash", "key", "size"), [F.col("size"), F.col("hash")], "rank", within="group")
                   .withColumn("block", F.floor(F.col("rank") * weight() * 2 / BLOCK).cast("int")))
    bounds = ranked.groupBy("group", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    other = bounds.select(F.col("group").alias("g"), F.col("block").alias("j"), F.col("low").alias("from"))
    pairs = bounds.join(other, (F.col("group") == F.col("g")) & (F.col("block") <= F.col("j")) &
                        (F.col("from") * percent <= F.col("high") * 100)).select("group", F.col("block").alias("i"), "j")
    sides = pairs.select("group", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return ranked.select("hash", "key", "group", "block"), store(sides)
