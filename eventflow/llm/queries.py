"""Named jobs over the corpus tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import boosted_quality, rule_ensemble, source_mixing
from eventflow.llm.hard_negatives import mine_hard_negatives
from eventflow.llm.lexical_search import rank_texts
from eventflow.llm.ngram_join import similar_texts
from eventflow.llm.passage_dedup import remove_repeats
from eventflow.llm.piece_lattice import PieceModel, decode_pieces, encode_pieces
from eventflow.llm.sharding import interleave
from eventflow.llm.statistics import with_statistics
from eventflow.llm.token_counts import count_tokens
from eventflow.llm.url_rules import judge_urls, rules_table
from eventflow.llm.vector_dedup import near_vectors
from eventflow.llm.warc import assemble_captures, read_archive, resolve_revisits, write_archive
from eventflow.session import materialize, new_work_dir
from eventflow.sources.tables import read_table

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Shares of the expected tokens that each kind of text should have.
TARGETS = {"clean": 0.90, "rough": 0.05, "toxic": 0.05}
#: Clean text is read so many times on average.
EPOCHS = 1.1


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a sampled, reproducible sequence of pieces, and whether it decodes to the same text."""
    model = PieceModel.from_file(tokenizer_path("piece_bpe_32k.model"))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_pieces(documents, "doc_id", "text", model, "pieces")
    return coded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces",
                        F.col("text").eqNullSafe(decode_pieces(F.col("pieces"), model, documents)).alias("lossless"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles, directly or through others."""
    found = similar_texts(read_table(spark, folder, "documents"), "doc_id", "text", width=4, percent=85)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by sparse rules, learned without a fifth of the documents, which stay for testing."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    described = materialize(with_statistics(documents, "text", "statistics", ["doc_id"]))
    known = rule_ensemble.labelled_statistics(described, read_table(spark, folder, "labels"), "doc_id", "quality")
    rules = rule_ensemble.fit_rules(known.where(~held_out), "statistics", "label")
    return described.select("doc_id", held_out.alias("held_out"), rules.score("statistics").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back, and say where each page's payload is stored."""
    path = f"{new_work_dir(spark, 'archive')}/warc"
    write_archive(read_table(spark, folder, "pages"), "page_id", "url", "html", "2026-03-02T00:00:00Z", path)
    captures = resolve_revisits(assemble_captures(read_archive(spark, path)))
    return captures.select(F.expr("try_cast(key as long)").alias("page_id"), "payload_bytes", "payload_digest",
                           F.col("kind").alias("record_type"), "refers_to")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal counts that each hold the sources in the same shares."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(slim, "source", ["doc_id", "text_crc32"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def domain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that clean, rough and toxic text meet their target shares of tokens."""
    documents = read_table(spark, folder, "documents")
    classifier = source_mixing.fit_domains(documents, text_kinds(read_table(spark, folder, "labels")), "doc_id", "text", "kind")
    described = materialize(classifier.describe(documents.select("doc_id", "text"), "text").drop("text"))
    rates = source_mixing.fit_rates(described, [TARGETS[d] for d in classifier.domains], EPOCHS)
    posterior = F.create_map(*(x for k, d in enumerate(classifier.domains) for x in (F.lit(d), F.col("_posterior")[k]))).cast("map<string,double>")
    return described.select("doc_id", F.col("_tokens").cast("long").alias("n_words"), posterior.alias("posterior"), rates.column().alias("rate"))


def text_kinds(labels: DataFrame) -> DataFrame:
    """The marks of ``labels`` as one of the kinds that ``TARGETS`` names; rows without a mark have none."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", kind.alias("kind"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every whole document, and whether a context of 512 is too short for it."""
    documents = read_table(spark, folder, "documents").withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    return count_tokens(documents, "text", tokenizer_path("byte_bpe_50k.json"), "n_tokens", ["doc_id", "n_bytes"]) \
        .withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the first of each group is kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 0.9)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, "url", rules_table(spark, URL_RULES), "judged").select("page_id", "judged.*")


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether the fixed rules and the boosted trees keep it."""
    described = materialize(with_statistics(read_table(spark, folder, "documents"), "text", "statistics", ["doc_id"]))
    known = rule_ensemble.labelled_statistics(described, read_table(spark, folder, "labels"), "doc_id", "quality")
    score = boosted_quality.model_score(boosted_quality.fit_quality(known, "statistics", "doc_id"), "statistics")
    return described.withColumn("score", score).select(
        "doc_id", *(f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        boosted_quality.base_failed("statistics").alias("base_failed"), boosted_quality.kept("statistics", F.col("score")).alias("kept"), "score")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near embeddings of other labels for a fiftieth of the rows and the positives of each; a seventh of the labels moves on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").withColumn("label", label)
    return mine_hard_negatives(rows, "vec_id", "embedding", "label", F.col("vec_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked or related text."""
    found = rank_texts(read_table(spark, folder, "documents"), "doc_id", "text", read_table(spark, folder, "benchmark"), "item_id", "text")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that also stand elsewhere."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    cleaned = remove_repeats(documents.withColumn("n_bytes", size), "doc_id", "text", 400)
    return cleaned.select("doc_id", "n_bytes", "cleaned.n_removed", F.size("cleaned.spans").cast("long").alias("n_spans"),
                          F.sha2("cleaned.kept", 256).alias("kept_sha256"))
