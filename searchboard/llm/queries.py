"""Corpus queries over a data folder: each reads its table and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchboard.llm import best_fit, curriculum, hilbert_shards, jaccard_join, katz, language_kernel, licence_scan, token_alignment, url_filter, voronoi_knn
from searchboard.plans.tables import table_path

URL_RULES = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a training mix takes of each document and where it stands in training order, to check it against the sources' targets and schedules."""
    return curriculum.mix_places(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "times", "places")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, judged by address before their text is fetched."""
    model = url_filter.trained_model(url_filter.labelled_addresses(spark))
    return url_filter.judged(_table(spark, folder, "pages"), URL_RULES, model)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, so that one of each can be kept."""
    return jaccard_join.near_duplicate_classes(_table(spark, folder, "documents"))


def _fold(key: str, folds: int) -> Column:
    """A fixed split of rows into folds by a checksum of their id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of the corpus; unlikely text is often junk."""
    documents = _table(spark, folder, "documents")
    return katz.scored_texts(documents.select("doc_id", "text", (_fold("doc_id", 10) == 0).alias("held_out")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, to inspect what an embedding holds alike."""
    vectors = voronoi_knn.integer_vectors(_table(spark, folder, "embeddings"))
    return voronoi_knn.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in training sequences of equal length, apart from its near duplicates."""
    documents = _table(spark, folder, "documents")
    classes = jaccard_join.near_duplicate_classes(documents.select(jaccard_join.row_key().alias("doc_id"), "text"))
    return best_fit.packed(documents, classes)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels; the rest shows the accuracy."""
    documents = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    languages, weights = language_kernel.fitted(documents.where(~held_out).select("doc_id", "text", "lang"))
    found = language_kernel.identified(documents.select("doc_id", "text"), languages, weights)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that state a licence, so that restricted text can be left out."""
    documents = _table(spark, folder, "documents")
    return licence_scan.scanned(documents, licence_scan.trained(documents))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, from which readers can pick those of a language, source and length."""
    text = F.col("text")
    facts = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "lang", "source", "n_chars")
    placed = hilbert_shards.sharded(facts, ["lang", "source", "n_chars"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve", "lang", "source", "n_chars")


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How two tokenizers align on every document, with a digest of the groups; their files are in TOKENIZER_DIR by default."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    found = token_alignment.aligned_documents(_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model", as_text=False)
    return found.withColumnRenamed("groups", "groups_sha256")
