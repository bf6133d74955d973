"""The corpus operators applied to stored tables.

Each query takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns one row per document, piece, pair or neighbour. Parameters of the
operators keep their defaults. Texts, ids and files stay with the operators;
queries return their checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (decontamination, hamming_search, language_id, line_dedup, near_dedup, packing,
                           quality, quality_rules, sanitize, token_alignment, token_count, token_store, tokens)
from tradelens.llm.storage import new_folder
from tradelens.sources.tables import table_path

UNIGRAM_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text, and the words that would give it away."""
    found = sanitize.sanitize(read(spark, tables_dir, "documents"))
    count = [sanitize.count_label(F.col("entities"), kind).alias(f"n_{kind}") for kind in sanitize.PATTERNS]
    return found.select("doc_id", *count,
                        F.sha2(sanitize.span_list(F.col("entities")), 256).alias("base_sha256"),
                        sanitize.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokens.tokenizer_path())


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors by sign code of every twentieth vector."""
    codes = hamming_search.sign_codes(read(spark, tables_dir, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text; models learn from three of four folds."""
    docs = read(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    models = language_id.fit(docs.where("NOT held_out"))
    return language_id.identify(docs, models, keep=("doc_id", "held_out"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every text's token ids to a token table, read it back and checksum them."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(read(spark, tables_dir, "documents"), tokens.tokenizer_path(), path)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text without the lines that its source repeats on many pages."""
    return line_dedup.drop_boilerplate(read(spark, tables_dir, "documents")).select(
        "doc_id", "text", "dropped_lines")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain test items, copied or edited."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every text under a unigram vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], UNIGRAM_VOCABULARY)
    return token_count.count_tokens(read(spark, tables_dir, "documents"), model)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every text, learned from two of three folds of the labels."""
    labels = read(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    return quality.score_quality(read(spark, tables_dir, "documents"),
                                 labels.withColumnRenamed("quality", "label")).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every text."""
    found = token_alignment.align_tokens(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return found.withColumnRenamed("groups", "groups_sha256")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every text passes the quality rules, with the counts behind them."""
    return quality_rules.judge(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
