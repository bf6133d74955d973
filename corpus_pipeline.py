"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs`` and only drop rows or lines.
:func:`run` stores each stage's result in the shared folder, and the next one
starts from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import decontamination, line_dedup, near_dedup, packing, quality, queries, tokens
from tradelens.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = queries.read(spark, tables_dir, "labels").withColumnRenamed("quality", "label")
    rejected = quality.score_quality(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its pages."""
    cleaned = line_dedup.drop_boilerplate(docs)
    size = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_per_group(docs).select(docs.columns)


def drop_test_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain items of the test set."""
    leaks = decontamination.contaminated(docs, queries.read(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and lay them into training sequences."""
    return packing.pack_documents(docs, tokens.tokenizer_path())


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", drop_boilerplate_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_test_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
