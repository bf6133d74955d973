"""Readers for the stored tables, conformed to the analysis schema.

Every reader takes a path (a Parquet file or a folder of Parquet files, which
may be partitioned by year) and declares its schema, so nothing is inferred.
Column renames and casts are projections: Catalyst still pushes filters on
the conformed columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens import schema


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(path)


def conform_trade(raw: DataFrame) -> DataFrame:
    """Rename ``sitc2_code`` to ``product_code`` and fix the column types."""
    return raw.select(
        F.col("year").cast("int").alias("year"),
        F.col("exporter_id").cast("string").alias("exporter_id"),
        F.col("exporter_name").cast("string").alias("exporter_name"),
        F.col("importer_id").cast("string").alias("importer_id"),
        F.col("importer_name").cast("string").alias("importer_name"),
        F.col("sitc2_code").cast("string").alias("product_code"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("value").cast("bigint").alias("value"),
        F.col("reported_at").cast("timestamp").alias("reported_at"),
    )


def scan_trade(spark: SparkSession, path: str) -> DataFrame:
    """The trade fact table in the analysis schema, one row per stored row."""
    return conform_trade(read_parquet(spark, path, schema.TRADE_FLOWS))


def conform_income(raw: DataFrame) -> DataFrame:
    """``entity`` becomes ``country``; the code column is dropped."""
    return raw.select(
        F.col("entity").cast("string").alias("country"),
        F.col("year").cast("int").alias("year"),
        F.col("median_income").cast("double").alias("median_income"),
    )


def scan_income(spark: SparkSession, path: str) -> DataFrame:
    """The median income table in the analysis schema, one row per stored row."""
    return conform_income(read_parquet(spark, path, schema.DAILY_INCOME))


def read_trade_flows(spark: SparkSession, path: str) -> DataFrame:
    """trade_flows exactly as stored (``sitc2_code`` kept)."""
    return read_parquet(spark, path, schema.TRADE_FLOWS)


def read_daily_income(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.DAILY_INCOME)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.TRADE_CSV_LINES)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.TRADE_REVISIONS)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.COUNTRIES)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.SITC_PRODUCTS)


def to_stored_trade(trade: DataFrame) -> DataFrame:
    """The inverse of :func:`conform_trade`: back to the stored column names."""
    return trade.select(
        "year", "exporter_id", "exporter_name", "importer_id", "importer_name",
        F.col("product_code").alias("sitc2_code"), "product_name", "value",
        "reported_at")
