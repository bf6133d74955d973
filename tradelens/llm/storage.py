"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tradelens.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A path of its own for one run, below ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy", rows_together: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from the stored rows: an expensive scan of the texts
    runs once however many steps use it, and a lost executor costs only the
    tasks it was running.

    Readers take up thousands of rows at once. Where rows are long,
    ``rows_together`` keeps this within a task's memory.
    """
    path = new_folder(df.sparkSession, name)
    writer = df.write.option("compression", compression)
    if rows_together:
        writer = writer.option("parquet.block.row.count.limit", rows_together)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
