"""Building blocks shared by the analyses: year filter, grouped sums, codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import shared_dir
from tradelens.sources import snapshots

DEFAULT_YEAR = 2018
CATCH_ALL_PRODUCT = "Unclassified Transactions"


def flows_of_year(trade: DataFrame, year: int) -> DataFrame:
    """Rows of one flow year; the predicate reaches the Parquet scan."""
    return trade.where(F.col("year") == F.lit(year))


def sum_with_min_code(rows: DataFrame, keys: dict[str, Column], code: Column,
                      code_name: str, sums: dict[str, Column]) -> DataFrame:
    """Group by ``keys``: sum the given measures and take the smallest ``code``.

    ``min`` of a string cannot run in a hash aggregate, so the fact rows are
    first summed by the keys *and* the code with hash aggregation (map-side
    partial sums absorb hot keys); the smallest code is then taken over that
    reduced table, whose size is bounded by the distinct (keys, code) tuples.
    """
    names = list(keys)
    stage1 = rows.groupBy(*[expr.alias(name) for name, expr in keys.items()],
                          code.alias(code_name)).agg(
        *[expr.alias(name) for name, expr in sums.items()])
    return stage1.groupBy(*names).agg(
        F.min(code_name).alias(code_name),
        *[F.sum(name).alias(name) for name in sums])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate result that several branches of a plan reuse.

    The reliable checkpoint goes to the shared folder named by
    ``spark.checkpoint.dir``: it cuts the lineage back to the fact table, so
    the branches read it once instead of recomputing it, and a lost executor
    does not force a recomputation from the scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_small(df: DataFrame) -> DataFrame:
    """Store a small intermediate table as files in the shared folder and read it back.

    Spark knows the size of files, unlike that of a checkpoint. So it sends the
    table to the rows that join it, if it is small, instead of shuffling them.
    """
    path = f"{shared_dir(df.sparkSession)}/tradelens/steps/{snapshots.new_snapshot_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_side(df: DataFrame) -> DataFrame:
    """``df`` as the smaller side of a join, kept in a hash table rather than sorted.

    Spark then needn't sort the larger side either. A table that Spark expects to
    be small is left as it is, as Spark sends it to all tasks. Each task holds one
    partition of ``df``, so give it few columns and no repeated keys.
    """
    most = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df if size <= most else df.hint("shuffle_hash")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` over as many partitions as shuffles have, by ``keys``.

    Adaptive execution puts a small table into one partition. That is wrong
    before a join that makes a large table of it, as when a matrix is multiplied.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
