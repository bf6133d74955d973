"""Exactly-once table updates from streaming micro-batches.

Each micro-batch writes a snapshot named after its batch id (see
:mod:`tradelens.sources.snapshots`). Spark replays a batch whose commit was
not recorded in the checkpoint; the replay finds the snapshot already
committed and writes nothing, so no row is lost or counted twice across a
stop and restart.

Two table shapes are supported:

* keyed tables (``merge_updates``): each batch carries the new value of the
  keys it changed; the snapshot is the previous one with those keys
  replaced (or removed), so readers take the newest snapshot. Tables that
  grow with the feed use ``merge_updates_in_buckets``, which rewrites only
  the hash buckets of the keys a batch touches;
* append-only tables (``read_appended``): each batch adds its rows as one
  snapshot, so readers take the union of all committed snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.sources import snapshots


def merge_updates(root: str, struct, keys: list[str],
                  keep: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function replacing the batch's keys in the table at ``root``.

    ``keep`` selects, from the whole batch, the updated rows that stay in the
    table (for example dropping keys whose latest change is a delete); by
    default all stay. Rows are matched on ``keys`` exactly; keys are never
    NULL in the tables this is used for.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sid = snapshots.batch_snapshot_id(batch_id)
        if snapshots.is_committed(spark, root, sid):
            return
        cached = batch.persist()
        try:
            kept = (keep(cached) if keep else cached).select(*struct.fieldNames())
            previous = previous_snapshot(spark, root, struct, sid)
            if previous is None:
                merged = kept
            else:
                changed = cached.select(*keys)
                merged = previous.join(changed, keys, "left_anti").unionByName(kept)
            snapshots.publish(merged, root, sid)
        finally:
            cached.unpersist()
    return write


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Bucket of a key: a hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_updates_in_buckets(root: str, struct, keys: list[str], buckets: int = 64,
                             keep: Callable[[DataFrame], DataFrame] | None = None):
    """Like :func:`merge_updates`, for keyed tables that grow with the feed.

    The table is stored in ``buckets`` hash buckets of the key, one folder
    per bucket inside each snapshot; a batch rewrites only the buckets its
    keys fall in, and readers take the newest folder of every bucket. Large
    buckets are written by several tasks, in ranges of the key. The
    bucket numbers a batch touches (at most ``buckets`` integers) are fetched
    to name the folders.
    """
    stored = T.StructType(list(struct.fields) + [T.StructField("key_bucket", T.IntegerType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sid = snapshots.batch_snapshot_id(batch_id)
        if snapshots.is_committed(spark, root, sid):
            return
        cached = batch.withColumn("key_bucket", key_bucket(keys, buckets)).persist()
        try:
            touched = sorted(r[0] for r in cached.select("key_bucket").distinct().collect())
            kept = (keep(cached) if keep else cached).select(*stored.fieldNames())
            previous = snapshots.read_partitioned(spark, root, stored, "key_bucket", touched)
            merged = previous.join(cached.select(*keys), keys, "left_anti").unionByName(kept)
            snapshots.publish_partitions(merged, root, "key_bucket", touched, sid, cluster_by=tuple(keys))
        finally:
            cached.unpersist()
    return write


def read_bucketed(spark: SparkSession, root: str, struct) -> DataFrame:
    """The current contents of a table written by :func:`merge_updates_in_buckets`."""
    stored = T.StructType(list(struct.fields) + [T.StructField("key_bucket", T.IntegerType())])
    return snapshots.read_partitioned(spark, root, stored, "key_bucket").select(*struct.fieldNames())


def previous_snapshot(spark: SparkSession, root: str, struct, before: str) -> DataFrame | None:
    """The newest committed snapshot with an id below ``before``, or None."""
    path = snapshots.latest_path(spark, root, before)
    return spark.read.schema(struct).parquet(path) if path else None


def read_appended(spark: SparkSession, root: str, struct) -> DataFrame:
    """All committed batch snapshots of an append-only table."""
    paths = snapshots.committed_paths(spark, root).values()
    return spark.read.schema(struct).parquet(*paths) if paths else spark.createDataFrame([], struct)


def read_current(spark: SparkSession, root: str, struct) -> DataFrame:
    """The newest committed snapshot of a keyed table (empty if none)."""
    df = snapshots.read_latest(spark, root, struct)
    return df if df is not None else spark.createDataFrame([], struct)


__all__ = ["key_bucket", "merge_updates", "merge_updates_in_buckets",
           "previous_snapshot", "read_appended", "read_bucketed", "read_current"]
