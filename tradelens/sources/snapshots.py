"""Snapshot tables: results and stores that a rerun replaces without deleting.

A table is a folder of snapshots. Each attempt to write one gets a folder of
its own, ``<root>/snapshot=<id>.<attempt>/``, which the Spark job commits with its
``_SUCCESS`` marker. What a stopped attempt left behind is thus never read nor
added to, and of two committed attempts of one id only the first by name
counts. Readers take the newest committed snapshot, so a rerun replaces what
readers see, and nothing is ever removed: old snapshots stay for rollback
until a retention policy outside this library expires them.

A store partitioned by a column (year for the trade store, a key bucket for
keyed streaming tables) keeps ``part_<column>=<value>`` folders inside each
snapshot; readers take, per year, the newest snapshot that holds that year,
so loading one year rewrites only that year. The data files keep the
``year`` column themselves, so a year folder reads on its own. A store may
sit on a read-only *base* table: years no snapshot holds are read from the
base, so a store starts as the existing table without copying it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot="


def new_snapshot_id() -> str:
    """A sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def batch_snapshot_id(batch_id: int) -> str:
    """Deterministic id for a streaming micro-batch, so a replayed batch is recognised."""
    return f"{batch_id:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath) if st.isDirectory())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def _attempt_path(root: str, snapshot_id: str) -> str:
    """A new folder for one attempt to write a snapshot."""
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{snapshot_id}.{uuid.uuid4().hex[:8]}"


def _committed(spark: SparkSession, root: str, snapshot_id: str | None = None,
               before: str | None = None) -> Iterator[tuple[str, str]]:
    """Id and folder of each committed snapshot, or of one, newest first.

    The root is listed once. Whether a snapshot is committed is asked only when
    the caller gets to it, so one who stops at the newest asks about no other.
    """
    attempts: dict[str, list[str]] = {}
    for name in _children(spark, root):
        if name.startswith(SNAPSHOT_PREFIX):
            attempts.setdefault(name[len(SNAPSHOT_PREFIX):].rpartition(".")[0], []).append(name)
    wanted = sorted(attempts, reverse=True) if snapshot_id is None else [snapshot_id]
    for sid in wanted if before is None else (sid for sid in wanted if sid < before):
        for name in attempts.get(sid, []):
            path = f"{root.rstrip('/')}/{name}"
            if _exists(spark, f"{path}/_SUCCESS"):
                yield sid, path
                break


def committed_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every committed snapshot of ``root`` by its id, oldest first."""
    return dict(reversed(list(_committed(spark, root))))


def latest_path(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The folder of the newest committed snapshot, if any, or of the newest with an id below ``before``."""
    return next((path for sid, path in _committed(spark, root, before=before)), None)


def snapshot_path(spark: SparkSession, root: str, snapshot_id: str) -> str:
    """The folder of a committed snapshot."""
    return dict(_committed(spark, root, snapshot_id))[snapshot_id]


def is_committed(spark: SparkSession, root: str, snapshot_id: str) -> bool:
    return any(_committed(spark, root, snapshot_id))


def committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Ids of the committed snapshots of ``root``, oldest first."""
    return list(committed_paths(spark, root))


def publish(df: DataFrame, root: str, snapshot_id: str | None = None,
            fmt: str = "parquet") -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its id.

    With an explicit id, an already committed snapshot is left as it is, so
    replaying the same step (a restarted job, a replayed micro-batch) writes
    nothing twice. ``fmt`` is any Spark file format (``parquet``, ``orc``,
    ``json``, ``csv``); CSV snapshots get a header line and doubled quotes. The readers of this
    module read Parquet snapshots.
    """
    spark = df.sparkSession
    sid = snapshot_id or new_snapshot_id()
    if not is_committed(spark, root, sid):
        writer = df.write.format(fmt)
        if fmt == "csv":
            # A header line, and quotes doubled inside quoted fields as in RFC 4180.
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(_attempt_path(root, sid))
    return sid


def read_latest(spark: SparkSession, root: str, struct) -> DataFrame | None:
    """The newest committed snapshot of ``root``, or None when there is none."""
    path = latest_path(spark, root)
    return spark.read.schema(struct).parquet(path) if path else None


def publish_partitions(df: DataFrame, root: str, column: str, values: list | None,
                       snapshot_id: str | None = None, cluster_by: tuple[str, ...] = ()) -> str:
    """Write a snapshot that replaces exactly ``values`` of ``column`` in a partitioned table.

    Every listed value gets a folder ``part_<column>=<value>``, even when
    ``df`` has no row of it, so an empty delivery still replaces (empties)
    that part. With ``values=None`` the snapshot replaces the values present
    in ``df``.

    Rows are shuffled by the part column before writing, so each part is
    written by few tasks instead of every task writing a small file into
    every part. With ``cluster_by`` the shuffle is a range partitioning on
    (part, cluster_by...) and each task's rows are sorted, so files hold
    contiguous ranges of names and Parquet min/max statistics let a filter
    on one name skip most files and row groups; without it, rows are hashed
    by part.
    """
    spark = df.sparkSession
    sid = snapshot_id or new_snapshot_id()
    if is_committed(spark, root, sid):
        return sid
    path = _attempt_path(root, sid)
    part = f"part_{column}"
    if values is not None:
        for v in values:
            _mkdirs(spark, f"{path}/{part}={v}")
        df = df.where(F.col(column).isin(list(values)))
    df = df.withColumn(part, F.col(column))
    order = [part, *[c for c in cluster_by if c in df.columns]]
    df = df.repartitionByRange(*order) if len(order) > 1 else df.repartition(part)
    df.sortWithinPartitions(*order).write.mode("append").partitionBy(part).parquet(path)
    return sid


def publish_years(df: DataFrame, root: str, years: list[int] | None,
                  snapshot_id: str | None = None,
                  cluster_by: tuple[str, ...] = ("exporter_name", "importer_name")) -> str:
    """Write a snapshot that replaces exactly ``years`` of a year-partitioned store.

    See :func:`publish_partitions`; rows are clustered by exporter and
    importer so a filter on one country skips most row groups.
    """
    return publish_partitions(df, root, "year",
                              None if years is None else [int(y) for y in years],
                              snapshot_id, cluster_by)


def current_partition_paths(spark: SparkSession, root: str, column: str,
                            values: list | None = None) -> dict[str, str]:
    """For each value of ``column``, the folder of the newest committed snapshot holding it.

    With ``values``, only these are looked for, and older snapshots are left
    alone once all are found.
    """
    prefix = f"part_{column}="
    wanted = None if values is None else {str(v) for v in values}
    newest: dict[str, str] = {}
    for _, path in _committed(spark, root) if wanted != set() else ():
        for name in _children(spark, path):
            value = name[len(prefix):]
            if name.startswith(prefix) and value not in newest and (wanted is None or value in wanted):
                newest[value] = f"{path}/{name}"
        if wanted is not None and len(newest) == len(wanted):
            break
    return dict(sorted(newest.items()))


def current_year_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """For each year of a store, the folder of the newest committed snapshot holding it."""
    return {int(k): v for k, v in current_partition_paths(spark, root, "year").items()}


def read_partitioned(spark: SparkSession, root: str, struct, column: str,
                     values: list | None = None) -> DataFrame:
    """Current contents of a partitioned snapshot table, optionally of some values only."""
    paths = current_partition_paths(spark, root, column, values)
    if not paths:
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).parquet(*paths.values())


def read_store(spark: SparkSession, root: str, struct, base_path: str | None = None) -> DataFrame:
    """The current contents of a year-partitioned store.

    Years held by a committed snapshot come from the newest such snapshot;
    with ``base_path``, every other year comes from the base table, read
    with a year filter that Parquet pushes down (or prunes, when the base is
    partitioned by year).
    """
    years = current_year_paths(spark, root)
    parts = []
    if years:
        parts.append(spark.read.schema(struct).parquet(*years.values()))
    if base_path is not None:
        base = spark.read.schema(struct).parquet(base_path)
        parts.append(base.where(~F.col("year").isin(list(years))) if years else base)
    if not parts:
        return spark.createDataFrame([], struct)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
