"""Maintaining the trade store: CSV loads, yearly releases and revision merges.

The store is a year-partitioned snapshot table (see
:mod:`tradelens.sources.snapshots`): a load writes a new snapshot holding only
the years it replaces, so other years are never rewritten, a failed load is
invisible and a repeated load yields the same store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens import schema
from tradelens.sources import snapshots
from tradelens.sources.csv_lines import (
    accepted_rows, header_lines, parse_trade_lines, read_delivered_lines, rejected_rows, with_header_names)

STORE_COLUMNS = schema.TRADE_FLOWS.fieldNames()


def stored_headers(lines: DataFrame, root: str) -> DataFrame:
    """The headers of all delivered files, stored below ``root`` first.

    There is one per file, so a stored table of them is small and known to be:
    Spark then sends it to the lines instead of shuffling all lines by file.
    """
    path = f"{root.rstrip('/')}/_headers/{snapshots.new_snapshot_id()}"
    headers = header_lines(lines)
    headers.write.parquet(path)
    return with_header_names(lines.sparkSession.read.schema(headers.schema).parquet(path))


def ingest_trade_csv(lines: DataFrame, trade_root: str, quarantine_root: str,
                     load_id: str) -> tuple[DataFrame, DataFrame]:
    """Parse delivered CSV lines; append accepted rows and the quarantine.

    The trade table and the quarantine are append-only snapshot tables, one
    snapshot per load. A manifest of the files each load took lives beside
    the trade table (``_files``); a load skips every file that an earlier
    load took, so each file is loaded exactly once however often the job
    runs over a growing landing table. The manifest is committed last, so
    a load that stopped half way is finished by rerunning it with the same
    ``load_id``: committed outputs are left alone and the rest is written.
    The parsed lines are persisted for the writes and released afterwards.
    Returns this load's accepted rows and quarantined lines.
    """
    spark = lines.sparkSession
    manifest_root = f"{trade_root.rstrip('/')}/_files"
    earlier = snapshots.committed_paths(spark, manifest_root)
    earlier.pop(load_id, None)
    if earlier:
        done = spark.read.schema("file_name string").parquet(*earlier.values())
        lines = lines.join(done, "file_name", "left_anti")
    classified = parse_trade_lines(lines, stored_headers(lines, trade_root)).persist()
    try:
        snapshots.publish(accepted_rows(classified), trade_root, load_id)
        snapshots.publish(rejected_rows(classified), quarantine_root, load_id)
        snapshots.publish(lines.select("file_name").distinct(), manifest_root, load_id)
    finally:
        classified.unpersist()
    accepted = spark.read.schema(schema.PARSED_TRADE_LINE).parquet(
        snapshots.snapshot_path(spark, trade_root, load_id))
    rejected = spark.read.parquet(snapshots.snapshot_path(spark, quarantine_root, load_id))
    return accepted, rejected


def read_loaded_trade(spark: SparkSession, trade_root: str) -> DataFrame:
    """The rows of all finished CSV loads.

    A load counts once its manifest is committed. Rows of a load that stopped
    before are left out: the next load takes its files again.
    """
    written = snapshots.committed_paths(spark, trade_root)
    loads = [written[sid] for sid in snapshots.committed_snapshots(spark, f"{trade_root.rstrip('/')}/_files")]
    if not loads:
        return spark.createDataFrame([], schema.PARSED_TRADE_LINE)
    return spark.read.schema(schema.PARSED_TRADE_LINE).parquet(*loads)


def ingest_csv_files(spark: SparkSession, path: str, trade_root: str, quarantine_root: str,
                     load_id: str, named_by_folder: bool = False) -> tuple[DataFrame, DataFrame]:
    """:func:`ingest_trade_csv` for delivered CSV files under ``path`` rather than a line table."""
    landing = f"{trade_root.rstrip('/')}/_landing/{snapshots.new_snapshot_id()}"
    lines = read_delivered_lines(spark, path, landing, named_by_folder)
    return ingest_trade_csv(lines, trade_root, quarantine_root, load_id)


def seed_store(flows: DataFrame, store_root: str, snapshot_id: str | None = None) -> str:
    """Write the stored flows as the first snapshot of a store, all years at once."""
    return snapshots.publish_years(flows.select(*STORE_COLUMNS), store_root, None, snapshot_id)


def read_trade_store(spark: SparkSession, store_root: str, base_path: str | None = None) -> DataFrame:
    """The current store, in trade_flows columns, over an optional base table."""
    return snapshots.read_store(spark, store_root, schema.TRADE_FLOWS, base_path)


def release_rows(classified: DataFrame, year: int, released_at: _dt.datetime) -> DataFrame:
    """Accepted lines of ``year`` as store rows with ``reported_at = released_at``."""
    parsed = accepted_rows(classified).where(F.col("year") == F.lit(year))
    return parsed.select(*[c for c in STORE_COLUMNS if c != "reported_at"],
                         F.lit(released_at).cast("timestamp").alias("reported_at"))


def load_trade_release(lines: DataFrame, store_root: str, year: int,
                       released_at: _dt.datetime, quarantine_root: str | None = None,
                       load_id: str | None = None, base_path: str | None = None) -> DataFrame:
    """Replace year ``year`` of the store with the release delivered in ``lines``.

    Store rows of that year are all replaced, even those the release lacks;
    other years are untouched. Rejected lines go to ``quarantine_root``.
    The lines are parsed once and persisted for the two writes. Returns the
    store after the load (over ``base_path`` when the store has a base).
    """
    spark = lines.sparkSession
    sid = load_id or snapshots.new_snapshot_id()
    classified = parse_trade_lines(lines, stored_headers(lines, store_root)).persist()
    try:
        if quarantine_root:
            snapshots.publish(rejected_rows(classified), quarantine_root, sid)
        snapshots.publish_years(release_rows(classified, year, released_at), store_root,
                                [year], sid)
    finally:
        classified.unpersist()
    return read_trade_store(spark, store_root, base_path)


def release_changes(flows: DataFrame, released: DataFrame) -> DataFrame:
    """What ``released`` would change in ``flows``, both being store rows of one year.

    One row per exporter, importer and code with the sum of values before and
    after; NULL codes count as one code. ``status`` is added, removed, changed
    or same. Both sides are summed in one pass, so a large flow costs partial
    sums rather than a join.
    """
    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select("exporter_name", "importer_name", "sitc2_code", "value", F.lit(is_new).alias("is_new"))

    sums = side(flows, False).unionByName(side(released, True)).groupBy(
        F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer"),
        F.col("sitc2_code").alias("product_code")).agg(
        F.sum(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
        F.sum(F.when(F.col("is_new"), F.col("value"))).alias("new_value"),
        F.bool_and("is_new").alias("only_new"), F.bool_or("is_new").alias("any_new"))
    status = (F.when(F.col("only_new"), "added").when(~F.col("any_new"), "removed")
              .when(F.col("old_value").eqNullSafe(F.col("new_value")), "same").otherwise("changed"))
    return sums.select("exporter", "importer", "product_code", status.alias("status"), "old_value", "new_value")


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """The latest revision of every flow key: latest ``revised_at``, then largest id.

    ``action`` is normalised (trimmed, lower case). Arrival time plays no
    part. One row per key, found with a max-by aggregate, so a key revised
    many times costs one partial aggregate per task rather than a sort.
    """
    order = F.struct("revised_at", "revision_id")
    payload = F.struct(*[F.col(c) for c in revisions.columns])
    winners = revisions.groupBy(*schema.FLOW_KEY).agg(F.max_by(payload, order).alias("w"))
    out = winners.select("w.*")
    return out.withColumn("action", F.lower(F.trim(F.col("action"))))


def merge_revisions(store: DataFrame, revisions: DataFrame) -> DataFrame:
    """The store after applying the winning revision of every revised key.

    A delete removes every row of its key; an upsert replaces them with one
    row (``reported_at`` = the revision's ``received_at``), adding the key if
    it is new. Rows of keys without revisions pass through unchanged. A NULL
    code never matches.
    """
    winners = winning_revisions(revisions)
    keys = winners.select(*schema.FLOW_KEY)
    kept = store.join(keys, schema.FLOW_KEY, "left_anti")
    upserts = winners.where(F.col("action") == "upsert").select(
        *[c for c in STORE_COLUMNS if c != "reported_at"],
        F.col("received_at").alias("reported_at"))
    return kept.select(*STORE_COLUMNS).unionByName(upserts)


def apply_trade_revisions(revisions: DataFrame, store_root: str,
                          merge_id: str | None = None, base_path: str | None = None) -> DataFrame:
    """Merge the revision feed into the store, rewriting only the revised years.

    Applying the same revisions again gives the same store, and a merge that
    stopped before committing leaves the store as it was. The distinct
    revised years (a handful of numbers) are fetched to name the year
    folders to replace. Returns the store.
    """
    spark = revisions.sparkSession
    years = sorted(r[0] for r in revisions.select("year").distinct().collect())
    store = read_trade_store(spark, store_root, base_path)
    touched = store.where(F.col("year").isin(years))
    merged = merge_revisions(touched, revisions)
    snapshots.publish_years(merged, store_root, years, merge_id)
    return read_trade_store(spark, store_root, base_path)

