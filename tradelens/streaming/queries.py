"""Structured Streaming jobs: running totals, revision upserts, daily counts, CSV ingest.

Every job takes a streaming DataFrame (a file source over a landing folder in
production, or Kafka with the same columns), a table root and a checkpoint
location, both of which must be on storage shared by the cluster. Each runs
with an ``availableNow`` trigger by default: it processes what has landed,
in as many micro-batches as the source's rate limits ask for, then stops; a
scheduler reruns it, and the checkpoint makes every rerun resume exactly
where the last one committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradelens import schema
from tradelens.plans.store import winning_revisions
from tradelens.sources import snapshots
from tradelens.sources.csv_lines import (
    accepted_rows, classify_lines, file_headers, rejected_rows, with_header_names)
from tradelens.streaming import sinks

PARTNER_TOTALS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter", T.StringType()),
    T.StructField("importer", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("flows", T.LongType()),
])

CURRENT_CORRECTIONS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("importer_name", T.StringType()),
    T.StructField("sitc2_code", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("revision_id", T.LongType()),
    T.StructField("revised_at", T.TimestampType()),
])

DAILY_REVISIONS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("revisions", T.LongType()),
])

REVISION_LAGS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter", T.StringType()),
    T.StructField("importer", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("revised_at", T.TimestampType()),
    T.StructField("lag_days", T.IntegerType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, struct, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(struct).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# --- running partner totals -------------------------------------------------

def partner_totals_updates(flows: DataFrame) -> DataFrame:
    """Streaming totals per (year, exporter, importer): sum of values and row count.

    Spark keeps one state row per key; partial aggregation before the state
    shuffle absorbs hot exporters.
    """
    return flows.groupBy(
        "year", F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer")
    ).agg(F.sum("value").cast("bigint").alias("total"),
          F.count(F.lit(1)).cast("bigint").alias("flows"))


def start_partner_totals(flows: DataFrame, table_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the totals table at ``table_root`` up to date as flow rows stream in.

    Late rows count whatever their ``reported_at``: there is no watermark,
    the state holds one row per partner pair and year.
    """
    writer = (partner_totals_updates(flows).writeStream.outputMode("update")
              .foreachBatch(sinks.merge_updates(table_root, PARTNER_TOTALS,
                                                ["year", "exporter", "importer"])))
    return _run(writer, checkpoint, available_now)


def read_partner_totals(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_current(spark, table_root, PARTNER_TOTALS)


# --- current corrections from the revision feed -----------------------------

def revision_winners(revisions: DataFrame) -> DataFrame:
    """Streaming latest revision per flow key, however late it arrives.

    The state keeps, per key, the revision with the latest ``revised_at``
    (ties: larger id); an older revision arriving later cannot replace it and
    a re-delivery with the same content changes nothing.
    """
    return winning_revisions(revisions).select(*CURRENT_CORRECTIONS.fieldNames(), "action")


def start_apply_revisions(revisions: DataFrame, table_root: str, checkpoint: str,
                          available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Upsert every key's winning revision into the corrections table.

    A key whose winner is a delete is removed from the table (its key is in
    the batch, but only upserts are written back). The table grows with the
    feed, so it is kept in ``buckets`` hash buckets of the flow key and a
    batch rewrites only the buckets it touches; raise ``buckets`` with the
    size of the table, so that a batch rewrites less of it.
    The bucket count must stay fixed for the life of a table.
    """
    writer = (revision_winners(revisions).writeStream.outputMode("update")
              .foreachBatch(sinks.merge_updates_in_buckets(
                  table_root, CURRENT_CORRECTIONS, schema.FLOW_KEY, buckets,
                  keep=lambda batch: batch.where(F.col("action") == "upsert"))))
    return _run(writer, checkpoint, available_now)


def read_current_corrections(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_bucketed(spark, table_root, CURRENT_CORRECTIONS)


# --- revisions per day with a lateness allowance ----------------------------

def daily_revision_counts(revisions: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Revisions per UTC day of ``revised_at``, each day closed after ``lateness``.

    The watermark trails the latest revision time seen by ``lateness``; a
    day is emitted once the watermark passes its end, and revisions for a
    day already closed are dropped. Spark drops late rows by the watermark
    of the previous micro-batch, so a day closes one batch after the
    watermark passes it. Days still open are emitted by later runs.
    """
    counts = (revisions.withWatermark("revised_at", lateness)
              .groupBy(F.window("revised_at", "1 day")).agg(F.count(F.lit(1)).alias("revisions")))
    # Day windows are aligned to UTC midnights; the day is taken from epoch
    # seconds so the session time zone cannot shift it.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return counts.select(utc_day.alias("day"), F.col("revisions").cast("bigint"))


def start_daily_revision_counts(revisions: DataFrame, table_root: str, checkpoint: str,
                                lateness: str = "3 days",
                                available_now: bool = True) -> StreamingQuery:
    """Append each closed day's count to the Parquet table at ``table_root``.

    The file sink records committed files in its own log, so the output is
    exactly once across restarts.
    """
    writer = (daily_revision_counts(revisions, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", table_root))
    return _run(writer, checkpoint, available_now)


def read_daily_revision_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.schema(DAILY_REVISIONS).parquet(table_root)


# --- published flows beside their corrections ------------------------------------

DAY_MICROS = 86_400_000_000


def revision_lags(flows: DataFrame, revisions: DataFrame, days: int = 365) -> DataFrame:
    """Every published flow with each correction made within ``days`` of 24 hours after it."""
    published = flows.where("sitc2_code IS NOT NULL").select(*schema.FLOW_KEY, "reported_at")
    corrected = revisions.select(*[F.col(c).alias(f"revised_{c}") for c in schema.FLOW_KEY], "revision_id", "revised_at")
    same_flow = [F.col(c) == F.col(f"revised_{c}") for c in schema.FLOW_KEY]
    lag = F.unix_micros("revised_at") - F.unix_micros("reported_at")
    return published.join(corrected, [*same_flow, lag.between(0, days * DAY_MICROS)]).select(
        "revision_id", "year", F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer"),
        F.col("sitc2_code").alias("product_code"), "reported_at", "revised_at",
        F.floor(lag / DAY_MICROS).cast("int").alias("lag_days"))


def _match_batch(table_root: str, seen_root: str, days: int):
    """``foreachBatch`` body that matches a batch's rows with each other and with all earlier ones.

    Keys and times of both sides are kept as one snapshot per batch. Each batch
    is joined as a whole: it costs a scan of the earlier rows, but no lookup
    for every single row.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, sid = batch.sparkSession, snapshots.batch_snapshot_id(batch_id)
        snapshots.publish(batch, seen_root, sid)
        seen = snapshots.committed_paths(spark, seen_root)

        def sides(paths: list[str]) -> tuple[DataFrame, DataFrame]:
            rows = spark.read.schema(batch.schema).parquet(*paths)
            return (rows.where("reported_at IS NOT NULL"), rows.where("revised_at IS NOT NULL"))

        flows, revisions = sides([seen[sid]])
        matches = revision_lags(flows, revisions, days)
        if before := [path for earlier, path in seen.items() if earlier < sid]:
            old_flows, old_revisions = sides(before)
            matches = (matches.unionByName(revision_lags(old_flows, revisions, days))
                       .unionByName(revision_lags(flows, old_revisions, days)))
        snapshots.publish(matches, table_root, sid)
    return write


def start_revision_lags(flows: DataFrame, revisions: DataFrame, table_root: str, checkpoint: str,
                        days: int = 365, available_now: bool = True) -> StreamingQuery:
    """Append matches to the table at ``table_root`` as they are found.

    Rows of both sides may arrive in any order and however late, so all of
    them are remembered, by their keys and times only, beside the checkpoint.
    Each batch adds one snapshot, so a restart neither repeats nor loses a pair.
    """
    # Rows without a code or a time match nothing.
    published = flows.where("sitc2_code IS NOT NULL AND reported_at IS NOT NULL").select(*schema.FLOW_KEY, "reported_at")
    corrected = revisions.where("sitc2_code IS NOT NULL AND revised_at IS NOT NULL").select(
        *schema.FLOW_KEY, "revision_id", "revised_at")
    writer = published.unionByName(corrected, allowMissingColumns=True).writeStream.foreachBatch(
        _match_batch(table_root, f"{checkpoint}/seen", days))
    return _run(writer, checkpoint, available_now)


def read_revision_lags(spark: SparkSession, table_root: str) -> DataFrame:
    return sinks.read_appended(spark, table_root, REVISION_LAGS)


# --- CSV lines landing in any order ------------------------------------------

HEADERS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header_line", T.StringType()),
])

QUARANTINE_FIELDS = QUARANTINE.fieldNames()


def _ingest_batch(trade_root: str, quarantine_root: str, headers_root: str, pending_root: str):
    """``foreachBatch`` body of the streaming CSV load.

    Header lines (line 1) are appended to a header table, one row per file.
    Data lines of the batch, plus lines still waiting from earlier batches,
    are joined with all headers known so far: a join, not a per-file group,
    so the lines of one very large file spread over many tasks. Lines whose
    header has not arrived wait in the pending table (rewritten each batch)
    and are retried with the next batch. Every output is a snapshot named
    after the batch id, so a replayed batch writes nothing twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sid = snapshots.batch_snapshot_id(batch_id)
        lines = batch.persist()
        try:
            new_headers = file_headers(lines).select(*HEADERS.fieldNames())
            snapshots.publish(new_headers, headers_root, sid)
            headers = with_header_names(sinks.read_appended(spark, headers_root, HEADERS))
            waiting = sinks.previous_snapshot(spark, pending_root, schema.TRADE_CSV_LINES, sid)
            data = lines.where(F.col("line_no") != 1)
            if waiting is not None:
                data = data.unionByName(waiting)
            joined = data.join(headers, "file_name", "left").persist()
            try:
                ready = classify_lines(joined.where(F.col("header_line").isNotNull()))
                classified = ready.persist()
                try:
                    snapshots.publish(accepted_rows(classified), trade_root, sid)
                    snapshots.publish(rejected_rows(classified).select(*QUARANTINE_FIELDS),
                                      quarantine_root, sid)
                finally:
                    classified.unpersist()
                still_waiting = joined.where(F.col("header_line").isNull()).select(
                    *schema.TRADE_CSV_LINES.fieldNames())
                snapshots.publish(still_waiting, pending_root, sid)
            finally:
                joined.unpersist()
        finally:
            lines.unpersist()
    return write


def start_ingest_trade_lines(lines: DataFrame, trade_root: str, quarantine_root: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse CSV lines as they land; append accepted rows and quarantine the rest.

    Parsing and validation are the batch load's (:func:`classify_lines`).
    The header and pending tables live beside the checkpoint.
    """
    writer = lines.writeStream.foreachBatch(_ingest_batch(
        trade_root, quarantine_root, f"{checkpoint}/headers", f"{checkpoint}/pending"))
    return _run(writer, checkpoint, available_now)


def read_ingested_lines(spark: SparkSession, trade_root: str) -> DataFrame:
    return sinks.read_appended(spark, trade_root, schema.PARSED_TRADE_LINE)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return sinks.read_appended(spark, quarantine_root, QUARANTINE)
