"""Streaming jobs: split inputs arriving in batches, stops and restarts, late data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import duckdb_on, same_rows
from tests.conftest import tables_dir
from tradelens import sql_statements, schema
from tradelens.sources import tables
from tradelens.sources.csv_lines import accepted_rows, parse_trade_lines
from tradelens.streaming import queries as streams


def land(df, folder, name, order):
    """Write ``df`` as one Parquet file in ``folder``, arriving ``order``-th.

    Spark writes the file in a staging folder beside the landing folder; it
    is then moved in whole, as a delivery would land.
    """
    os.makedirs(folder, exist_ok=True)
    staging = f"{folder}-staging-{name}"
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    path = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(staging, part), path)
    stamp = 1_700_000_000 + 60 * order
    os.utime(path, (stamp, stamp))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_partner_totals_survive_a_restart(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    flows = tables.read_trade_flows(spark, tables.table_path(folder, "trade_flows"))
    parts = flows.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/totals", f"{scratch_dir}/ck"
    for i, part in enumerate(parts[:2]):
        land(part, landing, f"part{i}", i)
    source = streams.file_stream(spark, landing, schema.TRADE_FLOWS, max_files_per_trigger=1)
    run(streams.start_partner_totals(source, out, ck))
    for i, part in enumerate(parts[2:], start=2):
        land(part, landing, f"part{i}", i)
    source = streams.file_stream(spark, landing, schema.TRADE_FLOWS, max_files_per_trigger=1)
    run(streams.start_partner_totals(source, out, ck))
    # A rerun with nothing new changes nothing.
    run(streams.start_partner_totals(source, out, ck))
    want = duckdb_on(folder).sql(sql_statements.render("stream_partner_totals", {})).fetchall()
    got = [tuple(r) for r in streams.read_partner_totals(spark, out).collect()]
    assert same_rows(got, want) is None


def test_revisions_in_any_arrival_order(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    revisions = tables.read_revisions(spark, tables.table_path(folder, "trade_revisions"))
    # Newest revisions land first, so older ones arrive late and must not win.
    third = F.ntile(3).over(Window.orderBy(F.desc("revised_at"), F.desc("revision_id")))
    ranked = revisions.withColumn("third", third)
    landing = f"{scratch_dir}/landing"
    for i in range(3):
        chunk = ranked.where(F.col("third") == i + 1).drop("third")
        land(chunk, landing, f"rev{i}", i)
    source = streams.file_stream(spark, landing, schema.TRADE_REVISIONS, max_files_per_trigger=1)
    run(streams.start_apply_revisions(source, f"{scratch_dir}/cur", f"{scratch_dir}/ck"))
    want = duckdb_on(folder).sql(sql_statements.render("stream_apply_revisions", {})).fetchall()
    got = [tuple(r) for r in streams.read_current_corrections(spark, f"{scratch_dir}/cur").collect()]
    assert same_rows(got, want) is None


def test_ingest_lines_before_their_header(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    lines = tables.read_csv_lines(spark, tables.table_path(folder, "trade_csv_lines"))
    headers = lines.where("line_no = 1")
    first_half, second_half = lines.where("line_no <> 1").randomSplit([1.0, 1.0], seed=3)
    landing = f"{scratch_dir}/landing"
    # Data lines land before the headers of their files.
    land(first_half, landing, "a", 0)
    land(headers, landing, "b", 1)
    source = streams.file_stream(spark, landing, schema.TRADE_CSV_LINES, max_files_per_trigger=1)
    trade, quarantine, ck = f"{scratch_dir}/trade", f"{scratch_dir}/q", f"{scratch_dir}/ck"
    run(streams.start_ingest_trade_lines(source, trade, quarantine, ck))
    land(second_half, landing, "c", 2)
    source = streams.file_stream(spark, landing, schema.TRADE_CSV_LINES, max_files_per_trigger=1)
    run(streams.start_ingest_trade_lines(source, trade, quarantine, ck))
    got = [tuple(r) for r in streams.read_ingested_lines(spark, trade).collect()]
    want = [tuple(r) for r in accepted_rows(parse_trade_lines(lines)).collect()]
    assert same_rows(got, want) is None
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))
    rejected = streams.read_quarantine(spark, quarantine).count()
    assert rejected == parse_trade_lines(lines).where("reason IS NOT NULL").count()


def test_daily_counts_drop_revisions_after_the_allowance(spark, scratch_dir):
    # Made-up revisions: only their revision times matter here.
    def revs(times, first_id):
        rows = [(first_id + i, 2018, "a", "A", "b", "B", "100000", "P", 1, "upsert", t, t)
                for i, t in enumerate(times)]
        return spark.createDataFrame(rows, schema.TRADE_REVISIONS)

    day = dt.datetime(2020, 1, 1, 10)
    landing = f"{scratch_dir}/landing"
    land(revs([day, day, day], 0), landing, "a", 0)
    land(revs([dt.datetime(2020, 1, 10, 12)], 10), landing, "b", 1)
    # Spark filters late rows with the watermark of the previous micro-batch,
    # so the day closes one batch after the watermark passes it.
    land(revs([dt.datetime(2020, 1, 10, 13)], 15), landing, "b2", 2)
    land(revs([day, dt.datetime(2020, 1, 9, 12)], 20), landing, "c", 3)
    land(revs([dt.datetime(2020, 1, 20, 12)], 30), landing, "d", 4)
    source = streams.file_stream(spark, landing, schema.TRADE_REVISIONS, max_files_per_trigger=1)
    run(streams.start_daily_revision_counts(source, f"{scratch_dir}/daily", f"{scratch_dir}/ck",
                                            "3 days"))
    got = {r.day: r.revisions for r in
           streams.read_daily_revision_counts(spark, f"{scratch_dir}/daily").collect()}
    assert got == {dt.date(2020, 1, 1): 3, dt.date(2020, 1, 9): 1, dt.date(2020, 1, 10): 2}


@pytest.mark.parametrize("name", ["stream_partner_totals", "stream_apply_revisions"])
def test_stream_jobs_match_sql_statements(spark, name):
    from tradelens.plans import jobs
    folder = tables_dir("sf0.001")
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = duckdb_on(folder).sql(sql_statements.render(name, {})).fetchall()
    assert same_rows(got, want) is None


def test_stream_job_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    from tradelens.plans import jobs
    folder = tables_dir("sf0.001")
    flows = tables.read_trade_flows(spark, tables.table_path(folder, "trade_flows"))
    flows.repartition(3).write.parquet(f"{scratch_dir}/tables/trade_flows.parquet")
    got = [tuple(r) for r in jobs.stream_partner_totals(spark, f"{scratch_dir}/tables").collect()]
    want = duckdb_on(folder).sql(sql_statements.render("stream_partner_totals", {})).fetchall()
    assert same_rows(got, want) is None


def test_revision_lags_after_a_restart_with_late_rows_on_both_sides(spark, scratch_dir):
    folder = tables_dir("odd")
    flows = tables.read_trade_flows(spark, tables.table_path(folder, "trade_flows")).randomSplit([1.0, 1.0], seed=3)
    revisions = tables.read_revisions(spark, tables.table_path(folder, "trade_revisions")).randomSplit([1.0, 1.0], seed=4)
    out, ck = f"{scratch_dir}/lags", f"{scratch_dir}/ck"
    for i in (0, 1, 1):  # the third run finds nothing new
        if not os.path.exists(f"{scratch_dir}/flows/part{i}.parquet"):
            land(flows[i], f"{scratch_dir}/flows", f"part{i}", i)
            land(revisions[i], f"{scratch_dir}/revisions", f"part{i}", i)
        run(streams.start_revision_lags(
            streams.file_stream(spark, f"{scratch_dir}/flows", schema.TRADE_FLOWS),
            streams.file_stream(spark, f"{scratch_dir}/revisions", schema.TRADE_REVISIONS), out, ck))
    want = duckdb_on(folder).sql(sql_statements.render("stream_revision_lag", {})).fetchall()
    got = [tuple(r) for r in streams.read_revision_lags(spark, out).collect()]
    assert want and same_rows(got, want) is None


def test_revision_lags_over_many_batches_keep_no_state_by_row(spark, scratch_dir):
    """Made-up flows and corrections, one file of each in every batch."""
    def day(n):
        return dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)

    flows = [[("A", "1", day(0))], [("A", "1", day(0)), ("B", None, day(0))], [("B", "2", day(9))]]
    revisions = [[(1, "B", "2", day(10)), (2, "B", "2", day(8))], [(3, "A", "1", day(365))], [(4, "A", "1", day(366)), (5, "A", "1", day(2))]]
    key = ["2018 AS year", "name AS exporter_name", "'X' AS importer_name", "code AS sitc2_code"]
    for i in range(3):
        land(spark.createDataFrame(flows[i], "name string, code string, at timestamp").selectExpr(
            *key, "at AS reported_at"), f"{scratch_dir}/flows", f"part{i}", i)
        land(spark.createDataFrame(revisions[i], "id long, name string, code string, at timestamp").selectExpr(
            *key, "id AS revision_id", "at AS revised_at"), f"{scratch_dir}/revisions", f"part{i}", i)
    query = streams.start_revision_lags(
        streams.file_stream(spark, f"{scratch_dir}/flows", schema.TRADE_FLOWS, max_files_per_trigger=1),
        streams.file_stream(spark, f"{scratch_dir}/revisions", schema.TRADE_REVISIONS, max_files_per_trigger=1),
        f"{scratch_dir}/lags", f"{scratch_dir}/ck")
    run(query)
    batches = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(batches) == 3 and not any(p["stateOperators"] for p in batches)
    got = streams.read_revision_lags(spark, f"{scratch_dir}/lags").collect()
    assert sorted((r.revision_id, r.exporter, r.lag_days) for r in got) == [
        (1, "B", 1), (3, "A", 365), (3, "A", 365), (5, "A", 2), (5, "A", 2)]
