"""CSV parsing against Python's csv module; store loads and merges against brute force."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_on, same_rows
from tests.conftest import tables_dir
from tradelens import sql_statements, schema
from tradelens.plans import jobs, store
from tradelens.sources import snapshots, tables
from tradelens.sources.csv_lines import (
    accepted_rows, parse_trade_lines, read_delivered_lines, rejected_rows)

FIELDS = ["year", "exporter_id", "exporter_name", "importer_id", "importer_name",
          "sitc2_code", "product_name", "value"]


def python_parse(lines):
    """Brute-force parse of (file_name, line_no, line) rows with the csv module."""
    headers = {}
    for f, n, line in lines:
        if n == 1:
            headers[f] = line.removeprefix("\ufeff").removesuffix("\r")
    accepted, rejected = {}, set()
    for f, n, line in lines:
        if n == 1:
            continue
        clean = line.removeprefix("\ufeff").removesuffix("\r")
        header = headers.get(f)
        if clean.strip() == "" or clean == header:
            continue
        if header is None:
            rejected.add((f, n))
            continue
        names = [x.strip() for x in next(csv.reader([header]))]
        try:
            values = next(csv.reader([clean], strict=True))
        except csv.Error:
            rejected.add((f, n))
            continue
        row = dict(zip(names, values))
        ok = (len(values) == len(names) and re.fullmatch(r"[0-9]+", row.get("year", ""))
              and (row.get("value", "") == "" or re.fullmatch(r"-?[0-9]+", row["value"])))
        if not ok:
            rejected.add((f, n))
            continue
        out = {k: (row.get(k) if row.get(k, "") != "" else None) for k in FIELDS}
        out["year"] = int(out["year"])
        out["value"] = int(out["value"]) if out["value"] is not None else None
        accepted[(f, n)] = tuple(out[k] for k in FIELDS)
    return accepted, rejected


def check_against_python(spark, lines_df):
    lines = [tuple(r) for r in lines_df.collect()]
    want_ok, want_bad = python_parse(lines)
    classified = parse_trade_lines(lines_df)
    got_ok = {(r.file_name, r.line_no): tuple(r[k] for k in FIELDS)
              for r in accepted_rows(classified).collect()}
    got_bad = {(r.file_name, r.line_no) for r in rejected_rows(classified).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_agrees_with_csv_module(spark, folder):
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir(folder), "trade_csv_lines"))
    check_against_python(spark, lines)


def test_parser_on_made_up_edge_cases(spark):
    # Made-up delivery lines with the problems real deliveries carry.
    rows = [
        ("a.csv", 1, "\ufeffyear, exporter_name ,exporter_id,importer_id,importer_name,"
                     "sitc2_code,product_name,value,flow_note\r"),
        ("a.csv", 2, '2018,"Côte d\'Or, Republic of",cdo,bra,Brazil,107423,"Pumps, ""rotary""",12,x\r'),
        ("a.csv", 3, '2018,Brazil,bra,arg,Argentina,107423,"unclosed,5,y\r'),
        ("a.csv", 4, "2018,Brazil,bra,arg,Argentina,107423,Pumps,12\r"),
        ("a.csv", 5, "20x8,Brazil,bra,arg,Argentina,107423,Pumps,12,\r"),
        ("a.csv", 6, "2018,Brazil,bra,arg,Argentina,107423,Pumps,12.5,\r"),
        ("a.csv", 7, "\r"),
        ("a.csv", 8, "year, exporter_name ,exporter_id,importer_id,importer_name,"
                     "sitc2_code,product_name,value,flow_note\r"),
        ("a.csv", 9, "2018,Brazil,,arg,Argentina,,,,\r"),
        ("a.csv", 10, "2018,Brazil,bra,arg,Argentina,107423, Pumps ,-7,\r"),
        ("a.csv", 11, ",Brazil,,,Argentina,,,\r"),
        ("b.csv", 2, "2018,Brazil,bra,arg,Argentina,107423,Pumps,1"),
        ("c.csv", 1, "exporter_id,importer_id,year,exporter_name,importer_name,sitc2_code,product_name,value"),
        ("c.csv", 2, ",,2018,Brazil,Argentina,,,"),
    ]
    df = spark.createDataFrame(rows, schema.TRADE_CSV_LINES)
    check_against_python(spark, df)
    ok = {r.line_no if r.file_name == "a.csv" else (r.file_name, r.line_no): r
          for r in accepted_rows(parse_trade_lines(df)).collect()}
    assert ok[2].exporter_name == "Côte d'Or, Republic of"
    assert ok[2].product_name == 'Pumps, "rotary"'
    assert ok[9].exporter_id is None and ok[9].value is None
    assert ok[10].product_name == " Pumps " and ok[10].value == -7
    assert {(r.file_name, r.line_no) for r in ok.values()} == {("a.csv", 2), ("a.csv", 9),
                                                               ("a.csv", 10), ("c.csv", 2)}


def test_delivered_files_read_as_numbered_lines(spark, scratch_dir):
    # Made-up delivery files: one with a byte-order mark and CRLF endings.
    rows = [["2018", "bra", "Brazil", "arg", "Argentina", "107423", "Pumps, rotary", "5"],
            ["2018", "", "Brazil", "chn", "China", "", 'A "quoted" name', ""]]
    header = ["year", "exporter_id", "exporter_name", "importer_id", "importer_name",
              "sitc2_code", "product_name", "value"]
    for name, newline, bom in (("a.csv", "\n", ""), ("b.csv", "\r\n", "\ufeff")):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(bom)
            csv.writer(f, lineterminator=newline).writerows([header] + rows)
    lines = read_delivered_lines(spark, f"{scratch_dir}/*.csv", f"{scratch_dir}/landing")
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [(f, n) for f in ("a.csv", "b.csv") for n in (1, 2, 3)]
    parsed = sorted(tuple(r) for r in accepted_rows(parse_trade_lines(lines)).collect())
    assert [p[1] for p in parsed] == [2, 3, 2, 3]
    assert parsed[0][2:] == (2018, "bra", "Brazil", "arg", "Argentina", "107423", "Pumps, rotary", 5)
    assert parsed[1][2:] == (2018, None, "Brazil", "chn", "China", None, 'A "quoted" name', None)
    assert parsed[2][2:] == parsed[0][2:] and parsed[3][2:] == parsed[1][2:]


def test_files_read_in_splits_equal_the_line_table(spark, scratch_dir):
    from tradelens.plans import jobs

    folder = tables_dir("odd")
    want = sorted(map(repr, jobs.ingest_trade_csv(spark, folder).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # a file then spans several tasks
    try:
        loaded = jobs.load_trade_csv_files(spark, folder, out_root=scratch_dir)
        landing = spark.read.parquet(f"{scratch_dir}/trade/_landing/*")
        assert landing.groupBy("path").agg(F.count_distinct("split").alias("n")).agg(F.max("n")).first()[0] > 1
        assert sorted(map(repr, loaded.collect())) == want
        again = jobs.load_trade_csv_files(spark, folder, out_root=scratch_dir)
        assert again.count() == len(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_ingest_rerun_loads_each_file_once(spark, scratch_dir):
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir("sf0.001"), "trade_csv_lines"))
    first, bad = store.ingest_trade_csv(lines, f"{scratch_dir}/trade", f"{scratch_dir}/q", "load-1")
    again, _ = store.ingest_trade_csv(lines, f"{scratch_dir}/trade", f"{scratch_dir}/q", "load-1")
    n = first.count()
    assert again.count() == n and n > 0 and bad.count() > 0
    assert set(bad.columns) == {"file_name", "line_no", "line", "reason"}


def test_later_loads_skip_files_already_loaded(spark, scratch_dir):
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir("sf0.001"), "trade_csv_lines"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first_files = files[: len(files) // 2]
    early = lines.where(lines.file_name.isin(first_files))
    trade, quarantine = f"{scratch_dir}/trade", f"{scratch_dir}/q"
    a, _ = store.ingest_trade_csv(early, trade, quarantine, "load-1")
    b, _ = store.ingest_trade_csv(lines, trade, quarantine, "load-2")
    assert {r.file_name for r in a.collect()} <= set(first_files)
    assert not ({r.file_name for r in b.collect()} & set(first_files))
    everything = spark.read.parquet(f"{trade}/snapshot=*")
    keys = [(r.file_name, r.line_no) for r in everything.collect()]
    assert len(keys) == len(set(keys))
    assert len(keys) == accepted_rows(parse_trade_lines(lines)).count()


def test_load_release_replaces_only_its_year(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    flows = tables.read_trade_flows(spark, tables.table_path(folder, "trade_flows"))
    lines = tables.read_csv_lines(spark, tables.table_path(folder, "trade_csv_lines"))
    root = f"{scratch_dir}/store"
    store.seed_store(flows, root)
    t = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    after = store.load_trade_release(lines, root, 2016, t)
    again = store.load_trade_release(lines, root, 2016, t)
    accepted, _ = python_parse([tuple(r) for r in lines.collect()])
    release = [v for v in accepted.values() if v[0] == 2016]
    others = [tuple(r)[:8] for r in flows.collect() if r.year != 2016]
    want = sorted(others + release, key=repr)
    for result in (after, again):
        got = sorted((tuple(r)[:8] for r in result.collect()), key=repr)
        assert got == want
    stamps = {r.reported_at for r in after.where("year = 2016").collect()}
    assert stamps == {t.replace(tzinfo=None)}


def test_store_on_a_base_table_rewrites_only_the_release_year(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    base = tables.table_path(folder, "trade_flows")
    flows = tables.read_trade_flows(spark, base)
    lines = tables.read_csv_lines(spark, tables.table_path(folder, "trade_csv_lines"))
    root = f"{scratch_dir}/store"
    t = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    after = store.load_trade_release(lines, root, 2016, t, base_path=base)
    accepted, _ = python_parse([tuple(r) for r in lines.collect()])
    want = sorted([tuple(r)[:8] for r in flows.collect() if r.year != 2016]
                  + [v for v in accepted.values() if v[0] == 2016], key=repr)
    assert sorted((tuple(r)[:8] for r in after.collect()), key=repr) == want
    assert list(snapshots.current_year_paths(spark, root)) == [2016]


def test_empty_release_empties_its_year(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    flows = tables.read_trade_flows(spark, tables.table_path(folder, "trade_flows"))
    root = f"{scratch_dir}/store"
    store.seed_store(flows, root)
    empty = spark.createDataFrame([], schema.TRADE_CSV_LINES)
    after = store.load_trade_release(empty, root, 2018, dt.datetime(2019, 1, 1))
    assert after.where("year = 2018").count() == 0
    assert after.count() == flows.where("year <> 2018").count()


def test_apply_revisions_matches_sql_and_is_idempotent(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    first = jobs.apply_trade_revisions(spark, folder, store_root=None)
    root = f"{scratch_dir}/store"
    store.seed_store(tables.read_trade_flows(spark, tables.table_path(folder, "trade_flows")), root)
    revisions = tables.read_revisions(spark, tables.table_path(folder, "trade_revisions"))
    store.apply_trade_revisions(revisions, root)
    twice = store.apply_trade_revisions(revisions, root)
    want = duckdb_on(folder).sql(sql_statements.render("apply_trade_revisions", {})).fetchall()
    for df in (first, twice):
        assert same_rows([tuple(r) for r in df.collect()], want) is None


def test_uncommitted_snapshot_is_invisible(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    df = spark.createDataFrame([(1,)], "x int")
    snapshots.publish(df, root, "0001")
    # A snapshot folder without a commit marker, as a stopped job leaves it.
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{root}/snapshot=0002/_temporary/0")
    assert snapshots.committed_snapshots(spark, root) == ["0001"]
    assert [r.x for r in snapshots.read_latest(spark, root, "x int").collect()] == [1]


def test_long_and_odd_fields(spark):
    # Made-up lines with very long fields and stray quotes.
    header = "year,exporter_id,exporter_name,importer_id,importer_name,sitc2_code,product_name,value"
    long, quotes = "x" * 200_000, '""' * 100_000
    lines = [header, f'2018,,A,,B,,"{long}",1', f'2018,,A,,B,,"{quotes}",1', f'2018,,A,,B,,"{long},1',
             '2018,,A,,B,,ok "x" y,1', '2018,,A,,B,,"x" y,1', "2018,,A,,B,,x,12\r\r", f"2018,,A,,B,,{long},1"]
    df = spark.createDataFrame([("a.csv", i + 1, x) for i, x in enumerate(lines)], schema.TRADE_CSV_LINES)
    classified = parse_trade_lines(df)
    names = {r.line_no: r.product_name for r in accepted_rows(classified).collect()}
    assert names == {2: long, 3: '"' * 100_000, 5: 'ok "x" y', 8: long}
    assert {r.line_no for r in rejected_rows(classified).collect()} == {4, 6, 7}


def test_a_stopped_attempt_adds_no_rows(spark, scratch_dir):
    import os

    root, df = f"{scratch_dir}/table", spark.createDataFrame([(1, 5), (2, 6)], "year int, x int")
    for publish in (lambda: snapshots.publish(df, root, "0001"),
                    lambda: snapshots.publish_years(df, f"{root}-years", None, "0001", ())):
        publish()
    for folder, read in ((root, lambda: snapshots.read_latest(spark, root, df.schema)),
                         (f"{root}-years", lambda: snapshots.read_store(spark, f"{root}-years", df.schema))):
        path = snapshots.snapshot_path(spark, folder, "0001")
        os.rename(f"{path}/_SUCCESS", f"{path}/_stopped")  # as if the job had stopped before its end
        assert not snapshots.is_committed(spark, folder, "0001")
        snapshots.publish(df, folder, "0001") if folder == root else snapshots.publish_years(df, folder, None, "0001", ())
        assert sorted(r.x for r in read().collect()) == [5, 6]


def test_a_stopped_load_is_loaded_once_by_the_next(spark, scratch_dir, monkeypatch):
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir("sf0.001"), "trade_csv_lines"))
    trade, quarantine, publish = f"{scratch_dir}/trade", f"{scratch_dir}/q", snapshots.publish

    def stopping(df, root, *args):
        if root.endswith("_files"):
            raise KeyboardInterrupt
        return publish(df, root, *args)

    monkeypatch.setattr(snapshots, "publish", stopping)
    with pytest.raises(KeyboardInterrupt):
        store.ingest_trade_csv(lines, trade, quarantine, "load-1")
    assert store.read_loaded_trade(spark, trade).count() == 0
    monkeypatch.setattr(snapshots, "publish", publish)
    store.ingest_trade_csv(lines, trade, quarantine, "load-2")
    assert store.read_loaded_trade(spark, trade).count() == accepted_rows(parse_trade_lines(lines)).count()


def test_readers_of_the_newest_snapshot_ask_about_no_other(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/results"
    for n in range(6):
        snapshots.publish(spark.range(n), root, f"{n:03d}")
    asked, exists = [], snapshots._exists
    monkeypatch.setattr(snapshots, "_exists", lambda session, path: asked.append(path) or exists(session, path))
    assert snapshots.read_latest(spark, root, "id long").count() == 5
    assert len(asked) == 1
    assert snapshots.latest_path(spark, root, before="003").split("=")[-1].startswith("002.") and len(asked) == 2
    assert snapshots.is_committed(spark, root, "001") and len(asked) == 3


def test_parts_are_looked_for_until_all_are_found(spark, scratch_dir, monkeypatch):
    root, rows = f"{scratch_dir}/parts", "value int, key int"
    for n in range(5):
        snapshots.publish_partitions(spark.createDataFrame([(n, n % 2)], rows), root, "key", None, f"{n:03d}")
    listed, children = [], snapshots._children
    monkeypatch.setattr(snapshots, "_children", lambda session, path: listed.append(path) or children(session, path))
    found = snapshots.read_partitioned(spark, root, rows, "key", [0, 1]).collect()
    assert sorted(tuple(r) for r in found) == [(3, 1), (4, 0)]
    assert len(listed) == 3  # the table and its two newest snapshots


def test_lines_are_not_shuffled_to_get_their_headers(spark, scratch_dir):
    lines = tables.read_csv_lines(spark, tables.table_path(tables_dir("sf0.01"), "trade_csv_lines"))
    headers = store.stored_headers(lines, scratch_dir)
    parsed = parse_trade_lines(lines, headers)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert parsed.exceptAll(parse_trade_lines(lines)).isEmpty() and parsed.count() == parse_trade_lines(lines).count()
