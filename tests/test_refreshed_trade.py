"""Previewed releases, the whole refresh, unusual flows and buyers over years."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens import schema
from tradelens.operators import outliers
from tradelens.plans import jobs, store

REPORTED = dt.datetime(2019, 1, 1)


def test_exact_medians_of_keys_that_span_tasks(spark):
    rng = random.Random(3)
    counts = {("hot", v / 4): rng.randint(1, 9) for v in rng.sample(range(9999), 3000)}
    counts |= {("even", 1.0): 2, ("even", 4.0): 2, ("odd", 1.0): 1, ("odd", 4.0): 2, ("one", 7.0): 1}
    rows = spark.createDataFrame([(*k, n) for k, n in counts.items()], "name string, size double, n long")
    values = defaultdict(list)
    for (name, size), n in counts.items():
        values[name] += [size] * n
    with_tasks = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        for coalesce in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
            found = outliers.exact_medians(rows, "name", "size", "n").collect()
            assert {r.name: r["median"] for r in found} == {k: statistics.median(v) for k, v in values.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_tasks)


def test_unusual_flows_of_odd_rows(spark):
    # Made-up values: repeated rows, an even count, one value only, and rows without a code or a positive value.
    values = {"hot": [7, 7, 7, 9, 12, 15, 15, 30, 900000, 900000], "even": [1, 10, 100, 1000], "flat": [5] * 4 + [10**9],
              "one": [3], None: [1, 1, 10**9], "none": [None, 0, -5]}
    rows = [(2018, None, "A", None, "B", code, None, value, REPORTED) for code, some in values.items() for value in some]
    wanted = []
    for code in ("hot", "even"):
        sizes = [math.log10(v) for v in values[code]]
        usual = statistics.median(sizes)
        spread = statistics.median(abs(x - usual) for x in sizes)
        scores = [(code, v, 0.6745 * (x - usual) / spread) for v, x in zip(values[code], sizes, strict=True)]
        wanted += [(code, v, pytest.approx(score)) for code, v, score in scores if abs(score) > 0.9]
    found = outliers.unusual_flows(spark.createDataFrame(rows, schema.TRADE), 0.9).collect()
    assert len(wanted) == 4
    assert sorted((r.product_code, r.value, r.score) for r in found) == sorted(wanted, key=lambda row: row[:2])
    assert outliers.unusual_flows(spark.createDataFrame([], schema.TRADE)).collect() == []


def test_unusual_flows_are_found_without_shuffling_the_flows(spark):
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # well below the size of the flows
    try:
        plan = jobs.unusual_flows(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_changes_of_a_made_up_release(spark):
    def flows(*rows):
        return spark.createDataFrame([(2018, None, a, None, "Beta", code, None, value, REPORTED)
                                      for a, code, value in rows], schema.TRADE_FLOWS)

    old = flows(("A", "1", 5), ("A", "1", 5), ("B", None, 1), ("C", "1", None), ("D", "1", 3))
    new = flows(("A", "1", 10), ("B", None, 2), ("B", None, None), ("C", "1", None), ("E", "1", None))
    found = {(r.exporter, r.product_code): (r.status, r.old_value, r.new_value)
             for r in store.release_changes(old, new).collect()}
    assert found == {("A", "1"): ("same", 10, 10), ("B", None): ("changed", 1, 2), ("C", "1"): ("same", None, None),
                     ("D", "1"): ("removed", 3, None), ("E", "1"): ("added", None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_add_up_to_what_the_load_changes(spark, folder):
    total = F.coalesce(F.sum("value"), F.lit(0))
    before = spark.read.parquet(f"{tables_dir(folder)}/trade_flows.parquet").agg(total).first()[0]
    after = jobs.load_trade_release(spark, tables_dir(folder)).agg(total).first()[0]
    changes = jobs.release_changes(spark, tables_dir(folder))
    old, new = changes.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("old_value", "new_value")]).first()
    assert new - old == after - before


def test_a_refresh_stores_trade_and_totals_that_agree(spark, tmp_path):
    def refreshed():
        return sorted(map(repr, jobs.refresh_trade_tables(spark, tables_dir("sf0.001"), out_root=str(tmp_path)).collect()))

    first = refreshed()
    assert first and refreshed() == first
    sums = [F.sum("total"), F.sum("flows")]
    totals = jobs.snapshots.latest_path(spark, f"{tmp_path}/flow_totals")
    trade = spark.read.parquet(jobs.snapshots.latest_path(spark, f"{tmp_path}/refreshed_trade"))
    by_year = {r[0]: tuple(r[1:]) for r in spark.read.parquet(totals).groupBy("year").agg(*sums).collect()}
    assert by_year == {r[0]: tuple(r[1:]) for r in trade.groupBy("year").agg(F.sum("value"), F.count("*")).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revised_flows_are_found_without_sorting_all_flows(spark, folder):
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    found = {}
    try:
        for threshold, join in ((most, "BroadcastHashJoin"), ("-1", "ShuffledHashJoin")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            effects = jobs.revision_effects(spark, tables_dir(folder))
            plan = effects._jdf.queryExecution().executedPlan().toString()
            assert [line for line in plan.splitlines() if "LeftSemi" in line and join in line]
            found[join] = sorted(map(repr, effects.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert found["BroadcastHashJoin"] == found["ShuffledHashJoin"] != []


def test_buyers_over_all_ranges_of_years(spark):
    buyers = defaultdict(set)
    for r in spark.read.parquet(f"{tables_dir('sf0.01')}/trade_flows.parquet").select(
            "exporter_name", "year", "importer_name").distinct().collect():
        buyers[r.exporter_name, r.year].add(r.importer_name)
    found = {tuple(r)[:3]: r.partners_estimate for r in jobs.partners_over_years(spark, tables_dir("sf0.01")).collect()}
    wanted = {(e, a, b): set().union(*(buyers.get((e, y), ()) for y in range(a, b + 1)))
              for e, a in buyers for f, b in buyers if e == f and a <= b}
    assert found.keys() == wanted.keys()
    assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in wanted.items())
