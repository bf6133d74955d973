"""Plan shape (pushdown, pruning, no Python) and invariants between analyses."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.operators import baskets, charts, partners, specialization, totals
from tradelens.sources import tables


@pytest.fixture(scope="module")
def trade(spark):
    return tables.scan_trade(spark, tables.table_path(tables_dir("sf0.01"), "trade_flows"))


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("build", [
    lambda t: partners.exports_by_partner(t, "Verdania"),
    lambda t: partners.trade_ratio_with_code(t, "Verdania"),
    lambda t: baskets.export_basket(t, "Verdania"),
])
def test_country_filters_reach_the_scan(trade, build):
    plan = plan_text(build(trade))
    assert "EqualTo(year,2018)" in plan
    assert "Verdania" in plan.split("PushedFilters")[1].split("\n")[0]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "reported_at" not in read_schema


@pytest.mark.parametrize("build", [
    lambda t: totals.country_trade_totals(t),
    lambda t: totals.all_pairs_trade_ratio(t),
    lambda t: baskets.all_country_top_products(t),
    lambda t: specialization.sector_shares_by_digit(t),
    lambda t: charts.partner_comparison(t, "Verdania"),
])
def test_plain_analyses_scan_once_without_python(trade, build):
    plan = plan_text(build(trade))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Python" not in plan and "InPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_partner_totals_sum_to_total_exports(trade):
    by_partner = partners.exports_by_partner(trade, "Ostrevia").agg(F.sum("total")).first()[0]
    total = partners.exports_total_vs_partner(trade, "Ostrevia", "Verdania").first().total_exports
    assert by_partner == total


def test_unrounded_partner_shares_sum_to_one(trade):
    rows = partners.exports_by_partner(trade, "Verdania").collect()
    total = sum(r.total for r in rows if r.total is not None)
    assert sum(r.total / total for r in rows if r.total is not None) == pytest.approx(1.0)


def test_sector_shares_do_not_exceed_one(trade, spark):
    income = tables.scan_income(spark, tables.table_path(tables_dir("sf0.01"), "daily_income"))
    com = {r.country: r.commodity_share for r in
           specialization.commodity_share_vs_income(trade, income).collect()}
    ind = {r.country: r.industrial_share for r in
           specialization.industrial_share_vs_income(trade, income).collect()}
    for country in set(com) & set(ind):
        if com[country] is not None and ind[country] is not None and com[country] >= 0 \
                and ind[country] >= 0:
            assert com[country] + ind[country] <= 1.0 + 0.001


def test_comparison_rows_equal_single_country_answers(trade):
    rows = charts.partner_comparison(trade, "Verdania").collect()
    for r in rows[:5]:
        one = partners.exports_total_vs_partner(trade, r.partner, "Verdania").first()
        assert (r.total_exports, r.exports_to_country) == (one.total_exports, one.exports_to_partner)
    tops = charts.partner_top_products(trade, "Verdania").collect()
    partner = tops[0].partner
    mine = [(r.product_name, r.share_pct) for r in tops if r.partner == partner]
    mine.sort(key=lambda x: -x[1])
    single = [(r.product_name, r.share_pct) for r in baskets.top_products(trade, partner).collect()]
    assert mine == single


def test_results_do_not_depend_on_partitioning_or_split_rows(trade):
    base = sorted(map(tuple, totals.country_trade_totals(trade).collect()), key=repr)
    shuffled = sorted(map(tuple, totals.country_trade_totals(trade.repartition(13)).collect()),
                      key=repr)
    assert base == shuffled
    # Splitting every value into two rows that sum to it changes no total.
    half = F.floor(F.col("value") / 2)
    split = trade.withColumn("value", half).unionByName(
        trade.withColumn("value", F.col("value") - half))
    assert sorted(map(tuple, totals.country_trade_totals(split).collect()), key=repr) == base


def test_year_partitioned_table_prunes_folders_and_gives_the_same_answer(spark, trade, scratch_dir):
    flows = tables.read_trade_flows(spark, tables.table_path(tables_dir("sf0.01"), "trade_flows"))
    flows.write.partitionBy("year").parquet(f"{scratch_dir}/trade_flows.parquet")
    partitioned = tables.scan_trade(spark, f"{scratch_dir}/trade_flows.parquet")
    got = partners.exports_by_partner(partitioned, "Verdania")
    want = partners.exports_by_partner(trade, "Verdania")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    plan = plan_text(got)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan.split("PartitionFilters")[1]
