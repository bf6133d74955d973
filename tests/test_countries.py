"""One name per country: the panel and the conformed trade table on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import tables_dir
from tradelens import schema
from tradelens.operators import countries
from tradelens.plans import jobs

REPORTED = dt.datetime(2019, 1, 1)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up trade of two countries, one of them spelled in two ways."""
    flows = [(2018, "aaa", "Alpha", "bbb", "Beta", "700001", "pump", 60, REPORTED),
             (2018, "AAA", "Alfa", "bbb", "Beta", "700001", "Pumps", 60, REPORTED),
             (2018, "aaa", "Alfa", "bbb", "Beta", "100001", "x", 30, REPORTED),
             (2018, None, "World", "aaa", "Alpha", None, None, None, REPORTED)]
    income = [("Alfa", "aaa", 2018, 9.128), ("Alpha", None, 2018, None), ("Beta", "bbb", 2017, 5.0)]
    listed = [("aaa", "Alpha", "x"), ("bbb", "Beta", "x")]
    return (spark.createDataFrame(flows, schema.TRADE_FLOWS), spark.createDataFrame(income, schema.DAILY_INCOME),
            spark.createDataFrame(listed, schema.COUNTRIES))


def test_panel_joins_spellings(made_up):
    flows, income, listed = made_up
    names = countries.country_name_map(flows, income, listed)
    assert {r["name"]: r.country_id for r in names.collect()} == {
        "Alpha": "aaa", "Alfa": "aaa", "Beta": "bbb", "World": None}
    got = {tuple(r) for r in countries.country_year_panel(flows, income, names).collect()}
    assert got == {("Alpha", 2018, 150, None, 0.8, 0.2, 9.13), ("Beta", 2018, None, 150, None, None, None),
                   ("World", 2018, None, None, None, None, None)}


def test_conformed_trade_merges_variants_and_is_stable(spark, made_up):
    flows, income, listed = made_up
    products = spark.createDataFrame([("700001", "Pumps", "7", "Machines")], schema.SITC_PRODUCTS)
    once = countries.conform_trade(flows, countries.country_name_map(flows, income, listed), products)
    rows = sorted(map(repr, once.collect()))
    assert len(rows) == 3 and {r.exporter_name for r in once.collect()} == {"Alpha", "World"}
    twice = countries.conform_trade(once, countries.country_name_map(once, income, listed), products)
    assert sorted(map(repr, twice.collect())) == rows


def test_each_year_of_the_panel_balances(spark):
    rows = jobs.country_year_panel(spark, tables_dir("odd")).groupBy("year").sum("exports", "imports").collect()
    assert rows and all(r["sum(exports)"] == r["sum(imports)"] for r in rows)


def test_a_new_run_replaces_the_conformed_table(spark, tmp_path):
    first = jobs.conform_trade_store(spark, tables_dir("sf0.001"), str(tmp_path)).count()
    assert jobs.conform_trade_store(spark, tables_dir("sf0.001"), str(tmp_path)).count() == first > 0
