"""Worked answers on a 15-row table, and single-row variations of it.

The countries, products and figures below are made up for these tests. Brazil
exports 1,000,000 in total and the world 3,000,000; one value is NULL.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens import schema
from tradelens.operators import baskets, charts, partners, specialization

TRADE_ROWS = [
    ("bra", "Brazil", "chn", "China", "702222", "Soya", 600000),
    ("bra", "Brazil", "chn", "China", "802815", "Iron ore", 147989),
    ("bra", "Brazil", "arg", "Argentina", "107423", "Rotary pumps", 200000),
    ("bra", "Brazil", "arg", "Argentina", "207810", "Cars", 1006),
    ("bra", "Brazil", "arg", "Argentina", "311121", "Wine", 1004),
    ("bra", "Brazil", "cub", "Cuba", "909310", "Unclassified Transactions", 50000),
    ("bra", "Brazil", "deu", "Germany", "405417", "Medicines", 1),
    ("chn", "China", "bra", "Brazil", "107423", "Rotary pumps", 300000),
    ("chn", "China", "bra", "Brazil", "107423", "Rotary pumps", None),
    ("chn", "China", "deu", "Germany", "207810", "Cars", 700000),
    ("arg", "Argentina", "bra", "Brazil", "311121", "Wine", 50000),
    ("arg", "Argentina", "bra", "Brazil", "702222", "Soya", 50000),
    ("deu", "Germany", "bra", "Brazil", "207810", "Cars", 400000),
    ("nor", "Norway", "bra", "Brazil", "802815", "Iron ore", 100000),
    ("cub", "Cuba", "chn", "China", "311121", "Wine", 400000),
]

INCOME_ROWS = [
    ("Brazil", 2018, 14.126), ("Brazil", 2017, 13.5), ("China", 2018, 10.0),
    ("Argentina", 2018, None), ("Germany", 2018, 55.554), ("Norway", 2017, 70.0),
]


def make_trade(spark, rows):
    full = [(2018, e_id, e, i_id, i, code, name, value, None)
            for e_id, e, i_id, i, code, name, value in rows]
    return spark.createDataFrame(full, schema.TRADE)


@pytest.fixture(scope="module")
def trade(spark):
    return make_trade(spark, TRADE_ROWS)


@pytest.fixture(scope="module")
def income(spark):
    return spark.createDataFrame(INCOME_ROWS, schema.INCOME)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_exports_by_partner_order(trade):
    got = rows(partners.exports_by_partner(trade, "Brazil"), "partner", "partner_code", "total")
    assert got == [("China", "CHN", 747989), ("Argentina", "ARG", 202010),
                   ("Cuba", "CUB", 50000), ("Germany", "DEU", 1)]


def test_imports_skip_null_and_break_ties_by_name(trade):
    got = rows(partners.imports_by_partner(trade, "Brazil"), "partner", "total")
    assert got == [("Germany", 400000), ("China", 300000), ("Argentina", 100000), ("Norway", 100000)]


def test_trade_ratio_drops_one_way_partners(trade):
    expected = [("Germany", 0.0), ("Argentina", 2.02), ("China", 2.493)]
    assert rows(partners.trade_ratio(trade, "Brazil"), "partner", "trade_ratio") == expected
    with_code = rows(partners.trade_ratio_with_code(trade, "Brazil"),
                     "partner", "partner_code", "trade_ratio")
    assert with_code == [("Germany", "DEU", 0.0), ("Argentina", "ARG", 2.02), ("China", "CHN", 2.493)]


def test_export_basket_floor_tests_rounded_share(trade):
    got = rows(baskets.export_basket(trade, "Brazil"), "product_name", "share")
    assert got == [("Soya", 0.6), ("Rotary pumps", 0.2), ("Iron ore", 0.14799),
                   ("Unclassified Transactions", 0.05), ("Cars", 0.00101)]


def test_export_destinations(trade):
    got = sorted(r.partner for r in partners.export_destinations(trade, "Brazil").collect())
    assert got == ["Argentina", "China", "Cuba", "Germany"]


@pytest.mark.parametrize("country,expected", [
    ("China", (1000000, 300000)), ("Cuba", (400000, None)), ("Atlantis", (None, None))])
def test_exports_total_vs_partner_is_one_row(trade, country, expected):
    got = rows(partners.exports_total_vs_partner(trade, country, "Brazil"),
               "total_exports", "exports_to_partner")
    assert got == [expected]


def test_top_products_keep_excluded_in_denominator(trade):
    got = rows(baskets.top_products(trade, "Brazil"), "product_name", "share_pct")
    assert got == [("Soya", 60.0), ("Rotary pumps", 20.0), ("Iron ore", 14.799),
                   ("Cars", 0.101), ("Wine", 0.1)]


def test_commodity_share_keeps_null_income(trade, income):
    got = rows(specialization.commodity_share_vs_income(trade, income),
               "country", "commodity_share", "median_income")
    assert got == [("Brazil", 0.748, 14.13), ("Argentina", 0.5, None)]


def test_industrial_share(trade, income):
    got = rows(specialization.industrial_share_vs_income(trade, income),
               "country", "industrial_share", "median_income")
    assert got == [("China", 1.0, 10.0), ("Germany", 1.0, 55.55), ("Brazil", 0.201, 14.13)]


def test_rca_cross_product_and_standard(trade, income):
    cross = rows(specialization.rca_cross_product(trade, income, "107423", "311121"),
                 "country", "rca", "median_income")
    assert cross == [("China", 1.996, 10.0), ("Brazil", 1.33, 14.13)]
    standard = rows(specialization.rca_vs_income(trade, income, "107423"),
                    "country", "rca", "median_income")
    assert standard == [("China", 1.8, 10.0), ("Brazil", 1.2, 14.13)]


def test_ratio_map_log_of_rounded_ratio(trade):
    got = {r.partner: (r.log_ratio, r.scale_pos)
           for r in charts.ratio_map_data(trade, "Brazil").collect()}
    assert got["Germany"][0] is None and got["Germany"][1] == 0.0
    assert got["Argentina"][0] == pytest.approx(0.305351, abs=1e-6)
    assert got["China"][0] == pytest.approx(0.396722, abs=1e-6)


def test_scale_position_is_null_only_for_null_input(spark):
    from tradelens.functions import clamp_scale
    df = spark.createDataFrame([(None,), (5.0,), (10.0,), (20.0,)], "x double")
    got = [r[0] for r in df.select(clamp_scale(F.col("x"), 9, 11)).collect()]
    assert got == [None, 0.0, 0.5, 1.0]


def test_zero_import_gives_null_ratio_sorted_first(spark):
    trade = make_trade(spark, TRADE_ROWS + [("cub", "Cuba", "bra", "Brazil", "311121", "Wine", 0)])
    got = rows(partners.trade_ratio(trade, "Brazil"), "partner", "trade_ratio")
    assert got[0] == ("Cuba", None)


def test_self_flow_has_ratio_one(spark):
    trade = make_trade(spark, TRADE_ROWS + [("bra", "Brazil", "bra", "Brazil", "702222", "Soya", 10)])
    got = dict(rows(partners.trade_ratio(trade, "Brazil"), "partner", "trade_ratio"))
    assert got["Brazil"] == 1.0


def test_codes_sharing_a_name_merge_with_smallest_code(spark):
    trade = make_trade(spark, TRADE_ROWS + [("bra", "Brazil", "chn", "China", "702221", "Soya", 1)])
    soya = [r for r in baskets.export_basket(trade, "Brazil").collect() if r.product_name == "Soya"]
    assert len(soya) == 1 and soya[0].product_code == "702221"


def test_duplicate_income_row_keeps_lower_estimate(trade, spark):
    income = spark.createDataFrame(INCOME_ROWS + [("Brazil", 2018, 9.5)], schema.INCOME)
    got = [r for r in specialization.commodity_share_vs_income(trade, income).collect()
           if r.country == "Brazil"]
    assert len(got) == 1 and got[0].median_income == 9.5


def test_null_value_in_sector_gives_null_share(spark, income):
    trade = make_trade(spark, TRADE_ROWS + [("deu", "Germany", "bra", "Brazil", "702222", "Soya", None)])
    got = dict(rows(specialization.commodity_share_vs_income(trade, income),
                    "country", "commodity_share"))
    assert "Germany" in got and got["Germany"] is None


def test_null_product_name_in_basket_not_in_top_products(spark):
    trade = make_trade(spark, TRADE_ROWS + [("bra", "Brazil", "chn", "China", "702223", None, 900000)])
    basket_names = [r.product_name for r in baskets.export_basket(trade, "Brazil").collect()]
    top_names = [r.product_name for r in baskets.top_products(trade, "Brazil").collect()]
    assert None in basket_names and None not in top_names


def test_baseline_nobody_exports_gives_null_rca(trade, income):
    got = rows(specialization.rca_cross_product(trade, income, "107423", "999999"), "country", "rca")
    assert sorted(got) == [("Brazil", None), ("China", None)]


def test_empty_trade(spark, income):
    empty = make_trade(spark, [])
    assert rows(partners.exports_total_vs_partner(empty, "Brazil", "China"),
                "total_exports", "exports_to_partner") == [(None, None)]
    assert partners.exports_by_partner(empty, "Brazil").count() == 0
    assert baskets.export_basket(empty, "Brazil").count() == 0
    assert specialization.commodity_share_vs_income(empty, income).count() == 0


def test_names_with_accents_and_quotes_bind_as_parameters(spark):
    # Made-up names with an apostrophe, an accent and a comma.
    trade = make_trade(spark, [("civ", "Côte d'Ivoire", "bra", "Brazil", "107423", "Pumps, rotary", 5)])
    got = rows(partners.exports_by_partner(trade, "Côte d'Ivoire"), "partner", "total")
    assert got == [("Brazil", 5)]
