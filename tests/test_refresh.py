"""Refresh jobs store every dataset; a rerun replaces what readers see."""

from __future__ import annotations

from tests.conftest import tables_dir
from tradelens.operators import charts, partners
from tradelens.plans import refresh
from tradelens.sources import snapshots, tables


def test_overview_refresh_stores_five_datasets_and_rerun_replaces(spark, scratch_dir):
    trade = tables.scan_trade(spark, tables.table_path(tables_dir("sf0.01"), "trade_flows"))
    out = f"{scratch_dir}/overview"
    first = {r.dataset: r.rows for r in refresh.overview_page_refresh(trade, "Verdania", out).collect()}
    second = {r.dataset: r.rows for r in refresh.overview_page_refresh(trade, "Verdania", out).collect()}
    assert first == second
    assert set(first) == {"ratio_map", "export_map", "import_map", "basket_treemap", "destinations"}
    expected = {
        "ratio_map": charts.ratio_map_data(trade, "Verdania").count(),
        "export_map": charts.export_map_data(trade, "Verdania").count(),
        "import_map": charts.import_map_data(trade, "Verdania").count(),
        "basket_treemap": charts.basket_treemap_data(trade, "Verdania").count(),
        "destinations": partners.export_destinations(trade, "Verdania").count(),
    }
    assert first == expected
    for name, rows in expected.items():
        stored = snapshots.read_latest(spark, f"{out}/{name}", _schema_of(spark, out, name))
        assert stored.count() == rows
        assert len(snapshots.committed_snapshots(spark, f"{out}/{name}")) == 2


def test_comparison_refresh_counts_even_when_empty(spark, scratch_dir):
    trade = tables.scan_trade(spark, tables.table_path(tables_dir("sf0.01"), "trade_flows"))
    out = f"{scratch_dir}/comparison"
    got = {r.dataset: r.rows for r in
           refresh.country_comparison_refresh(trade, "Nowhere Land", out).collect()}
    assert got == {"partner_comparison": 0, "partner_top_products": 0}
    got = {r.dataset: r.rows for r in refresh.country_comparison_refresh(trade, "Verdania", out).collect()}
    assert got["partner_comparison"] == charts.partner_comparison(trade, "Verdania").count()
    assert got["partner_top_products"] == charts.partner_top_products(trade, "Verdania").count()


def _schema_of(spark, out, name):
    sid = snapshots.committed_snapshots(spark, f"{out}/{name}")[-1]
    return spark.read.parquet(snapshots.snapshot_path(spark, f"{out}/{name}", sid)).schema


def test_results_can_be_stored_as_csv(spark, scratch_dir):
    # Made-up names with a comma and a quote, which CSV output must quote.
    df = spark.createDataFrame([("Côte d'Or, Republic of", 'Pumps, "rotary"', 5)],
                               "country string, product string, total bigint")
    sid = snapshots.publish(df, f"{scratch_dir}/report", fmt="csv")
    back = spark.read.option("header", "true").option("escape", '"').schema(df.schema).csv(
        snapshots.snapshot_path(spark, f"{scratch_dir}/report", sid))
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]
