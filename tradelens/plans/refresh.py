"""Refresh jobs: rebuild and store the datasets behind the dashboard pages.

Each dataset is written as its own snapshot table under ``out_root``; a rerun
writes new snapshots, which replace what readers see (nothing is appended to
the previous data, nothing is deleted). The returned DataFrame lists the row
count of every dataset, read back from what was stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import charts, partners
from tradelens.operators.common import CATCH_ALL_PRODUCT, DEFAULT_YEAR, flows_of_year, materialize
from tradelens.sources import snapshots


def _store_all(datasets: dict[str, DataFrame], out_root: str, run_id: str) -> DataFrame:
    counts = None
    for name, df in datasets.items():
        root = f"{out_root.rstrip('/')}/{name}"
        snapshots.publish(df, root, run_id)
        stored = df.sparkSession.read.schema(df.schema).parquet(
            snapshots.snapshot_path(df.sparkSession, root, run_id))
        row = stored.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("dataset"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def overview_page_refresh(trade: DataFrame, country: str, out_root: str,
                          year: int = DEFAULT_YEAR, run_id: str | None = None) -> DataFrame:
    """Store the five overview datasets of ``country``; one row per dataset with its size.

    Datasets: ``ratio_map``, ``export_map``, ``import_map``, ``basket_treemap``
    and ``destinations``, each with its analysis' default parameters. All five
    need only sums of what the country exports or imports in ``year``. These
    are taken from the fact table once and checkpointed: one row per partner,
    code and product.
    """
    run_id = run_id or snapshots.new_snapshot_id()
    touches = (F.col("exporter_name") == F.lit(country)) | (F.col("importer_name") == F.lit(country))
    keys = [c for c in trade.columns if c not in ("value", "reported_at")]
    trade = materialize(flows_of_year(trade, year).where(touches).groupBy(*keys).agg(F.sum("value").alias("value")))
    datasets = {
        "ratio_map": charts.ratio_map_data(trade, country, year=year),
        "export_map": charts.export_map_data(trade, country, year=year),
        "import_map": charts.import_map_data(trade, country, year=year),
        "basket_treemap": charts.basket_treemap_data(trade, country, year=year),
        "destinations": partners.export_destinations(trade, country, year),
    }
    return _store_all(datasets, out_root, run_id)


def country_comparison_refresh(trade: DataFrame, country: str, out_root: str, k: int = 5,
                               exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                               year: int = DEFAULT_YEAR, run_id: str | None = None) -> DataFrame:
    """Store the comparison data for every partner choice at once.

    ``partner_comparison`` and ``partner_top_products`` are written clustered
    by partner, so the page reads one partner's rows from few files.
    """
    run_id = run_id or snapshots.new_snapshot_id()
    datasets = {
        "partner_comparison": charts.partner_comparison(trade, country, year)
        .repartition("partner").sortWithinPartitions("partner"),
        "partner_top_products": charts.partner_top_products(trade, country, k, exclude, year)
        .repartition("partner").sortWithinPartitions("partner", "rank"),
    }
    return _store_all(datasets, out_root, run_id)
