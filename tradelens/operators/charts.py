"""Chart-ready tables for maps, treemaps and country comparison pages.

A chart's fixed colour range becomes a ``scale_pos`` column in [0, 1], so the
front end only draws. The comparison tables answer every choice of the
country picker at once, instead of one query per click.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import clamp_scale, positive_log10
from tradelens.operators import baskets, partners
from tradelens.operators.common import (
    CATCH_ALL_PRODUCT, DEFAULT_YEAR, flows_of_year, sum_with_min_code)


def _with_log_scale(df: DataFrame, measure: str, log_name: str, lo: float, hi: float) -> DataFrame:
    df = df.withColumn(log_name, positive_log10(F.col(measure)))
    return df.withColumn("scale_pos", clamp_scale(F.col(log_name), lo, hi))


def export_map_data(trade: DataFrame, country: str, scale: tuple[float, float] = (9, 11),
                    year: int = DEFAULT_YEAR) -> DataFrame:
    """:func:`exports_by_partner` plus ``log_total`` and its colour position."""
    return _with_log_scale(partners.exports_by_partner(trade, country, year),
                           "total", "log_total", *scale)


def import_map_data(trade: DataFrame, country: str, scale: tuple[float, float] = (6, 11),
                    year: int = DEFAULT_YEAR) -> DataFrame:
    """:func:`imports_by_partner` plus ``log_total`` and its colour position."""
    return _with_log_scale(partners.imports_by_partner(trade, country, year),
                           "total", "log_total", *scale)


def ratio_map_data(trade: DataFrame, country: str, scale: tuple[float, float] = (0.1, 3),
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """:func:`trade_ratio_with_code` plus the log of the rounded ratio.

    The colour position is taken on the ratio itself, not on its log; a ratio
    that rounds to 0 has a NULL log but a position of 0.
    """
    lo, hi = scale
    df = partners.trade_ratio_with_code(trade, country, year)
    return (df.withColumn("log_ratio", positive_log10(F.col("trade_ratio")))
            .withColumn("scale_pos", clamp_scale(F.col("trade_ratio"), lo, hi)))


def basket_treemap_data(trade: DataFrame, country: str, min_share: float = 0.001,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """:func:`export_basket` plus each tile's ``area`` among the retained shares."""
    basket = baskets.export_basket(trade, country, min_share, year)
    retained = Window.partitionBy()
    return (basket.withColumn("area", F.round(F.col("share") / F.sum("share").over(retained), 6))
            .orderBy(F.desc_nulls_last("share"), F.asc_nulls_first("product_name")))


def world_export_map(trade: DataFrame, scale: tuple[float, float] = (9, 11),
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """Every exporter's total, upper-case code, log total and colour position."""
    per = sum_with_min_code(flows_of_year(trade, year), {"country": F.col("exporter_name")},
                            F.upper("exporter_id"), "country_code", {"total": F.sum("value")})
    per = per.select("country", "country_code", F.col("total").cast("bigint").alias("total"))
    return _with_log_scale(per, "total", "log_total", *scale)


def _destination_rows(trade: DataFrame, country: str, year: int) -> tuple[DataFrame, DataFrame]:
    """The buyers of ``country`` and what each of them exported of each product.

    The year's rows are summed before the join, so partial sums rather than
    raw rows are shuffled, however large one exporter is.
    """
    dest = partners.export_destinations(trade, country, year)
    rows = (flows_of_year(trade, year).groupBy("exporter_name", "product_name", "product_code")
            .agg(F.sum("value").alias("value")))
    by_buyers = rows.join(dest, rows["exporter_name"] == dest["partner"], "left_semi")
    return dest, by_buyers


def partner_comparison(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For every buyer of ``country``: its total exports and its exports to ``country``.

    Each row equals :func:`exports_total_vs_partner` of that buyer; a buyer
    that exports nothing keeps a row of NULLs. One pass over the year's rows:
    every row adds its value to its exporter, and a row exported by
    ``country`` also marks its importer as a buyer.
    """
    is_home_export = F.col("exporter_name") == F.lit(country)
    as_exporter = F.struct(F.col("exporter_name").alias("partner"), F.col("value").alias("value"),
                           F.col("importer_name").alias("importer"), F.lit(0).alias("buyer"))
    as_buyer = F.struct(F.col("importer_name").alias("partner"),
                        F.lit(None).cast("bigint").alias("value"),
                        F.lit(None).cast("string").alias("importer"), F.lit(1).alias("buyer"))
    records = F.when(is_home_export, F.array(as_exporter, as_buyer)).otherwise(F.array(as_exporter))
    exploded = flows_of_year(trade, year).select(F.inline(records))
    per = exploded.groupBy("partner").agg(
        F.sum("value").cast("bigint").alias("total_exports"),
        F.sum(F.when(F.col("importer") == F.lit(country), F.col("value")))
        .cast("bigint").alias("exports_to_country"),
        F.max("buyer").alias("buyer"))
    return per.where(F.col("buyer") == 1).select("partner", "total_exports", "exports_to_country")


def partner_top_products(trade: DataFrame, country: str, k: int = 5,
                         exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """For every buyer of ``country``: its ``k`` largest export products, ranked."""
    _, by_buyers = _destination_rows(trade, country, year)
    ranked = baskets.ranked_top_products(by_buyers, k, exclude)
    return ranked.withColumnRenamed("exporter", "partner")


__all__ = ["basket_treemap_data", "export_map_data", "import_map_data", "partner_comparison",
           "partner_top_products", "ratio_map_data", "world_export_map"]
