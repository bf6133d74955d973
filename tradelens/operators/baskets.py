"""Export and import baskets: product shares, top products, concentration.

Shares are taken per exporter over product *names* (two codes sharing a name
merge; NULL names form one group) and carry the smallest code of the group.
The all-country versions partition their windows by exporter over a table
already reduced to one row per exporter and product, so a hot exporter costs
at most one row per product, never one per flow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import rounded_ratio
from tradelens.operators.common import (
    CATCH_ALL_PRODUCT, DEFAULT_YEAR, flows_of_year, sum_with_min_code)


def _name_shares(rows: DataFrame, owner: str, digits: int) -> DataFrame:
    """``owner, product_name, product_code, total, share`` for each product name.

    ``share`` is the name's sum over the owner's sum of all rows, rounded to
    ``digits`` places; sums skip NULL values.
    """
    per_name = sum_with_min_code(
        rows, {owner: F.col(owner), "product_name": F.col("product_name")},
        F.col("product_code"), "product_code", {"total": F.sum("value")})
    by_owner = Window.partitionBy(owner)
    return per_name.withColumn(
        "share", rounded_ratio(F.col("total"), F.sum("total").over(by_owner), digits))


def all_country_export_basket(trade: DataFrame, min_share: float = 0.001,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Every exporter's basket: product-name shares strictly above ``min_share``.

    The floor is tested on the share rounded to 5 places, so 0.001004 is
    dropped at the default floor.
    """
    shares = _name_shares(flows_of_year(trade, year), "exporter_name", 5)
    return (shares.where(F.col("share") > F.lit(min_share))
            .select(F.col("exporter_name").alias("exporter"), "product_name", "product_code", "share"))


def all_country_import_basket(trade: DataFrame, min_share: float = 0.001,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Every importer's basket: product-name shares of its imports above ``min_share``.

    The mirror of :func:`all_country_export_basket`, for import-side
    comparison pages; one aggregate and a window per importer over the
    reduced table.
    """
    shares = _name_shares(flows_of_year(trade, year), "importer_name", 5)
    return (shares.where(F.col("share") > F.lit(min_share))
            .select(F.col("importer_name").alias("importer"), "product_name", "product_code", "share"))


def export_basket(trade: DataFrame, country: str, min_share: float = 0.001,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    """One country's export basket, largest share first, ties by name."""
    rows = flows_of_year(trade, year).where(F.col("exporter_name") == F.lit(country))
    shares = _name_shares(rows, "exporter_name", 5)
    return (shares.where(F.col("share") > F.lit(min_share))
            .select("product_name", "product_code", "share")
            .orderBy(F.desc_nulls_last("share"), F.asc_nulls_first("product_name")))


def import_basket(trade: DataFrame, country: str, min_share: float = 0.001,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    """Mirror of :func:`export_basket`: product shares of one country's imports."""
    rows = flows_of_year(trade, year).where(F.col("importer_name") == F.lit(country))
    shares = _name_shares(rows, "importer_name", 5)
    return (shares.where(F.col("share") > F.lit(min_share))
            .select("product_name", "product_code", "share")
            .orderBy(F.desc_nulls_last("share"), F.asc_nulls_first("product_name")))


def _percent_shares(rows: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """Shares as percentages, taken over all rows, then excluded names dropped.

    The share is rounded to 5 places before it is multiplied by 100, and the
    percentage is rounded to 3 places to remove float noise.
    """
    shares = _name_shares(rows, "exporter_name", 5)
    pct = shares.withColumn("share_pct", F.round(F.col("share") * F.lit(100.0), 3))
    excluded = list(exclude)
    keep = F.col("product_name").isNotNull()
    if excluded:
        keep = keep & ~F.col("product_name").isin(excluded)
    return pct.where(keep)


def top_products(trade: DataFrame, country: str, k: int = 5,
                 exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                 year: int = DEFAULT_YEAR) -> DataFrame:
    """A country's ``k`` largest products as a percentage of all its exports.

    Excluded names stay in the denominator. Ties are broken by product name.
    """
    rows = flows_of_year(trade, year).where(F.col("exporter_name") == F.lit(country))
    pct = _percent_shares(rows, exclude)
    return (pct.orderBy(F.desc_nulls_last("share_pct"), F.asc("product_name")).limit(k)
            .select("product_name", "product_code", "share_pct"))


def ranked_top_products(rows: DataFrame, k: int, exclude: Iterable[str]) -> DataFrame:
    """``exporter, rank, product_name, product_code, share_pct`` for every exporter in ``rows``."""
    pct = _percent_shares(rows, exclude)
    order = Window.partitionBy("exporter_name").orderBy(
        F.desc_nulls_last("share_pct"), F.asc("product_name"))
    ranked = pct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("exporter_name").alias("exporter"), F.col("rank").cast("int"),
                         "product_name", "product_code", "share_pct")


def all_country_top_products(trade: DataFrame, k: int = 5,
                             exclude: Iterable[str] = (CATCH_ALL_PRODUCT,),
                             year: int = DEFAULT_YEAR) -> DataFrame:
    """Every exporter's ``k`` largest products, ranked 1..k (a per-group top-k)."""
    return ranked_top_products(flows_of_year(trade, year), k, exclude)


def exporter_product_totals(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every exporter's total and row count per product code (NULL codes one group).

    ``product_name`` is the smallest non-NULL name seen with the code.
    """
    rows = flows_of_year(trade, year)
    stage1 = rows.groupBy("exporter_name", "product_code", "product_name").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("flows"))
    out = stage1.groupBy("exporter_name", "product_code").agg(
        F.min("product_name").alias("product_name"),
        F.sum("total").cast("bigint").alias("total"),
        F.sum("flows").cast("bigint").alias("flows"))
    return out.select(F.col("exporter_name").alias("exporter"), "product_code",
                      "product_name", "total", "flows")


def export_concentration(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Herfindahl index of each exporter's exports over product codes.

    Only exporters whose total is positive; NULL codes form one group and
    groups whose sum is NULL are skipped. ``hhi`` is 1 for a single product.
    """
    per_code = flows_of_year(trade, year).groupBy("exporter_name", "product_code").agg(
        F.sum("value").alias("total"))
    with_total = per_code.withColumn(
        "exporter_total", F.sum("total").over(Window.partitionBy("exporter_name")))
    positive = with_total.where(F.col("exporter_total") > 0)
    share = F.col("total").cast("double") / F.col("exporter_total").cast("double")
    return positive.groupBy(F.col("exporter_name").alias("exporter")).agg(
        F.count("total").cast("bigint").alias("products"),
        F.sum(share * share).alias("hhi"))
