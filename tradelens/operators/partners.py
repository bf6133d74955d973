"""Partner analyses of one country: totals per buyer or seller, ratios, balances.

Each function filters the fact table to one year and to the rows that touch
the chosen country, which Parquet prunes by statistics, then aggregates. Only
that first aggregate grows with the data; everything after it is at most one
row per partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import rounded_ratio
from tradelens.operators.common import DEFAULT_YEAR, flows_of_year, sum_with_min_code


def _exports_of(trade: DataFrame, country: str, year: int) -> DataFrame:
    return flows_of_year(trade, year).where(F.col("exporter_name") == F.lit(country))


def _imports_of(trade: DataFrame, country: str, year: int) -> DataFrame:
    return flows_of_year(trade, year).where(F.col("importer_name") == F.lit(country))


def _partner_totals(rows: DataFrame, partner_col: str, code_col: str) -> DataFrame:
    out = sum_with_min_code(rows, {"partner": F.col(partner_col)}, F.upper(code_col),
                            "partner_code", {"total": F.sum("value")})
    return (out.select("partner", "partner_code", F.col("total").cast("bigint").alias("total"))
            .orderBy(F.desc_nulls_last("total"), F.asc("partner")))


def exports_by_partner(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total exports of ``country`` to each buyer, with the buyer's upper-case code.

    Columns ``partner, partner_code, total``; largest total first, ties by
    partner name.
    """
    return _partner_totals(_exports_of(trade, country, year), "importer_name", "importer_id")


def imports_by_partner(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total imports of ``country`` from each seller, with the seller's upper-case code."""
    return _partner_totals(_imports_of(trade, country, year), "exporter_name", "exporter_id")


def _two_way_sums(trade: DataFrame, country: str, year: int, with_code: bool) -> DataFrame:
    """Export and import sums per partner of ``country`` in one pass over the data.

    A row where the country is the exporter counts on the export side of its
    importer, a row where it is the importer on the import side of its
    exporter; a self-flow counts on both sides of the country's own row.
    """
    is_export = F.col("exporter_name") == F.lit(country)
    is_import = F.col("importer_name") == F.lit(country)
    rows = flows_of_year(trade, year).where(is_export | is_import)
    partner = F.when(is_export, F.col("importer_name")).otherwise(F.col("exporter_name"))
    sums = {
        "exports": F.sum(F.when(is_export, F.col("value"))),
        "imports": F.sum(F.when(is_import, F.col("value"))),
        "export_rows": F.count(F.when(is_export, F.lit(1))),
        "import_rows": F.count(F.when(is_import, F.lit(1))),
    }
    if with_code:
        return sum_with_min_code(rows, {"partner": partner},
                                 F.when(is_export, F.upper("importer_id")), "partner_code", sums)
    return rows.groupBy(partner.alias("partner")).agg(
        *[expr.alias(name) for name, expr in sums.items()])


def _ratio_rows(sums: DataFrame, columns: list[str]) -> DataFrame:
    both = sums.where((F.col("export_rows") > 0) & (F.col("import_rows") > 0))
    out = both.withColumn("trade_ratio", rounded_ratio(F.col("exports"), F.col("imports"), 3))
    return out.select(*columns).orderBy(F.asc_nulls_first("trade_ratio"), F.asc("partner"))


def trade_ratio(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exports / imports of ``country`` for each partner it trades with both ways.

    One-way partners are dropped. The ratio is rounded to 3 places and NULL
    when imports are 0 or a side has no value. Smallest ratio first, NULLs first.
    """
    return _ratio_rows(_two_way_sums(trade, country, year, with_code=False),
                       ["partner", "trade_ratio"])


def trade_ratio_with_code(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """:func:`trade_ratio` plus the partner's upper-case code from the export side."""
    return _ratio_rows(_two_way_sums(trade, country, year, with_code=True),
                       ["partner", "partner_code", "trade_ratio"])


def trade_balance_by_partner(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exports, imports and exports minus imports for every partner, one-way included.

    A missing side counts as 0 in the balance, which is NULL only when both
    sides are NULL.
    """
    sums = _two_way_sums(trade, country, year, with_code=False)
    exports = F.col("exports").cast("bigint")
    imports = F.col("imports").cast("bigint")
    balance = F.when(exports.isNull() & imports.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(exports, F.lit(0)) - F.coalesce(imports, F.lit(0)))
    return (sums.select("partner", exports.alias("exports"), imports.alias("imports"),
                        balance.alias("balance"))
            .orderBy(F.desc_nulls_last("balance"), F.asc("partner")))


def export_destinations(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The distinct buyers of ``country`` in ``year``, whatever their values."""
    return (_exports_of(trade, country, year)
            .select(F.col("importer_name").alias("partner")).distinct())


def exports_total_vs_partner(trade: DataFrame, country: str, partner: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: all exports of ``country`` and the part sold to ``partner``.

    A global aggregate always yields exactly one row, so an unknown country
    or an empty table gives a row of NULLs.
    """
    rows = _exports_of(trade, country, year)
    return rows.agg(
        F.sum("value").cast("bigint").alias("total_exports"),
        F.sum(F.when(F.col("importer_name") == F.lit(partner), F.col("value")))
        .cast("bigint").alias("exports_to_partner"))


def _shares_of_total(totals: DataFrame, digits: int) -> DataFrame:
    # The window runs over one row per partner of a single country.
    everything = Window.partitionBy()
    return totals.withColumn(
        "share", rounded_ratio(F.col("total"), F.sum("total").over(everything), digits))


def partner_share_of_exports(trade: DataFrame, country: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each buyer's total and its share of the country's exports, to 5 places."""
    totals = (_exports_of(trade, country, year)
              .groupBy(F.col("importer_name").alias("partner"))
              .agg(F.sum("value").cast("bigint").alias("total")))
    return (_shares_of_total(totals, 5).select("partner", "total", "share")
            .orderBy(F.desc_nulls_last("share"), F.asc("partner")))


def partner_share_change(trade: DataFrame, country: str, year_before: int = DEFAULT_YEAR - 1,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Each buyer's share of the country's exports in two years, and the change.

    A buyer without rows in one of the years has share 0 there. Both years come
    from one scan; the shares are taken over one row per buyer.
    """
    years = {"before": year_before, "after": year}
    rows = trade.where(F.col("year").isin(list(years.values())) & (F.col("exporter_name") == F.lit(country)))
    per = rows.groupBy(F.col("importer_name").alias("partner")).agg(*[
        x for name, y in years.items() for x in (
            F.sum(F.when(F.col("year") == y, F.col("value"))).alias(name),
            F.count(F.when(F.col("year") == y, F.lit(1))).alias(f"rows_{name}"))])
    everyone = Window.partitionBy()
    shares = per
    for name in years:
        total = F.sum(name).over(everyone)
        value = F.when(F.col(f"rows_{name}") == 0, F.lit(0)).otherwise(F.col(name))
        shares = shares.withColumn(f"share_{name}", rounded_ratio(value, total, 5))
    return shares.select("partner", "share_before", "share_after",
                         F.round(F.col("share_after") - F.col("share_before"), 5).alias("change"))


def product_partner_breakdown(trade: DataFrame, country: str, product_code: str,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """For one exported product code: each buyer's total and share of it."""
    rows = _exports_of(trade, country, year).where(F.col("product_code") == F.lit(product_code))
    totals = (rows.groupBy(F.col("importer_name").alias("partner"))
              .agg(F.sum("value").cast("bigint").alias("total")))
    return (_shares_of_total(totals, 5).select("partner", "total", "share")
            .orderBy(F.desc_nulls_last("share"), F.asc("partner")))


__all__ = [
    "export_destinations", "exports_by_partner", "exports_total_vs_partner",
    "imports_by_partner", "partner_share_change", "partner_share_of_exports", "product_partner_breakdown",
    "trade_balance_by_partner", "trade_ratio", "trade_ratio_with_code",
]
