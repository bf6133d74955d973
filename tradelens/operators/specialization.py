"""Specialisation: sector shares beside income, revealed comparative advantage.

Every analysis here reads the fact table once. Conditional sums in a single
aggregate replace the per-sector subqueries one would write in SQL, and world
totals are taken from the per-exporter aggregate, so no second scan of the
fact table is needed. The income side is reduced to one row per country
before the join; adaptive execution broadcasts it when its measured size is
under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import ratio, rounded_ratio, starts_with_any
from tradelens.operators.common import DEFAULT_YEAR, flows_of_year, materialize

COMMODITY_PREFIXES = ("7", "8")
INDUSTRIAL_PREFIXES = ("1", "2", "4")


def income_of_year(income: DataFrame, year: int) -> DataFrame:
    """``country, median_income`` for one year: the smallest estimate per name.

    Repeated (country, year) rows collapse to one; NULL incomes are skipped
    unless they are all there is, in which case the row stays with NULL.
    """
    return (income.where(F.col("year") == F.lit(year))
            .groupBy("country").agg(F.min("median_income").alias("median_income")))


def _beside_income(per_exporter: DataFrame, income: DataFrame, year: int) -> DataFrame:
    inc = income_of_year(income, year)
    joined = per_exporter.join(inc, per_exporter["exporter_name"] == inc["country"], "inner")
    return joined.withColumn("median_income", F.round(F.col("median_income"), 2))


def sector_totals(trade: DataFrame, prefixes: Iterable[str], year: int) -> DataFrame:
    """Per exporter: total, sector sum and number of sector rows, one pass."""
    in_sector = starts_with_any(F.col("product_code"), prefixes)
    return flows_of_year(trade, year).groupBy("exporter_name").agg(
        F.sum("value").alias("total"),
        F.sum(F.when(in_sector, F.col("value"))).alias("sector_total"),
        F.count(F.when(in_sector, F.lit(1))).alias("sector_rows"))


def two_sector_shares(trade: DataFrame, year: int = DEFAULT_YEAR,
                      first: Iterable[str] = COMMODITY_PREFIXES,
                      second: Iterable[str] = INDUSTRIAL_PREFIXES) -> DataFrame:
    """Per exporter, both sector shares from one pass over the fact table.

    ``commodity_share`` / ``industrial_share`` (rounded to 3 places) and the
    number of matching rows of each sector, ``commodity_rows`` /
    ``industrial_rows``; a share belongs to the exporter's sector analysis
    only when its row count is positive.
    """
    in_first = starts_with_any(F.col("product_code"), first)
    in_second = starts_with_any(F.col("product_code"), second)
    per = flows_of_year(trade, year).groupBy("exporter_name").agg(
        F.sum("value").alias("total"),
        F.sum(F.when(in_first, F.col("value"))).alias("first_total"),
        F.sum(F.when(in_second, F.col("value"))).alias("second_total"),
        F.count(F.when(in_first, F.lit(1))).alias("commodity_rows"),
        F.count(F.when(in_second, F.lit(1))).alias("industrial_rows"))
    return per.select(
        "exporter_name",
        rounded_ratio(F.col("first_total"), F.col("total"), 3).alias("commodity_share"),
        rounded_ratio(F.col("second_total"), F.col("total"), 3).alias("industrial_share"),
        "commodity_rows", "industrial_rows")


def sector_shares(trade: DataFrame, prefixes: Iterable[str], year: int = DEFAULT_YEAR) -> DataFrame:
    """``exporter_name, share`` for exporters with at least one sector row (no income join)."""
    per = sector_totals(trade, prefixes, year).where(F.col("sector_rows") > 0)
    return per.select("exporter_name",
                      rounded_ratio(F.col("sector_total"), F.col("total"), 3).alias("share"))


def sector_share_vs_income(trade: DataFrame, income: DataFrame, prefixes: Iterable[str],
                           share_name: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of a sector (code prefixes) in each country's exports, beside its income.

    Exporters without a sector row or without an income row for ``year`` are
    dropped; a NULL income is kept. Largest share first.
    """
    shares = sector_shares(trade, prefixes, year)
    out = _beside_income(shares, income, year)
    return (out.select(F.col("country"), F.col("share").alias(share_name), "median_income")
            .orderBy(F.desc_nulls_last(share_name), F.asc("country")))


def commodity_share_vs_income(trade: DataFrame, income: DataFrame,
                              prefixes: Iterable[str] = COMMODITY_PREFIXES,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Commodity share (codes starting with 7 or 8) of exports beside income."""
    return sector_share_vs_income(trade, income, prefixes, "commodity_share", year)


def industrial_share_vs_income(trade: DataFrame, income: DataFrame,
                               prefixes: Iterable[str] = INDUSTRIAL_PREFIXES,
                               year: int = DEFAULT_YEAR) -> DataFrame:
    """Industrial share (codes starting with 1, 2 or 4) of exports beside income."""
    return sector_share_vs_income(trade, income, prefixes, "industrial_share", year)


def rca_cross_product(trade: DataFrame, income: DataFrame, product: str, baseline: str,
                      year: int = DEFAULT_YEAR) -> DataFrame:
    """RCA of ``product`` with the world share taken of a ``baseline`` product.

    ``rca = (X(e,p) / X(e)) / (X(b) / X)``, rounded to 3 places, for every
    exporter with a row of ``product`` and an income row. World totals cover
    every exporter, before the income join. With ``baseline == product`` this
    is the standard Balassa index.
    """
    is_p = F.col("product_code") == F.lit(product)
    is_b = F.col("product_code") == F.lit(baseline)
    per = flows_of_year(trade, year).groupBy("exporter_name").agg(
        F.sum(F.when(is_p, F.col("value"))).alias("x_ep"),
        F.sum(F.when(is_b, F.col("value"))).alias("x_eb"),
        F.sum("value").alias("x_e"),
        F.count(F.when(is_p, F.lit(1))).alias("p_rows"))
    # World totals over one row per exporter.
    world = Window.partitionBy()
    per = (per.withColumn("x_b", F.sum("x_eb").over(world))
           .withColumn("x", F.sum("x_e").over(world))
           .where(F.col("p_rows") > 0))
    rca = F.round(ratio(ratio(F.col("x_ep"), F.col("x_e")), ratio(F.col("x_b"), F.col("x"))), 3)
    out = _beside_income(per.withColumn("rca", rca), income, year)
    return (out.select("country", "rca", "median_income")
            .orderBy(F.desc_nulls_last("rca"), F.asc("country")))


def rca_vs_income(trade: DataFrame, income: DataFrame, product: str,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard revealed comparative advantage of ``product`` beside income."""
    return rca_cross_product(trade, income, product, product, year)


def exporter_product_rca(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``exporter_name, product_code, export_value, rca`` for every exporter and code.

    ``X(e,p)`` comes from one aggregate of the fact table, checkpointed to the
    shared folder: it has at most exporters x codes rows whatever the volume
    of flows, and the branches below read it instead of rescanning the fact
    table. ``X(e)`` and the world total ``X`` come from one row per exporter
    (a window over a few hundred rows) joined back; ``X(p)`` is a window sum
    per code. Rows with a NULL code count in ``X(e)`` and ``X`` and keep a
    row with NULL ``rca``, so every exporter of the year is present.
    """
    ep = materialize(flows_of_year(trade, year).groupBy("exporter_name", "product_code").agg(
        F.sum("value").alias("export_value")))
    per_exporter = (ep.groupBy("exporter_name").agg(F.sum("export_value").alias("x_e"))
                    .withColumn("x", F.sum("x_e").over(Window.partitionBy())))
    with_totals = (ep.join(per_exporter, "exporter_name")
                   .withColumn("x_p", F.sum("export_value").over(Window.partitionBy("product_code"))))
    rca = F.when(F.col("product_code").isNotNull(),
                 ratio(ratio(F.col("export_value"), F.col("x_e")), ratio(F.col("x_p"), F.col("x"))))
    return with_totals.select("exporter_name", "product_code",
                              F.col("export_value").cast("bigint").alias("export_value"),
                              rca.alias("rca"))


def rca_matrix(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """RCA of every exporter in every product code it exports, unrounded.

    See :func:`exporter_product_rca`; rows with a NULL code are left out.
    """
    return (exporter_product_rca(trade, year).where(F.col("product_code").isNotNull())
            .select(F.col("exporter_name").alias("exporter"), "product_code", "export_value", "rca"))


def rca_by_year(trade: DataFrame) -> DataFrame:
    """RCA of every exporter in every product code, for every flow year at once.

    The same index as :func:`rca_matrix`, with all totals taken within each
    year: one aggregate by (year, exporter, code), checkpointed, then window
    sums per (year, exporter), per year and per (year, code).
    """
    ep = materialize(trade.groupBy("year", "exporter_name", "product_code").agg(
        F.sum("value").alias("export_value")))
    per_exporter = (ep.groupBy("year", "exporter_name").agg(F.sum("export_value").alias("x_e"))
                    .withColumn("x", F.sum("x_e").over(Window.partitionBy("year"))))
    with_totals = (ep.join(per_exporter, ["year", "exporter_name"])
                   .withColumn("x_p", F.sum("export_value").over(
                       Window.partitionBy("year", "product_code"))))
    rca = ratio(ratio(F.col("export_value"), F.col("x_e")), ratio(F.col("x_p"), F.col("x")))
    return (with_totals.where(F.col("product_code").isNotNull())
            .select(F.col("year").cast("int"), F.col("exporter_name").alias("exporter"),
                    "product_code", F.col("export_value").cast("bigint").alias("export_value"),
                    rca.alias("rca")))


def sector_shares_by_digit(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each exporter's share of exports by the first character of the product code.

    Rows with a NULL code count only in the exporter's total, so the shares
    of an exporter may sum to less than 1.
    """
    per_digit = flows_of_year(trade, year).groupBy(
        "exporter_name", F.substring("product_code", 1, 1).alias("code_prefix")).agg(
        F.sum("value").alias("total"))
    with_total = per_digit.withColumn(
        "exporter_total", F.sum("total").over(Window.partitionBy("exporter_name")))
    return (with_total.where(F.col("code_prefix").isNotNull())
            .select(F.col("exporter_name").alias("exporter"), "code_prefix",
                    rounded_ratio(F.col("total"), F.col("exporter_total"), 3).alias("share")))


def _pearson(df: DataFrame, sector: str, share_col: str) -> DataFrame:
    kept = df.where(F.col(share_col).isNotNull() & F.col("median_income").isNotNull())
    x = F.col(share_col).cast("double")
    y = F.col("median_income").cast("double")
    stats = kept.agg(F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"),
                     F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"))
    corr = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                  F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select(F.lit(sector).alias("sector"), F.col("n").cast("bigint").alias("countries"),
                        corr.alias("correlation"))


def sector_shares_beside_income(trade: DataFrame, income: DataFrame,
                                year: int = DEFAULT_YEAR) -> DataFrame:
    """Both sector shares of every exporter with an income row, from one pass.

    The rows of :func:`commodity_share_vs_income` are those with
    ``commodity_rows > 0``, the rows of :func:`industrial_share_vs_income`
    those with ``industrial_rows > 0``. The small per-exporter table is
    checkpointed because several aggregates read it.
    """
    return materialize(_beside_income(two_sector_shares(trade, year), income, year))


def sector_share_income_correlation(trade: DataFrame, income: DataFrame,
                                    year: int = DEFAULT_YEAR) -> DataFrame:
    """Pearson correlation between sector share and median income across countries.

    Two rows, ``commodity`` and ``industrial``, over the rows of the two
    sector-share analyses that have both a share and an income.
    """
    both = sector_shares_beside_income(trade, income, year)
    commodity = both.where(F.col("commodity_rows") > 0)
    industrial = both.where(F.col("industrial_rows") > 0)
    return _pearson(commodity, "commodity", "commodity_share").unionByName(
        _pearson(industrial, "industrial", "industrial_share"))
