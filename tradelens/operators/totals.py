"""World-level totals: the partner matrix, country totals, product totals, growth.

The partner matrix (one row per exporter-importer pair) is the reduced table
most of these start from; it has at most countries^2 rows whatever the size
of the fact table, so later joins and windows over it are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import rounded_ratio
from tradelens.operators.common import DEFAULT_YEAR, flows_of_year


def pair_totals(trade: DataFrame, year: int) -> DataFrame:
    """``exporter, importer, total, flows`` for every pair with a row in ``year``."""
    return flows_of_year(trade, year).groupBy(
        F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer")).agg(
        F.sum("value").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("flows"))


def bilateral_totals(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total value and row count of every exporter-importer pair."""
    return pair_totals(trade, year)


def country_trade_totals(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every country's exports, imports and balance (exports minus imports).

    Each pair total is emitted once on its exporter's side and once on its
    importer's side, so the fact table is scanned once and a self-flow counts
    on both sides.
    """
    pairs = pair_totals(trade, year)
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("exporter").alias("country"), F.col("total").alias("exports"),
                 F.lit(None).cast("bigint").alias("imports")),
        F.struct(F.col("importer").alias("country"), F.lit(None).cast("bigint").alias("exports"),
                 F.col("total").alias("imports")))))
    out = sides.groupBy("country").agg(F.sum("exports").cast("bigint").alias("exports"),
                                       F.sum("imports").cast("bigint").alias("imports"))
    balance = F.when(F.col("exports").isNull() & F.col("imports").isNull(),
                     F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("exports"), F.lit(0)) - F.coalesce(F.col("imports"), F.lit(0)))
    return out.withColumn("balance", balance.cast("bigint"))


def all_pairs_trade_ratio(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exports / imports for every ordered pair trading both ways, to 3 places.

    Rows are aggregated once by the unordered pair (the smaller name first),
    with the sums of both directions side by side, so no self-join of the
    partner matrix is needed. Each pair then yields its two ordered rows; a
    self-pair counts its flows on both sides and yields one row.
    """
    e, i = F.col("exporter_name"), F.col("importer_name")
    lo, hi = F.least(e, i), F.greatest(e, i)
    pairs = flows_of_year(trade, year).groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.sum(F.when(e == lo, F.col("value"))).alias("lo_to_hi"),
        F.sum(F.when(e == hi, F.col("value"))).alias("hi_to_lo"),
        F.count(F.when(e == lo, F.lit(1))).alias("n_lo_to_hi"),
        F.count(F.when(e == hi, F.lit(1))).alias("n_hi_to_lo"))
    both = pairs.where((F.col("n_lo_to_hi") > 0) & (F.col("n_hi_to_lo") > 0))
    forward = F.struct(F.col("lo").alias("country"), F.col("hi").alias("partner"),
                       rounded_ratio(F.col("lo_to_hi"), F.col("hi_to_lo"), 3).alias("trade_ratio"))
    backward = F.struct(F.col("hi").alias("country"), F.col("lo").alias("partner"),
                        rounded_ratio(F.col("hi_to_lo"), F.col("lo_to_hi"), 3).alias("trade_ratio"))
    rows = F.when(F.col("lo") == F.col("hi"), F.array(forward)).otherwise(F.array(forward, backward))
    return both.select(F.inline(rows))


def top_partners_per_country(trade: DataFrame, k: int = 5, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every exporter's ``k`` largest buyers by value, ranked 1..k."""
    pairs = pair_totals(trade, year).where(F.col("total").isNotNull())
    order = Window.partitionBy("exporter").orderBy(F.desc("total"), F.asc("importer"))
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("exporter", F.col("rank").cast("int"),
                         F.col("importer").alias("partner"), "total")


def world_product_totals(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """World exports of each product code, its exporter count and world share.

    Distinct exporters are counted by first reducing to (code, exporter)
    pairs. The world total includes rows with a NULL code.
    """
    per_pair = flows_of_year(trade, year).groupBy("product_code", "exporter_name").agg(
        F.sum("value").alias("total"))
    per_code = per_pair.groupBy("product_code").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("exporters"))
    with_world = per_code.withColumn("world", F.sum("total").over(Window.partitionBy()))
    return (with_world.where(F.col("product_code").isNotNull())
            .select("product_code", "total", "exporters",
                    rounded_ratio(F.col("total"), F.col("world"), 6).alias("world_share")))


def export_growth_by_year(trade: DataFrame) -> DataFrame:
    """Each exporter's yearly exports beside the year before and the growth rate.

    ``previous`` is the total of exactly ``year - 1`` (a range frame), not of
    the last year present, so a gap year gives NULL.
    """
    per_year = trade.groupBy(F.col("exporter_name").alias("exporter"), "year").agg(
        F.sum("value").cast("bigint").alias("exports"))
    last_year = Window.partitionBy("exporter").orderBy("year").rangeBetween(-1, -1)
    with_prev = per_year.withColumn("previous", F.sum("exports").over(last_year).cast("bigint"))
    growth = F.when(F.col("previous") > 0,
                    F.round(F.col("exports").cast("double") / F.col("previous").cast("double")
                            - F.lit(1.0), 6))
    return with_prev.select("exporter", F.col("year").cast("int"), "exports", "previous",
                            growth.alias("growth"))


def partner_growth_by_year(trade: DataFrame) -> DataFrame:
    """Exports of every exporter-importer pair per year beside the year before.

    ``previous`` is the pair's total of exactly ``year - 1`` (NULL if the
    pair has no row or no value then); ``growth = exports / previous - 1``
    rounded to 6 places, NULL unless ``previous`` is positive.
    """
    per_year = trade.groupBy(F.col("exporter_name").alias("exporter"),
                             F.col("importer_name").alias("importer"), "year").agg(
        F.sum("value").cast("bigint").alias("exports"))
    last_year = Window.partitionBy("exporter", "importer").orderBy("year").rangeBetween(-1, -1)
    with_prev = per_year.withColumn("previous", F.sum("exports").over(last_year).cast("bigint"))
    growth = F.when(F.col("previous") > 0,
                    F.round(F.col("exports").cast("double") / F.col("previous").cast("double")
                            - F.lit(1.0), 6))
    return with_prev.select("exporter", "importer", F.col("year").cast("int"), "exports",
                            "previous", growth.alias("growth"))


def export_growth_margins(trade: DataFrame, year_before: int = DEFAULT_YEAR - 1,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """The change of each country's exports, split into new, ended and kept links.

    A link is a buyer and product code (no code counts as one). It exists in a
    year if it has a value there.
    """
    before, now = F.col("before"), F.col("now")
    links = trade.where(F.col("year").isin(year_before, year)).groupBy(
        F.col("exporter_name").alias("exporter"), "importer_name", "product_code").agg(
        F.sum(F.when(F.col("year") == year_before, F.col("value"))).alias("before"),
        F.sum(F.when(F.col("year") == year, F.col("value"))).alias("now")).where(
        before.isNotNull() | now.isNotNull())

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return links.groupBy("exporter").agg(
        total(before.isNull(), now).alias("new_links"), total(now.isNull(), -before).alias("ended_links"),
        total(before.isNotNull() & now.isNotNull(), now - before).alias("kept_links")).select(
        "exporter", (F.col("new_links") + F.col("ended_links") + F.col("kept_links")).alias("change"),
        "new_links", "ended_links", "kept_links")


def flow_totals(flows: DataFrame) -> DataFrame:
    """Value and number of stored rows per year, exporter, importer and product; NULL codes are one group."""
    return flows.groupBy("year", F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer"),
                         F.col("sitc2_code").alias("product_code")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("flows"))
