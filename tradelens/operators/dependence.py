"""Who depends on whom: suppliers of every import, and the sources of export growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.common import DEFAULT_YEAR, flows_of_year, materialize, spread


def import_dependence(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The largest supplier, the concentration and the alternatives of every import.

    Columns ``importer, product_code, total, suppliers, top_supplier, top_share,
    concentration, alternatives``. Only positive flows between different names
    with a product code count. ``concentration`` is the sum of squared shares.
    ``alternatives`` counts exporters that sell the product elsewhere only.
    """
    flows = flows_of_year(trade, year).where(
        "value > 0 AND product_code IS NOT NULL AND exporter_name <> importer_name")
    # From here on there is one row per importer, product and supplier.
    sold = materialize(flows.groupBy(F.col("importer_name").alias("importer"), "product_code", "exporter_name")
                       .agg(F.sum("value").alias("sold")))
    sellers = sold.select("product_code", "exporter_name").distinct()
    world = sellers.groupBy("product_code").agg(F.count(F.lit(1)).alias("sellers"))
    itself = sellers.select("product_code", F.col("exporter_name").alias("importer"), F.lit(1).alias("itself"))
    share = F.col("sold").cast("double")
    bought = sold.groupBy("importer", "product_code").agg(
        F.sum("sold").alias("total"), F.count(F.lit(1)).alias("suppliers"), F.sum(share * share).alias("squares"),
        F.min(F.struct((-F.col("sold")).alias("less"), F.col("exporter_name").alias("name"))).alias("top"))
    total = F.col("total").cast("double")
    return (bought.join(world, "product_code").join(itself, ["product_code", "importer"], "left").select(
        "importer", "product_code", "total", "suppliers", F.col("top.name").alias("top_supplier"),
        (-F.col("top.less") / total).alias("top_share"), (F.col("squares") / (total * total)).alias("concentration"),
        (F.col("sellers") - F.col("suppliers") - F.coalesce("itself", F.lit(0))).alias("alternatives")))


def _growth(before: str, now: str) -> Column:
    return F.when(F.col(before) != 0, F.col(now) / F.col(before) - 1).otherwise(0.0)


def export_growth_sources(trade: DataFrame, year_before: int = DEFAULT_YEAR - 1,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """The change of each country's exports, explained by a constant market share analysis.

    Columns ``exporter, change, world_effect, product_effect, market_effect,
    competitive_effect``. The effects say what the exporter would have gained
    if it had grown like the world, by how much its products and then its
    markets grew otherwise, and what is left to itself. No product code counts
    as one code.
    """
    def in_year(y: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == y, F.col("value"))), F.lit(0))

    cells = materialize(trade.where(F.col("year").isin(year_before, year)).groupBy(
        F.col("exporter_name").alias("exporter"), "product_code", F.col("importer_name").alias("market")).agg(
        in_year(year_before).alias("v1"), in_year(year).alias("v2")))
    # Markets, products and the world are each summed from the level below.
    markets = cells.groupBy("product_code", "market").agg(F.sum("v1").alias("m1"), F.sum("v2").alias("m2"))
    products = markets.groupBy("product_code").agg(F.sum("m1").alias("p1"), F.sum("m2").alias("p2"))
    world = products.agg(F.sum("p1").alias("w1"), F.sum("p2").alias("w2"))
    rates = (markets.alias("m").join(products.alias("p"), F.col("m.product_code").eqNullSafe(F.col("p.product_code")))
             .crossJoin(world).select(
                 F.col("m.product_code").alias("code"), F.col("market").alias("buyer"), _growth("w1", "w2").alias("g"),
                 _growth("p1", "p2").alias("g_product"), _growth("m1", "m2").alias("g_market")))
    both = cells.join(rates, F.col("product_code").eqNullSafe(F.col("code")) & (F.col("market") == F.col("buyer")))
    v1, effects = F.col("v1"), {
        "world_effect": F.col("g"), "product_effect": F.col("g_product") - F.col("g"),
        "market_effect": F.col("g_market") - F.col("g_product")}
    return both.groupBy("exporter").agg(
        F.sum(F.col("v2") - v1).alias("change"),
        *[F.round(F.sum(v1 * rate), 2).alias(name) for name, rate in effects.items()],
        F.round(F.sum(F.col("v2") - v1 - v1 * F.col("g_market")), 2).alias("competitive_effect"))


DAMPING = 0.85
IMPORTANCE_PRECISION = 1e-13


def supplier_importance(trade: DataFrame, year: int = DEFAULT_YEAR, damping: float = DAMPING) -> DataFrame:
    """``country, importance``: a supplier counts for more if its buyers are important themselves.

    Every country passes the share ``damping`` of its importance on to its
    suppliers, by their parts of its imports. The rest, and what countries
    without imports would pass on, goes to all alike. Adds up to 1.

    The importance is the sum over chains of suppliers of any length. Each step
    doubles the length that is covered: the matrix of shares is applied to the
    sum so far and then multiplied with itself.
    """
    flows = flows_of_year(trade, year).where("value > 0 AND exporter_name <> importer_name")
    bought = materialize(flows.groupBy("importer_name", "exporter_name").agg(F.sum("value").alias("value")))
    names = bought.select(F.explode(F.array("importer_name", "exporter_name")).alias("country")).distinct()
    countries = materialize(names.withColumn("n", F.monotonically_increasing_id()))
    imports = bought.groupBy("importer_name").agg(F.sum("value").alias("imports"))
    supplier = countries.select(F.col("country").alias("exporter_name"), F.col("n").alias("supplier"))
    buyer = countries.select(F.col("country").alias("importer_name"), F.col("n").alias("buyer"))
    matrix = materialize(bought.join(imports, "importer_name").join(supplier, "exporter_name").join(buyer, "importer_name")
                         .select("supplier", "buyer", (damping * F.col("value") / F.col("imports")).alias("share")))
    weights = countries.select("n", F.lit(1.0).alias("weight"))
    while True:
        passed = matrix.join(weights, F.col("buyer") == F.col("n")).groupBy("supplier").agg(
            F.sum(F.col("share") * F.col("weight")).alias("passed"))
        summed = materialize(weights.join(passed, F.col("n") == F.col("supplier"), "left").select(
            "n", (F.col("weight") + F.coalesce("passed", F.lit(0.0))).alias("weight"), "passed"))
        total, added = summed.agg(F.sum("weight"), F.sum("passed")).first()
        weights = summed.select("n", "weight")
        if not added or added < IMPORTANCE_PRECISION * total:
            break
        first = matrix.select("supplier", F.col("buyer").alias("between"), F.col("share").alias("first"))
        second = matrix.select(F.col("supplier").alias("between"), "buyer", "share")
        matrix = materialize(
            spread(first, "between").join(spread(second, "between"), "between")
            .groupBy("supplier", "buyer").agg(F.sum(F.col("first") * F.col("share")).alias("share")))
    return countries.join(weights, "n").select("country", (F.col("weight") / F.lit(total)).alias("importance"))
