"""One identity per country across sources that spell its name differently.

Trade and income data name countries as their publishers do. The name map
links every spelling to a row of the country catalogue, by the name itself or
by the ids delivered beside it. The other analyses join that map, a table with
one row per distinct name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import rounded_ratio, starts_with_any
from tradelens.operators.specialization import COMMODITY_PREFIXES, INDUSTRIAL_PREFIXES


def country_name_map(flows: DataFrame, income: DataFrame, countries: DataFrame) -> DataFrame:
    """``name, country_id, country_name, in_trade, in_income`` for every spelled name.

    A name that exactly one catalogue row has belongs to that row. Any other
    name belongs to the catalogue id delivered most often beside it (ties: the
    smallest id), and to none if no such id was delivered.
    """
    # Counting pairs of partners first leaves countries^2 rows to split into sides.
    partners = flows.groupBy("exporter_name", "exporter_id", "importer_name", "importer_id").agg(
        F.count(F.lit(1)).alias("n"))
    in_trade = partners.select("n", F.inline(F.array(
        F.struct(F.col("exporter_name").alias("name"), F.lower("exporter_id").alias("id")),
        F.struct(F.col("importer_name").alias("name"), F.lower("importer_id").alias("id")))))
    in_income = income.select(F.lit(1).alias("n"), F.col("entity").alias("name"), F.lower("code").alias("id"))
    listed = countries.select(F.lit(0).alias("n"), F.col("country_name").alias("name"),
                              F.lit(None).cast("string").alias("id"))
    delivered = (in_trade.withColumn("source", F.lit("trade"))
                 .unionByName(in_income.withColumn("source", F.lit("income")))
                 .unionByName(listed.withColumn("source", F.lit("catalogue")))
                 .where(F.col("name").isNotNull()).groupBy("name", "id").agg(
                     F.sum("n").alias("n"), F.max(F.col("source") == "trade").alias("in_trade"),
                     F.max(F.col("source") == "income").alias("in_income")))
    names_of_id = countries.groupBy("country_id").agg(F.min("country_name").alias("country_name"))
    known = delivered.join(names_of_id.select(F.col("country_id").alias("known_id")),
                           F.col("id") == F.col("known_id"), "left")
    votes = F.when(F.col("known_id").isNotNull(), F.struct(-F.col("n"), F.col("known_id")))
    names = known.groupBy("name").agg(F.min_by("known_id", votes).alias("most_delivered"),
                                      F.max("in_trade").alias("in_trade"), F.max("in_income").alias("in_income"))
    own = (countries.groupBy(F.col("country_name").alias("name"))
           .agg(F.count(F.lit(1)).alias("rows"), F.min("country_id").alias("own_id")).where("rows = 1"))
    found = names.join(own, "name", "left").withColumn(
        "country_id", F.when(F.col("rows").isNotNull(), F.col("own_id")).otherwise(F.col("most_delivered")))
    return found.join(names_of_id, "country_id", "left").select(
        "name", "country_id", "country_name", "in_trade", "in_income")


def country_year_panel(flows: DataFrame, income: DataFrame, names: DataFrame) -> DataFrame:
    """Exports, imports, sector shares and median income of every country and year.

    ``names`` is the table of :func:`country_name_map`; names without a country
    stand for themselves. A country without an income estimate keeps its row.
    """
    canon = names.where("country_id IS NOT NULL").select("name", "country_name")

    def by_country(rows: DataFrame) -> DataFrame:
        return rows.join(canon, "name", "left").withColumn("country", F.coalesce("country_name", "name"))

    code, value = F.col("sitc2_code"), F.col("value")
    partners = flows.groupBy("year", "exporter_name", "importer_name").agg(
        F.sum("value").alias("total"),
        F.sum(F.when(starts_with_any(code, COMMODITY_PREFIXES), value)).alias("commodity"),
        F.sum(F.when(starts_with_any(code, INDUSTRIAL_PREFIXES), value)).alias("industrial"))
    nothing = F.lit(None).cast("bigint")
    sides = partners.select("year", F.inline(F.array(
        F.struct(F.col("exporter_name").alias("name"), F.col("total").alias("exports"),
                 nothing.alias("imports"), "commodity", "industrial"),
        F.struct(F.col("importer_name").alias("name"), nothing.alias("exports"),
                 F.col("total").alias("imports"), nothing.alias("commodity"), nothing.alias("industrial")))))
    measures = ("exports", "imports", "commodity", "industrial")
    by_name = sides.groupBy("year", "name").agg(*[F.sum(m).alias(m) for m in measures])
    totals = by_country(by_name).groupBy("country", "year").agg(*[F.sum(m).alias(m) for m in measures])
    incomes = by_country(income.withColumnRenamed("entity", "name")).groupBy("country", "year").agg(
        F.round(F.min("median_income"), 2).alias("median_income"))

    def share(sector: str):
        return rounded_ratio(F.coalesce(sector, F.lit(0)), F.col("exports"), 3).alias(f"{sector}_share")

    return totals.join(incomes, ["country", "year"], "left").select(
        "country", "year", "exports", "imports", share("commodity"), share("industrial"), "median_income")


def conform_trade(flows: DataFrame, names: DataFrame, products: DataFrame) -> DataFrame:
    """Flows with one spelling per country and product, each distinct row once.

    Countries take id and name from ``names`` (see :func:`country_name_map`),
    products their name from the catalogue. What neither knows stays as
    delivered. NULLs count as equal when rows are compared.
    """
    known = names.where("country_id IS NOT NULL")
    out = flows
    for side in ("exporter", "importer"):
        country = known.select(F.col("name").alias(f"{side}_name"), F.col("country_id").alias("_id"),
                               F.col("country_name").alias("_name"))
        found = F.col("_id").isNotNull()
        out = out.join(country, f"{side}_name", "left").withColumns({
            f"{side}_id": F.when(found, F.col("_id")).otherwise(F.col(f"{side}_id")),
            f"{side}_name": F.when(found, F.col("_name")).otherwise(F.col(f"{side}_name"))}).drop("_id", "_name")
    catalogue = products.groupBy("sitc2_code").agg(F.min("product_name").alias("_product"))
    out = out.join(catalogue, "sitc2_code", "left").withColumn(
        "product_name", F.coalesce("_product", "product_name"))
    return out.select(flows.columns).distinct()


def region_trade_report(flows: DataFrame, names: DataFrame, countries: DataFrame) -> DataFrame:
    """Trade between world regions by year and sector, with all subtotals in the same table.

    Columns ``year, exporter_region, importer_region, sector, total, flows``; a
    subtotal has NULL in the columns it sums over. The region of a name is the
    continent of its country in ``names`` (see :func:`country_name_map`), or
    ``Other``. The sector is the first character of the product code, or ``none``.
    """
    region = names.join(countries.groupBy("country_id").agg(F.min("continent").alias("continent")), "country_id").select(
        "name", "continent")
    sector = F.substring("sitc2_code", 1, 1)
    # Partners first: the names are then joined to countries^2 rows instead of all flows.
    partners = flows.groupBy("year", "exporter_name", "importer_name", F.when(sector != "", sector).alias("sector")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("flows"))
    for side in ("exporter", "importer"):
        partners = partners.join(region.select(F.col("name").alias(f"{side}_name"),
                                               F.col("continent").alias(f"{side}_region")), f"{side}_name", "left")
    columns = ["exporter_region", "importer_region", "sector"]
    missing = {"exporter_region": "Other", "importer_region": "Other", "sector": "none"}
    rows = partners.select("year", *columns, "total", "flows").fillna(missing)
    chosen = [["year", *(c for i, c in enumerate(columns) if kept >> i & 1)] for kept in range(8)]
    return rows.groupingSets([[F.col(c) for c in some] for some in chosen], "year", *columns).agg(
        F.sum("total").alias("total"), F.sum("flows").alias("flows"))
