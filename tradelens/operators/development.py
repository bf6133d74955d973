"""How countries develop: income against complexity, and the products they take up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.common import DEFAULT_YEAR, materialize
from tradelens.operators.complexity import (
    advantage_pairs, density_beside_complexity, economic_complexity_index, product_density)
from tradelens.operators.specialization import income_of_year


def complexity_income_gap(trade: DataFrame, income: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each country's median income beside what its ECI predicts.

    The prediction is the least-squares line of log income on ECI. A ratio
    above 1 means richer than predicted. Countries without a positive income
    or an ECI are left out.
    """
    both = (economic_complexity_index(trade, year).where("eci IS NOT NULL")
            .join(income_of_year(income, year).where("median_income > 0"), "country"))
    # One row per country at most.
    every = Window.partitionBy()
    log_income = F.log("median_income")
    fitted = both.select(
        "country", "eci", "median_income",
        (F.min("eci").over(every) < F.max("eci").over(every)).alias("varied"),
        F.covar_pop(log_income, "eci").over(every).alias("covariance"), F.var_pop("eci").over(every).alias("variance"),
        F.avg(log_income).over(every).alias("mean_log"), F.avg("eci").over(every).alias("mean_eci"))
    slope = F.col("covariance") / F.col("variance")
    expected = F.when(F.col("varied"), F.exp(F.col("mean_log") + slope * (F.col("eci") - F.col("mean_eci"))))
    return fitted.select("country", "eci", "median_income", expected.alias("expected_income")).withColumn(
        "income_ratio", F.col("median_income") / F.col("expected_income"))


def diversification_targets(trade: DataFrame, k: int = 10, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each country the ``k`` nearest products that would raise its complexity.

    Candidates are not yet exported with advantage, have a density above 0
    (rounded to 6 places) and a PCI above the mean of the country's own
    products. Densest first, ties by code.
    """
    near = materialize(density_beside_complexity(trade, year))
    own = near.where("exported").groupBy("country").agg(F.avg("pci").alias("own_pci"))
    order = Window.partitionBy("country").orderBy(F.desc("density"), F.asc("product_code"))
    return (near.where("NOT exported").withColumn("density", F.round("density", 6)).join(own, "country")
            .where("density > 0 AND pci > own_pci").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("country", "rank", "product_code", "density", "pci"))


def related_product_entry(trade: DataFrame, year_before: int = DEFAULT_YEAR - 4,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """Whether the products that countries took up were close to their earlier exports.

    Candidates are the products a country did not export with advantage in
    ``year_before``; entered are those it does in ``year``. Compares the mean
    earlier density of both kinds.
    """
    now = advantage_pairs(trade, year).withColumn("entered", F.lit(True))
    candidates = product_density(trade, year_before).where("NOT exported AND density IS NOT NULL")
    density, entered = F.col("density"), F.col("entered").isNotNull()
    return candidates.join(now, ["country", "product_code"], "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("candidates"), F.count("entered").alias("entered"),
        F.avg(F.when(entered, density)).alias("density_entered"),
        F.avg(F.when(~entered, density)).alias("density_other"))
