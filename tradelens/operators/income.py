"""Income-side analyses: join gaps, latest incomes and the income-basket model.

The least-squares fit is expressed as one Spark aggregate of sufficient
statistics (means, variances, covariances) followed by a closed-form solve
in column expressions, so it stays a lazy DataFrame, distributes like any
aggregate and never collects training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.common import DEFAULT_YEAR, flows_of_year, materialize
from tradelens.operators.specialization import (
    _beside_income, sector_shares_beside_income, two_sector_shares)

# Relative size below which the 2x2 covariance determinant counts as zero:
# the two shares are then collinear and the fit is not unique.
SINGULAR_TOLERANCE = 1e-12


def income_match_gaps(trade: DataFrame, income: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exporters with no income row of exactly their name for ``year``.

    These are the rows the income joins drop. ``other_years`` tells whether
    the name has income rows in other years (a coverage gap rather than a
    spelling mismatch).
    """
    exporters = flows_of_year(trade, year).groupBy(F.col("exporter_name").alias("country")).agg(
        F.sum("value").cast("bigint").alias("total_exports"))
    this_year = income.where(F.col("year") == F.lit(year)).select("country").distinct()
    other_years = (income.where(F.col("year") != F.lit(year))
                   .select(F.col("country").alias("other_country")).distinct())
    gaps = exporters.join(this_year, "country", "left_anti")
    out = gaps.join(other_years, gaps["country"] == other_years["other_country"], "left")
    return out.select("country", "total_exports",
                      F.col("other_country").isNotNull().alias("other_years"))


def latest_income_per_country(income: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each entity's most recent non-NULL median income up to ``year``.

    Among several estimates of that latest year the smallest is taken. The
    minimum of (-year, income) picks the latest year, then the smallest value.
    """
    known = income.where((F.col("year") <= F.lit(year)) & F.col("median_income").isNotNull())
    best = known.groupBy(F.col("country").alias("entity")).agg(
        F.min(F.struct((-F.col("year")).alias("neg_year"), F.col("median_income"))).alias("best"))
    return best.select("entity", (-F.col("best.neg_year")).cast("int").alias("year"),
                       F.col("best.median_income").alias("median_income"))


def income_training_rows(shares: DataFrame) -> DataFrame:
    """``country, commodity_share, industrial_share, median_income`` for the fit.

    ``shares`` is :func:`sector_shares_beside_income`: countries present in
    both sector-share analyses, with both shares known and a positive
    income; values are the rounded ones those analyses report.
    """
    return shares.where((F.col("commodity_rows") > 0) & (F.col("industrial_rows") > 0)
                        & F.col("commodity_share").isNotNull()
                        & F.col("industrial_share").isNotNull()
                        & (F.col("median_income") > 0)).select(
        "country", "commodity_share", "industrial_share", "median_income")


def fit_log_income(training: DataFrame) -> DataFrame:
    """One row: ``countries, intercept, commodity_coef, industrial_coef``.

    Ordinary least squares of ln(median_income) on the two shares, solved
    from centred second moments: the slopes come from the 2x2 covariance
    system, the intercept from the means. Coefficients are NULL with fewer
    than 3 rows or collinear shares.
    """
    x1 = F.col("commodity_share").cast("double")
    x2 = F.col("industrial_share").cast("double")
    y = F.log(F.col("median_income").cast("double"))
    stats = training.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = ((F.col("n") >= 3) & (F.col("s11") > 0) & (F.col("s22") > 0)
              & (det > F.lit(SINGULAR_TOLERANCE) * F.col("s11") * F.col("s22")))
    b = F.when(unique, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    c = F.when(unique, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fitted = stats.select("n", "m1", "m2", "my", b.alias("b"), c.alias("c"))
    a = F.col("my") - F.col("b") * F.col("m1") - F.col("c") * F.col("m2")
    return fitted.select(F.col("n").cast("bigint").alias("countries"), a.alias("intercept"),
                         F.col("b").alias("commodity_coef"), F.col("c").alias("industrial_coef"))


def income_basket_regression(trade: DataFrame, income: DataFrame,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    """Fitted ln(income) = a + b * commodity_share + c * industrial_share, one row per term."""
    fit = fit_log_income(income_training_rows(sector_shares_beside_income(trade, income, year)))
    return fit.select(F.inline(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"),
                 F.col("countries")),
        F.struct(F.lit("commodity_share").alias("term"), F.col("commodity_coef").alias("coefficient"),
                 F.col("countries")),
        F.struct(F.lit("industrial_share").alias("term"),
                 F.col("industrial_coef").alias("coefficient"), F.col("countries")))))


def missing_income_estimate(trade: DataFrame, income: DataFrame,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated income of exporters that have no known income for ``year``.

    Scored exporters have both sector shares (without the income join) and
    no non-NULL income row of exactly their name and year. The estimate is
    exp(a + b * commodity_share + c * industrial_share); no rows when the fit
    is not unique. Both sector shares come from one pass over the fact table,
    checkpointed because the fit and the scoring both read it; the one-row
    fit enters as a scalar subquery.
    """
    shares = materialize(two_sector_shares(trade, year))
    fit = fit_log_income(income_training_rows(_beside_income(shares, income, year)))
    coef = fit.select(F.struct("intercept", "commodity_coef", "industrial_coef")).scalar()
    both = shares.where((F.col("commodity_rows") > 0) & (F.col("industrial_rows") > 0)
                        & F.col("commodity_share").isNotNull()
                        & F.col("industrial_share").isNotNull())
    known = (income.where((F.col("year") == F.lit(year)) & F.col("median_income").isNotNull())
             .select(F.col("country").alias("exporter_name")).distinct())
    scored = both.join(known, "exporter_name", "left_anti")
    estimate = F.exp(coef.getField("intercept")
                     + coef.getField("commodity_coef") * F.col("commodity_share")
                     + coef.getField("industrial_coef") * F.col("industrial_share"))
    out = scored.select(F.col("exporter_name").alias("country"), "commodity_share",
                        "industrial_share", estimate.alias("estimated_income"))
    return out.where(F.col("estimated_income").isNotNull())
