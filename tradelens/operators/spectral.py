"""The second eigenvector of the country matrix, for every year at once.

``A(c, d) = sum over p of M(c, p) M(d, p) / (k_c k_p)`` has the same eigenvalues
as the symmetric matrix ``S = D^1/2 A D^-1/2``, whose first eigenvector is known:
``v(c) = sqrt(k_c / K)`` with eigenvalue 1, where ``K`` is the sum of all
``k_c``. Without that part the second eigenvector leads. Squaring the matrix
again and again then leaves nothing else: after n squarings every other part has
shrunk by its share of the leading eigenvalue to the power 2^n.

A squaring is a join of the matrix with itself and a sum. A year is settled when
its matrix has rank one. If it stays above, the eigenvalue isn't simple.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.common import materialize, spread

# Eigenvalues closer than this are taken as equal.
EIGEN_TOLERANCE = 1e-9
# Added to all eigenvalues but the first, so that those of zero count as well.
SHIFT = 1e-3
RANK_ONE = 1 - 1e-12
MOST_SQUARINGS = 35  # enough to part eigenvalues that differ by the tolerance
STEADY_SQUARINGS = 10  # from here on a rank that doesn't change is final


def _of_year(values: dict[int, float]) -> Column:
    """The value of each row's year."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("year"))


def _country_matrix(pairs: DataFrame, countries: DataFrame) -> DataFrame:
    """``year, a, b, value``: S without its first part, for every two countries of a year."""
    ubiquity = pairs.groupBy("year", "product_code").agg(F.count(F.lit(1)).alias("k_p"))
    numbered = pairs.join(countries.select("year", "country", "n"), ["year", "country"])
    left = numbered.join(ubiquity, ["year", "product_code"]).select(
        "year", "product_code", F.col("n").alias("a"), (1 / F.col("k_p")).alias("weight"))
    right = numbered.select("year", "product_code", F.col("n").alias("b"))
    shared = left.join(right, ["year", "product_code"]).groupBy("year", "a", "b").agg(F.sum("weight").alias("shared"))
    totals = countries.groupBy("year").agg(F.sum("k").alias("total"))
    a = countries.select("year", F.col("n").alias("a"), F.col("k").alias("k_a"))
    b = countries.select("year", F.col("n").alias("b"), F.col("k").alias("k_b"))
    root = F.sqrt(F.col("k_a") * F.col("k_b"))
    value = (F.coalesce("shared", F.lit(0.0)) / root - (1 + SHIFT) * root / F.col("total")
             + F.when(F.col("a") == F.col("b"), SHIFT).otherwise(0.0))
    return (a.join(totals, "year").join(b, "year").join(shared, ["year", "a", "b"], "left")
            .select("year", "a", "b", value.alias("value")))


def _squared(matrix: DataFrame, trace: dict[int, float]) -> DataFrame:
    """The square of each year's matrix after division by its trace."""
    value = F.col("value") / _of_year(trace)
    left = matrix.select("year", "a", F.col("b").alias("inner"), value.alias("x"))
    right = matrix.select("year", F.col("a").alias("b"), F.col("b").alias("inner"), value.alias("y"))
    # It is symmetric: one half is computed and mirrored.
    half = (spread(left, "year", "inner").join(spread(right, "year", "inner"), ["year", "inner"]).where("a <= b").groupBy("year", "a", "b")
            .agg(F.sum(F.col("x") * F.col("y")).alias("value")))
    own = F.struct(F.col("a"), F.col("b"), F.col("value"))
    mirrored = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("value"))
    return half.select("year", F.inline(F.when(F.col("a") < F.col("b"), F.array(own, mirrored)).otherwise(F.array(own))))


def country_loadings(pairs: DataFrame) -> DataFrame:
    """``year, country, k, x``: each country's diversity and entry of the second eigenvector of A.

    ``pairs`` has the products that each country exports with advantage:
    ``year, country, product_code``. The scale and sign of ``x`` are arbitrary.
    It is NULL for all countries of a year whose second eigenvalue isn't simple.
    """
    countries = materialize(pairs.groupBy("year", "country").agg(F.count(F.lit(1)).alias("k"))
                            .withColumn("n", F.monotonically_increasing_id()))
    matrix = materialize(_country_matrix(pairs, countries))
    log_value: dict[int, float] = {}
    rank: dict[int, float] = {}
    for squarings in range(MOST_SQUARINGS + 1):
        measured = matrix.groupBy("year").agg(
            F.sum(F.when(F.col("a") == F.col("b"), F.col("value"))).alias("trace"),
            F.sum(F.col("value") * F.col("value")).alias("squares")).collect()
        trace = {r.year: r.trace if r.trace > 0 else 1.0 for r in measured}
        before, rank = rank, {r.year: r.squares / trace[r.year] ** 2 for r in measured}
        for year, t in trace.items():
            log_value[year] = log_value.get(year, 0.0) + math.log(t) / 2 ** squarings
        steady = {y for y, x in rank.items() if squarings >= STEADY_SQUARINGS and abs(x - before[y]) < 1e-13}
        if all(x > RANK_ONE or y in steady for y, x in rank.items()):
            break
        matrix = materialize(_squared(matrix, trace))
    simple = [y for y, x in rank.items()
              if x > RANK_ONE and math.exp(log_value[y]) - SHIFT < 1 - EIGEN_TOLERANCE]
    # Every column of a matrix of rank one is a multiple of the eigenvector; the largest is the most exact.
    largest = (matrix.where(F.col("a") == F.col("b")).groupBy("year").agg(F.max_by("a", "value").alias("b"))
               .where(F.col("year").isin(simple)))
    vector = matrix.join(largest, ["year", "b"]).select("year", F.col("a").alias("n"), "value")
    return countries.join(vector, ["year", "n"], "left").select(
        "year", "country", "k", (F.col("value") / F.sqrt("k")).alias("x"))


def standardised(loadings: DataFrame, sign: int) -> DataFrame:
    """``loadings`` with ``x`` at mean 0 and population standard deviation 1 in each year.

    ``sign`` is that of its correlation with ``k``. Where all ``x`` are equal it is NULL.
    """
    moments = loadings.groupBy("year").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"), F.covar_pop("x", "k").alias("with_k"))
    turned = F.when(F.col("with_k") * sign < 0, -1.0).otherwise(1.0)
    value = F.when(F.col("deviation") > EIGEN_TOLERANCE * F.abs("mean"), (F.col("x") - F.col("mean")) / F.col("deviation"))
    return loadings.join(moments, "year").withColumn("x", turned * value).select(*loadings.columns)
