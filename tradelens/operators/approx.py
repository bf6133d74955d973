"""Approximate aggregates for cheap answers at scale: distinct counts, quantiles.

Both use mergeable sketches that Spark combines map-side, so a hot exporter
or product costs one fixed-size sketch per task rather than a set or a sort
of all of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.common import DEFAULT_YEAR, flows_of_year

# log2 of the number of HLL buckets: relative standard error 1.04 / sqrt(2^12)
# = 1.6%. Small sets are kept as exact coupon lists inside the sketch.
HLL_LG_CONFIG_K = 12

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_partners(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exact row count and estimated distinct buyers of every exporter.

    The estimate comes from a DataSketches HLL sketch, which counts small
    sets exactly and stays within a few percent for large ones.
    """
    return flows_of_year(trade, year).groupBy(F.col("exporter_name").alias("exporter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("importer_name", HLL_LG_CONFIG_K))
        .cast("bigint").alias("partners_estimate"))


def approx_flow_value_quantiles(trade: DataFrame, year: int = DEFAULT_YEAR,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of flow values per product code.

    Each returned value occurs in the data (``percentile_approx`` picks an
    element), within a rank error of ``n / accuracy``.
    """
    rows = flows_of_year(trade, year).where(
        F.col("value").isNotNull() & F.col("product_code").isNotNull())
    qs = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("product_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"), qs.alias("q"))
    return per.select("product_code", "flows",
                      F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def yearly_partner_sketches(trade: DataFrame) -> DataFrame:
    """(exporter, year, buyers): a sketch of each exporter's buyers in each year."""
    return trade.groupBy(F.col("exporter_name").alias("exporter"), "year").agg(
        F.hll_sketch_agg("importer_name", HLL_LG_CONFIG_K).alias("buyers"))


def partners_over_years(sketches: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every exporter in every range of years with exports.

    Columns ``exporter, first_year, last_year, partners_estimate``. Yearly
    counts can't be added, since buyers return; their sketches can be merged,
    so no range reads the flows again. Both ends are years with exports.
    """
    years = sketches.select("exporter", F.col("year").alias("last_year"))
    ranges = (sketches.select("exporter", F.col("year").alias("first_year")).join(years, "exporter")
              .where("first_year <= last_year"))
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("bigint")
    return (ranges.join(sketches, "exporter").where("year BETWEEN first_year AND last_year")
            .groupBy("exporter", "first_year", "last_year").agg(merged.alias("partners_estimate")))
