"""Flows out of line with the usual values of their product, from exact medians.

A third of all rows may belong to one product, so no step gathers a product's
values in one task: values are counted in bands first, and only those of the band
that holds the middle are sorted, over all tasks. Adding up the counts finds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.common import materialize, store_small

SCORE_LIMIT = 3.5
NORMAL_SHARE = 0.6745  # a normal distribution's median deviation, in standard deviations
BANDS = 10  # for each power of ten, as values are compared by their logarithm


def middle_bands(rows: DataFrame, key: str, times: str) -> DataFrame:
    """The bands ``first`` to ``last`` that hold each key's middle, and how many values lie ``below`` them."""
    of_key = Window.partitionBy(key)
    sizes = (rows.groupBy(key, "band").agg(F.sum(times).alias("size"))
             .withColumn("below", F.sum("size").over(of_key.orderBy("band")) - F.col("size"))
             .withColumn("total", F.sum("size").over(of_key)))
    middle = (2 * (F.col("below") + F.col("size")) >= F.col("total")) & (2 * F.col("below") <= F.col("total"))
    return sizes.where(middle).groupBy(key).agg(
        F.min("band").alias("first"), F.max("band").alias("last"), F.min("below").alias("below"),
        F.max("total").alias("total"))


def exact_medians(counted: DataFrame, key: str, value: str, times: str) -> DataFrame:
    """(key, median) of values that each occur ``times`` times; the mean of the middle two if even.

    ``counted`` is read twice: to find the bands of the middle, and for the values in them.
    These are sorted in ranges of (key, value), so a large key spans several tasks.
    """
    rows = counted.select(key, value, times, F.floor(F.col(value) * BANDS).alias("band"))
    middle = store_small(middle_bands(rows, key, times))
    near = (rows.join(middle, key).where(F.col("band").between(F.col("first"), F.col("last")))
            .groupBy(key, value).agg(F.sum(times).alias(times)))
    placed = materialize(near.repartitionByRange(key, value).withColumn("part", F.spark_partition_id()))
    in_part = Window.partitionBy(key, "part").orderBy(value)
    parts = (placed.groupBy(key, "part").agg(F.sum(times).alias("size")).join(middle, key)
             .withColumn("earlier", F.col("below") - F.col("size")
                         + F.sum("size").over(Window.partitionBy(key).orderBy("part")))
             .select(key, "part", "earlier", "total"))
    here = F.sum(times).over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    last = F.col("earlier") + F.col("here")  # places first + 1 to last hold this value
    middle_value = (2 * last >= F.col("total")) & (2 * (last - F.col(times)) <= F.col("total"))
    return (placed.withColumn("here", here).join(parts, [key, "part"]).where(middle_value)
            .groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median")))


def unusual_flows(trade: DataFrame, limit: float = SCORE_LIMIT) -> DataFrame:
    """Flows whose value lies far from their product's median on a log scale.

    ``score`` counts standard deviations, estimated from the median deviation,
    so the odd values sought don't widen the measure. Flows without a positive
    value or a code take no part, nor do products whose values hardly vary
    (median deviation 0). Repeated rows count and appear each time.
    """
    rows = trade.where((F.col("value") > 0) & F.col("product_code").isNotNull())
    sizes = rows.select("product_code", F.log10("value").alias("size"), F.lit(1).alias("times"))
    usual = store_small(exact_medians(sizes, "product_code", "size", "times").withColumnRenamed("median", "usual"))
    away = sizes.join(usual, "product_code").withColumn("away", F.abs(F.col("size") - F.col("usual")))
    spread = exact_medians(away, "product_code", "away", "times").withColumnRenamed("median", "spread")
    measures = store_small(usual.join(spread.where("spread > 0"), "product_code"))
    score = NORMAL_SHARE * (F.log10("value") - F.col("usual")) / F.col("spread")
    return (rows.join(measures, "product_code").withColumn("score", score)
            .where(F.abs("score") > limit)
            .select("year", F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer"),
                    "product_code", "value", "reported_at", "score"))
