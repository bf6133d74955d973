"""Similarity of export baskets: pairwise cosine and k-means peer groups.

Both start from the exporter x product-code table, so the fact table is read
once and everything after it is bounded by countries x product codes.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import ratio
from tradelens.operators.common import DEFAULT_YEAR, flows_of_year, materialize


def exporter_code_values(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``exporter, product_code, v``: sum of non-NULL values per exporter and code."""
    rows = flows_of_year(trade, year).where(
        F.col("product_code").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy(F.col("exporter_name").alias("exporter"), "product_code").agg(
        F.sum("value").alias("v"))


def export_basket_similarity(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cosine similarity of every two exporters' value vectors over product codes.

    One row per pair ``exporter_a < exporter_b`` with non-zero vectors and a
    non-zero similarity. Dot products come from joining the reduced table
    with itself on the code: a code has at most one entry per exporter.
    """
    v = exporter_code_values(trade, year).withColumn("v", F.col("v").cast("double"))
    norms = v.groupBy("exporter").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")) \
        .where(F.col("norm") > 0)
    a = v.select(F.col("exporter").alias("exporter_a"), "product_code", F.col("v").alias("va"))
    b = v.select(F.col("exporter").alias("exporter_b"), "product_code", F.col("v").alias("vb"))
    dots = (a.join(b, "product_code").where(F.col("exporter_a") < F.col("exporter_b"))
            .groupBy("exporter_a", "exporter_b").agg(F.sum(F.col("va") * F.col("vb")).alias("dot")))
    na = norms.select(F.col("exporter").alias("exporter_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("exporter").alias("exporter_b"), F.col("norm").alias("norm_b"))
    out = dots.join(na, "exporter_a").join(nb, "exporter_b")
    sim = F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                         F.col("dot") / (F.col("norm_a") * F.col("norm_b"))))
    return (out.where(F.col("dot") != 0)
            .select("exporter_a", "exporter_b", sim.alias("similarity")))


def basket_share_vectors(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``exporter, features``: each exporter's dense vector of product-code shares.

    Codes are numbered by a dense rank over the distinct codes (one row per
    code); each exporter's shares are gathered once, filled up with zeros for
    the codes it does not sell, sorted by position and made an ML vector.
    """
    v = materialize(exporter_code_values(trade, year))
    codes = v.select("product_code").distinct().withColumn(
        "pos", F.dense_rank().over(Window.orderBy("product_code")) - 1)
    # The vector length is one number; higher-order functions cannot hold a
    # subquery, so it is fetched before the plan is built.
    n_codes = codes.count()
    total = F.sum("v").over(Window.partitionBy("exporter"))
    shares = v.withColumn("share", ratio(F.col("v"), total)).join(codes, "product_code")
    per = shares.groupBy("exporter").agg(F.collect_list(F.struct(
        "pos", F.coalesce("share", F.lit(0.0)).alias("share"))).alias("sold"))
    unsold = F.array_except(F.sequence(F.lit(0), F.lit(max(n_codes - 1, 0))), F.col("sold.pos"))
    zeros = F.transform(unsold, lambda i: F.struct(i.alias("pos"), F.lit(0.0).alias("share")))
    dense = F.sort_array(F.concat("sold", zeros)).getField("share")
    return per.select("exporter", array_to_vector(dense).alias("features"))


def export_basket_clusters(trade: DataFrame, k: int = 8, year: int = DEFAULT_YEAR,
                           seed: int = 42, max_iter: int = 1000) -> DataFrame:
    """Peer groups: k-means over product-share vectors, ``exporter, cluster``.

    Fitting runs Spark ML's distributed k-means (k-means|| start), so this
    function triggers Spark jobs when it is called. It ends when the centres
    stop moving; a fit that still moves after ``max_iter`` steps is an error.
    """
    # Fitting passes over the vectors many times and the result reads them
    # again; they are built once and checkpointed (one row per exporter).
    features = materialize(basket_share_vectors(trade, year))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="features",
                   predictionCol="cluster").fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the clusters still change after {max_iter} steps; raise max_iter")
    return model.transform(features).select("exporter", F.col("cluster").cast("int"))
