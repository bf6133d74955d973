"""Economic complexity on the specialisation matrix.

``M(c, p) = 1`` when exporter ``c`` has a revealed comparative advantage of at
least 1 in product code ``p``. Spark reduces the fact table to ``M`` (one
aggregate plus window sums, see :func:`rca_matrix`); everything after that
works on ``M``'s non-zero entries, a set bounded by countries x product codes
whatever the volume of flows.

* Degrees, proximity, density and outlook are joins and aggregates over ``M``.
* ECI and PCI come from repeated matrix products, which are joins and sums as
  well (see :mod:`tradelens.operators.spectral`).
* Fitness and the backbone run as one pandas task over ``M``'s non-zero entries
  (at most a few hundred countries times a few thousand codes, a few MB).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.common import DEFAULT_YEAR, materialize
from tradelens.operators.specialization import exporter_product_rca, rca_by_year
from tradelens.operators.spectral import country_loadings, standardised

# Python workers run functions of this module; ship it with them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPECTRAL_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("degree", T.LongType()),
    T.StructField("value", T.DoubleType()),
])


def specialisation_matrix(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``country, product_code, m`` for every exporter-code pair with a row; m is 0 or 1.

    Exporters whose rows all have a NULL code keep one row with NULL code
    and ``m = 0``, so every exporter of the year is listed.
    """
    rm = exporter_product_rca(trade, year)
    m = F.when(F.col("rca") >= 1, F.lit(1)).otherwise(F.lit(0))
    return rm.select(F.col("exporter_name").alias("country"), "product_code", m.alias("m"))


def advantage_pairs(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``country, product_code`` where ``M = 1``: the participating support of M."""
    return (specialisation_matrix(trade, year).where(F.col("m") == 1)
            .select("country", "product_code"))


def diversity_ubiquity(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Diversity of every exporter and ubiquity of every product code.

    Rows ``kind, entity, degree``: kind ``country`` for each exporter of the
    year (degree may be 0, also for exporters with only NULL codes) and kind
    ``product`` for each non-NULL code.
    """
    sm = specialisation_matrix(trade, year)
    countries = sm.groupBy(F.col("country").alias("entity")).agg(
        F.sum("m").cast("bigint").alias("degree")).select(
        F.lit("country").alias("kind"), "entity", "degree")
    products = sm.where(F.col("product_code").isNotNull()).groupBy(
        F.col("product_code").alias("entity")).agg(
        F.sum("m").cast("bigint").alias("degree")).select(
        F.lit("product").alias("kind"), "entity", "degree")
    return countries.unionByName(products)


def _matrix(pdf: pd.DataFrame):
    countries = np.sort(pdf["country"].unique())
    products = np.sort(pdf["product_code"].unique())
    ci = np.searchsorted(countries, pdf["country"].to_numpy())
    pi = np.searchsorted(products, pdf["product_code"].to_numpy())
    m = np.zeros((len(countries), len(products)))
    m[ci, pi] = 1.0
    return countries, products, m


def _fitness(iterations: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        countries, products, m = _matrix(pdf)
        fit = np.ones(len(countries))
        comp = np.ones(len(products))
        for _ in range(iterations):
            new_fit = m @ comp
            new_comp = 1.0 / (m.T @ (1.0 / fit))
            fit = new_fit / new_fit.mean()
            comp = new_comp / new_comp.mean()
        return pd.concat([
            pd.DataFrame({"kind": "country", "entity": countries,
                          "degree": m.sum(axis=1).astype("int64"), "value": fit}),
            pd.DataFrame({"kind": "product", "entity": products,
                          "degree": m.sum(axis=0).astype("int64"), "value": comp}),
        ], ignore_index=True)
    return run


def _whole_matrix_task(pairs: DataFrame, fn) -> DataFrame:
    # The non-zero entries of M form one group: the computation is global by
    # definition and its input is bounded by countries x product codes.
    return pairs.groupBy(F.lit(0).alias("matrix")).applyInPandas(
        lambda pdf: fn(pdf[["country", "product_code"]]), SPECTRAL_SCHEMA)


def _indices(pairs: DataFrame) -> DataFrame:
    """``year, kind, entity, degree, value``: ECI per country and PCI per product.

    A product's PCI is the mean loading of the countries that export it with
    advantage, which makes it the second eigenvector of the product matrix.
    """
    pairs = materialize(pairs)
    countries = materialize(country_loadings(pairs))
    products = (pairs.join(countries.select("year", "country", "x"), ["year", "country"])
                .groupBy("year", "product_code").agg(F.count(F.lit(1)).alias("k"), F.avg("x").alias("x")))
    parts = [standardised(loadings, sign).select(
        "year", F.lit(kind).alias("kind"), F.col(entity).alias("entity"), F.col("k").alias("degree"),
        F.col("x").alias("value"))
        for loadings, sign, kind, entity in ((countries, 1, "country", "country"),
                                             (products, -1, "product", "product_code"))]
    return parts[0].unionByName(parts[1])


def complexity_indices(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``kind, entity, degree, value``: ECI per country and PCI per product."""
    return _indices(advantage_pairs(trade, year).withColumn("year", F.lit(year))).drop("year")


def economic_complexity_index(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """ECI of every country with at least one advantage, beside its diversity.

    The eigenvector of the second-largest eigenvalue of the country matrix,
    standardised (population sd) and signed to correlate positively with
    diversity; NULL in every row when that eigenvalue is not simple.
    """
    idx = complexity_indices(trade, year).where(F.col("kind") == "country")
    return idx.select(F.col("entity").alias("country"), F.col("degree").alias("diversity"),
                      F.col("value").alias("eci"))


def product_complexity_index(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """PCI of every product with at least one advantaged exporter, beside its ubiquity.

    Signed to correlate negatively with ubiquity; NULL when the eigenvalue is
    not simple.
    """
    idx = complexity_indices(trade, year).where(F.col("kind") == "product")
    return idx.select(F.col("entity").alias("product_code"), F.col("degree").alias("ubiquity"),
                      F.col("value").alias("pci"))


def fitness_complexity(trade: DataFrame, year: int = DEFAULT_YEAR,
                       iterations: int = 100) -> DataFrame:
    """Country fitness and product complexity after ``iterations`` fixed-point steps.

    ``F'_c = sum_p M Q_p`` and ``Q'_p = 1 / sum_c (M / F_c)``, each then divided
    by its mean, both from the previous step's values.
    """
    out = _whole_matrix_task(advantage_pairs(trade, year), _fitness(iterations))
    return out.select("kind", "entity", "value")


def _proximity_from_pairs(pairs: DataFrame) -> DataFrame:
    ubiquity = pairs.groupBy("product_code").agg(F.count(F.lit(1)).alias("k_p"))
    a = pairs.select("country", F.col("product_code").alias("product_a"))
    b = pairs.select("country", F.col("product_code").alias("product_b"))
    # Pairs of codes within one country's advantaged set: a country holds at
    # most one entry per code, so this is bounded by the code catalogue.
    shared = (a.join(b, "country").where(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("shared")))
    ka = ubiquity.select(F.col("product_code").alias("product_a"), F.col("k_p").alias("k_a"))
    kb = ubiquity.select(F.col("product_code").alias("product_b"), F.col("k_p").alias("k_b"))
    out = shared.join(ka, "product_a").join(kb, "product_b")
    proximity = F.col("shared").cast("double") / F.greatest("k_a", "k_b").cast("double")
    return out.select("product_a", "product_b", "shared", proximity.alias("proximity"))


def product_proximity(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Proximity of every two product codes sharing an advantaged country.

    ``shared / max(ubiquity_a, ubiquity_b)``, one row per unordered pair with
    ``product_a < product_b``.
    """
    return _proximity_from_pairs(materialize(advantage_pairs(trade, year)))


def _symmetric_proximity(pairs: DataFrame) -> DataFrame:
    """``p, q, proximity`` for every ordered pair of different codes sharing a country."""
    # Every pair is counted once; its mirror image has the same proximity.
    return _proximity_from_pairs(pairs).select(F.inline(F.array(
        F.struct(F.col("product_a").alias("p"), F.col("product_b").alias("q"), "proximity"),
        F.struct(F.col("product_b").alias("p"), F.col("product_a").alias("q"), "proximity"))))


def _density_from_pairs(pairs: DataFrame) -> DataFrame:
    # Both the numerator and the denominator read the proximity table; it
    # has at most codes^2 rows and is checkpointed once.
    phi = materialize(_symmetric_proximity(pairs))
    denominator = phi.groupBy("p").agg(F.sum("proximity").alias("den"))
    numerator = (pairs.select("country", F.col("product_code").alias("q"))
                 .join(phi, "q").groupBy("country", "p").agg(F.sum("proximity").alias("num")))
    countries = pairs.select("country").distinct()
    products = pairs.select(F.col("product_code").alias("p")).distinct()
    # The result has one row per participating country and product by
    # definition; both sides are distinct lists bounded by the catalogues.
    grid = countries.crossJoin(products)
    exported = pairs.select("country", F.col("product_code").alias("p"), F.lit(True).alias("exported"))
    out = (grid.join(numerator, ["country", "p"], "left")
           .join(denominator, "p", "left")
           .join(exported, ["country", "p"], "left"))
    density = F.when(F.col("den") > 0, F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den"))
    return out.select("country", F.col("p").alias("product_code"),
                      F.coalesce(F.col("exported"), F.lit(False)).alias("exported"),
                      density.alias("density"))


def product_density(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """How close each product lies to what each country already exports with advantage."""
    return _density_from_pairs(materialize(advantage_pairs(trade, year)))


def density_beside_complexity(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """:func:`product_density` with each product's ``pci``, from one pass over the flows."""
    pairs = materialize(advantage_pairs(trade, year))
    pci = _indices(pairs.withColumn("year", F.lit(year))).where("kind = 'product'").select(
        F.col("entity").alias("product_code"), F.col("value").alias("pci"))
    return _density_from_pairs(pairs).join(pci, "product_code")


def complexity_outlook(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum of density x PCI over the products a country does not yet export with advantage.

    NULL for every country when the PCI is not defined.
    """
    gain = F.when(F.col("exported"), 0.0).otherwise(F.coalesce("density", F.lit(0.0))) * F.col("pci")
    return density_beside_complexity(trade, year).groupBy("country").agg(F.sum(gain).alias("coi"))


BACKBONE_SCHEMA = T.StructType([
    T.StructField("product_a", T.StringType()),
    T.StructField("product_b", T.StringType()),
    T.StructField("proximity", T.DoubleType()),
])


def backbone_edges(pdf: pd.DataFrame) -> pd.DataFrame:
    """Maximum spanning forest of the proximity graph, by Kruskal on the matrix.

    Proximity is ``shared / max(k_a, k_b)`` as in :func:`product_proximity`;
    links are taken heaviest first, ties by the two codes, so the forest is
    unique.
    """
    _, products, m = _matrix(pdf)
    k_p = m.sum(axis=0)
    shared = m.T @ m
    ia, ib = np.nonzero(np.triu(shared, 1))
    w = shared[ia, ib] / np.maximum(k_p[ia], k_p[ib])
    order = sorted(range(len(w)), key=lambda e: (-w[e], products[ia[e]], products[ib[e]]))
    root = list(range(len(products)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    picked = []
    for e in order:
        ra, rb = find(ia[e]), find(ib[e])
        if ra != rb:
            root[ra] = rb
            picked.append(e)
    return pd.DataFrame({"product_a": [products[ia[e]] for e in picked],
                         "product_b": [products[ib[e]] for e in picked],
                         "proximity": [float(w[e]) for e in picked]})


def product_space_backbone(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Maximum spanning forest of the product space: ``product_a, product_b, proximity``.

    The strongest proximity links that keep every connected group of
    products connected, the backbone on which product-space maps are drawn.
    A global graph computation on the specialisation matrix, run in the same
    single matrix task as the complexity indices (see :func:`backbone_edges`).
    """
    return _backbone_from_pairs(advantage_pairs(trade, year))


def _backbone_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.lit(0).alias("matrix")).applyInPandas(
        lambda pdf: backbone_edges(pdf[["country", "product_code"]]), BACKBONE_SCHEMA)


def product_space_links(trade: DataFrame, year: int = DEFAULT_YEAR, threshold: float = 0.55) -> DataFrame:
    """Links that a map of the product space draws: ``product_a, product_b, proximity, backbone``.

    All pairs closer than ``threshold`` and the backbone that connects the rest.
    """
    pairs = materialize(advantage_pairs(trade, year))
    backbone = _backbone_from_pairs(pairs).select("product_a", "product_b", F.lit(True).alias("backbone"))
    links = _proximity_from_pairs(pairs).join(backbone, ["product_a", "product_b"], "left")
    return (links.withColumn("backbone", F.coalesce("backbone", F.lit(False)))
            .where(F.col("backbone") | (F.col("proximity") > threshold))
            .select("product_a", "product_b", "proximity", "backbone"))


def complexity_by_year(trade: DataFrame) -> DataFrame:
    """ECI of every country and PCI of every product code, for every flow year.

    Rows ``year, kind, entity, degree, value``: kind ``country`` carries the
    diversity and ECI, kind ``product`` the ubiquity and PCI, each exactly
    as for a single year. The specialisation matrices come from
    :func:`rca_by_year`, and all years share every step.
    """
    return _indices(rca_by_year(trade).where(F.col("rca") >= 1)
                    .select("year", F.col("exporter").alias("country"), "product_code"))
