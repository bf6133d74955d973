"""Complexity measures against dense linear algebra; sketches against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.operators import approx, complexity, specialization
from tradelens.sources import tables


@pytest.fixture(scope="module")
def trade(spark):
    return tables.scan_trade(spark, tables.table_path(tables_dir("sf0.01"), "trade_flows"))


@pytest.fixture(scope="module")
def dense(trade):
    """The specialisation matrix restricted to participating rows and columns."""
    rows = specialization.rca_matrix(trade).collect()
    ones = {(r.exporter, r.product_code) for r in rows if r.rca is not None and r.rca >= 1}
    countries = sorted({c for c, _ in ones})
    products = sorted({p for _, p in ones})
    m = np.zeros((len(countries), len(products)))
    for c, p in ones:
        m[countries.index(c), products.index(p)] = 1.0
    return countries, products, m


def standardised(v):
    return (v - v.mean()) / v.std()


def second_eigenvector(matrix):
    values, vectors = np.linalg.eig(matrix)
    order = np.argsort(-values.real)
    return vectors[:, order[1]].real


def test_eci_is_second_eigenvector_of_country_matrix(trade, dense):
    countries, _, m = dense
    kc, kp = m.sum(1), m.sum(0)
    a = (m / kc[:, None]) @ (m / kp[None, :]).T
    want = standardised(second_eigenvector(a))
    if np.corrcoef(want, kc)[0, 1] < 0:
        want = -want
    got = {r.country: (r.eci, r.diversity) for r in complexity.economic_complexity_index(trade).collect()}
    assert sorted(got) == countries
    assert np.allclose([got[c][0] for c in countries], want, atol=1e-6)
    assert [got[c][1] for c in countries] == list(kc.astype(int))


def test_pci_is_second_eigenvector_of_product_matrix(trade, dense):
    _, products, m = dense
    kc, kp = m.sum(1), m.sum(0)
    b = (m / kp[None, :]).T @ (m / kc[:, None])
    want = standardised(second_eigenvector(b))
    if np.corrcoef(want, kp)[0, 1] > 0:
        want = -want
    got = {r.product_code: r.pci for r in complexity.product_complexity_index(trade).collect()}
    assert np.allclose([got[p] for p in products], want, atol=1e-6)


def test_fitness_matches_direct_iteration(trade, dense):
    countries, products, m = dense
    f, q = np.ones(len(countries)), np.ones(len(products))
    for _ in range(100):
        f, q = m @ q, 1.0 / (m.T @ (1.0 / f))
        f, q = f / f.mean(), q / q.mean()
    got = {(r.kind, r.entity): r.value for r in complexity.fitness_complexity(trade).collect()}
    assert np.allclose([got[("country", c)] for c in countries], f, rtol=1e-9, atol=1e-300)
    assert np.allclose([got[("product", p)] for p in products], q, rtol=1e-9, atol=1e-300)


def test_proximity_density_and_outlook_match_matrix_products(trade, dense):
    countries, products, m = dense
    kp = m.sum(0)
    shared = m.T @ m
    phi = shared / np.maximum(kp[:, None], kp[None, :])
    np.fill_diagonal(phi, 0.0)
    prox = {(r.product_a, r.product_b): (r.shared, r.proximity)
            for r in complexity.product_proximity(trade).collect()}
    expected_pairs = {(products[i], products[j]) for i, j in zip(*np.nonzero(np.triu(shared, 1)))}
    assert set(prox) == expected_pairs
    for (a, b), (s, p) in list(prox.items())[:2000]:
        i, j = products.index(a), products.index(b)
        assert s == shared[i, j] and math.isclose(p, phi[i, j], rel_tol=1e-12)
    den = phi.sum(0)
    want_density = (m @ phi) / np.where(den > 0, den, np.nan)[None, :]
    dens = {(r.country, r.product_code): (r.exported, r.density)
            for r in complexity.product_density(trade).collect()}
    assert len(dens) == len(countries) * len(products)
    for (c, p), (exported, d) in dens.items():
        i, j = countries.index(c), products.index(p)
        assert exported == bool(m[i, j])
        if np.isnan(want_density[i, j]):
            assert d is None
        else:
            assert math.isclose(d, want_density[i, j], rel_tol=1e-9, abs_tol=1e-12)
    pci = {r.product_code: r.pci for r in complexity.product_complexity_index(trade).collect()}
    pci_vec = np.array([pci[p] for p in products])
    weights = np.where(m == 0, np.nan_to_num(want_density), 0.0)
    want_coi = weights @ pci_vec
    coi = {r.country: r.coi for r in complexity.complexity_outlook(trade).collect()}
    assert np.allclose([coi[c] for c in countries], want_coi, atol=1e-6)


def test_diversity_and_ubiquity_sum_to_the_same(trade, dense):
    rows = complexity.diversity_ubiquity(trade).collect()
    by_kind = {"country": 0, "product": 0}
    for r in rows:
        by_kind[r.kind] += r.degree
    assert by_kind["country"] == by_kind["product"] == dense[2].sum()


def test_distinct_partner_estimates_are_close(trade):
    exact = {r.exporter_name: r.n for r in trade.where("year = 2018").groupBy("exporter_name")
             .agg(F.count_distinct("importer_name").alias("n")).collect()}
    got = {r.exporter: r.partners_estimate for r in approx.approx_distinct_partners(trade).collect()}
    errors = [abs(got[e] - n) / n for e, n in exact.items() if n]
    assert max(errors) <= 0.15
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
    assert all(got[e] == n for e, n in exact.items() if n < 100)


def test_quantiles_are_values_near_the_requested_rank(trade):
    values = {}
    for r in trade.where("year = 2018 AND value IS NOT NULL AND product_code IS NOT NULL") \
            .select("product_code", "value").collect():
        values.setdefault(r.product_code, []).append(r.value)
    for r in approx.approx_flow_value_quantiles(trade).collect():
        vs = sorted(values[r.product_code])
        n = len(vs)
        assert r.flows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_clusters_assign_every_exporter_to_its_nearest_mean(trade):
    from tradelens.operators import similarity

    k = 5
    clusters = {r.exporter: r.cluster for r in similarity.export_basket_clusters(trade, k=k).collect()}
    vectors = {r.exporter: r.features.toArray() for r in similarity.basket_share_vectors(trade).collect()}
    assert set(clusters) == set(vectors)
    assert set(clusters.values()) <= set(range(k))
    names = sorted(vectors)
    x = np.array([vectors[n] for n in names])
    labels = np.array([clusters[n] for n in names])
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    nearest = [min(means, key=lambda c: np.sum((row - means[c]) ** 2)) for row in x]
    # At convergence of Lloyd's iterations each point is nearest to its own mean.
    assert nearest == list(labels)


def test_basket_vectors_hold_each_code_share_at_its_place(trade):
    from tradelens.operators import similarity

    values = {(r.exporter, r.product_code): r.v for r in similarity.exporter_code_values(trade).collect()}
    codes = sorted({code for _, code in values})
    for row in similarity.basket_share_vectors(trade).collect():
        own = np.array([values.get((row.exporter, code)) or 0 for code in codes], float)
        expected = own / own.sum() if own.sum() else own
        assert np.allclose(row.features.toArray(), expected, atol=1e-12)


def test_repeated_eigenvalue_gives_null_indices(spark):
    from tradelens import schema
    # Made-up flows: two separate groups of countries and products, so the
    # country matrix has the eigenvalue 1 twice and ECI/PCI are undefined.
    rows = [(2018, None, e, None, "x", code, None, 10, None)
            for e, code in [("a", "100001"), ("b", "100001"), ("c", "200002"), ("d", "200002")]]
    trade = spark.createDataFrame(rows, schema.TRADE)
    eci = complexity.economic_complexity_index(trade).collect()
    pci = complexity.product_complexity_index(trade).collect()
    coi = complexity.complexity_outlook(trade).collect()
    assert len(eci) == 4 and all(r.eci is None for r in eci)
    assert len(pci) == 2 and all(r.pci is None for r in pci)
    assert all(r.coi is None for r in coi)


def test_backbone_is_the_maximum_spanning_forest(trade):
    links = [(r.product_a, r.product_b, r.proximity)
             for r in complexity.product_proximity(trade).collect()]
    # Kruskal with the same order: heavier first, then by the two codes.
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    want = set()
    for a, b, w in sorted(links, key=lambda e: (-e[2], e[0], e[1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            want.add((a, b))
    got = {(r.product_a, r.product_b) for r in complexity.product_space_backbone(trade).collect()}
    assert got == want


def test_complexity_by_year_equals_each_single_year(trade):
    yearly = complexity.complexity_by_year(trade).collect()
    for year in (2016, 2018):
        eci = {r.country: (r.diversity, r.eci) for r in
               complexity.economic_complexity_index(trade, year).collect()}
        got = {r.entity: (r.degree, r.value) for r in yearly if r.year == year and r.kind == "country"}
        assert set(got) == set(eci)
        for c, (deg, value) in got.items():
            assert deg == eci[c][0]
            assert (value is None and eci[c][1] is None) or abs(value - eci[c][1]) < 1e-9


def test_product_space_links_hold_backbone_and_strong_pairs(spark):
    from tests.conftest import tables_dir
    from tradelens.plans import jobs

    folder = tables_dir("sf0.01")
    pairs = {(r.product_a, r.product_b): r.proximity for r in jobs.product_proximity(spark, folder).collect()}
    backbone = {(r.product_a, r.product_b) for r in jobs.product_space_backbone(spark, folder).collect()}
    links = {(r.product_a, r.product_b): (r.proximity, r.backbone) for r in jobs.product_space_links(spark, folder).collect()}
    assert links == {p: (x, p in backbone) for p, x in pairs.items() if x > 0.55 or p in backbone}
