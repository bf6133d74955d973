"""Income and new products beside complexity, against plain Python on the same inputs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import tables_dir
from tradelens.plans import jobs

FOLDER = tables_dir("sf0.01")


@pytest.fixture(scope="module")
def density(spark):
    return {year: jobs.product_density(spark, FOLDER, year).collect() for year in (2014, 2018)}


def test_income_gap_is_the_distance_from_the_fitted_line(spark):
    rows = jobs.complexity_income_gap(spark, FOLDER).collect()
    x, y = np.array([r.eci for r in rows]), np.log([r.median_income for r in rows])
    slope, start = np.polyfit(x, y, 1)
    assert len(rows) > 10
    assert np.allclose([r.expected_income for r in rows], np.exp(start + slope * x))
    assert np.isclose(sum(np.log(r.income_ratio) for r in rows), 0, atol=1e-8)


def test_targets_are_near_and_more_complex(spark, density):
    pci = {r.product_code: r.pci for r in jobs.product_complexity_index(spark, FOLDER).collect()}
    own, want = {}, []
    for r in density[2018]:
        if r.exported:
            own.setdefault(r.country, []).append(pci[r.product_code])
    for country, values in own.items():
        near = sorted((-round(r.density, 6), r.product_code) for r in density[2018]
                      if r.country == country and not r.exported and r.density
                      and round(r.density, 6) > 0 and pci[r.product_code] > np.mean(values))
        want += [(country, i, code) for i, (_, code) in enumerate(near[:10], 1)]
    got = jobs.diversification_targets(spark, FOLDER).collect()
    assert sorted((r.country, r["rank"], r.product_code) for r in got) == sorted(want)


def test_entry_compares_earlier_density(spark, density):
    now = {(r.exporter, r.product_code) for r in jobs.rca_matrix(spark, FOLDER).collect() if (r.rca or 0) >= 1}
    want = {}
    for r in density[2014]:
        if not r.exported and r.density is not None:
            want.setdefault(r.country, ([], []))[(r.country, r.product_code) in now].append(r.density)
    got = {r.country: r for r in jobs.related_product_entry(spark, FOLDER).collect()}
    assert set(got) == set(want)
    for country, (other, entered) in want.items():
        r = got[country]
        assert (r.candidates, r.entered) == (len(other) + len(entered), len(entered))
        for value, of in ((r.density_entered, entered), (r.density_other, other)):
            assert value is None if not of else np.isclose(value, np.mean(of))
