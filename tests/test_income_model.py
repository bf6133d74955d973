"""The income model against numpy's least squares solver."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import tables_dir
from tradelens.operators import income as model
from tradelens.operators.specialization import sector_shares_beside_income
from tradelens.sources import tables


@pytest.fixture(scope="module")
def stored(spark):
    folder = tables_dir("sf0.01")
    return (tables.scan_trade(spark, tables.table_path(folder, "trade_flows")),
            tables.scan_income(spark, tables.table_path(folder, "daily_income")))


@pytest.fixture(scope="module")
def solved(stored):
    """Number of rows and coefficients (intercept, commodities, industry)."""
    rows = model.income_training_rows(sector_shares_beside_income(*stored)).collect()
    x = np.array([[1.0, float(r.commodity_share), float(r.industrial_share)] for r in rows])
    y = np.log([float(r.median_income) for r in rows])
    return len(rows), np.linalg.lstsq(x, y, rcond=None)[0]


def test_regression_matches_least_squares(stored, solved):
    rows, expected = solved
    found = {r.term: r for r in model.income_basket_regression(*stored).collect()}
    got = [found[t].coefficient for t in ("intercept", "commodity_share", "industrial_share")]
    assert np.allclose(got, expected, rtol=1e-6)
    assert {r.countries for r in found.values()} == {rows}


def test_estimates_apply_the_solved_coefficients(stored, solved):
    _, (a, b, c) = solved
    estimates = model.missing_income_estimate(*stored).collect()
    assert estimates
    for r in estimates:
        line = a + b * float(r.commodity_share) + c * float(r.industrial_share)
        assert r.estimated_income == pytest.approx(np.exp(line), rel=1e-6)


def test_a_known_plane_is_recovered(spark):
    plane = [(s, t, float(np.exp(1 + 2 * s - 3 * t))) for s, t in ((.1, .5), (.4, .2), (.7, .1), (.3, .6))]
    fit = model.fit_log_income(spark.createDataFrame(
        plane, "commodity_share double, industrial_share double, median_income double")).first()
    assert [fit.countries, fit.intercept, fit.commodity_coef, fit.industrial_coef] == pytest.approx([4, 1, 2, -3])
