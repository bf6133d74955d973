"""Supplier importance against solving the equations directly."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tradelens import schema
from tradelens.operators import dependence


def solved(values: dict, damping: float) -> dict:
    values = {k: v for k, v in values.items() if k[0] != k[1] and v and v > 0}
    names = sorted({c for pair in values for c in pair})
    bought = np.array([[values.get((c, b), 0) for c in names] for b in names], float)
    totals = bought.sum(1, keepdims=True)
    shares = np.where(totals > 0, bought / np.where(totals > 0, totals, 1), 1 / len(names))
    found = np.linalg.solve(np.eye(len(names)) - damping * shares.T, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, found))


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_importance_solves_its_equations(spark, damping):
    # Made-up flows: "x" only sells and "y" only buys; one flow is negative and one stays at home.
    draw = random.Random(9)
    values = {(a, b): draw.randint(1, 10**9) for a in "abcdefgx" for b in "abcdefgy" if draw.random() < .5}
    values |= {("a", "a"): 5, ("z", "a"): -5, ("x", "y"): 7}
    rows = [(2018, None, e, None, i, "100001", None, v, None) for (e, i), v in values.items()]
    found = dependence.supplier_importance(spark.createDataFrame(rows, schema.TRADE), damping=damping).collect()
    want = solved(values, damping)
    assert len(found) == len(want) and sum(r.importance for r in found) == pytest.approx(1)
    for r in found:
        assert r.importance == pytest.approx(want[r.country], rel=1e-10)


def test_importance_without_trade(spark):
    assert dependence.supplier_importance(spark.createDataFrame([], schema.TRADE)).collect() == []
