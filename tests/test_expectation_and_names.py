"""Expected trade against alternating scaling, and similar names against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import tables_dir
from tradelens import schema
from tradelens.operators import expectation, names
from tradelens.plans import jobs


def made_up(spark, values: dict):
    rows = [(2018, None, e, None, i, "100001", None, v, None) for (e, i), v in values.items()]
    return spark.createDataFrame(rows, schema.TRADE)


def scaled(values: dict) -> dict:
    """Scale rows and columns of a table in turn until both have the wanted sums."""
    exporters, importers = sorted({e for e, _ in values}), sorted({i for _, i in values})
    real = np.array([[values.get((e, i), 0) for i in importers] for e in exporters], float)
    table = np.array([[float(e != i) for i in importers] for e in exporters])
    for _ in range(20_000):
        table *= (real.sum(1) / table.sum(1))[:, None]
        table *= (real.sum(0) / table.sum(0))[None, :]
    return {(e, i): table[a, b] for a, e in enumerate(exporters) for b, i in enumerate(importers) if e != i}


def check(spark, values):
    found = {(r.exporter, r.importer): r for r in expectation.expected_trade(made_up(spark, values)).collect()}
    want = scaled({k: v for k, v in values.items() if k[0] != k[1] and v and v > 0})
    assert set(found) == set(want)
    for pair, expected in want.items():
        row = found[pair]
        assert row.total == max(values.get(pair) or 0, 0)
        assert row.expected == pytest.approx(expected, rel=1e-8) and row.ratio == pytest.approx(row.total / expected)


def test_expected_trade_equals_alternating_scaling(spark):
    draw = random.Random(1)
    check(spark, {(e, i): draw.randint(1, 10**9) for e in "abcdefg" for i in "cdefghij" if draw.random() < .8})
    check(spark, {("a", "b"): 5, ("a", "c"): 7, ("d", "b"): 2, ("a", "a"): 9, ("b", "c"): None, ("c", "d"): -3})
    check(spark, {("a", "b"): 5, ("b", "a"): 70})
    # One country takes part in nearly all trade.
    check(spark, {("a", "b"): 900, ("a", "c"): 800, ("b", "a"): 700, ("c", "a"): 950, ("b", "c"): 90, ("c", "b"): 40})


def test_expected_trade_without_a_solution(spark):
    found = expectation.expected_trade(made_up(spark, {("a", "b"): 5, ("a", "c"): 7, ("b", "a"): 2, ("c", "a"): 2})).collect()
    assert len(found) == 6 and all(r.expected is None and r.ratio is None for r in found)
    assert expectation.expected_trade(made_up(spark, {("a", "a"): 5})).collect() == []


def test_expected_totals_are_the_real_ones(spark):
    rows = jobs.expected_trade(spark, tables_dir("sf0.01")).toPandas()
    for side in ("exporter", "importer"):
        sums = rows.groupby(side)[["total", "expected"]].sum()
        assert np.allclose(sums["total"].astype(float), sums["expected"], rtol=1e-9)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def all_pairs(left, right, most=0.2):
    found = set()
    for a in left:
        for b in right:
            x, y = names.simplified(a), names.simplified(b)
            if x and y and (d := distance(x, y)) * 5 <= max(len(x), len(y)):
                found.add((a, b, d, round(1 - d / max(len(x), len(y)), 9)))
    return found


def test_simplified_names():
    assert names.simplified("  Côte  d'Ostr (a (b)) ") == "cote d'ostr"
    assert names.simplified("X ) (y") == "x ) (y" and names.simplified("(all)") == ""


def test_similar_names_equal_comparing_all_pairs(spark):
    """Made-up names from few letters, so that many are close."""
    draw = random.Random(8)
    left, right = ([("".join(draw.choices("ab né", k=draw.randint(0, 13))),) for _ in range(250)] for _ in range(2))
    found = names.similar_names(*(spark.createDataFrame([*x, (None,)], "name string") for x in (left, right))).collect()
    assert {(*tuple(r)[:3], round(r.similarity, 9)) for r in found} == all_pairs({x for x, in left}, {x for x, in right})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_income_name_suggestions(spark, folder):
    read = lambda table: spark.read.parquet(f"{tables_dir(folder)}/{table}.parquet")
    entities = {r.entity for r in read("daily_income").select("entity").distinct().collect()}
    missing = {r.exporter_name for r in read("trade_flows").select("exporter_name").distinct().collect()} - entities - {None}
    found = jobs.income_name_suggestions(spark, tables_dir(folder)).collect()
    assert {(*tuple(r)[:3], round(r.similarity, 9)) for r in found} == all_pairs(missing, entities - {None}) != set()
