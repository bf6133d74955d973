"""What two countries would trade if only their total exports and imports mattered.

The expected trade of an exporter and an importer is the product of a factor of
each, and no country trades with itself. The factors have to give every
country's true totals. Adding the trade ``w`` that each country would have with
itself closes the table, and then the factors follow from its grand total ``Q``:

    expected(e, i) = (X_e + w_e) (Y_i + w_i) / Q,   w_c = (X_c + w_c) (Y_c + w_c) / Q

with total exports X and imports Y. So one number is to be found instead of a
factor for every country: the ``Q`` for which all ``w`` add up to what it exceeds
the real total by. Each pass over the countries' totals tries many values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.common import DEFAULT_YEAR, flows_of_year, materialize

TRIES = 64  # values of Q in a pass
PRECISION = 1e-15


def _own_trade(q: Column) -> Column:
    """The smaller of the two solutions for ``w``; both add up to ``q - x - y``."""
    rest = q - F.col("x") - F.col("y")
    product = F.col("x").cast("double") * F.col("y")
    return F.when((F.col("x") > 0) & (F.col("y") > 0), 2 * product / (
        rest + F.sqrt(F.greatest(rest * rest - 4 * product, F.lit(0.0))))).otherwise(0.0)


def _closed_total(countries: DataFrame, total: int, least: float, dominant: tuple[str, int] | None) -> float:
    """The ``Q`` from ``least`` on at which all ``w`` add up to ``Q - total``.

    A dominant country, given with the sum of its totals, has the larger solution.
    """
    low, high = least, least * 2.0 ** 60
    sign = F.lit(1) if dominant is None else F.when(F.col("country") == dominant[0], -1).otherwise(1)
    while high > low * (1 + PRECISION):
        step = (math.log(high) - math.log(low)) / TRIES
        tried = sorted({low, *(min(max(low * math.exp(step * i), low), high) for i in range(1, TRIES)), high})
        rows = (countries.select("*", F.explode(F.array(*map(F.lit, tried))).alias("q"))
                .groupBy("q").agg(F.sum(sign * _own_trade(F.col("q"))).alias("own")).collect())
        # What is missing rises with Q through zero, or falls if a country is dominant.
        small = {r.q: r.q - total < r.own if dominant is None else dominant[1] - total > r.own for r in rows}
        first = next((i for i, q in enumerate(tried) if not small[q]), len(tried) - 1)
        if first == 0 or len(tried) <= 3:
            return tried[first]
        low, high = tried[first - 1], tried[first]
    return high


def expected_trade(trade: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``exporter, importer, total, expected, ratio`` for every exporter and every other importer.

    Only positive flows between different names count. A ratio above 1 means
    closer trade than the totals suggest, 0 no trade. ``expected`` is NULL
    everywhere if no factors fit, which happens when one country takes part in
    all trade although others could trade with each other.
    """
    flows = flows_of_year(trade, year).where("value > 0 AND exporter_name <> importer_name")
    pairs = materialize(flows.groupBy(F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer"))
                        .agg(F.sum("value").alias("total")))
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("exporter").alias("country"), F.col("total").alias("x"), F.lit(0).cast("long").alias("y")),
        F.struct(F.col("importer").alias("country"), F.lit(0).cast("long").alias("x"), F.col("total").alias("y")))))
    countries = materialize(sides.groupBy("country").agg(F.sum("x").alias("x"), F.sum("y").alias("y")))
    exporters, importers = countries.where("x > 0"), countries.where("y > 0")
    both = (F.col("x") > 0) & (F.col("y") > 0)
    smallest_q = F.pow(F.sqrt("x") + F.sqrt("y"), 2)
    known = countries.agg(
        F.sum("x").alias("total"), F.count(F.when(F.col("x") > 0, 1)).alias("exporters"),
        F.count(F.when(F.col("y") > 0, 1)).alias("importers"), F.count(F.when(both, 1)).alias("both"),
        F.max(F.when(both, F.col("x") + F.col("y"))).alias("most"), F.max(F.when(both, smallest_q)).alias("least"),
        F.max_by("country", F.when(both, smallest_q)).alias("dominant"),
        F.max_by(F.col("x") + F.col("y"), F.when(both, smallest_q)).alias("dominant_total")).first()

    grid = (exporters.select(F.col("country").alias("exporter"), "x")
            .join(importers.select(F.col("country").alias("importer"), "y"), F.col("exporter") != F.col("importer"))
            .join(pairs, ["exporter", "importer"], "left").withColumn("total", F.coalesce("total", F.lit(0))))
    if known.both == known.exporters == known.importers == 2:
        # Each of two countries has only the other to trade with.
        expected = grid.withColumn("expected", F.col("x").cast("double"))
    elif known.total is None or known.most is not None and known.most >= known.total:
        expected = grid.withColumn("expected", F.lit(None).cast("double"))
    else:
        least, dominant = max(float(known.total), known.least or 0.0), None
        if known.least is not None and known.least >= known.total:
            own = countries.agg(F.sum(_own_trade(F.lit(known.least)))).first()[0]
            dominant = (known.dominant, known.dominant_total) if known.least - known.total > own else None
        q = _closed_total(countries, known.total, least, dominant)
        own = _own_trade(F.lit(q))
        if dominant is not None:
            own = F.when(F.col("country") == dominant[0], q - F.col("x") - F.col("y") - own).otherwise(own)
        w = countries.select("country", own.alias("w"))
        expected = (grid.join(w.select(F.col("country").alias("exporter"), F.col("w").alias("w_e")), "exporter")
                    .join(w.select(F.col("country").alias("importer"), F.col("w").alias("w_i")), "importer")
                    .withColumn("expected", (F.col("x") + F.col("w_e")) * (F.col("y") + F.col("w_i")) / q))
    return expected.select("exporter", "importer", "total", "expected",
                           (F.col("total") / F.col("expected")).alias("ratio"))
