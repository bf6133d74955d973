"""Scalar column expressions: safe ratios, rounding, logs and colour scales.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation. ``F.round`` on a double rounds half away from
zero on the value's decimal form, which is the rounding every analysis uses.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double.

    NULL when either side is NULL or the denominator is 0, instead of the
    division-by-zero error that ANSI mode raises.
    """
    return F.when(denominator != 0,
                  numerator.cast("double") / denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """:func:`ratio` rounded half away from zero to ``digits`` places."""
    return F.round(ratio(numerator, denominator), digits)


def positive_log10(x: Column, digits: int = 6) -> Column:
    """Base-10 log, rounded; NULL for NULL, zero and negative inputs."""
    return F.round(F.when(x > 0, F.log10(x.cast("double"))), digits)


def clamp_scale(x: Column, lo: float, hi: float, digits: int = 6) -> Column:
    """Position of ``x`` on the colour range ``[lo, hi]``, from 0 to 1.

    Values outside the range are clamped to its ends. ``greatest`` and
    ``least`` skip NULLs, so a NULL input is guarded explicitly: it stays
    NULL instead of being clamped to ``lo``.
    """
    span = float(hi) - float(lo)
    clamped = F.least(F.greatest(x.cast("double"), F.lit(float(lo))), F.lit(float(hi)))
    return F.round(F.when(x.isNotNull(), (clamped - F.lit(float(lo))) / F.lit(span)), digits)


def starts_with_any(col: Column, prefixes: Iterable[str]) -> Column:
    """``col LIKE 'p1%' OR col LIKE 'p2%' ...``, pushed to Parquet as StringStartsWith."""
    terms = [col.startswith(p) for p in prefixes]
    if not terms:
        return F.lit(False)
    return functools.reduce(operator.or_, terms)


def min_upper(col: Column) -> Column:
    """Smallest upper-cased non-NULL value of a code column in a group."""
    return F.min(F.upper(col))
