"""Names spelled almost alike, to repair joins that match names exactly."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.common import materialize

MOST_DIFFERENCE = 0.2  # edits per character of the longer name
_IN_BRACKETS = re.compile(r"\([^()]*\)")


def simplified(name: str) -> str:
    """``name`` without bracketed text, accents, capitals and needless white space."""
    before = None
    while before != name:  # innermost brackets first
        before, name = name, _IN_BRACKETS.sub("", name)
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join("".join(letters).lower().split())


def _with_plain(names: DataFrame) -> DataFrame:
    """Distinct ``name`` values with their simplified form ``plain``, empty ones left out."""
    @F.pandas_udf("string")
    def plain(column: pd.Series) -> pd.Series:
        return column.map(simplified)

    return materialize(names.where("name IS NOT NULL").distinct().withColumn("plain", plain("name")).where("plain <> ''"))


def _pairs_of_letters(names: DataFrame) -> DataFrame:
    """Every two neighbouring characters of ``plain``, once each; a single character stands for itself."""
    size = F.length("plain")
    pairs = F.when(size < 2, F.array("plain")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: F.substring("plain", i, 2)))
    return names.select("*", F.explode(F.array_distinct(pairs)).alias("pair"))


def similar_names(names: DataFrame, others: DataFrame, most: float = MOST_DIFFERENCE) -> DataFrame:
    """``name, other, distance, similarity`` for names (column ``name`` of both) that differ little.

    ``distance`` counts the characters to insert, delete or replace between the
    simplified names and is at most ``most`` times the length of the longer.

    An edit changes at most two pairs of neighbouring characters. So of twice
    the possible edits plus one pairs of a name, the other name has at least
    one. The rarest are looked up, and only names found that way are compared.
    """
    if not 0 <= most <= 0.25:
        raise ValueError("names that differ in over a quarter of their characters need not share a pair")
    left, right = _with_plain(names.select("name")), _with_plain(others.select("name"))
    there = _pairs_of_letters(right)
    frequency = there.groupBy("pair").agg(F.count(F.lit(1)).alias("names"))
    rarest = Window.partitionBy("name").orderBy(F.coalesce("names", F.lit(0)), "pair")
    edits = F.floor(F.length("plain") * F.lit(most / (1 - most) + 1e-9))
    wanted = (_pairs_of_letters(left).join(frequency, "pair", "left")
              .withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= 2 * edits + 1))
    met = (wanted.select("name", "plain", "pair")
           .join(there.select(F.col("name").alias("other"), F.col("plain").alias("other_plain"), "pair"), "pair")
           .drop("pair").distinct())
    longer = F.greatest(F.length("plain"), F.length("other_plain"))
    # Whole numbers on both sides: a fifth of five is one.
    near = (F.abs(F.length("plain") - F.length("other_plain")) <= longer * most + 1e-9)
    return (met.where(near).withColumn("distance", F.levenshtein("plain", "other_plain"))
            .where(F.col("distance") <= longer * most + 1e-9)
            .select("name", "other", "distance", (1 - F.col("distance") / longer).alias("similarity")))


def income_name_suggestions(flows: DataFrame, income: DataFrame, most: float = MOST_DIFFERENCE) -> DataFrame:
    """``name, entity, distance, similarity`` for exporters without an exactly equal income entity.

    These are the exporters that joins on the name drop; the suggestions say
    under which entity their income may stand.
    """
    entities = income.select(F.col("entity").alias("name")).distinct()
    missing = flows.select(F.col("exporter_name").alias("name")).distinct().join(entities, "name", "left_anti")
    return similar_names(missing, entities, most).withColumnRenamed("other", "entity")
