"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into segments, and every code is listed once under the
value of each. A search asks for the segment values within a radius of 0, 1, 2
and so on bits of its own. After radius r every code within m * r + m - 1 bits
has been met (m segments), so a query ends as soon as its k-th best distance is
no larger. Nothing is approximate.

Each radius is one join between the values asked for and the stored lists.
Queries with equal codes are searched once, and equal codes are listed once,
with their smallest ids.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

CODE_BITS = 64
NEIGHBOURS = 10


def sign_codes(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, code): bit i is set if component i is positive.

    Null, missing and NaN components give 0, so a null vector has code 0.
    A vector of more than 64 components doesn't fit a code and is an error.
    """
    one = F.lit(1).cast("long")
    bits = F.transform(vector, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", one, i)))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(F.coalesce(bit, F.lit(0))))
    too_long = F.raise_error(F.lit(f"a vector has more than {CODE_BITS} components")).cast("long")
    return vectors.select("vec_id", F.when(F.size(vector) > CODE_BITS, too_long)
                          .otherwise(F.coalesce(code, F.lit(0))).alias("code"))


def segment_widths(segments: int) -> list[int]:
    """Bits of each segment, from the lowest bits up."""
    return [CODE_BITS * (s + 1) // segments - CODE_BITS * s // segments for s in range(segments)]


def _segments(code: str, widths: list[int]) -> Column:
    """One row (segment, width, value) for each segment of ``code``."""
    starts = [sum(widths[:s]) for s in range(len(widths))]
    return F.inline(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.lit(width).alias("width"),
                 F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for s, (start, width) in enumerate(zip(starts, widths))]))


def _values_asked(queries: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """All segment values that differ from a query's own in exactly ``radius`` bits."""
    asked = queries.select("query", "bound", _segments("query", widths)).withColumn("low", F.lit(0))
    for left in range(radius, 0, -1):
        last = F.col("width") - left  # leaves room for the bits still to flip
        bit = F.explode(F.when(F.col("low") <= last, F.sequence("low", last)))
        asked = (asked.withColumn("bit", bit).withColumn("value", F.expr("value ^ shiftleft(1L, bit)"))
                 .withColumn("low", F.col("bit") + 1))
    return asked.select("query", "bound", "segment", "value")


def _codes_met(queries: DataFrame, listed: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """(query, code, first_id, copies, distance) of the codes first met at this radius.

    A code counts in the first segment that comes nearest to the query, so each
    pair appears once over all segments and radii.
    """
    differing = F.col("query").bitwiseXOR(F.col("code"))
    news, start = F.lit(True), 0
    for s, width in enumerate(widths):
        bits = F.bit_count(F.shiftrightunsigned(differing, start).bitwiseAND(F.lit((1 << width) - 1)))
        news, start = news & (bits >= radius + (F.col("segment") > s).cast("int")), start + width
    # The lists grow with the table, so they are shuffled rather than sent whole to every executor.
    return (_values_asked(queries, widths, radius).join(listed.hint("merge"), ["segment", "value"])
            .withColumn("distance", F.bit_count(differing))
            .where(F.col("distance") <= F.col("bound")).where(news)
            .select("query", "code", "first_id", "copies", "distance"))


def _leading(met: DataFrame, rows: int) -> DataFrame:
    """The nearest codes of each query, and ``bound``: the distance within which ``rows`` ids lie."""
    order = Window.partitionBy("query").orderBy("distance", "first_id")
    so_far = F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0))
    enough = F.when(F.col("so_far") >= rows, F.col("distance"))
    return (met.withColumn("nth", F.row_number().over(order)).withColumn("so_far", so_far)
            .where(F.col("nth") <= rows)
            .withColumn("bound", F.coalesce(F.min(enough).over(Window.partitionBy("query")), F.lit(CODE_BITS)))
            .drop("nth", "so_far"))


def _nearest_of_each(asked: DataFrame, known: DataFrame, rows: int, segments: int) -> DataFrame:
    """(query, code, distance): codes that hold the ``rows`` nearest ids of every query."""
    widths = segment_widths(segments)
    listed = stored(known.select("code", F.col("ids")[0].alias("first_id"), F.size("ids").alias("copies"),
                                 _segments("code", widths)).drop("width"), "segments")
    waiting, best, finished = asked.withColumn("bound", F.lit(CODE_BITS)), None, []
    for radius in range(min(widths) + 1):
        met = _codes_met(waiting, listed, widths, radius)
        if best is not None:
            met = met.unionByName(best.drop("bound"))
        best = stored(_leading(met, rows), f"nearest-{radius}")
        # Once a whole segment may differ, every code has been met.
        covered = segments * (radius + 1) - 1 if radius < min(widths) else CODE_BITS
        finished.append(best.where(F.col("bound") <= covered))
        reached = best.select("query", "bound").distinct()
        waiting = stored(waiting.select("query").join(reached, "query", "left")
                         .select("query", F.coalesce("bound", F.lit(CODE_BITS)).alias("bound"))
                         .where(F.col("bound") > covered), f"waiting-{radius}")
        best = best.where(F.col("bound") > covered)
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished).select("query", "code", "distance")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                  segments: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, distance): the k nearest other rows of every query.

    ``codes`` and ``queries`` have vec_id and code; other columns are ignored.
    Ties go to the smaller vec_id, and a row is no neighbour of itself. With
    fewer than k other rows there are fewer ranks. Repeated rows count once,
    and rows without an id or a code take no part. By default segments have
    about as many values as there are codes, so lists stay short at any size.
    """
    codes = codes.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code").distinct()
    queries = queries.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code").distinct()
    # k + 1 ids of each code are enough for its k nearest besides the query itself.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    known = stored(codes.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("code")
                   .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "codes")
    asked = stored(queries.select(F.col("code").alias("query")).distinct(), "queries")
    segments = segments or ceil(CODE_BITS / log2(max(known.count(), 16)))
    near = _nearest_of_each(asked, known, k + 1, segments)
    lists = (near.join(known, "code").select("query", "distance", F.explode("ids").alias("vec_id"))
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias("near")))
    others = F.filter("near", lambda other: other["vec_id"] != F.col("vec_id"))
    return (queries.join(lists, F.col("code") == F.col("query"))
            .select(F.col("vec_id").alias("query_id"), F.posexplode(F.slice(others, 1, k)).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.distance"))
