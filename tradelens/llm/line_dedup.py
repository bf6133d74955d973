"""Removes the lines that a site repeats on many of its pages.

Menus, notices and footers recur on many of one site's pages, while real text
does not. For each site the pages that contain a line are counted
and divided by the site's pages; lines above a ratio are dropped there. Pages
with the same text count once, so that copies of a page don't turn its text
into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

# Headers and footers stand on 1 to 5 per cent of a site's pages. Most lines that are
# much rarer stand inside the text, as ordinary sentences do.
MAX_RATIO = 0.01
# Fewer pages say nothing about a ratio: on a site of 100 pages two would be 2 per cent.
LEAST_PAGES = 5


def _lines(text):
    return F.split(text, "\n", -1)


def boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, line, pages, ratio): hashes of the lines to drop on each site.

    A site has at most ``lines per page / max_ratio`` of them. Blank lines are
    never among them.
    """
    pages = docs.where("text IS NOT NULL").select(
        F.col(site).alias("site"), F.xxhash64("text").alias("page"),
        F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""),
                                     lambda x: F.xxhash64(x))).alias("lines"))
    # One row per page and line, and one per page with no line, which counts the page.
    marks = stored(pages.select("site", "page", F.explode(F.concat(
        F.array(F.lit(None).cast("long")), "lines")).alias("line"))
        .distinct().groupBy("site", "line").agg(F.count("*").alias("pages")), "line-counts")
    totals = marks.where("line IS NULL").select("site", F.col("pages").alias("total"))
    return (marks.where(F.col("line").isNotNull() & (F.col("pages") >= least_pages))
            .join(totals, marks["site"].eqNullSafe(totals["site"])).drop(totals["site"])
            .withColumn("ratio", F.col("pages") / F.col("total")).where(F.col("ratio") > max_ratio)
            .select("site", "line", "pages", "ratio"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with those lines removed from ``text``; adds ``dropped_lines``.

    Every row stays, also one that loses all lines. Other lines keep their
    order. A null text stays null, and rows without a site form one site.
    """
    found = boilerplate(docs, site, max_ratio, least_pages)
    # Stored first, so that its real size decides how it is joined.
    of_site = stored(found.groupBy("site").agg(F.collect_set("line").alias("drop")), "boilerplate")
    # The row is kept whole beside them, so its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(site).alias("own_site"))
    lines = _lines(F.col("row.text"))
    kept = F.when(F.col("drop").isNotNull(), F.filter(lines, lambda x: ~F.array_contains("drop", F.xxhash64(x))))
    cleaned = (rows.join(of_site, rows["own_site"].eqNullSafe(of_site["site"]), "left")
               .select("row", kept.alias("kept"), F.size(lines).alias("lines")))
    text = F.coalesce(F.array_join("kept", "\n"), F.col("row.text")).alias("text")
    dropped = F.when(F.col("kept").isNotNull(), F.col("lines") - F.size("kept")).otherwise(0)
    others = [text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "dropped_lines"]
    return cleaned.select(*others, dropped.alias("dropped_lines"))
