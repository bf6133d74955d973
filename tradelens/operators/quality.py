"""Data-quality checks of the trade table, run before the analyses.

The checks reduce the table to distinct rows first (one shuffle, with
map-side combining of copies) and weigh each distinct row by its number of
copies, so the joins to the product and country catalogues run on the
reduced table and repeated rows are counted in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADE_COLUMNS = ["year", "exporter_id", "exporter_name", "importer_id", "importer_name",
                 "sitc2_code", "product_name", "value", "reported_at"]

QUALITY_ISSUES = ["null_value", "zero_value", "negative_value", "null_code", "unknown_code",
                  "null_product_name", "null_exporter_id", "null_importer_id",
                  "unknown_country_id", "self_flow", "repeated_row"]


def dedup_trade_rows(flows: DataFrame) -> DataFrame:
    """One row per distinct stored row with ``copies``, its number of occurrences.

    All nine columns are compared; NULLs are equal to each other, text is
    compared exactly. The copies sum to the input row count.
    """
    return flows.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def trade_quality_report(flows: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Number of rows with each known problem; always all eleven issues.

    ``flows`` uses the stored column names (``sitc2_code``). A row may count
    under several issues. ``repeated_row`` counts the copies beyond the first
    of each group of identical rows.
    """
    distinct = dedup_trade_rows(flows)
    known_codes = products.select(F.col("sitc2_code").alias("known_code")).distinct()
    known_ids = countries.select(F.col("country_id").alias("known_id")).distinct()
    exp_ids = known_ids.select(F.col("known_id").alias("known_exporter_id"))
    imp_ids = known_ids.select(F.col("known_id").alias("known_importer_id"))
    checked = (distinct
               .join(known_codes, distinct["sitc2_code"] == known_codes["known_code"], "left")
               .join(exp_ids, F.lower(distinct["exporter_id"]) == exp_ids["known_exporter_id"], "left")
               .join(imp_ids, F.lower(distinct["importer_id"]) == imp_ids["known_importer_id"], "left"))
    n = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    unknown_exp = F.col("exporter_id").isNotNull() & F.col("known_exporter_id").isNull()
    unknown_imp = F.col("importer_id").isNotNull() & F.col("known_importer_id").isNull()
    counts = checked.agg(
        weighted(F.col("value").isNull()).alias("null_value"),
        weighted(F.col("value") == 0).alias("zero_value"),
        weighted(F.col("value") < 0).alias("negative_value"),
        weighted(F.col("sitc2_code").isNull()).alias("null_code"),
        weighted(F.col("sitc2_code").isNotNull() & F.col("known_code").isNull()).alias("unknown_code"),
        weighted(F.col("product_name").isNull()).alias("null_product_name"),
        weighted(F.col("exporter_id").isNull()).alias("null_exporter_id"),
        weighted(F.col("importer_id").isNull()).alias("null_importer_id"),
        weighted(unknown_exp | unknown_imp).alias("unknown_country_id"),
        weighted(F.col("exporter_name") == F.col("importer_name")).alias("self_flow"),
        F.sum(n - F.lit(1)).alias("repeated_row"),
    )
    # An empty table gives NULL sums; report them as 0.
    counts = counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in QUALITY_ISSUES])
    return counts.unpivot([], QUALITY_ISSUES, "issue", "rows")


def name_code_conflicts(flows: DataFrame) -> DataFrame:
    """Names carried with several ids, ids with several names, product names with several codes.

    Exporter and importer sides are pooled. Pairs with a NULL part are
    ignored. ``variants`` is sorted and distinct; ``rows`` counts the input
    rows holding the value with a non-NULL partner, once per matching side.
    """
    def pair(kind, value, variant):
        return F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"),
                        F.col(variant).alias("variant"))

    pairs = flows.select(F.inline(F.array(
        pair("country_name", "exporter_name", "exporter_id"),
        pair("country_name", "importer_name", "importer_id"),
        pair("country_id", "exporter_id", "exporter_name"),
        pair("country_id", "importer_id", "importer_name"),
        pair("product_name", "product_name", "sitc2_code"),
    ))).where(F.col("value").isNotNull() & F.col("variant").isNotNull())
    # Distinct (kind, value, variant) triples first: bounded by the catalogue
    # of names and codes, whatever the number of rows.
    triples = pairs.groupBy("kind", "value", "variant").agg(F.count(F.lit(1)).alias("rows"))
    grouped = triples.groupBy("kind", "value").agg(
        F.sort_array(F.collect_list("variant")).alias("variants"),
        F.sum("rows").cast("bigint").alias("rows"))
    return grouped.where(F.size("variants") >= 2)
