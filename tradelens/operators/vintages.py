"""Export totals as they were known at the end of each calendar year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.common import hash_side
from tradelens.schema import FLOW_KEY


def utc_year(time: str) -> Column:
    """The calendar year in UTC, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")))


def trade_total_vintages(flows: DataFrame, revisions: DataFrame) -> DataFrame:
    """``known_by, exporter, year, total, flows``: totals by the end of each year.

    Every delivered flow counts from the year of its report until its key is
    first revised, every winning revision from the year it was received until
    a later one wins. These spans become additions and removals per year, so
    the tables are read once however many years there are.
    """
    by_time = Window.partitionBy(*FLOW_KEY).orderBy("since")
    latest = F.max(F.struct("revised_at", "revision_id", "value", F.lower(F.trim("action")).alias("action")))
    winners = (revisions.where("received_at IS NOT NULL").groupBy(*FLOW_KEY, utc_year("received_at").alias("since"))
               .agg(latest.alias("best"))
               .withColumn("best", F.max("best").over(by_time)).withColumn("until", F.lead("since").over(by_time)))
    upserted = F.col("best.action") == "upsert"
    corrected = winners.select(
        "exporter_name", "year", "since", "until", F.when(upserted, F.col("best.value")).alias("total"),
        (upserted & F.col("best.value").isNotNull()).cast("bigint").alias("valued"), upserted.cast("bigint").alias("flows"))
    delivered = (flows.where("reported_at IS NOT NULL").groupBy(*FLOW_KEY, utc_year("reported_at").alias("since"))
                 .agg(F.sum("value").alias("total"), F.count("value").alias("valued"), F.count(F.lit(1)).alias("flows"))
                 .join(winners.groupBy(*FLOW_KEY).agg(F.min("since").alias("until")), FLOW_KEY, "left")
                 # A flow reported after its key was revised never counts.
                 .withColumn("until", F.when(F.col("until") < F.col("since"), F.col("since")).otherwise(F.col("until"))))
    spans = delivered.select(corrected.columns).unionByName(corrected)
    measures = ("total", "valued", "flows")
    changes = spans.select("exporter_name", "year", F.inline(F.array(
        F.struct(F.col("since").alias("at"), *[F.coalesce(m, F.lit(0)).alias(m) for m in measures]),
        F.struct(F.col("until").alias("at"), *[(-F.coalesce(m, F.lit(0))).alias(m) for m in measures]))))
    yearly = changes.where("at IS NOT NULL").groupBy("exporter_name", "year", "at").agg(
        *[F.sum(m).alias(m) for m in measures])
    # From here on there is one row per exporter, flow year and year of change.
    by_year = Window.partitionBy("exporter_name", "year").orderBy("at")
    known = yearly.select("exporter_name", "year", "at", *[F.sum(m).over(by_year).alias(m) for m in measures],
                          F.coalesce(F.lead("at").over(by_year) - 1, F.max("at").over(Window.partitionBy())).alias("last"))
    return known.where("flows > 0").select(
        F.explode(F.sequence("at", "last")).alias("known_by"), F.col("exporter_name").alias("exporter"), "year",
        F.when(F.col("valued") > 0, F.col("total")).alias("total"), "flows")


def revision_effects(flows: DataFrame, revisions: DataFrame) -> DataFrame:
    """What every correction changed: the flow's value before and after it, and the difference.

    One row per revision with ``revision_id, year, exporter, importer,
    product_code, revised_at, value_before, value_after, effect``. Corrections
    of a flow follow each other by the time they were made, whenever they
    arrived. The first one changes what was delivered. A deleted flow has no
    value and counts as 0 in ``effect``.
    """
    value = F.when(F.lower(F.trim("action")) == "upsert", F.col("value"))
    order = Window.partitionBy(*FLOW_KEY).orderBy("revised_at", "revision_id")
    followed = revisions.select("revision_id", *FLOW_KEY, "revised_at", value.alias("value_after")).select(
        "*", F.row_number().over(order).alias("place"), F.lag("value_after").over(order).alias("preceding"))
    # Only delivered flows that were ever revised are summed.
    delivered = (flows.join(hash_side(revisions.select(*FLOW_KEY).distinct()), FLOW_KEY, "left_semi")
                 .groupBy(*FLOW_KEY).agg(F.sum("value").alias("delivered")))
    before = F.when(F.col("place") == 1, F.col("delivered")).otherwise(F.col("preceding"))
    return followed.join(delivered, FLOW_KEY, "left").select(
        "revision_id", "year", F.col("exporter_name").alias("exporter"), F.col("importer_name").alias("importer"),
        F.col("sitc2_code").alias("product_code"), "revised_at", before.alias("value_before"), "value_after",
        (F.coalesce("value_after", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("effect"))
