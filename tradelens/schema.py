"""Schemas of the stored tables and of the conformed analysis inputs.

Raw tables are read with these schemas instead of inferring them, so a scan of
many files never opens footers just to learn column types.
"""

from pyspark.sql import types as T

# trade_flows as stored: one row per reported flow.
TRADE_FLOWS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter_id", T.StringType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("importer_id", T.StringType()),
    T.StructField("importer_name", T.StringType()),
    T.StructField("sitc2_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

# The analysis schema: the product code column is renamed and kept as text so
# that prefix filters reach the Parquet scan as StringStartsWith.
TRADE = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter_id", T.StringType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("importer_id", T.StringType()),
    T.StructField("importer_name", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

DAILY_INCOME = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("median_income", T.DoubleType()),
])

INCOME = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("median_income", T.DoubleType()),
])

TRADE_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRADE_REVISIONS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter_id", T.StringType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("importer_id", T.StringType()),
    T.StructField("importer_name", T.StringType()),
    T.StructField("sitc2_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("revised_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

COUNTRIES = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("continent", T.StringType()),
])

SITC_PRODUCTS = T.StructType([
    T.StructField("sitc2_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("section_code", T.StringType()),
    T.StructField("section_name", T.StringType()),
])

# Columns of a parsed CSV delivery, in output order.
PARSED_TRADE_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("exporter_id", T.StringType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("importer_id", T.StringType()),
    T.StructField("importer_name", T.StringType()),
    T.StructField("sitc2_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("value", T.LongType()),
])

# The eight data columns a delivered CSV file names in its header.
CSV_FIELDS = ["year", "exporter_id", "exporter_name", "importer_id",
              "importer_name", "sitc2_code", "product_name", "value"]

# Columns that identify one flow when revisions are merged.
FLOW_KEY = ["year", "exporter_name", "importer_name", "sitc2_code"]
