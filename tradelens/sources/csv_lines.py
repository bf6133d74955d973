"""Parsing delivered trade CSV lines into typed flow rows, with a quarantine.

The input is one row per text line (``file_name, line_no, line``). Line 1 of
every file is its header; columns are matched by header name, so files may
order them differently or add columns that are ignored. Every rule is a
Spark SQL expression (regular expressions, arrays, casts), so parsing runs
in the JVM inside whole-stage code generation, and the batch load and the
streaming load share this module.

A line is rejected, with a reason, when its quoting is malformed (for
example an unclosed quote), its field count differs from the header's, its
year is not all digits or its value is neither empty nor an optional minus
followed by digits. Blank lines and repeated header lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.schema import CSV_FIELDS, PARSED_TRADE_LINE

# One CSV field: quoted (a doubled quote stands for one quote) or unquoted, where
# quotes after the first character are ordinary text. The possessive repeat keeps
# Java's matcher from recursing once per character of a long field.
FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^,"][^,]*+|'
# Each match is a comma and one field; the line is split with a comma put in
# front, so every match is non-empty and an empty first field is not skipped.
SPLIT_PATTERN = rf',({FIELD_PATTERN})'

BYTE_ORDER_MARK = "\ufeff"

REJECT_MISSING_HEADER = "missing header"
REJECT_MALFORMED_QUOTING = "malformed quoting"
REJECT_FIELD_COUNT = "field count differs from header"
REJECT_BAD_YEAR = "year is not digits"
REJECT_BAD_VALUE = "value is not an integer"
REJECT_OUT_OF_RANGE = "number out of range"


def clean_line(line: Column) -> Column:
    """Strip a leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), line.substr(F.lit(2), F.length(line))) \
        .otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - F.lit(1))) \
        .otherwise(no_bom)


def split_fields(clean: Column) -> Column:
    """The raw (still quoted) fields of a line, one regular-expression pass.

    On a well-formed line the fields joined by commas give the line back; on
    a malformed one (an unclosed quote, text after a closing quote) the
    matches skip characters, so the two differ. That comparison is the
    quoting check.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(SPLIT_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; unquoted text is kept as is."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def header_names(clean_header: Column) -> Column:
    """Header field names, unquoted and trimmed."""
    return F.transform(split_fields(clean_header), lambda f: F.trim(unquote(f)))


def with_header_names(df: DataFrame) -> DataFrame:
    """Add ``names``, the field names of ``header_line``, and the position of each field.

    ``pos_<field>`` is the 1-based position of that field in the header, 0
    when the header lacks it.
    """
    df = df.withColumn("names", header_names(F.col("header_line")))
    return df.select("*", *[F.array_position(F.col("names"), c).cast("int").alias(f"pos_{c}")
                            for c in CSV_FIELDS])


def header_lines(lines: DataFrame) -> DataFrame:
    """``file_name, header_line``: each file's cleaned line 1."""
    return lines.where(F.col("line_no") == 1).select("file_name", clean_line(F.col("line")).alias("header_line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header_line, names``: each file's cleaned line 1 and its field names.

    Parsing the header here, on one row per file, spares every data line a
    second split.
    """
    return with_header_names(header_lines(lines))


def attach_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines after the first, each with its file's cleaned header and names (NULL if missing).

    ``headers`` may be passed as a stored table (see :func:`file_headers` for
    its columns). Spark knows its size and broadcasts it if it is small; headers
    computed on the way are shuffled together with all lines.
    """
    data = lines.where(F.col("line_no") != 1)
    return data.join(file_headers(lines) if headers is None else headers, "file_name", "left")


def classify_lines(with_header: DataFrame) -> DataFrame:
    """Parse lines that carry their file's header (see :func:`with_header_names`).

    Returns the columns of :data:`PARSED_TRADE_LINE` plus ``line`` and
    ``reason`` (NULL for an accepted line). Blank lines and lines equal to
    their file's header are dropped. Each field's text is taken once per
    line and the checks and casts read it from there.
    """
    positions = [f"pos_{c}" for c in CSV_FIELDS]
    staged = with_header.select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line", "header_line",
        "names", *positions, clean_line(F.col("line")).alias("clean"))
    staged = staged.where((F.trim(F.col("clean")) != "")
                          & (F.col("header_line").isNull() | (F.col("clean") != F.col("header_line"))))
    staged = staged.withColumn("raw_fields", split_fields(F.col("clean")))
    staged = staged.select(
        "*",
        F.transform(F.col("raw_fields"), unquote).alias("fields"),
        (F.array_join(F.col("raw_fields"), ",") == F.col("clean")).alias("well_formed"))

    def text(c: str) -> Column:
        raw = F.when(F.col(f"pos_{c}") > 0, F.try_element_at(F.col("fields"), F.col(f"pos_{c}")))
        return F.when(raw != "", raw).alias(f"{c}_text")

    texts = staged.select("file_name", "line_no", "line", "header_line", "well_formed",
                          F.size("fields").alias("n_fields"), F.size("names").alias("n_names"),
                          *[text(c) for c in CSV_FIELDS])
    year_txt, value_txt = F.col("year_text"), F.col("value_text")
    year = year_txt.try_cast("int")
    value = value_txt.try_cast("bigint")
    reason = (F.when(F.col("header_line").isNull(), F.lit(REJECT_MISSING_HEADER))
              .when(~F.col("well_formed"), F.lit(REJECT_MALFORMED_QUOTING))
              .when(F.col("n_fields") != F.col("n_names"), F.lit(REJECT_FIELD_COUNT))
              .when(year_txt.isNull() | ~year_txt.rlike(r"^[0-9]+\z"), F.lit(REJECT_BAD_YEAR))
              .when(value_txt.isNotNull() & ~value_txt.rlike(r"^-?[0-9]+\z"), F.lit(REJECT_BAD_VALUE))
              .when(year.isNull() | (value_txt.isNotNull() & value.isNull()),
                    F.lit(REJECT_OUT_OF_RANGE)))
    columns = [F.col("file_name"), F.col("line_no"), year.alias("year")]
    columns += [F.col(f"{c}_text").alias(c) for c in CSV_FIELDS if c not in ("year", "value")]
    columns += [value.alias("value"), F.col("line"), reason.alias("reason")]
    return texts.select(*columns)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines in the parsed-row schema."""
    return classified.where(F.col("reason").isNull()).select(*PARSED_TRADE_LINE.fieldNames())


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantined lines: ``file_name, line_no, line, reason``."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def write_line_files(lines: DataFrame, path: str) -> None:
    """Write delivered lines back as text files below ``path``, one per ``file_name``.

    Each file lies in a folder ``file_name=<name>`` and holds its lines in
    ``line_no`` order, each ended by a line feed. A file is written by one
    task, which sorts on disk and streams.
    """
    (lines.select("file_name", "line_no", "line").repartition("file_name")
     .sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path))


def read_delivered_lines(spark, path: str, landing: str, named_by_folder: bool = False) -> DataFrame:
    """Delivered CSV files under ``path`` as ``file_name, line_no, line`` rows.

    Only line feeds end a line; a trailing carriage return stays for
    :func:`clean_line` to strip. Large files are read in splits by many tasks.
    The lines are first stored in the new folder ``landing`` with their split
    and order in it. Line numbers then follow from the lines that each file's
    earlier splits hold. With ``named_by_folder``, files are named by their
    folder, as :func:`write_line_files` lays them out.
    """
    name = F.col("file_name" if named_by_folder else "_metadata.file_name")
    struct = "line string, file_name string" if named_by_folder else "line string"
    (spark.read.schema(struct).option("lineSep", "\n").text(path)
     .select(name.alias("file_name"), F.col("_metadata.file_path").alias("path"),
             F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("place"), "line").write.parquet(landing))
    landed = spark.read.parquet(landing)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = landed.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, so that Spark knows how few there are and doesn't shuffle the lines to join them.
    counts.write.parquet(f"{landing}-splits")
    splits = spark.read.schema(counts.schema).parquet(f"{landing}-splits").select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1
                                             - F.col("first")).alias("shift"))
    return landed.join(splits, ["path", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def parse_trade_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Classify every line of a table of delivered CSV lines (see :func:`classify_lines`)."""
    return classify_lines(attach_headers(lines, headers))
