"""Parse landed CSV extract lines into records bound to their file's header.

Input rows are physical lines: ``file_name``, ``line_number`` (1-based, line 1
is the header) and ``line``.  Each line is split by Spark's own CSV parser
(``from_csv``): a field opening with a double quote runs to its closing
quote, a doubled quote inside stands for one quote, and commas inside quotes
stay.  Records are matched to their file's header by a join, not by reading a
file in one task, so one huge file still spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts read as missing, as the pandas CSV reader does by default.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")

LINE_SCHEMA = "file_name string, line_number bigint, line string"
ENTITY_NAMES = ("patients", "doctors", "appointments", "treatments", "billing")


def entity_of(file_name: Column) -> Column:
    """The entity a file belongs to: its name up to the first underscore."""
    return F.substring_index(file_name, "_", 1)


def _csv_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def with_csv_fields(df: DataFrame, line: str, out: str, width: int) -> DataFrame:
    """Adds ``out``: the first ``width`` fields of CSV text column ``line``.

    Missing trailing fields are NULL; fields beyond ``width`` are dropped.
    Text is kept verbatim: no trimming, quotes removed only around a field.
    The line is parsed once into a struct column, then spread into an array.
    """
    parsed = f"{out}__struct"
    df = df.withColumn(parsed, F.from_csv(F.col(line), _csv_schema(width),
                                          {"escape": '"', "mode": "PERMISSIVE"}))
    return df.withColumn(out, F.array(*[F.col(parsed)[f"_c{i}"] for i in range(width)])).drop(parsed)


def header_width(lines: DataFrame) -> int:
    """An upper bound on the number of header fields over all files.

    Counts commas of header lines only; a small aggregate whose one number
    fixes the width of the parsing schema.
    """
    row = (lines.where(F.col("line_number") == 1)
           .agg(F.max(F.size(F.split(F.col("line"), ",", -1))).alias("w")).first())
    return max(int(row["w"] or 1), 1)


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_number") == 1).select("file_name", F.col("line").alias("header"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Data lines: after the header and not empty."""
    return lines.where((F.col("line_number") > 1) & (F.col("line") != "")).select(
        "file_name", "line_number", "line")


def _null_if_token(v: Column) -> Column:
    return F.when(~v.isin(*NULL_TOKENS), v)


def with_header_names(df: DataFrame, width: int, strict_width: bool = False) -> DataFrame:
    """Adds ``names``: the lower-cased field names of the ``header`` column by
    position, NULL where a name is blank.  A repeated name fails the job.

    With ``strict_width`` the header is read one field wider and the job
    fails if that extra field exists, so a too-narrow schema never binds
    columns wrongly.
    """
    read_width = width + 1 if strict_width else width
    df = with_csv_fields(df, "header", "_header_fields", read_width)
    fields = F.col("_header_fields")
    if strict_width:
        fields = F.when(fields[width].isNull(), F.slice(fields, 1, width)).otherwise(
            F.raise_error(F.concat(F.lit(f"extract header wider than {width} columns in "),
                                   F.col("file_name"))))
    names = F.transform(fields, lambda x: F.when(F.trim(x) != "", F.lower(x)))
    named = F.filter("names", lambda x: x.isNotNull())
    return (df.withColumn("names", names).drop("_header_fields")
            .withColumn("names", F.when(F.size(F.array_distinct(named)) == F.size(named), F.col("names")).otherwise(
                F.raise_error(F.concat(F.lit("extract header repeats a name in "), F.col("file_name"))))))


def bind_values(df: DataFrame, width: int) -> DataFrame:
    """Adds ``fields``: a map from each header name to the record's value.

    NULL for a missing field or a missing-value token (exact, case-sensitive).
    Values under a blank header name are left out.
    """
    df = with_csv_fields(df, "line", "_values", width)
    pairs = F.zip_with("names", "_values", lambda name, value: F.struct(
        name.alias("name"), _null_if_token(value).alias("value")))
    return df.withColumn("fields", F.map_from_entries(
        F.filter(pairs, lambda pair: pair["name"].isNotNull()))).drop("_values")


def bind_fields(with_header: DataFrame, width: int, strict_width: bool = False) -> DataFrame:
    """Adds ``fields`` to record lines that carry their file's ``header`` line."""
    return bind_values(with_header_names(with_header, width, strict_width), width)


def lines_with_header_names(lines: DataFrame, width: int) -> DataFrame:
    """Each record line with its file's parsed header names.

    Headers are parsed once per file before the join; the header side has
    one row per file, which adaptive execution broadcasts when its measured
    size allows and otherwise joins with skewed files split.  Records of a file
    without a header line fail the job.
    """
    names = with_header_names(header_lines(lines), width).select("file_name", "names")
    missing = F.raise_error(F.concat(F.lit("extract file without a header line: "), F.col("file_name")))
    return (record_lines(lines).join(names, "file_name", "left")
            .withColumn("names", F.when(F.col("names").isNull(), missing).otherwise(F.col("names"))))


def parsed_records(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per record: ``file_name``, ``line_number``, ``fields``."""
    w = width if width is not None else header_width(lines)
    return bind_values(lines_with_header_names(lines, w), w).select(
        "file_name", "line_number", "fields")


def explode_fields(records: DataFrame) -> DataFrame:
    """One row per record and header column: ``column_name``, ``value``."""
    return records.select("file_name", "line_number",
                          F.explode("fields").alias("column_name", "value"))


def extract_parse(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Landed extract lines as (file_name, line_number, column_name, value)."""
    return explode_fields(parsed_records(lines, width))
