"""Delivered CSV export files, landed as a table of text lines.

Each file holds the fields area_code, area_name, is_benchmark,
indicator_code, indicator_group, year, value.  Files named
``*_noheader.csv`` have no header line; the others start with one.  Lines
are cleaned (a byte-order mark on line 1 and a trailing carriage return are
dropped), split on commas outside double quotes (a doubled quote inside
quotes is one quote) and typed with declared types.  Lines that are not
well-formed go to a quarantine table with the first failed check.

Everything is column expressions over the line table: a line is parsed where
it lies, so the work spreads over all partitions and no file is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.values import INTEGER_PATTERN, parse_decimal, strip_blanks

FIELDS = ["area_code", "area_name", "is_benchmark", "indicator_code", "indicator_group", "year", "value"]
NO_HEADER_SUFFIX = "_noheader.csv"
BOM = "﻿"
# One field after its comma, read from the left: a quote that is never closed reaches to the end of the line.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
READ_COLUMNS = ["file_name", "line_no", *FIELDS]


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a byte-order mark on line 1 and a trailing carriage return."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r$", "")


def unquote(field: Column) -> Column:
    """A quoted field without its outer quotes, doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(df: DataFrame) -> DataFrame:
    """Add ``_clean`` and ``_fields`` (unquoted field texts) to a line table."""
    cleaned = df.withColumn("_clean", clean_line(F.col("line"), F.col("line_no")))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_clean")), F.lit(FIELD_PATTERN), F.lit(1))
    return cleaned.withColumn("_fields", F.transform(raw, unquote))


def _field(i: int) -> Column:
    return F.col("_fields")[i]


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def line_checks(df: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a good data line, else the first failed check."""
    year = strip_blanks(_field(5))
    value = strip_blanks(_field(6))
    flag = F.lower(strip_blanks(_field(2)))
    reason = (
        F.when(F.size("_fields") != len(FIELDS), "field_count")
        .when(~year.rlike(INTEGER_PATTERN) | year.try_cast("int").isNull(), "bad_year")
        .when((value != "") & parse_decimal(value).isNull(), "bad_value")
        .when(~flag.isin("true", "false", ""), "bad_flag")
    )
    return df.withColumn("reason", reason)


def _lines(lines: DataFrame, with_header: bool | None) -> DataFrame:
    """Non-blank data lines of the selected files (header lines removed)."""
    no_header = F.col("file_name").endswith(NO_HEADER_SUFFIX)
    rows = lines
    if with_header is True:
        rows = rows.where(~no_header)
    elif with_header is False:
        rows = rows.where(no_header)
    rows = split_fields(rows)
    is_header = ~no_header & (F.col("line_no") == 1)
    return line_checks(rows.where(~is_header & (F.col("_clean") != "")))


def _typed(rows: DataFrame) -> DataFrame:
    flag = F.lower(strip_blanks(_field(2)))
    return rows.select(
        "file_name",
        "line_no",
        _empty_to_null(_field(0)).alias("area_code"),
        _empty_to_null(_field(1)).alias("area_name"),
        F.when(flag == "true", True).when(flag == "false", False).alias("is_benchmark"),
        _empty_to_null(_field(3)).alias("indicator_code"),
        _empty_to_null(_field(4)).alias("indicator_group"),
        strip_blanks(_field(5)).try_cast("int").alias("year"),
        parse_decimal(_field(6)).alias("value"),
    )


def read_landed_csv(lines: DataFrame, with_header: bool) -> DataFrame:
    """Typed rows of the good data lines of files with (or without) a header line."""
    return _typed(_lines(lines, with_header).where(F.col("reason").isNull()))


def quarantine_landed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor well-formed data, with the reason."""
    bad = _lines(lines, None).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "reason", "line")


def inferred_columns(lines: DataFrame) -> DataFrame:
    """The narrowest type that fits every text of each column, per file with a header line.

    No line is rejected: fields that a short line lacks count as empty and
    surplus ones are ignored.  All lines of a file take part, in one aggregate
    per file and field, so a misfit on the last line widens the type too.
    """
    rows = split_fields(lines.where(~F.col("file_name").endswith(NO_HEADER_SUFFIX)))
    is_header = F.col("line_no") == 1
    fields = rows.where(is_header | (F.col("_clean") != "")).select("file_name", is_header.alias("_header"), F.posexplode("_fields").alias("_at", "_text"))
    data, text = ~F.col("_header"), F.col("_text")
    fits = {
        "boolean": F.lower(text).isin("true", "false"),
        "bigint": text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
    }
    filled = data & (text != "")
    columns = fields.groupBy("file_name", "_at").agg(
        F.max(F.when(F.col("_header"), text)).alias("column_name"),
        F.count_if(data).alias("_lines"),
        F.count_if(filled).alias("filled_rows"),
        *[F.count_if(filled & ~fit).alias(f"_not_{kind}") for kind, fit in fits.items()],
    )
    kind = F.when(F.col("filled_rows") == 0, "string")
    for name in fits:
        kind = kind.when(F.col(f"_not_{name}") == 0, name)
    # Every line has a first field, so the count there is that of the file's lines.
    file_lines = F.max("_lines").over(Window.partitionBy("file_name"))
    return columns.withColumn("_lines", file_lines).where(F.col("column_name").isNotNull()).select(
        "file_name", (F.col("_at") + 1).alias("position"), "column_name", kind.otherwise("string").alias("inferred_type"),
        "filled_rows", (F.col("_lines") - F.col("filled_rows")).alias("empty_rows"))
