"""Delimited-text exports and report files, and their read-back with declared types.

Text is UTF-8 without a byte-order mark.  Fields holding a comma or a quote
are quoted with inner quotes doubled; NULL is an empty field; white space
around values is kept (Spark's writer trims it unless told not to).  List
columns are written as bracketed text.  Reading back always uses a declared
schema, never inference, so a round trip keeps types exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.sources import store

WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE"}

# Declared schemas of the exported tables.
CORE_LONG_SCHEMA = (
    "area_code string, area_name string, is_benchmark boolean, indicator_code string, "
    "indicator_group string, year int, value double"
)
AREA_YEAR_INDEX_SCHEMA = (
    "area_code string, area_name string, is_benchmark boolean, year int, evi_main double, "
    "evi_robust_010 double, evi_robust_020 double, dri double, risk_gap double, "
    "risk_gap_robust_010 double, risk_gap_robust_020 double"
)
AREA_CLUSTERS_SCHEMA = (
    "area_code string, area_name string, evi_main_avg double, dri_avg double, risk_gap_avg double, "
    "cluster int, cluster_label string"
)
EXPORT_SCHEMAS = {
    "core_long": CORE_LONG_SCHEMA,
    "area_year_index": AREA_YEAR_INDEX_SCHEMA,
    "area_clusters": AREA_CLUSTERS_SCHEMA,
}


def bracketed(values: Column) -> Column:
    """An integer list as ``[y1, y2]`` text (``[]`` when empty)."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, lambda v: v.cast("string")), ", "), F.lit("]"))


def core_long_export(clean: DataFrame) -> DataFrame:
    """The cleaned panel as exported: seven columns, ``value`` being the cleaned value."""
    return clean.select(
        "area_code",
        "area_name",
        "is_benchmark",
        "indicator_code",
        "indicator_group",
        "year",
        F.col("value_cleaned").alias("value"),
    )


def write_delimited(df: DataFrame, root: str, name: str, header: bool) -> str:
    """Publish ``df`` as delimited text under ``root/name``; returns the committed folder."""
    return store.publish(df, root, name, fmt="csv", header=str(header).lower(), **WRITE_OPTIONS)


def read_delimited(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """Read delimited text with a declared schema."""
    return spark.read.options(header=str(header).lower(), **READ_OPTIONS).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited text with a header line, inferring column types (one extra pass over the files).

    For files whose layout is not declared in advance; published tables are
    always read back with ``read_delimited`` and a declared schema.
    """
    return spark.read.options(header="true", inferSchema="true", **READ_OPTIONS).csv(path)


def fingerprint(df: DataFrame) -> tuple:
    """Order-independent summary of a table: row count and the sum of a 64-bit hash of every row.

    Equal tables have equal fingerprints; one aggregate per table, no shuffle
    of rows.  Empty text counts as NULL, since delimited text holds no difference.
    """
    values = [F.nullif(F.col(c), F.lit("")) if kind == "string" else F.col(c) for c, kind in df.dtypes]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows in one frame and not the other, multiplicities counted (0 means equal)."""
    return left.exceptAll(right).count() + right.exceptAll(left).count()
