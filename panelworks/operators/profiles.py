"""Keyed profiles: one year's index rows as text cells under ``area_code#year``.

Each index row becomes up to six cells in four column families (meta,
vulnerability, readiness, result).  The cell table is stored range
partitioned and sorted by key, so a lookup by key or a scan of the first
keys reads only the row groups whose key range can match: Parquet min/max
statistics do the work of a key index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def double_text(value: Column) -> Column:
    """The shortest decimal text that reads back to exactly the same double.

    Tries 1 to 17 significant digits and keeps the first text whose value is
    the double itself (17 digits always are); NULL stays NULL.
    """
    candidates = []
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits}g", value)
        candidates.append(F.when(text.try_cast("double") == value, text))
    return F.when(value.isNotNull(), F.coalesce(*candidates))


def profile_cells(index: DataFrame, year: int) -> DataFrame:
    """Six cells per index row of ``year``; a NULL value gives no cell."""
    rows = index.where(F.col("year") == year)
    cells = F.array(
        F.struct(F.lit("meta").alias("family"), F.lit("area_name").alias("qualifier"), F.col("area_name").alias("value")),
        F.struct(
            F.lit("meta").alias("family"),
            F.lit("is_benchmark").alias("qualifier"),
            F.when(F.col("is_benchmark"), "True").when(~F.col("is_benchmark"), "False").alias("value"),
        ),
        F.struct(F.lit("meta").alias("family"), F.lit("year").alias("qualifier"), F.col("year").cast("string").alias("value")),
        F.struct(
            F.lit("vulnerability").alias("family"), F.lit("evi_main").alias("qualifier"), double_text(F.col("evi_main")).alias("value")
        ),
        F.struct(F.lit("readiness").alias("family"), F.lit("dri").alias("qualifier"), double_text(F.col("dri")).alias("value")),
        F.struct(F.lit("result").alias("family"), F.lit("risk_gap").alias("qualifier"), double_text(F.col("risk_gap")).alias("value")),
    )
    key = F.concat(F.col("area_code"), F.lit("#"), F.col("year").cast("string")).alias("row_key")
    exploded = rows.select(key, F.explode(cells).alias("_c"))
    return exploded.select("row_key", "_c.family", "_c.qualifier", "_c.value").where(F.col("value").isNotNull())


def clustered_by_key(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells range-partitioned and sorted by key, ready to be stored for lookups."""
    parts = partitions or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartitionByRange(parts, "row_key").sortWithinPartitions("row_key", "family", "qualifier")


def profile_get(cells: DataFrame, keys: list[str]) -> DataFrame:
    """All cells of the given keys; an absent key returns nothing."""
    return cells.where(F.col("row_key").isin(list(keys))).select(*CELL_COLUMNS)


def profile_scan(cells: DataFrame, limit: int = 5) -> DataFrame:
    """Every cell of the first ``limit`` keys in byte order (the limit counts keys, not cells)."""
    first = cells.select("row_key").distinct().orderBy("row_key").limit(limit)
    return cells.join(first, "row_key", "left_semi").select(*CELL_COLUMNS)


def profile_count(cells: DataFrame) -> DataFrame:
    """Number of stored profiles (distinct keys)."""
    return cells.agg(F.count_distinct("row_key").alias("profile_count"))
