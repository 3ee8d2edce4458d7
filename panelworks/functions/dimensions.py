"""Dimension tables attached to larger ones, as ordinary joins that Spark plans by their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_by_dimension(df: DataFrame, dim: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every row of ``df`` once per row of ``dim``: each area with each of its indicator series."""
    return df.crossJoin(dim.select(*(columns or dim.columns)))


def lookup(dim: DataFrame, key: str, value: str, df: DataFrame, out: str | None = None) -> DataFrame:
    """Add ``dim.value`` to ``df`` by exact ``key`` match; NULL when absent.  ``dim.key`` must be unique."""
    right = dim.select(F.col(key).alias("_lk"), F.col(value).alias(out or value))
    return df.join(right, df[key] == right["_lk"], "left").drop("_lk")


def keep_members(df: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals some ``dim.key`` exactly."""
    return df.join(dim.select(F.col(key).alias(column)), column, "left_semi")
