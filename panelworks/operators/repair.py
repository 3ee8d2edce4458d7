"""Misspelt area and indicator codes of the feed, matched to known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.values import parse_decimal, strip_blanks
from panelworks.operators.observations import CELL_KEYS, OBSERVATION_COLUMNS
from panelworks.spec import DEFAULT_GRID, GridSpec


def _plain(code: Column) -> Column:
    return F.upper(strip_blanks(code))


def code_repairs(obs: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    """``(delivered, known)``: every delivered code that ``dim`` lacks, with the one code that differs from it only in case and outer white space.

    ``known`` is NULL where no code or several fit.
    """
    codes = dim.select(column).distinct()
    unique = codes.groupBy(_plain(F.col(column)).alias("_plain")).agg(F.min(column).alias("known"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    unknown = obs.select(column).distinct().join(codes, column, "left_anti").select(F.col(column).alias("delivered"))
    return unknown.withColumn("_plain", _plain(F.col("delivered"))).join(unique, "_plain", "left").select("delivered", "known")


def repair_codes(obs: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    """``apply_repairs`` with the repairs that the feed itself calls for."""
    return apply_repairs(obs, code_repairs(obs, areas, "area_code"), code_repairs(obs, indicators, "indicator_code"))


def apply_repairs(obs: DataFrame, area_repairs: DataFrame, indicator_repairs: DataFrame) -> DataFrame:
    """Every row with its codes repaired, what was delivered beside them, and its ``state``.

    ``state`` is ``known`` (nothing to repair), ``repaired`` or ``unknown``
    (some code fits no known one).  Only misspelt codes are looked up, so an
    area with a large share of the feed meets no partner in the joins.
    """
    rows, missing = obs.select(*OBSERVATION_COLUMNS), []
    for column, repairs in (("area_code", area_repairs), ("indicator_code", indicator_repairs)):
        repairs = repairs.select(F.col("delivered").alias(f"_{column}"), F.col("known").alias("_known"))
        rows = rows.join(repairs, F.col(column) == F.col(f"_{column}"), "left")
        missing.append(F.col(f"_{column}").isNotNull() & F.col(f"_no_{column}"))
        rows = rows.withColumn(f"_no_{column}", F.col("_known").isNull()).withColumn(f"delivered_{column}", F.col(column)).withColumn(
            column, F.coalesce("_known", column)).drop("_known")
    state = F.when(missing[0] | missing[1], "unknown").when(F.col("_area_code").isNotNull() | F.col("_indicator_code").isNotNull(), "repaired")
    return rows.select(*OBSERVATION_COLUMNS, "delivered_area_code", "delivered_indicator_code", state.otherwise("known").alias("state"))


def repaired_values(rows: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Grid cells that gained rows by ``repair_codes``, with their current value before and after it."""
    repaired = F.col("state") == "repaired"
    delivery = F.struct("reported_at", "release_id", "value")
    cells = rows.where((F.col("state") != "unknown") & F.col("year").between(grid.first_year, grid.last_year)).groupBy(*CELL_KEYS).agg(
        F.count_if(repaired).alias("repaired_rows"), F.max(F.when(~repaired, delivery)).alias("_before"), F.max(delivery).alias("_after"))
    before, after = F.col("value_before"), F.col("value_after")
    effect = F.when(before.eqNullSafe(after), "none").when(before.isNull(), "filled").when(after.isNull(), "emptied").otherwise("replaced")
    return cells.where("repaired_rows > 0").select(
        *CELL_KEYS, "repaired_rows", parse_decimal(F.col("_before.value")).alias("value_before"), parse_decimal(F.col("_after.value")).alias("value_after"),
    ).withColumn("effect", effect)
