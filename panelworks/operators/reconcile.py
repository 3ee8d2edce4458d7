"""Reconciliation of two computations of one table, and row-count listings.

Two independently computed tables are inner-joined on their key; each
measure becomes one row with both values and their absolute difference.
Keys present on one side only vanish from the join, so row counts of both
sides and of the join are reported beside the differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.spec import DEFAULT_INDEX, VARIABLES, IndexSpec


def reconcile_rows(left: DataFrame, right: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """One row per matched key and measure: left and right value and ``abs_diff``."""
    l = left.select(*keys, *[F.col(m).alias(f"_l_{m}") for m in measures])
    r = right.select(*keys, *[F.col(m).alias(f"_r_{m}") for m in measures])
    joined = l.join(r, keys, "inner")
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_l_{m}").cast("double").alias("left_value"),
                F.col(f"_r_{m}").cast("double").alias("right_value"),
            )
            for m in measures
        ]
    )
    rows = joined.select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.*")
    return rows.withColumn("abs_diff", F.abs(F.col("left_value") - F.col("right_value")))


def reconcile_max_diff(diffs: DataFrame, places: int = 10) -> DataFrame:
    """Per measure: the largest absolute difference rounded to ``places`` and the matched rows."""
    return diffs.groupBy("measure").agg(
        F.round(F.max("abs_diff"), places).alias("max_abs_diff"),
        F.count(F.lit(1)).alias("matched_rows"),
    )


def reconcile_summary(left: DataFrame, right: DataFrame, keys: list[str], measures: list[str], places: int = 10) -> DataFrame:
    """Per measure: largest difference and the row counts of both sides and of the join."""
    diffs = reconcile_max_diff(reconcile_rows(left, right, keys, measures), places)
    sizes = left.agg(F.count(F.lit(1)).alias("left_rows")).crossJoin(right.agg(F.count(F.lit(1)).alias("right_rows")))
    out = diffs.crossJoin(F.broadcast(sizes))
    return out.select("measure", "max_abs_diff", "left_rows", "right_rows", "matched_rows")


def recomputed_index(clean: DataFrame, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """The index columns per area and year, worked out from the long panel by sums per variable.

    It shares no code with the wide-table computation, so that a mistake there
    shows up as a difference.
    """
    values = clean.where(F.col("value_cleaned").isNotNull() & F.col("short_name").isin(list(VARIABLES)))
    ranges = values.groupBy("short_name").agg(F.min("value_cleaned").alias("low"), F.max("value_cleaned").alias("high"))
    # At most one row per formula variable.
    rows = values.join(F.broadcast(ranges), "short_name").select(
        "area_code", "year", "short_name",
        F.try_divide(F.col("value_cleaned") - F.col("low"), F.col("high") - F.col("low")).alias("scaled"),
    )

    def total(weights: dict[str, float]) -> Column:
        part = F.coalesce(*[F.when(F.col("short_name") == v, F.col("scaled") * w) for v, w in weights.items()])
        return F.when(F.count(part) == len(weights), F.sum(part))

    sums = rows.groupBy("area_code", "year").agg(
        total(dict(spec.evi_weights)).alias("evi_main"),
        total({v: 1 / len(spec.dri_members) for v in spec.dri_members}).alias("dri"),
        total({spec.blend_extra: 1.0}).alias("extra"),
    )
    blends = {b.name: F.col("evi_main") * b.base_weight + F.col("extra") * b.extra_weight for b in spec.blends}
    gaps = {"risk_gap": F.col("evi_main"), **{b.gap_name: blends[b.name] for b in spec.blends}}
    return sums.select(
        "area_code", "year", "evi_main", "dri",
        *[value.alias(name) for name, value in blends.items()],
        *[(value - F.col("dri")).alias(name) for name, value in gaps.items()],
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``UNION ALL`` of one ``(table_name, row_count)`` row per table."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_total(clean: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Rows of the analysis window, missing values included."""
    return clean.where(F.col("year").between(first_year, last_year)).agg(F.count(F.lit(1)).alias("total_rows"))


def count_by_group(clean: DataFrame) -> DataFrame:
    """Rows per indicator group."""
    return clean.groupBy("indicator_group").agg(F.count(F.lit(1)).alias("row_count"))


def count_by_area_group(clean: DataFrame) -> DataFrame:
    """Rows per area and indicator group."""
    return clean.groupBy("area_code", "indicator_group").agg(F.count(F.lit(1)).alias("row_count"))
