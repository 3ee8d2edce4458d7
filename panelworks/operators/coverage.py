"""Coverage audit of the dense panel and of the cleaned panel.

All counts are ``groupBy`` aggregations with partial aggregation; per-series
lists of missing years hold at most one entry per grid year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.ordering import with_positions
from panelworks.operators.panel import CLEAN_COLUMNS, GRID_COLUMNS

SERIES_ATTRS = ["area_name", "is_benchmark", "indicator_name", "indicator_group"]


def coverage_by_series(panel: DataFrame) -> DataFrame:
    """Per area and indicator: cell counts, the missing years and the coverage rate."""
    has_value = F.col("value").isNotNull()
    # Attributes depend on the series key alone; grouping by them keeps the
    # aggregation hash-based.
    agg = panel.groupBy("area_code", "indicator_code", *SERIES_ATTRS).agg(
        F.count(F.lit(1)).alias("total_years"),
        F.count_if(has_value).alias("available_years"),
        F.sort_array(F.collect_list(F.when(~has_value, F.col("year")))).alias("missing_years"),
        F.min(F.when(has_value, F.col("year"))).alias("first_available_year"),
        F.max(F.when(has_value, F.col("year"))).alias("latest_available_year"),
    )
    return agg.select(
        "area_code",
        "area_name",
        "is_benchmark",
        "indicator_code",
        "indicator_name",
        "indicator_group",
        "total_years",
        "available_years",
        (F.col("total_years") - F.col("available_years")).alias("missing_years_count"),
        "missing_years",
        "first_available_year",
        "latest_available_year",
        (F.col("available_years") / F.col("total_years")).alias("coverage_rate"),
    )


def coverage_by_area(panel: DataFrame) -> DataFrame:
    """Per area: total, available and missing cells, and the report position.

    Non-benchmark areas come first, then benchmarks; within each, higher
    coverage first, then area code.
    """
    has_value = F.col("value").isNotNull()
    agg = panel.groupBy("area_code", "area_name", "is_benchmark").agg(
        F.count(F.lit(1)).alias("total_data_points"),
        F.count_if(has_value).alias("available_data_points"),
    )
    agg = agg.select(
        "area_code",
        "area_name",
        "is_benchmark",
        "total_data_points",
        "available_data_points",
        (F.col("total_data_points") - F.col("available_data_points")).alias("missing_data_points"),
        (F.col("available_data_points") / F.col("total_data_points")).alias("overall_coverage_rate"),
    )
    order = [F.col("is_benchmark").asc(), F.col("overall_coverage_rate").desc(), F.col("area_code").asc()]
    return with_positions(agg, order)


def coverage_by_year(panel: DataFrame) -> DataFrame:
    """Per grid year: total, available and missing cells and the coverage rate."""
    has_value = F.col("value").isNotNull()
    agg = panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_data_points"), F.count_if(has_value).alias("available_data_points")
    )
    return agg.select(
        "year",
        "total_data_points",
        "available_data_points",
        (F.col("total_data_points") - F.col("available_data_points")).alias("missing_data_points"),
        (F.col("available_data_points") / F.col("total_data_points")).alias("year_coverage_rate"),
    )


def coverage_by_region(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Per region and grid year: cell counts, coverage, and the region's share of the year's missing cells."""
    has_value = F.col("value").isNotNull()
    cells = panel.join(areas.select("area_code", "region"), "area_code").groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("total_data_points"), F.count_if(has_value).alias("available_data_points")
    )
    missing = F.col("total_data_points") - F.col("available_data_points")
    # One row per region and year is left, so a year's window is small.
    all_missing = F.sum(missing).over(Window.partitionBy("year"))
    return cells.select(
        "region",
        "year",
        "total_data_points",
        "available_data_points",
        missing.alias("missing_data_points"),
        (F.col("available_data_points") / F.col("total_data_points")).alias("coverage_rate"),
        F.when(all_missing > 0, missing / all_missing).alias("missing_share"),
    )


def missing_cells(panel: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Cells of ``first_year..last_year`` without a value, before any filling."""
    rows = panel.where(F.col("year").between(first_year, last_year) & F.col("value").isNull())
    return rows.select(
        "year", "area_code", "area_name", "is_benchmark", "indicator_group", "indicator_code", "indicator_name"
    )


def imputation_audit(clean: DataFrame) -> DataFrame:
    """Cleaned-panel cells whose value was carried forward from an earlier year."""
    return clean.where(F.col("was_imputed")).select(*CLEAN_COLUMNS)


def residual_missing(clean: DataFrame) -> DataFrame:
    """Cleaned-panel cells that stay missing after forward filling."""
    return clean.where(F.col("value_cleaned").isNull()).select(*GRID_COLUMNS, "missing_position")


def coverage_after_cleaning(clean: DataFrame) -> DataFrame:
    """Per index indicator: rows, cells still missing, filled cells and the clean coverage rate."""
    agg = clean.groupBy("indicator_code", "indicator_group", "indicator_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("value_cleaned").isNull()).alias("missing_after_cleaning"),
        F.count_if(F.col("was_imputed")).alias("imputed_values"),
    )
    rate = (F.col("total_rows") - F.col("missing_after_cleaning")) / F.col("total_rows")
    return agg.select(
        "indicator_group",
        "indicator_code",
        "indicator_name",
        "total_rows",
        "missing_after_cleaning",
        "imputed_values",
        rate.alias("clean_coverage_rate"),
    )


def imputation_share_by_area(clean: DataFrame) -> DataFrame:
    """Per area and year: index inputs carried forward, inputs still missing and the share carried forward."""
    inputs = clean.groupBy("area_code", "area_name", "is_benchmark", "year")
    return inputs.agg(
        F.count_if(F.col("was_imputed")).alias("imputed_inputs"),
        F.count_if(F.col("value_cleaned").isNull()).alias("missing_inputs"),
        (F.count_if(F.col("was_imputed")) / F.count(F.lit(1))).alias("imputed_share"),
    )


def series_gap_profile(clean: DataFrame) -> DataFrame:
    """Per index series: observed, unfillable, middle-filled and end-filled cells, and the longest fill run.

    The run length folds over the series' flags in year order; a series has
    one flag per window year, so the list is small and bounded.
    """
    pos = F.col("missing_position")
    flags = F.transform(
        F.array_sort(F.collect_list(F.struct("year", F.col("was_imputed").alias("f")))), lambda x: x["f"]
    )
    start = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, flag):
        cur = F.when(flag, acc["cur"] + 1).otherwise(F.lit(0))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    longest = F.aggregate(flags, start, step, lambda acc: acc["best"])
    return clean.groupBy("area_code", "indicator_code").agg(
        F.count_if(pos == "not_missing").alias("observed"),
        F.count_if(pos == "missing_checked").alias("unfillable"),
        F.count_if(pos == "middle_of_series").alias("filled_middle"),
        F.count_if(pos == "end_of_series").alias("filled_end"),
        F.min(F.when(F.col("value_original").isNotNull(), F.col("year"))).alias("first_observed_year"),
        longest.cast("int").alias("max_fill_run"),
    )


def audit_lines(clean: DataFrame) -> DataFrame:
    """One decision-summary line per filled cell and per cell still missing."""
    fields = F.concat_ws(
        ",",
        F.col("year").cast("string"),
        F.coalesce(F.col("area_name"), F.lit("")),
        F.coalesce(F.col("indicator_code"), F.lit("")),
        F.coalesce(F.col("indicator_name"), F.lit("")),
    )
    imputed = clean.where(F.col("was_imputed")).select(
        "area_code", "indicator_code", "year", F.lit("imputed").alias("kind"),
        F.concat(F.lit("- "), fields, F.lit(",method=ffill")).alias("line"),
    )
    missing = clean.where(F.col("value_cleaned").isNull()).select(
        "area_code", "indicator_code", "year", F.lit("still_missing").alias("kind"),
        F.concat(F.lit("- "), fields).alias("line"),
    )
    return imputed.unionByName(missing)


def coverage_cube(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Coverage by region, indicator group and year, with every subtotal.

    A column that is summed over is NULL and flagged, which tells it from a
    region or group that is NULL itself.  Cells are summed per area first: an
    area lies in one region, so the areas that reported can be added up over
    regions, and no set of areas is ever held.
    """
    cells = panel.join(areas.select("area_code", "region"), "area_code", "left")
    area = ["area_code", "region"]
    per_area = cells.groupingSets(
        [[*area, "indicator_group", "year"], [*area, "indicator_group"], [*area, "year"], area], *area, "indicator_group", "year",
    ).agg(
        F.count(F.lit(1)).alias("total"), F.count("value").alias("available"), (F.grouping("indicator_group") == 1).alias("all_groups"),
        (F.grouping("year") == 1).alias("all_years"))
    keys = ["indicator_group", "year", "all_groups", "all_years"]
    sums = per_area.groupingSets([["region", *keys], keys], "region", *keys).agg(
        (F.grouping("region") == 1).alias("all_regions"), F.sum("total").alias("total_data_points"), F.sum("available").alias("available_data_points"),
        F.count_if(F.col("available") > 0).alias("reporting_areas"))
    return sums.select(
        "region", "indicator_group", "year", "all_regions", "all_groups", "all_years", "total_data_points", "available_data_points",
        (F.col("available_data_points") / F.col("total_data_points")).alias("coverage_rate"), "reporting_areas")
