"""Named queries of the audit flow: raw feed screening, dense panel, coverage and filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import coverage as cov_ops
from panelworks.operators import observations as obs_ops
from panelworks.plans.stages import audit_stages
from panelworks.sources.tables import load_tables


def coerce_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row with its value parsed and a missing flag."""
    return obs_ops.coerce_values(load_tables(spark, folder).observations)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row whose (area, indicator, year) key repeats, with the key's row count."""
    return obs_ops.duplicate_rows(load_tables(spark, folder).observations)


def orphan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows that cannot enter the grid, with the reason."""
    t = load_tables(spark, folder)
    return obs_ops.orphan_observations(t.observations, t.areas, t.indicators)


def current_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One current value per grid cell, latest delivery winning."""
    return audit_stages(spark, folder).current


def map_indicator_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows with the formula variable name of their indicator."""
    t = load_tables(spark, folder)
    return obs_ops.map_indicator_codes(t.observations, t.indicators)


def distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct years, area codes and indicator codes of the feed, as delivered."""
    return obs_ops.distinct_domains(load_tables(spark, folder).observations)


def revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cells delivered more than once, with how far their value was revised."""
    t = load_tables(spark, folder)
    return obs_ops.revision_audit(t.observations, t.areas, t.indicators)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered 14 or more days after their release day, per release and area."""
    return obs_ops.late_arrivals(load_tables(spark, folder).observations)


def build_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every area x indicator x year cell of 2015-2025."""
    return audit_stages(spark, folder).grid


def complete_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The dense panel: every grid cell with its current value or an explicit missing flag."""
    return audit_stages(spark, folder).panel


def build_clean_panel_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The forward-filled 2015-2024 panel of the eight index indicators (lazy, no writes)."""
    return audit_stages(spark, folder).clean


def coverage_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each series over the whole grid, 2015-2025."""
    return cov_ops.coverage_by_series(audit_stages(spark, folder).panel)


def coverage_by_series_window(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each series over the analysis window, 2015-2024."""
    p = audit_stages(spark, folder)
    w = p.windows
    return cov_ops.coverage_by_series(p.panel.where(F.col("year").between(w.analysis_first, w.analysis_last)))


def coverage_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Overall coverage of each area over all indicators and grid years, in report order."""
    p = audit_stages(spark, folder)
    return cov_ops.coverage_by_area(p.panel)


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each grid year over all areas and indicators."""
    return cov_ops.coverage_by_year(audit_stages(spark, folder).panel)


def coverage_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each region and grid year, showing which regions drive a year's gap."""
    p = audit_stages(spark, folder)
    return cov_ops.coverage_by_region(p.panel, p.tables.areas)


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells of the analysis window before filling."""
    p = audit_stages(spark, folder)
    return cov_ops.missing_cells(p.panel, p.windows.analysis_first, p.windows.analysis_last)


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the cleaned panel filled from an earlier year."""
    return cov_ops.imputation_audit(audit_stages(spark, folder).clean)


def residual_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the cleaned panel still missing after filling."""
    return cov_ops.residual_missing(audit_stages(spark, folder).clean)


def coverage_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Per index indicator: completeness of the cleaned panel and filled values."""
    return cov_ops.coverage_after_cleaning(audit_stages(spark, folder).clean)


def imputation_share_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each area-year's index inputs that were carried forward."""
    return cov_ops.imputation_share_by_area(audit_stages(spark, folder).clean)


def series_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Gap classes of every index series beside its observed count."""
    return cov_ops.series_gap_profile(audit_stages(spark, folder).clean)


def audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decision-summary lines for filled and still-missing cells."""
    return cov_ops.audit_lines(audit_stages(spark, folder).clean)
