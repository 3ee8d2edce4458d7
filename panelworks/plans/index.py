"""Named queries of the index flow: wide table, scaling, indices, rankings and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import index as idx_ops
from panelworks.operators import observations as obs_ops
from panelworks.operators import panel as panel_ops
from panelworks.operators import quantiles as q_ops
from panelworks.operators import ranking as rank_ops
from panelworks.plans.stages import index_stages
from panelworks.sources.tables import load_tables
from panelworks.spec import VARIABLES

DEFAULT_TREND_AREAS = ("XLA", "XNH")


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area and year with the eight cleaned variables as columns."""
    return index_stages(spark, folder).wide


def minmax_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The eight variables min-max scaled with bounds pooled over all areas and years."""
    scaled = index_stages(spark, folder).scaled
    return scaled.select("area_code", "year", *[f"{v}_n" for v in VARIABLES])


def normalization_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted scaling bounds, method, direction note and index use of each variable."""
    p = index_stages(spark, folder)
    return idx_ops.normalization_metadata(p.bounds, p.tables.indicators, p.index_spec)


def area_year_index_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The area-year index table (lazy, no writes)."""
    return index_stages(spark, folder).index


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and missing count of every scaled variable and index column."""
    return idx_ops.column_ranges(index_stages(spark, folder).indexed)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column of the wide table."""
    return idx_ops.null_counts(index_stages(spark, folder).wide)


def top_k_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 area-years with the highest raw mobile subscription value."""
    return idx_ops.top_k(index_stages(spark, folder).scaled, "mobile_sub", 15)


def period_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per-area means of the seven index columns over 2019-2024."""
    p = index_stages(spark, folder)
    return rank_ops.period_average(p.index, p.windows.average_first, p.windows.average_last)


def index_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly change of every area's vulnerability, readiness and risk gap."""
    return rank_ops.year_over_year(idx_ops.index_table(index_stages(spark, folder).indexed))


def index_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """What each indicator adds to an area's vulnerability and readiness, per year."""
    return idx_ops.index_contributions(index_stages(spark, folder).indexed)


def forward_fill_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors that carrying known values forward would have made, per variable and years carried."""
    p = index_stages(spark, folder)
    return panel_ops.forward_fill_backtest(p.clean_input, idx_ops.variable_bounds(p.bounds))


def implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Current values outside the range of their unit, marked where they set a scaling bound."""
    p = index_stages(spark, folder)
    return obs_ops.implausible_values(p.current, p.tables.indicators, idx_ops.variable_bounds(p.bounds))


def regional_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean EVI, DRI and gap of non-benchmark areas, per region."""
    p = index_stages(spark, folder)
    return rank_ops.regional_trend(p.index, p.tables.areas)


def area_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-year EVI, DRI and gap of the two reference areas."""
    return rank_ops.area_trend(index_stages(spark, folder).index, list(DEFAULT_TREND_AREAS))


def period_ranking_gap(spark: SparkSession, folder: str) -> DataFrame:
    """All areas of the snapshot year by risk gap, largest first."""
    p = index_stages(spark, folder)
    return rank_ops.period_ranking(p.index, p.windows.snapshot_year, "risk_gap")


def period_ranking_evi(spark: SparkSession, folder: str) -> DataFrame:
    """All areas of the snapshot year by employment vulnerability, largest first."""
    p = index_stages(spark, folder)
    return rank_ops.period_ranking(p.index, p.windows.snapshot_year, "evi_main")


def period_ranking_dri(spark: SparkSession, folder: str) -> DataFrame:
    """All areas of the snapshot year by digital readiness, largest first."""
    p = index_stages(spark, folder)
    return rank_ops.period_ranking(p.index, p.windows.snapshot_year, "dri")


def rank_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-year risk-gap ranks under the main and robustness weightings."""
    p = index_stages(spark, folder)
    return rank_ops.rank_variants_report(p.snapshot(), p.index_spec)


def rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the snapshot ranking is stable under the robustness weightings."""
    p = index_stages(spark, folder)
    return rank_ops.rank_stability(rank_ops.rank_variants(p.snapshot(), p.index_spec), p.index_spec)


def _window_index(p) -> DataFrame:
    w = p.windows
    return p.index.where(F.col("year").between(w.analysis_first, w.analysis_last))


def rank_variants_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Main and robustness risk-gap ranks within every year of the window."""
    p = index_stages(spark, folder)
    out = rank_ops.rank_variants(_window_index(p), p.index_spec, per_year=True)
    return out.select(
        "area_code", "year", "rank_main", "rank_robust_010", "rank_robust_020", "rank_change_010", "rank_change_020"
    )


def rank_stability_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking stability verdict per year and robustness variant."""
    p = index_stages(spark, folder)
    variants = rank_ops.rank_variants(_window_index(p), p.index_spec, per_year=True)
    return rank_ops.rank_stability(variants, p.index_spec, per_year=True)


def approx_risk_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate yearly deciles of the risk gap over non-benchmark areas."""
    p = index_stages(spark, folder)
    sample = _window_index(p).where(~F.col("is_benchmark"))
    probs = [i / 10 for i in range(1, 10)]
    return q_ops.approx_quantiles_by(sample, "year", "risk_gap", probs, accuracy=1_000)


def approx_distinct_areas_by_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct areas with a usable value, per delivered indicator code."""
    obs = obs_ops.coerce_values(load_tables(spark, folder).observations)
    return q_ops.approx_distinct_by(obs, "indicator_code", "area_code", ~F.col("is_missing"), "areas_reporting")
