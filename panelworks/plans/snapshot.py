"""Named queries of the snapshot year: median cuts, quadrants and chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators import classify as cls_ops
from panelworks.operators import quantiles as q_ops
from panelworks.plans.stages import IndexStages, index_stages

SNAPSHOT_CUTS = {"evi_cut": "evi_main", "dri_cut": "dri"}


def snapshot_cuts(p: IndexStages, index: DataFrame | None = None) -> dict[str, float | None]:
    """Exact medians of the snapshot year's EVI and DRI over non-benchmark areas, taken once."""
    return cls_ops.median_cuts(cls_ops.sample_rows(p.snapshot(index)), SNAPSHOT_CUTS)


def snapshot_based_on(p: IndexStages) -> dict[str, str]:
    y = p.windows.snapshot_year
    return {
        "evi_cut": f"median evi_main of non-benchmark areas, {y}",
        "dri_cut": f"median dri of non-benchmark areas, {y}",
    }


def median_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sample medians of the snapshot year's EVI and DRI, the quadrant cuts."""
    p = index_stages(spark, folder)
    return cls_ops.thresholds_frame(spark, snapshot_cuts(p), snapshot_based_on(p))


def approx_median_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate snapshot-year sample medians with a bounded rank error."""
    p = index_stages(spark, folder)
    sample = cls_ops.sample_rows(p.snapshot())
    rows = [(name, q_ops.approx_median(sample, col)) for name, col in SNAPSHOT_CUTS.items()]
    return spark.createDataFrame(rows, "threshold_name string, value double")


def _matrix(p: IndexStages, index: DataFrame | None = None, cuts: dict | None = None) -> DataFrame:
    cuts = cuts if cuts is not None else snapshot_cuts(p, index)
    return cls_ops.quadrant_matrix(p.snapshot(index), cuts["evi_cut"], cuts["dri_cut"], p.index_spec)


def quadrant_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot-year area in its vulnerability-readiness quadrant."""
    return _matrix(index_stages(spark, folder))


def quadrant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Areas per sample role and quadrant in the snapshot year."""
    return cls_ops.quadrant_counts(_matrix(index_stages(spark, folder)))


def region_quadrant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-benchmark areas per region and snapshot quadrant, with shares."""
    p = index_stages(spark, folder)
    return cls_ops.region_quadrant_counts(_matrix(p), p.tables.areas, p.index_spec)


def quadrant_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Areas that move from one quadrant to another, or stay, from each year to the next."""
    return cls_ops.quadrant_transitions(cls_ops.yearly_quadrants(index_stages(spark, folder).index))


def gap_sign_table(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-year areas by risk gap with a positive-gap flag."""
    return cls_ops.gap_sign_table(index_stages(spark, folder).snapshot())


def _ranking_vs_median(p: IndexStages, measure: str, agreement: DataFrame | None = None) -> DataFrame:
    cut_name = "evi_cut" if measure == "evi_main" else "dri_cut"
    cut = snapshot_cuts(p)[cut_name]
    return cls_ops.ranking_vs_median(p.snapshot(), measure, cut, agreement)


def ranking_vs_median_evi(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-year areas by EVI beside the sample median, with a two-decimal label.

    The divergence flag is the method comparison of the seeded clustering.
    """
    from panelworks.plans.clusters import agreement_flags

    p = index_stages(spark, folder)
    return _ranking_vs_median(p, "evi_main", agreement_flags(p))


def ranking_vs_median_dri(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-year areas by DRI beside the sample median, with a two-decimal label."""
    from panelworks.plans.clusters import agreement_flags

    p = index_stages(spark, folder)
    return _ranking_vs_median(p, "dri", agreement_flags(p))
