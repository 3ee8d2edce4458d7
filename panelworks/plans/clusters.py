"""Named queries of the classification flow: averages, k-means and method comparison.

Two assignments of the clustering points exist:

* the k-means classification (``run_clustering``): a seed sweep of k-means,
  the cheapest fit kept and settled by Lloyd rounds;
* a seeded assignment (``seeded_clusters``): every point goes to the nearest
  of k seed areas chosen by area code.  It is deterministic, so the report
  tables built on it (summary, labels, listing, method comparison) are
  reproducible and can be checked exactly; it also serves as the second
  clustering when two clusterings are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import classify as cls_ops
from panelworks.operators import cluster as cl_ops
from panelworks.operators import ranking as rank_ops
from panelworks.plans.snapshot import _matrix
from panelworks.plans.stages import IndexStages, index_stages
from panelworks.spec import DEFAULT_KMEANS, KMeansSpec

AVERAGE_CUTS = {"evi_avg_cut": "evi_main_avg", "dri_avg_cut": "dri_avg"}


def averages(p: IndexStages, index: DataFrame | None = None) -> DataFrame:
    src = p.index if index is None else index
    return rank_ops.period_average(src, p.windows.average_first, p.windows.average_last)


def points(p: IndexStages, index: DataFrame | None = None) -> DataFrame:
    """Clustering points, written once to the checkpoint folder.

    Medians, fits and labels then all see the same averages, bit for bit,
    even if an executor is lost and a stage re-runs.
    """
    return cl_ops.clustering_input(averages(p, index)).checkpoint(eager=True)


def average_cuts(pts: DataFrame) -> dict[str, float | None]:
    return cls_ops.median_cuts(pts, AVERAGE_CUTS)


def average_based_on(p: IndexStages) -> dict[str, str]:
    w = p.windows
    return {
        "evi_avg_cut": f"median evi_main_avg of non-benchmark areas, {w.average_first}-{w.average_last}",
        "dri_avg_cut": f"median dri_avg of non-benchmark areas, {w.average_first}-{w.average_last}",
    }


def clustering_input(spark: SparkSession, folder: str) -> DataFrame:
    """Non-benchmark areas with their 2019-2024 average EVI, DRI and gap."""
    return cl_ops.clustering_input(averages(index_stages(spark, folder)))


def median_thresholds_average(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the areas' 2019-2024 averages."""
    p = index_stages(spark, folder)
    return cls_ops.thresholds_frame(spark, average_cuts(points(p)), average_based_on(p))


def average_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrant of each area by its averages against the medians of the averages."""
    pts = points(index_stages(spark, folder))
    cuts = average_cuts(pts)
    return cls_ops.average_quadrant(pts, cuts["evi_avg_cut"], cuts["dri_avg_cut"])


# ---------------------------------------------------------------------------
# Seeded assignment and the reports built on it


@dataclass
class SeededOutputs:
    """A seeded assignment of the clustering points with its summary, labels and comparisons."""

    points: DataFrame
    cuts: dict
    assigned: DataFrame
    summary: DataFrame
    labels: DataFrame
    labelled: DataFrame


def seeded_clusters(
    p: IndexStages, pts: DataFrame | None = None, cuts: dict | None = None, largest_codes: bool = False, k: int = 3
) -> SeededOutputs:
    """Assign every complete point to the nearest of ``k`` seed areas.

    Seeds are the complete points with the smallest area codes (or the
    largest), numbered 0..k-1 in that order; ties go to the lower id.
    """
    pts = points(p) if pts is None else pts
    cuts = average_cuts(pts) if cuts is None else cuts
    centres = cl_ops.seed_centres(pts, k, descending=largest_codes)
    assigned = cl_ops.assign_to_centres(pts, centres)
    summary = cl_ops.cluster_summary(assigned)
    labels = cl_ops.label_clusters(summary, cuts["evi_avg_cut"], cuts["dri_avg_cut"])
    labelled = cl_ops.area_cluster_table(assigned, labels)
    return SeededOutputs(pts, cuts, assigned, summary, labels, labelled)


def _comparison(spark: SparkSession, folder: str) -> DataFrame:
    p = index_stages(spark, folder)
    s = seeded_clusters(p)
    avg_q = cls_ops.average_quadrant(s.points, s.cuts["evi_avg_cut"], s.cuts["dri_avg_cut"])
    return cl_ops.compare_quadrant_cluster(s.points, avg_q, _matrix(p), s.labelled)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members and mean averages of each cluster of the seeded assignment."""
    return seeded_clusters(index_stages(spark, folder)).summary


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster of the seeded assignment labelled against the area medians."""
    return seeded_clusters(index_stages(spark, folder)).labels


def cluster_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the seeded clusters with rounded averages and labels, by cluster and code."""
    s = seeded_clusters(index_stages(spark, folder))
    return cl_ops.cluster_listing(s.assigned, s.labels)


def compare_quadrant_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Average quadrant, snapshot quadrant and cluster label of each area side by side."""
    return _comparison(spark, folder)


def method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each area's average quadrant and cluster label agree."""
    return cl_ops.method_agreement(_comparison(spark, folder))


def agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose quadrant and cluster label agree, and those that differ."""
    return cl_ops.outcome_counts(cl_ops.method_agreement(_comparison(spark, folder)), "method_agreement")


def scatter_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter-chart points: averages, cluster series, cut lines and divergence flag."""
    p = index_stages(spark, folder)
    s = seeded_clusters(p)
    avg_q = cls_ops.average_quadrant(s.points, s.cuts["evi_avg_cut"], s.cuts["dri_avg_cut"])
    agreement = cl_ops.method_agreement(cl_ops.compare_quadrant_cluster(s.points, avg_q, _matrix(p), s.labelled))
    return cl_ops.scatter_table(s.points, s.labelled, agreement, s.cuts["evi_avg_cut"], s.cuts["dri_avg_cut"])


def seeded_agreement(p: IndexStages) -> DataFrame:
    """Average quadrant, cluster label and their agreement for each area of the seeded assignment."""
    s = seeded_clusters(p)
    avg_q = cls_ops.average_quadrant(s.points, s.cuts["evi_avg_cut"], s.cuts["dri_avg_cut"])
    comparison = cl_ops.compare_quadrant_cluster(s.points, avg_q, _matrix(p), s.labelled)
    return cl_ops.method_agreement(comparison)


def agreement_flags(p: IndexStages) -> DataFrame:
    """``area_code, method_agreement`` of the seeded assignment (for the chart tables)."""
    return seeded_agreement(p).select("area_code", "method_agreement")


def priority_rows(p: IndexStages) -> DataFrame:
    """Priority class of every sample area of the snapshot year."""
    return cls_ops.priority_map(_matrix(p), p.index, seeded_agreement(p))


def _two_clusterings(spark: SparkSession, folder: str) -> DataFrame:
    p = index_stages(spark, folder)
    left = seeded_clusters(p)
    right = seeded_clusters(p, left.points, left.cuts, largest_codes=True)
    return cl_ops.compare_clusterings(left.labelled, right.labelled)


def compare_clusterings(spark: SparkSession, folder: str) -> DataFrame:
    """Two seeded clusterings (smallest and largest seed codes) compared by label."""
    return _two_clusterings(spark, folder)


def clustering_agreement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose labels agree or differ between the two seeded clusterings."""
    return cl_ops.outcome_counts(_two_clusterings(spark, folder), "comparison")


# ---------------------------------------------------------------------------
# K-means classification


@dataclass
class ClusteringOutputs:
    """Results of one k-means classification run."""

    points: DataFrame
    cuts: dict
    fits: list
    assigned: DataFrame
    summary: DataFrame
    labels: DataFrame
    area_clusters: DataFrame


def run_clustering(
    p: IndexStages, index: DataFrame | None = None, spec: KMeansSpec = DEFAULT_KMEANS, pts: DataFrame | None = None
) -> ClusteringOutputs:
    """Averages -> k-means seed sweep -> settled assignment -> summary and labels."""
    pts = points(p, index) if pts is None else pts
    cuts = average_cuts(pts)
    prepared = cl_ops.prepared_points(pts)
    try:
        fits = cl_ops.kmeans_sweep(prepared, spec)
        centres = cl_ops.settle(prepared, cl_ops.best_fit(fits).model.clusterCenters()) if fits else []
    finally:
        prepared.unpersist()
    assigned = cl_ops.assign_to_centres(pts, centres)
    summary = cl_ops.cluster_summary(assigned)
    labels = cl_ops.label_clusters(summary, cuts["evi_avg_cut"], cuts["dri_avg_cut"])
    table = cl_ops.area_cluster_table(assigned, labels)
    return ClusteringOutputs(pts, cuts, fits, assigned, summary, labels, table)


def kmeans_seed_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares of the three-cluster fit of every seed."""
    p = index_stages(spark, folder)
    prepared = cl_ops.prepared_points(points(p))
    try:
        fits = cl_ops.kmeans_sweep(prepared, DEFAULT_KMEANS)
    finally:
        prepared.unpersist()
    return cl_ops.seed_costs_frame(spark, fits)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-benchmark area's cluster from the cheapest fit of the sweep."""
    out = run_clustering(index_stages(spark, folder))
    return out.assigned.select("area_code", "evi_main_avg", "dri_avg", "risk_gap_avg", "cluster")
