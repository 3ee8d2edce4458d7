"""Median cuts and the vulnerability-readiness quadrants.

Cuts are exact sample medians (benchmarks excluded) computed once per job
and folded into the plan as literals, so every row is compared with the same
values.  A value equal to its cut is High; a missing value or cut is Low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.values import format_fixed
from panelworks.operators.ordering import with_positions
from panelworks.operators.quantiles import exact_medians, grouped_medians
from panelworks.spec import DEFAULT_INDEX, IndexSpec


def sample_rows(df: DataFrame) -> DataFrame:
    """Rows of non-benchmark areas (a NULL flag counts as not benchmark)."""
    return df.where(~F.coalesce(F.col("is_benchmark"), F.lit(False)))


def median_cuts(df: DataFrame, columns: dict[str, str]) -> dict[str, float | None]:
    """Exact median of each column over ``df``; ``columns`` maps cut name to column."""
    return exact_medians(df, columns)


def thresholds_frame(spark, cuts: dict[str, float | None], based_on: dict[str, str]) -> DataFrame:
    """The cut table: one row per threshold with its value and what it is based on."""
    rows = [(name, value, based_on[name]) for name, value in cuts.items()]
    return spark.createDataFrame(rows, "threshold_name string, value double, based_on string")


def _level(value: Column, cut: float | Column | None, high: str, low: str) -> Column:
    if cut is None:
        return F.lit(low)
    return F.when(value >= F.lit(cut), high).otherwise(low)


def quadrant_label(
    evi: Column, evi_cut: float | Column | None, dri: Column, dri_cut: float | Column | None, joiner: str = " + "
) -> Column:
    """``'<High|Low> vulnerability<joiner><High|Low> readiness'``."""
    v = _level(evi, evi_cut, "High vulnerability", "Low vulnerability")
    r = _level(dri, dri_cut, "High readiness", "Low readiness")
    return F.concat(v, F.lit(joiner), r)


def quadrant_matrix(
    snapshot: DataFrame, evi_cut: float | None, dri_cut: float | None, spec: IndexSpec = DEFAULT_INDEX
) -> DataFrame:
    """Every area of the snapshot year with its levels, quadrant and sample role."""
    bench = F.coalesce(F.col("is_benchmark"), F.lit(False))
    return snapshot.select(
        "area_code",
        "area_name",
        "is_benchmark",
        F.when(bench, spec.benchmark_role).otherwise(spec.sample_role).alias("sample_role"),
        "year",
        "evi_main",
        "dri",
        "risk_gap",
        _level(F.col("evi_main"), evi_cut, "High EVI", "Low EVI").alias("evi_level"),
        _level(F.col("dri"), dri_cut, "High DRI", "Low DRI").alias("dri_level"),
        quadrant_label(F.col("evi_main"), evi_cut, F.col("dri"), dri_cut).alias("readiness_quadrant"),
    )


def quadrant_counts(matrix: DataFrame) -> DataFrame:
    """Areas per sample role and quadrant; pairs that never occur have no row."""
    return matrix.groupBy("sample_role", "readiness_quadrant").agg(F.count(F.lit(1)).alias("area_count"))


def region_quadrant_counts(matrix: DataFrame, areas: DataFrame, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """Sample areas per region and quadrant, with the share of the region's sample."""
    sample = matrix.where(F.col("sample_role") == spec.sample_role).select("area_code", "readiness_quadrant")
    rows = sample.join(areas.select("area_code", "region"), "area_code", "left")
    counts = rows.groupBy("region", "readiness_quadrant").agg(F.count(F.lit(1)).alias("area_count"))
    # One row per region and quadrant: the per-region window sees at most four rows.
    region_total = F.sum("area_count").over(Window.partitionBy("region"))
    return counts.select("region", "readiness_quadrant", "area_count", (F.col("area_count") / region_total).alias("share"))


def gap_sign_table(snapshot: DataFrame) -> DataFrame:
    """Areas by risk gap descending with a flag for a positive gap."""
    rows = snapshot.select(
        "area_code", "area_name", "is_benchmark", "risk_gap",
        F.coalesce(F.col("risk_gap") > 0, F.lit(False)).alias("is_positive"),
    )
    ranked = with_positions(rows, [F.col("risk_gap").desc_nulls_last(), F.col("area_code").asc()])
    return ranked.select("position", "area_code", "area_name", "is_benchmark", "risk_gap", "is_positive")


def ranking_vs_median(
    snapshot: DataFrame, measure: str, cut: float | None, agreement: DataFrame | None = None
) -> DataFrame:
    """Areas by ``measure`` descending beside the sample median, with flags and a two-decimal label.

    ``agreement`` (area_code, method_agreement) marks divergent areas; without
    it the flag is NULL.
    """
    rows = snapshot.select(
        "area_code", "area_name", "is_benchmark", measure,
        F.lit(cut).cast("double").alias("sample_median"),
        format_fixed(F.col(measure), 2).alias("label"),
    )
    if agreement is not None:
        flags = agreement.select("area_code", (F.col("method_agreement") == "Different").alias("is_divergent"))
        rows = rows.join(flags, "area_code", "left")
        rows = rows.withColumn("is_divergent", F.coalesce(F.col("is_divergent"), F.lit(False)))
    else:
        rows = rows.withColumn("is_divergent", F.lit(None).cast("boolean"))
    ranked = with_positions(rows, [F.col(measure).desc_nulls_last(), F.col("area_code").asc()])
    return ranked.select(
        "position", "area_code", "area_name", "is_benchmark", measure, "sample_median", "label", "is_divergent"
    )


def average_quadrant(points: DataFrame, evi_cut: float | None, dri_cut: float | None) -> DataFrame:
    """Quadrant of each area by its averages against the medians of those averages."""
    return points.select(
        "area_code",
        "evi_main_avg",
        "dri_avg",
        quadrant_label(F.col("evi_main_avg"), evi_cut, F.col("dri_avg"), dri_cut).alias("avg_readiness_quadrant"),
    )


def yearly_quadrants(index: DataFrame) -> DataFrame:
    """``(area_code, year, quadrant)`` of the sample areas, each year against its own medians.

    Areas that lack an index in a year have no quadrant in it.
    """
    sample = sample_rows(index).select("area_code", "year", "evi_main", "dri")
    medians = grouped_medians(sample, ["year"], {"evi_cut": "evi_main", "dri_cut": "dri"})
    cuts = medians.groupBy("year").agg(
        *[F.max(F.when(F.col("name") == cut, F.col("median"))).alias(cut) for cut in ("evi_cut", "dri_cut")]
    )
    complete = sample.where(F.col("evi_main").isNotNull() & F.col("dri").isNotNull()).join(cuts, "year")
    label = quadrant_label(F.col("evi_main"), F.col("evi_cut"), F.col("dri"), F.col("dri_cut"))
    return complete.select("area_code", "year", label.alias("quadrant"))


def quadrant_transitions(quadrants: DataFrame) -> DataFrame:
    """Areas per year, quadrant of the year before and quadrant, with their share of the areas that came from there."""
    series = Window.partitionBy("area_code").orderBy("year")
    before = F.when(F.lag("year").over(series) == F.col("year") - 1, F.lag("quadrant").over(series))
    moves = quadrants.select("year", before.alias("from_quadrant"), F.col("quadrant").alias("to_quadrant"))
    counts = (
        moves.where(F.col("from_quadrant").isNotNull())
        .groupBy("year", "from_quadrant", "to_quadrant")
        .agg(F.count(F.lit(1)).alias("area_count"))
    )
    # One row per move: a window holds at most four rows.
    total = F.sum("area_count").over(Window.partitionBy("year", "from_quadrant"))
    return counts.withColumn("share", F.col("area_count") / total)


def priority_map(matrix: DataFrame, index: DataFrame, agreement: DataFrame, lasting_years: int = 10) -> DataFrame:
    """Priority class of every sample area of the quadrant matrix, beside its cluster label.

    Exposed areas without readiness come first if their risk gap was positive
    in ``lasting_years`` years.  The cluster label is only shown, with a flag
    where it understates an area's vulnerability.
    """
    gaps = index.groupBy("area_code").agg(F.count_if(F.col("risk_gap") > 0).cast("int").alias("positive_gap_years"))
    labels = agreement.select("area_code", "cluster_label", "method_agreement")
    rows = sample_rows(matrix).join(gaps, "area_code", "left").join(labels, "area_code", "left")
    quadrant = F.col("readiness_quadrant")
    lasting = F.when(F.col("positive_gap_years") >= lasting_years, "first priority").otherwise("warning")
    priority = F.when(F.col("evi_main").isNotNull() & F.col("dri").isNotNull(), (
        F.when(quadrant == "High vulnerability + Low readiness", lasting)
        .when(quadrant == "High vulnerability + High readiness", "buffer")
        .when(quadrant == "Low vulnerability + High readiness", "strong")
        .otherwise("early stage")
    ))
    understated = quadrant.startswith("High vulnerability") & F.col("cluster_label").startswith("Low vulnerability")
    return rows.select(
        "area_code", "area_name", "risk_gap", quadrant.alias("quadrant_2024"), "cluster_label", "method_agreement",
        "positive_gap_years", priority.alias("priority"), F.coalesce(understated, F.lit(False)).alias("is_understated"),
    )
