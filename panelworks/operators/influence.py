"""How far single areas that set a scaling bound shift the index and ranking of all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.operators.index import bounds_row, index_columns, scaled
from panelworks.operators.ordering import with_competition_rank
from panelworks.spec import DEFAULT_INDEX, DEFAULT_WINDOWS, VARIABLES, IndexSpec, PanelWindows

BOUNDS = [f"{end}_{v}" for v in VARIABLES for end in ("min", "max")]


def scaling_influence(wide: DataFrame, windows: PanelWindows = DEFAULT_WINDOWS, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """Areas that reach a scaling bound, with the change of all other areas' risk gap and rank if the area were left out.

    A bound moves only if a single area reaches it, so at most two areas per
    variable need a second computation, however many share a bound.  These are
    computed together, each on all rows of the other areas.  ``wide`` is read
    several times and should be materialised.
    """
    bounds = bounds_row(wide)
    gap = index_columns(spec, scaled)["risk_gap"]
    now = wide.crossJoin(F.broadcast(bounds)).select("area_code", "year", *VARIABLES, gap.alias("now"))

    extremes = [(F.min if b.startswith("min_") else F.max)(b[4:]).alias(b) for b in BOUNDS]
    per_area = wide.groupBy("area_code", "area_name", "is_benchmark").agg(*extremes)
    limits = bounds.select(*[F.col(b).alias(f"_{b}") for b in BOUNDS])
    reached = F.array_compact(F.array(*[F.when(F.col(b) == F.col(f"_{b}"), F.lit(b)) for b in BOUNDS]))
    holders = per_area.crossJoin(F.broadcast(limits)).select("area_code", "area_name", "is_benchmark", reached.alias("reached")).where(F.size("reached") > 0)
    alone = holders.select("area_code", F.explode("reached").alias("bound")).groupBy("bound").agg(
        F.min("area_code").alias("removed"), F.count(F.lit(1)).alias("n")).where("n = 1").select("removed").distinct()

    # One row per removed area, at most one for each bound.
    others = per_area.crossJoin(F.broadcast(alone)).where(F.col("area_code") != F.col("removed"))
    bounds_without = others.groupBy("removed").agg(*[(F.min if b.startswith("min_") else F.max)(b).alias(b) for b in BOUNDS])
    both = now.crossJoin(F.broadcast(bounds_without)).where(F.col("area_code") != F.col("removed")).select(
        "removed", "area_code", "year", "now", gap.alias("without"))

    change = F.abs(F.col("without") - F.col("now"))
    change = F.when(change < 1e-12, 0.0).otherwise(change)
    changes = both.groupBy("removed").agg(F.avg(change).alias("mean_abs_change"), F.max(change).alias("max_abs_change"))
    ranked = both.where(F.col("year") == windows.snapshot_year)
    for side in ("now", "without"):
        ranked = with_competition_rank(ranked, side, ["removed"], name=f"rank_{side}")
    moves = ranked.groupBy("removed").agg(F.max(F.abs(F.col("rank_now") - F.col("rank_without"))).alias("max_rank_change"))
    moved = changes.join(moves, "removed", "left").withColumnRenamed("removed", "area_code").withColumn("_alone", F.lit(True))

    # Without an area that shares its bounds all others stay as they are, if there are others.
    in_snapshot = F.col("year") == windows.snapshot_year
    own = now.where(F.col("now").isNotNull()).groupBy("area_code").agg(F.max(in_snapshot).alias("_ranked"))
    total = own.agg(F.count(F.lit(1)).alias("_all"), F.count_if("_ranked").alias("_all_ranked"))
    rows = holders.join(own, "area_code", "left").crossJoin(F.broadcast(total)).join(moved, "area_code", "left")
    compared = F.col("_all") > F.col("_ranked").isNotNull().cast("int")
    placed = F.col("_all_ranked") > F.coalesce(F.col("_ranked"), F.lit(False)).cast("int")

    def outcome(name: str, unmoved: Column) -> Column:
        return F.when(F.col("_alone"), F.col(name)).when(unmoved, F.lit(0)).alias(name)

    return rows.select(
        "area_code", "area_name", "is_benchmark", F.size("reached").alias("bounds_set"),
        outcome("mean_abs_change", compared), outcome("max_abs_change", compared), outcome("max_rank_change", placed))
