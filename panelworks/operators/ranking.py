"""Rankings, robustness of the ranking, averages and trends of the index table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.ordering import with_competition_rank, with_positions
from panelworks.operators.panel import filter_period, select_members
from panelworks.spec import DEFAULT_INDEX, INDEX_COLUMNS, IndexSpec

RANKING_COLUMNS = ["position", "area_code", "area_name", "is_benchmark", "evi_main", "dri", "risk_gap"]


def period_ranking(index: DataFrame, year: int, by: str) -> DataFrame:
    """One year's areas by ``by`` descending on the full value, NULL last, ties by area code."""
    rows = filter_period(index, year)
    ranked = with_positions(rows, [F.col(by).desc_nulls_last(), F.col("area_code").asc()])
    return ranked.select(*RANKING_COLUMNS).orderBy("position")


def rank_variants(index: DataFrame, spec: IndexSpec = DEFAULT_INDEX, per_year: bool = False) -> DataFrame:
    """Competition ranks of the main and robustness risk gaps and each variant's rank change."""
    names = {"rank_main": "risk_gap"} | {f"rank_{b.name.removeprefix('evi_')}": b.gap_name for b in spec.blends}
    # One row per weighting, so a single ordering ranks them all.
    weightings = F.explode(F.array(*[F.struct(F.lit(n).alias("weighting"), F.col(gap).alias("gap")) for n, gap in names.items()]))
    rows = index.select("area_code", "year", weightings.alias("_w")).select("area_code", "year", "_w.*")
    ranked = with_competition_rank(rows, "gap", ["weighting", *(["year"] if per_year else [])])
    ranks = ranked.groupBy("area_code", "year").agg(*[F.max(F.when(F.col("weighting") == n, F.col("rank"))).alias(n) for n in names])
    out = index.join(ranks, ["area_code", "year"]).select(*index.columns, *names)
    for b in spec.blends:
        out = out.withColumn(b.rank_change, F.col(f"rank_{b.name.removeprefix('evi_')}") - F.col("rank_main"))
    return out


def rank_variants_report(index_year: DataFrame, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """Ranks of one year's risk gaps under the main and robustness weightings."""
    out = rank_variants(index_year, spec)
    variant_ranks = [f"rank_{b.name.removeprefix('evi_')}" for b in spec.blends]
    return out.select(
        "area_code",
        "area_name",
        "is_benchmark",
        "rank_main",
        *variant_ranks,
        *[b.rank_change for b in spec.blends],
        "risk_gap",
        *[b.gap_name for b in spec.blends],
    )


def _stability_rows(grouped_aggs: DataFrame, keys: list[str], spec: IndexSpec) -> DataFrame:
    checks = []
    for b in spec.blends:
        worst = F.col(f"_max_{b.rank_change}")
        checks.append(
            F.struct(
                F.lit(b.name).alias("check_item"),
                F.lit(b.extra_weight).cast("double").alias("service_weight"),
                F.lit(b.tolerance).cast("int").alias("tolerance_rank_change"),
                worst.cast("int").alias("max_abs_rank_change"),
                F.coalesce(worst <= F.lit(b.tolerance), F.lit(False)).alias("passes"),
            )
        )
    rows = grouped_aggs.select(*keys, F.explode(F.array(*checks)).alias("_c")).select(*keys, "_c.*")
    return rows


def rank_stability(variants: DataFrame, spec: IndexSpec = DEFAULT_INDEX, per_year: bool = False) -> DataFrame:
    """Largest absolute rank change per variant against its tolerance; stable only if every variant passes."""
    keys = ["year"] if per_year else []
    aggs = [F.max(F.abs(F.col(b.rank_change))).alias(f"_max_{b.rank_change}") for b in spec.blends]
    grouped = variants.groupBy(*keys).agg(*aggs)
    passes = [F.coalesce(F.col(f"_max_{b.rank_change}") <= F.lit(b.tolerance), F.lit(False)) for b in spec.blends]
    stable = passes[0]
    for p in passes[1:]:
        stable = stable & p
    grouped = grouped.withColumn("ranking_stable", stable)
    rows = _stability_rows(grouped, keys + ["ranking_stable"], spec)
    cols = keys + ["check_item", "service_weight", "tolerance_rank_change", "max_abs_rank_change", "passes", "ranking_stable"]
    return rows.select(*cols)


def period_average(index: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per-area means of the index columns over ``first_year..last_year``, ignoring NULL."""
    rows = filter_period(index, first_year, last_year)
    return rows.groupBy("area_code", "area_name", "is_benchmark").agg(
        *[F.avg(c).alias(f"{c}_avg") for c in INDEX_COLUMNS],
    )


def year_over_year(index: DataFrame) -> DataFrame:
    """Change of the indices against exactly the year before; NULL where that year or a value is missing."""
    series = Window.partitionBy("area_code").orderBy("year")
    follows = F.lag("year").over(series) == F.col("year") - 1
    changes = {"evi_change": "evi_main", "dri_change": "dri", "risk_gap_change": "risk_gap"}
    return index.select(
        "area_code", "area_name", "is_benchmark", "year",
        *[F.when(follows, F.col(c) - F.lag(c).over(series)).alias(name) for name, c in changes.items()],
    )


def compare_rankings(then: DataFrame, now: DataFrame) -> DataFrame:
    """Risk gaps and ranks of one year in an earlier and a current computation of the index.

    An area may have a row on one side only; what it lacks on the other is NULL.
    """
    def side(index: DataFrame, when: str) -> DataFrame:
        ranked = with_competition_rank(index, "risk_gap", name=f"rank_{when}")
        attributes = F.struct("area_name", "is_benchmark").alias(f"_area_{when}")
        return ranked.select("area_code", attributes, F.col("risk_gap").alias(f"risk_gap_{when}"), f"rank_{when}")

    both = side(then, "then").join(side(now, "now"), "area_code", "full")
    area = F.coalesce("_area_now", "_area_then")
    return both.select(
        "area_code", area["area_name"].alias("area_name"), area["is_benchmark"].alias("is_benchmark"),
        "risk_gap_then", "risk_gap_now", "rank_then", "rank_now",
        (F.col("rank_now") - F.col("rank_then")).alias("rank_change"),
    )


def regional_trend(index: DataFrame, areas: DataFrame) -> DataFrame:
    """Yearly unweighted means of EVI, DRI and gap over non-benchmark areas, per region.

    Regions are skewed; the ``groupBy`` pre-aggregates per task before the
    shuffle, so a large region is never sent row by row.
    """
    sample = index.where(~F.col("is_benchmark"))
    with_region = sample.join(areas.select("area_code", "region"), "area_code", "left")
    return with_region.groupBy("region", "year").agg(
        F.avg("evi_main").alias("avg_evi"),
        F.avg("dri").alias("avg_dri"),
        F.avg("risk_gap").alias("avg_risk_gap"),
        F.count(F.lit(1)).alias("area_count"),
    )


def area_trend(index: DataFrame, area_codes: list[str]) -> DataFrame:
    """Year-by-year EVI, DRI and gap of the chosen areas, numbered by area and year."""
    rows = select_members(index, "area_code", list(area_codes)).select(
        "area_code", "year", "evi_main", "dri", "risk_gap"
    )
    ranked = with_positions(rows, [F.col("area_code").asc(), F.col("year").asc()])
    return ranked.select("position", "area_code", "year", "evi_main", "dri", "risk_gap")
