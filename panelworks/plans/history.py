"""Named queries of past deliveries, trends and checks of the method's fixed choices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import cluster as cl_ops
from panelworks.operators import coverage as cov_ops
from panelworks.operators import index as idx_ops
from panelworks.operators import influence, outlook, repair
from panelworks.operators import observations as obs_ops
from panelworks.operators import revisions as rev_ops
from panelworks.operators import trends as trend_ops
from panelworks.plans.clusters import points
from panelworks.plans.jobs import jobs_for
from panelworks.plans.stages import audit_stages, index_stages
from panelworks.session import checkpoint_dir
from panelworks.sources.tables import load_tables

#: Midnight UTC on the first day of each month from February 2016 to January 2027.
MONTH_STARTS = [dt.datetime(2016 + m // 12, 1 + m % 12, 1, tzinfo=dt.timezone.utc) for m in range(1, 133)]


def choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and separation of two to eight clusters, to judge whether three suit the areas."""
    return cl_ops.compare_cluster_counts(points(index_stages(spark, folder)))


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far later revisions of each indicator moved the areas' indices; published as a table."""
    now, first = index_stages(spark, folder), index_stages(spark, folder)
    t = now.tables
    checkpoint_dir(spark)
    versions = rev_ops.series_versions(t.observations, t.indicators, now.grid_spec).checkpoint(eager=True)
    # Both computations start from the same pass over the feed.
    now.series, first.series = versions.drop("firsts"), versions.select("area_code", "indicator_code", F.col("firsts").alias("winners"))
    # The scaling bounds and the scaled values both read a wide table, so each is built once.
    now.wide, first.wide = now.wide.checkpoint(eager=True), first.wide.checkpoint(eager=True)
    impact = rev_ops.revision_impact(now.wide, now.bounds, first.wide, first.bounds, now.index_spec)
    revised = rev_ops.revised_cells(versions, t.areas, now.grid_spec, now.windows)
    names = F.create_map(*[F.lit(x) for pair in rev_ops.impact_indices(now.index_spec).items() for x in pair])
    variables = t.indicators.where("short_name IS NOT NULL").select("indicator_code", F.col("short_name").alias("variable"))
    result = variables.join(revised, "indicator_code", "left").join(impact, "variable", "left").select(
        "variable", names[F.col("variable")].alias("index_name"), F.coalesce("revised_cells", F.lit(0)).alias("revised_cells"),
        F.coalesce("moved_areas", F.lit(0)).alias("moved_areas"), "mean_abs_move", "max_abs_move")
    jobs = jobs_for(spark, folder)
    jobs.publish(result, "revision_impact")
    return jobs.read("revision_impact")


def values_as_of_dates(spark: SparkSession, folder: str) -> DataFrame:
    """What the feed held per indicator and year at the start of every month, and how much of it was final."""
    t = load_tables(spark, folder)
    return rev_ops.values_as_of_dates(rev_ops.value_spans(t.observations, t.areas, t.indicators), MONTH_STARTS)


def release_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that every release repeats, adds and drops against the one before."""
    return rev_ops.release_difference(load_tables(spark, folder).observations)


def reporting_areas_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many areas reported within 1, 3 and 12 releases, from one stored summary per release."""
    jobs = jobs_for(spark, folder)
    jobs.publish(rev_ops.release_summaries(load_tables(spark, folder).observations), "release_summaries")
    return rev_ops.reporting_areas_by_period(jobs.read("release_summaries"))


def coverage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage by region, indicator group and year with every subtotal."""
    p = audit_stages(spark, folder)
    return cov_ops.coverage_cube(p.panel, p.tables.areas)


def robust_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Median slope of every index series over the observed years of the window."""
    p = index_stages(spark, folder)
    return trend_ops.robust_trends(p.clean_with_names, idx_ops.variable_bounds(p.bounds))


def possible_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Areas that lead the risk-gap ranking of a year under some weight of services employment."""
    return trend_ops.possible_leaders(index_stages(spark, folder).indexed)


def value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a grid cell ever had, with the time in which it was the current one; published as a table."""
    t, jobs = load_tables(spark, folder), jobs_for(spark, folder)
    jobs.publish(rev_ops.value_history(t.observations, t.areas, t.indicators), "value_history")
    return jobs.read("value_history")


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far the delivering channels lie apart on the cells that two of them report."""
    t = load_tables(spark, folder)
    return obs_ops.source_agreement(t.observations, t.areas, t.indicators)


def repair_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Current values that change once misspelt codes are repaired; repaired rows and those beyond repair are published aside."""
    t, jobs = load_tables(spark, folder), jobs_for(spark, folder)
    # Spark knows the size of stored repairs; unless there are very many, the feed is matched with them where it lies.
    jobs.publish_many({
        "area_code_repairs": repair.code_repairs(t.observations, t.areas, "area_code"),
        "indicator_code_repairs": repair.code_repairs(t.observations, t.indicators, "indicator_code"),
    })
    rows = repair.apply_repairs(t.observations, jobs.read("area_code_repairs"), jobs.read("indicator_code_repairs"))
    jobs.publish(rows.where("state != 'known'"), "misspelt_observations")
    misspelt = jobs.read("misspelt_observations")
    jobs.publish_many({
        "repaired_observations": misspelt.where("state = 'repaired'").drop("state"),
        "unrepaired_observations": misspelt.where("state = 'unknown'").drop("state"),
        "repaired_values": repair.repaired_values(rows),
    })
    return jobs.read("repaired_values")


def scaling_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each area that sets a scaling bound shifts the index and ranking of all others."""
    p = index_stages(spark, folder)
    checkpoint_dir(spark)
    return influence.scaling_influence(p.wide.checkpoint(eager=True), p.windows, p.index_spec)


def area_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Where each area would move if it followed the one that stood in its place years ago; published as a table."""
    p, jobs = index_stages(spark, folder), jobs_for(spark, folder)
    jobs.publish(outlook.area_outlook(p.index, p.windows), "area_outlook")
    return jobs.read("area_outlook")
