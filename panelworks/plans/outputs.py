"""Named queries over published outputs: ingestion, jobs, exports, profiles, streams and counts.

Each function takes ``(spark, folder)``, runs the job it names against a
fresh output root under the session's work folder and returns the job's
result read back from what it published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import profiles as prof_ops
from panelworks.operators import reconcile as rec_ops
from panelworks.operators.coverage import coverage_by_series
from panelworks.operators.panel import CLEAN_COLUMNS
from panelworks.plans.jobs import cardinality_checks, jobs_for, summary_row
from panelworks.plans.stages import audit_stages, index_stages
from panelworks.session import fresh_dir, work_dir
from panelworks.sources import api, delimited, landed
from panelworks.sources.tables import TABLE_SCHEMAS, load_tables, table_path
from panelworks.streaming import deliveries, requests, sessions

DEFAULT_CUT_OFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_PROFILE_KEYS = ("XLA#2024", "XNH#2024", "XBB#2024")


# -- ingestion ----------------------------------------------------------------


def ingest_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows from each request's first valid API response (failed requests published aside)."""
    return jobs_for(spark, folder).ingest_api()


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """API requests that never got a valid response, with the last error."""
    t = load_tables(spark, folder)
    return api.failed_requests(t.api_responses, t.areas, t.indicators)


def read_landed_csv_header(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the landed CSV files that carry a header line."""
    return jobs_for(spark, folder).read_landed(with_header=True)


def read_landed_csv_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the landed headerless CSV files, read by column position."""
    return jobs_for(spark, folder).read_landed(with_header=False)


def read_landed_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The type that each column of the landed CSV files with a header line turns out to have."""
    return landed.inferred_columns(load_tables(spark, folder).landed_lines)


def quarantine_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines that are not header, blank or well-formed data, with the reason."""
    return landed.quarantine_landed_lines(load_tables(spark, folder).landed_lines)


# -- jobs ---------------------------------------------------------------------


def build_clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Audit job: the forward-filled panel, published with every audit table."""
    return jobs_for(spark, folder).audit().select(*CLEAN_COLUMNS)


def area_year_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index job: the area-year index table, published and read back."""
    return jobs_for(spark, folder).index()


def snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot job: ranking, robustness, cuts, quadrant matrix and counts; returns the matrix."""
    return jobs_for(spark, folder).snapshot()


def area_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering job: k-means classification published as the area cluster table."""
    return jobs_for(spark, folder).clusters()


def export_tool_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export job: three tables as delimited text with and without header, checked by read-back."""
    return jobs_for(spark, folder).export()


def register_external_tables(spark: SparkSession, folder: str) -> DataFrame:
    """External delimited-text tables over the headerless exports, in database ``panel_db``."""
    return jobs_for(spark, folder).register("panel_db")


def recompute_and_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Index recomputed from the exported cleaned panel, reconciled with the exported index."""
    return jobs_for(spark, folder).recompute_and_reconcile()


def refresh_all_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every job in order, resumable; returns the row counts of the published tables."""
    return jobs_for(spark, folder).refresh_all()


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the published cleaned panel, index and area cluster tables."""
    return jobs_for(spark, folder).row_counts()


def priority_map(spark: SparkSession, folder: str) -> DataFrame:
    """Priority class of every non-benchmark area in the snapshot year, published."""
    return jobs_for(spark, folder).priorities()


def ranking_as_of_date(spark: SparkSession, folder: str, instant: dt.datetime = DEFAULT_CUT_OFF) -> DataFrame:
    """The snapshot ranking as it stood at a past date beside today's, published."""
    return jobs_for(spark, folder).ranking_as_of(instant)


def backfill_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with holes filled from API responses before values are carried forward, published."""
    return jobs_for(spark, folder).backfill()


# -- profiles -----------------------------------------------------------------


def load_keyed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-year index rows as keyed text cells, stored sorted by key."""
    return jobs_for(spark, folder).profiles()


def profile_get(spark: SparkSession, folder: str) -> DataFrame:
    """All cells of three profile keys."""
    return prof_ops.profile_get(jobs_for(spark, folder).profiles(), list(DEFAULT_PROFILE_KEYS))


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All cells of the first five profile keys in key order."""
    return prof_ops.profile_scan(jobs_for(spark, folder).profiles(), 5)


def profile_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored profiles."""
    return prof_ops.profile_count(jobs_for(spark, folder).profiles())


# -- report files and audits ---------------------------------------------------


def write_csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """The series coverage report written as delimited text and read back with declared types."""
    report = coverage_by_series(audit_stages(spark, folder).panel)
    text = report.withColumn("missing_years", delimited.bracketed(F.col("missing_years")))
    root = f"{work_dir(spark)}/reports"
    path = delimited.write_delimited(text, root, "coverage_by_series", header=True)
    schema = (
        "area_code string, area_name string, is_benchmark boolean, indicator_code string, indicator_name string, "
        "indicator_group string, total_years bigint, available_years bigint, missing_years_count bigint, "
        "missing_years string, first_available_year int, latest_available_year int, coverage_rate double"
    )
    return delimited.read_delimited(spark, path, schema, header=True)


def delimiter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per exported column of the cleaned panel, the rows whose text holds a comma."""
    export = delimited.core_long_export(audit_stages(spark, folder).clean)
    counts = export.agg(*[F.count_if(F.col(c).cast("string").contains(",")).alias(c) for c in export.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows_with_delimiter")) for c in export.columns])
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row describing an audit run."""
    return summary_row(index_stages(spark, folder), run_id="run")


def check_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of grid, panel and cleaned panel against the products of dimension sizes."""
    return cardinality_checks(index_stages(spark, folder))


def count_total(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cleaned panel in the analysis window."""
    p = audit_stages(spark, folder)
    return rec_ops.count_total(p.clean, p.windows.analysis_first, p.windows.analysis_last)


def count_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cleaned panel per indicator group."""
    return rec_ops.count_by_group(audit_stages(spark, folder).clean)


def count_by_area_group(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cleaned panel per area and indicator group."""
    return rec_ops.count_by_area_group(audit_stages(spark, folder).clean)


# -- deliveries -----------------------------------------------------------------


def merge_observation_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Releases merged one after another into a stored current table."""
    t = load_tables(spark, folder)
    return deliveries.merge_releases(t.observations, t.areas, t.indicators, fresh_dir(spark, "merged"))


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table read as a file stream."""
    path = table_path(folder, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("basePath", folder.rstrip("/")).parquet(glob)


def observation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The observations table read as a file stream."""
    return table_stream(spark, folder, "observations")


def stream_current_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming job keeping the current value of every grid cell; returns the stored table."""
    t = load_tables(spark, folder)
    root = fresh_dir(spark, "stream_current")
    query = deliveries.start_current_stream(
        observation_stream(spark, folder), t.areas, t.indicators, f"{root}/tables", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return deliveries.read_current_table(spark, f"{root}/tables")


def stream_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-release delivery statistics; returns the figures over the whole table."""
    t = load_tables(spark, folder)
    root = fresh_dir(spark, "stream_counts")
    query = deliveries.start_delivery_count_stream(
        observation_stream(spark, folder), t.indicators, f"{root}/tables", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return deliveries.read_release_counts(spark, f"{root}/tables", t.areas)


def delivery_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming job that groups each area's deliveries into sessions; returns those of the whole table."""
    root = fresh_dir(spark, "stream_sessions")
    sessions.start_session_stream(observation_stream(spark, folder), f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return sessions.read_sessions(spark, f"{root}/tables")


def unanswered_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming job that reports failed API attempts which no valid attempt of the same request followed in time."""
    root = fresh_dir(spark, "stream_requests")
    requests.start_request_stream(table_stream(spark, folder, "api_responses"), f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return requests.read_unanswered(spark, f"{root}/tables")
