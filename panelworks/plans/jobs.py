"""The publishing jobs: audit, index, snapshot, clustering, export, external tables and profiles.

Each job reads its inputs (the raw tables or the tables an earlier job
published), computes its results with the operators and publishes them
under one output root (see ``panelworks.sources.store``).  Jobs chain
through published tables, not through Python objects, so any job can run on
its own against an existing output root, and ``refresh_all`` can resume
after a stop: a job whose last table is committed is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.dimensions import lookup
from panelworks.operators import classify as cls_ops
from panelworks.operators import cluster as cl_ops
from panelworks.operators import coverage as cov_ops
from panelworks.operators import observations as obs_ops
from panelworks.operators import panel as panel_ops
from panelworks.operators import profiles as prof_ops
from panelworks.operators import ranking as rank_ops
from panelworks.operators import reconcile as rec_ops
from panelworks.session import fresh_dir
from panelworks.sources import api, delimited, landed, store
from panelworks.sources.tables import PanelTables, load_tables
from panelworks.spec import DEFAULT_KMEANS, INDEX_COLUMNS, KMeansSpec
from panelworks.plans.stages import IndexStages

EXPORT_TABLES = ("core_long", "area_year_index", "area_clusters")


@dataclass
class PanelJobs:
    """The jobs of one panel folder, publishing under ``out_root``."""

    spark: SparkSession
    folder: str
    out_root: str
    kmeans: KMeansSpec = DEFAULT_KMEANS
    log: list = field(default_factory=list)

    @property
    def tables(self) -> PanelTables:
        return load_tables(self.spark, self.folder)

    def stages(self, clean_source: DataFrame | None = None) -> IndexStages:
        return IndexStages(self.tables, clean_source=clean_source)

    def publish(self, df: DataFrame, name: str, fmt: str = "parquet", **options) -> str:
        path = store.publish(df, self.out_root, name, fmt, **options)
        self.log.append(name)
        return path

    def publish_many(self, tables: dict[str, DataFrame], concurrent: int = 4) -> None:
        """Publish independent tables as concurrent Spark jobs (driver threads share the session)."""
        with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
            for future in [pool.submit(self.publish, df, name) for name, df in tables.items()]:
                future.result()

    def committed(self, name: str) -> bool:
        return store.committed_path(self.spark, self.out_root, name) is not None

    def read(self, name: str) -> DataFrame:
        return store.read_committed(self.spark, self.out_root, name)

    # -- ingestion -----------------------------------------------------------

    def ingest_api(self) -> DataFrame:
        """Observation rows from landed API responses; failed requests as a side table."""
        t = self.tables
        self.publish(api.failed_requests(t.api_responses, t.areas, t.indicators), "failed_requests")
        self.publish(api.ingest_api_responses(t.api_responses, t.areas, t.indicators), "api_observations")
        return self.read("api_observations")

    def read_landed(self, with_header: bool) -> DataFrame:
        """Typed rows of landed CSV files; malformed lines published to quarantine."""
        lines = self.tables.landed_lines
        self.publish(landed.quarantine_landed_lines(lines), "landed_quarantine")
        name = "landed_header_rows" if with_header else "landed_noheader_rows"
        self.publish(landed.read_landed_csv(lines, with_header), name)
        return self.read(name)

    # -- audit ---------------------------------------------------------------

    def audit(self) -> DataFrame:
        """Raw feed -> current values -> dense panel -> forward-filled panel, with every audit table.

        The cleaned panel is published last: its commit marks the job complete.
        """
        p = self.stages()
        t = p.tables
        w = p.windows
        p.materialize_panel()
        # The cleaned panel is written once and the audit tables read it back;
        # it is committed last, which marks the job complete.
        staged = store.write_attempt(p.clean, self.out_root, "core_long")
        clean = self.spark.read.parquet(staged)
        window_panel = p.panel.where(F.col("year").between(w.analysis_first, w.analysis_last))
        self.publish_many(
            {
                "duplicate_rows": obs_ops.duplicate_rows(t.observations),
                "cardinality_checks": cardinality_checks(p),
                "coverage_by_series": cov_ops.coverage_by_series(p.panel),
                "coverage_by_series_window": cov_ops.coverage_by_series(window_panel),
                "coverage_by_area": cov_ops.coverage_by_area(p.panel),
                "coverage_by_year": cov_ops.coverage_by_year(p.panel),
                "imputation_audit": cov_ops.imputation_audit(clean),
                "residual_missing": cov_ops.residual_missing(clean),
                "run_summary": summary_row(p, clean=clean),
            }
        )
        store.commit(self.spark, self.out_root, "core_long", staged)
        self.log.append("core_long")
        return self.read("core_long")

    def clean_panel(self) -> DataFrame:
        return self.read("core_long") if self.committed("core_long") else self.audit()

    # -- index ---------------------------------------------------------------

    def index(self) -> DataFrame:
        """Scale the cleaned panel, the published one if there is one, into the area-year index; publish and check it."""
        stored = with_short_names(self.read("core_long"), self.tables.indicators) if self.committed("core_long") else None
        p = self.stages(clean_source=stored)
        self.publish(p.index, "area_year_index")
        back = self.read("area_year_index")
        written, expected = back.count(), p.index.count()
        if written != expected:
            raise RuntimeError(f"area_year_index read back {written} rows, expected {expected}")
        return back

    def index_table(self) -> DataFrame:
        return self.read("area_year_index") if self.committed("area_year_index") else self.index()

    # -- snapshot ------------------------------------------------------------

    def snapshot(self) -> DataFrame:
        """Ranking, robustness check, median cuts, quadrant matrix and counts of the snapshot year."""
        from panelworks.plans.snapshot import SNAPSHOT_CUTS, snapshot_based_on

        index = self.index_table()
        p = self.stages()
        snap = p.snapshot(index)
        self.publish(rank_ops.period_ranking(index, p.windows.snapshot_year, "risk_gap"), "period_ranking_gap")
        variants = rank_ops.rank_variants_report(snap, p.index_spec)
        self.publish(variants, "rank_variants")
        self.publish(rank_ops.rank_stability(self.read("rank_variants"), p.index_spec), "rank_stability")
        # Medians are taken once; the same two numbers serve every row.
        cuts = cls_ops.median_cuts(cls_ops.sample_rows(snap), SNAPSHOT_CUTS)
        self.publish(cls_ops.thresholds_frame(self.spark, cuts, snapshot_based_on(p)), "median_thresholds")
        matrix = cls_ops.quadrant_matrix(snap, cuts["evi_cut"], cuts["dri_cut"], p.index_spec)
        self.publish(cls_ops.quadrant_counts(matrix), "quadrant_counts")
        self.publish(matrix, "quadrant_matrix")
        return self.read("quadrant_matrix")

    # -- clustering ----------------------------------------------------------

    def clusters(self) -> DataFrame:
        """Averages, k-means sweep, cluster summary and labels, published as the area cluster table."""
        from panelworks.plans.clusters import AVERAGE_CUTS, average_based_on, run_clustering

        index = self.index_table()
        p = self.stages()
        # Points are persisted once (checkpointed) before medians and fits.
        pts = cl_ops.clustering_input(rank_ops.period_average(index, p.windows.average_first, p.windows.average_last))
        pts = pts.checkpoint(eager=True)
        out = run_clustering(p, pts=pts, spec=self.kmeans)
        self.publish(cl_ops.seed_costs_frame(self.spark, out.fits), "kmeans_seed_costs")
        self.publish(out.labels, "cluster_summary")
        cuts = cls_ops.thresholds_frame(self.spark, out.cuts, average_based_on(p))
        self.publish(cuts.where(F.col("threshold_name").isin(list(AVERAGE_CUTS))), "median_thresholds_average")
        self.publish(out.area_clusters, "area_clusters")
        return self.read("area_clusters")

    def cluster_table(self) -> DataFrame:
        return self.read("area_clusters") if self.committed("area_clusters") else self.clusters()

    # -- reports -------------------------------------------------------------

    def priorities(self) -> DataFrame:
        """Priority class of every sample area, from its quadrant and how lasting its risk gap is."""
        from panelworks.plans.clusters import priority_rows

        self.publish(priority_rows(self.stages()), "priority_map")
        return self.read("priority_map")

    def ranking_as_of(self, instant: dt.datetime) -> DataFrame:
        """The snapshot ranking from what had been delivered before ``instant``, beside today's."""
        then, now = IndexStages(self.tables.delivered_before(instant)), self.stages()
        self.publish(rank_ops.compare_rankings(then.snapshot(), now.snapshot()), "ranking_as_of_date")
        return self.read("ranking_as_of_date")

    def backfill(self) -> DataFrame:
        """The panel with holes of the feed filled from API responses; the cells not from the feed as an audit table."""
        t = self.tables
        rows = panel_ops.backfill(self.stages().clean, api.ingest_api_responses(t.api_responses, t.areas, t.indicators))
        self.publish(rows, "backfilled_panel")
        filled = self.read("backfilled_panel")
        self.publish(filled.where(F.col("value_origin").isin("api", "ffill")), "backfill_audit")
        return filled

    # -- export and external tables -----------------------------------------

    def export(self) -> DataFrame:
        """Each published table as delimited text, with and without a header, checked by read-back."""
        sources = {
            "core_long": delimited.core_long_export(self.clean_panel()),
            "area_year_index": self.index_table(),
            "area_clusters": self.cluster_table(),
        }
        rows = []
        for name, df in sources.items():
            expected = delimited.fingerprint(df)
            for header in (True, False):
                folder = f"export_{name}" + ("" if header else "_noheader")
                path = delimited.write_delimited(df, self.out_root, folder, header)
                back = delimited.read_delimited(self.spark, path, delimited.EXPORT_SCHEMAS[name], header)
                got = delimited.fingerprint(back)
                if got != expected:
                    raise RuntimeError(f"export of {name} (header={header}) does not read back unchanged")
                rows.append((name, header, got[0]))
        result = self.spark.createDataFrame(rows, "table_name string, with_header boolean, data_rows bigint")
        self.publish(result, "export_manifest")
        return self.read("export_manifest")

    def export_path(self, name: str, header: bool) -> str:
        if not self.committed("export_manifest"):
            self.export()
        folder = f"export_{name}" + ("" if header else "_noheader")
        return store.committed_path(self.spark, self.out_root, folder)

    def register(self, database: str = "panel_db") -> DataFrame:
        """External delimited-text tables over the headerless exports, in ``database``."""
        paths = {name: self.export_path(name, header=False) for name in EXPORT_TABLES}
        listing = create_external_tables(self.spark, database, paths, f"{self.out_root}/{database}.db")
        self.publish(listing, "external_tables")
        return listing

    def registered(self, database: str = "panel_db") -> bool:
        """Whether this output root's tables were registered and the session's catalog still has them."""
        names = [f"{database}.{name}" for name in EXPORT_TABLES]
        return self.committed("external_tables") and all(map(self.spark.catalog.tableExists, names))

    # -- profiles ------------------------------------------------------------

    def profiles(self, year: int | None = None) -> DataFrame:
        """Keyed profile cells of one year, stored clustered and sorted by key."""
        p = self.stages()
        cells = prof_ops.profile_cells(self.index_table(), year or p.windows.snapshot_year)
        self.publish(prof_ops.clustered_by_key(cells), "profile_cells")
        return self.read("profile_cells")

    def profile_table(self) -> DataFrame:
        return self.read("profile_cells") if self.committed("profile_cells") else self.profiles()

    # -- validation ----------------------------------------------------------

    def recompute_and_reconcile(self) -> DataFrame:
        """Recompute the index from the exported cleaned panel and reconcile it with the exported index."""
        core = delimited.read_delimited(
            self.spark, self.export_path("core_long", False), delimited.CORE_LONG_SCHEMA, header=False
        )
        left = delimited.read_delimited(
            self.spark, self.export_path("area_year_index", False), delimited.AREA_YEAR_INDEX_SCHEMA, header=False
        )
        clean = with_short_names(core.withColumnRenamed("value", "value_cleaned"), self.tables.indicators)
        right = rec_ops.recomputed_index(clean)
        result = rec_ops.reconcile_summary(left, right, ["area_code", "year"], list(INDEX_COLUMNS))
        self.publish(result, "index_reconciliation")
        return self.read("index_reconciliation")

    def row_counts(self) -> DataFrame:
        tables = {"core_long": self.clean_panel(), "area_year_index": self.index_table(), "area_clusters": self.cluster_table()}
        return rec_ops.table_row_counts(tables)

    # -- everything ----------------------------------------------------------

    def refresh_all(self, stop_after: str | None = None) -> DataFrame:
        """Run every job in order, skipping those already complete; returns the published row counts.

        ``stop_after`` ends the run after the named step (used to exercise a restart).
        """
        steps: list[tuple[str, str | None, Callable[[], object]]] = [
            ("ingest_api_responses", "api_observations", self.ingest_api),
            ("read_landed_csv_header", "landed_header_rows", lambda: self.read_landed(True)),
            ("read_landed_csv_declared", "landed_noheader_rows", lambda: self.read_landed(False)),
            ("build_clean_panel", "core_long", self.audit),
            ("area_year_index", "area_year_index", self.index),
            ("snapshot_report", "quadrant_matrix", self.snapshot),
            ("area_clusters", "area_clusters", self.clusters),
            ("export_tool_tables", "export_manifest", self.export),
            ("register_external_tables", None, self.register),
            ("load_keyed_profiles", "profile_cells", self.profiles),
        ]
        for name, final_table, run in steps:
            if not (self.registered() if final_table is None else self.committed(final_table)):
                run()
            if name == stop_after:
                return self.committed_row_counts()
        return self.row_counts()

    def committed_row_counts(self) -> DataFrame:
        """Row counts of the published tables that are committed so far."""
        tables = {name: self.read(name) for name in EXPORT_TABLES if self.committed(name)}
        if not tables:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        return rec_ops.table_row_counts(tables)


def jobs_for(spark: SparkSession, folder: str, out_root: str | None = None) -> PanelJobs:
    """Jobs of ``folder`` publishing under ``out_root`` (a fresh folder under the work root by default)."""
    return PanelJobs(spark, folder, out_root or fresh_dir(spark, "outputs"))


def with_short_names(clean: DataFrame, indicators: DataFrame) -> DataFrame:
    """Attach the formula variable name to a cleaned panel read back from storage."""
    if "short_name" in clean.columns:
        return clean
    return lookup(indicators, "indicator_code", "short_name", clean)


def cardinality_checks(p: IndexStages) -> DataFrame:
    """Row counts of the raw grid rows, grid, panel and cleaned panel against the dimension products."""
    t = p.tables
    sizes = t.areas.agg(F.count(F.lit(1)).alias("_areas")).crossJoin(
        t.indicators.agg(
            F.count(F.lit(1)).alias("_indicators"), F.count_if(F.col("short_name").isNotNull()).alias("_index_indicators")
        )
    )
    counts = (
        p.feed_counts
        .crossJoin(p.grid.agg(F.count(F.lit(1)).alias("_grid")))
        .crossJoin(p.panel.agg(F.count(F.lit(1)).alias("_panel")))
        .crossJoin(p.clean.agg(F.count(F.lit(1)).alias("_core")))
        .crossJoin(sizes)
    )
    grid_cells = F.col("_areas") * F.col("_indicators") * F.lit(p.grid_spec.years)
    window_years = p.windows.analysis_last - p.windows.analysis_first + 1
    core_cells = F.col("_areas") * F.col("_index_indicators") * F.lit(window_years)
    checks = F.array(
        F.struct(F.lit("raw_in_grid").alias("check_name"), (F.col("raw_rows") - F.col("orphan_rows")).alias("actual_rows"), grid_cells.alias("expected_rows")),
        F.struct(F.lit("grid").alias("check_name"), F.col("_grid").alias("actual_rows"), grid_cells.alias("expected_rows")),
        F.struct(F.lit("panel").alias("check_name"), F.col("_panel").alias("actual_rows"), grid_cells.alias("expected_rows")),
        F.struct(F.lit("core").alias("check_name"), F.col("_core").alias("actual_rows"), core_cells.alias("expected_rows")),
    )
    rows = counts.select(F.explode(checks).alias("_c")).select("_c.*")
    return rows.select(
        "check_name",
        F.col("actual_rows").cast("long").alias("actual_rows"),
        F.col("expected_rows").cast("long").alias("expected_rows"),
        (F.col("actual_rows") == F.col("expected_rows")).alias("matches"),
    )


def summary_row(p: IndexStages, run_id: str = "run", clean: DataFrame | None = None) -> DataFrame:
    """One metrics row of an audit run: one aggregate each over the feed, the panel and the cleaned panel."""
    t = p.tables
    w = p.windows
    clean = p.clean if clean is None else clean

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    missing, late = F.col("value").isNull(), F.col("year") == p.grid_spec.last_year
    parts = [
        one(t.areas, "area_count"),
        one(t.indicators, "indicator_count"),
        p.feed_counts,
        one(api.failed_requests(t.api_responses, t.areas, t.indicators), "failed_requests"),
        p.panel.agg(
            F.count(F.lit(1)).alias("panel_rows"),
            F.count_if(missing & F.col("year").between(w.analysis_first, w.analysis_last)).alias("missing_in_window"),
            F.avg(F.when(late, (~missing).cast("int"))).alias("late_year_coverage_rate"),
        ),
        clean.agg(
            F.count(F.lit(1)).alias("core_rows"),
            F.count_if("was_imputed").alias("imputed_cells"),
            F.count_if(F.col("value_cleaned").isNull()).alias("residual_missing_cells"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out.select(
        F.lit(run_id).alias("run_id"), "area_count", "indicator_count", "raw_rows", "orphan_rows", "duplicate_key_rows",
        "failed_requests", "panel_rows", "core_rows", "missing_in_window", "imputed_cells", "residual_missing_cells",
        "late_year_coverage_rate",
    )


def create_external_tables(spark: SparkSession, database: str, paths: dict[str, str], location: str) -> DataFrame:
    """Create ``database`` if absent and (re)create one external delimited-text table per path.

    Dropping an external table leaves its files; registering twice gives the
    same listing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({delimited.EXPORT_SCHEMAS[name]}) USING csv "
            f"OPTIONS (header 'false', sep ',', quote '\"', escape '\"') LOCATION '{path}'"
        )
    listing = spark.sql(f"SHOW TABLES IN `{database}`")
    return listing.where(~F.col("isTemporary")).select(F.col("namespace").alias("database"), F.col("tableName").alias("table_name"))

