"""The lazy stages shared by the named queries and the jobs.

raw observations -> per-series winners -> dense panel -> forward-filled panel
-> wide table -> scaled variables -> indices.

The feed is resolved per series (area x indicator), so the dense panel is
joined and filled on the series key: the only shuffles between the raw
feed and the wide table are the series aggregation, the (small) grid side
of the series join and the dealing of the joined series by area.

Every stage is a lazy DataFrame.  The index table is the one stage that many
reports read several times (rankings, medians, quadrants, averages), so
``IndexStages.index`` is materialised once: written to the session's
checkpoint folder, which cuts the lineage back to the raw feed and survives
the loss of an executor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import index as idx_ops
from panelworks.operators import observations as obs_ops
from panelworks.operators import panel as panel_ops
from panelworks.session import checkpoint_dir
from panelworks.sources.tables import PanelTables, load_tables
from panelworks.spec import DEFAULT_GRID, DEFAULT_INDEX, DEFAULT_WINDOWS, GridSpec, IndexSpec, PanelWindows


@dataclass
class AuditStages:
    """Lazy stages of the audit flow over one panel folder."""

    tables: PanelTables
    grid_spec: GridSpec = DEFAULT_GRID
    windows: PanelWindows = DEFAULT_WINDOWS
    index_spec: IndexSpec = DEFAULT_INDEX

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def series(self) -> DataFrame:
        """Winning delivery per grid year of every delivered (area, indicator) series."""
        t = self.tables
        return obs_ops.series_winners(t.observations, t.indicators, self.grid_spec)

    @cached_property
    def current(self) -> DataFrame:
        return obs_ops.current_from_series(self.series, self.tables.areas, self.grid_spec)

    @cached_property
    def grid_with_names(self) -> DataFrame:
        t = self.tables
        return panel_ops.build_grid(
            t.areas, t.indicators, self.grid_spec.first_year, self.grid_spec.last_year, with_short_name=True
        )

    @cached_property
    def grid(self) -> DataFrame:
        return self.grid_with_names.select(*panel_ops.GRID_COLUMNS)

    @cached_property
    def panel_with_names(self) -> DataFrame:
        t = self.tables
        g = self.grid_spec
        return panel_ops.series_panel(t.areas, t.indicators, self.series, g.first_year, g.last_year, self.windows)

    @cached_property
    def panel(self) -> DataFrame:
        return self.panel_with_names.select(*panel_ops.PANEL_COLUMNS)

    @cached_property
    def clean_with_names(self) -> DataFrame:
        return panel_ops.fill_from_series(self.panel_with_names, self.windows)

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_with_names.select(*panel_ops.CLEAN_COLUMNS)

    @property
    def clean_by_area(self) -> DataFrame:
        """The forward-filled panel with all rows of an area in one partition, so that it is pivoted where it lies."""
        t = self.tables
        g = self.grid_spec
        panel = panel_ops.series_panel(t.areas, t.indicators, self.series, g.first_year, g.last_year, self.windows, by_area=True)
        return panel_ops.fill_from_series(panel, self.windows)

    @property
    def resolved(self) -> bool:
        """Whether a stage over the whole feed is in use already."""
        return "series" in self.__dict__ or "panel_with_names" in self.__dict__

    @cached_property
    def feed_counts(self) -> DataFrame:
        """One row with the delivered, orphaned and repeated rows of the feed."""
        t = self.tables
        return obs_ops.feed_counts(t.observations, t.areas, t.indicators, self.grid_spec)

    def materialize_panel(self) -> None:
        """Write the dense panel and the counts of the feed once to the checkpoint folder; later stages read them from there.

        Used by jobs that derive many tables from the panel, so the raw feed
        is resolved and counted once instead of once per table.  The panel is
        kept as one row per series, which its readers expand into years.
        """
        checkpoint_dir(self.spark)
        t, g = self.tables, self.grid_spec
        series = panel_ops.grid_series(t.areas, t.indicators, self.series, g.first_year, g.last_year, self.windows)
        self.__dict__["panel_with_names"] = panel_ops.series_cells(series.checkpoint(eager=True), g.first_year, g.last_year)
        self.__dict__["feed_counts"] = self.feed_counts.checkpoint(eager=True)
        for stale in ("panel", "clean_with_names", "clean"):
            self.__dict__.pop(stale, None)


def audit_stages(spark: SparkSession, folder: str, **specs) -> AuditStages:
    return AuditStages(load_tables(spark, folder), **specs)


@dataclass
class IndexStages(AuditStages):
    """The audit stages plus the wide table, scaling and indices.

    ``clean_source`` replaces the forward-filled panel computed from the raw
    feed, for example with a cleaned panel read back from an export.
    """

    clean_source: DataFrame | None = None

    @cached_property
    def clean_input(self) -> DataFrame:
        """The cleaned panel that the wide table is made from, dealt by area.

        It holds only index indicators and window years, so no other part of
        the feed is resolved for it (and ``source`` is NULL), unless other
        stages have resolved the whole feed already.
        """
        if self.clean_source is not None:
            return self.clean_source
        if self.resolved:
            return self.clean_with_names
        w = self.windows
        inputs = AuditStages(self.tables.index_part(), GridSpec(w.analysis_first, w.analysis_last), w, self.index_spec)
        return inputs.clean_by_area

    @cached_property
    def wide(self) -> DataFrame:
        return idx_ops.pivot_wide(self.clean_input)

    @cached_property
    def bounds(self) -> DataFrame:
        return idx_ops.bounds_row(self.wide)

    @cached_property
    def scaled(self) -> DataFrame:
        return idx_ops.minmax_normalize(self.wide, bounds=self.bounds)

    @cached_property
    def indexed(self) -> DataFrame:
        return idx_ops.weighted_index(self.scaled, self.index_spec)

    @cached_property
    def index(self) -> DataFrame:
        """The area-year index table, materialised once in the checkpoint folder."""
        checkpoint_dir(self.spark)
        return idx_ops.index_table(self.indexed).checkpoint(eager=True)

    def snapshot(self, index: DataFrame | None = None) -> DataFrame:
        src = self.index if index is None else index
        return src.where(F.col("year") == self.windows.snapshot_year)


def index_stages(spark: SparkSession, folder: str, **specs) -> IndexStages:
    return IndexStages(load_tables(spark, folder), **specs)
