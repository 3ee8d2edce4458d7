"""The dense panel: every area x indicator x year cell, then the forward-filled index panel.

The grid is built from the area dimension: each area row expands into its
indicator series (a join with the small indicator dimension) and each
series into its years (``sequence``), so the grid grows linearly with the
areas and is never materialised on the driver.  Current observations are
left-joined on the cell key, which turns every absent value into an explicit
missing cell.

Forward filling runs per series (area, indicator) over the analysis window.
A series holds one row per window year, so the window partitions are small
and bounded whatever the size of the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.dimensions import expand_by_dimension
from panelworks.functions.values import parse_decimals
from panelworks.operators.observations import CELL_KEYS
from panelworks.spec import DEFAULT_GRID, DEFAULT_WINDOWS, GridSpec, PanelWindows

GRID_COLUMNS = [
    "area_code",
    "area_name",
    "is_benchmark",
    "indicator_code",
    "indicator_name",
    "indicator_group",
    "year",
]
PANEL_COLUMNS = GRID_COLUMNS + ["value", "source", "is_missing"]
CLEAN_COLUMNS = GRID_COLUMNS + [
    "source",
    "value_original",
    "was_missing_originally",
    "value_cleaned",
    "was_imputed",
    "impute_method",
    "missing_position",
    "latest_year_in_series",
    "imputation_assumption",
]
FILL_ASSUMPTION = "previous available year is used as a conservative proxy"


def filter_period(df: DataFrame, first_year: int, last_year: int | None = None) -> DataFrame:
    """Rows of an inclusive range of years (one year when ``last_year`` is omitted); pushed to the scan."""
    last_year = first_year if last_year is None else last_year
    return df.where(F.col("year").between(first_year, last_year))


def select_members(df: DataFrame, column: str, members: list[str]) -> DataFrame:
    """Rows whose ``column`` is one of the listed values (exact match)."""
    return df.where(F.col(column).isin(list(members)))


def area_dimension(areas: DataFrame) -> DataFrame:
    """Area attributes with a NULL benchmark flag read as false."""
    return areas.select(
        "area_code",
        "area_name",
        F.coalesce(F.col("is_benchmark"), F.lit(False)).alias("is_benchmark"),
    )


def _series(areas: DataFrame, indicators: DataFrame, with_short_name: bool) -> DataFrame:
    extra = ["short_name"] if with_short_name else []
    columns = ["indicator_code", "indicator_name", "indicator_group", *extra]
    return expand_by_dimension(area_dimension(areas), indicators, columns)


def build_grid(
    areas: DataFrame,
    indicators: DataFrame,
    first_year: int = DEFAULT_GRID.first_year,
    last_year: int = DEFAULT_GRID.last_year,
    with_short_name: bool = False,
) -> DataFrame:
    """Every area x indicator x year cell of the declared dimensions."""
    series = _series(areas, indicators, with_short_name)
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    extra = ["short_name"] if with_short_name else []
    return series.select(*series.columns, years).select(*GRID_COLUMNS, *extra)


def series_values(series: DataFrame, first_year: int, last_year: int, windows: PanelWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Add ``_values`` (parsed value per grid year) and ``_filled`` (forward-filled within the analysis window).

    Both arrays are computed once per series, before the series are joined
    to the grid, so the per-year rows only index into them.
    ``_filled[i]`` is the last non-missing value from the window's first
    year up to year ``i`` (NULL outside the window).
    """
    before, after = windows.analysis_first - first_year, last_year - windows.analysis_last
    length = windows.analysis_last - windows.analysis_first + 1
    parsed = series.withColumn("_values", parse_decimals(F.col("winners")["value"]))

    # The last value up to a year is the first one that is there, read backwards from it.
    window = F.array(*[F.coalesce(*[F.get("_values", F.lit(before + j)) for j in range(i, -1, -1)]) for i in range(length)])
    missing = F.lit(None).cast("double")
    return parsed.withColumn("_filled", F.concat(F.array_repeat(missing, before), window, F.array_repeat(missing, after)))


def grid_series(
    areas: DataFrame,
    indicators: DataFrame,
    series: DataFrame,
    first_year: int = DEFAULT_GRID.first_year,
    last_year: int = DEFAULT_GRID.last_year,
    windows: PanelWindows = DEFAULT_WINDOWS,
    by_area: bool = False,
) -> DataFrame:
    """The dense panel as one row per grid series (area x indicator), its years in arrays.

    Each grid series is left-joined to its delivered series
    (``observations.series_winners``) on the series key.  ``by_area`` brings
    the series of an area together while they are one row each, so that
    grouping their years by area moves no cells.
    """
    prepared = series_values(series, first_year, last_year, windows).withColumn("_sources", F.col("winners")["source"]).drop("winners")
    joined = _series(areas, indicators, with_short_name=True).join(prepared, ["area_code", "indicator_code"], "left")
    return joined.repartition("area_code") if by_area else joined


def series_cells(series: DataFrame, first_year: int = DEFAULT_GRID.first_year, last_year: int = DEFAULT_GRID.last_year) -> DataFrame:
    """The cells of ``grid_series`` rows, one per year.

    Besides the panel columns every cell carries ``short_name`` and
    ``_cleaned``, its forward-filled value, which ``fill_from_series`` reads.
    """
    cells = series.select("*", F.posexplode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("_i", "year"))
    value = F.col("_values")[F.col("_i")]
    return cells.select(
        *GRID_COLUMNS[:6],
        "year",
        value.alias("value"),
        F.col("_sources")[F.col("_i")].alias("source"),
        value.isNull().alias("is_missing"),
        "short_name",
        F.col("_filled")[F.col("_i")].alias("_cleaned"),
    )


def series_panel(
    areas: DataFrame,
    indicators: DataFrame,
    series: DataFrame,
    first_year: int = DEFAULT_GRID.first_year,
    last_year: int = DEFAULT_GRID.last_year,
    windows: PanelWindows = DEFAULT_WINDOWS,
    by_area: bool = False,
) -> DataFrame:
    """The dense panel built from per-series winners (``observations.series_winners``), one row per cell."""
    return series_cells(grid_series(areas, indicators, series, first_year, last_year, windows, by_area), first_year, last_year)


def fill_from_series(panel: DataFrame, windows: PanelWindows = DEFAULT_WINDOWS) -> DataFrame:
    """The forward-filled window panel of the index indicators, from ``series_panel`` rows.

    The result equals ``clean_panel`` on the same cells; the carried values
    were computed per series by ``series_values``.
    """
    rows = panel.where(F.col("year").between(windows.analysis_first, windows.analysis_last))
    rows = rows.where(F.col("short_name").isNotNull())
    filled = rows.withColumn("value_original", F.col("value")).withColumn("value_cleaned", F.col("_cleaned"))
    out = imputation_provenance(filled, windows.analysis_last)
    return out.select(*CLEAN_COLUMNS, "short_name")


def complete_panel(grid: DataFrame, current: DataFrame) -> DataFrame:
    """Grid cells matched with their current observation; absent values become missing cells."""
    cur = current.select(*CELL_KEYS, "value", "source")
    extra = [c for c in grid.columns if c not in GRID_COLUMNS]
    joined = grid.join(cur, CELL_KEYS, "left")
    return joined.select(*GRID_COLUMNS, "value", "source", F.col("value").isNull().alias("is_missing"), *extra)


def forward_fill(panel: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Carry the last known value of each series forward over ``first_year..last_year``.

    Adds ``value_original`` and ``value_cleaned``.  The period filter comes
    first, so nothing is carried in from before the window.
    """
    window_rows = panel.where(F.col("year").between(first_year, last_year))
    series = Window.partitionBy("area_code", "indicator_code").orderBy("year")
    carried = F.last("value", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return window_rows.withColumn("value_original", F.col("value")).withColumn("value_cleaned", carried)


def imputation_provenance(filled: DataFrame, last_year: int) -> DataFrame:
    """Record how each cell of a filled panel came about.

    The grid is dense, so every series ends in the window's last year; that
    year is ``latest_year_in_series``.
    """
    missing = F.col("value_original").isNull()
    imputed = missing & F.col("value_cleaned").isNotNull()
    latest = F.lit(last_year)
    position = (
        F.when(~missing, "not_missing")
        .when(F.col("value_cleaned").isNull(), "missing_checked")
        .when(F.col("year") == latest, "end_of_series")
        .otherwise("middle_of_series")
    )
    return filled.select(
        *filled.columns,
        missing.alias("was_missing_originally"),
        imputed.alias("was_imputed"),
        F.when(imputed, "ffill").otherwise("none").alias("impute_method"),
        position.alias("missing_position"),
        latest.cast("int").alias("latest_year_in_series"),
        F.when(imputed, F.lit(FILL_ASSUMPTION)).otherwise("none").alias("imputation_assumption"),
    )


def clean_panel(panel: DataFrame, windows: PanelWindows = DEFAULT_WINDOWS, keep_short_name: bool = False) -> DataFrame:
    """The forward-filled analysis-window panel of the index indicators (those with a short name).

    ``panel`` must carry ``short_name`` (see ``build_grid(with_short_name=True)``).
    """
    index_cells = panel.where(F.col("short_name").isNotNull())
    filled = forward_fill(index_cells, windows.analysis_first, windows.analysis_last)
    out = imputation_provenance(filled, windows.analysis_last)
    extra = ["short_name"] if keep_short_name else []
    return out.select(*CLEAN_COLUMNS, *extra)


def refill(clean: DataFrame) -> DataFrame:
    """Forward-fill ``value_cleaned`` of a cleaned panel again (used to check idempotence)."""
    series = Window.partitionBy("area_code", "indicator_code").orderBy("year")
    carried = F.last("value_cleaned", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0))
    return clean.withColumn("value_cleaned", carried)


def forward_fill_backtest(clean: DataFrame, variable_bounds: DataFrame, longest: int = 9) -> DataFrame:
    """How far a value carried forward misses the value really observed, per variable and years carried.

    Every observed value is compared with the observed values of the same
    series up to ``longest`` years before it; filled values take no part.
    An error is the earlier value minus the later one.
    """
    series = Window.partitionBy("area_code", "indicator_code").orderBy("year")
    pairs = F.array(
        *[
            F.struct(
                F.lit(k).alias("years_carried"),
                (F.max("value_original").over(series.rangeBetween(-k, -k)) - F.col("value_original")).alias("error"),
            )
            for k in range(1, longest + 1)
        ]
    )
    compared = clean.select(F.col("short_name").alias("variable"), pairs.alias("_pairs"))
    errors = compared.select("variable", F.explode("_pairs").alias("_p")).select("variable", "_p.*")
    stats = (
        errors.where(F.col("error").isNotNull())
        .groupBy("variable", "years_carried")
        .agg(F.count("error").alias("pair_count"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"))
    )
    width = F.col("max_value") - F.col("min_value")
    return stats.join(variable_bounds, "variable", "left").select(
        *stats.columns, F.try_divide("mean_abs_error", width).alias("mean_scaled_error")
    )


def backfill(clean: DataFrame, api_rows: DataFrame) -> DataFrame:
    """Fill holes of the feed from API rows, then carry values forward, and say where each value came from.

    A feed value is never replaced.  ``value_origin`` is ``feed``, ``api``,
    ``ffill`` or ``none``.
    """
    keys = ["area_code", "indicator_code", "year"]
    landed = api_rows.groupBy(*keys).agg(F.max("value").alias("api_value"))
    cells = clean.select(*keys, F.col("value_original").alias("feed_value")).join(landed, keys, "left")
    series = Window.partitionBy("area_code", "indicator_code").orderBy("year")
    carried = F.last(F.coalesce("feed_value", "api_value"), ignorenulls=True).over(series)
    origin = (
        F.when(F.col("feed_value").isNotNull(), "feed")
        .when(F.col("api_value").isNotNull(), "api")
        .when(F.col("value_cleaned").isNotNull(), "ffill")
        .otherwise("none")
    )
    return cells.withColumn("value_cleaned", carried).withColumn("value_origin", origin)
