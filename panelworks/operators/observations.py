"""Operators on the raw observation feed.

The feed is dirty: exact repeats, revised re-deliveries of a cell, codes that
match no dimension row, years outside the grid, late rows and missing values
written in several ways.  These operators parse, screen and resolve it.

Scale notes.  The feed is the largest table and one area may hold a large
share of it (an area re-sent in every release).  Resolution to one current
value per cell is therefore a ``groupBy`` with map-side partial aggregation,
so repeats of a hot area collapse before the shuffle; no window ever holds a
key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.dimensions import keep_members, lookup
from panelworks.functions.values import parse_decimal
from panelworks.spec import DEFAULT_GRID, DEFAULT_WINDOWS, GridSpec, PanelWindows

CELL_KEYS = ["area_code", "indicator_code", "year"]
OBSERVATION_COLUMNS = ["area_code", "indicator_code", "year", "value", "source", "release_id", "reported_at"]


def coerce_values(obs: DataFrame) -> DataFrame:
    """Every delivered row with its value parsed to a double and a missing flag."""
    num = parse_decimal(F.col("value"))
    return obs.select(
        "area_code",
        "indicator_code",
        "year",
        "value",
        "reported_at",
        num.alias("value_num"),
        num.isNull().alias("is_missing"),
    )


def map_indicator_codes(obs: DataFrame, indicators: DataFrame) -> DataFrame:
    """Attach the formula variable name (``short_name``) by exact indicator code."""
    mapped = lookup(indicators, "indicator_code", "short_name", obs)
    return mapped.select("area_code", "indicator_code", "year", "value", "reported_at", "short_name")


def duplicate_rows(obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every row whose cell key occurs in two or more rows, with the key's row count.

    Key counts come from a partially aggregated ``groupBy``; the repeated keys
    are joined back, so a hot key never sits whole in one window partition
    (adaptive execution splits a skewed join partition).
    """
    keys = keys or CELL_KEYS
    counts = obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows")).where(F.col("key_rows") > 1)
    return obs.join(counts, keys, "inner").select(*OBSERVATION_COLUMNS, "key_rows")


def _flag_known(obs: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``_known_area`` and ``_known_indicator`` flags by exact code match."""
    ind = indicators.select("indicator_code", F.lit(True).alias("_known_indicator")).distinct()
    obs = obs.join(ind, "indicator_code", "left")
    area = areas.select("area_code", F.lit(True).alias("_known_area"))
    return obs.join(area, "area_code", "left")


def orphan_observations(
    obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID
) -> DataFrame:
    """Rows that cannot enter the area x indicator x year grid, with the first failed check."""
    flagged = _flag_known(obs, areas, indicators)
    reason = (
        F.when(F.col("_known_area").isNull(), "unknown_area")
        .when(F.col("_known_indicator").isNull(), "unknown_indicator")
        .when(~F.col("year").between(grid.first_year, grid.last_year), "year_outside_grid")
    )
    return flagged.select(*OBSERVATION_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_counts(obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One row: ``raw_rows``, ``orphan_rows`` and ``duplicate_key_rows`` of the feed, in one pass over it.

    Deliveries are counted per cell first, so codes are looked up once per
    cell and a cell sent in every release reaches the shuffle as one row a task.
    """
    cells = _flag_known(obs.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("_n")), areas, indicators)
    in_grid = F.col("_known_area").isNotNull() & F.col("_known_indicator").isNotNull() & F.col("year").between(grid.first_year, grid.last_year)
    sums = {
        "raw_rows": F.col("_n"),
        "orphan_rows": F.when(~in_grid, F.col("_n")),
        "duplicate_key_rows": F.when(F.col("_n") > 1, F.col("_n")),
    }
    return cells.agg(*[F.coalesce(F.sum(rows), F.lit(0)).alias(name) for name, rows in sums.items()])


def latest_delivery(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the delivery that wins: latest ``reported_at``, then greatest
    ``release_id``, then greatest value text (NULL lowest).

    ``max`` over a struct compares its fields in order, which is exactly that
    rule; it is associative, so partial aggregation applies and re-applying
    rows changes nothing.
    """
    keys = keys or CELL_KEYS
    winner = F.max(F.struct("reported_at", "release_id", "value", "source")).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(
        *keys,
        F.col("_w.value").alias("value"),
        F.col("_w.source").alias("source"),
        F.col("_w.release_id").alias("release_id"),
        F.col("_w.reported_at").alias("reported_at"),
    )


def screen_for_grid(obs: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Rows with a known indicator code and a grid year (the area check comes later)."""
    in_grid = obs.where(F.col("year").between(grid.first_year, grid.last_year))
    return keep_members(in_grid, "indicator_code", indicators, "indicator_code")


def current_observations(
    obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID
) -> DataFrame:
    """One current value per (area, indicator, grid year), text parsed to a double.

    Filters that need no join (year range, indicator codes) run before the
    aggregation and reach the Parquet scan; the area check runs after it, on
    one row per cell instead of one per delivery.
    """
    winners = latest_delivery(screen_for_grid(obs, indicators, grid))
    known = winners.join(areas.select("area_code"), "area_code", "left_semi")
    return known.select(
        "area_code",
        "indicator_code",
        "year",
        parse_decimal(F.col("value")).alias("value"),
        "source",
        "release_id",
        "reported_at",
    )


WINNER_FIELDS = ("reported_at", "release_id", "value", "source")


def series_winners(obs: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One row per delivered (area, indicator) series with the winning delivery of every grid year.

    ``winners`` is an array with one slot per grid year (NULL where nothing
    was delivered), each slot the ``max`` of ``struct(reported_at,
    release_id, value, source)`` over that cell's deliveries.  Grouping by
    the series key rather than the cell key means the panel built from it is
    already partitioned by series: the grid joins it on that key and forward
    filling needs no further shuffle.  Every slot is a partial aggregate, so
    repeats collapse map-side before the shuffle.
    """
    rows = screen_for_grid(obs, indicators, grid)
    winner = F.struct(*WINNER_FIELDS)
    years = range(grid.first_year, grid.last_year + 1)
    slots = [F.max(F.when(F.col("year") == y, winner)).alias(f"_y{y}") for y in years]
    per_series = rows.groupBy("area_code", "indicator_code").agg(*slots)
    return per_series.select("area_code", "indicator_code", F.array(*[F.col(f"_y{y}") for y in years]).alias("winners"))


def current_from_series(series: DataFrame, areas: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Current values (one row per delivered cell of a known area) from ``series_winners``."""
    known = series.join(areas.select("area_code"), "area_code", "left_semi")
    cells = known.select("area_code", "indicator_code", F.posexplode("winners").alias("_pos", "_w"))
    cells = cells.where(F.col("_w").isNotNull())
    return cells.select(
        "area_code",
        "indicator_code",
        (F.col("_pos") + F.lit(grid.first_year)).cast("int").alias("year"),
        parse_decimal(F.col("_w.value")).alias("value"),
        F.col("_w.source").alias("source"),
        F.col("_w.release_id").alias("release_id"),
        F.col("_w.reported_at").alias("reported_at"),
    )


def revision_audit(
    obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID
) -> DataFrame:
    """Cells delivered more than once: how often, over how many releases, and how far the value moved."""
    rows = obs.withColumn("_num", parse_decimal(F.col("value")))
    rows = screen_for_grid(rows, indicators, grid)
    per_cell = rows.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        # A cell's deliveries are few, so small per-cell sets replace two
        # distinct aggregates (which would make Spark expand every row).
        F.size(F.collect_set("release_id")).cast("long").alias("distinct_releases"),
        F.size(F.collect_set("_num")).cast("long").alias("distinct_values"),
        (F.max("_num") - F.min("_num")).alias("value_spread"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        F.max(F.struct("reported_at", "release_id", "value")).alias("_w"),
    )
    repeated = per_cell.where(F.col("delivered_rows") >= 2)
    repeated = repeated.join(areas.select("area_code"), "area_code", "left_semi")
    return repeated.select(
        *CELL_KEYS,
        "delivered_rows",
        "distinct_releases",
        "distinct_values",
        "value_spread",
        "first_reported_at",
        "last_reported_at",
        parse_decimal(F.col("_w.value")).alias("current_value"),
    )


def distinct_domains(obs: DataFrame) -> DataFrame:
    """Distinct years, area codes and indicator codes of the feed, as delivered.

    One scan: each row is expanded into its three (domain, value) pairs and a
    single partially aggregated ``distinct`` follows.
    """
    pairs = F.array(
        F.struct(F.lit("year").alias("domain"), F.col("year").cast("string").alias("value")),
        F.struct(F.lit("area_code").alias("domain"), F.col("area_code").alias("value")),
        F.struct(F.lit("indicator_code").alias("domain"), F.col("indicator_code").alias("value")),
    )
    return obs.select(F.explode(pairs).alias("_p")).select("_p.domain", "_p.value").distinct()


def late_arrivals(obs: DataFrame, min_delay_days: int = 14) -> DataFrame:
    """Rows delivered ``min_delay_days`` or more after their release day, per release and area.

    A release's day is the earliest UTC date among its rows, whatever the
    session's time zone.
    """
    day = 86_400_000_000
    rows = obs.select("release_id", "area_code", F.unix_micros("reported_at").alias("_at"))
    starts = rows.groupBy("release_id").agg((F.floor(F.min("_at") / day) * day).alias("_start"))
    delay = F.floor((F.col("_at") - F.col("_start")) / day)
    late = rows.join(starts, "release_id").withColumn("_delay", delay).where(F.col("_delay") >= min_delay_days)
    return late.groupBy("release_id", "area_code").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_delay").cast("int").alias("max_delay_days")
    )


def implausible_values(
    current: DataFrame, indicators: DataFrame, variable_bounds: DataFrame, windows: PanelWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Current values that their unit rules out, and whether one of them sets a scaling bound.

    No unit allows negative values, and a percentage ends at 100.
    """
    reason = F.when(F.col("value") < 0, "negative").when((F.col("unit") == "percent") & (F.col("value") > 100), "above_100")
    units = indicators.select("indicator_code", "unit", F.col("short_name").alias("variable"))
    rows = current.join(units, "indicator_code").withColumn("reason", reason).where(F.col("reason").isNotNull())
    in_window = F.col("year").between(windows.analysis_first, windows.analysis_last)
    at_bound = (F.col("value") == F.col("min_value")) | (F.col("value") == F.col("max_value"))
    return rows.join(variable_bounds, "variable", "left").select(
        "area_code", "indicator_code", "year", "value", "unit", "release_id", "reason",
        F.coalesce(in_window & at_bound, F.lit(False)).alias("sets_bound"),
    )


def source_agreement(obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """How far the values of two delivering channels lie apart, per indicator, over the cells that both report.

    Each channel's deliveries are resolved on their own.  A cell then holds one
    value per channel, and its few channels are paired within the row.
    """
    rows = screen_for_grid(obs.where(F.col("source").isNotNull()), indicators, grid)
    resolved = rows.groupBy(*CELL_KEYS, "source").agg(F.max(F.struct("reported_at", "release_id", "value")).alias("_w"))
    resolved = resolved.join(areas.select("area_code"), "area_code", "left_semi").withColumn("number", parse_decimal(F.col("_w.value")))
    cells = resolved.where(F.col("number").isNotNull()).groupBy(*CELL_KEYS).agg(F.collect_list(F.struct("source", "number")).alias("_own"))

    def pairs_of(a: Column) -> Column:
        later = F.filter("_own", lambda b: b["source"] > a["source"])
        return F.transform(later, lambda b: F.struct(
            a["source"].alias("source_a"), b["source"].alias("source_b"), (a["number"] - b["number"]).alias("difference")))

    pairs = cells.select("indicator_code", F.explode(F.flatten(F.transform("_own", pairs_of))).alias("_p")).select("indicator_code", "_p.*")
    return pairs.groupBy("indicator_code", "source_a", "source_b").agg(
        F.count(F.lit(1)).alias("shared_cells"),
        F.count_if(F.col("difference") == 0).alias("equal_cells"),
        F.avg("difference").alias("mean_difference"),
        F.avg(F.abs("difference")).alias("mean_abs_difference"),
    )
