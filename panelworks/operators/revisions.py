"""What the feed held at earlier times: first values, values as of past dates, and changes between releases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.values import parse_decimal
from panelworks.operators.index import index_columns, scaled
from panelworks.operators.observations import CELL_KEYS, WINNER_FIELDS, screen_for_grid
from panelworks.spec import DEFAULT_GRID, DEFAULT_INDEX, DEFAULT_WINDOWS, VARIABLES, GridSpec, IndexSpec, PanelWindows


def series_versions(obs: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Per delivered series, the ``winners`` and the ``firsts`` of every grid year, in one pass over the feed.

    The first value of a cell is the earliest delivered one that can be read.
    """
    delivery = F.struct(*WINNER_FIELDS)
    # Read every value once, not once for each year that it is compared with.
    rows = screen_for_grid(obs, indicators, grid).select(
        "area_code", "indicator_code", "year", delivery.alias("_any"), F.when(parse_decimal(F.col("value")).isNotNull(), delivery).alias("_readable"))
    years = range(grid.first_year, grid.last_year + 1)
    picked = [F.max(F.when(F.col("year") == y, F.col("_any"))).alias(f"_last{y}") for y in years]
    picked += [F.min(F.when(F.col("year") == y, F.col("_readable"))).alias(f"_first{y}") for y in years]
    return rows.groupBy("area_code", "indicator_code").agg(*picked).select(
        "area_code", "indicator_code", F.array(*[f"_last{y}" for y in years]).alias("winners"), F.array(*[f"_first{y}" for y in years]).alias("firsts"))


def revised_cells(versions: DataFrame, areas: DataFrame, grid: GridSpec = DEFAULT_GRID, windows: PanelWindows = DEFAULT_WINDOWS) -> DataFrame:
    """``(indicator_code, revised_cells)``: cells of the analysis window whose first and current values differ."""
    known = versions.join(areas.select("area_code"), "area_code", "left_semi")
    window = (windows.analysis_first - grid.first_year + 1, windows.analysis_last - windows.analysis_first + 1)
    pairs = F.explode(F.arrays_zip(F.slice("winners", *window).alias("now"), F.slice("firsts", *window).alias("first")))
    cells = known.select("indicator_code", pairs.alias("cell"))
    now, first = F.col("cell.now.value"), F.col("cell.first.value")
    same = now.eqNullSafe(first) | parse_decimal(now).eqNullSafe(parse_decimal(first))  # equal texts need not be read
    return cells.groupBy("indicator_code").agg(F.count_if(~same).alias("revised_cells"))


def revision_impact(
    wide: DataFrame, bounds: DataFrame, first_wide: DataFrame, first_bounds: DataFrame, spec: IndexSpec = DEFAULT_INDEX
) -> DataFrame:
    """How far the index of every variable moves when the variable's revisions alone are taken back.

    ``first_wide`` and ``first_bounds`` are the wide table and the scaling
    bounds of first values.  A variable is scaled on its own, so an index with
    one variable's first values needs no other part of a second computation.
    """
    def scaled_by(frame: DataFrame, limits: DataFrame, ending: str) -> DataFrame:
        rows = frame.crossJoin(F.broadcast(limits))  # one row
        return rows.select("area_code", "year", *[scaled(v).alias(v + ending) for v in VARIABLES])

    rows = scaled_by(wide, bounds, "_n").join(scaled_by(first_wide, first_bounds, "_first"), ["area_code", "year"])

    def index_of(name: str, replaced: str | None) -> Column:
        return index_columns(spec, lambda v: F.col(f"{v}_first" if v == replaced else f"{v}_n"))[name]

    moves = []
    for variable, name in impact_indices(spec).items():
        move = F.abs(index_of(name, None) - index_of(name, variable))
        moves.append(F.struct(F.lit(variable).alias("variable"), F.when(move < 1e-12, 0.0).otherwise(move).alias("move")))
    per_area = rows.select("area_code", F.explode(F.array(*moves)).alias("_m")).where("_m.move IS NOT NULL").groupBy("_m.variable", "area_code").agg(
        F.sum("_m.move").alias("total"), F.count("*").alias("n"), F.max("_m.move").alias("largest"))
    return per_area.groupBy("variable").agg(
        F.count_if(F.col("largest") > 0).alias("moved_areas"), (F.sum("total") / F.sum("n")).alias("mean_abs_move"), F.max("largest").alias("max_abs_move"))


def impact_indices(spec: IndexSpec = DEFAULT_INDEX) -> dict[str, str]:
    """The index by which a variable's revisions are judged: the first one that it enters, the strongest blend for the extra one."""
    own = dict.fromkeys(spec.dri_members, "dri") | dict.fromkeys([v for v, _ in spec.evi_weights], "evi_main")
    return {v: own.get(v, max(spec.blends, key=lambda b: b.extra_weight).name) for v in VARIABLES}


def _winners_by_instant(obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec) -> DataFrame:
    """``(*cell, since, value, release_id)``: what each grid cell held after every instant of delivery.

    Deliveries of one instant collapse to the winner before the rows are shuffled.
    """
    rows = screen_for_grid(obs, indicators, grid).groupBy(*CELL_KEYS, F.col("reported_at").alias("since")).agg(
        F.max(F.struct("release_id", "value")).alias("_w"))
    return rows.join(areas.select("area_code"), "area_code", "left_semi").select(
        *CELL_KEYS, "since", parse_decimal(F.col("_w.value")).alias("value"), F.col("_w.release_id").alias("release_id"))


def value_spans(obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every value that a grid cell ever had: ``(*cell, value, since, until, latest)``.

    It was current after ``since`` up to and including ``until`` (NULL for the
    last one); ``latest`` is the cell's value of today.
    """
    cell = Window.partitionBy(*CELL_KEYS).orderBy("since")
    return _winners_by_instant(obs, areas, indicators, grid).select(
        *CELL_KEYS, "value", "since", F.lead("since").over(cell).alias("until"),
        F.last("value").over(cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest"))


def value_history(obs: DataFrame, areas: DataFrame, indicators: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The longest spans of time in which the current value of a grid cell stayed the same.

    A value sent again unchanged begins no span; a missing value is a value of
    its own.  ``valid_to`` is NULL for the value of today.
    """
    cell = Window.partitionBy(*CELL_KEYS).orderBy("since")
    rows = _winners_by_instant(obs, areas, indicators, grid)
    before = F.lag(F.struct("value")).over(cell)
    begins = before.isNull() | ~before["value"].eqNullSafe(F.col("value"))
    return rows.withColumn("_begins", begins).where("_begins").select(
        *CELL_KEYS, "value", F.col("since").alias("valid_from"), F.lead("since").over(cell).alias("valid_to"), "release_id")


def values_as_of_dates(spans: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """Per instant, indicator and year: areas with a value, how many of these values were final, and their mean.

    Each span is matched with the instants within it, so the feed is resolved
    once for all of them.
    """
    dates = F.array(*[F.lit(t) for t in sorted(set(instants))])
    inside = F.filter(dates, lambda t: (t > F.col("since")) & (F.col("until").isNull() | (t <= F.col("until"))))
    return spans.withColumn("as_of", F.explode(inside)).groupBy("as_of", "indicator_code", "year").agg(
        F.count("value").alias("known_areas"), F.count_if(F.col("value") == F.col("latest")).alias("final_areas"), F.avg("value").alias("mean_value"))


def release_difference(obs: DataFrame) -> DataFrame:
    """Rows that each release repeats from the one before, adds to it or drops, every repeat counted.

    The rows of a cell count for their own release and as the past of the next
    one, so both sides of every comparison meet in one aggregate without a join
    of the releases.
    """
    counts = obs.groupBy("release_id", *CELL_KEYS).agg(F.count(F.lit(1)).alias("n"))
    # One row per release: the list grows with time, not with data.
    order = Window.orderBy("release_id")
    releases = obs.select("release_id").distinct().select(
        F.col("release_id").alias("own"), F.lag("release_id").over(order).alias("previous_release_id"), F.lead("release_id").over(order).alias("next"))
    sides = counts.join(releases, F.col("release_id") == F.col("own")).select(*CELL_KEYS, F.explode(F.array(
        F.struct(F.col("release_id"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next").alias("release_id"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))).alias("_s"))
    cells = sides.where("_s.release_id IS NOT NULL").groupBy("_s.release_id", *CELL_KEYS).agg(F.sum("_s.now").alias("now"), F.sum("_s.before").alias("before"))
    repeated = F.least("now", "before")
    sums = cells.groupBy("release_id").agg(
        F.sum("now").alias("delivered_rows"), F.sum(repeated).alias("repeated_rows"), F.sum(F.col("now") - repeated).alias("added_rows"),
        F.sum(F.col("before") - repeated).alias("dropped_rows"))
    return sums.join(releases, F.col("release_id") == F.col("own")).select(
        "release_id", "previous_release_id", "delivered_rows", "repeated_rows", "added_rows", "dropped_rows")


def release_summaries(obs: DataFrame, precision: int = 14) -> DataFrame:
    """One small summary per release of the areas that reported a value: a sketch that can be merged with others.

    Counts up to some thousands are exact; beyond them the error is below 1 % in two of three cases and 4 % practically always.
    """
    reported = F.when(parse_decimal(F.col("value")).isNotNull(), F.col("area_code"))
    return obs.groupBy("release_id").agg(F.hll_sketch_agg(reported, precision).alias("areas"))


def reporting_areas_by_period(summaries: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Areas that reported within each release and those just before it, from stored ``release_summaries`` alone."""
    placed = summaries.withColumn("place", F.row_number().over(Window.orderBy("release_id")))
    reached = placed.select("release_id", "areas", "place", F.explode(F.array(*map(F.lit, spans))).alias("span_releases"))
    reached = reached.withColumn("of", F.explode(F.expr("sequence(place, place + span_releases - 1)")))
    merged = reached.groupBy("of", "span_releases").agg(
        F.min("release_id").alias("first_release_id"), F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("reporting_areas"))
    return merged.join(placed.select(F.col("place").alias("of"), "release_id"), "of").select("release_id", "span_releases", "first_release_id", "reporting_areas")
