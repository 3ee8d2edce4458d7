"""Wide table, min-max scaling and the composite indices.

The scaling bounds are one global aggregate over the wide table (all eight
variables in one pass).  Its single row is broadcast back to the wide rows,
so every row is scaled with the same bounds, the plan stays lazy and the
wide table is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.spec import DEFAULT_INDEX, INDEX_COLUMNS, VARIABLES, IndexSpec

WIDE_KEYS = ["area_code", "area_name", "is_benchmark", "year"]


def pivot_wide(clean: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """One row per area and year with one column per variable (``value_cleaned``).

    ``clean`` carries ``short_name``.  Only non-null values take part, so an
    area-year whose variables are all missing has no row.  The variable list
    is explicit, so no extra job discovers the pivot values.
    """
    present = clean.where(F.col("value_cleaned").isNotNull() & F.col("short_name").isin(list(variables)))
    aggs = [F.max(F.when(F.col("short_name") == v, F.col("value_cleaned"))).alias(v) for v in variables]
    # Name and flag depend on the area alone; as grouping keys they keep the
    # aggregation hash-based (a string aggregate would force a sort).
    wide = present.groupBy("area_code", "area_name", "is_benchmark", "year").agg(*aggs)
    return wide.select(*WIDE_KEYS, *variables)


def bounds_row(wide: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """One row: ``min_<v>`` and ``max_<v>`` of every variable over all rows, in a single aggregate."""
    aggs = [F.min(v).alias(f"min_{v}") for v in variables] + [F.max(v).alias(f"max_{v}") for v in variables]
    return wide.agg(*aggs)


def scaled(column: str) -> Column:
    """``(v - min) / (max - min)``; NULL when the variable is constant or has no value."""
    lo, hi = F.col(f"min_{column}"), F.col(f"max_{column}")
    return F.when(hi > lo, (F.col(column) - lo) / (hi - lo))


def minmax_normalize(wide: DataFrame, variables: tuple[str, ...] = VARIABLES, bounds: DataFrame | None = None) -> DataFrame:
    """Add ``<v>_n`` for each variable, with bounds pooled over every row of ``wide``.

    The bounds are a global aggregate, so exactly one row: it is broadcast
    and joined to every row without a shuffle of ``wide``.  Spark reuses the
    exchange that built ``wide`` for both branches.
    """
    bounds = bounds if bounds is not None else bounds_row(wide, variables)
    joined = wide.crossJoin(F.broadcast(bounds))
    return joined.select(*wide.columns, *[scaled(v).alias(f"{v}_n") for v in variables])


def variable_bounds(bounds: DataFrame) -> DataFrame:
    """The fitted scaling bounds as one row per variable."""
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(f"min_{v}").cast("double").alias("min_value"),
                F.col(f"max_{v}").cast("double").alias("max_value"),
            )
            for v in VARIABLES
        ]
    )
    return bounds.select(F.explode(rows).alias("_r")).select("_r.*")


def normalization_metadata(bounds: DataFrame, indicators: DataFrame, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """Per variable: fitted bounds, method, direction note and the index it feeds."""
    use = F.create_map(*[F.lit(x) for pair in spec.index_use for x in pair])
    notes = indicators.where(F.col("short_name").isNotNull()).select(
        F.col("short_name").alias("variable"), "direction"
    )
    out = variable_bounds(bounds).join(notes, "variable", "left")
    return out.select(
        "variable", "min_value", "max_value", F.lit("min-max").alias("normalization"), "direction",
        use[F.col("variable")].alias("index_use"),
    )


def _weighted_sum(terms: list[tuple[float, Column]]) -> Column:
    total = None
    for weight, col in terms:
        term = F.lit(weight) * col
        total = term if total is None else total + term
    return total


def index_columns(spec: IndexSpec = DEFAULT_INDEX, scaled_value: Callable[[str], Column] = lambda v: F.col(f"{v}_n")) -> dict[str, Column]:
    """The vulnerability, readiness and risk-gap indices by name, from the scaled value of each variable.

    Terms are added in the written order; one missing input makes the index
    missing and weights are never rescaled.
    """
    evi = _weighted_sum([(w, scaled_value(v)) for v, w in spec.evi_weights])
    members = [scaled_value(v) for v in spec.dri_members]
    total = members[0]
    for m in members[1:]:
        total = total + m
    dri = total / F.lit(float(len(members)))
    blends = {b.name: F.lit(b.base_weight) * evi + F.lit(b.extra_weight) * scaled_value(spec.blend_extra) for b in spec.blends}
    gaps = {b.gap_name: blends[b.name] - dri for b in spec.blends}
    return {"evi_main": evi, **blends, "dri": dri, "risk_gap": evi - dri, **gaps}


def weighted_index(scaled_wide: DataFrame, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """Add all indices in one projection."""
    return scaled_wide.select(*scaled_wide.columns, *[c.alias(n) for n, c in index_columns(spec).items()])


def index_contributions(indexed: DataFrame, spec: IndexSpec = DEFAULT_INDEX) -> DataFrame:
    """What every variable adds to its index, per area and year, and its share of that index.

    The contributions of an index add up to it.  A share is NULL where the
    index is NULL or 0.
    """
    terms = [(v, "evi_main", w) for v, w in spec.evi_weights]
    terms += [(v, "dri", 1 / len(spec.dri_members)) for v in spec.dri_members]
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.lit(name).alias("index_name"),
                (F.lit(weight) * F.col(f"{v}_n")).alias("contribution"),
                F.col(name).alias("_total"),
            )
            for v, name, weight in terms
        ]
    )
    out = indexed.select("area_code", "year", F.explode(rows).alias("_r")).select("area_code", "year", "_r.*")
    share = F.when(F.col("_total") != 0, F.col("contribution") / F.col("_total"))
    return out.withColumn("share", share).drop("_total")


def index_table(indexed: DataFrame) -> DataFrame:
    """The published index columns of an indexed wide table."""
    return indexed.select("area_code", "area_name", "is_benchmark", "year", *INDEX_COLUMNS)


def _unpivot_stats(frame: DataFrame, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count_if(F.col(c).isNull()).alias(f"{c}__miss")]
    one = frame.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("variable"),
                F.col(f"{c}__min").cast("double").alias("min"),
                F.col(f"{c}__max").cast("double").alias("max"),
                F.col(f"{c}__miss").cast("long").alias("missing"),
            )
            for c in columns
        ]
    )
    return one.select(F.explode(rows).alias("_r")).select("_r.*")


def column_ranges(indexed: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """Minimum, maximum and missing count of every scaled variable and index column, in one pass."""
    return _unpivot_stats(indexed, [f"{v}_n" for v in variables] + list(INDEX_COLUMNS))


def null_counts(frame: DataFrame) -> DataFrame:
    """Missing values of every column, in one pass."""
    one = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in frame.columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in frame.columns]
    )
    return one.select(F.explode(rows).alias("_r")).select("_r.*")


def top_k(scaled_wide: DataFrame, variable: str, k: int = 15) -> DataFrame:
    """The k area-years with the highest raw value, with the scaled value beside it.

    ``orderBy().limit()`` plans a distributed top-k: every partition keeps
    its own k best rows and only those are merged.
    """
    best = (
        scaled_wide.where(F.col(variable).isNotNull())
        .orderBy(F.col(variable).desc(), F.col("area_code").asc(), F.col("year").asc())
        .limit(k)
        .select("area_code", "area_name", "year", variable, f"{variable}_n")
    )
    # The limited frame holds at most k rows, so numbering it in one window is cheap.
    order = Window.orderBy(F.col(variable).desc(), F.col("area_code").asc(), F.col("year").asc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), *best.columns)
