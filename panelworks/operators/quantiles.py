"""Exact and approximate order statistics.

Spark's exact ``median``/``percentile`` keeps every distinct value of a group
in one aggregation buffer, so for a global median the whole column ends up in
one task.  The exact median here is a selection instead: the values are
numbered by the distributed ordering of ``ordering.with_positions`` and the
one or two middle positions are picked, so no task ever holds more than its
range of values.  The approximate versions use ``percentile_approx``, a
mergeable sketch with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.ordering import with_positions

# percentile_approx accuracy: the rank error is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def grouped_medians(df: DataFrame, groups: list[str], columns: dict[str, str]) -> DataFrame:
    """``(*groups, name, median)``: exact medians of the non-null values of each column within each group.

    The mean of the two middle values for an even count.  ``columns`` maps a
    name to its column; all columns are numbered in one ordering.  A column
    without values has no row.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(c).cast("double").alias("value")) for n, c in columns.items()])
    values = df.select(*groups, F.explode(pairs).alias("_p")).select(*groups, "_p.*").where(F.col("value").isNotNull())
    keys = [*groups, "name"]
    numbered = with_positions(values, [F.col("value").asc()], keys)
    sizes = numbered.groupBy(*keys).agg(F.max("position").alias("n"))
    middle = F.expr("position IN ((n + 1) div 2, n div 2 + 1)")
    return numbered.join(sizes, keys).where(middle).groupBy(*keys).agg(F.avg("value").alias("median"))


def exact_medians(df: DataFrame, columns: dict[str, str]) -> dict[str, float | None]:
    """Exact median of each column over all rows; None for a column without values."""
    rows = grouped_medians(df, [], columns).collect()
    return dict.fromkeys(columns) | {r["name"]: r["median"] for r in rows}


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_medians(df, {"median": column})["median"]


def approx_median(df: DataFrame, column: str, accuracy: int = APPROX_ACCURACY) -> float | None:
    """An input value whose rank is within ``n / accuracy`` of the middle; NULL without values."""
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias("m")).collect()[0]
    return row["m"]


def approx_quantiles_by(
    df: DataFrame, group: str, column: str, probabilities: list[float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per group, one input value per probability with a bounded rank error (weakly rising)."""
    present = df.where(F.col(column).isNotNull())
    sketch = present.groupBy(group).agg(
        F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy).alias("_qs")
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    pairs = F.arrays_zip(probs.alias("q"), F.col("_qs").alias("value"))
    return sketch.select(group, F.explode(pairs).alias("_p")).select(group, "_p.q", "_p.value")


# Groups whose estimate is below this are counted exactly (the sketch's
# relative error matters most on small counts).
EXACT_BELOW = 1_000


def approx_distinct_by(
    df: DataFrame, group: str, column: str, usable, name: str, rsd: float = 0.01
) -> DataFrame:
    """Per group, the distinct ``column`` values of usable rows.

    A HyperLogLog++ sketch (``approx_count_distinct``) estimates every group
    in one partially aggregated pass; groups estimated below
    ``EXACT_BELOW`` are then counted exactly, which only touches their rows.
    Groups without a usable row give 0.
    """
    estimate = df.groupBy(group).agg(
        F.approx_count_distinct(F.when(usable, F.col(column)), rsd).alias("_est")
    )
    small = estimate.where(F.col("_est") < EXACT_BELOW).select(group)
    exact = (
        df.where(usable)
        .join(small, group, "left_semi")
        .groupBy(group)
        .agg(F.count_distinct(column).alias("_exact"))
    )
    out = estimate.join(exact, group, "left")
    small_group = F.col("_est") < EXACT_BELOW
    value = F.when(small_group, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
    return out.select(group, value.cast("long").alias(name))
