"""Trends that outliers barely move, and leaders under any weighting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def robust_trends(clean: DataFrame, variable_bounds: DataFrame) -> DataFrame:
    """Per series, the median of the slopes between all pairs of observed years, raw and scaled.

    A series has at most one value per year of the window, so its pairs are few
    and stay within one array.  Filled values take no part.
    """
    seen = F.when(F.col("value_original").isNotNull(), F.struct("year", F.col("value_original").alias("value")))
    series = clean.groupBy("area_code", "indicator_code", F.col("short_name").alias("variable")).agg(F.array_sort(F.collect_list(seen)).alias("seen"))
    pairs = ("array_sort(flatten(transform(seen, (a, i) -> transform(slice(seen, i + 2, size(seen)), "
             "b -> (b.value - a.value) / (b.year - a.year)))))")
    middle = "IF(size(slopes) = 0, NULL, (slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 2)"
    trends = series.withColumn("slopes", F.expr(pairs)).withColumn("slope", F.expr(middle))
    width = F.col("max_value") - F.col("min_value")
    return trends.join(variable_bounds, "variable", "left").select(
        "area_code", "indicator_code", "variable", F.size("seen").alias("observed_years"), "slope", F.when(width > 0, F.col("slope") / width).alias("scaled_slope"))


def upper_envelope(start: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines ``start + slope * w`` that are highest somewhere in 0 <= w <= 1: their numbers and the ends of their ranges.

    Of equal lines the first one is listed.
    """
    held: list[int] = []
    begins: list[float] = []
    for line in np.lexsort((-start, slope)):
        if held and slope[held[-1]] == slope[line]:
            continue
        while held:
            top = held[-1]
            meets = (start[top] - start[line]) / (slope[line] - slope[top])
            if meets > begins[-1]:
                break
            held.pop(), begins.pop()
        if not held:
            meets = 0.0
        if meets < 1:
            held.append(int(line)), begins.append(float(meets))
    return np.array(held, int), np.array(begins), np.append(begins[1:], 1.0)[: len(held)]


def possible_leaders(indexed: DataFrame, extra: str = "srv_emp_n", shortest: float = 1e-9) -> DataFrame:
    """Areas with the largest risk gap under some weight of ``extra``, per year, and the range of weights.

    An area's gap is a line over the weight.  Each task keeps the lines on its
    own upper envelope, and the few that are left of each year make up the
    envelope of all; areas are never compared in pairs.
    """
    lines = indexed.select("year", "area_code", "area_name", (F.col("evi_main") - F.col("dri")).alias("start"),
                           (F.col(extra) - F.col("evi_main")).alias("slope")).where("start IS NOT NULL AND slope IS NOT NULL")

    def leading(rows: pd.DataFrame) -> pd.DataFrame:
        chosen, begins, ends = upper_envelope(rows["start"].to_numpy(), rows["slope"].to_numpy())
        ranges = rows.iloc[chosen][["start", "slope"]].assign(from_weight=begins, to_weight=ends)
        return rows.merge(ranges, on=["start", "slope"])  # areas with equal lines share the range

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            kept = pd.concat([leading(own)[list(batch.columns)] for _, own in rows.groupby("year")] or [rows])
        if kept is not None:
            yield kept

    columns = "year int, area_code string, area_name string, start double, slope double"
    found = lines.mapInPandas(reduced, columns).groupBy("year").applyInPandas(leading, f"{columns}, from_weight double, to_weight double")
    return found.where(F.col("to_weight") - F.col("from_weight") > shortest).select(
        "year", "area_code", "area_name", "from_weight", "to_weight", (F.col("start") + F.col("slope") * F.col("from_weight")).alias("gap_from"),
        (F.col("start") + F.col("slope") * F.col("to_weight")).alias("gap_to"))
