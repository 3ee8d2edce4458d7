"""Past values, trends and cluster counts against plain recomputations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.operators import observations, revisions, trends
from panelworks.plans import history
from panelworks.plans.stages import IndexStages, index_stages
from panelworks.sources.tables import load_tables


def test_revision_impact_equals_a_full_recomputation(spark, small_dir):
    found = {r.variable: r for r in history.revision_impact(spark, small_dir).collect()}
    assert len(found) == 8
    p = index_stages(spark, small_dir)
    t = p.tables
    now = {(r.area_code, r.year): r for r in p.index.collect()}
    kept = observations.screen_for_grid(t.observations, t.indicators).withColumn("number", observations.parse_decimal(F.col("value")))
    firsts = kept.where("number IS NOT NULL").groupBy(*observations.CELL_KEYS).agg(F.min(F.struct("reported_at", "release_id", "value")).alias("first"))
    for variable in ("ind_emp", "srv_emp", "broadband"):
        code = t.indicators.where(F.col("short_name") == variable).first().indicator_code
        # The feed with one row per cell: the variable's first values, the current ones of all others.
        rows = observations.latest_delivery(kept).join(firsts, observations.CELL_KEYS, "left")
        value = F.when(F.col("indicator_code") == code, F.col("first.value")).otherwise(F.col("value"))
        feed = rows.select(*observations.CELL_KEYS, value.alias("value"), "source", "release_id", "reported_at")
        altered = load_tables(spark, small_dir)
        altered.observations = feed
        then = {(r.area_code, r.year): r for r in IndexStages(altered).index.collect()}
        name = found[variable].index_name
        moves = {k: abs(now[k][name] - then[k][name]) for k in now.keys() & then.keys() if None not in (now[k][name], then[k][name])}
        moves = {k: m if m >= 1e-12 else 0.0 for k, m in moves.items()}
        assert found[variable].mean_abs_move == pytest.approx(np.mean(list(moves.values())))
        assert found[variable].max_abs_move == pytest.approx(max(moves.values()))
        assert found[variable].moved_areas == len({area for (area, _), m in moves.items() if m})
        assert found[variable].revised_cells > 0


def test_areas_of_merged_releases(spark, small_dir):
    summaries = history.reporting_areas_by_period(spark, small_dir).collect()
    feed = observations.coerce_values(index_stages(spark, small_dir).tables.observations.withColumn("reported_at", F.col("release_id")))
    reported = {}
    for release, area, missing in feed.select("reported_at", "area_code", "is_missing").distinct().collect():
        reported.setdefault(release, set()).update([] if missing else [area])
    order = sorted(reported)
    assert len(summaries) == 3 * len(order)
    for row in summaries:
        place = order.index(row.release_id)
        span = order[max(0, place + 1 - row.span_releases) : place + 1]
        exact = len(set().union(*[reported[r] for r in span]))
        assert row.first_release_id == span[0]
        assert row.reporting_areas == exact if exact < 100 else abs(row.reporting_areas - exact) <= 0.05 * exact


def test_summaries_of_many_areas_and_of_none(spark):
    rows = spark.range(60_000).selectExpr("concat('R', id % 2) AS release_id", "concat('A', id % 40000) AS area_code", "'1' AS value")
    rows = rows.unionByName(spark.createDataFrame([("R2", "A1", "..")], "release_id string, area_code string, value string"))
    found = {(r.release_id, r.span_releases): r.reporting_areas for r in
             revisions.reporting_areas_by_period(revisions.release_summaries(rows), (1, 3)).collect()}
    assert found["R2", 1] == 0
    assert found["R0", 1] == pytest.approx(20_000, rel=0.05) and found["R2", 3] == pytest.approx(40_000, rel=0.05)


def test_envelope_equals_a_scan_of_weights():
    random = np.random.default_rng(2)
    for size in (1, 2, 5, 60):
        start, slope = random.integers(0, 9, size) / 8, random.integers(-8, 9, size) / 8
        chosen, begins, ends = trends.upper_envelope(start, slope)
        assert begins[0] == 0 and ends[-1] == 1 and (begins[1:] == ends[:-1]).all() and (begins <= ends).all()
        for weight in np.linspace(0, 1, 101):
            holder = chosen[np.searchsorted(ends, weight)]
            assert start[holder] + slope[holder] * weight == pytest.approx((start + slope * weight).max())


def test_one_outlier_barely_moves_a_trend(spark):
    values = {"plain": [1.0, 2, 3, 4, 5], "outlier": [1.0, 2, 90, 4, 5], "one": [3.0], "none": [None, None]}
    rows = [(name, "I", "v", 2015 + i, value and float(value)) for name, own in values.items() for i, value in enumerate(own)]
    clean = spark.createDataFrame(rows, "area_code string, indicator_code string, short_name string, year int, value_original double")
    bounds = spark.createDataFrame([("v", 0.0, 10.0)], "variable string, min_value double, max_value double")
    found = {r.area_code: (r.observed_years, r.slope, r.scaled_slope) for r in trends.robust_trends(clean, bounds).collect()}
    assert found == {"plain": (5, 1.0, 0.1), "outlier": (5, 1.0, 0.1), "one": (1, None, None), "none": (0, None, None)}


def test_impact_reads_stored_wide_tables(spark, small_dir, monkeypatch):
    """Bounds and scaled values share a wide table, so it must not be built again for each of them."""
    given, compare = [], history.rev_ops.revision_impact
    monkeypatch.setattr(history.rev_ops, "revision_impact", lambda *frames: given.extend(frames[:4]) or compare(*frames))
    history.revision_impact(spark, small_dir)
    plans = [frame._jdf.queryExecution().optimizedPlan().toString() for frame in given]
    assert [plan.count("Aggregate") for plan in plans] == [0, 1, 0, 1]
