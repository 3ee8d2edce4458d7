"""Approximate queries stay within their stated rank and count error bounds."""

from __future__ import annotations

from panelworks.functions.values import parse_decimal
from panelworks.plans import index, snapshot
from panelworks.plans.stages import index_stages
from panelworks.sources.tables import load_tables
from pyspark.sql import functions as F


def _rank_ok(values: list[float], v: float, q: float, slack: float) -> bool:
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(r - q * n) <= slack for r in ranks)


def test_approx_median_thresholds(spark, small_dir):
    snap = index_stages(spark, small_dir).snapshot()
    sample = snap.where(~F.col("is_benchmark"))
    got = {r.threshold_name: r.value for r in snapshot.approx_median_thresholds(spark, small_dir).collect()}
    for name, col in (("evi_cut", "evi_main"), ("dri_cut", "dri")):
        values = [r[0] for r in sample.select(col).collect() if r[0] is not None]
        assert _rank_ok(values, got[name], 0.5, 0.01 * len(values) + 0.5)


def test_approx_risk_gap_quantiles(spark, small_dir):
    idx = index_stages(spark, small_dir).index.where(~F.col("is_benchmark"))
    rows = index.approx_risk_gap_quantiles(spark, small_dir).collect()
    by_year = {}
    for r in idx.select("year", "risk_gap").collect():
        if r.risk_gap is not None:
            by_year.setdefault(r.year, []).append(r.risk_gap)
    assert {r.year for r in rows} == set(by_year)
    for year, values in by_year.items():
        got = sorted((r.q, r.value) for r in rows if r.year == year)
        assert [round(q, 1) for q, _ in got] == [round(0.1 * i, 1) for i in range(1, 10)]
        assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
        for q, v in got:
            assert _rank_ok(values, v, q, 0.01 * len(values) + 1)


def test_approx_distinct_areas(spark, small_dir):
    obs = load_tables(spark, small_dir).observations
    usable = obs.where(parse_decimal(F.col("value")).isNotNull())
    exact = {r.indicator_code: r.n for r in usable.groupBy("indicator_code").agg(F.count_distinct("area_code").alias("n")).collect()}
    got = {r.indicator_code: r.areas_reporting for r in index.approx_distinct_areas_by_indicator(spark, small_dir).collect()}
    codes = {r.indicator_code for r in obs.select("indicator_code").distinct().collect()}
    assert set(got) == codes
    for code in codes:
        n = exact.get(code, 0)
        if n < 100:
            assert got[code] == n
        else:
            assert abs(got[code] - n) <= 0.05 * n
