"""Operators on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelworks.functions.values import parse_decimal
from panelworks.operators import index as idx_ops
from panelworks.operators import observations as obs_ops
from panelworks.operators import panel as panel_ops
from panelworks.operators.classify import quadrant_transitions
from panelworks.operators.coverage import coverage_by_region, imputation_share_by_area
from panelworks.operators.ordering import with_competition_rank, with_positions
from panelworks.operators.profiles import double_text
from panelworks.operators.quantiles import exact_median
from panelworks.operators.ranking import compare_rankings, year_over_year
from panelworks.operators.reconcile import recomputed_index, reconcile_summary
from panelworks.spec import INDEX_COLUMNS, VARIABLES, PanelWindows

OBS_SCHEMA = "area_code string, indicator_code string, year int, value string, source string, release_id string, reported_at timestamp"


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour)


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 1.5 ", 1.5),
        ("\t-2.25\n", -2.25),
        ("1e3", 1000.0),
        ("+.5", 0.5),
        ("-3.", -3.0),
        ("1.2E-2", 0.012),
        ("..", None),
        ("NaN", None),
        ("nan", None),
        ("", None),
        (None, None),
        ("inf", None),
        ("-Infinity", None),
        ("1.5d", None),
        ("0x1p3", None),
        ("1e999", None),
        ("1.2.3", None),
        ("1e", None),
        ("12,5", None),
    ],
)
def test_parse_decimal(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_decimal(F.col("v")).alias("x")).first().x
    assert got == expected


def test_current_value_rules(spark):
    rows = [
        # later delivery wins, even when it reports a missing value: no fallback
        ("A", "I", 2020, "1.0", "api", "R2020-001", ts(1)),
        ("A", "I", 2020, "..", "api", "R2020-002", ts(2)),
        # same time: greatest release id wins
        ("B", "I", 2020, "5", "api", "R2020-001", ts(3)),
        ("B", "I", 2020, "6", "api", "R2020-003", ts(3)),
        # same time and release: greatest value text wins, null lowest
        ("C", "I", 2020, None, "api", "R2020-001", ts(3)),
        ("C", "I", 2020, "7", "api", "R2020-001", ts(3)),
        # exact repeats change nothing
        ("D", "I", 2020, "8", "api", "R2020-001", ts(4)),
        ("D", "I", 2020, "8", "api", "R2020-001", ts(4)),
        # screened out: unknown area spelling, unknown indicator, year outside the grid
        ("a", "I", 2020, "9", "api", "R2020-001", ts(5)),
        ("A", "i", 2020, "9", "api", "R2020-001", ts(5)),
        ("A", "I", 2030, "9", "api", "R2020-001", ts(5)),
    ]
    obs = spark.createDataFrame(rows, OBS_SCHEMA)
    areas = spark.createDataFrame([(c,) for c in "ABCD"], "area_code string")
    indicators = spark.createDataFrame([("I",)], "indicator_code string")
    got = {r.area_code: r.value for r in obs_ops.current_observations(obs, areas, indicators).collect()}
    assert got == {"A": None, "B": 6.0, "C": 7.0, "D": 8.0}
    reasons = sorted(r.reason for r in obs_ops.orphan_observations(obs, areas, indicators).collect())
    assert reasons == ["unknown_area", "unknown_indicator", "year_outside_grid"]


def test_current_value_ignores_row_order(spark):
    rows = [("A", "I", 2020, str(i), "api", f"R2020-{i:03d}", ts(1 + i % 3)) for i in range(12)]
    areas = spark.createDataFrame([("A",)], "area_code string")
    indicators = spark.createDataFrame([("I",)], "indicator_code string")
    forward = obs_ops.current_observations(spark.createDataFrame(rows, OBS_SCHEMA), areas, indicators).first()
    backward = obs_ops.current_observations(spark.createDataFrame(rows[::-1], OBS_SCHEMA), areas, indicators).first()
    assert forward == backward
    assert forward.value == 11.0


def test_forward_fill_positions(spark):
    # one series over 2015-2024: missing first two years, a middle gap, a missing last year
    values = [None, None, 1.0, None, 2.0, 3.0, None, None, 4.0, None]
    rows = [("A", "Area", False, "I", "Ind", "EVI", 2015 + i, v, "api", v is None, "x") for i, v in enumerate(values)]
    schema = (
        "area_code string, area_name string, is_benchmark boolean, indicator_code string, indicator_name string, "
        "indicator_group string, year int, value double, source string, is_missing boolean, short_name string"
    )
    panel = spark.createDataFrame(rows, schema)
    clean = panel_ops.clean_panel(panel, PanelWindows()).orderBy("year").collect()
    assert [r.value_cleaned for r in clean] == [None, None, 1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0]
    assert [r.missing_position for r in clean] == [
        "missing_checked", "missing_checked", "not_missing", "middle_of_series", "not_missing",
        "not_missing", "middle_of_series", "middle_of_series", "not_missing", "end_of_series",
    ]
    assert [r.was_imputed for r in clean].count(True) == 4
    assert all(r.latest_year_in_series == 2024 for r in clean)
    again = panel_ops.refill(panel_ops.clean_panel(panel, PanelWindows())).orderBy("year").collect()
    assert [r.value_cleaned for r in again] == [r.value_cleaned for r in clean]


def test_ranks_and_positions(spark):
    rows = [("a", 0.5), ("b", 0.9), ("c", 0.9), ("d", None), ("e", 0.1), ("f", 0.5)]
    df = spark.createDataFrame(rows, "area_code string, score double")
    ranked = with_competition_rank(df, "score", name="rank")
    assert {r.area_code: r.rank for r in ranked.collect()} == {"b": 1, "c": 1, "a": 3, "f": 3, "e": 5, "d": None}
    order = [F.col("score").desc_nulls_last(), F.col("area_code").asc()]
    pos = with_positions(df, order)
    assert [r.area_code for r in pos.orderBy("position").collect()] == ["b", "c", "a", "f", "e", "d"]


def test_exact_median(spark):
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    odd = spark.createDataFrame([(5.0,), (1.0,), (3.0,)], "v double")
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_median(even, "v") == 2.5
    assert exact_median(odd, "v") == 3.0
    assert exact_median(empty, "v") is None


def test_double_text_is_shortest_round_trip(spark):
    values = [0.1, 1 / 3, 2.0, -0.25, 1e-7, 123456.789, 0.30000000000000004]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t"))
    for row in df.collect():
        assert float(row.t) == row.v
        digits = len(repr(row.v).lstrip("-").replace(".", "").split("e")[0].lstrip("0"))
        mantissa = row.t.lstrip("-").split("e")[0].replace(".", "").lstrip("0").rstrip("0")
        assert len(mantissa) <= digits


def test_duplicate_rows_keeps_every_copy(spark):
    rows = [
        ("A", "I", 2020, "1", "api", "R1", ts(1)),
        ("A", "I", 2020, "1", "api", "R1", ts(1)),
        ("A", "I", 2020, "2", "api", "R2", ts(2)),
        ("A", "I", 2021, "1", "api", "R1", ts(1)),
        (" A", "I", 2020, "1", "api", "R1", ts(1)),
    ]
    out = obs_ops.duplicate_rows(spark.createDataFrame(rows, OBS_SCHEMA)).collect()
    assert len(out) == 3 and {r.key_rows for r in out} == {3}


def test_series_path_equals_row_path(spark):
    # two series with leading, middle and trailing gaps, repeats and a revised delivery
    rows = []
    for area, present in (("A", [2016, 2018, 2019, 2023]), ("B", [2015, 2024, 2025])):
        for y in present:
            rows.append((area, "I", y, f"{y / 100:.2f}", "api", "R2020-001", ts(1)))
            rows.append((area, "I", y, f"{y / 100:.2f}", "api", "R2020-001", ts(1)))
    rows.append(("A", "I", 2019, "NaN", "bulk_csv", "R2021-001", ts(9)))
    obs = spark.createDataFrame(rows, OBS_SCHEMA)
    areas = spark.createDataFrame(
        [("A", "Area A", None), ("B", "Area B", True), ("C", "Empty", False)],
        "area_code string, area_name string, is_benchmark boolean",
    )
    indicators = spark.createDataFrame(
        [("I", "Ind", "EVI", "ind_emp"), ("J", "Context", None, None)],
        "indicator_code string, indicator_name string, indicator_group string, short_name string",
    )
    series = obs_ops.series_winners(obs, indicators)
    by_series = panel_ops.fill_from_series(panel_ops.series_panel(areas, indicators, series)).drop("short_name")
    grid = panel_ops.build_grid(areas, indicators, 2015, 2025, with_short_name=True)
    panel = panel_ops.complete_panel(grid, obs_ops.current_observations(obs, areas, indicators))
    by_rows = panel_ops.clean_panel(panel, PanelWindows())
    assert sorted(by_series.collect()) == sorted(by_rows.collect())
    assert by_series.count() == 30
    assert sorted(obs_ops.current_from_series(series, areas).collect()) == sorted(
        obs_ops.current_observations(obs, areas, indicators).collect()
    )


def test_grouped_ranks_and_positions(spark):
    import random

    rng = random.Random(7)
    rows = []
    for year in (2020, 2021, 2022):
        for i in range(40):
            score = None if i % 13 == 0 else float(rng.randint(0, 9))  # many ties, some NULLs
            rows.append((f"A{i:03d}", year, score))
    df = spark.createDataFrame(rows, "area_code string, year int, score double")
    ranked = with_competition_rank(df, "score", ["year"], name="rank").collect()
    order = [F.col("score").desc_nulls_last(), F.col("area_code").asc()]
    pos = with_positions(df, order, ["year"]).collect()
    for year in (2020, 2021, 2022):
        mine = [r for r in rows if r[1] == year]
        for r in [x for x in ranked if x.year == year]:
            expected = None if r.score is None else 1 + sum(1 for m in mine if m[2] is not None and m[2] > r.score)
            assert r.rank == expected
        expected_order = sorted(mine, key=lambda m: (m[2] is None, -(m[2] or 0), m[0]))
        got_order = sorted((x for x in pos if x.year == year), key=lambda x: x.position)
        assert [x.area_code for x in got_order] == [m[0] for m in expected_order]
        assert [x.position for x in got_order] == list(range(1, 41))


def test_late_rows_use_utc_days_in_any_time_zone(spark):
    df = spark.sql("""SELECT 'R1' AS release_id, 'A' AS area_code, timestamp_micros(x) AS reported_at
        FROM VALUES (1578441600000000), (1579651199000000), (1579651200000000) AS t(x)""")  # Jan 8, 0:00; Jan 21, 23:59:59; Jan 22, 0:00
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [tuple(r) for r in obs_ops.late_arrivals(df).collect()] == [("R1", "A", 1, 14)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_year_over_year_needs_the_year_before(spark):
    rows = [("A", "Area", False, y, v, 0.5, v - 0.5) for y, v in ((2015, 0.1), (2016, 0.3), (2018, 0.9))]
    rows += [("A", "Area", False, 2019, None, 0.75, None)]
    df = spark.createDataFrame(
        rows, "area_code string, area_name string, is_benchmark boolean, year int, evi_main double, dri double, risk_gap double")
    got = {r.year: (r.evi_change, r.dri_change, r.risk_gap_change) for r in year_over_year(df).collect()}
    assert got[2015] == got[2018] == (None, None, None) and got[2019] == (None, 0.25, None)
    assert got[2016] == (pytest.approx(0.2), 0.0, pytest.approx(0.2))


def test_region_coverage_and_imputed_shares(spark):
    panel = spark.createDataFrame(
        [("A", 2020, 1.0), ("A", 2020, None), ("B", 2020, None), ("A", 2021, 2.0)], "area_code string, year int, value double")
    areas = spark.createDataFrame([("A", "R1"), ("B", None)], "area_code string, region string")
    got = {(r.region, r.year): (r.total_data_points, r.missing_data_points, r.missing_share) for r in coverage_by_region(panel, areas).collect()}
    assert got == {("R1", 2020): (2, 1, 0.5), (None, 2020): (1, 1, 0.5), ("R1", 2021): (1, 0, None)}
    clean = spark.createDataFrame(
        [("A", "a", True, 2020, 1.0, True), ("A", "a", True, 2020, 2.0, False), ("A", "a", True, 2020, None, False), ("A", "a", True, 2020, 1.0, False)],
        "area_code string, area_name string, is_benchmark boolean, year int, value_cleaned double, was_imputed boolean")
    assert [tuple(r) for r in imputation_share_by_area(clean).collect()] == [("A", "a", True, 2020, 1, 1, 0.25)]


def test_recomputed_index_shows_a_scaling_error(spark):
    rows = [(f"A{a}", f"Area {a}", False, 2020, v, float((a * (i + 3)) % 7 + a)) for a in range(5) for i, v in enumerate(VARIABLES)]
    rows[0] = (*rows[0][:5], None)
    clean = spark.createDataFrame(
        rows, "area_code string, area_name string, is_benchmark boolean, year int, short_name string, value_cleaned double")

    def differences(bounds):
        wide = idx_ops.minmax_normalize(idx_ops.pivot_wide(clean), bounds=bounds)
        index = idx_ops.index_table(idx_ops.weighted_index(wide))
        summary = reconcile_summary(index, recomputed_index(clean), ["area_code", "year"], list(INDEX_COLUMNS)).collect()
        assert all(r.left_rows == r.right_rows == r.matched_rows == 5 for r in summary)
        return {r.measure: r.max_abs_diff for r in summary}

    bounds = idx_ops.bounds_row(idx_ops.pivot_wide(clean))
    assert differences(bounds) == dict.fromkeys(INDEX_COLUMNS, 0.0)
    wrong = differences(bounds.withColumn("max_unemp", F.col("max_unemp") + 1))
    assert wrong["evi_main"] > 0 and wrong["risk_gap"] > 0 and wrong["dri"] == 0


def test_backtest_compares_observed_values_only(spark):
    clean = spark.createDataFrame(
        [("A", "I", "unemp", 2015, 1.0), ("A", "I", "unemp", 2016, None), ("A", "I", "unemp", 2017, 4.0), ("A", "I", "unemp", 2018, 2.0)],
        "area_code string, indicator_code string, short_name string, year int, value_original double")
    bounds = spark.createDataFrame([("unemp", 0.0, 10.0)], "variable string, min_value double, max_value double")
    got = {r.years_carried: tuple(r)[2:] for r in panel_ops.forward_fill_backtest(clean, bounds).collect()}
    assert got == {1: (1, 2.0, 2.0, 0.2), 2: (1, -3.0, 3.0, 0.3), 3: (1, -1.0, 1.0, 0.1)}


def test_backfill_takes_the_feed_first_then_the_api_then_an_earlier_year(spark):
    clean = spark.createDataFrame(
        [("A", "I", y, v) for y, v in ((2015, None), (2016, 1.0), (2017, None), (2018, None))],
        "area_code string, indicator_code string, year int, value_original double")
    landed = spark.createDataFrame(
        [("A", "I", 2016, 9.0), ("A", "I", 2017, 5.0), ("A", "I", 2017, 7.0), ("A", "I", 2018, None)],
        "area_code string, indicator_code string, year int, value double")
    got = {r.year: (r.feed_value, r.api_value, r.value_cleaned, r.value_origin) for r in panel_ops.backfill(clean, landed).collect()}
    assert got == {2015: (None, None, None, "none"), 2016: (1.0, 9.0, 1.0, "feed"), 2017: (None, 7.0, 7.0, "api"),
                   2018: (None, None, 7.0, "ffill")}


def test_transitions_need_the_year_before(spark):
    rows = [("A", 2015, "x"), ("A", 2016, "y"), ("B", 2015, "x"), ("B", 2016, "x"), ("C", 2014, "x"), ("C", 2016, "y")]
    moves = quadrant_transitions(spark.createDataFrame(rows, "area_code string, year int, quadrant string"))
    assert sorted(map(tuple, moves.collect())) == [(2016, "x", "x", 1, 0.5), (2016, "x", "y", 1, 0.5)]


def test_rankings_side_by_side_keep_areas_of_either_side(spark):
    schema = "area_code string, area_name string, is_benchmark boolean, risk_gap double"
    then = spark.createDataFrame([("A", "a", False, 0.1), ("B", None, True, 0.3), ("C", "c", False, None)], schema)
    now = spark.createDataFrame([("A", "a", False, 0.5), ("B", None, True, 0.5), ("D", "d", False, 0.2)], schema)
    got = {r.area_code: tuple(r)[1:] for r in compare_rankings(then, now).collect()}
    assert got == {
        "A": ("a", False, 0.1, 0.5, 2, 1, -1), "B": (None, True, 0.3, 0.5, 1, 1, 0),
        "C": ("c", False, None, None, None, None, None), "D": ("d", False, None, 0.2, None, 3, None)}


def test_series_values_are_read_once_and_carried_forward(spark):
    texts = [" 7", None, "..", "3.5", "1e999", "x", "", "4", "1.2.3", "5 ", "6"]
    rows = spark.createDataFrame([([(t,) for t in texts],)], "winners array<struct<value: string>>")
    out = panel_ops.series_values(rows, 2015, 2025)
    assert out.first()["_values"] == [7.0, None, None, 3.5, None, None, None, 4.0, None, 5.0, 6.0]
    filled = out.select("_filled")
    assert filled.first()[0] == [7.0, 7.0, 7.0, 3.5, 3.5, 3.5, 3.5, 4.0, 4.0, 5.0, None]
    assert filled._jdf.queryExecution().optimizedPlan().toString().count("try_cast") == 1
