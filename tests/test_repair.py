"""Repaired codes, inferred column types and spans of values on small made-up rows."""

from pyspark.sql import functions as F

from panelworks.operators import repair, revisions
from panelworks.plans import history
from panelworks.sources import landed
from panelworks.spec import GridSpec


def _feed(spark, rows):
    columns = "area_code string, indicator_code string, year int, value string, day string"
    return spark.createDataFrame(rows, columns).select(
        "area_code", "indicator_code", "year", "value", F.lit("api").alias("source"), F.lit("R1").alias("release_id"), F.to_timestamp("day").alias("reported_at"))


def _codes(spark, column, codes):
    return spark.createDataFrame([(c,) for c in codes], f"{column} string")


def test_repairs(spark):
    areas, indicators = _codes(spark, "area_code", ["AB", "CD", "cd", "EF"]), _codes(spark, "indicator_code", ["I.X"])
    feed = _feed(spark, [
        ("AB", "I.X", 2020, "1", "2021-01-01"), (" ab", "I.X", 2020, "2", "2021-01-02"),  # a later value
        ("ab", "i.x ", 2021, "3", "2021-01-01"),  # both codes
        ("Cd", "I.X", 2020, "4", "2021-01-01"),  # fits two areas
        ("AB", "none", 2020, "5", "2021-01-01"), ("ab", "none", 2020, "5", "2021-01-01"),
        ("ef", "I.X", 2020, "6", "2021-01-01"), ("EF", "I.X", 2020, "..", "2021-01-02"), ("ef", "I.X", 1990, "6", "2021-01-01"),
    ])
    rows = repair.repair_codes(feed, areas, indicators)
    assert {r.state: r["count"] for r in rows.groupBy("state").count().collect()} == {"known": 2, "repaired": 4, "unknown": 3}
    found = {tuple(r)[:1] + tuple(r)[2:] for r in repair.repaired_values(rows).collect()}
    assert found == {("AB", 2020, 1, 1.0, 2.0, "replaced"), ("AB", 2021, 1, None, 3.0, "filled"), ("EF", 2020, 1, None, None, "none")}


def test_a_value_sent_again_begins_no_span(spark):
    days = [("1", 1), ("1.0", 2), ("..", 3), ("", 4), ("1", 5), ("1", 5)]
    feed = _feed(spark, [("AB", "I.X", 2020, value, f"2021-01-0{day}") for value, day in days])
    spans = revisions.value_history(feed, _codes(spark, "area_code", ["AB"]), _codes(spark, "indicator_code", ["I.X"]), GridSpec())
    found = [(r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in spans.orderBy("valid_from").collect()]
    assert found == [(1.0, 1, 3), (None, 3, 5), (1.0, 5, None)]


def test_one_misfit_on_the_last_line_widens_a_type(spark):
    lines = ["﻿whole,real,flag,none,big,spaced,late\r", "1,1,TRUE,,99999999999999999999,1,1", "", "-2,1e5,false,,1, 1,2,surplus", '3,.5', '"4",2,true,,2,3,x']
    rows = [("a.csv", n, line) for n, line in enumerate(lines, 1)] + [("b.csv", 2, "1,2"), ("c_noheader.csv", 1, "1,2"), ("d.csv", 1, "only")]
    found = landed.inferred_columns(spark.createDataFrame(rows, "file_name string, line_no int, line string")).orderBy("file_name", "position").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "whole", "bigint", 4, 0), (2, "real", "double", 4, 0), (3, "flag", "boolean", 3, 1), (4, "none", "string", 0, 4),
        (5, "big", "double", 3, 1), (6, "spaced", "string", 3, 1), (7, "late", "string", 3, 1), (1, "only", "string", 0, 0)]


def test_repairs_are_stored_before_the_feed_is_matched(spark, small_dir, monkeypatch):
    jobs = history.jobs_for(spark, small_dir)
    monkeypatch.setattr(history, "jobs_for", lambda *_: jobs)
    changed = history.repair_codes(spark, small_dir)
    assert changed.count() > 0
    repairs = jobs.read("area_code_repairs").where("known IS NOT NULL")
    assert repairs.count() > 0 and repairs.where("upper(trim(delivered)) != upper(trim(known))").count() == 0
    misspelt, parts = jobs.read("misspelt_observations"), [jobs.read(f"{kind}_observations") for kind in ("repaired", "unrepaired")]
    assert misspelt.count() == sum(part.count() for part in parts)
