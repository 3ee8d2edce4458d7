"""What the index stages read and move, and that it changes no result."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from panelworks.plans.stages import index_stages
from panelworks.sources.tables import TABLE_SCHEMAS
from panelworks.spec import VARIABLES
from tests.compare import same_rows


@pytest.fixture()
def folder(spark, scratch):
    """Two areas, one of them listed twice, with gaps, revisions and deliveries that the index does not use."""
    at = [dt.datetime(2025, 1, day) for day in (1, 2)]
    indicators = [(v.upper(), v, "group", v, "percent", None) for v in VARIABLES] + [("OTHER", "other", "group", None, "percent", None)]
    rows = {
        "areas": [(1, "A", "a", "r", False), (2, "B", "b", "r", None), (3, "B", "b", "r", None)],
        "indicators": indicators,
        "observations": [
            (area, i[0], year, str(n + year % 7), source, "R1", at[n % 2])
            for n, i in enumerate(indicators) for area in "AB" for year in (2014, 2015, 2018, 2024, 2025) for source in ("api", "csv")
        ] + [("A", "UNEMP", 2018, value, None, release, at[1]) for value, release in (("8", "R2"), ("..", "R1"), ("9", "R2"))],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_resolves_only_what_the_index_uses(spark, folder):
    narrow, whole = index_stages(spark, folder), index_stages(spark, folder)
    assert whole.series is not None  # the whole feed is resolved for other stages
    assert same_rows(narrow.wide.collect(), whole.wide.collect()) is None
    assert narrow.wide.count() == 20
    assert narrow.wide.where("area_code = 'A' AND year = 2019").first()["unemp"] == 9.0
    feed = next(line for line in plan(narrow.wide).splitlines() if "reported_at" in line and "FileScan" in line)
    assert "source" not in feed
    # Cells are grouped where they lie: rows are dealt by area and series, never by year.
    assert not re.search(r"hashpartitioning\([^)]*year", plan(narrow.wide))
