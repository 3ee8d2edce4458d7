"""Nearest earlier positions and the influence of single areas against plain recomputations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.operators import outlook
from panelworks.plans import history
from panelworks.plans.stages import IndexStages, index_stages
from panelworks.sources.tables import load_tables


def test_nearest_places_equal_a_full_search(spark):
    random = np.random.default_rng(3)
    # A crowd in one corner, scattered places, repeated points, and the edges of the plane.
    points = np.concatenate([random.normal(0.1, 0.001, (150, 2)), random.random((30, 2)), np.full((40, 2), 0.5), [[0, 0], [1, 1], [1, 1]]]).clip(0, 1)
    places = [(f"A{i % 90:02}", float(x), float(y), 2000 + i) for i, (x, y) in enumerate(points)]
    frame = spark.createDataFrame(places, "owner string, x double, y double, moment int").withColumn("data", F.struct(F.lit(1).alias("one")))
    queries = {f"A{i:02}": (float(x), float(y)) for i, (x, y) in enumerate(np.concatenate([random.random((30, 2)), points[140:190]]))}
    asked = spark.createDataFrame([(o, x, y) for o, (x, y) in queries.items()], "owner string, x double, y double")
    found = {r.owner: r.nearest for r in outlook.nearest_places(asked, frame, crowd=8).collect()}
    assert found.keys() == queries.keys()
    for owner, (x, y) in queries.items():
        away, other, moment = min((float(np.sqrt((x - px) * (x - px) + (y - py) * (y - py))), o, m) for o, px, py, m in places if o != owner)
        assert (found[owner].distance, found[owner].owner, found[owner].moment) == (away, other, moment)
    assert outlook.nearest_places(asked.limit(1), frame.limit(0)).first().nearest is None
    assert outlook.nearest_places(asked.limit(0), frame).collect() == []


def test_influence_equals_an_index_without_the_area(spark, small_dir):
    found = history.scaling_influence(spark, small_dir).collect()
    assert sum(r.bounds_set for r in found) >= 16
    now = index_stages(spark, small_dir).index.toPandas().set_index(["area_code", "year"]).risk_gap
    # The three areas of most influence and one that shares its bounds, if any does.
    chosen = sorted(found, key=lambda r: -r.mean_abs_change)[:3] + [r for r in found if r.max_abs_change == 0][:1]
    for row in chosen:
        tables = load_tables(spark, small_dir)
        tables.observations = tables.observations.where(F.col("area_code") != row.area_code)
        then = IndexStages(tables).index.toPandas().set_index(["area_code", "year"]).risk_gap
        both = now.drop(row.area_code, level="area_code").to_frame("now").join(then.rename("without")).astype(float)
        change = (both.without - both.now).abs().dropna()
        change = change.where(change >= 1e-12, 0)
        assert (row.mean_abs_change, row.max_abs_change) == (pytest.approx(change.mean()), pytest.approx(change.max()))
        ranks = both.xs(2024, level="year").rank(ascending=False, method="min")
        assert row.max_rank_change == (ranks.now - ranks.without).abs().max()
