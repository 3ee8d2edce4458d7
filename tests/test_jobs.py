"""Publishing jobs, restarts, streams, clustering laws and keyed profiles on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelworks.operators import observations as obs_ops
from panelworks.operators import profiles as prof_ops
from panelworks.plans import clusters, index, outputs
from panelworks.plans.jobs import PanelJobs, cardinality_checks, summary_row
from panelworks.plans.stages import index_stages
from panelworks.sources.tables import load_tables
from panelworks.streaming import deliveries
from tests.compare import same_rows


def test_refresh_resumes_after_a_stop(spark, small_dir, scratch):
    first = PanelJobs(spark, small_dir, scratch)
    first.refresh_all(stop_after="build_clean_panel")
    assert "core_long" in first.log and "area_year_index" not in first.log
    second = PanelJobs(spark, small_dir, scratch)
    counts = {r.table_name: r.row_count for r in second.refresh_all().collect()}
    assert "core_long" not in second.log and "area_year_index" in second.log
    p = index_stages(spark, small_dir)
    assert counts["core_long"] == p.clean.count()
    assert counts["area_year_index"] == p.index.count()
    assert counts["area_clusters"] == clusters.clustering_input(spark, small_dir).count()
    manifest = second.read("export_manifest").collect()
    assert len(manifest) == 6 and all(r.data_rows == counts[r.table_name] for r in manifest)
    reconciled = second.recompute_and_reconcile().collect()
    assert all(r.max_abs_diff == 0.0 and r.left_rows == r.right_rows == r.matched_rows for r in reconciled)
    listing = second.register("panel_test_db").collect()
    assert sorted(r.table_name for r in listing) == ["area_clusters", "area_year_index", "core_long"]
    assert spark.table("panel_test_db.core_long").count() == counts["core_long"]
    # registering again drops and re-creates the tables; their files stay
    again = second.register("panel_test_db").collect()
    assert sorted(again) == sorted(listing)
    assert spark.table("panel_test_db.core_long").count() == counts["core_long"]
    assert os.listdir(second.export_path("core_long", header=False))


def test_merge_resumes_from_the_next_release(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    expected = obs_ops.current_observations(t.observations, t.areas, t.indicators).collect()
    root = os.path.join(scratch, "merged")
    deliveries.merge_releases(t.observations, t.areas, t.indicators, root, releases_per_commit=40, stop_after_commits=1)
    stopped_at = deliveries.last_merged_release(spark, root)
    done = deliveries.merge_releases(t.observations, t.areas, t.indicators, root, releases_per_commit=40)
    assert stopped_at < deliveries.last_merged_release(spark, root)
    assert same_rows([tuple(r) for r in done.collect()], [tuple(r) for r in expected]) is None
    again = deliveries.merge_releases(t.observations, t.areas, t.indicators, root, releases_per_commit=40)
    assert same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected]) is None


def test_a_commit_of_releases_does_not_rewrite_the_stored_rows(spark, scratch):
    areas = spark.createDataFrame([("A",), ("B",)], "area_code string")
    indicators = spark.createDataFrame([("I",)], "indicator_code string")
    rows = [("A", "I", 2020, str(n), "api", f"R{n}", dt.datetime(2020, n, 1)) for n in (1, 2, 3, 4)]
    rows.append(("B", "I", 2021, "7", "api", "R2", dt.datetime(2020, 2, 1)))
    obs = spark.createDataFrame(rows, deliveries.OBSERVATION_SCHEMA)

    def merged(stop):
        out = deliveries.merge_releases(obs, areas, indicators, scratch, releases_per_commit=1, stop_after_commits=stop)
        return sorted((r.area_code, r.value) for r in out.collect()), deliveries.store.committed_path(spark, scratch, "current_observations")

    first, files = merged(1)
    assert first == [("A", 1.0)]
    assert merged(1) == ([("A", 2.0), ("B", 7.0)], files)
    assert merged(1) == ([("A", 3.0), ("B", 7.0)], files)
    last, rewritten = merged(None)
    assert last == [("A", 4.0), ("B", 7.0)]
    assert spark.read.parquet(rewritten).count() == 2  # one row per cell again


def test_stream_survives_a_restart(spark, small_dir, scratch):
    # The feed is split into delivery files that arrive in two batches, rows in reverse order.
    table = pq.read_table(os.path.join(small_dir, "observations.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    chunk = table.num_rows // 4 + 1
    parts = [table.slice(i * chunk, chunk) for i in range(4)]
    t = load_tables(spark, small_dir)
    root, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema(deliveries.OBSERVATION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        deliveries.start_current_stream(stream, t.areas, t.indicators, root, checkpoint).awaitTermination()

    for i in range(2):
        pq.write_table(parts[i], os.path.join(landing, f"part-{i}.parquet"))
    run()
    for i in range(2, 4):
        pq.write_table(parts[i], os.path.join(landing, f"part-{i}.parquet"))
    run()
    got = deliveries.read_current_table(spark, root).collect()
    expected = obs_ops.current_observations(t.observations, t.areas, t.indicators).collect()
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in expected]) is None


def test_kmeans_laws(spark, small_dir):
    out = clusters.kmeans_assign(spark, small_dir).where(F.col("cluster").isNotNull()).collect()
    points = [(r.evi_main_avg, r.dri_avg, r.cluster) for r in out]
    means = {}
    for c in {p[2] for p in points}:
        members = [p for p in points if p[2] == c]
        means[c] = (sum(p[0] for p in members) / len(members), sum(p[1] for p in members) / len(members))
    assert len(means) == 3
    for x, y, c in points:
        own = (x - means[c][0]) ** 2 + (y - means[c][1]) ** 2
        assert all(own <= (x - m[0]) ** 2 + (y - m[1]) ** 2 + 1e-12 for m in means.values())
    costs = [r.cost for r in clusters.kmeans_seed_costs(spark, small_dir).collect()]
    total = sum((x - means[c][0]) ** 2 + (y - means[c][1]) ** 2 for x, y, c in points)
    assert total <= min(costs) * 1.01 + 1e-12


def test_profiles_lookup_scan_and_count(spark, small_dir, scratch):
    cells = PanelJobs(spark, small_dir, scratch).profiles()
    snapshot_rows = index.period_ranking_gap(spark, small_dir).count()
    assert prof_ops.profile_count(cells).first().profile_count == snapshot_rows
    keys = [r.row_key for r in cells.select("row_key").distinct().collect()]
    first_five = sorted(keys, key=lambda k: k.encode("utf-8"))[:5]
    scanned = prof_ops.profile_scan(cells, 5).collect()
    assert sorted({r.row_key for r in scanned}) == sorted(first_five)
    got = prof_ops.profile_get(cells, ["XLA#2024", "nope#2024"]).collect()
    assert {r.row_key for r in got} <= {"XLA#2024"}
    for r in cells.where(F.col("family").isin("vulnerability", "readiness", "result")).collect():
        float(r.value)


def test_late_rows_and_many_indicators_reach_the_current_table(spark, scratch):
    areas = spark.createDataFrame([("A",)], "area_code string")
    indicators = spark.range(10_001).selectExpr("concat('I', id) AS indicator_code")
    old = [("A", "I1", 2020, "1", "api", "R2020-001", dt.datetime(2020, 1, 1)), ("A", "I1", 2021, "2", "api", "R2020-002", dt.datetime(2020, 2, 1))]
    late = [("A", "I10000", 2020, "3", "api", "R2020-001", dt.datetime(2020, 3, 1)), ("B", "I1", 2020, "4", "api", "R2020-001", dt.datetime(2020, 3, 1))]

    def merged(rows):
        obs = spark.createDataFrame(rows, deliveries.OBSERVATION_SCHEMA)
        return sorted((r.indicator_code, r.year, r.value) for r in deliveries.merge_releases(obs, areas, indicators, scratch).collect())

    assert merged(old) == [("I1", 2020, 1.0), ("I1", 2021, 2.0)]
    assert merged(old + late) == [("I1", 2020, 1.0), ("I1", 2021, 2.0), ("I10000", 2020, 3.0)]
    assert deliveries.merged_releases(spark, scratch) == {"R2020-001": 3, "R2020-002": 1}

    spark.createDataFrame(old + late, deliveries.OBSERVATION_SCHEMA).write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(deliveries.OBSERVATION_SCHEMA).parquet(f"{scratch}/feed")
    deliveries.start_current_stream(stream, areas, indicators, f"{scratch}/s", f"{scratch}/c1").awaitTermination()
    assert deliveries.read_current_table(spark, f"{scratch}/s").count() == 3
    deliveries.start_delivery_count_stream(stream, indicators, f"{scratch}/s", f"{scratch}/c2").awaitTermination()
    counts = {r.release_id: r for r in deliveries.read_release_counts(spark, f"{scratch}/s", areas).collect()}
    assert counts["R2020-001"].orphan_rows == 1 and counts["R2020-001"].distinct_areas == 2 and counts["R2020-002"].orphan_rows == 0


def test_ranking_of_a_past_date_uses_only_what_was_delivered_before(spark, small_dir):
    after_all = outputs.ranking_as_of_date(spark, small_dir, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert after_all and all(r.rank_change == 0 for r in after_all if r.rank_now is not None)
    before_all = outputs.ranking_as_of_date(spark, small_dir, dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert len(before_all) == len(after_all) and all(r.risk_gap_then is None and r.rank_change is None for r in before_all)


def test_summary_reads_the_feed_twice_only(spark, small_dir):
    plan = outputs.run_summary(spark, small_dir)
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "observations" in line]
    assert len(scans) == 2


def test_feed_counts_match_the_listed_rows(spark, small_dir):
    t = load_tables(spark, small_dir)
    found = obs_ops.feed_counts(t.observations, t.areas, t.indicators).first()
    assert found.raw_rows == t.observations.count()
    assert found.orphan_rows == obs_ops.orphan_observations(t.observations, t.areas, t.indicators).count()
    assert found.duplicate_key_rows == obs_ops.duplicate_rows(t.observations).count()
    assert tuple(obs_ops.feed_counts(t.observations.limit(0), t.areas, t.indicators).first()) == (0, 0, 0)


def test_tables_of_the_audit_do_not_read_the_feed_again(spark, small_dir):
    p = index_stages(spark, small_dir)
    expected = sorted(map(tuple, p.panel.collect()), key=repr)
    p.materialize_panel()
    assert sorted(map(tuple, p.panel.collect()), key=repr) == expected
    for table in (cardinality_checks(p), summary_row(p)):
        assert not any("observations.parquet" in file for file in table.inputFiles())
