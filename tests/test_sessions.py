"""Streamed delivery sessions: any order of arrival, late rows and a restart."""

from pyspark.sql import functions as F

from panelworks.sources.tables import load_tables
from panelworks.streaming import sessions
from panelworks.streaming.deliveries import OBSERVATION_SCHEMA


def test_late_rows_and_a_restart_change_nothing(spark, small_dir, scratch):
    feed = load_tables(spark, small_dir).observations
    landing, root, checkpoint = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/checkpoint"

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(OBSERVATION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        sessions.start_session_stream(stream, root, checkpoint).awaitTermination()

    part = F.pmod(F.xxhash64("area_code", "reported_at", "value"), F.lit(4))
    early = F.col("reported_at") < "2021-01-01"
    land(feed.where(early & (part != 0)))
    run()
    land(feed.where(~early & (part != 1)))
    land(feed.where(early & (part == 0)))  # years too late
    run()  # a new query from the saved progress
    land(feed.where(~early & (part == 1)))
    run()

    states = {r.state: r.n for r in sessions.session_parts(spark, root).groupBy("state").agg(F.sum("delivered_rows").alias("n")).collect()}
    assert set(states) == {"closed", "open", "late"} and sum(states.values()) == feed.count()
    columns = ["area_code", "session_start", "session_end", "delivered_rows", "missing_value_rows"]
    found = sessions.read_sessions(spark, root).select(columns).collect()
    expected = sessions.merged_sessions(sessions.delivery_runs(feed)).select(columns).collect()
    assert sorted(found) == sorted(expected)


def test_a_row_exactly_one_gap_later_belongs_to_the_session(spark):
    rows = [("A", "2020-01-31 10:00:00"), ("A", "2020-02-01 10:00:00"), ("A", "2020-02-02 10:00:00.000001"), ("B", "2020-02-01 00:00:00")]
    feed = spark.createDataFrame(rows, "area_code string, at string").select("area_code", F.to_timestamp("at").alias("reported_at"), F.lit("..").alias("value"))
    found = sessions.merged_sessions(sessions.delivery_runs(feed)).collect()
    assert sorted((r.area_code, r.delivered_rows, r.missing_value_rows) for r in found) == [("A", 1, 1), ("A", 2, 2), ("B", 1, 1)]
