"""Streamed unanswered requests: any order of arrival, late attempts and a restart."""

from pyspark.sql import functions as F

from panelworks.sources.tables import TABLE_SCHEMAS, load_tables
from panelworks.streaming import requests


def test_late_attempts_and_a_restart_change_nothing(spark, small_dir, scratch):
    responses = load_tables(spark, small_dir).api_responses
    landing, root, checkpoint = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/checkpoint"

    def land(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(TABLE_SCHEMAS["api_responses"]).option("maxFilesPerTrigger", 1).parquet(landing)
        requests.start_request_stream(stream, root, checkpoint).awaitTermination()

    middle = responses.agg(F.timestamp_micros(F.percentile_approx(F.unix_micros("fetched_at"), 0.5))).first()[0]
    early, part = F.col("fetched_at") < F.lit(middle), F.pmod(F.xxhash64("response_id"), F.lit(3))
    land(responses.where(early & (part == 0)))
    run()
    land(responses.where(~early & (part != 1)))
    land(responses.where(early & (part != 0)))  # later than the stream waits
    run()  # a new query from the saved progress
    land(responses.where(~early & (part != 2)))  # some of them a second time
    run()

    found = requests.read_unanswered(spark, root).collect()
    expected = requests.unanswered_attempts(requests.attempts(responses)).collect()
    assert found and sorted(found, key=str) == sorted(expected, key=str)
    last = spark.read.parquet(requests.json.loads(requests.store.committed(spark, root, requests.TABLE)[1])["folders"][-1])
    newest = responses.agg(F.max("fetched_at")).first()[0]
    # Only attempts that a row in time can still reach stay open.
    assert last.where("open").agg(F.min("fetched_at")).first()[0] >= newest - requests.WAIT - requests.PATIENCE


def test_an_answer_comes_later_but_not_too_late(spark):
    made_up = [("same", 0, 0), ("earlier", 10, 5), ("limit", 0, 600), ("beyond", 0, 601)]
    rows = [(2 * i + valid, name, "I", 1, second, bool(valid)) for i, (name, *at) in enumerate(made_up) for valid, second in enumerate(at)]
    attempts = spark.createDataFrame(rows, "response_id long, area_code string, indicator_code string, attempt int, second long, valid boolean")
    attempts = attempts.select("*", F.timestamp_seconds("second").alias("fetched_at"), F.lit("status code 500").alias("error"))
    assert {r.area_code for r in requests.unanswered_attempts(attempts).collect()} == {"same", "earlier", "beyond"}
