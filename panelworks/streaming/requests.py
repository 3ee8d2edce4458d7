"""Failed API attempts that no valid attempt of the same request followed in time, kept while attempts stream in.

Both sides of this outer join, failed and valid attempts, come from one stream.
A micro-batch meets only the attempts that can still be matched by a row that
arrives in time; it drops the failed ones that were answered and sets aside what
nothing in time can reach any more.  Attempts that come later than the waiting
time are set aside too.  The result compares everything set aside once more, so
no order of arrival changes it.

What a batch wrote and how far the stream had come are committed together, so a
replayed batch is recognised and a restart goes on from there.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelworks.sources import store
from panelworks.sources.api import REQUEST_KEYS, attempt_error, with_validity

TABLE = "request_attempts"
PATIENCE = dt.timedelta(minutes=10)
WAIT = dt.timedelta(hours=1)
RESULT_COLUMNS = ["response_id", *REQUEST_KEYS, "attempt", "fetched_at", "error"]


def attempts(responses: DataFrame) -> DataFrame:
    """Every attempt once, without its body: whether it was valid, else how it failed."""
    rows = with_validity(responses)
    error = attempt_error(F.col("status"), F.col("error"), F.col("_valid"))
    return rows.select("response_id", *REQUEST_KEYS, "attempt", "fetched_at", error.alias("error"), F.col("_valid").alias("valid")).dropDuplicates(["response_id"])


def _unanswered_and_valid(rows: DataFrame, patience: dt.timedelta) -> DataFrame:
    """``rows`` without the failed attempts that a valid one followed within ``patience``."""
    within = Window.partitionBy(*REQUEST_KEYS).orderBy(F.unix_micros("fetched_at")).rangeBetween(1, patience // dt.timedelta(microseconds=1))
    return rows.withColumn("_answers", F.count_if("valid").over(within)).where(F.col("valid") | (F.col("_answers") == 0)).drop("_answers")


def unanswered_attempts(rows: DataFrame, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """The failed ones of ``attempts`` that no later valid attempt of their request followed within ``patience``."""
    return _unanswered_and_valid(rows, patience).where(~F.col("valid")).select(*RESULT_COLUMNS)


def start_request_stream(stream: DataFrame, table_root: str, checkpoint: str, patience: dt.timedelta = PATIENCE, wait: dt.timedelta = WAIT,
                         trigger_once: bool = True) -> StreamingQuery:
    """Start the stream that matches the attempts of ``stream`` (landed API responses) under ``table_root``.

    ``wait`` is how much later than the newest attempt seen an attempt may arrive and still count as in time.
    """
    spark = stream.sparkSession

    def advance(batch: DataFrame, batch_id: int) -> None:
        found = store.committed(spark, table_root, TABLE)
        progress = json.loads(found[1]) if found else {"batch": -1, "newest": None, "folders": []}
        if batch_id <= progress["batch"]:
            return
        arrived = attempts(batch).persist()
        try:
            newest = max(filter(None, [progress["newest"], arrived.agg(F.unix_micros(F.max("fetched_at"))).first()[0]]), default=None)
            in_time = F.lit(True)
            if progress["newest"] is not None:
                in_time = F.col("fetched_at") >= F.timestamp_micros(F.lit(progress["newest"])) - F.lit(wait)
            matchable = arrived.where(in_time)
            if progress["folders"]:
                matchable = matchable.unionByName(spark.read.parquet(progress["folders"][-1]).where("open").drop("open")).dropDuplicates(["response_id"])
            # A failed attempt waits for valid ones up to `patience` later, a valid one for failed ones before it.
            last_use = F.when(F.col("valid"), F.col("fetched_at")).otherwise(F.col("fetched_at") + F.lit(patience))
            reachable = last_use >= F.timestamp_micros(F.lit(newest).cast("long")) - F.lit(wait)
            step = _unanswered_and_valid(matchable, patience).withColumn("open", F.coalesce(reachable, F.lit(False)))
            path = store.write_attempt(step.unionByName(arrived.where(~in_time).withColumn("open", F.lit(False))), table_root, TABLE)
            note = {"batch": batch_id, "newest": newest, "folders": [*progress["folders"], path]}
            store.commit(spark, table_root, TABLE, path, json.dumps(note))
        finally:
            arrived.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")).start()


def read_unanswered(spark: SparkSession, table_root: str, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """The unanswered failed attempts of everything seen so far, late attempts included."""
    folders = json.loads(store.committed(spark, table_root, TABLE)[1])["folders"]
    kept = spark.read.parquet(*folders).where("NOT open").unionByName(spark.read.parquet(folders[-1]).where("open"))
    return unanswered_attempts(kept.drop("open").dropDuplicates(["response_id"]), patience)
