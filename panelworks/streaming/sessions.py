"""Sessions of deliveries, kept while the feed streams in.

A session is a longest run of an area's rows in which each follows the one
before within a gap.  Every micro-batch extends the open sessions, closes those
that no row in time can reach any more and puts rows that come later than the
waiting time aside.  It writes only these; sessions closed earlier stay as they
are.  Sessions that are near each other merge whatever made them, so the result
joins closed and open sessions and late rows, and no order of arrival changes it.

What a batch wrote and how far the stream had come are committed together, so a
replayed batch is recognised and a restart goes on from there.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelworks.functions.values import parse_decimal
from panelworks.sources import store

TABLE = "delivery_sessions"
GAP = dt.timedelta(hours=24)
WAIT = dt.timedelta(days=7)


def _joined(runs: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Runs of the same keys that lie within ``gap`` of each other, made one."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("session_start") > reached + F.lit(gap))).cast("int")
    numbered = runs.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("delivered_rows").alias("delivered_rows"), F.sum("missing_value_rows").alias("missing_value_rows")).drop("_session")


def merged_sessions(runs: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions that ``runs`` make up.

    Runs are joined within each month first, so an area that holds a large share of all rows is spread over tasks.
    """
    within = _joined(runs.withColumn("_month", F.date_trunc("month", "session_start")), ["area_code", "_month"], gap).drop("_month")
    return _joined(within, ["area_code"], gap)


def delivery_runs(rows: DataFrame) -> DataFrame:
    """Rows of one area and instant as a run of no length, collapsed before they are shuffled."""
    return rows.groupBy("area_code", F.col("reported_at").alias("session_start")).agg(
        F.max("reported_at").alias("session_end"), F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(parse_decimal(F.col("value")).isNull()).alias("missing_value_rows"))


def start_session_stream(stream: DataFrame, table_root: str, checkpoint: str, gap: dt.timedelta = GAP, wait: dt.timedelta = WAIT,
                         trigger_once: bool = True) -> StreamingQuery:
    """Start the stream that keeps the sessions of ``stream`` under ``table_root``.

    A session is closed ``wait`` after the last instant at which a row could
    have extended it, in the time of the newest row seen.
    """
    spark = stream.sparkSession

    def instant(micros: int) -> Column:
        return F.timestamp_micros(F.lit(micros))

    def advance(batch: DataFrame, batch_id: int) -> None:
        found = store.committed(spark, table_root, TABLE)
        progress = json.loads(found[1]) if found else {"batch": -1, "newest": None, "folders": []}
        if batch_id <= progress["batch"]:
            return
        runs = delivery_runs(batch).persist()
        try:
            newest = max(filter(None, [progress["newest"], runs.agg(F.unix_micros(F.max("session_end"))).first()[0]]), default=None)
            in_time = F.lit(True)
            if progress["newest"] is not None:
                in_time = F.col("session_start") >= instant(progress["newest"]) - F.lit(wait)
            going_on = runs.where(in_time)
            if progress["folders"]:
                going_on = going_on.unionByName(spark.read.parquet(progress["folders"][-1]).where("state = 'open'").drop("state"))
            closed = F.col("session_end") + F.lit(gap) < (instant(newest) - F.lit(wait) if newest is not None else F.lit(None))
            state = F.when(closed, "closed").otherwise("open")
            step = merged_sessions(going_on, gap).withColumn("state", state).unionByName(runs.where(~in_time).withColumn("state", F.lit("late")))
            path = store.write_attempt(step, table_root, TABLE)
            note = {"batch": batch_id, "newest": newest, "folders": [*progress["folders"], path]}
            store.commit(spark, table_root, TABLE, path, json.dumps(note))
        finally:
            runs.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")).start()


def session_parts(spark, table_root: str) -> DataFrame:
    """All closed sessions, the open ones of the last batch and the late rows, with their ``state``."""
    folders = json.loads(store.committed(spark, table_root, TABLE)[1])["folders"]
    kept = spark.read.parquet(*folders).where("state <> 'open'")
    return kept.unionByName(spark.read.parquet(folders[-1]).where("state = 'open'"))


def read_sessions(spark, table_root: str, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions of all rows seen so far, late ones included."""
    return merged_sessions(session_parts(spark, table_root).drop("state"), gap)
