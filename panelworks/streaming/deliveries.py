"""Observation deliveries as they arrive: a streamed current table, per-release counts, release merges.

Three ways to keep results current while deliveries keep landing:

* ``start_current_stream``: Structured Streaming.  A stateful aggregation
  keeps, per grid cell, the winning delivery (latest ``reported_at``, then
  greatest ``release_id``, then greatest value text).  ``max`` over that
  struct is order-insensitive, so rows may arrive in any order and in any
  batch sizes; no watermark is set because no row may be dropped as late.
  Each micro-batch upserts the changed cells into a stored current table.
* ``start_delivery_count_stream``: per (release, area) partial counts kept as
  streaming state and upserted into a stored pair table; the per-release
  figures (distinct areas included) are an aggregate over that table, so
  no distinct aggregate has to run inside the stream.
* ``merge_releases``: a batch job that applies releases in ascending order
  into a stored current table and records every release merged with its row
  count, so a stopped run resumes from the next one and a release that has
  grown since is merged again.  A commit adds its deliveries beside the rows
  stored before, readers see the winner of both, and the last commit of a run
  rewrites them as one row per cell, so no row is rewritten for every commit.

Progress lives in the streaming checkpoint or in a note committed together with
the stored table; stored versions are written to new folders and committed by
marker (``panelworks.sources.store``), so a replayed micro-batch or a
resumed run publishes the same result and never deletes anything.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelworks.functions.dimensions import keep_members
from panelworks.functions.values import parse_decimal
from panelworks.operators.observations import CELL_KEYS
from panelworks.session import new_run_id
from panelworks.sources import store
from panelworks.spec import DEFAULT_GRID, GridSpec

OBSERVATION_SCHEMA = (
    "area_code string, indicator_code string, year int, value string, source string, "
    "release_id string, reported_at timestamp"
)
WINNER_FIELDS = ("reported_at", "release_id", "value", "source")
CURRENT_COLUMNS = ["area_code", "indicator_code", "year", "value", "source", "release_id", "reported_at"]
PAIR_KEYS = ["release_id", "area_code"]


def _winners(rows: DataFrame, indicators: DataFrame, grid: GridSpec, *extra_keys: str) -> DataFrame:
    """The winning delivery of every cell with a known indicator and a grid year; areas are checked afterwards."""
    rows = keep_members(rows.where(F.col("year").between(grid.first_year, grid.last_year)), "indicator_code", indicators, "indicator_code")
    return rows.groupBy(*CELL_KEYS, *extra_keys).agg(F.max(F.struct(*WINNER_FIELDS)).alias("_w"))


def current_rows(stored: DataFrame) -> DataFrame:
    """The stored current table in its published shape (value parsed to a double)."""
    return stored.select(
        *CELL_KEYS,
        parse_decimal(F.col("_w.value")).alias("value"),
        F.col("_w.source").alias("source"),
        F.col("_w.release_id").alias("release_id"),
        F.col("_w.reported_at").alias("reported_at"),
    )


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The stored rows of table ``name``, one per key, or None if nothing is committed.

    Only the current table can have deliveries beside its own files, listed in its note.
    """
    found = store.committed(spark, root, name)
    if found is None:
        return None
    path, note = found
    rows, added = spark.read.parquet(path), note.splitlines()[1:]
    if not added:
        return rows
    deliveries = spark.read.schema(rows.schema).parquet(*[f"{root}/{folder}" for folder in added])
    return rows.unionByName(deliveries).groupBy(*CELL_KEYS).agg(F.max("_w").alias("_w"))


def _upsert(spark: SparkSession, root: str, name: str, updates: DataFrame, keys: list[str]) -> None:
    """New version of table ``name`` = stored rows of untouched keys + ``updates``; committed by marker.

    Keys compare null-safely, so a NULL key is one key like any other.
    """
    updates = updates.persist()
    try:
        old = _stored(spark, root, name)
        if old is None:
            merged = updates
        else:
            touched = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
            same_key = [old[k].eqNullSafe(touched[f"_u_{k}"]) for k in keys]
            merged = old.join(touched, same_key, "left_anti").unionByName(updates)
        store.publish(merged, root, name)
    finally:
        updates.unpersist()


# ---------------------------------------------------------------------------
# Streamed current table


def start_current_stream(
    stream: DataFrame,
    areas: DataFrame,
    indicators: DataFrame,
    table_root: str,
    checkpoint: str,
    grid: GridSpec = DEFAULT_GRID,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``table_root/current_observations`` equal to the current values."""
    spark = stream.sparkSession
    winners = _winners(stream, indicators, grid)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = keep_members(batch, "area_code", areas, "area_code").select(*CELL_KEYS, "_w")
        _upsert(spark, table_root, "current_observations", known, CELL_KEYS)

    writer = winners.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored current table kept by ``start_current_stream`` or ``merge_releases``."""
    stored = _stored(spark, table_root, "current_observations")
    if stored is None:
        raise FileNotFoundError(f"no current table is committed under {table_root}")
    return current_rows(stored)


# ---------------------------------------------------------------------------
# Streamed per-release delivery counts


def start_delivery_count_stream(
    stream: DataFrame,
    indicators: DataFrame,
    table_root: str,
    checkpoint: str,
    grid: GridSpec = DEFAULT_GRID,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps per (release, area) delivery counts in ``table_root/release_area_counts``."""
    spark = stream.sparkSession
    known = indicators.select("indicator_code", F.lit(True).alias("_known")).distinct()
    rows = stream.join(known, "indicator_code", "left")
    fits = F.coalesce(F.col("_known") & F.col("year").between(grid.first_year, grid.last_year), F.lit(False))
    pairs = rows.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(parse_decimal(F.col("value")).isNull()).alias("missing_value_rows"),
        F.count_if(~fits).alias("misfit_rows"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, table_root, "release_area_counts", batch, PAIR_KEYS)

    writer = pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def release_counts(pairs: DataFrame, areas: DataFrame) -> DataFrame:
    """Per release: delivered, missing-value and orphan rows, and distinct areas as delivered.

    All rows of an unknown area are orphans; of a known one those with an
    unknown indicator or a year outside the grid.
    """
    flagged = pairs.join(areas.select("area_code", F.lit(True).alias("_known")), "area_code", "left")
    orphans = F.when(F.col("_known"), F.col("misfit_rows")).otherwise(F.col("delivered_rows"))
    return flagged.groupBy("release_id").agg(
        F.sum("delivered_rows").cast("long").alias("delivered_rows"),
        F.sum("missing_value_rows").cast("long").alias("missing_value_rows"),
        F.sum(orphans).cast("long").alias("orphan_rows"),
        F.count("area_code").alias("distinct_areas"),
    )


def read_release_counts(spark: SparkSession, table_root: str, areas: DataFrame) -> DataFrame:
    return release_counts(store.read_committed(spark, table_root, "release_area_counts"), areas)


# ---------------------------------------------------------------------------
# Batch merge of releases


def merge_releases(
    observations: DataFrame,
    areas: DataFrame,
    indicators: DataFrame,
    table_root: str,
    grid: GridSpec = DEFAULT_GRID,
    releases_per_commit: int = 12,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Merge releases into ``table_root/current_observations`` in ascending ``release_id`` order.

    A release is merged when its row count differs from the one recorded, so
    rows that arrive late for an old release are merged too.  The feed is read
    once into its winning deliveries, stored by commit; ``releases_per_commit``
    releases are then applied at a time (the merge rule is associative, so
    applying them together equals applying them one by one).  The releases
    merged are recorded with the table in one commit, as are the folders that
    hold deliveries not yet rewritten into the table's own files.  ``stop_after_commits``
    ends the run early, as a stop would.  Returns the stored table.
    """
    spark = observations.sparkSession
    release = F.coalesce("release_id", F.lit(""))
    # One row per monthly release: the list grows with time, not with data.
    delivered = dict(map(tuple, observations.groupBy(release).count().collect()))
    done = merged_releases(spark, table_root)
    pending = sorted(r for r, n in delivered.items() if done.get(r) != n)
    chunks = [pending[i : i + releases_per_commit] for i in range(0, len(pending), releases_per_commit)]
    if not chunks and store.committed_path(spark, table_root, "current_observations") is None:
        chunks = [[]]
    place = F.array_position(F.array(*map(F.lit, pending)).cast("array<string>"), release) - 1
    rows = observations.withColumn("_commit", F.floor(place / releases_per_commit).cast("int")).where(F.col("_commit") >= 0)
    winners = keep_members(_winners(rows, indicators, grid, "_commit"), "area_code", areas, "area_code")
    staged = f"pending/{new_run_id()}"
    if chunks:
        winners.write.partitionBy("_commit").parquet(f"{table_root}/{staged}")
        filled = {r[0] for r in spark.read.schema(winners.schema).parquet(f"{table_root}/{staged}").select("_commit").distinct().collect()}
    for number, chunk in enumerate(chunks[:stop_after_commits]):
        done |= {r: delivered[r] for r in chunk}
        found = store.committed(spark, table_root, "current_observations")
        if found is None:
            first = spark.read.schema(winners.schema).parquet(f"{table_root}/{staged}").where(F.col("_commit") == number)
            store.publish(first.select(*CELL_KEYS, "_w"), table_root, "current_observations", note=json.dumps(done))
            continue
        path, note = found
        added = note.splitlines()[1:] + [f"{staged}/_commit={number}"] * (number in filled)
        store.commit(spark, table_root, "current_observations", path, "\n".join([json.dumps(done), *added]))
        if number == len(chunks) - 1 and added:
            store.publish(_stored(spark, table_root, "current_observations"), table_root, "current_observations", note=json.dumps(done))
    return read_current_table(spark, table_root)


def merged_releases(spark: SparkSession, table_root: str) -> dict[str, int]:
    """The releases merged so far and how many rows each had."""
    found = store.committed(spark, table_root, "current_observations")
    return json.loads(found[1].partition("\n")[0]) if found and found[1] else {}


def last_merged_release(spark: SparkSession, table_root: str) -> str | None:
    return max(merged_releases(spark, table_root), default=None)
