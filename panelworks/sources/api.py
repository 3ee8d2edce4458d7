"""Landed API fetch attempts: observation rows from valid responses, and failed requests.

A request is one (area_code, indicator_code) pair; it may have been tried up
to three times.  An attempt is valid when its status is 200 and its body is
a JSON array of at least two items, ``[metadata, records]``.  Rows landed
twice share a ``response_id`` and are identical, so every aggregate below is
insensitive to them (a minimum, a maximum by attempt, a distinct count).

Bodies are parsed once per attempt with ``from_json`` into an array of raw
JSON item texts, so validity, the record array and its elements all come
from built-in JSON functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.operators.panel import area_dimension

REQUEST_KEYS = ["area_code", "indicator_code"]
RECORD_SCHEMA = "array<struct<date:string,value:double>>"
INGEST_COLUMNS = [
    "area_code",
    "area_name",
    "is_benchmark",
    "indicator_code",
    "indicator_name",
    "indicator_group",
    "year",
    "value",
    "source",
    "response_id",
]


def _items(body: Column) -> Column:
    """The body's top-level array items as raw JSON texts; NULL unless the body is a JSON array."""
    return F.from_json(body, "array<string>", {"mode": "PERMISSIVE"})


def with_validity(responses: DataFrame) -> DataFrame:
    """Add ``_items`` and ``_valid`` (status 200 and a JSON array of at least two items)."""
    items = _items(F.col("body"))
    rows = responses.withColumn("_items", F.when(F.col("status") == 200, items))
    return rows.withColumn("_valid", F.coalesce(F.size("_items") >= 2, F.lit(False)))


def _attach_dimensions(df: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    area = area_dimension(areas)
    ind = indicators.select("indicator_code", "indicator_name", "indicator_group")
    return df.join(area, "area_code", "left").join(ind, "indicator_code", "left")


def ingest_api_responses(responses: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    """One observation row per record of each request's first valid attempt.

    ``min_by`` keeps, per request, the valid attempt with the smallest
    attempt number; it aggregates partially before the shuffle, so a request
    sends at most one body per map task.  A NULL record array (``[metadata,
    null]``) gives no rows.
    """
    valid = with_validity(responses).where(F.col("_valid"))
    first = valid.groupBy(*REQUEST_KEYS).agg(
        F.min_by(F.struct("response_id", F.col("_items")[1].alias("records")), F.col("attempt")).alias("_a")
    )
    records = first.select(
        *REQUEST_KEYS,
        F.col("_a.response_id").alias("response_id"),
        F.explode(F.from_json(F.col("_a.records"), RECORD_SCHEMA)).alias("_r"),
    )
    rows = records.select(
        *REQUEST_KEYS,
        F.col("_r.date").try_cast("int").alias("year"),
        F.col("_r.value").alias("value"),
        F.lit("api").alias("source"),
        "response_id",
    )
    return _attach_dimensions(rows, areas, indicators).select(*INGEST_COLUMNS)


def attempt_error(status: Column, error: Column, valid: Column) -> Column:
    """How an attempt failed: the error text, ``status code N`` or ``invalid json structure``."""
    return (
        F.when(status.isNull(), error)
        .when(status != 200, F.concat(F.lit("status code "), status.cast("string")))
        .when(~valid, F.lit("invalid json structure"))
    )


def failed_requests(responses: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    """Requests with no valid attempt, described by their last attempt."""
    rows = with_validity(responses)
    last = F.struct(attempt_error(F.col("status"), F.col("error"), F.col("_valid")).alias("error"), "url")
    per_request = rows.groupBy(*REQUEST_KEYS).agg(
        F.bool_or("_valid").alias("_any_valid"),
        F.max_by(last, F.col("attempt")).alias("_last"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
    )
    failed = per_request.where(~F.col("_any_valid")).select(
        *REQUEST_KEYS, F.col("_last.error").alias("error"), F.col("_last.url").alias("url"), "attempts"
    )
    out = _attach_dimensions(failed, areas, indicators)
    return out.select(
        "area_code",
        "area_name",
        "is_benchmark",
        "indicator_code",
        "indicator_name",
        "indicator_group",
        "error",
        "url",
        "attempts",
    )
