"""The panel's input tables, read lazily from Parquet with declared schemas.

Schemas are declared rather than inferred, so opening a table reads no
file footer on the driver, and only the declared columns are scanned.
Each table is opened on first use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each input table, columns in order.
TABLE_SCHEMAS = {
    "areas": "area_id bigint, area_code string, area_name string, region string, is_benchmark boolean",
    "indicators": (
        "indicator_code string, indicator_name string, indicator_group string, short_name string, "
        "unit string, direction string"
    ),
    "observations": (
        "area_code string, indicator_code string, year int, value string, source string, "
        "release_id string, reported_at timestamp"
    ),
    "api_responses": (
        "response_id bigint, area_code string, indicator_code string, attempt int, url string, "
        "status int, body string, error string, fetched_at timestamp"
    ),
    "landed_lines": "file_name string, line_no int, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class PanelTables:
    """Handles on the five input tables of one panel folder, each opened on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def areas(self) -> DataFrame:
        return read_table(self.spark, self.folder, "areas")

    @cached_property
    def indicators(self) -> DataFrame:
        return read_table(self.spark, self.folder, "indicators")

    @cached_property
    def observations(self) -> DataFrame:
        return read_table(self.spark, self.folder, "observations")

    @cached_property
    def api_responses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "api_responses")

    @cached_property
    def landed_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landed_lines")

    def delivered_before(self, instant: dt.datetime) -> PanelTables:
        """The same tables with only the observations delivered before ``instant``."""
        past = PanelTables(self.spark, self.folder)
        past.observations = self.observations.where(F.col("reported_at") < F.lit(instant))
        return past

    def index_part(self) -> PanelTables:
        """The same tables with only what the index is worked out from: its indicators, and no delivering channel.

        The channel never decides between two values, so ``source`` is NULL and not read.
        """
        part = PanelTables(self.spark, self.folder)
        part.areas = self.areas
        part.observations = self.observations.withColumn("source", F.lit(None).cast("string"))
        part.indicators = self.indicators.where(F.col("short_name").isNotNull())
        return part


def load_tables(spark: SparkSession, folder: str) -> PanelTables:
    return PanelTables(spark, folder)
