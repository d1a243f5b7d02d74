"""Access to the landed tables of one data folder, cleaned on read.

Jobs take a folder path and read each table as ``<folder>/<name>.parquet``.
Clean history and live quotes are derived lazily from the raw tables; in a
production pipeline the ingest jobs write them once and later jobs read the
written tables instead (see :mod:`cropcast.sources.sinks`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cropcast.sources import quotes as q


class LandedTables:
    """The raw and cleaned tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def raw_history(self) -> DataFrame:
        return q.read_history_lines(self.spark, self.path("price_quotes"))

    @cached_property
    def live_pages(self) -> DataFrame:
        return q.read_live_pages(self.spark, self.path("live_pages"))

    @cached_property
    def backfill_pages(self) -> DataFrame:
        return q.read_backfill_pages(self.spark, self.path("backfill_pages"))

    @cached_property
    def history(self) -> DataFrame:
        """Clean history quotes."""
        return q.clean_history(self.raw_history)

    @cached_property
    def live(self) -> DataFrame:
        """Clean live quotes."""
        return q.clean_live(self.live_pages)

    @property
    def requests(self) -> DataFrame:
        return self.table("forecast_requests")

    @property
    def saved_models(self) -> DataFrame:
        return self.table("saved_models")

    @property
    def geocache(self) -> DataFrame:
        return self.table("geocache")

    @property
    def geocoder_results(self) -> DataFrame:
        return self.table("geocoder_results")

    @property
    def landed_headers(self) -> DataFrame:
        return self.table("landed_headers")

    @property
    def landed_lines(self) -> DataFrame:
        return self.table("landed_lines")

    @property
    def saved_model_trees(self) -> DataFrame:
        return self.table("saved_model_trees")
