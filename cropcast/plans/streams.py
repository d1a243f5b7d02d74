"""Streaming jobs over a data folder, run until the landed pages are processed.

Each run keeps its output and checkpoints in a fresh folder under the shared
checkpoint root, so a run is self-contained; restarting a stopped run means
calling the :mod:`cropcast.streaming.live` function again with the same
:class:`~cropcast.streaming.live.StreamPaths`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.plans.tables import LandedTables
from cropcast.session import scratch_path
from cropcast.streaming import live as streaming


def landed_live_pages(data_dir: str) -> str:
    """File pattern of the live feed pages landed in a data folder."""
    return f"{data_dir.rstrip('/')}/live_pages*.parquet"


def stream_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean live pages as a stream; the result is the sink after all pages."""
    paths = streaming.StreamPaths(scratch_path(spark, "live-ingest"))
    return streaming.ingest_live_stream(spark, landed_live_pages(data_dir), paths)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest live correction per quote key, maintained by a stream."""
    paths = streaming.StreamPaths(scratch_path(spark, "latest-quote"))
    return streaming.latest_quote_stream(spark, landed_live_pages(data_dir), paths)


def stream_hybrid_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean prices kept current as live pages stream over history."""
    history = LandedTables(spark, data_dir).history
    paths = streaming.StreamPaths(scratch_path(spark, "hybrid-refresh"))
    return streaming.hybrid_refresh_stream(spark, history, landed_live_pages(data_dir), paths)
