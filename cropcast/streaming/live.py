"""Structured Streaming jobs over landed live feed pages.

Pages land as Parquet files.  Each job reads them as a file stream with the
declared page schema, runs with a checkpoint under the shared checkpoint
folder, and can be stopped and restarted at any point:

* :func:`ingest_live_stream` cleans pages into a file sink (exactly once:
  the sink's own log and the checkpoint agree on every committed batch) and
  quarantines rejected records the same way;
* :func:`latest_quote_stream` keeps the newest correction of every live
  quote in an update-mode aggregate bounded by a 90-day event-time watermark;
* :func:`hybrid_refresh_stream` upserts live quotes over history and
  recomputes the daily means of the touched days only.

Sinks that must reflect updates are written as per-batch change sets
(``batch=<id>`` folders replaced on replay, so a replayed batch writes the
same files again); readers resolve the newest version of each key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cropcast.operators import merge
from cropcast.session import materialize
from cropcast.sources import quotes as q

#: Live records dated this far before the newest seen record may be dropped.
LATENESS = "90 days"
MERGE_KEY = merge.MERGE_KEY
DAILY_KEY = ["state", "district", "commodity", "arrival_date"]


def read_page_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Landed live pages under ``source`` (a folder or a file pattern) as a stream."""
    reader = spark.readStream.schema(q.LIVE_PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output, quarantine and checkpoints."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def ingest_live_stream(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files: int | None = None) -> DataFrame:
    """Clean landed pages into the output table until the available pages are done.

    Returns the output table as a batch DataFrame.  Rerunning after a stop
    continues from the checkpoint: no page is lost or written twice.
    """
    pages = read_page_stream(spark, source, max_files)
    kept = q.clean_live(pages).drop("source_rank")
    rejected = q.live_rejects(pages)
    runs = [
        kept.writeStream.format("parquet").option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint("kept"))
        .trigger(availableNow=True).start(),
        rejected.writeStream.format("parquet").option("path", paths.quarantine)
        .option("checkpointLocation", paths.checkpoint("rejected"))
        .trigger(availableNow=True).start(),
    ]
    for run in runs:
        run.awaitTermination()
    return spark.read.parquet(paths.output)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed batch."""
    df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def latest_versions(spark: SparkSession, folder: str, key: list[str],
                    order: list[str]) -> DataFrame:
    """The newest row per key from a folder of per-batch change sets."""
    changes = spark.read.parquet(folder)
    payload = [c for c in changes.columns if c not in key and c != "batch"]
    won = F.max_by(F.struct(*payload), F.struct(*order)).alias("_won")
    return changes.groupBy(*key).agg(won).select(*key, "_won.*")


def latest_quote_stream(spark: SparkSession, source: str, paths: StreamPaths,
                        max_files: int | None = None) -> DataFrame:
    """Newest correction of each live quote per state, commodity, district, market, day.

    The aggregate keeps one state row per key and emits changed keys in
    update mode; the watermark lets Spark drop the state of days more than 90
    days behind the newest fetch seen.  Event time is the quote date, but never
    later than the fetch, so a quote dated in the future makes no other one late.
    """
    live = (q.clean_live(read_page_stream(spark, source, max_files))
            .withColumn("_event_time", F.least(F.col("arrival_date").cast("timestamp"), "fetched_at"))
            .withWatermark("_event_time", LATENESS))
    payload = ["variety", "grade", "modal_price", "min_price", "max_price", "fetched_at",
               "page_id", "pos"]
    latest = (live.groupBy(*MERGE_KEY, "_event_time")
              .agg(F.max_by(F.struct(*payload), F.struct("fetched_at", "page_id", "pos"))
                   .alias("_won"))
              .select(*MERGE_KEY, "_won.*"))
    run = (latest.writeStream.outputMode("update")
           .foreachBatch(lambda df, batch_id: _write_batch(df, paths.output, batch_id))
           .option("checkpointLocation", paths.checkpoint("latest"))
           .trigger(availableNow=True).start())
    run.awaitTermination()
    table = latest_versions(spark, paths.output, MERGE_KEY, ["fetched_at", "page_id", "pos"])
    return table.select(*MERGE_KEY, "variety", "grade", "modal_price", "min_price", "max_price",
                        "page_id", "pos")


def _month() -> Column:
    return F.year("arrival_date") * 100 + F.month("arrival_date")


def _stored_history(spark: SparkSession, path: str) -> DataFrame | None:
    """History written by an earlier run, or None if none was completed."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def hybrid_refresh_stream(spark: SparkSession, history: DataFrame, source: str,
                          paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Upsert streamed live quotes over history and keep daily means current.

    ``history`` is read on the first run only: it is merged into batch ``-1`` of
    both change sets and stored by month.  Every micro-batch appends its clean
    live rows to a live log, then recomputes the merged quotes and daily means
    of the days it touches from that month's history and the live log of those
    days.  Replaying a batch rewrites the same files.  Returns the current daily
    table.
    """
    merged_dir, daily_dir, log_dir = (f"{paths.root}/merged", f"{paths.output}",
                                      f"{paths.root}/live_log")
    stored = _stored_history(spark, f"{paths.root}/history")
    if stored is None:
        clean = materialize(history, "stream-history")
        seed = merge.merged_quotes(clean, q.clean_live(spark.createDataFrame([], q.LIVE_PAGE_SCHEMA)))
        _write_batch(seed, merged_dir, -1)
        _write_batch(merge.daily_mean_prices(seed), daily_dir, -1)
        # Written last: a run that stopped before it starts over.
        clean.withColumn("month", _month()).hint("rebalance", F.col("month")).write.mode("append").partitionBy(
            "month").parquet(f"{paths.root}/history")
        stored = _stored_history(spark, f"{paths.root}/history")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log_dir, batch_id)
        touched = batch.select(*DAILY_KEY).distinct()
        live_log = spark.read.parquet(log_dir).drop("batch")
        live_days = live_log.join(touched, [live_log[c].eqNullSafe(touched[c]) for c in DAILY_KEY],
                                  "left_semi")
        months = [row[0] for row in touched.select(_month()).distinct().collect()]
        past = stored.where(F.col("month").isin(months)).drop("month")
        hist_days = past.join(touched, [past[c].eqNullSafe(touched[c]) for c in DAILY_KEY], "left_semi")
        merged = merge.merged_quotes(hist_days, live_days)
        _write_batch(merged, merged_dir, batch_id)
        _write_batch(merge.daily_mean_prices(merged), daily_dir, batch_id)

    live = q.clean_live(read_page_stream(spark, source, max_files))
    run = (live.writeStream.foreachBatch(refresh)
           .option("checkpointLocation", paths.checkpoint("refresh"))
           .trigger(availableNow=True).start())
    run.awaitTermination()
    return current_daily(spark, paths)


def current_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Daily table after all committed batches: the newest version of every day."""
    changes = spark.read.parquet(paths.output)
    won = F.max_by(F.struct("modal_price", "n_quotes"), F.col("batch")).alias("_won")
    return (changes.groupBy(*DAILY_KEY).agg(won)
            .select(*DAILY_KEY, "_won.modal_price", "_won.n_quotes"))


def current_merged(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Merged quotes after all committed batches: the newest version of every key."""
    changes = spark.read.parquet(f"{paths.root}/merged")
    payload = [c for c in changes.columns if c not in MERGE_KEY and c != "batch"]
    won = F.max_by(F.struct(*payload), F.col("batch")).alias("_won")
    return changes.groupBy(*MERGE_KEY).agg(won).select(*MERGE_KEY, "_won.*")
