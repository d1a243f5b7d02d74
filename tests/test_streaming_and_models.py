"""Streams survive a stop and restart; stored models score the same after a reload."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropcast.operators import merge
from cropcast.sources import quotes
from cropcast.streaming import live as streaming


@pytest.fixture()
def landing(spark, data_root, scratch):
    """Split the landed live pages into three files that arrive one after another."""
    pages = quotes.read_live_pages(spark, os.path.join(data_root, "sf0.001", "live_pages.parquet"))
    ids = sorted(r["page_id"] for r in pages.select("page_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    parts = [pages.where(F.col("page_id") < cut1),
             pages.where((F.col("page_id") >= cut1) & (F.col("page_id") < cut2)),
             pages.where(F.col("page_id") >= cut2)]
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)

    def land(i):
        parts[i].coalesce(1).write.parquet(os.path.join(scratch, f"staged{i}"))
        for name in os.listdir(os.path.join(scratch, f"staged{i}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(scratch, f"staged{i}", name),
                           os.path.join(folder, f"pages{i}.parquet"))
    return pages, folder, land


def test_ingest_stream_is_exactly_once_across_restarts(spark, landing, scratch):
    pages, folder, land = landing
    paths = streaming.StreamPaths(os.path.join(scratch, "ingest"))
    land(0)
    first = streaming.ingest_live_stream(spark, folder, paths).count()
    land(1)
    land(2)
    streaming.ingest_live_stream(spark, folder, paths)
    final = streaming.ingest_live_stream(spark, folder, paths)
    batch = quotes.clean_live(pages).drop("source_rank")
    assert first <= final.count()
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    assert final.groupBy("page_id", "pos").count().where("count > 1").count() == 0
    rejects = spark.read.parquet(paths.quarantine)
    assert rejects.count() == quotes.live_rejects(pages).count()


def test_latest_quote_stream_matches_batch_after_restart(spark, landing, scratch):
    pages, folder, land = landing
    paths = streaming.StreamPaths(os.path.join(scratch, "latest"))
    land(0)
    streaming.latest_quote_stream(spark, folder, paths, max_files=1)
    land(1)
    land(2)
    got = streaming.latest_quote_stream(spark, folder, paths, max_files=1)
    live = quotes.clean_live(pages)
    expected = merge.keep_latest(
        live.withColumn("seq", F.lit(None).cast("bigint")), merge.MERGE_KEY,
        ["variety", "grade", "modal_price", "min_price", "max_price", "page_id", "pos"])
    cols = got.columns
    # Records dated more than 90 days behind the newest one may be dropped as
    # late; every other key must hold exactly the batch answer.
    newest = live.agg(F.max("fetched_at")).first()[0]
    cutoff = (newest - dt.timedelta(days=90)).date()
    extra = got.exceptAll(expected.select(*cols))
    missing = expected.select(*cols).exceptAll(got)
    assert extra.where(F.col("arrival_date") >= cutoff).count() == 0
    assert missing.where(F.col("arrival_date") >= cutoff).count() == 0
    assert got.where(F.col("arrival_date") >= cutoff).count() > 0


def test_quotes_dated_in_the_future_make_no_other_late(spark, scratch):
    def page(number, day, quoted):
        record = ("S", "D", "M", "C", None, None, quoted, "1", "1", "5")
        spark.createDataFrame([(number, dt.datetime(2026, 1, day), None, None, None, 10, [record])],
                              quotes.LIVE_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    folder, paths = os.path.join(scratch, "pages"), streaming.StreamPaths(os.path.join(scratch, "future"))
    for number, day, quoted in ((1, 1, "01/01/2099"), (2, 4, "03/01/2026"), (3, 5, "04/01/2026")):
        page(number, day, quoted)
        got = streaming.latest_quote_stream(spark, folder, paths)
    assert {r.page_id for r in got.collect()} == {1, 2, 3}


def test_hybrid_refresh_matches_batch_daily_means(spark, landing, data_root, scratch):
    pages, folder, land = landing
    raw = quotes.read_history_lines(spark, os.path.join(data_root, "sf0.001", "price_quotes.parquet"))
    history = quotes.clean_history(raw)
    paths = streaming.StreamPaths(os.path.join(scratch, "hybrid"))
    land(0)
    streaming.hybrid_refresh_stream(spark, history, folder, paths)
    land(1)
    land(2)
    got = streaming.hybrid_refresh_stream(spark, history, folder, paths, max_files=1)
    merged = merge.merged_quotes(history, quotes.clean_live(pages))
    kept = streaming.current_merged(spark, paths)
    assert kept.exceptAll(merged.select(kept.columns)).count() == 0 and kept.count() == merged.count()
    expected = merge.daily_mean_prices(merged)
    cols = got.columns
    assert got.count() == expected.count()
    diff = got.alias("g").join(expected.alias("e"), [
        F.col(f"g.{c}").eqNullSafe(F.col(f"e.{c}")) for c in streaming.DAILY_KEY])
    assert diff.where(F.abs(F.col("g.modal_price") - F.col("e.modal_price")) > 1e-9).count() == 0
    assert diff.count() == expected.count() and cols[-1] == "n_quotes"
