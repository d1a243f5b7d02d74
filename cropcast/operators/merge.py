"""Merging history and live quotes into one quote per market and day.

The winner of every key is chosen with ``max_by`` over a total order instead of
a ``row_number`` window: the aggregate combines map-side before the shuffle,
so a hot key (one market-day seen on many pages, or a commodity holding a
third of the rows) is reduced in every task and never sorted in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key of a merged quote: one per state, commodity, district, market and day.
MERGE_KEY = ["state", "commodity", "district", "market", "arrival_date"]
#: Key of a daily series row.
SERIES_KEY = ["state", "district", "commodity"]
VALUE_FIELDS = ["variety", "grade", "min_price", "max_price", "modal_price"]
#: Origin fields that order competing quotes; see :func:`winner_order`.
WINNER_FIELDS = ["source_rank", "fetched_at", "page_id", "pos", "seq"]
ORIGIN_FIELDS = ["source", "seq", "page_id", "pos", "fetched_at", "source_rank"]


def tagged_history(history: DataFrame) -> DataFrame:
    """Clean history in the common quote shape, tagged with its origin."""
    return history.select(
        "state", "district", "market", "commodity", "arrival_date", *VALUE_FIELDS,
        F.lit("history").alias("source"), F.col("seq"),
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(0).alias("source_rank"))


def tagged_live(live: DataFrame) -> DataFrame:
    """Clean live quotes in the common quote shape, tagged with their origin."""
    return live.select(
        "state", "district", "market", "commodity", "arrival_date", *VALUE_FIELDS,
        F.lit("live").alias("source"), F.lit(None).cast("bigint").alias("seq"),
        F.col("page_id"), F.col("pos"), F.col("fetched_at"), F.lit(1).alias("source_rank"))


def union_quotes(history: DataFrame, live: DataFrame) -> DataFrame:
    """History and live quotes stacked by column name, each tagged with its origin."""
    return tagged_history(history).unionByName(tagged_live(live))


def winner_order() -> Column:
    """Total order of competing quotes: live over history, then the latest live
    row ``(fetched_at, page_id, pos)``, then the largest history ``seq``."""
    return F.struct(*WINNER_FIELDS)


def keep_latest(quotes: DataFrame, key: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULLs equal) holding the ``payload`` of the winning quote."""
    won = F.max_by(F.struct(*payload), winner_order()).alias("_won")
    return quotes.groupBy(*key).agg(won).select(*key, "_won.*")


def merged_quotes(history: DataFrame, live: DataFrame,
                  payload: Sequence[str] = (*VALUE_FIELDS, "source", "seq", "page_id", "pos")) -> DataFrame:
    """One quote per state, commodity, district, market and day, with its ``payload``; live wins."""
    merged = keep_latest(union_quotes(history, live), MERGE_KEY, payload)
    return merged.select("state", "district", "market", "commodity", "arrival_date", *payload)


def live_correction_audit(history: DataFrame, live: DataFrame) -> DataFrame:
    """Keys quoted by both sources, with the history and the winning live price.

    A single keyed aggregate computes both sides: ``max_by`` ignores rows whose
    ordering value is NULL, so each side's winner only sees its own rows.
    """
    q = union_quotes(history, live)
    is_live = F.col("source_rank") == 1
    audit = q.groupBy(*MERGE_KEY).agg(
        F.max_by("modal_price", F.when(~is_live, F.col("seq"))).alias("history_price"),
        F.max_by("modal_price", F.when(is_live, F.struct("fetched_at", "page_id", "pos")))
        .alias("live_price"),
        F.count_if(is_live).alias("n_live_versions"),
        F.count_if(~is_live).alias("_n_history"))
    return (audit.where((F.col("_n_history") > 0) & (F.col("n_live_versions") > 0))
            .select(*MERGE_KEY, "history_price", "live_price", "n_live_versions",
                    (F.col("live_price") != F.col("history_price")).alias("changed")))


def daily_mean(quotes: DataFrame, keys: Sequence[str], price: str = "modal_price") -> DataFrame:
    """Unweighted mean price and quote count per series and observed day."""
    return (quotes.groupBy(*keys, "arrival_date")
            .agg(F.avg(price).alias("modal_price"), F.count(F.lit(1)).alias("n_quotes")))


def daily_mean_prices(merged: DataFrame) -> DataFrame:
    """Mean modal price of the merged quotes per (state, district, commodity) and day."""
    return daily_mean(merged, SERIES_KEY)


def day_figures(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What price reports need of each series and observed day, however many quotes it has.

    Numbers of quotes in all and by source, and the sum, lowest and highest of their prices.
    """
    return quotes.groupBy(*keys, "arrival_date").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count_if(F.col("source") == "history").alias("n_history"),
        F.count_if(F.col("source") == "live").alias("n_live"), F.sum("modal_price").alias("price_sum"),
        F.min("modal_price").alias("min_price"), F.max("modal_price").alias("max_price"))
