"""One stored price table fed by several sources.

Every load is reduced to one row per source and quote key before it is kept:
the winning quote, its rank and how many quotes stood behind it.  The current
table merges those rows, so a new source joins without reading the others'
raw data again, and the order of loads does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators.merge import MERGE_KEY, VALUE_FIELDS
from cropcast.sources import loads

#: Sources from weakest to strongest, with the columns that order their quotes.
SOURCES = {
    "history": ["seq"],
    "file": ["line_id"],
    "backfill": ["run_id", "page_no", "pos"],
    "live": ["fetched_at", "page_id", "pos"],
}


def _order(source: str, quotes: DataFrame) -> Column:
    """A comparable rank of a quote: its source's strength, then up to three numbers."""
    parts = [F.unix_micros(c) if quotes.schema[c].dataType.typeName() == "timestamp" else F.col(c).cast("bigint")
             for c in SOURCES[source]]
    parts += [F.lit(0).cast("bigint")] * (3 - len(parts))
    return F.struct(F.lit(list(SOURCES).index(source)).alias("strength"), *[p.alias(f"o{i}") for i, p in enumerate(parts)])


def summarize_source(source: str, quotes: DataFrame) -> DataFrame:
    """One row per key of a source's clean quotes: ``won``, its ``rank`` and ``n_quotes``."""
    ranked = quotes.withColumn("rank", _order(source, quotes))
    return ranked.groupBy(*MERGE_KEY).agg(
        F.max_by(F.struct(*VALUE_FIELDS), "rank").alias("won"), F.max("rank").alias("rank"),
        F.count(F.lit(1)).alias("n_quotes")).withColumn("source", F.lit(source))


def load_source(source: str, quotes: DataFrame, path: str, load: str, rejects: DataFrame | None = None) -> bool:
    """Keep a source's summary, and its dropped rows if given, as a named load under ``path``.

    A load that finished before changes nothing and returns False; one that stopped
    midway left nothing behind and can be repeated.
    """
    tables = {"summaries": summarize_source(source, quotes)} | ({} if rejects is None else {"rejects": rejects})
    return loads.save_load(quotes.sparkSession, path, load, tables)


def current_prices(summaries: DataFrame) -> DataFrame:
    """The current quote of every key, where it comes from and how many quotes and sources it had."""
    return summaries.groupBy(*MERGE_KEY).agg(
        F.max_by(F.struct("won", "source"), "rank").alias("best"), F.sum("n_quotes").alias("n_quotes"),
        F.size(F.collect_set("source")).alias("n_sources")).select(
        *MERGE_KEY, "best.won.*", "best.source", "n_quotes", "n_sources")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The current prices over all loads kept under ``path``."""
    return current_prices(loads.read_loads(spark, path, "summaries"))
