"""Profiles of landed CSV files that add up to a profile of them all.

A file is read once, when it lands.  What is kept of it, counts, extremes and
sketches of its distinct names, can be merged, so the profile of all files never
needs an older file again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.functions.parse import parse_date, parse_price
from cropcast.sources import ingest, landed_files, loads
from cropcast.sources.headers import resolve_header_names

NAMES = {"n_commodities": "commodity", "n_states": "state", "n_districts": "district"}
#: Columns a file should have; without the first two it gives no quotes.
WANTED = ["arrival_date", "modal_price", "commodity", "district", "market", "max_price", "min_price", "state"]
#: Registers of a sketch, as a power of two: distinct counts are off by about one percent.
SKETCH = 14
COUNTS = ["n_lines", "n_rejected", "n_bad_dates", "n_null_prices"]


def profile_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per file of either table, with sketches where the profile has distinct counts.

    Rejected lines, those with too many fields or no header, count as such and give no values.
    """
    fields = landed_files.split_landed_lines(lines, headers)
    read = F.col("fault").isNull()
    value = lambda c: F.when(read, c)
    date, price = parse_date(F.col("arrival_date")), parse_price(F.col("modal_price"))
    profile = fields.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.count_if(~read).alias("n_rejected"),
        F.count_if(read & date.isNull()).alias("n_bad_dates"), F.count_if(read & price.isNull()).alias("n_null_prices"),
        F.min(value(date)).alias("date_min"), F.max(value(date)).alias("date_max"),
        F.min(value(price)).alias("price_min"), F.max(value(price)).alias("price_max"),
        *[F.hll_sketch_agg(value(F.col(c)), SKETCH).alias(name) for name, c in NAMES.items()])
    columns = resolve_header_names(headers).groupBy("file_id").agg(F.collect_set("canonical").alias("columns"))
    missing = F.sort_array(F.array_except(F.array(*[F.lit(c) for c in WANTED]), F.coalesce("columns", F.array().cast("array<string>"))))
    return profile.join(columns, "file_id", "full").withColumn("missing_columns", missing).drop("columns").fillna(0, COUNTS)


def _with_counts(profiles: DataFrame) -> DataFrame:
    loadable = ~F.arrays_overlap("missing_columns", F.array(F.lit("arrival_date"), F.lit("modal_price")))
    count: dict[str, Column] = {name: F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("bigint") for name in NAMES}
    return profiles.withColumns(count).select(
        "file_id", "n_lines", "n_rejected", "date_min", "date_max", "n_bad_dates", *NAMES, "price_min", "price_max",
        "n_null_prices", "missing_columns", loadable.alias("loadable"))


def add_profiles(lines: DataFrame, headers: DataFrame, root: str) -> bool:
    """Profile the files that have none under ``root`` yet; False if there are none."""
    found = ingest.new_files(lines, headers, root)
    if not found:
        return False
    files, name = found
    lines, headers = (df.join(files, "file_id", "left_semi") for df in (lines, headers))
    return loads.save_load(lines.sparkSession, root, name, {"files": files, "profiles": profile_files(lines, headers)})


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """All kept profiles, and one with a NULL ``file_id`` for all files together."""
    profiles = loads.read_loads(spark, root, "profiles")
    total = profiles.agg(
        F.lit(None).cast("bigint").alias("file_id"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.min("date_min").alias("date_min"), F.max("date_max").alias("date_max"), F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"), *[F.hll_union_agg(name).alias(name) for name in NAMES],
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("missing_columns")))).alias("missing_columns"))
    return _with_counts(profiles.unionByName(total))
