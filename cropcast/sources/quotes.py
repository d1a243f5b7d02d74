"""Price-quote sources: the landed history file, live feed pages and paged backfills.

Each source is read with a declared schema, flattened, and cleaned with the
same column expressions.  Cleaning never drops a row silently: every row is
either kept or given a reject reason, so ``kept + rejects == input`` holds
and can be audited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.functions.parse import parse_date, parse_price
from cropcast.functions.text import strip_space, title_case

#: Quote fields in the order the history file and the feed write them.
QUOTE_FIELDS = ["state", "district", "market", "commodity", "variety", "grade",
                "arrival_date", "min_price", "max_price", "modal_price"]
#: Place and commodity names, cleaned by title-casing.
NAME_FIELDS = ["state", "district", "market", "commodity"]
PRICE_FIELDS = ["min_price", "max_price", "modal_price"]

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

HISTORY_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType(), False)]
    + [T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

LIVE_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("filter_state", T.StringType()),
    T.StructField("filter_district", T.StringType()),
    T.StructField("filter_commodity", T.StringType()),
    T.StructField("row_limit", T.IntegerType(), False),
    T.StructField("records", T.ArrayType(RECORD_SCHEMA), False),
])

BACKFILL_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("run_id", T.LongType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("page_offset", T.IntegerType(), False),
    T.StructField("page_size", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("records", T.ArrayType(RECORD_SCHEMA), False),
])

#: Columns of a clean quote, after the source's own identifying columns.
CLEAN_QUOTE_COLUMNS = ["state", "district", "market", "commodity", "variety", "grade",
                       "arrival_date", "min_price", "max_price", "modal_price"]


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw history lines, every field as written."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_live_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed live feed responses with their nested records."""
    return spark.read.schema(LIVE_PAGE_SCHEMA).parquet(path)


def read_backfill_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages of bulk backfill runs."""
    return spark.read.schema(BACKFILL_PAGE_SCHEMA).parquet(path)


def cleaned_fields(recase_names: bool = True) -> list[Column]:
    """Clean columns for the raw quote fields in the current row."""
    name_fn = title_case if recase_names else strip_space
    cols = [name_fn(F.col(c)).alias(c) for c in NAME_FIELDS]
    cols += [F.col("variety"), F.col("grade")]
    cols.append(parse_date(F.col("arrival_date")).alias("arrival_date"))
    cols += [parse_price(F.col(c)).alias(c) for c in PRICE_FIELDS]
    return cols


def reject_reason(require_positive: bool = True) -> Column:
    """First failing check of a parsed quote, or NULL when it is usable."""
    reason = (F.when(F.col("arrival_date").isNull(), F.lit("bad_date"))
              .when(F.col("modal_price").isNull(), F.lit("bad_price")))
    if require_positive:
        reason = reason.when(F.col("modal_price") <= 0, F.lit("non_positive_price"))
    return reason


def parse_quotes(df: DataFrame, keep: list[str], recase_names: bool = True,
            require_positive: bool = True) -> DataFrame:
    """Parse every field once; keep the raw date and price texts for audits."""
    parsed = df.select(*keep, *cleaned_fields(recase_names),
                       F.col("arrival_date").alias("_raw_date"),
                       F.col("modal_price").alias("_raw_price"))
    return parsed.withColumn("_reject", reject_reason(require_positive))


def clean_history(raw: DataFrame) -> DataFrame:
    """Usable history quotes: cleaned names, dates and prices; ``seq`` is the line id.

    Lines without a date or a positive modal price are dropped (see
    :func:`history_rejects`); repeated lines all stay.
    """
    return (parse_quotes(raw, ["line_id"])
            .where(F.col("_reject").isNull())
            .select(F.col("line_id").alias("seq"), F.lit(0).alias("source_rank"),
                    *CLEAN_QUOTE_COLUMNS))


def history_rejects(raw: DataFrame) -> DataFrame:
    """History lines dropped by cleaning, with the first failing reason."""
    return (parse_quotes(raw, ["line_id"])
            .where(F.col("_reject").isNotNull())
            .select(F.lit("history").alias("source"), F.col("line_id"),
                    F.lit(None).cast("bigint").alias("page_id"),
                    F.lit(None).cast("int").alias("pos"),
                    F.col("_reject").alias("reason"),
                    F.col("_raw_date").alias("raw_date"),
                    F.col("_raw_price").alias("raw_price")))


def flatten_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per record of every page: ``pos`` is its 0-based place in ``records``.

    Pages without records add nothing.  ``posexplode`` runs inside the scan
    stage, so flattening never shuffles.
    """
    return (pages.select(*keep, F.posexplode("records").alias("pos", "rec"))
            .select(*keep, "pos", *[F.col(f"rec.{f}").alias(f) for f in QUOTE_FIELDS]))


def parse_live(pages: DataFrame) -> DataFrame:
    """Every live record parsed, identified by ``(page_id, pos)``."""
    flat = flatten_pages(pages, "page_id", "fetched_at").withColumn("pos", F.col("pos").cast("int"))
    return parse_quotes(flat, ["page_id", "pos", "fetched_at"])


def clean_live(pages: DataFrame) -> DataFrame:
    """Usable live quotes in feed order."""
    return (parse_live(pages).where(F.col("_reject").isNull())
            .select("page_id", "pos", "fetched_at",
                    F.lit(1).alias("source_rank"), *CLEAN_QUOTE_COLUMNS))


def live_rejects(pages: DataFrame) -> DataFrame:
    """Live records dropped by cleaning, with the first failing reason."""
    return (parse_quotes(flatten_pages(pages, "page_id"), ["page_id", "pos"])
            .where(F.col("_reject").isNotNull())
            .select(F.lit("live").alias("source"),
                    F.lit(None).cast("bigint").alias("line_id"),
                    F.col("page_id"), F.col("pos").cast("int").alias("pos"),
                    F.col("_reject").alias("reason"),
                    F.col("_raw_date").alias("raw_date"),
                    F.col("_raw_price").alias("raw_price")))


def quote_rejects(raw_history: DataFrame, live_pages: DataFrame) -> DataFrame:
    """Every history line and live record that cleaning drops, with its reason."""
    return history_rejects(raw_history).unionByName(live_rejects(live_pages))


def kept_backfill_pages(pages: DataFrame) -> DataFrame:
    """Pages of each run before its first empty page.

    The stop page of every run is found from the small ``(run_id, page_no)``
    projection, so the aggregate never moves record arrays; the join back is
    planned by AQE from the measured size of that per-run table.
    """
    stops = (pages.where(F.size("records") <= 0)
             .groupBy("run_id").agg(F.min("page_no").alias("_stop_page")))
    return (pages.join(stops, "run_id", "left")
            .where(F.col("_stop_page").isNull() | (F.col("page_no") < F.col("_stop_page")))
            .drop("_stop_page"))


def _parsed_backfill(pages: DataFrame, as_history: bool) -> DataFrame:
    flat = flatten_pages(kept_backfill_pages(pages), "run_id", "page_no", "page_id")
    return parse_quotes(flat, ["run_id", "page_no", "page_id", "pos"], recase_names=as_history,
                        require_positive=as_history)


def assemble_backfill(pages: DataFrame, as_history: bool = False) -> DataFrame:
    """Backfill quotes from every run's kept pages.

    Names are only stripped, not re-cased; zero and negative prices are kept;
    rows without a date or a modal price are dropped.  With ``as_history``
    names and prices follow the rules of history lines instead.
    """
    return (_parsed_backfill(pages, as_history)
            .where(F.col("_reject").isNull())
            .select("run_id", "page_no", F.col("pos").cast("int").alias("pos"),
                    *CLEAN_QUOTE_COLUMNS))


def backfill_rejects(pages: DataFrame) -> DataFrame:
    """Backfill records that the rules of history lines drop, with the first failing reason."""
    return (_parsed_backfill(pages, as_history=True)
            .where(F.col("_reject").isNotNull())
            .select(F.lit("backfill").alias("source"), F.lit(None).cast("bigint").alias("line_id"),
                    "page_id", F.col("pos").cast("int").alias("pos"), F.col("_reject").alias("reason"),
                    F.col("_raw_date").alias("raw_date"), F.col("_raw_price").alias("raw_price")))
