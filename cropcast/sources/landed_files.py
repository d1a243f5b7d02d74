"""Landed CSV files: every line read under its own file's header.

Files name and order their columns as they like.  The header table says where
each quote column stands in each file, so all files are read in one pass and
lines differ only in the positions they take their fields from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.functions.text import strip_space
from cropcast.sources import quotes as q
from cropcast.sources.headers import resolve_header_names

#: A field with the comma after it; a quoted field may hold commas and doubled quotes.
FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_line(line: Column) -> Column:
    """The fields of a CSV line, unquoted; empty fields are NULL."""
    def plain(field: Column) -> Column:
        quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
        inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD), F.lit(1)), plain)


def column_places(headers: DataFrame) -> DataFrame:
    """One row per file: the place of each quote column, NULL if absent, and ``n_columns``.

    Variety and grade are the first columns so named; all others are resolved
    by :func:`cropcast.sources.headers.resolve_header_names`.
    """
    name = F.lower(strip_space("header"))
    canonical = F.coalesce("canonical", F.when(name.isin("variety", "grade"), name))
    return resolve_header_names(headers).withColumn("name", canonical).groupBy("file_id").agg(
        (F.max("pos") + 1).alias("n_columns"),
        *[F.min(F.when(F.col("name") == c, F.col("pos"))).alias(f"at_{c}") for c in q.QUOTE_FIELDS])


def incomplete_files(headers: DataFrame) -> DataFrame:
    """Files that can give no quotes: ``file_id, missing`` lists the absent date and price columns."""
    absent = F.filter(F.array(*[F.when(F.col(f"at_{c}").isNull(), F.lit(c)) for c in ("arrival_date", "modal_price")]),
                      lambda c: c.isNotNull())
    return column_places(headers).select("file_id", absent.alias("missing")).filter(F.size("missing") > 0)


def split_landed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The quote fields of every line as written, and in ``fault`` why a line can't be read."""
    placed = lines.select("line_id", "file_id", "line", split_line(F.col("line")).alias("fields")).join(
        column_places(headers), "file_id", "left")
    fault = (F.when(F.col("n_columns").isNull(), F.lit("no_header"))
             .when(F.size("fields") > F.col("n_columns"), F.lit("too_many_fields")))
    return placed.select("line_id", "file_id", fault.alias("fault"),
                         *[F.get("fields", F.col(f"at_{c}")).alias(c) for c in q.QUOTE_FIELDS])


def parse_landed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line parsed like a history line, with the reason in ``_reject`` if it gives no quote."""
    parsed = q.parse_quotes(split_landed_lines(lines, headers), ["line_id", "file_id", "fault"])
    return parsed.withColumn("_reject", F.coalesce("fault", "_reject")).drop("fault")


def clean_landed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Usable quotes of all landed files, cleaned like history lines; repeated lines all stay."""
    return parse_landed_lines(lines, headers).where(F.col("_reject").isNull()).select(
        "line_id", "file_id", *q.CLEAN_QUOTE_COLUMNS)


def landed_rejects(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines that give no quote, with the reason, in the shape of the other sources' rejects."""
    return parse_landed_lines(lines, headers).where(F.col("_reject").isNotNull()).select(
        F.lit("file").alias("source"), "line_id", F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("pos"), F.col("_reject").alias("reason"),
        F.col("_raw_date").alias("raw_date"), F.col("_raw_price").alias("raw_price"))
