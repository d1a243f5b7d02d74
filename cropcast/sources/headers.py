"""Mapping the header lines of landed CSV files to canonical quote columns.

Landed files name their columns inconsistently (`` Crop ``, ``Price Date``,
``Modal Price (Rs)``, ``market_name``).  The mapping is computed for every
column of every file at once from the header table; the result drives a single
aliased ``select`` when such a file is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.text import strip_space

#: Exact header names accepted for each canonical quote column.
EXACT_ALIASES = {
    "state": ["state", "State"],
    "district": ["district", "District"],
    "market": ["market", "Market", "market_name"],
    "commodity": ["commodity", "Commodity", "crop", "Crop"],
    "arrival_date": ["arrival_date", "Arrival_Date", "date", "Date"],
    "min_price": ["min_price", "Min_Price", "minimum_price"],
    "max_price": ["max_price", "Max_Price", "maximum_price"],
    "modal_price": ["modal_price", "Modal_Price", "modal price"],
}


def _fuzzy_rule(lname: Column, with_crop: bool) -> Column:
    """First substring rule that holds on a lower-cased header name, else NULL."""
    commodity = lname.contains("commodity")
    if with_crop:
        commodity = commodity | lname.contains("crop")
    return (F.when(lname.contains("state"), F.lit("state"))
            .when(lname.contains("district"), F.lit("district"))
            .when(lname.contains("market"), F.lit("market"))
            .when(commodity, F.lit("commodity"))
            .when(lname.contains("arrival"), F.lit("arrival_date"))
            .when(lname.contains("min") & lname.contains("price"), F.lit("min_price"))
            .when(lname.contains("max") & lname.contains("price"), F.lit("max_price"))
            .when(lname.contains("modal") & lname.contains("price"), F.lit("modal_price")))


def _exact_rule(name: Column) -> Column:
    rule = None
    for canonical, aliases in EXACT_ALIASES.items():
        cond = name.isin(*aliases)
        rule = F.when(cond, F.lit(canonical)) if rule is None else rule.when(cond, F.lit(canonical))
    return rule


def _split_headers(headers: DataFrame) -> DataFrame:
    return headers.select(
        "file_id", "source",
        F.posexplode(F.split("header_line", ",", -1)).alias("pos", "header"))


def resolve_header_names(headers: DataFrame) -> DataFrame:
    """Canonical name of every column of every file, or NULL.

    Exact aliases first, then the first substring rule.  When several columns
    of one file get the same name, an exact alias wins, else the smallest
    position; the others get NULL.
    """
    cols = _split_headers(headers).withColumn("_name", strip_space("header"))
    exact = _exact_rule(F.col("_name"))
    cols = cols.withColumns({
        "_canon": F.coalesce(exact, _fuzzy_rule(F.lower("_name"), with_crop=True)),
        "_is_exact": exact.isNotNull(),
    })
    claim = F.row_number().over(
        Window.partitionBy("file_id", "_canon").orderBy(F.desc("_is_exact"), "pos"))
    return cols.select(
        "file_id", F.col("pos").cast("int").alias("pos"), "header",
        F.when(F.col("_canon").isNotNull() & (claim == 1), F.col("_canon")).alias("canonical"))


def resolve_header_names_first_wins(headers: DataFrame) -> DataFrame:
    """Backfill variant: substring rules only, and the first column claims a name."""
    cols = (_split_headers(headers.where(F.col("source") == "backfill"))
            .withColumn("_canon", _fuzzy_rule(F.lower(strip_space("header")), with_crop=False)))
    claim = F.row_number().over(Window.partitionBy("file_id", "_canon").orderBy("pos"))
    return cols.select(
        "file_id", F.col("pos").cast("int").alias("pos"), "header",
        F.when(F.col("_canon").isNotNull() & (claim == 1), F.col("_canon")).alias("canonical"))
