"""Removing boilerplate lines that spread over many sites.

A line that stands on several sites is boilerplate; one that a single site
repeats may be its own.  How many sites each line reaches is estimated with a
HyperLogLog sketch per line hash, merged like any aggregate, so a line in every
third document costs no more than others.  Lines whose estimate lies near the
threshold get an exact count before anything is removed.

The document with the smallest key keeps the line, so that of several copies of
a text one stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.native import free_name
from cropcast.session import materialize

#: log2 of the registers of a sketch; its standard error is about 7 percent.
REGISTERS = 8
NEAR = 0.25


def _line_hash(line: Column) -> Column:
    """Lines are equal up to letter case and white space at their ends; blank lines have no hash."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(bare != "", F.xxhash64(F.lower(bare)))


def boilerplate_lines(occurrences: DataFrame, min_sites: int, min_sites_long: int) -> DataFrame:
    """``line, keeper`` of the lines on enough sites, from ``key, site, line, long``."""
    needed = F.when(F.col("long"), min_sites_long).otherwise(min_sites)
    spread = materialize(occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"),
        F.min("key").alias("keeper"), F.max("long").alias("long"))
        .filter(F.col("sites") >= F.floor((1 - NEAR) * needed)).filter("sites > 1"), "line-spread")
    sure = F.col("sites") > F.ceil((1 + NEAR) * needed)
    near = spread.filter(~sure)
    exact = occurrences.join(near.select("line", "keeper", "long"), "line").select(
        "line", "keeper", near["long"].alias("long"), "site").distinct().groupBy("line", "keeper", "long").agg(
        F.count("site").alias("sites")).filter(F.col("sites") >= needed)
    return spread.filter(sure).select("line", "keeper").unionByName(exact.select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", *,
                       min_sites: int = 3, min_sites_long: int = 2, long_words: int = 50,
                       length: str | None = "n_chars") -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites share.

    For lines of ``long_words`` or more, which nobody writes twice by chance,
    ``min_sites_long`` sites are enough.  Every row stays, with all its columns;
    only ``text`` changes, and the column ``length`` if there is one.  Null
    texts stay null and null sites count as no site.  Rows that share the
    smallest key all keep their lines, as do rows without a key.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(site).cast("string").alias("site"),
                       F.explode(F.split(F.col(text), "\n")).alias("value"))
    occurrences = materialize(rows.select(
        "key", "site", _line_hash(F.col("value")).alias("line"),
        (F.size(F.split("value", " ")) >= long_words).alias("long")).dropna(subset=["line", "key"]), "lines")
    shared = boilerplate_lines(occurrences, min_sites, min_sites_long)
    mark, lines = free_name(docs, "key_of_lines"), free_name(docs, "lines_to_drop")
    drops = occurrences.join(shared, "line").filter("key <> keeper").groupBy(F.col("key").alias(mark)).agg(
        F.collect_set("line").alias(lines))
    kept = F.filter(F.split(F.col(text), "\n"), lambda x: ~F.coalesce(
        F.array_contains(F.col(lines), _line_hash(x)), F.lit(False)))
    changed = docs.join(drops, docs[key] == drops[mark], "left").withColumn(
        text, F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    if length in docs.columns:
        changed = changed.withColumn(length, F.when(F.col(lines).isNull(), F.col(length)).otherwise(
            F.length(text)).cast(docs.schema[length].dataType))
    return changed.select(docs.columns)
