"""Benchmark decontamination.

Test texts are cut into windows of 13 normalised words.  The windows of all
training texts are looked up in that set, every hit is checked against the
window's words, and the hit words are reported per document.  Callers then
drop contaminated documents or cut the hit spans out.

The window set is broadcast only when it is small enough for every executor;
a larger benchmark is joined by a shuffle on the window hash.  No Python runs
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.native import let, lower_ascii
from cropcast.session import materialize

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word before it is lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 1_000_000


def normal_words(text: Column) -> Column:
    """Lower-cased letters, digits and non-ASCII characters, cut at everything else."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _hashed(words: Column) -> list[Column]:
    """The hash that windows are joined on, and an independent one that verifies the hit."""
    return [F.xxhash64(words).alias("h"), F.hash(words).alias("check")]


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per distinct window of the test texts: ``h, check, length, items``.

    A text of fewer than 13 words, but not none, is one window.
    """
    words = items.select(F.col(key).cast("string").alias("item"), normal_words(F.col(text)).alias("words")).filter(
        F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    cut = words.select("item", "length", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
        lambda i: F.slice("words", i, F.col("length")))).alias("window"))
    return cut.select("item", "length", *_hashed(F.col("window"))).groupBy("h", "check", "length").agg(
        F.collect_set("item").alias("items"))


def _scan(words: Column, lengths: list[int]) -> Column:
    """``struct(at, h, check)`` for every window of the given lengths.

    A leading entry at -1 holds the number of words, so that texts without a
    hit stay in the result of the same single pass.
    """
    def windows(n: int) -> Column:
        return F.when(F.size(words) >= n, F.transform(
            F.sequence(F.lit(0), F.size(words) - n),
            lambda i: let(F.slice(words, i + 1, F.lit(n)), lambda w: F.struct(i.alias("at"), *_hashed(w)))))

    head = F.array(F.struct(F.lit(-1).alias("at"), F.size(words).cast("long").alias("h"), F.lit(0).alias("check")))
    return F.flatten(F.filter(F.array(head, *[windows(n) for n in lengths]), lambda x: x.isNotNull()))


def _covered(hits: Column) -> Column:
    """Words inside any of the hits, which are sorted by position."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(hits, start, lambda a, x: F.struct(
        F.greatest(a["end"], x["at"] + x["length"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(a["end"], x["at"]))).alias("n")))["n"]


def find_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: ``key, n_words, n_hit, hits, items, contaminated``.

    ``hits`` lists ``struct(at, length)`` of the matching windows by word
    position, ``items`` the test items they come from, sorted as strings, and
    ``n_hit`` counts the words inside any hit.  A document is contaminated
    when at least a twentieth of its words are hit.

    Rows without a match have zero and empty lists.  Null and empty texts have
    no words; repeated rows are reported as often as they occur; a null item
    id is left out of ``items``, but its text still counts.  Other columns are
    ignored, whatever their names.
    """
    known = materialize(benchmark_windows(items), "benchmark-windows")
    n_windows, lengths = known.agg(F.count("*"), F.sort_array(F.collect_set("length"))).first()
    if n_windows <= BROADCAST_ROWS:
        known = F.broadcast(known)
    # The version keeps rows apart that share a key but not a text.
    scanned = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("version"), F.explode(
        let(normal_words(F.col(text)), lambda words: _scan(words, lengths))).alias("w")).select("key", "version", "w.*")
    found = scanned.join(known, (scanned["h"] == known["h"]) & (
        scanned["check"] == known["check"]) & (scanned["at"] >= 0), "left").select(
        "key", "version", "at", "length", "items", scanned["h"].alias("n_words")).filter(
        (F.col("at") < 0) | F.col("length").isNotNull())
    rows = found.groupBy("key", "version").agg(
        F.max(F.when(F.col("at") < 0, F.col("n_words"))).alias("n_words"),
        F.count_if(F.col("at") < 0).alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("at") >= 0, F.struct("at", "length")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return rows.withColumn("n_hit", _covered(F.col("hits"))).select(
        F.col("key").alias(key), "n_words", "n_hit", "hits", "items",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns.

    Rows that share a key are judged together: if one is contaminated, all go.
    Rows without a key stay.
    """
    bad = find_hits(docs, items, key, text).filter("contaminated").select(F.col(key).alias("bad_key")).distinct()
    return docs.join(bad, docs[key] == bad["bad_key"], "left_anti")


def cut_hits(text: Column, hits: Column) -> Column:
    """A text without the words of its hits; what stands between other words stays."""
    def kept(words: Column, gaps: Column) -> Column:
        return F.concat(F.get(gaps, F.lit(0)), F.array_join(F.transform(words, lambda w, i: F.when(
            F.exists(hits, lambda h: (i >= h["at"]) & (i < h["at"] + h["length"])), F.lit("")).otherwise(
            F.concat(w, F.get(gaps, i + 1)))), ""))

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: let(
        F.split(text, WORD), lambda gaps: kept(words, gaps)))
