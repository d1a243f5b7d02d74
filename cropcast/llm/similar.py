"""Near-duplicate documents: a Jaccard join on word shingles with adaptive prefixes.

Two documents of at least 80 percent similarity share most of their shingles, so
they also share some of their rarest ones.  A document is therefore found by a
prefix of its shingles, ordered from rare to common.  A prefix that is longer by
``k`` shingles holds ``k`` more shared ones, so a document whose prefix meets
many others can afford a longer prefix and ask for more matches before any
comparison.  Each document's length is chosen by that estimated cost.

Documents with equal sets form one class and only its smallest key is compared.
Classes that share a prefix shingle meet under the smallest key that has the
shingle.  Similar documents have similar sizes, so only classes that find another
one of about their size at a meeting stay there.  Each meeting is split into
blocks of a few hundred classes, and each pair of blocks is compared in a task of
its own, in two passes.  The first moves prefixes alone and finds the classes
whose prefix still allows a similar one.  Only those send their whole sets to the
second, which returns the links that connect its documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cropcast.session import materialize

SHINGLE = 5
PERCENT = 80
#: Counters of the shingle statistics.  Collisions only make prefixes longer than needed.
COUNTERS = 1 << 19
PARTS = 32
LONGEST = 8
BLOCK = 512
#: Size bands for each step from a size to the largest similar one.
BANDS = 8
CACHED_WORDS = 1_000_000


class WordHashes(dict):
    """A 64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, "uint64")
    h = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    size = min(SHINGLE, len(h))
    mixed = np.full(len(h) - size + 1, size, "uint64")
    for k in range(size):
        mixed = (mixed ^ h[k: k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def least_overlap(n: np.ndarray | int) -> np.ndarray | int:
    """The fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-PERCENT * n // 100)


def prefix(found: np.ndarray, counters: np.ndarray, usual: float) -> tuple[np.ndarray, int, int]:
    """``(shingles from rare to common, prefix length, matches needed)`` of one document.

    A prefix that meets ``m`` documents, shingle by shingle, has at most
    ``m / k`` partners that match ``k`` times.  Comparing a partner costs about
    as much as ten meetings.
    """
    n = len(found)
    if not n:
        return found, 0, 0
    often = counters[(found & np.uint64(len(counters) - 1)).astype("int64")]
    order = np.argsort(often, kind="stable")
    shortest = n - least_overlap(n) + 1
    matches = np.arange(1, min(LONGEST, n - shortest + 1) + 1)
    met = np.cumsum(np.maximum(often[order] - usual, 0))[shortest - 2 + matches]
    best = int(np.argmin(met + 10 * met / matches))
    return found[order], shortest + best, best + 1


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, counters = WordHashes(), np.zeros(COUNTERS, "int64")
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counters, (shingles(text.as_py(), hashes) & np.uint64(COUNTERS - 1)).astype("int64"), 1)
    for part, values in enumerate(np.split(counters, PARTS)):
        if values.any():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], "int32"), "counts": pa.array([values.tolist()])})


class Postings:
    """The documents that hold each token of a block, and the token's place in them."""

    def __init__(self, parts: list[np.ndarray]):
        sizes = np.array([len(x) for x in parts])
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        _, self.number = np.unique(np.concatenate(parts), return_inverse=True)
        order = np.argsort(self.number, kind="stable")
        self.owner = np.repeat(np.arange(len(parts)), sizes)[order]
        self.place = (np.arange(len(order)) - np.repeat(self.ends[:-1], sizes))[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.number))])

    def meetings(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of document ``i`` stand in the postings, in its order, and each one's place in it."""
        tokens = self.number[self.ends[i]: self.ends[i + 1]]
        size = self.starts[tokens + 1] - self.starts[tokens]
        skipped = np.repeat(self.starts[tokens] - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        return skipped + np.arange(size.sum()), np.repeat(np.arange(len(tokens)), size)

    def shared(self, i: int) -> np.ndarray:
        """How many tokens each document before ``i`` shares with it."""
        return np.bincount(self.owner[self.meetings(i)[0]], minlength=len(self.ends) - 1)[:i]


def similar_by(both: np.ndarray, n: np.ndarray, other: int) -> np.ndarray:
    """Whether sets of ``n`` and ``other`` shingles that share ``both`` of them are similar."""
    return 100 * both >= PERCENT * (n + other - both)


def possible_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """``host, rep`` of the documents whose prefix allows a similar one in this pair of blocks.

    ``rows`` has ``host, rep, block, n_shingles, needed`` and ``head``, the
    prefix from rare to common.  Two sets share no more than what their prefixes
    share up to the last match, and what is left of the smaller rest after it.
    """
    heads = Postings(rows["head"].tolist())
    n, needed, block = (rows[name].to_numpy() for name in ("n_shingles", "needed", "block"))
    two, stays = len(set(block)) > 1, np.zeros(len(rows), bool)
    for i in range(1, len(rows)):
        at, mine = heads.meetings(i)
        owner = heads.owner[at]
        met = np.bincount(owner, minlength=len(rows))[:i]
        # Matches come in prefix order, so the last one of each document is what remains.
        rest = np.zeros(len(rows), "int64")
        rest[owner] = np.minimum(n[i] - mine, n[owner] - heads.place[at]) - 1
        maybe = (met >= np.minimum(needed[:i], needed[i])) & similar_by(met + rest[:i], n[:i], n[i])
        if two:
            maybe &= block[:i] != block[i]
        stays[:i] |= maybe
        stays[i] |= maybe.any()
    return rows.loc[stays, ["host", "rep"]]


def link_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar documents of one pair of blocks.

    ``rows`` has ``rep, block, needed, prefix`` and ``tokens``, the hashes
    of the shingles from rare to common.  Within one block all documents are compared,
    of two blocks only those of different ones.
    """
    rows = rows.sort_values("rep", ignore_index=True)
    sets = [np.frombuffer(x, "<u8") for x in rows["tokens"]]
    n, needed, block = np.array([len(x) for x in sets]), rows["needed"].to_numpy(), rows["block"].to_numpy()
    two = len(set(block)) > 1
    heads, whole = Postings([x[:k] for x, k in zip(sets, rows["prefix"])]), None
    root = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        maybe = (heads.shared(i) >= np.minimum(needed[:i], needed[i])) & (root[:i] != root[i])
        if two:
            maybe &= block[:i] != block[i]
        if not maybe.any():
            continue
        whole = whole or Postings(sets)
        for j in np.flatnonzero(maybe & similar_by(whole.shared(i), n[:i], n[i])):
            if root[i] != root[j]:
                links.append((rows["rep"][i], rows["rep"][j]))
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    return pd.DataFrame(links, columns=["a", "b"], dtype=rows["rep"].dtype)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` from ``a, b``: the smallest node that each node reaches.

    Every round links each node's larger neighbours to its smallest one, then
    each node to the smallest below it, until nothing changes.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = ways.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.distinct(), "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").filter("a > b").distinct()
        edges = materialize(small, "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def sharing_shingles(posted: DataFrame) -> DataFrame:
    """``host, rep, n_shingles`` of the classes in ``posted`` for each ``token`` that another class has too.

    The host is the smallest class that has the token.  Every row is moved once.
    """
    holders = Window.partitionBy("token")
    met = posted.withColumns({"host": F.min("rep").over(holders), "last": F.max("rep").over(holders)})
    return met.filter("host < last").select("host", "rep", "n_shingles")


def of_similar_size(meetings: DataFrame) -> DataFrame:
    """``host, rep`` of the classes that may have a similar one at their meeting, judged by ``n_shingles`` alone.

    Bands count the classes of about one size, so a meeting of any number of
    classes is a short list of bands.
    """
    banded = meetings.withColumn("band", F.floor(BANDS * F.log("n_shingles") / F.log(F.lit(100 / PERCENT))))
    # One band more than the step has covers rounding.
    around = Window.partitionBy("host").orderBy("band").rangeBetween(-BANDS - 1, BANDS + 1)
    bands = banded.groupBy("host", "band").agg(F.count("*").alias("n")).withColumn("near", F.sum("n").over(around))
    return banded.join(bands.filter("near > 1").select("host", "band"), ["host", "band"], "left_semi").select("host", "rep")


def seats(meetings: DataFrame) -> DataFrame:
    """``rep, places``: the blocks in which each class is compared, from ``host, rep``."""
    blocks = meetings.groupBy("host").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = meetings.join(blocks, "host").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    return placed.groupBy("rep").agg(F.collect_list(F.struct("host", "block", "blocks")).alias("places"))


def pairs_of_blocks(seated: DataFrame) -> GroupedData:
    """The rows of each pair of blocks, from rows with ``places``."""
    columns = [name for name in seated.columns if name != "places"]
    placed = seated.select(*columns, F.explode("places").alias("p")).select(*columns, "p.*").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(*columns, "host", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).groupBy(
        "host", "low", "high")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` per input row.

    ``n_shingles`` counts the distinct five-word shingles of the lower-cased
    (A to Z) text; a text of fewer words is one shingle.  ``component_id`` is
    the smallest key that the document reaches over links of at least 80
    percent Jaccard similarity, its own included.

    Null and empty texts have no shingles and link with nothing, nor do rows
    without a key.  Repeated rows are each reported.  Keys are whole numbers.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("rep"), F.col(text).alias("text"))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"][:1], "counts": [np.sum(rows["counts"].to_list(), axis=0)]})

    counters = np.zeros(COUNTERS, "int64").reshape(PARTS, -1)
    shape = "part int, counts array<long>"
    for row in source.select("text").mapInArrow(_count_shingles, shape).groupBy("part").applyInPandas(add, shape).collect():
        counters[row["part"]] = row["counts"]
    counters = counters.ravel()
    usual = counters.mean() + 3 * counters.std().clip(max=counters.mean() ** 0.5) + 1
    known = spark.sparkContext.broadcast((counters, usual))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, rows = whole.slice(at, 256), []
                for one in batch["text"]:
                    found = shingles(one.as_py(), hashes)
                    tokens, length, needed = prefix(found, *known.value)
                    rows.append((len(found), xxh3_64_intdigest(found.tobytes()) >> 1, needed, tokens[:length].view("int64")))
                size, print_, needed, heads = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["rep"], pa.array(size, "int64"), pa.array(print_, "int64"), pa.array(needed, "int32"),
                     pa.array(heads, pa.list_(pa.int64()))], names=["rep", "n_shingles", "print", "needed", "head"])

    described = materialize(source.mapInArrow(
        describe, "rep long, n_shingles long, print long, needed int, head array<long>"), "prefixes")
    classes = materialize(described.filter("n_shingles > 0 and rep is not null").groupBy("n_shingles", "print").agg(
        F.min("rep").alias("rep")), "classes")
    posted = described.join(classes, ["n_shingles", "print", "rep"], "left_semi").select(
        "rep", "n_shingles", F.explode("head").alias("token"))
    meetings = materialize(sharing_shingles(posted).distinct(), "all-meetings")
    meetings = materialize(of_similar_size(meetings), "meetings")
    heads = described.select("rep", "n_shingles", "needed", "head").join(seats(meetings), "rep")
    meetings = materialize(pairs_of_blocks(heads).applyInPandas(possible_partners, "host long, rep long").distinct(), "partners")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = [prefix(shingles(x.as_py(), hashes), *known.value) for x in batch["text"]]
                yield pa.RecordBatch.from_arrays(
                    [batch["rep"], batch["places"], pa.array([x[2] for x in rows], "int32"), pa.array([x[1] for x in rows], "int32"),
                     pa.array([x[0].astype("<u8").tobytes() for x in rows], pa.binary())], names=["rep", "places", "needed", "prefix", "tokens"])

    kind = "places array<struct<host:long,block:int,blocks:int>>"
    sets = source.join(seats(meetings), "rep").select("rep", "places", "text").mapInArrow(
        tokens, f"rep long, {kind}, needed int, prefix int, tokens binary")
    links = pairs_of_blocks(sets).applyInPandas(link_groups, "a long, b long")
    found = components(links)
    whole = classes.join(found, classes["rep"] == found["node"], "left").select(
        F.col("n_shingles").alias("n"), F.col("print").alias("class"), F.coalesce("component", "rep").alias("component"))
    return described.join(whole, (described["n_shingles"] == whole["n"]) & (described["print"] == whole["class"]), "left").select(
        F.col("rep").cast(docs.schema[key].dataType).alias(key), "n_shingles",
        F.when(F.col("rep").isNotNull(), F.coalesce("component", "rep")).alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the smallest key stays, unchanged."""
    copies = near_duplicates(docs.select(key, text), key, text).filter(F.col("component_id") < F.col(key)).select(
        F.col(key).alias("copy_key")).distinct()
    return docs.join(copies, docs[key] == copies["copy_key"], "left_anti")
