"""The best documents for each query text, by ranges of documents with upper bounds.

Documents are reduced once to their counts of query terms.  Each task then takes
blocks of a few thousand documents and lists, per term, the documents that hold
it with their impact, the part of the score that the term brings.  A sparse table
over each list answers which document has the highest impact in any range.

A query starts with one range, the whole block.  The answers of its terms, summed,
bound what any document of a range can score.  The ranges with the highest bounds
are split first: the document with the highest single impact is scored and the
ranges to its left and right get bounds of their own.  Ranges that can't reach the
scores already found are never opened, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cropcast.session import materialize

#: Query texts searched in one pass over the documents; their terms are held by every task.
QUERIES = 1000
#: Documents in a block, and the most (document, query term) cells that the ranges of one query may take.
BLOCK, CELLS = 8192, 1 << 24
#: Ranges are split so many at a time, in one set of array operations.
SPLITS = 64
#: Every byte that is no ASCII letter or digit becomes a space, A to Z lower case; other characters stay.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a text."""
    return Counter((text or "").encode().translate(TERM_BYTES).split())


def weight(documents: int, holding: int) -> int:
    """A term's weight from the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings:
    """The term lists of one block of documents, with a sparse table for range maxima."""

    def __init__(self, term: np.ndarray, place: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        key = term.astype("int64") * n_docs + place
        order = np.argsort(key)
        self.key, self.place, self.n_docs = key[order], place[order], n_docs
        #: One more entry, of impact 0, stands for "no document".
        self.none = len(key)
        self.impact = np.append(impact[order], 0)
        self.begin = np.searchsorted(self.key, np.arange(n_terms + 1, dtype="int64") * n_docs)
        longest = int(np.diff(self.begin).max(initial=1))
        self.highest = np.zeros((longest.bit_length(), self.none + 1), "int32")
        self.highest[0] = np.arange(self.none + 1)
        for level in range(1, len(self.highest)):
            half = 1 << (level - 1)
            left, right = self.highest[level - 1][:-half], self.highest[level - 1][half:]
            self.highest[level, :-half] = np.where(self.impact[left] >= self.impact[right], left, right)
        self.level = np.array([max(n.bit_length() - 1, 0) for n in range(longest + 1)])

    def best(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The entry of highest impact in each range of entries, ``none`` for empty ranges."""
        level = self.level[end - start]
        left = self.highest[level, start]
        right = self.highest[level, np.maximum(end - (1 << level), 0)]
        return np.where(end > start, np.where(self.impact[left] >= self.impact[right], left, right), self.none)

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of the ``k`` best documents scoring ``least`` or more, ties by place."""
        scores, places = np.empty(0, "int64"), np.empty(0, "int64")
        terms = terms[self.begin[terms + 1] > self.begin[terms]]
        start, end = self.begin[terms][None], self.begin[terms + 1][None]
        best = self.best(start, end)
        bound = self.impact[best].sum(1)
        while True:
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            opened = np.flatnonzero(bound >= least)
            if not len(opened):
                return scores, places
            if len(opened) > SPLITS:
                opened = opened[np.argpartition(-bound[opened], SPLITS)]
            now, later = opened[:SPLITS], opened[SPLITS:]
            top = best[now]
            doc = self.place[top[np.arange(len(now)), self.impact[top].argmax(1)]]
            at = np.searchsorted(self.key, terms * self.n_docs + doc[:, None])
            held = (at < end[now]) & (self.place[np.minimum(at, self.none - 1)] == doc[:, None])
            score = (self.impact[at] * held).sum(1)
            found = score >= least
            scores, places = np.append(scores, score[found]), np.append(places, doc[found])
            order = np.lexsort((places, -scores))[:k]
            scores, places = scores[order], places[order]
            left_right = np.concatenate([start[now], at + held]), np.concatenate([at, end[now]])
            halves = self.best(*left_right)
            start, end = np.concatenate([start[later], left_right[0]]), np.concatenate([end[later], left_right[1]])
            best, bound = np.concatenate([best[later], halves]), np.append(bound[later], self.impact[halves].sum(1))


def _count_query_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and the numbers and counts of the query terms in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                counts = [term_counts(text) for text in batch["text"].to_pylist()]
                known = [[(numbers[t], c[t]) for t in c.keys() & numbers.keys()] for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"], pa.array([c.total() for c in counts], pa.int64()),
                     pa.array([[t for t, _ in pairs] for pairs in known], pa.list_(pa.int32())),
                     pa.array([[n for _, n in pairs] for pairs in known], pa.list_(pa.int32()))],
                    names=["doc", "n", "terms", "counts"])

    doc_type = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc {doc_type}, n long, terms array<int>, counts array<int>")


def _search_pass(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``item, doc, score`` of the best documents of each block for each query."""
    texts: dict = {}
    for row in queries.collect():
        texts.setdefault(row["item"], set()).update(term_counts(row["text"]))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    counted = materialize(_count_query_terms(docs, numbers), "query-term-counts")
    documents, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(numbers))], "int64")
    items = [(item, np.array(sorted(numbers[t] for t in terms), "int64")) for item, terms in texts.items() if terms]
    block = max(1, min(BLOCK, CELLS // max((len(terms) for _, terms in items), default=1)))
    item_type = to_arrow_type(queries.schema["item"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [1] * len(items)
        for whole in batches:
            for at in range(0, whole.num_rows, block):
                batch = whole.slice(at, block)
                batch = batch.take(pc.sort_indices(batch["doc"]))
                held = pc.list_value_length(batch["terms"]).to_numpy()
                place = np.repeat(np.arange(len(held)), held)
                if not len(place):
                    continue
                term, count = (batch[name].flatten().to_numpy().astype("int64") for name in ("terms", "counts"))
                length = 50 + 50 * batch["n"].to_numpy() * documents // total
                impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[place]))
                postings = Postings(term, place, impact, len(weights), len(held))
                for i, (item, terms) in enumerate(items):
                    scores, places = postings.search(terms, k, least[i])
                    if len(scores) == k:
                        least[i] = int(scores[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(scores), item_type), batch["doc"].take(pa.array(places)), pa.array(scores)],
                        names=["item", "doc", "score"])

    kinds = {name: df.schema[name].dataType.simpleString() for df, name in ((queries, "item"), (docs, "doc"))}
    return counted.mapInArrow(search, f"item {kinds['item']}, doc {kinds['doc']}, score long")


def search(docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``query_key, rank, key, score``.

    A term is a run of letters, digits and non-ASCII characters, A to Z lower-cased.
    Equal scores are ranked by ascending ``key``, nulls last.  Documents that share
    no term with a query are not returned, so a query may have fewer than ``k`` rows
    or none; null and empty texts have no terms.  Rows of ``queries`` with the same
    key are one query with the terms of all of them; every row of ``docs`` is a
    document of its own.  Queries are taken a thousand at a time, each time with a
    pass over the documents.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text"))
    passes = max(1, -(-queries.count() // QUERIES))
    found = None
    for i in range(passes):
        part = _search_pass(docs, queries.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(query_key), "rank", F.col("doc").alias(key), "score")
