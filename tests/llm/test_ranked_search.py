"""The interval search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cropcast.llm import ranked_search

DOCS = "doc_id long, text string, item string, doc long, n long, score long"
ITEMS = "item_id string, text string, doc_id long"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def every_score(docs, items, k):
    """The same ranking by scoring all documents one by one."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = set()
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in asked if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        found |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É7", "ß", "Under_score", "a-b"]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, common, k=pick.choice([1, 5, 30, 80])))) for i in range(300)]
    # Many copies tie at every rank; one text is long, some have no terms, one has no key.
    docs += [(i, "w40 W41 w42") for i in range(300, 380)] + [(400, None), (401, ""), (402, "\n\t-"), (403, "w1 w50 " * 30000), (None, "w40 w59")]
    items = [("a", "w40 w41, w42!"), ("b", " ".join(pick.choices(words, k=40))), ("c", None), ("d", "unheard"), ("b", "w7 É7"), (None, "w59 under a")]
    return docs, items


@pytest.mark.parametrize(("block", "k"), [(8192, 50), (37, 7)])
def test_search_equals_scoring_every_document(monkeypatch, spark, texts, block, k):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    docs, items = texts
    monkeypatch.setattr(ranked_search, "QUERIES", 1000 if k == 50 else 2)
    found = ranked_search.search(spark.createDataFrame([(*d, "x", 1, 2, 3) for d in docs], DOCS),
                                 spark.createDataFrame([(*i, 1) for i in items], ITEMS), k=k)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_score(docs, items, k)))


def test_search_of_empty_tables(spark, texts):
    docs, items = (spark.createDataFrame([], schema) for schema in (DOCS, ITEMS))
    some = spark.createDataFrame([(1, "w1", "x", 1, 2, 3)], DOCS)
    assert ranked_search.search(docs, spark.createDataFrame([("a", "w1", 1)], ITEMS)).count() == 0
    assert ranked_search.search(some, items).count() == 0
