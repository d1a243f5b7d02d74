"""Shards from the hash ring: balance, places, and how few documents leave their own shard."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cropcast.llm import sharding

SCHEMA = "doc_id long, text string, shard string, slot string, at string, copies string, arc string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "s", "t", "a", "c", "r") for r in rows], SCHEMA)


def placed(spark, rows, **options):
    return sharding.assign_shards(frame(spark, rows), **options).collect()


@pytest.mark.parametrize(("n", "shards", "slice_size"), [(0, 4, 50_000), (1, 40, 50_000), (39, 40, 5), (1003, 7, 20), (1000, 40, 50_000)])
def test_counts_differ_by_one_and_places_have_no_gaps(monkeypatch, spark, n, shards, slice_size):
    monkeypatch.setattr(sharding, "SLICE", slice_size)
    texts = [None, "", "é\U0001f33e", "x" * 40_000]
    rows = [(i, texts[i % 4] if i < 40 else f"text {i}") for i in range(n)]
    found = placed(spark, rows, shards=shards)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    data = {i: (t or "").encode() for i, t in rows}
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(i, len(d) + 16, zlib.crc32(d)) for i, d in data.items()}


def test_repeated_rows_and_missing_keys_are_spread(spark):
    rows = [(None, f"t{i}") for i in range(300)] + [(7, "same")] * 300 + [(i, "u") for i in range(300)]
    found = placed(spark, rows, shards=9)
    assert Counter(r.shard for r in found) == dict.fromkeys(range(9), 100)
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len(t) + 16) for i, t in rows)
    assert len({(r.shard, r.slot) for r in found}) == 900


def test_overflow_goes_clockwise_to_the_next_room(spark):
    # Shards 0, 1, 2 have nodes at arcs 0 and 3, 1 and 4, 2 and 5; shard 1 holds four too many.
    arcs = spark.createDataFrame([(0, 0, 2), (1, 1, 5), (2, 2, 3), (3, 0, 1), (4, 1, 4), (5, 2, 0)], "arc int, home int, n long")
    moves = {r.arc: [tuple(m) for m in r.moves] for r in sharding.overflow_moves(arcs, 3).collect()}
    assert moves == {0: [(0, 0, 0)], 1: [(0, 1, 0)], 2: [(0, 2, 0)], 3: [(0, 0, 2)],
                     4: [(0, 2, 4), (1, 0, 3), (2, 2, 3), (3, 0, 4)]}


def test_only_overflow_leaves_the_ring(spark):
    rows = frame(spark, [(i, "t") for i in range(4000)])
    found = sharding.assign_shards(rows, shards=8)
    hashed = found.select("shard", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(sharding.RING)).alias("at"))
    arcs = sharding.ring_arcs(spark, 8, 100)
    homes = hashed.join(arcs, (F.col("at") > F.col("low")) & (F.col("at") <= F.col("high"))).select("shard", "home").collect()
    own = Counter(r.home for r in homes)
    assert len(homes) == 4000 and sum(r.shard != r.home for r in homes) == sum(max(n - 500, 0) for n in own.values())
