"""Packing documents into fixed-length token sequences with little padding.

A document's ids are cut into full windows and one remainder.  Full windows
are sequences of their own.  Remainders are dealt into groups of a few thousand
and each group is packed by minimum bin slack: the longest remainder opens a
sequence, and a subset-sum over the lengths that are left, held as the bits of
one integer, finds the multiset that fills the rest best.  The same multiset is
used again as often as its lengths last.

Tokenising runs once, in Arrow batches; only the pieces' numbers are shuffled.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.session import materialize

GROUP = 4096
CACHED_WORDS = 1_000_000
#: New tokens always start at a single space between two other characters, and at a stop or line feed after a word.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W_])(?=[.,;:!?\n])")
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path), {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode(texts: list[str], path: str) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers.

    Texts are encoded word by word, and every distinct word once: the
    vocabulary is byte-level and its tokens never span the gap between words.
    """
    tokenizer, known = _tokenizer(path)
    if len(known) > CACHED_WORDS:
        known.clear()
    parts = [BETWEEN_WORDS.split(text) for text in texts]
    new = list(set().union(*parts).difference(known))
    for at in range(0, len(new), 10_000):
        some = new[at: at + 10_000]
        known.update(zip(some, (_packed(e.ids) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)), strict=True))
    return [b"".join(map(known.__getitem__, words)) for words in parts]


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(start, length, crc32, all)`` of each piece of a document's ids."""
    n = len(ids) // 4
    return [(at, min(capacity, n - at), zlib.crc32(ids[4 * at: 4 * (at + capacity)]), n)
            for at in range(0, n, capacity)]


def best_fill(counts: dict[int, int], room: int) -> Counter:
    """The multiset of the counted lengths whose sum comes closest to ``room`` from below.

    Bit ``s`` of ``reach`` is set when some multiset of the lengths so far sums
    to ``s``; the states before each length lead back to the counts.
    """
    reach, before, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room and counts[x] > 0), reverse=True):
        before.append((length, reach))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            reach |= (reach << (length * step)) & full
            left, step = left - step, 2 * step
        if reach >> room & 1:
            break
    chosen, total = Counter(), reach.bit_length() - 1
    for length, earlier in reversed(before):
        while not earlier >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each of the given lengths."""
    where = {x: list(np.flatnonzero(lengths == x)) for x in np.unique(lengths).tolist()}
    counts = {x: len(rows) for x, rows in where.items()}
    sequence, offset, n = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64"), 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = best_fill(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] += 1
        for _ in range(min(counts[x] // k for x, k in chosen.items())):
            at = 0
            for length, k in chosen.items():
                for _ in range(k):
                    row = where[length].pop()
                    sequence[row], offset[row] = n, at
                    at += length
                counts[length] -= k
            n += 1
        counts = {x: k for x, k in counts.items() if k}
    return sequence, offset


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", *, capacity: int = 1024,
         tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack every document; one row per piece.

    Returns ``key, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    A document is its ids followed by ``end_id``, so null and empty texts have
    one piece of length one.  Repeated rows are packed as often as they occur.
    Other columns are ignored; an empty table gives no rows.  ``tokenizer`` is
    a vocabulary file that every executor can read, by default the byte-level
    vocabulary of the folder in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.asarray([end_id], "<u4").tobytes()
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = [cut_pieces(ids + end, capacity) for ids in encode(batch["text"].to_pylist(), path)]
                rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
                numbers = np.asarray([piece for x in found for piece in x], "int64")
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(rows)), *(pa.array(numbers[:, i]) for i in range(4))],
                    names=["key", "start", "length", "ids_crc32", "doc_tokens"])

    key_type = source.schema["key"].dataType.simpleString()
    pieces = materialize(source.mapInArrow(tokenise, f"key {key_type}, {PIECES}"), "token-pieces")
    groups = max(1, -(-pieces.count() // GROUP))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["part"] * (1 << 31) + sequence, offset=offset).drop(columns="part")

    return pieces.withColumn("part", F.pmod(F.xxhash64("key", "start"), F.lit(groups))).groupBy("part").applyInPandas(
        packed, f"key {key_type}, {PIECES}, sequence_id long, offset long").withColumnRenamed("key", key)
