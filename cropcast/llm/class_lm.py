"""Scoring texts with a class-based bigram language model (Brown clustering).

Words are sorted into classes by exchange: each word moves to the class
whose neighbours in the corpus resemble its own, over several rounds.  A text's
probability is that of its class transitions times that of each word within its
class.  Words seen only a few times form a class of their own.

A word counts as frequent from a fixed share of all tokens.  So there can only
be so many of them, at any corpus size, and their table fits on every executor.
All other words, those with a class included, stay in tables that are joined by
word, and none of those is a hot key.  Texts are read by vectorised Python,
everything else is DataFrame work on counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cropcast.session import materialize

#: The share of all tokens that makes a word frequent; at most its inverse, 500,000 words, can have it.
FREQUENT = 2e-6
#: Words seen less often than this say too little about their class; all others get one, at any corpus size.
LEAST_SEEN = 50
CLASSES = 32
#: How many transitions' worth of the classes' own frequencies is mixed into each class's transitions.
PRIOR = 10
ROUNDS = 6
CACHED_WORDS = 1_000_000
WORDS_IN_GROUP = 10_000
#: Bits that tell most rare words from those with a class before any join, and how many of them Spark packs into a row.
SLOTS = 1 << 26
PACKED = 1 << 15
#: No word is empty, so the end of a text can be counted as the empty word.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A to Z lower-cased, then its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_hash(word: bytes) -> int:
    return xxh3_64_intdigest(word) >> 1


class WordNumbers(dict):
    """A number for each word: its place among the frequent words, or ``-1 - hash`` for any other."""

    def __init__(self, frequent: dict[int, int]):
        super().__init__()
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        known = word_hash(word)
        self[word] = number = self.frequent.get(known, -1 - known)
        return number

    def of(self, text: str | None) -> np.ndarray:
        words = tokens(text)
        return np.fromiter(map(self.__getitem__, words), "int64", len(words))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``text``; words are given by their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(map(word_hash, counted), "int64"),
                                               "n": pa.array(counted.values(), "int64")})

        for batch in batches:
            for text in batch["text"]:
                counted.update(tokens(text.as_py()))
            if len(counted) > CACHED_WORDS:
                yield rows()
                counted.clear()
        yield rows()

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_bits(words: DataFrame) -> np.ndarray:
    """A bit for each slot that a number in ``word`` falls into."""
    slot = F.col("word").bitwiseAND(F.lit(SLOTS - 1))
    bits = np.zeros((SLOTS // PACKED, PACKED // 8), "uint8")
    for row in words.groupBy(F.floor(slot / PACKED).alias("at")).agg(F.bitmap_construct_agg(slot % PACKED).alias("bits")).collect():
        bits[row["at"]] = np.frombuffer(row["bits"], "uint8")
    return bits.ravel()


def may_have_class(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which word numbers are not frequent and may still have a class; the others that are not frequent are rare."""
    slot = words & (SLOTS - 1)
    return (words < 0) & ((bits[slot >> 3] >> (slot & 7).astype("uint8")) & 1 > 0)


def _join_others(pairs: DataFrame, side: str, others: DataFrame) -> DataFrame:
    """Add the ``class`` of the word in ``side``, null for frequent and rare words."""
    # Frequent words match nothing here; a number of their own for each pair keeps them from meeting in one task.
    at = F.when(F.col(side) < 0, F.col(side)).otherwise(F.xxhash64("a", "b").bitwiseAND(F.lit(2 ** 63 - 1)))
    return pairs.withColumn("at", at).join(others.select(F.col("word").alias("at"), "class"), "at", "left").drop("at")


def count_pairs(texts: DataFrame, frequent: dict[int, int], others: DataFrame | None, bits: np.ndarray) -> DataFrame:
    """``a, b, n``: how often word number ``b`` follows ``a``; all rare words share the number after the last frequent one.

    ``others`` has the numbers of the words that are neither frequent nor rare, if there are any, and
    ``bits`` their :func:`word_bits`.
    """
    known, base = texts.sparkSession.sparkContext.broadcast((frequent, bits)), len(frequent) + 1
    first = frequent[word_hash(END)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, bits = known.value
        numbers, found, size = WordNumbers(frequent), [], 0

        def rows() -> pa.RecordBatch:
            a, b = np.concatenate([np.empty((2, 0), "int64"), *found], axis=1)
            single = (a < 0) | (b < 0)
            pairs, n = np.unique(a[~single] * base + b[~single], return_counts=True)
            return pa.RecordBatch.from_pydict({
                "a": pa.array(np.append(pairs // base, a[single])), "b": pa.array(np.append(pairs % base, b[single])),
                "n": pa.array(np.append(n, np.ones(single.sum(), "int64")).astype("int64"))})

        for batch in batches:
            for text in batch["text"]:
                words = numbers.of(text.as_py())
                words[(words < 0) & ~may_have_class(words, bits)] = base - 1
                found.append(np.stack([np.append(first, words[:-1]), words]))
                size += len(words)
                if size > 4_000_000:
                    yield rows()
                    found, size = [], 0
        yield rows()

    pairs = texts.mapInArrow(count, "a long, b long, n long")
    for side in "ab" if others is not None else "":
        pairs = _join_others(pairs, side, others).withColumn(
            side, F.when((F.col(side) < 0) & F.col("class").isNull(), base - 1).otherwise(F.col(side))).drop("class")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _with_class(pairs: DataFrame, classes: np.ndarray, others: DataFrame | None, side: str) -> DataFrame:
    name = f"class_{side}"
    table = F.broadcast(pairs.sparkSession.createDataFrame(
        pd.DataFrame({side: np.arange(len(classes), dtype="int64"), name: classes.astype("int32")})))
    if others is None:
        return pairs.join(table, side)
    return _join_others(pairs.join(table, side, "left"), side, others).withColumn(name, F.coalesce(name, "class")).drop("class")


def _by_class(pairs: DataFrame, classes: np.ndarray, others: DataFrame | None) -> tuple[DataFrame, np.ndarray]:
    """The pairs with both words' classes, and the counts of class pairs."""
    both = _with_class(_with_class(pairs, classes, others, "a"), classes, others, "b")
    counts = np.zeros((classes.max() + 1,) * 2)
    for row in both.groupBy("class_a", "class_b").agg(F.sum("n").alias("n")).collect():
        counts[row["class_a"], row["class_b"]] = row["n"]
    return both, counts


def exchange(pairs: DataFrame, classes: np.ndarray, others: DataFrame | None, movable: int,
             groups: int) -> tuple[np.ndarray, DataFrame | None]:
    """Move each word to the class under which its neighbours' classes are most likely.

    ``classes`` has those of the frequent words, ``others`` is ``word, class`` of
    the rest.  Classes from ``movable`` on keep their words, and no word moves
    there.  All words move at once, each against the classes of the round before.
    """
    both, counts = _by_class(pairs, classes, others)
    # Half an independent count keeps empty classes from looking better than they are.
    gain = np.log(counts / np.maximum(np.outer(counts.sum(1), counts.sum(0)), 1) + 0.5 / max(counts.sum(), 1))
    follows, leads = gain.T[:, :movable], gain[:, :movable]
    sides = both.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("class_a").alias("own"), F.col("class_b").alias("other"), F.lit(0).alias("side"), "n"),
        F.struct(F.col("b").alias("word"), F.col("class_b").alias("own"), F.col("class_a").alias("other"), F.lit(1).alias("side"), "n")))
        .alias("x")).select("x.*").filter(F.col("own") < movable).groupBy("word", "side", "other").agg(F.sum("n").alias("n"))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        words, at = np.unique(rows["word"], return_inverse=True)
        seen = np.zeros((len(words), 2 * len(gain)))
        seen[at, rows["other"] + len(gain) * rows["side"]] = rows["n"]
        return pd.DataFrame({"word": words, "class": (seen @ np.vstack([follows, leads])).argmax(1)})

    moved, new = sides.groupBy(F.pmod("word", F.lit(groups))).applyInPandas(best, "word long, class int"), classes.copy()
    if others is not None:
        moved = materialize(moved, "word-classes")
        others = moved.filter("word < 0")
    frequent = moved.filter("word >= 0").toPandas()
    new[frequent["word"]] = frequent["class"]
    return new, others


def _score_others(texts: DataFrame, others: DataFrame, follow: np.ndarray, in_class: np.ndarray, as_rare: float) -> DataFrame:
    """``row, other_score``: what the words whose class takes a join add to the score of each text.

    A neighbour's class of -1 stands for another such word.  The logarithm of
    the word's count plus one, which all rare words get, is taken back.
    """
    step = lambda a, b: F.get(F.lit(follow.ravel().tolist()), a * len(follow) + b)
    chain = F.aggregate(F.sort_array("chain"), F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last")), lambda done, x: F.struct(
        (done["sum"] + step(F.when(x["before"] >= 0, x["before"]).otherwise(done["last"]), x["class"])
         + F.when(x["after"] >= 0, step(x["class"], x["after"])).otherwise(0.0)).alias("sum"), x["class"].alias("last")))["sum"]
    alone = F.when(F.col("class").isNull(), as_rare).otherwise(
        F.log10("n") - F.log10(F.col("n") + 1) - F.get(F.lit(np.log10(np.maximum(in_class, 1)).tolist()), F.col("class")))
    return texts.select("row", F.posexplode("others").alias("at", "x")).select("row", "at", "x.*").join(others, "word", "left").groupBy(
        "row").agg(F.sum(alone).alias("alone"), F.collect_list(F.struct(
            "at", "before", F.coalesce("class", F.lit(CLASSES)).alias("class"), "after")).alias("chain")).select(
        "row", (F.col("alone") + chain).alias("other_score"))


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row.

    Returns per input row ``key, training, n_tokens, n_known`` (tokens that the
    training texts have), ``train_tokens, base_score`` (log10 probability by
    single words, with one added to every count) and ``score`` (by the class
    model).  Null and empty texts consist of their end; repeated rows count and
    are scored as often as they occur.  Where ``training`` is null the row is
    trained on.  Without any training row all tokens are unknown.  Other columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(True)).alias("training"), F.col(text).alias("text"))
    learned = source.filter("training").select("text")
    counts = materialize(count_words(learned), "word-counts")
    size, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = word_hash(END)
    is_frequent = (F.col("n") >= max(LEAST_SEEN, FREQUENT * size)) | (F.col("word") == end)
    often = counts.filter(is_frequent).toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    if not len(often):
        often = pd.DataFrame({"word": [end], "n": [0]})
    frequent, n = {word: i for i, word in enumerate(often["word"].tolist())}, often["n"].to_numpy("float64")

    seen = counts.filter(~is_frequent & (F.col("n") >= LEAST_SEEN)).select((-1 - F.col("word")).alias("word"), "n")
    n_others, other_tokens = seen.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    others = materialize(seen.select("word", F.pmod("word", F.lit(CLASSES)).cast("int").alias("class")), "word-classes") if n_others else None
    bits = word_bits(seen)

    # The last two classes are those of rare words and of the end.
    pairs = materialize(count_pairs(learned, frequent, others, bits), "word-pairs")
    classes = np.append(np.arange(len(n)) % CLASSES, CLASSES)
    classes[frequent[end]] = CLASSES + 1
    for _ in range(ROUNDS):
        classes, others = exchange(pairs, classes, others, CLASSES, 64 + n_others // WORDS_IN_GROUP)
    follow = _by_class(pairs, classes, others)[1]
    alone = follow.sum(0) + 1
    follow = follow + PRIOR * alone / alone.sum()
    follow = np.log10(follow / follow.sum(1, keepdims=True))
    in_class = np.bincount(classes[:-1], n, minlength=CLASSES + 2)
    if others is not None:
        others = materialize(seen.join(others, "word"), "word-classes")
        for row in others.groupBy("class").agg(F.sum("n").alias("n")).collect():
            in_class[row["class"]] += row["n"]
    rare_tokens, rare_words = size - n.sum() - other_tokens, max(0, distinct - len(n) - n_others)
    as_rare = -float(np.log10(rare_tokens + rare_words + 1))
    within = np.append(np.log10(np.maximum(n, 1) / np.maximum(in_class[classes[:-1]], 1)), as_rare)
    model = spark.sparkContext.broadcast((frequent, bits, classes, follow, within, np.append(np.log10(n + 1), 0.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, bits, classes, follow, within, logs = model.value
        numbers = WordNumbers(frequent)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, rows, rest = whole.slice(at, 256), [], []
                for one in batch["text"]:
                    words = numbers.of(one.as_py())
                    other, rare = may_have_class(words, bits), -1 - words[words < 0]
                    numbered = np.where(words < 0, len(frequent), words)
                    kinds = np.where(other, -1, classes[numbered])
                    before = np.append(CLASSES + 1, kinds[:-1])
                    both = (before >= 0) & ~other
                    rows.append((len(words), len(words) - len(rare) if size else 0, logs[numbered].sum(),
                                 within[numbered[~other]].sum() + follow[before[both], kinds[both]].sum(), len(rare), other.sum()))
                    # A text's end is frequent, so every other word has a follower.
                    rest.append((rare, words[other], before[other], np.append(kinds[1:], -1)[other]))
                columns, (rare, word, before, after) = list(zip(*rows)), map(np.concatenate, zip(*rest))
                listed = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), "int32"), values)
                others = pa.StructArray.from_arrays([pa.array(word), pa.array(before, "int32"), pa.array(after, "int32")], ["word", "before", "after"])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["key"], batch["training"], pa.array(columns[0], "int64"), pa.array(columns[1], "int64"),
                     pa.array(columns[2], "float64"), pa.array(columns[3], "float64"),
                     listed(columns[4], pa.array(rare)), listed(columns[5], others)],
                    names=["row", "key", "training", "n_tokens", "n_known", "logs", "score", "rare", "others"])

    kind = source.schema["key"].dataType.simpleString()
    scored = materialize(source.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, f"row long, key {kind}, training boolean, n_tokens long, n_known long, logs double, score double, "
               "rare array<long>, others array<struct<word:long,before:int,after:int>>"), "frequent-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    if others is None:
        scored = scored.withColumn("other_score", F.lit(0.0))
    else:
        scored = scored.join(_score_others(scored.select("row", "others"), others, follow, in_class, as_rare), "row", "left")
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * float(np.log10(size + distinct + 1))).alias("base_score"),
        (F.col("score") + logs + F.coalesce("other_score", F.lit(0.0))).alias("score"))
