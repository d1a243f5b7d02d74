"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the words of
a text and the probabilities of the categories before it, so what one category
says about the next is learned and not assumed.  In training, those earlier
probabilities are predicted out of fold: a model never learns from predictions
made on rows that their model had already seen.

Training uses a bounded sample of labelled rows.  Scoring adds columns to each
row and moves none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.native import free_name
from cropcast.session import materialize

WORDS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
FOLDS = 3


def distinct_words(text: Column) -> Column:
    """The different words and runs of symbols in a text, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0)))


@dataclass(frozen=True)
class Chain:
    """A trained chain: one model per category, in order; none at all if there was nothing to learn from."""

    categories: list[str]
    vocabulary: list[str]
    models: list[LogisticRegressionModel]

    def score(self, docs: DataFrame, text: str = "text", column: str = "probabilities") -> DataFrame:
        """Add ``column``, a struct with each category's probability, to every row.

        Null and empty texts are scored as texts without words.  A chain without
        models gives every category a probability of 0.
        """
        if not self.models:
            return docs.withColumn(column, F.struct(*[F.lit(0.0).alias(c) for c in self.categories]))
        whole = docs.select(F.struct("*").alias("row"), distinct_words(F.col(text)).alias("words"))
        for category, model in zip(self.categories, self.models, strict=True):
            whole = _predict(_features(whole, self.vocabulary, self.categories[: self.categories.index(category)]),
                             model, category)
        return whole.select("row.*", F.struct(*[F.col(f"p_{c}").alias(c) for c in self.categories]).alias(column))


def _features(rows: DataFrame, vocabulary: list[str], earlier: list[str]) -> DataFrame:
    counted = CountVectorizerModel.from_vocabulary(vocabulary, "words", "found").setBinary(True).transform(rows)
    return VectorAssembler(inputCols=["found", *[f"p_{c}" for c in earlier]], outputCol="features").transform(
        counted).drop("found")


def _predict(rows: DataFrame, model: LogisticRegressionModel, category: str) -> DataFrame:
    return model.transform(rows).withColumn(f"p_{category}", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction", "features")


def _telling_words(rows: DataFrame, categories: list[str], per_category: int) -> list[str]:
    """The words whose presence depends most on each category, by a chi-squared test."""
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = materialize(rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("with_word"), *[F.sum(c).alias(c) for c in categories]).filter("with_word >= 5"), "word-labels")
    chosen: set[str] = set()
    for c in categories:
        n, k = float(totals["n"]), float(totals[c])
        test = F.try_divide(n * F.pow(F.col(c) * n - F.col("with_word") * k, F.lit(2)),
                            F.col("with_word") * (n - F.col("with_word")) * k * (n - k))
        best = counts.withColumn("test", test).filter("test > 20").orderBy(F.desc("test"), "word").limit(per_category)
        chosen |= {r["word"] for r in best.select("word").collect()}
    return sorted(chosen) or ["?"]


def fit_chain(labelled: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text", *,
              max_rows: int = 20_000, max_words: int = 1000) -> Chain:
    """Train a chain on rows with one 0/1 column per category.

    Rows with a null label are left out; null texts count as empty.  About
    ``max_rows`` rows are used, chosen by a hash of the key, and at most
    ``max_words`` words per category.  A category that all rows share gets that
    answer for every text.  Without any labelled row the chain has no models.  Rows
    so few that they all fall in one fold are predicted by a model of themselves.
    """
    known = labelled.dropna(subset=categories)
    n = known.count()
    if not n:
        return Chain(categories, [], [])
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    rows = materialize(known.filter(place < 1_000_000 * max_rows / n).select(
        F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(FOLDS)).alias("fold"), distinct_words(F.col(text)).alias("words"),
        *[F.col(c).cast("double").alias(c) for c in categories]), "labelled-words").cache()
    vocabulary = _telling_words(rows, categories, max_words)
    models: list[LogisticRegressionModel] = []
    for i, category in enumerate(categories):
        learner = LogisticRegression(labelCol=category, regParam=1e-3, maxIter=40, family="binomial")
        featured = _features(rows, vocabulary, categories[:i])
        models.append(learner.fit(featured))
        if i + 1 < len(categories):
            folds = sorted(r["fold"] for r in featured.select("fold").distinct().collect())
            unseen = []
            for fold in folds:
                others = featured.filter(F.col("fold") != fold) if len(folds) > 1 else featured
                unseen.append(_predict(featured.filter(F.col("fold") == fold), learner.fit(others), category))
            rows = unseen[0]
            for part in unseen[1:]:
                rows = rows.unionByName(part)
            rows = materialize(rows, "out-of-fold").cache()
    return Chain(categories, vocabulary, models)


def drop_toxic(docs: DataFrame, chain: Chain, text: str = "text", category: str = "toxic",
               threshold: float = 0.5) -> DataFrame:
    """The rows whose probability of ``category`` is under the threshold, unchanged."""
    column = free_name(docs, "probabilities")
    return chain.score(docs, text, column).filter(F.col(column)[category] < threshold).drop(column)
