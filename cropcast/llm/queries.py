"""The corpus operators applied to a folder of landed tables.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns one row per document or page of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm import (class_lm, decontaminate, html_text, line_dedup, packing, personal_data, quality, ranked_search,
                          sharding, similar, toxicity, warc, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by their own rules and by their source's record."""
    return quality.apply_host_rules(_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark texts, and the items they come from."""
    found = decontaminate.find_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of at most 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages archived as WARC records, repeated payloads as revisits, read back from the archives."""
    return warc.archive_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that several sources share."""
    return line_dedup.remove_boilerplate(_table(spark, data_dir, "documents"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """A chain trained on the labelled documents: low quality first, then toxicity."""
    labels = _table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("labelled_id"), (1 - F.col("quality")).alias("low_quality"), "toxic")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit_chain(docs.join(labels, F.col("doc_id") == F.col("labelled_id")), ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities of low quality and toxicity, and whether it counts as toxic."""
    scored = toxicity_chain(spark, data_dir).score(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", (F.col("probabilities.toxic") >= 0.5).alias("toxic"),
                         F.col("probabilities.toxic").alias("p_toxic"), F.col("probabilities.low_quality").alias("p_low_quality"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar.near_duplicates(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document has, and where."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability by a class model trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = class_lm.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark text."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 40 with equal counts, and its place there."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings along their four strongest directions; a deviation that a long can't hold is null."""
    return whitening.whiten(_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
