"""From raw documents to training sequences, in five stages.

Toxic documents go, boilerplate lines are cut, near duplicates and contaminated
documents are dropped, and what is left is packed for training.  Every stage is
written as Parquet and read again by the next, so a lost executor costs one
stage at most and no plan grows with the number of stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.llm import decontaminate, line_dedup, packing, similar, toxicity
from cropcast.llm.queries import toxicity_chain
from cropcast.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a chain trained on the labelled documents finds toxic."""
    return toxicity.drop_toxic(docs, toxicity_chain(spark, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that several sources share."""
    return line_dedup.remove_boilerplate(docs)


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the rest into sequences of at most 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder: one row per packed piece."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
