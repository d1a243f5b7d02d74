"""The whole pipeline on a small folder with a copy and a benchmark passage added for this test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COPY, PASSAGE = 10 ** 6, 10 ** 6 + 1


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    made, given = str(tmp_path_factory.mktemp("corpus")), os.path.join(data_root, "sf0.001")
    tables = {name: spark.read.parquet(f"{given}/{name}.parquet") for name in ("documents", "benchmark", "labels")}
    docs = tables["documents"]
    rated = docs.join(tables["labels"].filter("toxic = 0"), "doc_id").filter("n_chars > 500")
    original = rated.orderBy("doc_id").select(docs.columns).limit(1)
    passage = tables["benchmark"].orderBy(F.desc(F.length("text")), "item_id").limit(1).select("text")
    added = original.withColumn("doc_id", F.lit(COPY)).unionByName(
        original.drop("text").withColumn("doc_id", F.lit(PASSAGE)).crossJoin(passage))
    tables["documents"] = docs.unionByName(added)
    for name, table in tables.items():
        table.write.parquet(f"{made}/{name}.parquet")
    return made


def test_stages_drop_what_they_name_and_pack_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    toxic, lines, single, clean, packed = left.values()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    stays = [sum(i in toxic for i in labels if labels[i] == kind) / max(1, sum(x == kind for x in labels.values())) for kind in (0, 1)]
    assert stays[0] > 0.9 and stays[1] < 0.5
    assert lines == toxic and single < lines and clean < single and packed == clean
    assert COPY in lines - single
    assert PASSAGE in single - clean
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == packed
