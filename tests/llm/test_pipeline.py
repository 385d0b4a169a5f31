from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from clusterlens.llm import contamination, near_copies


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "curve", "shard", "slot"]
    assert 0 < out.count() and out.select("shard").distinct().count() == 24
    once = out.dropDuplicates(["doc_id"]).drop("curve", "shard", "slot")
    groups = near_copies.group_near_copies(once)
    assert groups.select("group").distinct().count() == once.count()
    bench = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert contamination.find_contamination(once, bench).where("n_hit > 0").isEmpty()
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
