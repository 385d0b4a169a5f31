from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from clusterlens.llm import quality


def test_held_out_documents_are_told_apart(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    forest = quality.train(docs, labels)
    got = docs.join(labels, "doc_id").select("doc_id", "quality", quality.held_out(F.col("doc_id")).alias("out"), quality.score_column(forest).alias("score")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    held = [r for r in got if r.out]
    good, bad = ([r.score for r in held if r.quality == q] for q in (1, 0))
    auc = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    right = np.mean([(r.score >= 0.5) == r.quality for r in held])
    assert len(bad) > 5 and auc > 0.95 and right > 0.93, (auc, right)
    kept = quality.keep_good(docs.withColumn("score", F.lit(1)), labels)
    assert kept.columns == [*docs.columns, "score"] and 0 < kept.count() < docs.count()


def test_odd_rows_get_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "a" * 9_000_000), (3, "b c"), (3, "b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r.score for r in docs.select(quality.score_column(quality.train(docs, known)).alias("score")).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert docs.limit(0).select(quality.score_column(quality.train(docs.limit(0), labels)).alias("s")).count() == 0


def test_forest_learns_a_rule_and_traverses_as_grown():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4_000, 5))
    y = ((x[:, 1] > 0.3) ^ (x[:, 3] < -0.2)).astype(float)
    forest = quality.fit_forest(x[:3_000], y[:3_000])
    assert ((forest.score(x[3_000:]) >= 0.5) == y[3_000:]).mean() > 0.97
