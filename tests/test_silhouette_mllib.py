"""The closed-form silhouette against MLlib's evaluator on the same assignments."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clusterlens.operators import kmeans, quality
from clusterlens.plans import clustering


def test_silhouette_matches_mllib_evaluator(spark, small_dir):
    clust = clustering.cluster(spark.read.parquet(f"{small_dir}/connections.parquet"), 12)
    k = clust.k
    assigned = kmeans.assign_many(clust.prepared.vectors(), {k: clust.model})
    ours = quality.silhouette(assigned, [k], clust.prepared.width, sizes={k: clust.model.centres.shape[0]}).first()
    rows = assigned.select(array_to_vector("features").alias("v"), F.element_at("clusters", 1).cast("double").alias("p"))
    theirs = ClusteringEvaluator(featuresCol="v", predictionCol="p", distanceMeasure="squaredEuclidean").evaluate(rows)
    assert ours["silhouette"] == pytest.approx(theirs, abs=1e-9)
