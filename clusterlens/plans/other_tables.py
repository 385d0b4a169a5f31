"""The same clustering jobs applied to other tables: events, order lines, embeddings.

These show that nothing in the engine is tied to connection records: any
table with numeric (and optionally categorical) columns and a label column
goes through the same recipe, k-means and quality metrics. Rows are not
deduplicated here; repeated rows count each time.

Fits start from the first k distinct vectors in ascending lexicographic
order (events, order lines) or from the k smallest ids (embeddings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.operators import kmeans, outliers, quality
from clusterlens.operators.features import fit_features, usable_rows
from clusterlens.plans.sweep_jobs import curve_of
from clusterlens.sources.tables import read_table
from clusterlens.storage import materialize, partitions_for


def _event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with value, the JSON number field ``k`` of props and the hour of ts all present."""
    events = read_table(spark, data_dir, "events")
    props = F.from_json(F.col("props"), "k double")
    rows = events.select(
        F.col("value").cast("double").alias("value"),
        props["k"].alias("k"),
        F.hour("ts").cast("double").alias("hour"),
        F.col("event_type").alias("label"),
    )
    rows = rows.where(usable_rows(["value", "k", "hour"]))
    return materialize(rows, "event_rows", partitions_for(events))


def _event_vectors(spark: SparkSession, data_dir: str):
    rows = _event_rows(spark, data_dir)
    model = fit_features(rows, ["value", "k", "hour"])
    return rows.select("label", model.vector().alias("features")), model


def event_cluster_entropy(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Group events by value, property k and hour (scaled) and report how mixed event types are per group."""
    vectors, model = _event_vectors(spark, data_dir)
    start = kmeans.start_by_value(vectors, k)
    fitted = kmeans.fit(vectors, {k: start})[k]
    long = kmeans.assign(vectors, fitted).withColumn("k", F.lit(k))
    return quality.cluster_entropy(quality.cluster_label_counts(long)).select("cluster", "n", "entropy")


def events_metric_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 4, 6, 8)) -> DataFrame:
    """Cost, silhouette and weighted event-type entropy for several k over the event vectors."""
    vectors, model = _event_vectors(spark, data_dir)
    start = kmeans.start_by_value(vectors, max(ks))
    models = kmeans.fit(vectors, {k: start[:k] for k in ks})
    curve = curve_of(vectors, models)
    return curve.select("k", "cost", "silhouette", "weighted_entropy")


def lineitem_weighted_entropy(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Mixed recipe on order lines (four numbers, one-hot return flag as stored) and weighted line-status entropy."""
    numeric = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    lines = read_table(spark, data_dir, "lineitem")
    rows = lines.select(*numeric, "l_returnflag", F.col("l_linestatus").alias("label")).where(
        usable_rows(numeric, ["l_returnflag"])
    )
    rows = materialize(rows, "lineitem_rows", partitions_for(lines))
    model = fit_features(rows, numeric, ["l_returnflag"], cleaning={"l_returnflag": "none"})
    vectors = rows.select("label", model.vector().alias("features"))
    start = kmeans.start_by_value(vectors, k)
    fitted = kmeans.fit(vectors, {k: start})[k]
    long = kmeans.assign(vectors, fitted).withColumn("k", F.lit(k))
    return quality.weighted_entropy(quality.cluster_label_counts(long)).select(
        F.col("k").cast("int").alias("k"), "n", "weighted_entropy"
    )


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 10, dims: int = 64) -> DataFrame:
    """Cluster unscaled embeddings and report each cluster's size, main label and label entropy."""
    emb = read_table(spark, data_dir, "embeddings")
    e = F.col("embedding")
    complete = e.isNotNull() & (F.size(e) == dims) & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v))
    rows = emb.where(complete).select(
        "vec_id", F.col("label").alias("label"), F.transform(e, lambda v: v.cast("double")).alias("features")
    )
    rows = materialize(rows, "embedding_rows", partitions_for(emb))
    start = kmeans.start_by_id(rows, k, "vec_id")
    fitted = kmeans.fit(rows, {k: start})[k]
    long = kmeans.assign(rows, fitted).withColumn("k", F.lit(k))
    counts = quality.cluster_label_counts(long)
    entropy = quality.cluster_entropy(counts).select("cluster", "n", "entropy")
    main = outliers.main_labels(counts).select("cluster", F.col("main_label").cast(T.IntegerType()).alias("main_label"))
    return entropy.join(main, "cluster", "left").select("cluster", "n", "main_label", "entropy")
