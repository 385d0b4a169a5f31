"""Outlier jobs over the connection archive: scores, flags and their review.

The score of a fit row is its Euclidean distance to its cluster's centre
(mixed recipe, k-means at k = 56 by default). Training scores are written
once to the shared checkpoint folder because the exact threshold and the
flags read them several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.functions.text import normalize_label
from clusterlens.operators import outliers, quality
from clusterlens.operators.episodes import find_episodes
from clusterlens.operators.ranking import with_rank
from clusterlens.plans import clustering, detector
from clusterlens.plans.clustering import DEFAULT_K
from clusterlens.sources.tables import read_table
from clusterlens.storage import materialize, scratch_path


def _scored(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    clust = clustering.cluster(read_table(spark, data_dir, "connections"), k)
    return materialize(outliers.with_scores(clust.assigned()).drop("features"), "scores")


def outlier_scores(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each fit row's cluster, distance score and cluster size."""
    scored = _scored(spark, data_dir, k)
    return outliers.with_cluster_size(scored).select(schema.ID, "cluster", "score", "cluster_size")


def _flagged(spark: SparkSession, data_dir: str, k: int, q: float, exact: bool) -> DataFrame:
    scored = _scored(spark, data_dir, k)
    return outliers.flag(scored, outliers.threshold(scored, q, exact=exact))


def flag_outliers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99) -> DataFrame:
    """Rows whose score exceeds the exact q-quantile of all scores."""
    return _flagged(spark, data_dir, k, q, True).select(schema.ID, "score", "threshold", "flagged")


def flag_outliers_approx(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99) -> DataFrame:
    """As :func:`flag_outliers` with an approximate quantile (rank error at most n / 10000)."""
    return _flagged(spark, data_dir, k, q, False).select(schema.ID, "score", "threshold", "flagged")


def detection_quality(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99, normal_labels: tuple[str, ...] = ("normal",)
) -> DataFrame:
    """Confusion counts of the flags against labels; labels outside ``normal_labels`` are attacks."""
    flagged = _flagged(spark, data_dir, k, q, True)
    label = F.col("label")
    return outliers.confusion(flagged, ~label.isin(list(normal_labels)), label.isNull())


def cluster_profile(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Size, share, main label, purity and attack share of every cluster."""
    clust = clustering.cluster(read_table(spark, data_dir, "connections"), k)
    return outliers.cluster_profile(materialize(quality.cluster_label_counts(clust.long()), "label_counts"))


def host_outlier_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99) -> DataFrame:
    """Per destination host (as stored): fit rows, flagged rows, their share and the top score."""
    flagged = _flagged(spark, data_dir, k, q, True)
    return flagged.groupBy("dst_host").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("flagged")).alias("flagged"),
        (F.count_if(F.col("flagged")) / F.count(F.lit(1))).alias("flagged_share"),
        F.max("score").alias("max_score"),
    )


def top_outliers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n: int = 20) -> DataFrame:
    """The ``n`` rows farthest from their centre, with cluster size and label, for review."""
    scored = outliers.with_cluster_size(_scored(spark, data_dir, k))
    top = outliers.top_by_score(scored, n, schema.ID)
    return top.select(
        F.col("rank").cast("int").alias("rank"), schema.ID, "cluster", "cluster_size", "score", "label"
    )


def normal_only_detector(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99) -> DataFrame:
    """Fit on normal records only, then score and flag every archived fit row.

    The threshold is the exact q-quantile of the training rows' scores.
    Protocols that the normal rows never showed cannot be scored and get
    status ``unseen_category``.
    """
    connections = read_table(spark, data_dir, "connections")
    det, _ = detector.train(connections, k, q, where=F.col("label") == F.lit("normal"))
    numeric = det.features.numeric
    from clusterlens.operators.features import usable_rows

    rows = (
        connections.where(usable_rows(numeric, ["protocol_type"]))
        .select(schema.ID, *numeric, "protocol_type")
        .dropDuplicates([schema.ID])
    )
    return det.score(rows).select(schema.ID, "status", "score", "flagged")


def train_detector(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99, model_dir: str | None = None) -> DataFrame:
    """Fit and save the detector; one summary row (k, width, rows, cost, threshold)."""
    det, _ = detector.train(read_table(spark, data_dir, "connections"), k, q)
    det.save(spark, model_dir or scratch_path(spark, "detector"))
    return spark.createDataFrame(
        [(det.model.k, det.features.width, det.rows, det.cost, det.threshold)],
        "k int, width int, rows bigint, cost double, threshold double",
    )


def scored_incoming(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Incoming records (earliest arrival per id) scored with a saved detector, with their context columns.

    The detector is trained first when no model is given. Scored rows and
    unscorable rows are written, partitioned by status, to ``out_dir``,
    which must not exist yet.
    """
    if model_dir is None:
        det, _ = detector.train(read_table(spark, data_dir, "connections"), k)
        model_dir = det.save(spark, scratch_path(spark, "detector"))
    det = detector.Detector.load(spark, model_dir)
    incoming = detector.earliest_arrival(read_table(spark, data_dir, "incoming_connections"))
    scored = det.score(incoming, keep=("dst_host", "start_ts"))
    out = out_dir or scratch_path(spark, "incoming_scores")
    scored.write.mode("errorifexists").partitionBy("status").parquet(out)
    return spark.read.parquet(out)


def incoming_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's flags on new records against the analysts' latest verdicts."""
    from clusterlens.plans.verdict_jobs import current_verdicts

    scored = scored_incoming(spark, data_dir).where(F.col("status") == detector.SCORED)
    judged = scored.join(current_verdicts(spark, data_dir).select(schema.ID, "is_attack"), schema.ID, "left")
    out = outliers.confusion(judged, F.col("is_attack"), F.col("is_attack").isNull())
    return out.withColumnRenamed("unlabelled", "unjudged")


def incoming_verdict_agreement(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """How often analysts' verdicts on new records agree with the main training label of the record's cluster.

    One row per cluster with judged records, and one for all of them, whose
    ``cluster`` and ``main_label`` are null.
    """
    from clusterlens.plans.verdict_jobs import current_verdicts

    det, training = detector.train(read_table(spark, data_dir, "connections"), k)
    scored = scored_incoming(spark, data_dir, det.save(spark, scratch_path(spark, "detector")))
    judged = scored.where(F.col("status") == detector.SCORED).join(current_verdicts(spark, data_dir).select(schema.ID, "label"), schema.ID)
    return outliers.label_agreement(judged, outliers.main_labels(quality.cluster_label_counts(training.withColumn("k", F.lit(k)))))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged new records that no analyst has judged yet, highest score first."""
    from clusterlens.plans.verdict_jobs import current_verdicts

    flagged = scored_incoming(spark, data_dir).where(F.col("flagged"))
    open_rows = flagged.join(current_verdicts(spark, data_dir).select(schema.ID), schema.ID, "left_anti")
    ranked = with_rank(open_rows, [F.desc("score"), F.asc(schema.ID)]).withColumn("rank", F.col("rank") + 1)
    return ranked.select("rank", schema.ID, "score", "cluster", "dst_host", "start_ts")


def score_incoming(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Score new records with a saved detector (trained first when no model is given).

    Incoming records are reduced to their earliest arrival per ``conn_id``.
    Scored rows and unscorable rows are written to separate folders under
    ``out_dir``; the returned frame reads both back.
    """
    if model_dir is None:
        det, _ = detector.train(read_table(spark, data_dir, "connections"), k)
        model_dir = det.save(spark, scratch_path(spark, "detector"))
    det = detector.Detector.load(spark, model_dir)
    incoming = detector.earliest_arrival(read_table(spark, data_dir, "incoming_connections"))
    scored = det.score(incoming)
    out = out_dir or scratch_path(spark, "incoming_scores")
    scored.write.mode("errorifexists").partitionBy("status").parquet(out)
    result = spark.read.parquet(out)
    return result.select(schema.ID, "status", "cluster", "score", "flagged")


def outlier_reasons(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Why new records were flagged: the three features that put each farthest from its cluster's centre."""
    det, training = detector.train(read_table(spark, data_dir, "connections"), k, keep=(*schema.NUMERIC, "protocol_type"))
    incoming = detector.earliest_arrival(read_table(spark, data_dir, "incoming_connections"))
    return detector.explain_flags(det, materialize(incoming, "incoming"), training)


def attack_episodes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, q: float = 0.99, gap_seconds: int = 1800) -> DataFrame:
    """Runs of attack records of one label on one host, with how many of them the detector flags, and when first."""
    archive = read_table(spark, data_dir, "connections").select(schema.ID, "start_ts", "src_host", "dst_host", normalize_label("label").alias("label"))
    attacks = read_table(spark, data_dir, "label_catalog").where("is_attack").select("label")
    records = archive.dropDuplicates([schema.ID]).join(attacks, "label", "left_semi")
    flagged = flag_outliers(spark, data_dir, k, q).where("flagged").select(schema.ID, "flagged")
    return find_episodes(materialize(records.join(flagged, schema.ID, "left"), "attack_records"), ["label", "dst_host"], gap_seconds)


def incoming_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of new records (earliest arrival per id) that the archive never showed."""
    from clusterlens.operators.features import category_counts

    columns = ["protocol_type", "service", "flag"]
    known = category_counts(read_table(spark, data_dir, "connections"), columns).select("column", "category")
    incoming = detector.earliest_arrival(read_table(spark, data_dir, "incoming_connections"))
    seen = category_counts(incoming, columns)
    return seen.join(known, ["column", "category"], "left_anti").select("column", "category", "n")


# The same results as DuckDB SQL, over the tables as views.
INCOMING_UNSEEN_CATEGORIES_SQL = """
WITH known AS (
  SELECT 'protocol_type' AS "column", lower(trim(protocol_type)) AS category FROM connections
  UNION SELECT 'service', lower(trim(service)) FROM connections
  UNION SELECT 'flag', trim(flag) FROM connections),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts) AS r
                         FROM incoming_connections) WHERE r = 1),
seen AS (
  SELECT 'protocol_type' AS "column", lower(trim(protocol_type)) AS category FROM first
  UNION ALL SELECT 'service', lower(trim(service)) FROM first
  UNION ALL SELECT 'flag', trim(flag) FROM first)
SELECT "column", category, count(*) AS n FROM seen
WHERE category IS NOT NULL AND ("column", category) NOT IN (SELECT "column", category FROM known WHERE category IS NOT NULL)
GROUP BY ALL
"""


def cluster_drift(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Share of new records per cluster against the training share, to tell when to refit.

    One row per cluster of the detector: training rows and share, scored
    incoming rows (earliest arrival per id) and share, and their ratio
    (null when the cluster had no training rows).
    """
    det, training = detector.train(read_table(spark, data_dir, "connections"), k)
    model_dir = det.save(spark, scratch_path(spark, "detector"))
    scored = scored_incoming(spark, data_dir, model_dir).where(F.col("status") == detector.SCORED)
    train_n = training.groupBy("cluster").agg(F.count(F.lit(1)).alias("train_n"))
    new_n = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("incoming_n"))
    totals = (
        train_n.agg(F.sum("train_n").alias("t")).first()["t"],
        new_n.agg(F.sum("incoming_n").alias("t")).first()["t"],
    )
    both = train_n.join(new_n, "cluster", "full_outer")
    train_share = F.coalesce(F.col("train_n"), F.lit(0)) / F.lit(totals[0])
    new_share = F.try_divide(F.coalesce(F.col("incoming_n"), F.lit(0)).cast("double"), F.lit(totals[1]).cast("double"))
    return both.select(
        "cluster",
        F.coalesce(F.col("train_n"), F.lit(0)).alias("train_n"),
        train_share.alias("train_share"),
        F.coalesce(F.col("incoming_n"), F.lit(0)).alias("incoming_n"),
        new_share.alias("incoming_share"),
        F.try_divide(new_share, train_share).alias("ratio"),
    )
