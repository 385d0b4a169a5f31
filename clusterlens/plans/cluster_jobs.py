"""Jobs over one k-means fit of the connection archive (mixed recipe, default k = 56).

Each job takes ``(spark, data_dir)`` and reads ``connections`` from that
folder. They share :func:`clusterlens.plans.clustering.cluster`, so every
job sees the same fit rows, recipe and clusters.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.operators import quality
from clusterlens.operators.fit_scores import score_fits
from clusterlens.plans import clustering
from clusterlens.plans.clustering import DEFAULT_K
from clusterlens.sources.tables import read_table
from clusterlens.storage import scratch_path


def _clustering(spark: SparkSession, data_dir: str, k: int) -> clustering.Clustering:
    return clustering.cluster(read_table(spark, data_dir, "connections"), k)


def save_model(clust: clustering.Clustering, location: str) -> str:
    """Save the encoder vocabulary, scaling and centres as one JSON document."""
    spark = clust.prepared.rows.sparkSession
    doc = json.dumps({"features": json.loads(clust.prepared.features.to_json()), "kmeans": clust.model.to_dict()})
    spark.createDataFrame([(doc,)], "model string").coalesce(1).write.mode("errorifexists").text(location)
    return location


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, model_dir: str | None = None) -> DataFrame:
    """Final centres, one row per cluster and feature slot, in scaled units; the model is saved."""
    clust = _clustering(spark, data_dir, k)
    save_model(clust, model_dir or scratch_path(spark, "kmeans_model"))
    return clust.centres()


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every fit row's final cluster and exact squared distance to its centre."""
    return _clustering(spark, data_dir, k).assigned().select(schema.ID, "cluster", "sq_distance")


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """k, fit rows, within-cluster sum of squares, update rounds and non-empty clusters."""
    clust = _clustering(spark, data_dir, k)
    summary = quality.fit_summary(clust.long())
    return summary.select(
        F.col("k").cast("int").alias("k"),
        F.col("rows").cast("long").alias("rows"),
        "cost",
        F.lit(clust.model.rounds).cast("int").alias("rounds"),
        F.col("clusters").cast("int").alias("clusters"),
    )


def silhouette_score(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the fit, with the number of non-empty clusters."""
    clust = _clustering(spark, data_dir, k)
    return score_fits(clust.prepared.vectors(), {k: clust.model}).select("k", "clusters", "silhouette")


def cluster_sizes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit rows per non-empty cluster."""
    return quality.cluster_sizes(_clustering(spark, data_dir, k).long()).select("cluster", "n")


def cluster_label_counts(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit rows per cluster and normalised label; a null label is its own class."""
    return quality.cluster_label_counts(_clustering(spark, data_dir, k).long()).select("cluster", "label", "n")


def entropy_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each label's share of its cluster and its entropy term in bits."""
    counts = quality.cluster_label_counts(_clustering(spark, data_dir, k).long())
    return quality.entropy_terms(counts).select("cluster", "label", "n", "p", "term")


def cluster_entropy(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Label entropy of every non-empty cluster, in bits; lower is purer."""
    counts = quality.cluster_label_counts(_clustering(spark, data_dir, k).long())
    return quality.cluster_entropy(counts).select("cluster", "n", "entropy")


def weighted_entropy(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Size-weighted mean of the clusters' label entropies."""
    counts = quality.cluster_label_counts(_clustering(spark, data_dir, k).long())
    return quality.weighted_entropy(counts).select(F.col("k").cast("int").alias("k"), "n", "weighted_entropy")


def cluster_feature_means(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each cluster's mean of every numeric feature, in original units."""
    clust = _clustering(spark, data_dir, k)
    numeric = clust.prepared.features.numeric
    means = clust.assigned(*numeric).groupBy("cluster").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)]
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean")) for i, c in enumerate(numeric)])
    )
    return means.select("cluster", pairs.alias("p")).select(
        "cluster", F.col("p.slot").cast("int").alias("slot"), "p.feature", "p.mean"
    )


def kmeans_fit_random_start(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = 42) -> DataFrame:
    """MLlib k-means with its random parallel start, the given seed and default limits.

    Returns the centres in long form plus the training cost, per cluster and slot.
    """
    from clusterlens.operators import kmeans

    prepared = clustering.prepare(read_table(spark, data_dir, "connections"), "mixed")
    model = kmeans.fit_mllib(prepared.vectors(), k, seed=seed)
    names = prepared.features.slot_names()
    cost = float(model.summary.trainingCost)
    rows = [
        (c, s, names[s], float(v), cost)
        for c, centre in enumerate(model.clusterCenters())
        for s, v in enumerate(centre)
    ]
    return spark.createDataFrame(rows, "cluster int, slot int, feature string, value double, training_cost double")


# ----------------------------------------------------------- feature recipes
def _recipe_long(spark: SparkSession, data_dir: str, recipe: str, model_dir: str | None = None) -> DataFrame:
    from clusterlens.operators.features import long_form

    prepared = clustering.prepare(read_table(spark, data_dir, "connections"), recipe)
    if model_dir is not None or recipe in ("mixed", "all_categories"):
        location = model_dir or scratch_path(spark, f"features_{recipe}")
        spark.createDataFrame([(prepared.features.to_json(),)], "model string").coalesce(1).write.mode(
            "errorifexists"
        ).text(location)
    return long_form(prepared.vectors(), prepared.features.slot_names())


def features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38 numeric features of every fit row, unscaled, one row per slot (zeros included)."""
    return _recipe_long(spark, data_dir, "raw")


def features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38 numeric features divided by their sample deviation (no centring), one row per slot."""
    return _recipe_long(spark, data_dir, "scaled")


def features_mixed(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scaled numbers then scaled one-hot protocol slots; the fitted recipe is saved for scoring."""
    return _recipe_long(spark, data_dir, "mixed", model_dir)


def encode_categories(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The mixed recipe extended with scaled one-hot service and flag blocks."""
    return _recipe_long(spark, data_dir, "all_categories", model_dir)


def scaler_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each slot of the mixed recipe: its sample deviation and the factor applied; the scaling is saved."""
    prepared = clustering.prepare(read_table(spark, data_dir, "connections"), "mixed")
    location = model_dir or scratch_path(spark, "scaler")
    spark.createDataFrame([(prepared.features.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").text(location)
    return prepared.features.scaling_table(spark)


# The same results as DuckDB SQL, for the feature recipes, over the tables as views.
def _fit_rows_sql(extra_required: tuple[str, ...] = ()) -> str:
    cols = ", ".join(f"any_value({c}::DOUBLE) AS {c}" for c in schema.NUMERIC)
    cats = ", ".join(f"any_value({c}) AS {c}" for c in schema.CATEGORICAL)
    usable = " AND ".join(
        [f"{c} IS NOT NULL AND NOT isnan({c})" for c in schema.NUMERIC]
        + [f"{c} IS NOT NULL" for c in ("protocol_type", *extra_required)]
    )
    return f"(SELECT * FROM (SELECT conn_id, {cols}, {cats} FROM connections GROUP BY conn_id) WHERE {usable})"


def _numeric_long_sql(scaled: bool) -> str:
    parts = []
    for slot, c in enumerate(schema.NUMERIC):
        value = f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN {c} / stddev_samp({c}) OVER () ELSE 0.0 END" if scaled else c
        parts.append(f"SELECT conn_id, {slot} AS slot, '{c}' AS feature, {value} AS value FROM fit")
    return "\nUNION ALL\n".join(parts)


def _block_sql(column: str, clean: str, first_slot: str) -> str:
    """One-hot block of ``column``; ``clean`` is the cleaning expression over a column named ``x``."""
    outer = clean.replace("x", f"f.{column}")
    inner = clean.replace("x", f"g.{column}")
    return f"""SELECT f.conn_id, CAST({first_slot} + v.idx AS INTEGER) AS slot, '{column}=' || v.category AS feature,
       CASE WHEN v.sd > 0 THEN (CASE WHEN {outer} = v.category THEN 1.0 ELSE 0.0 END) / v.sd ELSE 0.0 END AS value
FROM fit f, (SELECT category, row_number() OVER (ORDER BY n DESC, category) - 1 AS idx,
                    sqrt(n * (total - n) / (total * (total - 1.0))) AS sd
             FROM (SELECT {inner} AS category, count(*) AS n, (SELECT count(*) FROM fit) AS total
                   FROM fit g GROUP BY 1)) v"""


FEATURES_RAW_SQL = f"WITH fit AS {_fit_rows_sql()}\n{_numeric_long_sql(False)}"
FEATURES_SCALED_SQL = f"WITH fit AS {_fit_rows_sql()}\n{_numeric_long_sql(True)}"
FEATURES_MIXED_SQL = (
    f"WITH fit AS {_fit_rows_sql()}\n{_numeric_long_sql(True)}\nUNION ALL\n"
    + _block_sql("protocol_type", "lower(trim(x))", "38")
)
ENCODE_CATEGORIES_SQL = (
    f"WITH fit AS {_fit_rows_sql(('service', 'flag'))},\n"
    "np AS (SELECT count(DISTINCT lower(trim(protocol_type))) AS n FROM fit),\n"
    "ns AS (SELECT count(DISTINCT lower(trim(service))) AS n FROM fit)\n"
    f"{_numeric_long_sql(True)}\nUNION ALL\n"
    + _block_sql("protocol_type", "lower(trim(x))", "38")
    + "\nUNION ALL\n"
    + _block_sql("service", "lower(trim(x))", "38 + (SELECT n FROM np)")
    + "\nUNION ALL\n"
    + _block_sql("flag", "trim(x)", "38 + (SELECT n FROM np) + (SELECT n FROM ns)")
)
SCALER_FIT_SQL = (
    f"WITH fit AS {_fit_rows_sql()}\n"
    + "\nUNION ALL\n".join(
        f"SELECT {slot} AS slot, '{c}' AS feature, stddev_samp({c}) AS stddev, "
        f"CASE WHEN stddev_samp({c}) > 0 THEN 1.0 / stddev_samp({c}) ELSE 0.0 END AS factor FROM fit"
        for slot, c in enumerate(schema.NUMERIC)
    )
    + """
UNION ALL
SELECT CAST(38 + row_number() OVER (ORDER BY n DESC, category) - 1 AS INTEGER), 'protocol_type=' || category,
       sqrt(n * (total - n) / (total * (total - 1.0))),
       CASE WHEN n * (total - n) > 0 THEN 1.0 / sqrt(n * (total - n) / (total * (total - 1.0))) ELSE 0.0 END
FROM (SELECT lower(trim(protocol_type)) AS category, count(*) AS n, (SELECT count(*) FROM fit) AS total FROM fit GROUP BY 1)"""
)
