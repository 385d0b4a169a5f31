"""From raw landing files to flagged lines in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators import kmeans, outliers
from clusterlens.operators.features import fit_features, recipe_columns, usable_rows
from clusterlens.plans import clustering, landing_jobs, sweep_jobs
from clusterlens.plans.detector import Detector
from clusterlens.storage import materialize, partitions_for, scratch_path

_RESULT = "file_name string, line_no int, k int, cluster int, score double, flagged boolean"


def best_k(curve: DataFrame) -> int | None:
    """The k with the highest silhouette to 9 decimals, the least of equals; None if no fit has one."""
    found = curve.where("silhouette is not null").orderBy(F.desc(F.round("silhouette", 9)), "k").first()
    return found and found["k"]


def landing_cluster_study(spark: SparkSession, data_dir: str, k_from: int = 45, k_to: int = 84, q: float = 0.99, root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load landing lines, choose k by silhouette, cluster the good lines and flag the outliers.

    Lines come from the files below ``root``, or from the table of landed lines. Each good line counts as a record,
    repeated ones too. Fits start from the first lines by file name and line number, so the order of files does not matter.
    Below ``out_dir`` the job leaves ``lines`` (good ones, and malformed ones with a reason), ``curve`` (the silhouette of every k) and
    ``detector`` (the chosen model). No rows if no k has a silhouette.
    """
    out = out_dir or scratch_path(spark, "landing_study")
    good = landing_jobs.parsed_lines(spark, data_dir, root, f"{out}/lines", "good")
    numeric, categorical, scaled = recipe_columns("mixed")
    place = F.struct("file_name", "line_no").alias("place")
    rows = good.where(usable_rows(numeric, categorical)).select(place, "label", *numeric, *categorical)
    rows = materialize(rows.repartition(partitions_for(rows)), "study_rows")
    prepared = clustering.Prepared(rows, fit_features(rows, numeric, categorical, scaled), id_col="place")
    ks = [k for k in range(k_from, k_to + 1) if k <= prepared.features.rows]
    if not ks:
        return spark.createDataFrame([], _RESULT)
    models = clustering.fit(prepared, ks)
    curve = sweep_jobs.curve_of(prepared.vectors(), models, metrics=("silhouette",)).select("k", "clusters", "silhouette")
    curve.write.parquet(f"{out}/curve")
    k = best_k(spark.read.parquet(f"{out}/curve"))
    if k is None:
        return spark.createDataFrame([], _RESULT)
    scored = materialize(outliers.with_scores(kmeans.assign(prepared.vectors(), models[k])).select("place", "cluster", "score", "sq_distance"), "study_scores")
    limit = outliers.threshold(scored, q)
    Detector(prepared.features, models[k], limit, prepared.features.rows, scored.agg(F.sum("sq_distance")).first()[0]).save(spark, f"{out}/detector")
    return outliers.flag(scored, limit).select("place.*", F.lit(k).alias("k"), "cluster", "score", "flagged")
