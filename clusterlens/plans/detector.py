"""The outlier detector: recipe, centres and threshold, saved and reused.

Training fits the mixed recipe and k-means on the archive's fit rows and
takes the threshold as a high quantile of the training scores. Scoring new
records uses the saved vocabulary, scaling, centres and threshold without
refitting. Rows that cannot be scored are kept with a status instead of
being dropped: ``missing_value`` (a null or NaN number, or no protocol) and
``unseen_category`` (a protocol the training rows never showed).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.operators import kmeans, outliers
from clusterlens.operators.features import FeatureModel
from clusterlens.plans import clustering
from clusterlens.storage import materialize

SCORED = "scored"
MISSING = "missing_value"
UNSEEN = "unseen_category"


@dataclass
class Detector:
    features: FeatureModel
    model: kmeans.KMeansModel
    threshold: float | None
    rows: int = 0
    cost: float | None = None

    # ---------------------------------------------------------------- storage
    def to_json(self) -> str:
        return json.dumps(
            {
                "features": json.loads(self.features.to_json()),
                "kmeans": self.model.to_dict(),
                "threshold": self.threshold,
                "rows": self.rows,
                "cost": self.cost,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Detector":
        d = json.loads(text)
        return cls(
            FeatureModel.from_json(json.dumps(d["features"])),
            kmeans.KMeansModel.from_dict(d["kmeans"]),
            d["threshold"],
            d.get("rows", 0),
            d.get("cost"),
        )

    def save(self, spark: SparkSession, location: str) -> str:
        """Write the detector as one JSON document through Spark's file system layer."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").text(location)
        return location

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Detector":
        text = "".join(r["value"] for r in spark.read.text(location, wholetext=True).collect())
        return cls.from_json(text)

    # ---------------------------------------------------------------- scoring
    def status(self) -> Column:
        return (
            F.when(~self.features.usable(), F.lit(MISSING))
            .when(~self.features.known_categories(), F.lit(UNSEEN))
            .otherwise(F.lit(SCORED))
        )

    def inputs(self) -> list[str]:
        return list(dict.fromkeys([*self.features.numeric, *[b.column for b in self.features.blocks]]))

    def score(self, rows: DataFrame, id_col: str = schema.ID, keep: tuple[str, ...] = ()) -> DataFrame:
        """``(id, *keep, status, cluster, score, flagged)`` for every input row.

        Scored rows get the nearest centre (ties to the lower number), the
        Euclidean distance to it and ``flagged = score > threshold``; the
        others get nulls. One pass: unscorable rows are given a zero vector
        so every row goes through the same narrow ``mapInArrow`` and the
        result is then blanked for them.
        """
        zero = F.array(*[F.lit(0.0)] * self.features.width)
        staged = rows.select(F.col(id_col), *keep, *self.inputs(), self.status().alias("status"))
        staged = staged.select(
            F.col(id_col),
            *keep,
            "status",
            F.when(F.col("status") == SCORED, self.features.vector()).otherwise(zero).alias("features"),
        )
        assigned = kmeans.assign(staged, self.model)
        ok = F.col("status") == SCORED
        score = F.sqrt(F.col("sq_distance"))
        return assigned.select(
            F.col(id_col),
            *keep,
            "status",
            F.when(ok, F.col("cluster")).alias("cluster"),
            F.when(ok, score).alias("score"),
            F.when(ok, score > F.lit(self.threshold)).alias("flagged"),
        )


def train(connections: DataFrame, k: int = clustering.DEFAULT_K, q: float = 0.99, where: Column | None = None, keep: tuple[str, ...] = ()) -> tuple[Detector, DataFrame]:
    """Fit recipe, k-means and threshold on the fit rows of ``connections``.

    Returns the detector and the materialised training scores
    ``(conn_id, label, dst_host, *keep, cluster, sq_distance, score)``.
    """
    clust = clustering.cluster(connections, k, where=where)
    scored = materialize(
        outliers.with_scores(clust.assigned(*keep)).drop("features"), "training_scores"
    )
    limit = outliers.threshold(scored, q, exact=True)
    summary = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum("sq_distance").alias("cost")).first()
    det = Detector(clust.prepared.features, clust.model, limit, int(summary["rows"]), summary["cost"])
    return det, scored


def explain_flags(det: Detector, rows: DataFrame, training: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` features that put each flagged row farthest from its cluster's centre.

    Returns ``conn_id, rank, feature, share, value, typical``: the feature's part of the
    squared distance, the row's own value, and the mean of the training rows in that cluster.
    ``training`` holds their columns and ``cluster``. Ties go to the feature that comes first.
    """
    spark = rows.sparkSession
    own = replace(det.features, scaled=False).vector()
    width, names = det.features.width, F.array(*[F.lit(n) for n in det.features.slot_names()])
    means = training.select("cluster", own.alias("own")).groupBy("cluster").agg(F.array(*[F.avg(F.get("own", F.lit(i))) for i in range(width)]).alias("typical"))
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(det.model.centres)], "cluster int, centre array<double>")
    flagged = det.score(rows).where("flagged").select(schema.ID, "cluster").join(rows, schema.ID)
    placed = flagged.select(schema.ID, "cluster", det.features.vector().alias("at"), own.alias("own")).join(centres, "cluster").join(means, "cluster", "left")
    placed = placed.withColumn("squares", F.zip_with("at", "centre", lambda a, b: (a - b) * (a - b)))
    placed = placed.withColumn("total", F.aggregate("squares", F.lit(0.0), lambda a, b: a + b))
    shares = F.transform("squares", lambda s, i: F.struct((-F.round(s / F.col("total"), 9)).alias("less"), i.alias("slot")))
    ranked = placed.select("*", F.posexplode(F.slice(F.array_sort(shares), 1, top)).alias("place", "part"))
    slot = F.col("part.slot")
    return ranked.select(
        schema.ID, (F.col("place") + 1).alias("rank"), F.get(names, slot).alias("feature"), (-F.col("part.less")).alias("share"),
        F.get("own", slot).alias("value"), F.get("typical", slot).alias("typical"),
    )


def earliest_arrival(incoming: DataFrame, id_col: str = schema.ID, ts_col: str = "ingest_ts") -> DataFrame:
    """One row per id: the copy with the least ingest time.

    A grouped ``min_by`` keeps the partial aggregation on the map side, so
    repeated deliveries are merged before the shuffle.
    """
    cols = [c for c in incoming.columns if c != id_col]
    picked = incoming.groupBy(id_col).agg(F.min_by(F.struct(*cols), F.col(ts_col)).alias("__r"))
    return picked.select(id_col, *[F.col(f"__r.{c}").alias(c) for c in cols])
