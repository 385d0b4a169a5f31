"""Cluster the connection archive: prepare, fit, assign.

The preparation is shared by every clustering job:

* **fit rows**: one row per ``conn_id`` (re-delivered copies are identical),
  with all 38 numeric features present and not NaN and a protocol;
* the rows are hash-partitioned on ``conn_id`` for the dedup and written once
  to the shared checkpoint folder, so the many passes of k-means re-read a
  file instead of repeating the scan and shuffle;
* a feature recipe (``raw``, ``scaled``, ``mixed`` or ``all_categories``)
  is fitted on those rows and applied as a projection.

Fits start from the vectors of the k smallest ``conn_id`` values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens import schema
from clusterlens.functions.text import normalize_label
from clusterlens.operators import kmeans
from clusterlens.operators.features import FeatureModel, fit_features, recipe_columns, usable_rows
from clusterlens.operators.ranking import first_of_copies
from clusterlens.storage import materialize, partitions_for

DEFAULT_K = 56


@dataclass
class Prepared:
    """Fit rows of a table and the recipe fitted on them."""

    rows: DataFrame
    features: FeatureModel
    id_col: str = schema.ID
    keep: tuple[str, ...] = ()

    def vectors(self, *extra: str) -> DataFrame:
        """``(id, label, *keep, *extra, features)`` with the recipe applied."""
        cols = list(dict.fromkeys([self.id_col, "label", *self.keep, *extra]))
        return self.rows.select(*cols, self.features.vector().alias("features"))

    @property
    def width(self) -> int:
        return self.features.width


def prepare(
    connections: DataFrame,
    recipe: str = "mixed",
    where: Column | None = None,
    keep: tuple[str, ...] = ("dst_host",),
    partitions: int | None = None,
) -> Prepared:
    """Select fit rows, dedup them on ``conn_id``, write them once and fit the recipe.

    ``where`` restricts the rows before anything is fitted (a sample, or the
    normal records only); ``keep`` names context columns to carry along. The
    label is stored normalised (trimmed, lower case, one trailing full stop
    removed).
    """
    numeric, categorical, scaled = recipe_columns(recipe)
    required = list(dict.fromkeys(["protocol_type", *categorical]))
    n_parts = partitions or partitions_for(connections)
    cols = list(dict.fromkeys([schema.ID, *keep, *numeric, *required]))
    rows = connections.select(*cols, normalize_label("label").alias("label")).where(usable_rows(numeric, required))
    if where is not None:
        rows = rows.where(where)
    rows = materialize(first_of_copies(rows.repartition(n_parts, schema.ID), schema.ID), "fit_rows")
    model = fit_features(rows, numeric, categorical, scaled)
    return Prepared(rows, model, keep=tuple(keep))


def starts_for(prepared: Prepared, ks: list[int]) -> dict:
    """Start centres for every k: the vectors of the k smallest ids."""
    first = kmeans.start_by_id(prepared.vectors(), max(ks), prepared.id_col)
    first = first.reshape(len(first), prepared.width)  # also without any rows
    return {k: first[:k] for k in ks}


def fit(prepared: Prepared, ks: list[int]) -> dict[int, kmeans.KMeansModel]:
    """Fit every k of ``ks`` on the prepared rows, all in the same passes."""
    for k in ks:
        if k < 2:
            raise ValueError(f"k must be at least 2, got {k}")
    return kmeans.fit(prepared.vectors(), starts_for(prepared, ks), slot_names=prepared.features.slot_names())


@dataclass
class Clustering:
    """One fit over prepared connection rows."""

    prepared: Prepared
    model: kmeans.KMeansModel

    @property
    def k(self) -> int:
        return self.model.k

    def assigned(self, *extra: str) -> DataFrame:
        """Fit rows with ``cluster`` and ``sq_distance`` (exact, to the final centre)."""
        return kmeans.assign(self.prepared.vectors(*extra), self.model)

    def long(self, *extra: str) -> DataFrame:
        """Assignments in the ``(k, cluster, ...)`` form the quality functions take."""
        return self.assigned(*extra).withColumn("k", F.lit(self.k))

    def centres(self) -> DataFrame:
        """Final centres in long form: ``(cluster, slot, feature, value)``."""
        names = self.prepared.features.slot_names()
        rows = [
            (c, s, names[s], float(self.model.centres[c, s]))
            for c in range(self.model.centres.shape[0])
            for s in range(self.model.centres.shape[1])
        ]
        spark = self.prepared.rows.sparkSession
        return spark.createDataFrame(rows, "cluster int, slot int, feature string, value double")


def cluster(connections: DataFrame, k: int = DEFAULT_K, recipe: str = "mixed", where: Column | None = None, keep=("dst_host",)) -> Clustering:
    """Prepare the archive and fit one k."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    prepared = prepare(connections, recipe, where=where, keep=keep)
    model = fit(prepared, [k])[k]
    return Clustering(prepared, model)
