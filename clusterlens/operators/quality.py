"""Cluster quality: cost, sizes, label entropy and silhouette.

All functions but the silhouette take ``(k, cluster, ...)`` rows of one or more
fits. :mod:`clusterlens.operators.fit_scores` scores sweeps without such rows. Only the grouped results (clusters x labels rows) are small enough to
reach the driver; nothing collects rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.functions.geometry import cluster_sums, exact_sq, nearest
from clusterlens.operators.kmeans import MAX_DRIVER_PARTIALS, vectors_of


def fit_summary(long: DataFrame) -> DataFrame:
    """Per k: rows, cost (sum of squared distances) and non-empty clusters."""
    per_cluster = long.groupBy("k", "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_distance").alias("cost")
    )
    return per_cluster.groupBy("k").agg(
        F.sum("n").alias("rows"),
        F.sum("cost").alias("cost"),
        F.count(F.lit(1)).cast("int").alias("clusters"),
    )


def cluster_sizes(long: DataFrame) -> DataFrame:
    """``(k, cluster, n)`` for every non-empty cluster."""
    return long.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_label_counts(long: DataFrame, label_col: str = "label") -> DataFrame:
    """``(k, cluster, label, n)``; a null label is its own class, empty cells are absent."""
    return long.groupBy("k", "cluster", F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def entropy_terms(label_counts: DataFrame) -> DataFrame:
    """Each label's share ``p`` of its cluster and its entropy term ``p * log2(1 / p)`` in bits.

    Written as ``log2(1 / p)`` so a pure cluster gives 0.0, not -0.0. The
    input is already grouped (clusters x labels rows), so the window is cheap.
    """
    size = F.sum("n").over(Window.partitionBy("k", "cluster"))
    p = F.col("n") / size
    return label_counts.withColumn("p", p).withColumn("term", F.col("p") * F.log2(F.lit(1.0) / F.col("p")))


def cluster_entropy(label_counts: DataFrame) -> DataFrame:
    """``(k, cluster, n, entropy)``: label entropy of every non-empty cluster."""
    return entropy_terms(label_counts).groupBy("k", "cluster").agg(
        F.sum("n").alias("n"), F.sum("term").alias("entropy")
    )


def weighted_entropy(label_counts: DataFrame) -> DataFrame:
    """``(k, n, weighted_entropy)``: size-weighted mean of cluster entropies; lower is purer."""
    return cluster_entropy(label_counts).groupBy("k").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("entropy")) / F.sum("n")).alias("weighted_entropy"),
    )


# ------------------------------------------------------------------ silhouette
def _member_partials(keys: list[int], sizes: dict[int, int], width: int, position: int, clusters_position: int):
    """Task function: per (k, cluster) row count, coordinate sums and sum of squared norms."""

    def run(batches):
        counts = {k: np.zeros(sizes[k], dtype=np.int64) for k in keys}
        sums = {k: np.zeros((sizes[k], width)) for k in keys}
        sq = {k: np.zeros(sizes[k]) for k in keys}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = vectors_of(batch.column(position), width)
            norms = np.einsum("ij,ij->i", x, x)
            own_all = vectors_of_int(batch.column(clusters_position), len(keys))
            for j, k in enumerate(keys):
                n_k, s_k = cluster_sums(x, own_all[:, j], sizes[k])
                counts[k] += n_k
                sums[k] += s_k
                sq[k] += np.bincount(own_all[:, j], weights=norms, minlength=sizes[k])
        rows_k, rows_c, rows_n, rows_ss, rows_s = [], [], [], [], []
        for k in keys:
            live = np.nonzero(counts[k])[0]
            rows_k += [k] * live.size
            rows_c += live.tolist()
            rows_n += counts[k][live].tolist()
            rows_ss += sq[k][live].tolist()
            rows_s.append(sums[k][live])
        s_all = np.concatenate(rows_s) if rows_s else np.zeros((0, width))
        arrays = [
            pa.array(rows_k, pa.int32()),
            pa.array(rows_c, pa.int32()),
            pa.array(rows_n, pa.int64()),
            pa.array(rows_ss, pa.float64()),
        ] + [pa.array(s_all[:, i], pa.float64()) for i in range(width)]
        yield pa.RecordBatch.from_arrays(arrays, names=["k", "cluster", "n", "ss"] + [f"s{i}" for i in range(width)])

    return run


def member_stats(assigned: DataFrame, keys: list[int], sizes: dict[int, int], width: int, features_col: str = "features"):
    """Per (k, cluster): size, member mean and mean squared deviation from it.

    One pass over the assigned rows; each task emits one partial row per
    cluster, merged on the driver while small and by a grouped aggregate
    otherwise. Returns ``{k: (n[c], mean[c, width], v[c])}`` with clusters
    indexed by number (empty clusters have n 0).
    """
    position = assigned.schema.names.index(features_col)
    clusters_position = assigned.schema.names.index("clusters")
    schema_ddl = "k int, cluster int, n bigint, ss double, " + ", ".join(f"s{i} double" for i in range(width))
    partials = assigned.mapInArrow(_member_partials(keys, sizes, width, position, clusters_position), schema_ddl)
    tasks = assigned.rdd.getNumPartitions()
    if tasks * sum(sizes.values()) * (width + 4) > MAX_DRIVER_PARTIALS:
        partials = partials.groupBy("k", "cluster").agg(
            F.sum("n").alias("n"), F.sum("ss").alias("ss"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(width)]
        )
    n = {k: np.zeros(sizes[k], dtype=np.int64) for k in keys}
    total = {k: np.zeros((sizes[k], width)) for k in keys}
    ss = {k: np.zeros(sizes[k]) for k in keys}
    for r in partials.collect():
        k, c = int(r["k"]), int(r["cluster"])
        n[k][c] += int(r["n"])
        ss[k][c] += float(r["ss"])
        total[k][c] += np.asarray(r[4:], dtype=np.float64)
    return {k: member_moments(n[k], total[k], ss[k]) for k in keys}


def member_moments(n: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, member mean and mean squared deviation of each cluster, from sums of members and of their squared norms."""
    live = n > 0
    mean = np.zeros(sums.shape)
    mean[live] = sums[live] / n[live, None]
    v = np.zeros(len(n))
    v[live] = np.maximum(0.0, squares[live] / n[live] - np.einsum("ij,ij->i", mean[live], mean[live]))
    return n, mean, v


def row_silhouettes(x: np.ndarray, own: np.ndarray, stats: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The silhouette of every row, given its cluster and the ``member_moments`` of all clusters."""
    n, mean, v = stats
    other, b = nearest(x, mean, None, offset=np.where(n > 0, v, np.inf), exclude=own)
    n_own = n[own]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = (exact_sq(x, mean[own]) + v[own]) * n_own / (n_own - 1.0)
        s = (b - a) / np.maximum(a, b)
    return np.where((n_own <= 1) | (a == b) | (other < 0), 0.0, s)


def _silhouette_partials(stats: dict, keys: list[int], width: int, position: int, clusters_position: int):
    def run(batches):
        total = {k: 0.0 for k in keys}
        count = {k: 0 for k in keys}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = vectors_of(batch.column(position), width)
            own_all = vectors_of_int(batch.column(clusters_position), len(keys))
            for j, k in enumerate(keys):
                total[k] += float(row_silhouettes(x, own_all[:, j], stats[k]).sum())
                count[k] += int(x.shape[0])
        ks = np.asarray(keys, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ks, pa.int32()),
                pa.array([total[k] for k in keys], pa.float64()),
                pa.array([count[k] for k in keys], pa.int64()),
            ],
            names=["k", "s_sum", "rows"],
        )

    return run


def vectors_of_int(column: pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.int64).reshape(-1, width)


def silhouette(
    assigned: DataFrame, ks: list[int], width: int, features_col: str = "features", sizes: dict[int, int] | None = None
) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, for every fit of a multi-fit assignment.

    ``assigned`` carries ``features`` and ``clusters`` (one cluster per k in
    ascending order); ``sizes`` gives each fit's number of centres (k by
    default). For cluster C with size n_C, member mean m_C and
    v_C = mean |y - m_C|^2: D(x, C) = |x - m_C|^2 + v_C, a = D(x, own) n/(n-1),
    b = least D over the other non-empty clusters, s = (b - a) / max(a, b),
    0 when the own cluster has one member or a = b. This closed form needs
    two passes and no pairwise distances.

    Returns ``(k, clusters, silhouette)``; silhouette is null with fewer than
    two non-empty clusters.
    """
    keys = sorted(int(k) for k in ks)
    stats = member_stats(assigned, keys, sizes or {k: k for k in keys}, width, features_col)
    position = assigned.schema.names.index(features_col)
    clusters_position = assigned.schema.names.index("clusters")
    sums = (
        assigned.mapInArrow(
            _silhouette_partials(stats, keys, width, position, clusters_position),
            "k int, s_sum double, rows bigint",
        )
        .groupBy("k")
        .agg(F.sum("s_sum").alias("s_sum"), F.sum("rows").alias("rows"))
        .collect()
    )
    spark = assigned.sparkSession
    out = []
    by_k = {int(r["k"]): r for r in sums}
    for k in keys:
        n = stats[k][0]
        clusters = int((n > 0).sum())
        r = by_k.get(k)
        value = None
        if clusters >= 2 and r is not None and r["rows"]:
            value = float(r["s_sum"]) / int(r["rows"])
        out.append((k, clusters, value))
    return spark.createDataFrame(out, T.StructType([
        T.StructField("k", T.IntegerType()),
        T.StructField("clusters", T.IntegerType()),
        T.StructField("silhouette", T.DoubleType()),
    ]))
