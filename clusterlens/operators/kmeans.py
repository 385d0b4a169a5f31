"""Reproducible k-means (Lloyd's algorithm) on Spark.

Every round is one distributed pass over the prepared table:

1. each task assigns its rows to the nearest current centre (NumPy, inside
   ``mapInArrow``) and emits only per-cluster partial counts and sums. The rows were
   packed into groups of near rows before the first round, for which most centres
   are ruled out together (:mod:`clusterlens.functions.near_sets`);
2. Spark merges the partials per cluster, so the shuffle
   carries at most ``tasks x clusters`` small rows whatever the table size;
3. the driver receives the merged means (``clusters x width`` numbers) and
   moves the centres.

Several values of k are fitted in the same pass: a sweep over 73 values of
k costs one scan per round, not 73. Each k keeps its own centres, round
count and stopping test, so its result is the same as fitting it alone.

The rules make results independent of partitioning and row order: the start
is given explicitly (by default the vectors of the k smallest ids), a row
goes to the centre with the least squared distance rounded to 9 decimals
with ties to the lower number, an empty cluster keeps its centre, and the
fit stops after ``max_rounds`` rounds or when no coordinate moved by more
than ``tolerance``.

The MLlib estimator (random k-means|| start) is available through
:func:`fit_mllib` for parity with code that used it directly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.functions.geometry import nearest
from clusterlens.functions.near_sets import GROUP_ROWS, CentreSets, Group, group_of, groups
from clusterlens.storage import even_out, spread

MAX_ROUNDS = 20
TOLERANCE = 1e-9
DECIMALS = 9


@dataclass
class KMeansModel:
    """Centres of one fit and how the fit ended."""

    k: int
    centres: np.ndarray
    rounds: int
    converged: bool
    slot_names: list[str] | None = None

    @property
    def width(self) -> int:
        return int(self.centres.shape[1])

    def to_dict(self) -> dict:
        return {
            "k": self.k,
            "centres": self.centres.tolist(),
            "rounds": self.rounds,
            "converged": self.converged,
            "slot_names": self.slot_names,
        }

    @classmethod
    def from_dict(cls, d: dict) -> "KMeansModel":
        return cls(d["k"], np.asarray(d["centres"], dtype=np.float64), d["rounds"], d["converged"], d.get("slot_names"))


# ----------------------------------------------------------------- arrow io
def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """A fixed-width ``list<double>`` Arrow column as an (n, width) array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(-1, width)


def _check_k(k: int) -> None:
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")


# -------------------------------------------------------------------- start
def smallest_ids(data: DataFrame, n: int, id_col: str) -> DataFrame:
    """The ``n`` rows with the smallest ids, in order. Ids are read first, so other columns are only computed for few rows."""
    last = data.select(id_col).orderBy(id_col).limit(n).agg(F.max(id_col)).first()[0]
    bound = F.struct(*[F.lit(part) for part in last]) if isinstance(last, Row) else F.lit(last)
    near = F.col(id_col).isNull() | (F.col(id_col) <= bound.cast(data.schema[id_col].dataType))
    return data.where(near).orderBy(id_col).limit(n)


def start_by_id(data: DataFrame, k_max: int, id_col: str, features_col: str = "features") -> np.ndarray:
    """Vectors of the ``k_max`` smallest ids, in id order (a distributed top-k)."""
    rows = smallest_ids(data, k_max, id_col).select(id_col, features_col).collect()
    return np.asarray([r[features_col] for r in rows], dtype=np.float64).reshape(len(rows), -1 if rows else 0)


def start_by_value(data: DataFrame, k_max: int, features_col: str = "features") -> np.ndarray:
    """The first ``k_max`` distinct vectors in ascending lexicographic order.

    Every task keeps its own ``k_max`` first vectors, so only those are
    shuffled, however many different vectors there are.
    """

    def first(batches):
        kept = None
        for batch in batches:
            if batch.num_rows:
                x = vectors_of(batch.column(0), len(batch.column(0)[0])) + 0.0  # -0.0 and 0.0 are one value
                if kept is not None:
                    x = np.concatenate([kept, x[x[:, 0] <= kept[-1, 0]] if len(kept) == k_max else x])
                kept = np.unique(x, axis=0)[:k_max]
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.list_(pa.float64()))], ["first"])

    found = data.select(features_col).mapInArrow(first, "first array<double>")
    rows = found.distinct().orderBy("first").limit(k_max).collect()
    chosen = [list(r["first"]) for r in rows]
    return np.asarray(chosen, dtype=np.float64).reshape(len(chosen), -1)


# ------------------------------------------------------------------- rounds
# Rows that a task sorts into groups at a time.
_PACKED_ROWS = 100_000

# Rows of a group when few centres are compared, so that fewer steps are made.
_LARGE_GROUP = 1024

_PACKED = "vectors int, n int, low binary, high binary, rows binary"


def pack(data: DataFrame, columns: list[str], centres: int) -> DataFrame:
    """The vectors of ``columns`` in groups of near rows, one line for each group.

    Many rounds read them. A group keeps what all its rows share only once, and most of
    the ``centres`` are ruled out for a whole group at a time.
    """
    size = GROUP_ROWS if centres > 300 else _LARGE_GROUP

    def packed(held):
        for j in range(len(columns)):
            x = np.concatenate([vectors_of(b.column(j), len(b.column(j)[0])) for b in held])
            found = [(len(rows), group_of(x[rows])) for rows in groups(x, size)]
            for first in range(0, len(found), 100):
                some = found[first : first + 100]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([j] * len(some), pa.int32()), pa.array([n for n, _ in some], pa.int32())]
                    + [pa.array([getattr(g, part).tobytes() for _, g in some], pa.binary()) for part in ("low", "high", "rows")],
                    ["vectors", "n", "low", "high", "rows"],
                )

    def run(batches):
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= _PACKED_ROWS:
                yield from packed(held)
                held, n = [], 0
        if held:
            yield from packed(held)

    return data.select(*columns).mapInArrow(run, _PACKED)


def _groups_of(batch: pa.RecordBatch, j: int) -> tuple[list[int], list[Group]]:
    """Sizes and groups of the ``j``-th vectors in a batch of packed lines."""
    sizes, found = [], []
    for mine, n, low, high, rows in zip(*[batch.column(i) for i in range(5)]):
        if mine.as_py() == j:
            sizes.append(n.as_py())
            low, high, rows = (np.frombuffer(v.as_buffer()) for v in (low, high, rows))
            found.append(Group(low, high, rows.reshape(sizes[-1], -1) if len(rows) else np.zeros((sizes[-1], 0))))
    return sizes, found


def _round_partials(centre_sets: list[tuple[int, np.ndarray]], wide: int):
    """Task function: counts and sums of the rows nearest to each centre, with centres counted over all fits."""
    fits = {j: [i for i, (mine, _) in enumerate(centre_sets) if mine == j] for j, _ in centre_sets}
    first = np.concatenate([[0], np.cumsum([len(c) for _, c in centre_sets])]).astype(np.int64)

    def run(batches):
        counts, sums = np.zeros(first[-1], np.int64), np.zeros((first[-1], wide))
        sets = {j: CentreSets.of([centre_sets[i][1] for i in mine], DECIMALS) for j, mine in fits.items()}
        places = {j: np.concatenate([np.arange(first[i], first[i + 1]) for i in mine]) for j, mine in fits.items()}
        for batch in batches:
            for j in fits:
                sizes, found = _groups_of(batch, j)
                for n, (group, whole, near, taken) in zip(sizes, sets[j].assign(found)):
                    for held, table in ((whole, np.ones((1, n))), (near, taken)):
                        if len(held):
                            more, total = group.sums(table)
                            counts[places[j][held]] += more.astype(np.int64)
                            sums[places[j][held], : total.shape[1]] += total
        live = np.flatnonzero(counts)
        arrays = [pa.array(live, pa.int32()), pa.array(counts[live])] + [pa.array(sums[live, i]) for i in range(wide)]
        yield pa.RecordBatch.from_arrays(arrays, ["centre", "n"] + [f"s{i}" for i in range(wide)])

    return run


# Partial sums are merged on the driver while tasks x clusters x (width + 2)
# stays below this many numbers (16 MB); above it Spark merges them with a
# grouped aggregate and only the merged means come back.
MAX_DRIVER_PARTIALS = 2_000_000


def _means(packed: DataFrame, tasks: int, centre_sets: list[tuple[int, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """One distributed pass: for every ``(vectors, centres)``, member counts and means."""
    wide = max(c.shape[1] for _, c in centre_sets)
    first = np.concatenate([[0], np.cumsum([len(c) for _, c in centre_sets])]).astype(np.int64)
    numbers = [f"s{i}" for i in range(wide)]
    partials = packed.mapInArrow(_round_partials(centre_sets, wide), ", ".join(["centre int, n long", *[f"{s} double" for s in numbers]]))
    if tasks * first[-1] * (wide + 2) > MAX_DRIVER_PARTIALS:
        partials = partials.groupBy("centre").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in numbers])
    counts, sums = np.zeros(first[-1], np.int64), np.zeros((first[-1], wide))
    merged = partials.toArrow()
    centre = merged["centre"].to_numpy()
    np.add.at(counts, centre, merged["n"].to_numpy())
    for i, s in enumerate(numbers):
        sums[:, i] = np.bincount(centre, merged[s].to_numpy(), first[-1])
    with np.errstate(invalid="ignore", divide="ignore"):
        means = sums / counts[:, None]
    return [(counts[a:b], means[a:b, : c.shape[1]]) for (_, c), a, b in zip(centre_sets, first[:-1], first[1:])]


def cluster_means(data: DataFrame, centre_sets: dict[int, np.ndarray], features_col: str = "features"):
    """One distributed pass: for every k, member counts and means under the given centres.

    Returns ``{k: (counts int64[k], means float64[k, width])}``; empty clusters
    have count 0 and mean NaN.
    """
    packed = pack(data, [features_col], sum(len(c) for c in centre_sets.values()))
    found = _means(packed, data.rdd.getNumPartitions(), [(0, c) for c in centre_sets.values()])
    return dict(zip(centre_sets, found))


def fit(
    data: DataFrame,
    starts: dict[int, np.ndarray],
    features_col: str = "features",
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
    slot_names: list[str] | None = None,
) -> dict[int, KMeansModel]:
    """Lloyd's algorithm for every k in ``starts`` at once.

    ``starts`` maps each k to its (k', width) start centres (k' may be below
    k when the data holds fewer start rows). ``data`` should be a
    materialised table: it is read once per round.
    """
    for k in starts:
        _check_k(k)
    return {k: KMeansModel(k, *ended, slot_names) for k, ended in _run_rounds(data, {k: (features_col, c) for k, c in starts.items()}, max_rounds, tolerance).items()}


def fit_starts(
    data: DataFrame,
    starts: list[np.ndarray],
    k: int,
    features_col: str = "features",
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
    slot_names: list[str] | None = None,
) -> list[KMeansModel]:
    """One fit of ``k`` clusters from each of several starts, all in the same passes and by the rules of :func:`fit`."""
    _check_k(k)
    ended = _run_rounds(data, {i: (features_col, c) for i, c in enumerate(starts)}, max_rounds, tolerance)
    return [KMeansModel(k, *ended[i], slot_names) for i in range(len(starts))]


def _run_rounds(data: DataFrame, starts: dict, max_rounds: int, tolerance: float) -> dict:
    """Final centres, number of rounds, and whether the centres came to rest, for each ``(vector column, start)``."""
    columns = list(dict.fromkeys(column for column, _ in starts.values()))
    centres = {key: np.array(c, dtype=np.float64) for key, (_, c) in starts.items()}
    rounds = dict.fromkeys(starts, 0)
    done = {key: len(c) == 0 for key, c in centres.items()}
    # The rounds re-read only the packed vectors. They are cached for the duration
    # of the fit; the cache sits on a short lineage (a written table and a
    # projection), so a lost executor only packs its file splits again.
    packed = even_out(pack(data, columns, sum(len(c) for c in centres.values()))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = packed.rdd.getNumPartitions()
        for _ in range(max_rounds):
            active = [key for key in starts if not done[key]]
            if not active:
                break
            found = _means(packed, tasks, [(columns.index(starts[key][0]), centres[key]) for key in active])
            for key, (counts, means) in zip(active, found):
                new = np.where(counts[:, None] > 0, means, centres[key])
                moved = float(np.max(np.abs(new - centres[key]))) if new.size else 0.0
                centres[key] = new
                rounds[key] += 1
                done[key] = moved <= tolerance
    finally:
        packed.unpersist()
    return {key: (centres[key], rounds[key], done[key]) for key in starts}


def fit_columns(
    data: DataFrame,
    starts: dict[str, dict[int, np.ndarray]],
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
) -> dict[str, dict[int, KMeansModel]]:
    """Lloyd's algorithm for several vector columns of the same rows, all in the same passes.

    ``starts`` maps a column name to ``{k: start centres}``. Each (column, k)
    fit follows exactly the rules of :func:`fit`; sharing the scans only
    saves reading the rows once per column and round.
    """
    for fits in starts.values():
        for k in fits:
            _check_k(k)
    ended = _run_rounds(data, {(column, k): (column, c) for column, fits in starts.items() for k, c in fits.items()}, max_rounds, tolerance)
    return {column: {k: KMeansModel(k, *ended[column, k]) for k in fits} for column, fits in starts.items()}


# --------------------------------------------------------------- assignment
def assign(
    data: DataFrame,
    model: KMeansModel,
    features_col: str = "features",
    cluster_col: str = "cluster",
    distance_col: str = "sq_distance",
) -> DataFrame:
    """Add the nearest centre's number and the exact squared distance to it.

    A narrow ``mapInArrow``: every input column passes through unchanged.
    """
    centres = model.centres
    width = model.width
    in_schema = data.schema
    position = in_schema.names.index(features_col)
    out_schema = T.StructType(
        list(in_schema.fields)
        + [T.StructField(cluster_col, T.IntegerType(), True), T.StructField(distance_col, T.DoubleType(), True)]
    )

    def run(batches):
        for batch in batches:
            x = vectors_of(batch.column(position), width)
            idx, dist = nearest(x, centres, DECIMALS)
            cluster = pa.array(idx.astype(np.int32), pa.int32())
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [cluster, pa.array(dist, pa.float64())],
                names=list(batch.schema.names) + [cluster_col, distance_col],
            )

    return data.mapInArrow(run, out_schema)


def assign_many(
    data: DataFrame,
    models: dict[int, KMeansModel],
    features_col: str = "features",
) -> DataFrame:
    """Assign rows under several fits at once.

    Adds ``clusters array<int>`` and ``sq_distances array<double>``, one
    element per fit in ascending k.
    """
    keys = sorted(models)
    width = models[keys[0]].width
    in_schema = data.schema
    position = in_schema.names.index(features_col)
    out_schema = T.StructType(
        list(in_schema.fields)
        + [
            T.StructField("clusters", T.ArrayType(T.IntegerType(), False), False),
            T.StructField("sq_distances", T.ArrayType(T.DoubleType(), False), False),
        ]
    )
    centre_sets = [models[k].centres for k in keys]

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            x = vectors_of(batch.column(position), width)
            idx = np.zeros((n, len(keys)), dtype=np.int32)
            dist = np.zeros((n, len(keys)))
            for j, c in enumerate(centre_sets):
                i, d = nearest(x, c, DECIMALS)
                idx[:, j] = i
                dist[:, j] = d
            offsets = pa.array(np.arange(0, n * len(keys) + 1, len(keys), dtype=np.int32))
            clusters = pa.ListArray.from_arrays(offsets, pa.array(idx.reshape(-1), pa.int32()))
            distances = pa.ListArray.from_arrays(offsets, pa.array(dist.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [clusters, distances],
                names=list(batch.schema.names) + ["clusters", "sq_distances"],
            )

    return data.mapInArrow(run, out_schema)


# --------------------------------------------------------------- the MLlib path
def fit_mllib(data: DataFrame, k: int, seed: int = 42, features_col: str = "features", max_iter: int = 20):
    """MLlib's k-means with its random parallel (k-means||) start and default limits.

    The input column may be ``array<double>``; it is converted to an MLlib
    vector first. Returns the fitted ``pyspark.ml`` model. The estimator caches its rows by
    partition, so large tables are spread over more of them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    _check_k(k)
    vec = spread(data).withColumn("__vec", array_to_vector(F.col(features_col)))
    est = KMeans(featuresCol="__vec", predictionCol="prediction", k=k, seed=seed, maxIter=max_iter)
    return est.fit(vec)
