"""Detectors fitted on growing ranges of the same rows, in shared passes.

To see how a detector would have done in the past, it is fitted once for each period
on the rows before it. All fits share the rows of the first periods, so each k-means round
reads the table once, and every task adds a row to all fits whose range holds it.
Scaling and start centres differ by fit; they come from sums and first rows per
period, which are merged period by period. Nothing of later periods enters a fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.geometry import cluster_sums, nearest
from clusterlens.operators.kmeans import DECIMALS, MAX_ROUNDS, TOLERANCE, vectors_of
from clusterlens.operators.quantiles import interpolated_quantiles


@dataclass
class RangeFit:
    """One detector: fitted on the rows of all periods before ``period``."""

    period: int
    rows: int
    slots: np.ndarray  # which numbers of the raw vector it uses
    divisors: np.ndarray  # infinite where a slot does not vary
    centres: np.ndarray
    threshold: float | None = None

    def vectors(self, raw: np.ndarray) -> np.ndarray:
        return raw[:, self.slots] / self.divisors


def _moments(data: DataFrame, width: int) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Rows, means and sums of squared deviations of each number, per period."""
    number = lambda i: F.get("features", F.lit(i))
    found = data.groupBy("period").agg(F.count("*").alias("n"), F.array(*[F.avg(number(i)) for i in range(width)]).alias("mean"), F.array(*[F.var_pop(number(i)) for i in range(width)]).alias("spread"))
    return {r["period"]: (r["n"], np.array(r["mean"]), np.array(r["spread"]) * r["n"]) for r in found.collect()}


def prepare(data: DataFrame, width: int, one_hot: list[tuple[int, str]], k: int, id_col: str) -> list[RangeFit]:
    """The fits to make: one for each period with ``k`` or more earlier rows.

    ``data`` has ``period``, the id and unscaled ``features`` of ``width`` numbers; ``one_hot`` names the
    categories that the last of them stand for. A fit only uses categories that
    its rows have, the most common first.
    """
    place = F.row_number().over(Window.partitionBy("period").orderBy(id_col))
    firsts: dict[int, list] = {}
    for r in data.select("period", id_col, "features", place.alias("place")).where(F.col("place") <= k).collect():  # k rows a period
        firsts.setdefault(r["period"], []).append((r[id_col], r["features"]))
    fits, n, start = [], 0, []
    mean, squares = np.zeros(width), np.zeros(width)
    numbers = [i for i in range(width) if i not in dict(one_hot)]
    for period, (more, its_mean, its_squares) in sorted(_moments(data, width).items()):
        if n >= k:
            common = {i: round(mean[i] * n) for i, _ in one_hot}
            known = sorted((i for i, _ in one_hot if common[i]), key=lambda i: (-common[i], dict(one_hot)[i].encode()))
            deviation = [math.sqrt(squares[i] / (n - 1)) for i in numbers] + [math.sqrt(common[i] * (n - common[i]) / (n * (n - 1.0))) for i in known]
            fit = RangeFit(period, n, np.array(numbers + known), np.array([d or math.inf for d in deviation]), np.zeros((0, 0)))
            fit.centres = fit.vectors(np.array([x for _, x in start]))
            fits.append(fit)
        apart = its_mean - mean
        squares = squares + its_squares + apart**2 * (n * more / (n + more))
        mean, n = mean + apart * (more / (n + more)), n + more
        start = sorted(start + firsts[period], key=lambda row: row[0])[:k]
    return fits


def _sums(fits: dict[int, RangeFit], width: int):
    def run(batches):
        held = {i: (np.zeros(len(f.centres), np.int64), np.zeros(f.centres.shape)) for i, f in fits.items()}
        for batch in batches:
            if batch.num_rows:
                period, raw = batch.column(0).to_numpy(), vectors_of(batch.column(1), width)
                for i, fit in fits.items():
                    x = fit.vectors(raw[period < fit.period])
                    if len(x):
                        n, sums = cluster_sums(x, nearest(x, fit.centres, DECIMALS)[0], len(fit.centres))
                        held[i][0][:] += n
                        held[i][1][:] += sums
        for i, (n, sums) in held.items():
            live = np.flatnonzero(n)
            padded = np.zeros((len(live), width))
            padded[:, : sums.shape[1]] = sums[live]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(live), i), pa.int32()), pa.array(live, pa.int32()), pa.array(n[live]), pa.array(list(padded), pa.list_(pa.float64()))], ["fit", "cluster", "n", "sums"])

    return run


def fit_ranges(data: DataFrame, fits: list[RangeFit], width: int, max_rounds: int = MAX_ROUNDS, tolerance: float = TOLERANCE) -> None:
    """Move the centres of all fits by the rules of :func:`clusterlens.operators.kmeans.fit`."""
    vectors = data.select(F.col("period").cast("int"), "features").persist(StorageLevel.MEMORY_AND_DISK)
    open_ones = dict(enumerate(fits))
    try:
        for _ in range(max_rounds):
            if not open_ones:
                break
            partials = vectors.mapInArrow(_sums(open_ones, width), "fit int, cluster int, n long, sums array<double>")
            merged = partials.groupBy("fit", "cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
            moved = {i: f.centres.copy() for i, f in open_ones.items()}
            for r in merged.collect():  # one row per cluster of each fit
                centre = moved[r["fit"]][r["cluster"]]
                centre[:] = np.array(r["sums"][: len(centre)]) / r["n"]
            for i, centres in moved.items():
                if np.abs(centres - open_ones[i].centres).max(initial=0.0) <= tolerance:
                    fits[i].centres = centres
                    del open_ones[i]
                else:
                    fits[i].centres = centres
    finally:
        vectors.unpersist()


def score_ranges(data: DataFrame, fits: list[RangeFit], width: int) -> DataFrame:
    """All columns of ``data`` but ``features``, and the row's scores.

    ``own`` is its distance under the fit of its period, null if it has a category which that fit's rows never
    showed; ``score0``, ``score1`` and so on are those under the fits that it takes part in.
    """
    others = [c for c in data.columns if c != "features"]
    names = [f"score{i}" for i in range(len(fits))]

    def run(batches):
        for batch in batches:
            period, raw = batch.column("period").to_numpy(), vectors_of(batch.column("features"), width)
            own, scores = np.full(len(raw), np.nan), np.full((len(fits), len(raw)), np.nan)
            for i, fit in enumerate(fits):
                unseen = (raw[:, np.setdiff1d(np.arange(width), fit.slots)] != 0).any(axis=1)
                mine = np.flatnonzero((period == fit.period) & ~unseen)
                for rows, out in ((mine, own), (np.flatnonzero(period < fit.period), scores[i])):
                    if len(rows):
                        out[rows] = np.sqrt(nearest(fit.vectors(raw[rows]), fit.centres, DECIMALS)[1])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *[pa.array(x, from_pandas=True) for x in (own, *scores)]], [*others, "own", *names])

    kinds = ", ".join([*[f"`{c}` {data.schema[c].dataType.simpleString()}" for c in others], *[f"{c} double" for c in ("own", *names)]])
    return data.mapInArrow(run, kinds)


def set_thresholds(scored: DataFrame, fits: list[RangeFit], q: float) -> None:
    """Each fit's exact ``q``-quantile of the scores of its own rows, all found in shared passes."""
    found = interpolated_quantiles(scored, {f"score{i}": [q] for i in range(len(fits))}, {f"score{i}": f.rows for i, f in enumerate(fits)})
    for i, fit in enumerate(fits):
        fit.threshold = found[f"score{i}", q]
