"""Clustered vectors on a plane, counted in square cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.operators.kmeans import vectors_of

_NO_SPREAD = 1e-12  # part of the whole variance below which an axis counts as flat


def main_axes(data: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``features`` and the two directions in which they vary most, as columns.

    A direction has length 1, and its greatest component by size is positive. It is all zeros if
    nothing varies along it. Sums of products are built in the tasks, so only ``width`` rows come back.
    """
    slots = [F.avg(F.get("features", F.lit(i))) for i in range(width)]
    mean = np.array([x or 0.0 for x in data.agg(F.array(*slots)).first()[0]])

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                apart = vectors_of(batch.column(0), width) - mean
                total += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["slot", "products"])

    sums = F.array(*[F.sum(F.get("products", F.lit(i))) for i in range(width)])
    spread = np.zeros((width, width))
    for r in data.select("features").mapInArrow(products, "slot int, products array<double>").groupBy("slot").agg(sums.alias("products")).collect():
        spread[r["slot"]] = r["products"]
    sizes, directions = np.linalg.eigh(spread)
    axes = np.zeros((width, 2))
    for i in range(min(2, width)):
        if sizes[-1 - i] > _NO_SPREAD * sizes.sum():
            axis = directions[:, -1 - i]
            axes[:, i] = axis * np.sign(axis[np.argmax(np.round(np.abs(axis), 6))])
    return mean, axes


def count_cells(assigned: DataFrame, mean: np.ndarray, axes: np.ndarray, cell: float) -> DataFrame:
    """``cell_x, cell_y, cluster, n, attacks`` of rows with ``features``, ``cluster`` and a boolean ``attack``."""

    def place(batches):
        for batch in batches:
            at = np.round((vectors_of(batch.column(0), len(mean)) - mean) @ axes, 9)
            cells = np.floor(at / cell).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells[:, 0]), pa.array(cells[:, 1]), batch.column(1), batch.column(2)], ["cell_x", "cell_y", "cluster", "attack"])

    placed = assigned.select("features", "cluster", "attack").mapInArrow(place, "cell_x long, cell_y long, cluster int, attack boolean")
    return placed.groupBy("cell_x", "cell_y", "cluster").agg(F.count("*").alias("n"), F.count_if("attack").alias("attacks"))
