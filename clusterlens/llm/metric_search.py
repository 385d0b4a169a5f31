"""Exact search for the greatest inner products with M-trees.

With one more coordinate all vectors get the same length; the nearest vector to
a query is then the one with the greatest inner product, and the triangle
inequality holds. Vectors are dealt to cells around pivots and each cell's task
builds an M-tree: pages of near vectors with a pivot, a covering radius and
every vector's distance to the pivot. A query opens pages from the nearest
bound on and stops when no page can hold a better vector; inside a page the
stored distances rule out most vectors before an inner product is computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.storage import materialize

PIVOTS, CELL_ROWS, PAGE_ROWS, QUERY_ROWS = 256, 4_096, 64, 4_096
_SLACK = 1e-6  # of a distance, against rounding; scores themselves are exact


def _matrix(column, kind: type = float) -> np.ndarray:
    return np.array(column.to_list() if hasattr(column, "to_list") else column.to_pylist(), kind)


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0))])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T, 0))


class MTree:
    """Pages of some vectors of whole numbers, ready for best-first search."""

    def __init__(self, ids: np.ndarray, whole: np.ndarray, longest: float):
        self.ids, self.whole, self.x = ids, whole, (x := whole.astype(float))
        lifted = _lift(x, longest)
        # Every page's pivot is the vector farthest from all pivots before it.
        near, page, pivots = np.full(len(x), np.inf), np.zeros(len(x), np.int64), []
        for k in range(max(1, len(x) // PAGE_ROWS)):
            pivots.append(lifted[near.argmax() if k else 0])
            to = np.sqrt(((lifted - pivots[-1]) ** 2).sum(1))
            closer = to < near
            near, page = np.where(closer, to, near), np.where(closer, k, page)
        self.pivots = np.array(pivots)
        order = np.lexsort((near, page))
        self.rows = np.split(order, np.searchsorted(page[order], np.arange(1, len(pivots))))
        self.apart = [near[r] for r in self.rows]  # ascending, so a range of it can be cut out
        self.radius = np.array([a[-1] if len(a) else -np.inf for a in self.apart])

    def search(self, query_id: int, exact: np.ndarray, k: int, longest: float, least: float) -> list[tuple[int, int]]:
        """Up to ``k`` best (score, id), none clearly below the score ``least``."""
        query = exact.astype(float)
        size = float(query @ query) + longest
        rounding = 1e-12 * size  # of a score computed in floats, and of ``least``
        to = np.sqrt(((self.pivots - np.append(query, 0.0)) ** 2).sum(1))
        found: list[tuple[int, int]] = []
        reach = np.sqrt(max(size - 2 * least, 0)) if np.isfinite(least) else np.inf
        slack = _SLACK * (1 + np.sqrt(size))
        for p in np.argsort(to - self.radius, kind="stable"):
            if to[p] - self.radius[p] > reach + slack:
                break
            low, high = np.searchsorted(self.apart[p], [to[p] - reach - slack, to[p] + reach + slack])
            rows = self.rows[p][low:high]
            fit = rows[(self.x[rows] @ query >= least - rounding) & (self.ids[rows] != query_id)]
            scores = self.whole[fit] @ exact
            found = sorted([*found, *zip(scores.tolist(), self.ids[fit].tolist())], key=lambda t: (-t[0], t[1]))[:k]
            if len(found) == k:
                least = max(least, found[-1][0])
                reach = np.sqrt(max(size - 2 * least, 0))
        return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` greatest inner products over all vectors but those with its own id.

    Both tables hold ``id_col`` and ``vector_col``, arrays of whole numbers. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller id. Rows
    without an id or vector, and vectors whose length is not the most common one,
    take no part. Scores must fit into 64 bits. Repeated rows are candidates each. Other columns are ignored.
    """
    spark = vectors.sparkSession
    plain = lambda df: df.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector")).where("vec_id is not null and vector is not null")
    rows = materialize(plain(vectors).withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))), "vectors")
    facts = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy(F.desc("n"), "dims").first()
    empty = "query_id long, rank int, vec_id long, score long"
    if facts is None:
        return spark.createDataFrame([], empty)
    dims, longest, total = facts["dims"], float(facts["longest"]), facts["n"]
    rows = rows.where(F.size("vector") == dims).drop("length")
    asked = plain(queries).where(F.size("vector") == dims).distinct()
    pivots = _lift(_matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, 1 + total // CELL_ROWS)).toArrow()["vector"]), longest)

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                to = _distances(_lift(_matrix(batch.column("vector")), longest), pivots)
                cell = to.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(to[np.arange(len(to)), cell])], ["vec_id", "vector", "cell", "apart"])

    placed = materialize(rows.mapInArrow(deal, "vec_id long, vector array<long>, cell long, apart double"), "cells")
    cells = {r["cell"]: (r["n"], r["radius"]) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect()}
    blocks = {c: -(-n // CELL_ROWS) for c, (n, _) in cells.items()}  # large cells have several trees
    names, radius = np.array(sorted(cells)), np.array([cells[c][1] for c in sorted(cells)])
    parts = F.element_at(F.create_map(*[F.lit(int(x)) for c in blocks.items() for x in c]), F.col("cell").cast("int"))
    chunks = -(-asked.count() // QUERY_ROWS)
    trees = placed.withColumn("block", F.pmod(F.xxhash64("vec_id", "apart"), parts))

    def visit(first: bool):
        """The cells a query has to search: the nearest one, or all others that can beat ``least``."""

        def route(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = _matrix(batch.column("vector"))
                bound = _distances(np.column_stack([x, np.zeros(len(x))]), pivots[names]) - radius
                nearest = bound.argmin(1)
                if first:
                    query, at = np.arange(len(x)), nearest
                else:
                    size = (x**2).sum(1) + longest
                    least = batch.column("least").to_numpy(zero_copy_only=False)
                    reach = np.where(np.isfinite(least), np.sqrt(np.maximum(size - 2 * least, 0)), np.inf)
                    use = bound <= (reach + _SLACK * (1 + np.sqrt(size)))[:, None]
                    use[np.arange(len(x)), nearest] = False
                    query, at = np.nonzero(use)
                yield pa.RecordBatch.from_arrays([*[c.take(pa.array(query)) for c in batch.columns], pa.array(names[at])], [*batch.schema.names, "cell"])

        return route

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            tree = MTree(left["vec_id"].to_numpy(), _matrix(left["vector"], np.int64), longest)
            for query, x, least in zip(right["vec_id"].tolist(), _matrix(right["vector"], np.int64), right["least"].tolist()):
                out += [(query, vec, score) for score, vec in tree.search(query, x, k, longest, least)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    def found_in(wanted: DataFrame, name: str) -> DataFrame:
        chunk = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, chunks)))
        spread = wanted.withColumn("chunk", chunk).withColumn("parts", parts).withColumn("block", F.explode(F.expr("sequence(0L, parts - 1L)")))
        dealt = trees.withColumn("chunk", F.explode(F.expr(f"sequence(0L, {max(1, chunks) - 1}L)")))
        keys = ["cell", "block", "chunk"]
        hits = dealt.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
        return materialize(hits, name)

    schema = "vec_id long, vector array<long>, least double, cell long"
    start = materialize(asked.withColumn("least", F.lit(float("-inf"))), "queries")
    near = found_in(start.mapInArrow(visit(True), schema), "near_hits")
    # The k-th best score in the nearest cell is what other cells must reach.
    best = F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, k)
    least = near.groupBy(F.col("query_id").alias("vec_id")).agg(best.alias("best")).where(F.size("best") == k).select("vec_id", F.element_at("best", k).cast("double").alias("found"))
    bounded = start.join(least, "vec_id", "left").select("vec_id", "vector", F.coalesce("found", "least").alias("least"))
    far = found_in(bounded.mapInArrow(visit(False), schema), "far_hits")
    pairs = near.union(far).groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("hits"))
    return pairs.select("query_id", F.posexplode(F.slice("hits", 1, k)).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score")
    )
