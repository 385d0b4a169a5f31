"""Mixing sources to target weights by the cube method.

Every source gets a target number of words. All its documents start with the
same inclusion probability, target / size; whole copies are taken at once and the
fraction is settled by the cube method: probabilities move along directions that
change neither the expected words nor the expected documents, until each is 0 or
1. This runs in blocks of fixed size; the at most two undecided documents of
each block meet in larger blocks, until two at most remain per source. Those land on
the rounding that is nearest to the target; in small sources, where a single document can miss it widely,
documents are then traded for others until the total fits.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.words import SPACED, pieces
from clusterlens.operators.ranking import with_rank
from clusterlens.storage import materialize, settle

BLOCK_ROWS = 5_000
_EPS = 1e-9


def _settle(sizes: list[int], shares: list[float], rng: random.Random, land: bool) -> list[float]:
    """Move shares to 0 or 1, keeping sum(share) and sum(share * size); two at most stay between.

    With ``land`` the remaining ones are rounded to the nearest total size, and the
    error that is left is traded away.
    """
    open_ones: list[int] = []
    for i in range(len(sizes)):
        if not _EPS < shares[i] < 1 - _EPS:
            shares[i] = float(round(shares[i]))
            continue
        open_ones.append(i)
        while len(open_ones) == 3 or len(open_ones) == 2 and sizes[open_ones[0]] == sizes[open_ones[1]]:
            if len(open_ones) == 2:
                way = [1.0, -1.0]
            else:
                a, b, c = (sizes[j] for j in open_ones)
                way = [b - c, c - a, a - b] if (a, b) != (b, c) else [1.0, -1.0, 0.0]
            up = min(((1 - shares[j]) / w if w > 0 else -shares[j] / w) for j, w in zip(open_ones, way) if w)
            down = min((shares[j] / w if w > 0 else (shares[j] - 1) / w) for j, w in zip(open_ones, way) if w)
            step = up if rng.random() * (up + down) < down else -down
            for j, w in zip(open_ones, way):
                shares[j] += step * w
                if shares[j] < _EPS or shares[j] > 1 - _EPS:
                    shares[j] = float(round(shares[j]))
            open_ones = [j for j in open_ones if 0 < shares[j] < 1]
    if land and open_ones:
        want = sum(shares[j] * sizes[j] for j in open_ones)
        choices = [[bool(n >> k & 1) for k in range(len(open_ones))] for n in range(1 << len(open_ones))]
        best = min(choices, key=lambda c: abs(want - sum(sizes[j] for j, x in zip(open_ones, c) if x)))
        for j, x in zip(open_ones, best):
            shares[j] = float(x)
        _correct(sizes, shares, want - sum(sizes[j] for j, x in zip(open_ones, best) if x))
    return shares


def _correct(sizes: list[int], shares: list[float], missing: float) -> None:
    """Trade documents until no trade brings the total size nearer to what is ``missing`` of it.

    A trade takes one document more, or one less, or one for another.
    """
    size, taken = np.array(sizes, float), np.array(shares) > 0.5
    while True:
        least, trade = abs(missing), None
        inside, outside = np.flatnonzero(taken), np.flatnonzero(~taken)
        outside = outside[np.argsort(size[outside], kind="stable")]
        for gone, gain in [(None, 0.0), *[(i, -size[i]) for i in inside]]:
            if abs(missing - gain) < least - _EPS:
                least, trade = abs(missing - gain), (gone, None)
            at = int(np.searchsorted(size[outside], missing - gain))
            for new in outside[max(0, at - 1) : at + 1]:
                if abs(missing - gain - size[new]) < least - _EPS:
                    least, trade = abs(missing - gain - size[new]), (gone, new)
        if trade is None:
            break
        for i in trade:
            if i is not None:
                missing += size[i] if taken[i] else -size[i]
                taken[i] = not taken[i]
                shares[i] = float(taken[i])


def _settler(seed: int, level: int, land: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        # The smallest come last, so what stays undecided weighs least.
        rows = rows.sort_values(["size", "rank"], ascending=[False, True])
        rng = random.Random(f"{seed} {level} {rows['source_key'].iloc[0]} {rows['block'].iloc[0]}")
        return rows.assign(share=_settle(rows["size"].tolist(), rows["share"].tolist(), rng, land))

    return settle


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Target words per source from ``source_key, source_size, source_rows``.

    Weights go to the sources in key order, repeating. Together the targets are
    ``share`` of all words; no source gets more than ``cap`` times its own words,
    and the excess is shared out again by weight among the others.
    """
    ranked = with_rank(sizes, [F.col("source_key")], "place")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    ranked = materialize(ranked.withColumn("weight", F.element_at(listed, (F.col("place") % len(weights) + 1).cast("int"))), "source_weights")
    limit = F.col("source_size") * cap
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, full = None, -1
    while True:
        above = limit <= F.col("weight") * rate if rate is not None else F.lit(False)
        row = ranked.agg(
            F.sum(F.when(above, limit)).alias("used"), F.sum(F.when(~above, F.col("weight"))).alias("weight"), F.sum(above.cast("int")).alias("full")
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full, rate = row["full"], (total - (row["used"] or 0.0)) / row["weight"]
    target = F.least(limit, F.col("weight") * (rate or 0.0))
    return ranked.select("source_key", "source_size", "first_rank", target.cast("double").alias("target"))


def plan_mix(docs: DataFrame, weights=(3.0, 1.0, 2.0), share: float = 1.5, cap: float = 2.0, seed: int = 1, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, text_key`` (Spark's xxhash64 of the text), ``size`` (words), ``source_size, target, copies`` (0 to
    ``cap`` rounded up), one row per input row. Null and empty texts have size 0; null is a source of
    its own, after all others. Results depend only on the rows and ``seed``:
    repeated rows are interchangeable. Other columns are ignored.
    """

    def count(batches):
        for batch in pieces(batches, "text"):
            columns = [*[batch.column(c) for c in ("doc_id", "text_key", "source_key")], pa.array(SPACED.count(batch.column("text")), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "source_key", "size"])

    # "s" before each name keeps their order and leaves "t" for null, after all of them.
    key = F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("t"))
    sized = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), key.alias("source_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sized = sized.mapInArrow(count, f"doc_id {kind}, text_key long, source_key string, size long")
    ranked = with_rank(sized, [F.col("source_key"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("text_key")])
    ranked = materialize(ranked, "mix_order")
    totals = ranked.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.min("rank").alias("first_rank"))
    targets = materialize(source_targets(totals, list(weights), share, cap), "mix_targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + _EPS)
    state = ranked.join(targets, "source_key").select(
        "source_key", F.expr(f"(rank - first_rank) div {BLOCK_ROWS}").alias("block"), "rank", "doc_id", "text_key", "size", "source_size", "target",
        whole.cast("int").alias("whole"), F.greatest(F.lit(0.0), ratio - whole).alias("share"),
    )
    level, done = 0, None
    last = False
    while not last:
        last = (state.agg(F.max("block")).first()[0] or 0) == 0
        state = materialize(state.groupBy("source_key", "block").applyInPandas(_settler(seed, level, last), state.schema), "mix_state")
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled = state.where(~is_open)
        done = settled if done is None else done.unionByName(settled)
        state = state.where(is_open).withColumn("block", F.expr(f"block div {BLOCK_ROWS // 2}"))
        level += 1
    return done.select("doc_id", "text_key", "size", "source_size", "target", (F.col("whole") + F.col("share").cast("int")).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: all columns of ``docs``, each row as often as the mix takes it.

    Rows are told apart by ``doc_id`` and ``text``, so the mix does not depend on partitioning. If several rows share
    both, any of them may be taken for another. Other columns may have any names.
    """

    def copies() -> DataFrame:
        plan = plan_mix(docs, **options).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("copies"), asc=False).alias("copies"))
        return plan.where(F.get("copies", F.lit(0)) > 0)

    # As parts of a struct, null ids are equal, and the join and the window can share one shuffle.
    plan = settle(copies, "mix_copies").select(F.struct("doc_id").alias("id"), F.col("text_key").alias("key"), "copies")
    packed = docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("id"), F.xxhash64("text").alias("key")).join(plan, ["id", "key"])
    place = F.row_number().over(Window.partitionBy("id", "key").orderBy("key"))
    taken = packed.select("row", F.get("copies", place - 1).cast("int").alias("copies"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
