"""Exact search for similar sets by prefix, size and position filters.

If the members of all sets are put in one order, two sets with a Jaccard index
of ``threshold`` or more share a member among the first few of each. With rare
members first, few sets meet there. Sizes and places of the shared member rule
out most of the rest before anything is compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.words import signed

BUCKETS = 1 << 20
_U = np.uint64


def bucket_counts(members: np.ndarray) -> pa.RecordBatch:
    """Partial counts of members (hashes) by bucket, to be summed by ``rarity``."""
    counts = np.bincount((members % _U(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found], pa.int64())], ["bucket", "n"])


def rarity(counts: DataFrame) -> np.ndarray:
    """How common the members of each bucket are. Always ``BUCKETS`` numbers, however many members there are."""
    total = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[total["bucket"].to_numpy()] = total["n"].to_numpy()
    return out


def prefix(members: np.ndarray, common: np.ndarray, threshold: float) -> np.ndarray:
    """The rarest members of a set, of which a similar set must hold one among its own."""
    order = np.lexsort((members, common[(members % _U(BUCKETS)).astype(np.int64)]))
    return members[order[: len(members) - math.ceil(threshold * len(members) - 1e-9) + 1]]


def prefix_rows(bags: DataFrame, threshold: float, keep: list[str]) -> DataFrame:
    """One row per set and member of its prefix: ``member, at, n`` and the columns ``keep``.

    ``bags`` holds the sets in the binary column ``bag``, as 64-bit hashes.
    """

    def count(batches):
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), _U) for x in batch.column(0)]
            yield bucket_counts(np.concatenate(held) if held else np.zeros(0, _U))

    common = bags.sparkSession.sparkContext.broadcast(rarity(bags.select("bag").mapInArrow(count, "bucket int, n long")))

    def cut(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                sets = [np.frombuffer(x.as_buffer(), _U) for x in part.column("bag")]
                heads = [prefix(x, common.value, threshold) for x in sets]
                sizes = np.array([len(x) for x in heads], np.int64)
                row = np.repeat(np.arange(len(heads)), sizes)
                at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                member = signed(np.concatenate([np.zeros(0, _U), *heads]))
                n = np.array([len(x) for x in sets], np.int64)[row]
                yield pa.RecordBatch.from_arrays([pa.array(member), pa.array(at), pa.array(n), *[part.column(c).take(pa.array(row)) for c in keep]], ["member", "at", "n", *keep])

    kinds = ", ".join(f"{c} {bags.schema[c].dataType.simpleString()}" for c in keep)
    return bags.select("bag", *keep).mapInArrow(cut, f"member long, at long, n long, {kinds}")


def may_match(threshold: float, a: str = "a", b: str = "b") -> Column:
    """Size and position filters for two joined prefix rows with these aliases.

    Of all members that similar sets share, the first one in the order passes:
    everything they have in common is at or after its place in either set.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return (F.least(n, m) >= threshold * F.greatest(n, m)) & (most * (1 + threshold) >= threshold * (n + m) - 1e-9)
