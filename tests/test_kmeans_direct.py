"""The distributed k-means against a direct NumPy implementation of the same rules.

The direct implementation reads the archive with DuckDB (not Spark),
builds the mixed recipe by hand and runs Lloyd's algorithm with direct
squared distances, rounding to 9 decimals and ties to the lower number.
"""

from __future__ import annotations

import numpy as np
import pytest

from clusterlens import schema
from clusterlens.operators import quality
from clusterlens.plans import clustering


def _direct_lloyd(duck, k: int):
    numeric = schema.NUMERIC
    usable = " AND ".join([f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in numeric] + ["protocol_type IS NOT NULL"])
    cols = ", ".join(f"{c}::DOUBLE" for c in numeric)
    rows = duck.execute(
        f"SELECT DISTINCT conn_id, {cols}, lower(trim(protocol_type)) FROM connections WHERE {usable} ORDER BY conn_id"
    ).fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:-1] for r in rows], dtype=float)
    proto = [r[-1] for r in rows]
    sd = x.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    values, counts = np.unique(proto, return_counts=True)
    order = sorted(zip(values, counts), key=lambda t: (-t[1], t[0]))
    blocks = []
    for v, _ in order:
        ind = np.array([1.0 if p == v else 0.0 for p in proto])
        s = ind.std(ddof=1)
        blocks.append(ind / s if s > 0 else ind * 0)
    data = np.column_stack([scaled] + blocks)
    centres = data[:k].copy()
    rounds = 0
    for _ in range(20):
        d = ((data[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        a = np.round(d, 9).argmin(axis=1)
        new = centres.copy()
        for c in range(k):
            if (a == c).any():
                new[c] = data[a == c].mean(axis=0)
        moved = np.abs(new - centres).max()
        centres = new
        rounds += 1
        if moved <= 1e-9:
            break
    d = ((data[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    a = np.round(d, 9).argmin(axis=1)
    cost = d[np.arange(len(a)), a].sum()
    return ids, a, cost, rounds, centres


@pytest.mark.parametrize("k", [5, 56])
def test_fit_matches_direct_lloyd(spark, small_dir, duck, k):
    ids, assign, cost, rounds, centres = _direct_lloyd(duck, k)
    clust = clustering.cluster(spark.read.parquet(f"{small_dir}/connections.parquet"), k)
    got = {r["conn_id"]: r["cluster"] for r in clust.assigned().select("conn_id", "cluster").collect()}
    assert len(got) == len(ids)
    mismatched = sum(1 for i, c in zip(ids, assign) if got[int(i)] != int(c))
    assert mismatched == 0
    assert clust.model.rounds == rounds
    np.testing.assert_allclose(clust.model.centres, centres, rtol=1e-9, atol=1e-9)
    summary = quality.fit_summary(clust.long()).first()
    assert summary["cost"] == pytest.approx(cost, rel=1e-9)


def test_k_below_two_is_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        clustering.cluster(spark.read.parquet(f"{small_dir}/connections.parquet"), 1)
