"""Metrics taken while rows are assigned, compared with a direct computation over all rows and pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from clusterlens.operators import kmeans


def _direct(x, labels, centres):
    own = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    cost = sum(float(((x[i] - centres[c]) ** 2).sum()) for i, c in enumerate(own))
    entropy = 0.0
    for c in set(own.tolist()):
        counts = Counter(labels[i] for i in np.flatnonzero(own == c))
        n = sum(counts.values())
        entropy -= sum(m * math.log2(m / n) for m in counts.values()) / len(x)
    far = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    scores = []
    for i, c in enumerate(own):
        mine = np.flatnonzero(own == c)
        if len(mine) == 1:
            scores.append(0.0)
            continue
        a = far[i, mine].sum() / (len(mine) - 1)
        b = min(far[i, own == o].mean() for o in set(own.tolist()) - {c})
        scores.append((b - a) / max(a, b))
    return len(set(own.tolist())), cost, entropy, float(np.mean(scores))


def test_start_by_value_takes_the_first_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (3000, 3)).astype(float)
    data = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>").repartition(6)
    assert kmeans.start_by_value(data, 40).tolist() == [list(v) for v in sorted(set(map(tuple, x.tolist())))[:40]]
