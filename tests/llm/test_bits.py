from __future__ import annotations

import numpy as np
import pytest

from clusterlens.llm import bits


@pytest.mark.parametrize("parts", [6, 11, 20])
def test_every_hash_that_occurs_twice_is_found(spark, parts):
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2**64, 3000, np.uint64, endpoint=False)
    again = np.concatenate([hashes[:500], np.repeat(hashes[:3], 50)])
    # Repeats lie in one batch, in different ones, and beside an empty batch.
    batches = [bits.packed(x, parts) for x in (hashes[:2000], np.concatenate([hashes[2000:], again]), hashes[:0], np.repeat(hashes[2500:2510], 3))]
    rows = spark.createDataFrame([(p, h) for b in batches for p, h in zip(b["part"].to_pylist(), b["hashes"].to_pylist())], "part long, hashes binary")
    found = bits.may_hold(bits.recurring(rows, parts), hashes)
    assert found[:500].all() and found[2500:2510].all()
    assert found.sum() < 515
    assert not bits.recurring(rows.limit(0), parts).any()
