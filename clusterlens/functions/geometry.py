"""Nearest-centre search on NumPy blocks, run inside Spark tasks.

Squared distances to all centres are first estimated with one matrix
product (|x|^2 - 2 x.c + |c|^2). The estimate can be off by a few units in
the last place of |x|^2, so every centre whose estimate lies within a safe
margin of the row's best estimate is re-measured exactly as sum((x - c)^2).
The final choice uses the exact values, rounded to ``decimals`` places,
with ties going to the lower centre number. This gives the result of the
direct computation at the cost of a matrix product.
"""

from __future__ import annotations

import numpy as np

# Relative error allowed for the expanded distance before a centre is
# re-measured exactly; about 200 times the float error of the expansion.
_RELATIVE_SLACK = 1e-12

# Rows per block when estimating distances, so that a block's distance matrix
# stays small whatever the number of centres.
_BLOCK_CELLS = 4_000_000


def row_blocks(n_rows: int, n_centres: int):
    """Slices that cut ``n_rows`` into blocks of bounded distance-matrix size."""
    step = max(1, _BLOCK_CELLS // max(1, n_centres))
    for start in range(0, n_rows, step):
        yield slice(start, min(n_rows, start + step))


def exact_sq(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Row-wise squared Euclidean distance between paired rows of x and c."""
    diff = x - c
    return np.einsum("ij,ij->i", diff, diff)


def nearest(
    x: np.ndarray,
    centres: np.ndarray,
    decimals: int | None = 9,
    offset: np.ndarray | None = None,
    exclude: np.ndarray | None = None,
):
    """Index of, and exact distance to, the nearest centre for every row.

    ``offset`` adds a constant per centre to the squared distance (used by
    the silhouette). ``exclude`` gives, per row, one centre index that may
    not be chosen (-1 for none). Centres with a non-finite offset are never
    chosen. Rows with no allowed centre get index -1 and distance inf.
    Returns ``(index int64[n], value float64[n])`` where value is the exact
    squared distance plus offset.
    """
    n, k = x.shape[0], centres.shape[0]
    out_idx = np.full(n, -1, dtype=np.int64)
    out_val = np.full(n, np.inf)
    if n == 0 or k == 0:
        return out_idx, out_val
    off = np.zeros(k) if offset is None else np.asarray(offset, dtype=np.float64)
    cc = np.einsum("ij,ij->i", centres, centres)
    allowed = np.isfinite(off) & np.isfinite(cc)
    # Each estimate is within R (|x|^2 + |c|^2) of the truth. Comparing
    # est - R |c|^2 against a bound built on any chosen centre r keeps
    # every centre that could be the exact (rounded) minimum.
    shift = np.where(allowed, cc * (1.0 - _RELATIVE_SLACK) + off, np.inf)
    step = 0.0 if decimals is None else 10.0 ** (-decimals)
    safe_centres = np.where(allowed[:, None], centres, 0.0)
    for block in row_blocks(n, k):
        xb = x[block]
        xx = np.einsum("ij,ij->i", xb, xb)
        # the estimate leaves out |x|^2, which is the same for every centre of a row
        est = xb @ safe_centres.T
        est *= -2.0
        est += shift[None, :]
        if exclude is not None:
            ex = exclude[block]
            rows = np.nonzero(ex >= 0)[0]
            est[rows, ex[rows]] = np.inf
        ref = est.argmin(axis=1)
        ref_val = est[np.arange(est.shape[0]), ref]
        bound = ref_val + step + 2.0 * _RELATIVE_SLACK * (xx + np.where(np.isfinite(ref_val), cc[ref], 0.0))
        cand_r, cand_c = np.nonzero(est <= bound[:, None])
        if cand_r.size == 0:
            continue
        value = exact_sq(xb[cand_r], centres[cand_c]) + off[cand_c]
        key = value if decimals is None else np.round(value, decimals)
        order = np.lexsort((cand_c, key, cand_r))
        r_sorted = cand_r[order]
        first = np.ones(r_sorted.size, dtype=bool)
        first[1:] = r_sorted[1:] != r_sorted[:-1]
        pick = order[first]
        rows_abs = np.arange(block.start, block.stop)[cand_r[pick]]
        out_idx[rows_abs] = cand_c[pick]
        out_val[rows_abs] = value[pick]
    return out_idx, out_val


def cluster_sums(x: np.ndarray, idx: np.ndarray, k: int):
    """Per-cluster row counts and coordinate sums for assignments ``idx``."""
    counts = np.bincount(idx, minlength=k).astype(np.int64)
    sums = np.zeros((k, x.shape[1]))
    for block in row_blocks(x.shape[0], k):
        ib = idx[block]
        onehot = np.zeros((k, ib.size))
        onehot[ib, np.arange(ib.size)] = 1.0
        sums += onehot @ x[block]
    return counts, sums
