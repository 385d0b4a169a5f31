"""Exact order statistics and quantiles without gathering a column.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not scale to billions of distinct scores. Here the
value at a given rank is found by narrowing a bracket:

1. count the rows below and inside the current bracket, and estimate the
   distinct values inside it (one aggregate for all targets at once);
2. if the bracket holds few distinct values, gather them grouped by value
   with their counts (bounded) and read the rank off;
3. otherwise ask ``percentile_approx`` for the values just around the
   target's relative position inside the bracket and repeat.

Each round shrinks the bracket by a factor of about ``accuracy / 4``, so a
hundred billion rows need two or three passes. Ties are handled by counting
distinct values, so a value shared by a third of all rows costs nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
MAX_WINDOW = 50_000
MAX_PASSES = 12


def _inside(c: Column, lo, hi) -> Column:
    cond = c.isNotNull() & ~F.isnan(c)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def _below(c: Column, lo) -> Column:
    if lo is None:
        return F.lit(False)
    return c.isNotNull() & ~F.isnan(c) & (c < F.lit(lo))


def order_statistics(
    df: DataFrame,
    targets: list[tuple[str, int]],
    counts: dict[str, int] | None = None,
    accuracy: int = ACCURACY,
    max_window: int = MAX_WINDOW,
) -> dict:
    """Values at 0-based ``rank`` among the sorted non-null, non-NaN values of a column.

    ``targets`` lists ``(column, rank)`` pairs; ``counts`` (each column's
    number of usable values) is accepted for callers that have it. Returns
    ``{(column, rank): value}``.
    """
    state = {t: {"lo": None, "hi": None, "spread": 2.0} for t in dict.fromkeys(targets)}
    result: dict = {}
    for _ in range(MAX_PASSES):
        open_targets = [t for t in state if t not in result]
        if not open_targets:
            return result
        unknown = [t for t in open_targets if "window" not in state[t]]
        if unknown:
            _count(df, unknown, state)
        small, large = [], []
        for t in open_targets:
            st = state[t]
            if st.pop("missed", False):
                continue
            # a bracket is gathered when its distinct values (not its rows) are few
            (small if st["distinct"] <= max_window // 2 else large).append(t)
        if small:
            _resolve_small(df, small, state, result)
        if large:
            _narrow(df, large, state, accuracy)
    raise RuntimeError("order statistics did not converge")


def _bracket(t, state) -> tuple:
    st = state[t]
    return (t[0], st["lo"], st["hi"])


def _count(df: DataFrame, targets, state) -> None:
    brackets = list(dict.fromkeys(_bracket(t, state) for t in targets))
    aggs = []
    for i, (name, lo, hi) in enumerate(brackets):
        c = F.col(name).cast("double")
        aggs.append(F.count_if(_below(c, lo)).alias(f"b{i}"))
        aggs.append(F.count_if(_inside(c, lo, hi)).alias(f"w{i}"))
        aggs.append(F.approx_count_distinct(F.when(_inside(c, lo, hi), c), 0.05).alias(f"d{i}"))
    row = df.agg(*aggs).first()
    for t in targets:
        i = brackets.index(_bracket(t, state))
        st = state[t]
        below, window = int(row[f"b{i}"]), int(row[f"w{i}"])
        if below <= t[1] < below + window:
            st["below"], st["window"], st["distinct"] = below, window, int(row[f"d{i}"])
        elif st["lo"] is None and st["hi"] is None:
            raise ValueError(f"rank {t[1]} is outside column {t[0]!r}")
        else:
            # the approximate bracket missed: start over with a wider one
            st.update(lo=None, hi=None, spread=st["spread"] * 4, missed=True)


def _resolve_small(df: DataFrame, targets, state, result) -> None:
    brackets = list(dict.fromkeys(_bracket(t, state) for t in targets))
    tagged = F.array(
        *[
            F.when(
                _inside(F.col(name).cast("double"), lo, hi),
                F.struct(F.lit(i).alias("t"), F.col(name).cast("double").alias("v")),
            )
            for i, (name, lo, hi) in enumerate(brackets)
        ]
    )
    rows = (
        df.select(F.explode(tagged).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy("e.t", "e.v")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    per_bracket: dict[int, list] = {}
    for r in rows:
        per_bracket.setdefault(int(r["t"]), []).append((float(r["v"]), int(r["n"])))
    for values in per_bracket.values():
        values.sort()
    for t in targets:
        need = t[1] - state[t]["below"]
        seen = 0
        for value, n in per_bracket.get(brackets.index(_bracket(t, state)), []):
            seen += n
            if seen > need:
                result[t] = value
                break


def _narrow(df: DataFrame, targets, state, accuracy: int) -> None:
    aggs = []
    for i, (name, r) in enumerate(targets):
        st = state[(name, r)]
        c = F.col(name).cast("double")
        rel = (r - st["below"]) / max(1, st["window"] - 1)
        delta = st["spread"] / accuracy
        probs = [max(0.0, rel - delta), min(1.0, rel + delta)]
        aggs.append(F.percentile_approx(F.when(_inside(c, st["lo"], st["hi"]), c), probs, accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    for i, t in enumerate(targets):
        lo, hi = row[f"q{i}"]
        state[t]["lo"], state[t]["hi"] = float(lo), float(hi)
        for key in ("below", "window", "distinct"):
            state[t].pop(key, None)


def interpolated_quantiles(df: DataFrame, requests: dict[str, list[float]], counts: dict[str, int]) -> dict:
    """Exact quantiles with linear interpolation: the value at position p (n - 1).

    ``requests`` maps column to probabilities, ``counts`` gives each
    column's number of usable values. Returns ``{(column, p): value}``
    (None for an empty column).
    """
    targets = []
    for name, probs in requests.items():
        n = counts[name]
        if n == 0:
            continue
        for p in probs:
            pos = p * (n - 1)
            targets += [(name, int(math.floor(pos))), (name, int(math.ceil(pos)))]
    values = order_statistics(df, targets, counts) if targets else {}
    out = {}
    for name, probs in requests.items():
        n = counts[name]
        for p in probs:
            if n == 0:
                out[(name, p)] = None
                continue
            pos = p * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            a, b = values[(name, lo)], values[(name, hi)]
            out[(name, p)] = a + (pos - lo) * (b - a) if hi != lo else a
    return out


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    """Exact interpolated ``p``-quantile of one column."""
    c = F.col(column).cast("double")
    n = df.agg(F.count_if(c.isNotNull() & ~F.isnan(c)).alias("n")).first()["n"]
    return interpolated_quantiles(df, {column: [p]}, {column: int(n)})[(column, p)]


def approx_quantile(df: DataFrame, column: str, p: float, accuracy: int = ACCURACY) -> float | None:
    """One value of the column whose rank is within n / accuracy of p (n - 1)."""
    c = F.col(column).cast("double")
    row = df.agg(F.percentile_approx(F.when(~F.isnan(c), c), p, accuracy).alias("q")).first()
    return None if row["q"] is None else float(row["q"])
