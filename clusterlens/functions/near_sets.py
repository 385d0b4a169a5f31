"""Nearest centres of many fits at once, for groups of rows that lie close together.

Rows are sorted into small groups by a tree of mean splits. For a group, most centres can be
ruled out together: a centre that is farther than another one of its fit from every point of the
group's bounding box holds none of its rows. Only the centres left are compared row by row, with one
matrix product for all fits, and a group with one centre left is counted as a whole.
The choice is that of :func:`clusterlens.functions.geometry.nearest`: least squared distance, rounded,
ties to the lower number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Rows of a group. Smaller groups rule out more centres, larger ones cost fewer steps.
GROUP_ROWS = 256

# Relative errors allowed for distances in double and in single precision, above those of their computation.
_SLACK, _SINGLE_SLACK = 1e-11, 1e-5


# Up to so many centres, ruling them out for several groups at a time saves nothing.
_FEW_CENTRES = 300

# Squared distances up to this fit into single precision with room to spare.
_SINGLE_MAX = 1e30


@dataclass
class Group:
    """Near rows: the corners of their box, and their numbers in the ``wide`` columns, where they differ."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    def __post_init__(self):
        self.wide = np.flatnonzero(self.low != self.high)

    def sums(self, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row counts and coordinate sums for each line of the 0-1 table ``taken``."""
        n = taken.sum(axis=1)
        total = n[:, None] * self.low
        total[:, self.wide] = taken @ self.rows
        return n, total


def groups(x: np.ndarray, size: int = GROUP_ROWS) -> list[np.ndarray]:
    """Row numbers of ``x`` in groups of near rows, at most ``size`` each."""
    found, open_ones = [], [np.arange(len(x))]
    while open_ones:
        rows = open_ones.pop()
        if len(rows) <= size:
            if len(rows):
                found.append(rows)
            continue
        part = x[rows]
        column = part[:, part.var(axis=0).argmax()]
        low = column <= column.mean()
        if low.all() or not low.any():  # rows that are all alike
            found += np.array_split(rows, -(-len(rows) // size))
        else:
            open_ones += [rows[~low], rows[low]]
    return found


def group_of(x: np.ndarray) -> Group:
    low, high = x.min(axis=0), x.max(axis=0)
    return Group(low, high, np.ascontiguousarray(x[:, low != high]))


def _offset_slack(low: np.ndarray, high: np.ndarray) -> float:
    """What rounding can do to distances inside a box that lies far from 0."""
    return 1e-18 * float(np.maximum(low * low, high * high).sum())


class CentreSets:
    """The centres of several fits, one below the other; ``number`` counts them over all fits."""

    def __init__(self, fit: np.ndarray, number: np.ndarray, centres: np.ndarray, decimals: int):
        self.fit, self.number, self.centres, self.decimals = fit, number, centres, decimals
        self.new = np.append(True, fit[1:] != fit[:-1])
        self.starts = np.flatnonzero(self.new)
        self.lengths = np.diff(np.append(self.starts, len(fit)))
        self.step = 2 * 10.0**-decimals

    @classmethod
    def of(cls, centres: list[np.ndarray], decimals: int) -> "CentreSets":
        fit, every = np.repeat(np.arange(len(centres)), [len(c) for c in centres]), np.concatenate(centres)
        # of equal centres only the first can hold rows
        number = np.sort(np.unique(np.column_stack([fit, every]), axis=0, return_index=True)[1])
        return cls(fit[number], number, every[number], decimals)

    def part(self, kept: np.ndarray) -> "CentreSets":
        return CentreSets(self.fit[kept], self.number[kept], self.centres[kept], self.decimals)

    def near(self, low: np.ndarray, high: np.ndarray) -> "CentreSets":
        """The centres that may hold points of a box: each is compared with the one of its fit that is nearest to the middle."""
        away = self.centres - (low + high) / 2
        half = (high - low) / 2
        square = np.einsum("ij,ij->i", away, away)
        best = np.repeat(np.minimum.reduceat(square, self.starts), self.lengths)
        holds = np.flatnonzero(square == best)
        chosen = holds[np.append(True, self.fit[holds][1:] != self.fit[holds][:-1])]
        wide = np.flatnonzero(half)
        apart = self.centres[:, wide]
        apart = apart - np.repeat(apart[chosen], self.lengths, axis=0)
        reach = np.abs(apart, out=apart) @ (2 * half[wide])
        slack = _SLACK * (half @ half + square + best) + _offset_slack(low, high)
        return self.part(np.flatnonzero(square - best <= reach + self.step + slack))

    def assign(self, groups: list[Group]):
        """For each group: the group, the centres that hold all its rows, other centres, and a 0-1 table of the rows that each of those holds."""
        if len(groups) != 1:
            few = len(self.number) <= _FEW_CENTRES
            near = self if few or not groups else self.near(np.min([g.low for g in groups], axis=0), np.max([g.high for g in groups], axis=0))
            step = 1 if few else -(-len(groups) // 4)
            for first in range(0, len(groups), max(1, step)):
                yield from near.assign(groups[first : first + step])
            return
        near = self.near(groups[0].low, groups[0].high)
        alone = near.new & np.append(near.new[1:], True)
        whole, near = near.number[alone], near.part(~alone) if not alone.all() else None
        yield groups[0], whole, *((near.number, near.compare(groups[0])) if near else (whole[:0], None))

    def compare(self, group: Group) -> np.ndarray:
        """Which rows each centre holds: one 1 for every fit and row."""
        middle = (group.low + group.high) / 2
        rows, away = group.rows - middle[group.wide], self.centres - middle
        norms, square = np.einsum("ij,ij->i", rows, rows), np.einsum("ij,ij->i", away, away)
        if max(norms.max(), square.max()) < _SINGLE_MAX:
            left = np.column_stack([away[:, group.wide] * -2.0, square * (1 - _SINGLE_SLACK)]).astype(np.float32)
            value = left @ np.column_stack([rows, np.ones(len(rows))]).astype(np.float32).T
            best = np.minimum.reduceat(value, self.starts, axis=0)
            # the nearest centre's own squared norm is at most 2 best + 4 |row|^2
            slack = _SINGLE_SLACK * (4 * np.abs(best) + 10 * norms) + self.step + _offset_slack(group.low, group.high)
            taken = value <= np.repeat((best + slack).astype(np.float32), self.lengths, axis=0)
        else:
            taken = np.ones((len(away), len(rows)), bool)
        if np.count_nonzero(taken) > len(self.starts) * len(rows):
            self._settle(taken, group)
        return taken.astype(np.float64)

    def _settle(self, taken: np.ndarray, group: Group) -> None:
        """Choose among the centres that are about equally near to a row, by their exact distances."""
        fit, row = np.nonzero(np.add.reduceat(taken, self.starts, axis=0, dtype=np.int32) > 1)
        lengths = self.lengths[fit]
        which = np.repeat(np.arange(len(fit)), lengths)
        place = np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths - self.starts[fit], lengths)
        held = taken[place, row[which]]
        which, place = which[held], place[held]
        x = np.tile(group.low, (len(row), 1))
        x[:, group.wide] = group.rows[row]
        apart = x[which] - self.centres[place]
        exact = np.round(np.einsum("ij,ij->i", apart, apart), self.decimals)
        order = np.lexsort((place, exact, which))
        later = order[1:][which[order][1:] == which[order][:-1]]
        taken[place[later], row[which[later]]] = False


def nearest_of_each(x: np.ndarray, centres: list[np.ndarray], decimals: int) -> np.ndarray:
    """The number of every row's nearest centre under each fit, one column for a fit."""
    own = np.zeros((len(x), len(centres)), np.int32)
    sizes = [len(c) for c in centres]
    fit, cluster = np.repeat(np.arange(len(centres)), sizes), np.concatenate([np.arange(n) for n in sizes])
    rows = groups(x)
    for mine, (_, whole, near, taken) in zip(rows, CentreSets.of(centres, decimals).assign([group_of(x[r]) for r in rows])):
        own[np.ix_(mine, fit[whole])] = cluster[whole]
        if len(near):
            place, row = np.nonzero(taken)
            own[mine[row], fit[near[place]]] = cluster[near[place]]
    return own
