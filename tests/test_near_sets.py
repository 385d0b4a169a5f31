"""Assignment by groups of near rows against the direct search."""

import numpy as np
import pytest

from clusterlens.functions import near_sets
from clusterlens.functions.geometry import nearest


@pytest.mark.parametrize("offset, scale", [(0.0, 1.0), (1e9, 1.0), (0.0, 1e6), (0.0, 1e17)])
def test_groups_find_the_same_centres_as_the_direct_search(offset, scale):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(3000, 3)), rng.integers(0, 3, (3000, 4)), np.ones(3000)]) * scale + offset
    x[100:900] = x[100]  # many equal rows
    fits = [x[:k] for k in (2, 7, 40, 130, 260)] + [np.concatenate([x[:5], x[:5], x[95:105]])]
    found = near_sets.nearest_of_each(x, fits, 9)
    for j, centres in enumerate(fits):
        assert (found[:, j] == nearest(x, centres, 9)[0]).all()


def test_most_centres_are_ruled_out_for_whole_groups(monkeypatch):
    rng = np.random.default_rng(6)
    places = rng.normal(size=(50, 6)) * 20
    x = places[rng.integers(0, 50, 20_000)] + rng.normal(size=(20_000, 6))
    compared = []
    compare = near_sets.CentreSets.compare
    monkeypatch.setattr(near_sets.CentreSets, "compare", lambda self, group: compared.append(len(self.number) * len(group.rows)) or compare(self, group))
    near_sets.nearest_of_each(x, [places[:k] for k in range(10, 50)], 9)
    assert sum(compared) < 0.2 * len(x) * sum(range(10, 50))
