"""Tests for counting finishing positions in simulated league standings."""

from collections import Counter

import numpy as np
import pytest

from matchform.models.projections import _count_places


@pytest.mark.parametrize("n_teams", [2, 20, 100, 101])
def test_small_leagues_are_ranked_without_sorting_and_ties_share_a_rank(
    n_teams, monkeypatch
):
    scores = np.random.default_rng(0).integers(0, n_teams, (n_teams, 50))
    expected = Counter(
        team * n_teams + (simulation > score).sum()
        for simulation in scores.T
        for team, score in enumerate(simulation)
    )
    if n_teams <= 100:
        monkeypatch.setattr(np, "argsort", None)

    assert dict(zip(*_count_places(scores))) == expected
