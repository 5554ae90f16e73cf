"""Tests that complete pairings are filtered out before individual fixtures are processed."""

from datetime import date

from pyspark.sql import functions as F

from matchform.operators import schedule
from matchform.schema import TEAM_COLUMNS
from tests.helpers import assert_same_rows, create_match_df
from tests.made_up import generate_division_history, make_team_names


def test_only_teams_with_unplayed_opponents_are_paired(spark, monkeypatch):
    unplayed_pair = make_team_names("OAK-1")[:2]
    captured_teams = []
    original_pairings = schedule.division_pairings
    season = [
        match
        for match in generate_division_history("OAK-1", 0, [2020])
        if {match[side] for side in TEAM_COLUMNS} != {*unplayed_pair}
    ]
    monkeypatch.setattr(
        schedule,
        "division_pairings",
        lambda teams_df: captured_teams.extend(teams_df.collect())
        or original_pairings(teams_df),
    )

    missing_df = schedule.missing_return_matches(
        create_match_df(spark, season), F.lit(date(2025, 1, 1))
    )

    assert sorted(row.team for row in captured_teams) == sorted(unplayed_pair)
    assert_same_rows(
        missing_df,
        [
            ("OAK-1", "2020/2021", *unplayed_pair[::step], None, "no_result")
            for step in (1, -1)
        ],
    )
