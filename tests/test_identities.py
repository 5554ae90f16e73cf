"""Tests for team name entity resolution, using injected synthetic typos."""

import os
import random
import unicodedata
from collections import Counter

import pytest
from matchform.plans import matches as checks
from tests.helpers import assert_same_rows, connect_duckdb, write_data_folder
from tests.made_up import generate_division_history, to_result_lines, make_team_names

# Marlow/Harlow Town and Ashley/Ashly United are distinct clubs whose names differ by one letter.
CLUBS = {
    "OAK-1": [
        "Marlow Town",
        "Harlow Town",
        "Ashby United",
        "Évreux Stars",
        "Kingsfield",
        "Port Ellen Rovers",
    ],
    "FIR-1": [
        "Ashley United",
        "Ashly United",
        "Dunmore",
        "Castle Vale",
        "Redbrook City",
        "Northgate Swifts",
    ],
}


def generate_match_history(years=(2020, 2021, 2022)):
    name_mapping = {
        old: new
        for division, clubs in CLUBS.items()
        for old, new in zip(make_team_names(division), clubs)
    }
    history = (
        match
        for seed, name in enumerate(CLUBS)
        for match in generate_division_history(name, seed, years)
    )
    return [
        match | {side: name_mapping[match[side]] for side in ("home_team", "away_team")}
        for match in history
    ]


def add_typo(name, rng):
    index = rng.randrange(2, len(name) - 2)
    prefix, (char, next_char), suffix = (
        name[:index],
        name[index : index + 2],
        name[index + 2 :],
    )
    return (
        prefix
        + rng.choice(
            [next_char, char + "q" + next_char, "q" + next_char, next_char + char]
        )
        + suffix
    )


def test_sample_data_resolves_to_one_row_per_name_with_consistent_canonical_clubs(
    spark,
):
    rows = checks.resolve_team_identities(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ).collect()

    club_by_team = {row.team: row.club for row in rows}
    link_counts = Counter(row.link for row in rows)
    assert len(club_by_team) == len(rows)
    assert all(
        club_by_team[club] == club for club in club_by_team.values() if club is not None
    )
    assert all(row.club is not None for row in rows if row.n_matches)
    assert link_counts["schedule_gap"] and link_counts["same_name"]


def test_reports_missing_matches_in_completed_seasons_and_tolerates_typos(
    spark, tmp_path
):
    oak_matches = {
        (match["home_team"], match["away_team"]): match
        for match in generate_match_history([2020])
        if match["division"] == "OAK-1"
    }
    first_leg_date = oak_matches["Ashby United", "Marlow Town"]["match_date"]
    del (
        oak_matches["Marlow Town", "Ashby United"],
        oak_matches["Harlow Town", "Kingsfield"],
        oak_matches["Kingsfield", "Harlow Town"],
    )
    oak_matches["Kingsfield", "Marlow Town"]["away_team"] = "MARLOW TOWN"
    oak_matches["Kingsfield", "Ashby United"]["home_team"] = "Kingsfeld"
    oak_matches["Évreux Stars", "Kingsfield"] |= {"season": None, "division": None}
    oak_matches["Évreux Stars", "Marlow Town"]["away_team"] = None
    active_season = [
        match
        for match in generate_match_history([2024])
        if match["division"] == "FIR-1"
    ][:20]

    data_dir = write_data_folder(
        tmp_path, match_results=to_result_lines([*oak_matches.values(), *active_season])
    )
    missing_df = checks.missing_return_matches(spark, data_dir)

    assert_same_rows(
        missing_df.drop("division", "season"),
        [
            ("Marlow Town", "Ashby United", first_leg_date, "no_result"),
            ("Harlow Town", "Kingsfield", None, "no_result"),
            ("Kingsfield", "Harlow Town", None, "no_result"),
            (
                "Évreux Stars",
                "Marlow Town",
                oak_matches["Marlow Town", "Évreux Stars"]["match_date"],
                "doubtful_name",
            ),
        ],
    )
