"""Tests for data skew handling: groups too large for one task are split without changing the results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from matchform.functions.matches import match_sort_key
from matchform.models.strengths import attack_defence_strengths
from matchform.operators import form, serving
from matchform.operators.elo import elo_ratings
from matchform.operators.keyed import null_safe_join
from matchform.operators.pieces import CHUNK_ID, split_with_overlap, with_ranks
from matchform.operators.pools import team_pools
from matchform.sources import scratch
from matchform.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows, collect_and_get_plan, create_match_df
from tests.made_up import generate_division_history, make_match, make_team_names


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data in which one synthetic team hosts nearly every match, many per day, and rarely plays away."""
    rng = random.Random(1)
    matches = [
        make_match(
            date(2021, 1, 1) + timedelta(n // 150),
            *("TBC", f"Guest {n}" if n % 150 else None)[:: -1 if n % 37 == 0 else 1],
            rng.randrange(5),
            rng.randrange(5),
            **({"ftr": "X"} if n % 97 == 0 else {}),
        )
        for n in range(900)
    ]
    return create_match_df(spark, matches + generate_division_history("OAK-1", 1))


@pytest.mark.parametrize("include_match", [False, True])
def test_chunked_rolling_form_matches_unchunked(lopsided, settings, include_match):
    expected = form.rolling_form(
        lopsided, (3, 8), include_match, min_piece_rows=10**6
    ).collect()
    settings({"spark.sql.shuffle.partitions": "100"})

    assert_same_rows(
        form.rolling_form(lopsided, (3, 8), include_match, min_piece_rows=1), expected
    )


def test_only_hot_keys_are_split_into_chunks(lopsided):
    chunked_df = split_with_overlap(
        form.team_matches(lopsided),
        ["team"],
        match_sort_key(),
        5,
        ["is_home"],
        min_piece_rows=150,
    )

    chunk_sizes = Counter(chunked_df.select("team", CHUNK_ID).collect())
    chunks_per_team = Counter(team for team, _ in chunk_sizes)
    assert max(chunk_sizes.values()) < 300
    assert [team for team, n in chunks_per_team.items() if n > 1] == ["TBC"]


def test_ranks_continue_across_chunks_and_preserve_ties(spark):
    rows = [(n, ("a", "b", None)[n % 3], n * n % 41) for n in range(300)]
    df = create_local_dataframe(spark, rows, "id int, part string, score int")

    ranked_df = with_ranks(df, F.col("score"), {"overall": (), "within": ("part",)})

    def rank(row, partition_rows):
        return 1 + sum(other[2] < row[2] for other in partition_rows)

    expected = [
        (
            *row,
            rank(row, rows),
            rank(row, [other for other in rows if other[1] == row[1]]),
        )
        for row in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_aqe_skew_join_applies_to_unmaterialized_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS team"
    )
    counts_df = skewed_df.groupBy("team").count()

    assert "skew=true" in collect_and_get_plan(
        null_safe_join(skewed_df, counts_df, ["team"])
    )


def test_team_pools_finds_connected_components_in_chain_and_star_graphs(spark):
    edges = [(f"Chain {n:03}", f"Chain {n + 1:03}") for n in range(60)]
    edges += [("Hub", f"Spoke {n}") for n in range(200)] + [("Hermit", None)]

    pools_df = team_pools(
        create_local_dataframe(spark, edges, "home_team string, away_team string"),
        finishing_links=15,
    )

    assert Counter(row[1:] for row in pools_df.collect()) == {
        ("Chain 000", 61): 61,
        ("Hub", 201): 201,
        ("Hermit", 1): 1,
    }


def test_elo_for_large_pool_matches_sequential_reference(spark):
    divisions = enumerate(("OAK-1", "OAK-2", "FIR-1"))
    league_matches = [
        match
        for seed, name in divisions
        for match in generate_division_history(name, seed, [2020, 2021])
    ]
    cup_matches = [
        make_match(date(2022, 6, 1), make_team_names(a)[0], make_team_names(b)[0])
        for a, b in (("OAK-1", "OAK-2"), ("OAK-2", "FIR-1"))
    ]
    matches_df = create_match_df(
        spark,
        league_matches
        + cup_matches
        + [make_match(date(2021, 1, 1), "Ash", "Birch", 0, 1)],
    )

    assert_same_rows(
        elo_ratings(matches_df, task_matches=40),
        brute_force.compute_elo_ratings(matches_df.collect()),
    )


def test_strengths_for_large_division_converge_to_reference_optimum(spark):
    merged_matches = [
        match | {"division": "BIG"}
        for seed in (1, 2)
        for match in generate_division_history(f"OAK-{seed}", seed, [2020])
    ]
    matches_df = create_match_df(
        spark, merged_matches + generate_division_history("FIR-1", 3, [2020])
    )

    expected = brute_force.compute_strengths(matches_df.collect())
    assert_same_rows(
        attack_defence_strengths(matches_df, task_matches=40), expected, tolerance=1e-6
    )


def test_iterative_operators_clean_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    matches_df = create_match_df(spark, generate_division_history("OAK-1", 1, [2020]))
    monkeypatch.setattr(scratch, "_shared_folder", lambda session: str(tmp_path))

    elo_ratings(matches_df)
    team_pools(matches_df, finishing_links=0)

    assert len(list(tmp_path.glob("*/*"))) == 2


def test_pairings_of_a_large_division_are_complete(spark):
    names = [f"Team {n}" for n in range(23)]
    teams_df = create_local_dataframe(
        spark,
        [(name, "BIG", name != "Team 3") for name in names]
        + [("Ash", None, True), ("Birch", None, True)],
        "team string, division string, has_away_form boolean",
    )

    expected = [
        ("BIG", home, away, away != "Team 3") for home, away in permutations(names, 2)
    ]
    assert_same_rows(serving.division_pairings(teams_df, teams_per_block=4), expected)
