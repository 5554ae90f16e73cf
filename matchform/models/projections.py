"""Projections for seasons in progress: expected final points and finishing place probabilities."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.matches import DRAW_POINTS, LOSS_POINTS, WIN_POINTS
from matchform.models.linear import LinearModel, with_probabilities
from matchform.operators.keyed import null_safe_join
from matchform.operators.leagues import team_records
from matchform.operators.pieces import with_ranks
from matchform.operators.serving import fixture_features
from matchform.operators.sieve import BloomFilter
from matchform.schema import (
    PROBABILITY_COLUMNS,
    PROBABILITY_COLUMN_BY_OUTCOME,
    TEAM_COLUMNS,
)
from matchform.sources.scratch import materialize

LEAGUE_TABLE_KEY = ("division", "season")
# Enough simulated seasons to estimate a probability with a standard error of at most 0.005.
SIMULATIONS = 10_000
_CELLS_PER_TASK = 4_000_000
_RECORD_COLUMNS = ("played", "points", "goals_for", "goals_against")
# Up to this many teams, pairwise comparison is faster than sorting every simulated league table.
_SMALL_TABLE_THRESHOLD = 100


def remaining_games(
    fixtures_df: DataFrame,
    served: DataFrame,
    winner: LinearModel,
    results: Mapping[str, int],
) -> DataFrame:
    """Score each league table's distinct upcoming fixtures, using the frequencies in `results` if form is missing."""
    games_df = fixture_features(
        fixtures_df.select(*LEAGUE_TABLE_KEY, *TEAM_COLUMNS).distinct(), served
    )
    probs = (
        F.coalesce(name, F.lit(results.get(outcome, 0) / sum(results.values()))).alias(
            name
        )
        for outcome, name in PROBABILITY_COLUMN_BY_OUTCOME.items()
    )
    return with_probabilities(games_df, winner.margins()).select(
        *LEAGUE_TABLE_KEY, *TEAM_COLUMNS, "status", *probs
    )


def season_outlook(matches: DataFrame, games_df: DataFrame) -> DataFrame:
    """Return each team's record and projected points, for league tables with stored `remaining_games`."""
    sides_df = games_df.selectExpr(
        "*", "stack(2, home_team, p_home, away_team, p_away) AS (team, p_win)"
    )
    remaining_df = sides_df.groupBy(*LEAGUE_TABLE_KEY, "team").agg(
        F.count("*").alias("n_remaining"),
        F.expr("count_if(status <> 'ok') AS n_unscored"),
        F.sum(WIN_POINTS * F.col("p_win") + DRAW_POINTS * F.col("p_draw")).alias(
            "expected_points"
        ),
    )
    keys_df = materialize(games_df.select(*LEAGUE_TABLE_KEY).distinct())
    records_df = null_safe_join(
        team_records(
            BloomFilter(keys_df, LEAGUE_TABLE_KEY, keys_df.count()).narrow(matches)
        ),
        keys_df,
        LEAGUE_TABLE_KEY,
        "semi",
    )
    outlook_df = (
        records_df.select(*LEAGUE_TABLE_KEY, "team", *_RECORD_COLUMNS)
        .join(remaining_df, [*LEAGUE_TABLE_KEY, "team"], "full")
        .fillna(0)
    )
    return materialize(
        outlook_df.withColumn("projected_points", F.expr("points + expected_points"))
    )


def projected_standings(matches: DataFrame, games_df: DataFrame) -> DataFrame:
    """Rank the `season_outlook` by projected points, then by current goal difference and goals scored."""
    sort_key = F.expr(
        "struct(division, season, 0 - projected_points, goals_against - goals_for, -goals_for)"
    )
    ranked_df = with_ranks(
        season_outlook(matches, games_df),
        sort_key,
        {"projected_place": LEAGUE_TABLE_KEY},
    )
    return ranked_df.withColumn("projected_place", F.col("projected_place").cast("int"))


def finishing_place_chances(
    matches: DataFrame,
    games_df: DataFrame,
    n_simulations: int = SIMULATIONS,
    cells_per_task: int = _CELLS_PER_TASK,
) -> DataFrame:
    """Estimate each team's probability of finishing in each place by Monte Carlo simulation, including zeros.

    A large league table's simulations are split into shards so that each fits in a task's memory. The random
    generator is seeded by league table and shard, so a retried task produces the same counts.
    """
    teams = season_outlook(matches, games_df)
    with_size_df = null_safe_join(
        teams,
        teams.groupBy(*LEAGUE_TABLE_KEY).agg(F.count("*").alias("n_teams")),
        LEAGUE_TABLE_KEY,
    )
    home_games_df = games_df.groupBy(
        *LEAGUE_TABLE_KEY, F.col("home_team").alias("team")
    ).agg(
        F.sort_array(F.collect_list(F.struct("away_team", *PROBABILITY_COLUMNS))).alias(
            "hosted"
        )
    )
    n_shards = (
        f"least(ceil(n_teams * {n_simulations} / {cells_per_task}), {n_simulations})"
    )
    shards_df = null_safe_join(
        with_size_df, home_games_df, (*LEAGUE_TABLE_KEY, "team")
    ).selectExpr(
        *LEAGUE_TABLE_KEY,
        "team",
        *_RECORD_COLUMNS,
        "hosted",
        f"{n_shards} AS n_shares",
        f"explode(sequence(0, {n_shards} - 1)) AS share",
    )
    seeded_df = shards_df.withColumn("seed", F.xxhash64(*LEAGUE_TABLE_KEY, "share"))
    runs_df = seeded_df.withColumn(
        "n_runs", F.expr(f"({n_simulations} + share) DIV n_shares")
    )
    output_schema = "division string, season string, team string, place int, n long"
    counts_df = runs_df.groupBy(*LEAGUE_TABLE_KEY, "share").applyInArrow(
        _simulate_seasons, output_schema
    )
    zero_counts_df = with_size_df.selectExpr(
        *LEAGUE_TABLE_KEY,
        "team",
        "explode(sequence(1, int(n_teams))) AS place",
        "0L AS n",
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy(*LEAGUE_TABLE_KEY, "team", "place")
        .agg((F.sum("n") / n_simulations).alias("chance"))
    )


def _simulate_seasons(teams: pa.Table) -> pa.Table:
    """Run one shard of a league table's simulations and count how often each team finishes in each place."""
    teams = teams.sort_by("team")
    n_runs = teams["n_runs"][0].as_py()
    rng = np.random.default_rng(abs(teams["seed"][0].as_py()))
    points, scored, conceded = (teams[name].to_numpy() for name in _RECORD_COLUMNS[1:])
    home_games = teams["hosted"].combine_chunks()
    away_teams, *probs = home_games.flatten().flatten()
    pairs = np.column_stack(
        [home_games.value_parent_indices(), pc.index_in(away_teams, teams["team"])]
    )
    total_points = np.tile(points[:, None].astype(np.int32), n_runs)
    draw_increment = np.int8(DRAW_POINTS - LOSS_POINTS)
    win_increment = np.int8(WIN_POINTS - DRAW_POINTS)
    for (home, away), (win_cutoff, draw_cutoff, total_prob) in zip(
        pairs, np.cumsum(np.column_stack(probs), axis=1)
    ):
        samples = rng.random(n_runs) * total_prob
        home_won = samples < win_cutoff
        home_unbeaten = samples < draw_cutoff
        total_points[home] += (
            LOSS_POINTS + draw_increment * home_unbeaten + win_increment * home_won
        )
        total_points[away] += (
            LOSS_POINTS + draw_increment * ~home_won + win_increment * ~home_unbeaten
        )

    _, tie_break = np.unique(
        np.column_stack([scored - conceded, scored]), axis=0, return_inverse=True
    )
    min_dtype = np.min_scalar_type(-(int(total_points.max()) + 2) * len(teams))
    flat_idx, counts = _count_places(
        total_points.astype(min_dtype) * len(teams)
        + tie_break[:, None].astype(min_dtype)
    )
    key_cols = {
        name: teams[name].take(flat_idx // len(teams))
        for name in (*LEAGUE_TABLE_KEY, "team")
    }
    return pa.table(
        {**key_cols, "place": (flat_idx % len(teams) + 1).astype(np.int32), "n": counts}
    )


def _count_places(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank a team-by-run score matrix and return the observed indices ``team * n_teams + n_ahead`` with counts."""
    n_teams = len(scores)
    if n_teams <= _SMALL_TABLE_THRESHOLD:
        ranks = (
            (scores > team_scores).view(np.uint8).sum(axis=0, dtype=np.uint8)
            for team_scores in scores
        )
        counts = np.concatenate(
            [np.bincount(n_ahead, minlength=n_teams) for n_ahead in ranks]
        )
        return np.flatnonzero(counts), counts[counts > 0]
    order = np.argsort(-scores.T, axis=1)
    is_new_rank = (
        np.diff(np.take_along_axis(scores.T, order, axis=1), axis=1, prepend=-1) != 0
    )
    places = np.maximum.accumulate(is_new_rank * np.arange(n_teams), axis=1)
    return np.unique(order * n_teams + places, return_counts=True)
