"""Distributed Elo ratings, identical to processing all matches sequentially.

A match needs both teams' latest ratings, so the work is sequential within a pool (a connected component of teams)
and independent across pools. A pool too large for one task is split into periods that are rated in order. Within a
short period it decomposes into smaller pools, typically its divisions, which run in parallel. Only teams with
remaining matches are carried from one period to the next.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.matches import (
    has_known_result,
    has_distinct_teams,
    match_sort_key,
)
from matchform.operators.keyed import null_safe_join
from matchform.operators.pieces import with_ranks
from matchform.operators.pools import connected_components
from matchform.schema import MATCH_KEY, TEAM_COLUMNS
from matchform.sources.scratch import Steps, materialize
from matchform.sources.tables import create_local_dataframe

# Elo parameters: the initial rating, the maximum change per match, and the rating difference for 10-to-1 odds.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0
HOME_SCORE_BY_RESULT = {"H": 1.0, "D": 0.5, "A": 0.0}

MAX_MATCHES_PER_TASK = 2_000_000
_N_PERIODS = 4
_MATCHES_PER_BUCKET = 50_000
_RATINGS_SCHEMA = "team string, n_matches bigint, rating double, peak_rating double"


def elo_ratings(
    matches: DataFrame, task_matches: int = MAX_MATCHES_PER_TASK
) -> DataFrame:
    """Compute each team's rated match count, final rating and peak post-match rating."""
    valid_matches = matches.filter(has_distinct_teams() & has_known_result()).select(
        *MATCH_KEY, "ftr"
    )
    with Steps() as steps:
        return materialize(
            _update_ratings(
                steps,
                create_local_dataframe(matches.sparkSession, [], _RATINGS_SCHEMA),
                valid_matches,
                task_matches,
            )
        )


def _update_ratings(
    steps: Steps, starts: DataFrame, matches: DataFrame, task_matches: int
) -> DataFrame:
    """Return updated ratings for the teams in `matches`, given the starting ratings in `starts`."""
    pools = connected_components(matches.select(*TEAM_COLUMNS), keep=steps.keep).toDF(
        "home_team", "pool"
    )
    pool_matches = steps.keep(
        null_safe_join(matches, pools, ["home_team"]).withColumn(
            "pool", F.xxhash64("pool")
        )
    )
    pool_sizes = steps.keep(
        pool_matches.groupBy("pool")
        .count()
        .withColumn("is_large", F.col("count") > task_matches)
    )
    n_matches, n_large_pool_matches = pool_sizes.selectExpr(
        "ifnull(sum(count), 0)", "sum(if(is_large, count, 0))"
    ).first()
    small_pools, large_pools = (
        null_safe_join(pool_matches, pool_sizes.filter("is_large"), ["pool"], how)
        for how in ("anti", "semi")
    )
    final_ratings = [_rate_pools(starts, small_pools, n_matches)]
    if n_large_pool_matches:
        final_ratings += _rate_periods(
            steps, starts, steps.keep(large_pools), n_large_pool_matches, task_matches
        )
    return reduce(DataFrame.union, final_ratings)


def _rate_periods(
    steps: Steps,
    active_ratings: DataFrame,
    pool_matches: DataFrame,
    n_matches: int,
    task_matches: int,
) -> list[DataFrame]:
    """Rate large pools by period, returning for each period the final ratings of teams whose last match is in it."""
    ranked = steps.keep(with_ranks(pool_matches, match_sort_key(), {"match_no": ()}))
    last_matches = steps.keep(
        _explode_teams(ranked, "match_no")
        .groupBy("team")
        .agg(F.max("match_no").alias("last_no"))
    )
    period_size = max(task_matches, -(-n_matches // _N_PERIODS))
    final_ratings = []
    for end in range(period_size, n_matches + period_size, period_size):
        period_matches = ranked.filter(
            F.col("match_no").between(end - period_size + 1, end)
        ).drop("match_no")
        with Steps() as period_steps:
            if period_size > task_matches:
                updated = _update_ratings(
                    period_steps,
                    active_ratings,
                    period_matches.drop("pool"),
                    task_matches,
                )
            else:
                updated = _rate_pools(active_ratings, period_matches, period_size)
            unchanged = active_ratings.join(
                _explode_teams(period_matches).distinct(), "team", "anti"
            )
            ratings = steps.keep(updated.union(unchanged).join(last_matches, "team"))
        final_ratings.append(ratings.filter(F.col("last_no") <= end).drop("last_no"))
        active_ratings = ratings.filter(F.col("last_no") > end).drop("last_no")
    return final_ratings


def _explode_teams(matches: DataFrame, *extra_columns: str) -> DataFrame:
    return matches.select(
        F.explode(F.array(*TEAM_COLUMNS)).alias("team"), *extra_columns
    )


def _rate_pools(
    starts: DataFrame, pool_matches: DataFrame, n_matches: int
) -> DataFrame:
    """Rate pools that each fit in one task. Small pools are hashed into buckets and processed together."""
    bucketed = pool_matches.withColumn(
        "pool", F.pmod("pool", F.lit(n_matches // _MATCHES_PER_BUCKET + 1))
    )
    initial_ratings = starts.join(
        _explode_teams(bucketed, "pool").toDF("team", "bucket").distinct(), "team"
    )
    return (
        bucketed.groupBy("pool")
        .cogroup(initial_ratings.groupBy("bucket"))
        .applyInArrow(_rate_bucket, _RATINGS_SCHEMA)
    )


def _find_batch_boundaries(pairs: np.ndarray) -> list[int]:
    """Return the indices that split ordered matches into batches in which no team plays twice."""
    sort_indices = np.argsort(pairs, axis=None, kind="stable")
    previous_match = np.full(pairs.size, -1)
    previous_match[sort_indices[1:]] = np.where(
        np.diff(pairs.ravel()[sort_indices]) == 0, sort_indices[:-1] // 2, -1
    )
    latest_dependency = np.maximum.accumulate(previous_match.reshape(-1, 2).max(axis=1))
    batch_starts = [0]
    while (start := int(np.searchsorted(latest_dependency, batch_starts[-1]))) < len(
        pairs
    ):
        batch_starts.append(start)
    return batch_starts[1:]


def _rate_bucket(matches: pa.Table, starts: pa.Table) -> pa.Table:
    """Rate one bucket using dictionary-encoded teams, vectorizing over batches of matches that share no team."""
    matches = matches.sort_by([(name, "ascending") for name in MATCH_KEY])
    teams = pa.concat_arrays(
        [matches[name].combine_chunks() for name in TEAM_COLUMNS]
    ).dictionary_encode()
    pairs = teams.indices.to_numpy().reshape(2, -1).T
    outcomes = np.array([*HOME_SCORE_BY_RESULT.values()])[
        pc.index_in(matches["ftr"], pa.array([*HOME_SCORE_BY_RESULT])).to_numpy()
    ]

    counts = np.bincount(pairs.ravel())
    ratings = np.full(len(counts), INITIAL_RATING)
    peaks = np.full(len(counts), -np.inf)
    rated_indices = pc.index_in(starts["team"], teams.dictionary).to_numpy()
    counts[rated_indices] += starts["n_matches"].to_numpy()
    ratings[rated_indices], peaks[rated_indices] = (
        starts["rating"].to_numpy(),
        starts["peak_rating"].to_numpy(),
    )

    boundaries = _find_batch_boundaries(pairs)
    for batch, batch_outcomes in zip(
        np.split(pairs, boundaries), np.split(outcomes, boundaries)
    ):
        home_ratings, away_ratings = ratings[batch].T
        delta = K_FACTOR * (
            batch_outcomes
            - 1 / (1 + 10 ** ((away_ratings - home_ratings) / RATING_SCALE))
        )
        ratings[batch] += delta[:, None] * (1, -1)
        peaks[batch] = np.maximum(peaks[batch], ratings[batch])
    return pa.table(
        {
            "team": teams.dictionary,
            "n_matches": counts,
            "rating": ratings,
            "peak_rating": peaks,
        }
    )
