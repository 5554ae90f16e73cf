"""Standings and base rates by division, league and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.matches import (
    DRAW_POINTS,
    LOSS_POINTS,
    WIN_POINTS,
    both_scored,
    has_known_result,
    has_distinct_teams,
    went_over,
)
from matchform.operators.form import team_matches
from matchform.operators.keyed import null_safe_join
from matchform.operators.pieces import with_ranks
from matchform.schema import TEAM_COLUMNS
from matchform.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def team_records(matches: DataFrame) -> DataFrame:
    """Aggregate each team's results, goals and points per division and season, excluding unknown results."""
    points_by_result = {"won": WIN_POINTS, "drawn": DRAW_POINTS, "lost": LOSS_POINTS}
    return (
        team_matches(matches)
        .dropna(subset=["division", "season", "points"])
        .groupBy("division", "season", "team")
        .agg(
            F.count("*").alias("played"),
            *(
                F.count_if(F.col("points") == points).alias(name)
                for name, points in points_by_result.items()
            ),
            F.sum("gf").alias("goals_for"),
            F.sum("ga").alias("goals_against"),
            F.sum("points").alias("points"),
        )
    )


def division_standings(matches: DataFrame) -> DataFrame:
    """Return the league table for each division and season. Teams tied on points and goals share a rank."""
    records = materialize(team_records(matches))
    sort_key = F.expr(
        "struct(division, season, -points, goals_against - goals_for, -goals_for)"
    )
    ranked = with_ranks(records, sort_key, {"place": ("division", "season")})
    return ranked.select(
        *records.columns[:3], F.col("place").cast("int"), *records.columns[3:]
    )


def _grain(*levels: str) -> Column:
    """Return the finest rollup level that a row is grouped by, or ``all`` for the grand total."""
    grouped_levels = (
        F.when(F.grouping(level) == 0, level) for level in reversed(levels)
    )
    return F.coalesce(*grouped_levels, F.lit("all")).alias("grain")


def league_season_summary(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute base rates of all prediction targets by season, league and country, and overall.

    Matches are pre-aggregated per league and season, so the join and the rollup process only those totals.
    """
    totals = matches.groupBy("league", "season").agg(
        F.count("*").alias("matches"),
        F.count_if(has_known_result()).alias("decided"),
        F.expr("count_if(ftr = 'H') AS home_wins"),
        F.expr("count_if(ftr = 'D') AS draws"),
        F.expr("count_if(ftr = 'A') AS away_wins"),
        F.sum("fthg").alias("home_goals"),
        F.sum("ftag").alias("away_goals"),
        F.count_if(went_over()).alias("overs"),
        F.count_if(both_scored()).alias("both_scored"),
    )
    ratios = {
        "home_rate": ("home_wins", "decided"),
        "draw_rate": ("draws", "decided"),
        "away_rate": ("away_wins", "decided"),
        "avg_home_goals": ("home_goals", "matches"),
        "avg_away_goals": ("away_goals", "matches"),
        "over_rate": ("overs", "matches"),
        "btts_rate": ("both_scored", "matches"),
    }
    levels = ("country", "league", "season")
    return (
        null_safe_join(totals, leagues.select("league", "country"), ["league"])
        .rollup(*levels)
        .agg(
            _grain(*levels),
            F.sum("matches").alias("n_matches"),
            *(
                F.try_divide(F.sum(numer), F.sum(denom)).alias(name)
                for name, (numer, denom) in ratios.items()
            ),
        )
        .select("grain", *levels, "n_matches", *ratios)
    )


def league_coverage(matches: DataFrame) -> DataFrame:
    """Estimate distinct teams and pairings by season and league, and overall, using HyperLogLog sketches."""

    def sketch_if(condition: Column, *key_cols: Column | str) -> Column:
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(*key_cols)), _SKETCH_BITS)

    levels = ("league", "season")
    sketches = matches.groupBy(*levels).agg(
        F.count("*").alias("matches"),
        F.hll_union(
            *(
                sketch_if(F.col(team_col).isNotNull(), team_col)
                for team_col in TEAM_COLUMNS
            )
        ).alias("teams"),
        sketch_if(
            has_distinct_teams(), F.least(*TEAM_COLUMNS), F.greatest(*TEAM_COLUMNS)
        ).alias("pairings"),
    )
    return (
        sketches.rollup(*levels)
        .agg(
            _grain(*levels),
            F.sum("matches").alias("n_matches"),
            F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("n_teams"),
            F.hll_sketch_estimate(F.hll_union_agg("pairings")).alias("n_pairings"),
        )
        .select("grain", *levels, "n_matches", "n_teams", "n_pairings")
    )
