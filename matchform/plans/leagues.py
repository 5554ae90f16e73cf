"""Queries for standings, team ratings and league summaries."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import scoring, training
from matchform.jobs.tables import match_table
from matchform.models import projections, strengths
from matchform.operators import elo, leagues, pools
from matchform.plans import inputs
from matchform.sources.tables import read_table


def division_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings for completed and in-progress seasons.

    Teams are ranked by points, goal difference and goals scored within a division and season. Matches with an
    unknown result are excluded.
    """
    return leagues.division_standings(
        inputs.matches(spark, data_dir, keep=["division", "season"])
    )


def _matches_and_remaining_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    folders = inputs.prepare_folders(spark, data_dir, keep=projections.LEAGUE_TABLE_KEY)
    training.train_winner(
        training.read_training_set(spark, folders.features), folders.models
    )
    scored_games = scoring.score_remaining_games(
        inputs.read_result_lines(spark, data_dir, keep=projections.LEAGUE_TABLE_KEY),
        *folders
    )
    return match_table(spark, folders.matches).read(), scored_games


def projected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the final standings of in-progress seasons.

    Teams are ranked by current points plus the winner model's expected points from their remaining games.
    """
    return projections.projected_standings(
        *_matches_and_remaining_games(spark, data_dir)
    )


def finishing_place_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing in each position, for all in-progress seasons.

    The remaining games are simulated 10,000 times using the winner model's probabilities.
    """
    return projections.finishing_place_chances(
        *_matches_and_remaining_games(spark, data_dir)
    )


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base rate of each prediction target.

    Result shares and goal rates are rolled up at four grains: season, league, country and all.
    """
    matches = inputs.matches(spark, data_dir, keep=["league", "season"])
    return leagues.league_season_summary(
        matches, read_table(spark, data_dir, "leagues")
    )


def approx_league_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage: exact match counts and approximate distinct counts of teams and pairings.

    Counts are rolled up at three grains: season, league and all.
    """
    return leagues.league_coverage(
        inputs.matches(spark, data_dir, keep=["league", "season"])
    )


def team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (pools) of the match graph. Ratings are only comparable within a pool.

    Returns one row per team, with its pool's label (the lexicographically smallest team name) and size.
    """
    return pools.team_pools(inputs.matches(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating, which, unlike form, accounts for opponent strength.

    Ratings start at 1500 and change by at most 20 points per match. The peak rating is also returned.
    """
    return elo.elo_ratings(inputs.stored_matches(spark, data_dir))


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's attack and defence strength, adjusted for schedule and venue.

    Returns one row per division, season and team. A value above 1 means scoring more (attack) or conceding less
    (defence) than average.
    """
    return strengths.attack_defence_strengths(
        inputs.stored_matches(spark, data_dir, keep=["division", "season"])
    )
