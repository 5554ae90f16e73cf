"""Head-to-head and league-level pre-match features. Like form, they use only earlier matches to avoid leakage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.matches import (
    has_distinct_teams,
    points,
    total_goals,
    went_over,
)
from matchform.operators.keyed import null_safe_join
from matchform.schema import FORM_LENGTH, MATCH_KEY, TEAM_COLUMNS


def head_to_head(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Add the home team's record over its previous `length` meetings with the away team, at either venue.

    A team pair has at most two matches per day, so its window partition is bounded by the number of dates.
    """
    pair_window = Window.partitionBy(
        F.least(*TEAM_COLUMNS), F.greatest(*TEAM_COLUMNS)
    ).orderBy(*MATCH_KEY)
    lookback = pair_window.rowsBetween(-length, -1)
    first_is_home = F.col("home_team") < F.col("away_team")

    def sum_for_home_team(home_value: Column, away_value: Column) -> Column:
        first_team_sum = F.sum(
            F.when(first_is_home, home_value).otherwise(away_value)
        ).over(lookback)
        second_team_sum = F.sum(
            F.when(first_is_home, away_value).otherwise(home_value)
        ).over(lookback)
        return (
            F.when(first_is_home, first_team_sum).otherwise(second_team_sum).cast("int")
        )

    home_points = points(F.lit(True))
    away_points = points(F.lit(False))
    n_meetings = F.count("*").over(lookback)
    return matches.filter(has_distinct_teams()).withColumns(
        {
            "n_meetings": n_meetings.cast("int"),
            "h2h_points": F.when(
                F.count(home_points).over(lookback) == n_meetings,
                sum_for_home_team(home_points, away_points),
            ),
            "h2h_goals_for": sum_for_home_team(F.col("fthg"), F.col("ftag")),
            "h2h_goals_against": sum_for_home_team(F.col("ftag"), F.col("fthg")),
            "days_since_meeting": F.datediff(
                "match_date", F.lag("match_date").over(pair_window)
            ),
        }
    )


def league_scoring_trend(matches: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Add the league's scoring rates and home advantage over the `lookback_days` before each match.

    The window runs over daily totals, so its size doesn't depend on how many matches a league has.
    """
    league_matches = matches.filter("league IS NOT NULL")
    daily_totals = league_matches.groupBy("league", "match_date").agg(
        F.count("*").alias("matches"),
        F.sum(total_goals()).alias("goals"),
        F.count_if(went_over()).alias("overs"),
        F.expr("sum(fthg - ftag) AS edge"),
    )
    lookback = (
        Window.partitionBy("league")
        .orderBy(F.unix_date("match_date"))
        .rangeBetween(-lookback_days, -1)
    )
    n_past = F.sum("matches").over(lookback)
    trend = daily_totals.select(
        "league",
        "match_date",
        F.coalesce(n_past, F.lit(0)).alias("n_past"),
        (F.sum("goals").over(lookback) / n_past).alias("avg_total_goals"),
        (F.sum("overs").over(lookback) / n_past).alias("over_rate"),
        (F.sum("edge").over(lookback) / n_past).alias("home_goal_edge"),
    )
    return null_safe_join(league_matches, trend, ("league", "match_date"))
