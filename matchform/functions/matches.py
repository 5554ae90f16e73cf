"""Predicates and derived columns for match rows, using the column names in `matchform.schema`."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.schema import GOAL_LINE, MAX_GOALS, OUTCOMES, SPLIT_DATE

# League points for a win, a draw and a loss.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0


def match_sort_key() -> Column:
    """Return a struct that sorts matches by date, home team and away team, with null teams last."""
    return F.expr(
        "struct(match_date, home_team IS NULL AS no_host, home_team, away_team IS NULL AS no_visitor, away_team)"
    )


def is_played() -> Column:
    """Return whether both goal counts and the result code are non-null."""
    return F.expr("fthg IS NOT NULL AND ftag IS NOT NULL AND ftr IS NOT NULL")


def has_plausible_goals() -> Column:
    """Return whether both goal counts are within the accepted range."""
    return F.expr(f"fthg BETWEEN 0 AND {MAX_GOALS} AND ftag BETWEEN 0 AND {MAX_GOALS}")


def has_distinct_teams() -> Column:
    """Return whether the home and away teams are non-null and different. The result is never null."""
    return F.expr(
        "home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team"
    )


def has_known_result() -> Column:
    """Return whether the result code is exactly H, D or A."""
    return F.col("ftr").isin(*OUTCOMES)


def is_training_row(split_date: date = SPLIT_DATE) -> Column:
    """Return whether the match was played before `split_date`. The split date itself is held out."""
    return F.expr(f"match_date < DATE '{split_date.isoformat()}'")


def split_name(split_date: date = SPLIT_DATE) -> Column:
    """Return the row's dataset split: ``train`` or ``test``."""
    return F.when(is_training_row(split_date), "train").otherwise("test")


def points(is_home: Column) -> Column:
    """Return a team's league points based on the result code, not the score. Return null for an unknown code."""
    result_code = F.col("ftr")
    return (
        F.when(result_code == "D", DRAW_POINTS)
        .when(result_code == F.when(is_home, "H").otherwise("A"), WIN_POINTS)
        .when(has_known_result(), LOSS_POINTS)
    )


def result_from_score() -> Column:
    """Derive the result code from the full-time score."""
    return F.expr(
        "CASE WHEN fthg > ftag THEN 'H' WHEN fthg < ftag THEN 'A' ELSE 'D' END"
    )


def total_goals() -> Column:
    """Return the sum of home and away goals."""
    return F.expr("fthg + ftag")


def went_over(line: float = GOAL_LINE) -> Column:
    """Return whether the goal total exceeds the goal line."""
    return total_goals() > line


def both_scored() -> Column:
    """Return whether both teams scored."""
    return F.expr("fthg > 0 AND ftag > 0")
