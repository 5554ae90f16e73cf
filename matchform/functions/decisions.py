"""Decision rules that derive recommendations, markets and report labels from probabilities and expected goals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.schema import GOAL_LINE, PROBABILITY_COLUMNS

# Each tier is (minimum probability of the most likely outcome, label, marker).
CONFIDENCE_TIERS = (
    (0.55, "HIGH CONFIDENCE", "green"),
    (0.42, "MODERATE CONFIDENCE", "yellow"),
    (0.0, "LOW CONFIDENCE / UNPREDICTABLE", "red"),
)
# Names of the markets that don't depend on a team.
DRAW_MARKET = "Draw / Double Chance"
OVER_MARKET = f"Over {GOAL_LINE} Goals"
UNDER_MARKET = f"Under {GOAL_LINE} Goals"

RECOMMENDATION_COLUMNS = (
    "predicted_result",
    "predicted_over",
    "confidence",
    "confidence_marker",
    "primary_market",
    "secondary_market",
    "narrative",
)


def max_outcome_probability() -> Column:
    """Return the highest of the three outcome probabilities."""
    return F.greatest(*PROBABILITY_COLUMNS)


def expected_total_goals() -> Column:
    """Return the sum of home and away expected goals."""
    return F.expr("exp_home + exp_away")


def predicted_result() -> Column:
    """Return the most likely result code, breaking ties in the order A, D, H."""
    return F.expr(
        "CASE WHEN p_away >= p_draw AND p_away >= p_home THEN 'A'"
        " WHEN p_draw >= p_home THEN 'D' WHEN p_draw < p_home THEN 'H' END"
    )


def predicted_over() -> Column:
    """Return whether the expected goal total (a mean, not a probability) exceeds the goal line."""
    return expected_total_goals() > GOAL_LINE


def build_recommendation_columns() -> dict[str, Column]:
    """Build the expressions for `RECOMMENDATION_COLUMNS`. All are null for a row without model outputs.

    A predicted draw always recommends the under market, regardless of ``predicted_over``.
    """
    result = predicted_result()
    is_over = predicted_over()
    max_prob = max_outcome_probability()
    is_draw = result == "D"
    winner = F.when(result == "H", F.col("home_team")).when(
        result == "A", F.col("away_team")
    )
    win_narrative = F.concat(
        winner,
        F.when(result == "H", " should win at home").otherwise(
            " should win on the road"
        ),
        F.when(is_over, ", with plenty of goals.").otherwise(
            ", though goals look scarce."
        ),
    )
    return {
        "predicted_result": result,
        "predicted_over": is_over,
        "confidence": F.coalesce(
            *(
                F.when(max_prob >= threshold, label)
                for threshold, label, _ in CONFIDENCE_TIERS
            )
        ),
        "confidence_marker": F.coalesce(
            *(
                F.when(max_prob >= threshold, marker)
                for threshold, _, marker in CONFIDENCE_TIERS
            )
        ),
        "primary_market": F.when(is_draw, DRAW_MARKET).otherwise(
            F.concat(winner, F.lit(" Win"))
        ),
        "secondary_market": F.when(is_draw | ~is_over, UNDER_MARKET).when(
            is_over, OVER_MARKET
        ),
        "narrative": F.when(
            is_draw, "Little separates the sides, so a draw is likeliest."
        ).otherwise(win_narrative),
    }


def format_decimal(number: Column, decimals: int) -> Column:
    """Format a non-negative number independently of locale, rounding its exact binary value half to even."""
    return F.format_number(F.abs(number), decimals)


def format_percent(probability: Column, decimals: int) -> Column:
    """Format a probability as a percentage, with the same rounding as `format_decimal`."""
    return F.concat(format_decimal(probability * 100, decimals), F.lit("%"))


def build_report_labels(percent_decimals: int = 1) -> dict[str, Column]:
    """Build the display labels for a match report. The input must include `RECOMMENDATION_COLUMNS`."""
    is_over = F.col("predicted_over")
    return {
        "verdict": F.concat("predicted_result", F.lit(" ("), "confidence", F.lit(")")),
        "scoreline": F.concat(
            format_decimal(F.col("exp_home"), 1),
            F.lit(" - "),
            format_decimal(F.col("exp_away"), 1),
        ),
        "home_goals_text": format_decimal(F.col("exp_home"), 2),
        "away_goals_text": format_decimal(F.col("exp_away"), 2),
        "total_text": format_decimal(expected_total_goals(), 2),
        "goals_call": F.when(is_over, f"OVER {GOAL_LINE}").when(
            ~is_over, f"UNDER {GOAL_LINE}"
        ),
        "home_pct": format_percent(F.col("p_home"), percent_decimals),
        "draw_pct": format_percent(F.col("p_draw"), percent_decimals),
        "away_pct": format_percent(F.col("p_away"), percent_decimals),
    }
