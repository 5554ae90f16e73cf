"""Validate external forecasts, derive their predictions and evaluate them against results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import metrics, poisson
from matchform.functions.dates import to_utc_date
from matchform.functions.decisions import (
    expected_total_goals,
    predicted_over,
    predicted_result,
    max_outcome_probability,
)
from matchform.functions.matches import (
    has_known_result,
    has_distinct_teams,
    total_goals,
    went_over,
)
from matchform.operators.keyed import (
    null_safe_join,
    get_latest_per_key,
    filter_to_date_range,
)
from matchform.schema import (
    GOAL_LINE,
    MATCH_KEY,
    PROBABILITY_COLUMNS,
    PROBABILITY_COLUMN_BY_OUTCOME,
)

MAX_EXPECTED_GOALS = 20
CALIBRATION_BINS = 10
FORECAST_KEY = ("forecaster", *MATCH_KEY)


def _rejection_reason() -> Column:
    """Return a forecast's rejection reason, or null if valid. NaN exceeds every number, so it fails the range checks."""

    def all_in_range(columns: Sequence[str], upper_bound: int) -> Column:
        return F.expr(
            " AND ".join(
                f"({name} BETWEEN 0 AND {upper_bound}) IS TRUE" for name in columns
            )
        )

    return (
        F.when(F.col("match_date").isNull(), "bad_date")
        .when(~has_distinct_teams(), "bad_teams")
        .when(~all_in_range(PROBABILITY_COLUMNS, 1), "bad_probabilities")
        .when(
            ~all_in_range(("exp_home", "exp_away"), MAX_EXPECTED_GOALS),
            "bad_expected_goals",
        )
    )


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a valid match key and in-range values. Values are not normalized."""
    return forecasts.filter(_rejection_reason().isNull())


def filter_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts that fail validation, with a ``reason`` column."""
    return forecasts.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def filter_pre_match_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the valid forecasts issued before the match date in UTC, which prevents leakage from the match."""
    return filter_valid_forecasts(forecasts).filter(
        to_utc_date(F.col("issued_at")) < F.col("match_date")
    )


def forecast_order() -> Column:
    """Return the sort key whose maximum identifies a forecaster's latest forecast for a match."""
    return F.struct("issued_at", "forecast_id")


def hit_columns() -> dict[str, Column]:
    """Return flags for correct result and over/under predictions. Requires both forecast and score columns."""
    return {
        "result_hit": predicted_result() == F.col("ftr"),
        "over_hit": predicted_over() == went_over(),
    }


def settle(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each forecaster's latest pre-match forecast to its result, marking it ``settled``, or ``open`` if none."""
    pre_match = filter_pre_match_forecasts(forecasts)
    latest = get_latest_per_key(pre_match, FORECAST_KEY, forecast_order())
    results = filter_to_date_range(matches, pre_match, "match_date").filter(
        has_known_result()
    )
    return null_safe_join(latest, results, MATCH_KEY).withColumns(
        {
            "status": F.when(F.col("ftr").isNotNull(), "settled").otherwise("open"),
            "total_goals": total_goals(),
            **hit_columns(),
            "goals_error": F.abs(total_goals() - expected_total_goals()),
        }
    )


def with_goal_markets(
    df: DataFrame, goal_lines: Sequence[float] = (1.5, 2.5, 3.5)
) -> DataFrame:
    """Add probabilities for each goal line, both teams scoring and the most likely score, based on expected goals.

    ``calls_differ`` flags totals just above the line, where over is predicted although its probability is below 50%.
    """
    home = F.col("exp_home")
    away = F.col("exp_away")
    total = expected_total_goals()
    likely_home = poisson.most_likely_goals(home)
    likely_away = poisson.most_likely_goals(away)
    return df.withColumns(
        {
            **{
                f"p_over_{line}".replace(".", "_"): poisson.over_line_probability(
                    line, total
                )
                for line in goal_lines
            },
            "p_btts": poisson.both_score_probability(home, away),
            "likely_home": likely_home,
            "likely_away": likely_away,
            "p_likely_score": poisson.goal_count_probability(likely_home, home)
            * poisson.goal_count_probability(likely_away, away),
            "calls_differ": predicted_over()
            != (poisson.over_line_probability(GOAL_LINE, total) > 0.5),
        }
    )


def scorecard(settled: DataFrame) -> DataFrame:
    """Compute evaluation metrics for each forecaster over its settled forecasts."""
    actual = F.col("ftr")
    predictions = settled.withColumn("predicted_result", predicted_result())
    return predictions.groupBy("forecaster").agg(
        F.count("*").alias("n"),
        metrics.fraction_true(F.col("result_hit")).alias("accuracy"),
        metrics.macro_f1(actual, F.col("predicted_result")).alias("macro_f1"),
        metrics.log_loss(actual).alias("log_loss"),
        metrics.brier_score(actual).alias("brier"),
        F.avg("goals_error").alias("mae"),
        metrics.fraction_true(F.col("over_hit")).alias("over_accuracy"),
    )


def calibration(settled: DataFrame) -> DataFrame:
    """Compute the observed frequency per forecaster, outcome and equal-width bin of predicted probability."""
    probabilities = settled.withColumnsRenamed(
        {column: code for code, column in PROBABILITY_COLUMN_BY_OUTCOME.items()}
    ).unpivot(
        ["forecaster", "ftr"],
        list(PROBABILITY_COLUMN_BY_OUTCOME),
        "outcome",
        "probability",
    )
    bin_no = F.least(
        F.floor(F.col("probability") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    )
    return (
        probabilities.groupBy(
            "forecaster", "outcome", bin_no.cast("int").alias("bin_no")
        )
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(ftr = outcome) AS n_true"),
            F.avg("probability").alias("mean_probability"),
        )
        .withColumn("observed_rate", F.expr("n_true / n"))
    )


def threshold_sweep(settled: DataFrame, min_threshold_pct: int = 33) -> DataFrame:
    """Compute each forecaster's coverage and accuracy for forecasts at or above each confidence threshold.

    Forecasts are pre-aggregated by confidence, floored to a whole percentage, so the sweep itself runs over at
    most 101 counts per forecaster.
    """
    # Multiplying by 100 can introduce floating-point error, so round to the nearest integer and check by dividing.
    rounded_pct = F.rint(max_outcome_probability() * 100).cast("int")
    floored_pct = rounded_pct - (max_outcome_probability() < rounded_pct / 100).cast(
        "int"
    )
    counts = settled.groupBy("forecaster", floored_pct.alias("pct")).agg(
        F.count("*").alias("n"), F.count_if("result_hit").alias("hits")
    )

    def sum_at_or_above(field: str, min_pct: str) -> str:
        return f"aggregate(counts, 0L, (so_far, c) -> so_far + if(c.pct >= {min_pct}, c.{field}, 0))"

    return (
        counts.groupBy("forecaster")
        .agg(F.collect_list(F.struct("pct", "n", "hits")).alias("counts"))
        .selectExpr(
            "*", f"explode(sequence({min_threshold_pct}, 100)) AS threshold_pct"
        )
        .selectExpr(
            "forecaster",
            "threshold_pct",
            f"{sum_at_or_above('n', 'threshold_pct')} AS n_picked",
            f"{sum_at_or_above('hits', 'threshold_pct')} AS n_hit",
            f"{sum_at_or_above('n', '0')} AS n_settled",
        )
        .selectExpr(
            "*",
            "n_picked / n_settled AS coverage",
            "try_divide(n_hit, n_picked) AS accuracy",
        )
        .drop("n_settled")
    )


def goal_error_quantiles(
    settled: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of each forecaster's total-goals error, with a relative rank error of 0.001."""
    quantiles = F.percentile_approx(
        "goals_error", [pct / 100 for pct in percentiles], 1_000
    )
    return (
        settled.groupBy("forecaster")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("errors"),
        )
        .select("forecaster", "n", F.explode("errors").alias("pct", "goals_error"))
        .select("forecaster", "pct", "n", "goals_error")
    )
