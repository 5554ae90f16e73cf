"""Queries over ``outside_forecasts``, the predictions published by external forecasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.decisions import (
    RECOMMENDATION_COLUMNS,
    build_recommendation_columns,
    build_report_labels,
)
from matchform.jobs.scoring import recommend_forecasts
from matchform.operators import forecasts
from matchform.plans import inputs
from matchform.sources.scratch import new_scratch_path
from matchform.sources.tables import read_table


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outside_forecasts")


def _settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.settle(
        _read_forecasts(spark, data_dir), inputs.matches(spark, data_dir)
    ).filter("ftr IS NOT NULL")


def forecast_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the recommendation rules to external forecasts.

    Returns one row per valid forecast, including revisions. Invalid forecasts are stored with a rejection reason.
    """
    recommendations_df = recommend_forecasts(
        _read_forecasts(spark, data_dir), new_scratch_path(spark, "rejects")
    )
    return recommendations_df.select("forecast_id", *RECOMMENDATION_COLUMNS)


def forecast_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid forecast as locale-independent display labels."""
    labels = {
        "date_text": F.date_format("match_date", "yyyy-MM-dd"),
        **build_report_labels(),
    }
    recommendations_df = forecasts.filter_valid_forecasts(
        _read_forecasts(spark, data_dir)
    ).withColumns(build_recommendation_columns())
    return (
        recommendations_df.withColumns(labels)
        .select("forecast_id", *labels)
        .drop("home_goals_text", "away_goals_text")
    )


def goal_market_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goal market probabilities, treating each forecast's expected goals as Poisson means.

    Covers three over/under lines, both teams to score and the most likely score. ``calls_differ`` flags an
    over 2.5 prediction whose probability does not exceed 50%.
    """
    expected_goals_df = forecasts.filter_valid_forecasts(
        _read_forecasts(spark, data_dir)
    ).select("forecast_id", "exp_home", "exp_away")
    return forecasts.with_goal_markets(expected_goals_df).drop("exp_home", "exp_away")


def settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle forecasts against actual match results.

    Uses each forecaster's latest valid forecast issued before the match date. It is settled once the match has a
    known result, and open until then.
    """
    return forecasts.settle(
        _read_forecasts(spark, data_dir),
        inputs.matches(spark, data_dir, keep=["league"]),
    ).select(
        "forecast_id",
        "forecaster",
        "status",
        "league",
        "ftr",
        "total_goals",
        "result_hit",
        "over_hit",
        "goals_error",
    )


def forecaster_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for each forecaster over settled forecasts.

    Returns accuracy, macro F1, log loss and Brier score for results, and mean absolute error and over/under
    accuracy for goals.
    """
    return forecasts.scorecard(_settled_forecasts(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration data for a reliability diagram.

    Returns the mean predicted probability and observed rate per forecaster, outcome and probability bin of width 0.1.
    """
    return forecasts.calibration(_settled_forecasts(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between accuracy and coverage across confidence thresholds.

    Returns one row per forecaster and integer percentage threshold from 33 to 100.
    """
    return forecasts.threshold_sweep(_settled_forecasts(spark, data_dir))


def approx_goal_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each forecaster's absolute error on total goals.

    Returns the 25th, 50th, 75th, 90th and 99th percentiles from a mergeable sketch.
    """
    return forecasts.goal_error_quantiles(_settled_forecasts(spark, data_dir))
