"""Queries that label, standardize and profile the feature table."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.matches import split_name
from matchform.models.fitting import with_standard_scores
from matchform.operators import feature_stats
from matchform.plans import inputs
from matchform.schema import FEATURES, MATCH_KEY


def goal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels used to train and evaluate the goal market models.

    Each feature row gets its total goals, over 2.5 and both-teams-to-score flags, and train/test split.
    """
    labelled_df = feature_stats.with_goal_targets(inputs.features(spark, data_dir))
    return labelled_df.select(*MATCH_KEY, "split", "total_goals", "over_2_5", "btts")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features as z-scores, in model input order.

    Means and population standard deviations come from training rows only, to avoid leakage from the test period.
    """
    scaled_df = with_standard_scores(inputs.stored_features(spark, data_dir))
    return scaled_df.select(
        *MATCH_KEY,
        split_name().alias("split"),
        "ftr",
        *(f"z_{name}" for name in FEATURES),
    )


def league_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a majority-class baseline for each league.

    For the result and over 2.5 targets, returns the training majority class and its test accuracy and macro F1.
    """
    return feature_stats.league_baselines(
        inputs.features(spark, data_dir, keep=["league"])
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and test periods.

    For each league and feature, returns both periods' means and standard deviations, and the maximum distance
    between their empirical CDFs (the Kolmogorov-Smirnov statistic).
    """
    return feature_stats.feature_drift(
        inputs.features(spark, data_dir, keep=["league"])
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to show which features are redundant and which correlate with goals.

    Returns one row per pair among the eight features and the two goal counts, computed over training rows. The
    correlation is null if either variable is constant.
    """
    return feature_stats.feature_correlations(inputs.features(spark, data_dir))
