"""Queries that train, inspect and evaluate the models on the feature table built from ``match_results``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.matches import is_training_row, total_goals
from matchform.jobs import training
from matchform.models import evaluation, experiments, scoring
from matchform.models.fitting import (
    TrainingSet,
    fit_goals,
    fit_winner,
    fit_winner_and_goals,
    training_set,
)
from matchform.models.linear import LinearModel, load_model, save_model, weight_table
from matchform.plans import inputs
from matchform.schema import EXPECTED_GOALS_COLUMNS, MATCH_KEY, PROBABILITY_COLUMNS
from matchform.sources.scratch import new_scratch_path


def _feature_and_model_folders(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> tuple[str, str]:
    folders = inputs.prepare_folders(spark, data_dir, keep)
    return folders.features, folders.models


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    features = inputs.stored_features(spark, data_dir)
    return training_set(features), features.filter(~is_training_row())


def _saved_weights(
    spark: SparkSession, model: LinearModel, output_name: str
) -> DataFrame:
    model_dir = new_scratch_path(spark, "model")
    save_model(spark, model, model_dir)
    return weight_table(spark, load_model(spark, model_dir), output_name)


def train_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the home/draw/away model, and compare it with the baseline.

    Returns two rows, winner and baseline, with accuracy and macro F1 on labelled test matches.
    """
    train, _ = _train_test_split(spark, data_dir)
    return training.train_winner(train, new_scratch_path(spark, "models")).drop(
        "n_unlabelled"
    )


def train_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the two expected-goals models.

    Returns one row with the mean absolute error of total goals and the accuracy of the over/under prediction
    and of its baseline.
    """
    train, _ = _train_test_split(spark, data_dir)
    return training.train_goals(train, new_scratch_path(spark, "models"))


def train_btts_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a both-teams-to-score (BTTS) model.

    Returns its probability for each test match and, for comparison, the probability implied by expected goals.
    """
    return training.train_market(
        spark, *_feature_and_model_folders(spark, data_dir), training.BOTH_SCORE
    )


def train_over_under_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an over/under 2.5 goals model.

    Returns its probability for each test match and, for comparison, the probability implied by expected goals.
    """
    return training.train_market(
        spark, *_feature_and_model_folders(spark, data_dir), training.OVER_LINE
    )


def nonlinear_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a nonlinear challenger to check whether the linear winner model underfits.

    Returns its probabilities and predicted result for every test match.
    """
    return training.train_challenger(
        spark, *_feature_and_model_folders(spark, data_dir)
    )


def winner_models_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a winner model per league and compare it with the global model.

    Returns the log loss of both models for each league that has test matches and all three outcomes in its
    training data.
    """
    return training.train_winner_per_league(
        spark, *_feature_and_model_folders(spark, data_dir, keep=["league"])
    )


def goals_models_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train expected-goals models per division and report their test error.

    A division needs both home and away goals in its training data and at least one test match.
    """
    return training.train_goals_per_division(
        spark, *_feature_and_model_folders(spark, data_dir, keep=["division"])
    )


def winner_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the saved winner model, one row per outcome and term.

    ``factor`` is the multiplier on that outcome's odds for an increase of one standard deviation.
    """
    return _saved_weights(
        spark,
        fit_winner(training_set(inputs.stored_features(spark, data_dir))),
        "outcome",
    )


def goals_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the saved goals models, one row per side and term.

    ``factor`` is the multiplier on expected goals for an increase of one standard deviation.
    """
    return _saved_weights(
        spark, fit_goals(training_set(inputs.stored_features(spark, data_dir))), "side"
    )


def winner_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner model's outcome probabilities and predicted result for every test match."""
    train, test = _train_test_split(spark, data_dir)
    scored = scoring.predict_results(test, fit_winner(train))
    return scored.select(*MATCH_KEY, "ftr", *PROBABILITY_COLUMNS, "predicted_result")


def goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected goals for every test match, and whether their total exceeds 2.5."""
    train, test = _train_test_split(spark, data_dir)
    scored = scoring.predict_goals(test, fit_goals(train))
    return scored.select(
        *MATCH_KEY,
        total_goals().alias("total_goals"),
        *EXPECTED_GOALS_COLUMNS,
        "predicted_over"
    )


def winner_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the winner model's classification report.

    Always returns six rows: precision, recall and F1 per outcome, then accuracy and the macro and weighted averages.
    """
    return evaluation.classification_report(winner_predictions(spark, data_dir))


def winner_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the winner model's confusion matrix.

    Always returns three rows, one per actual outcome, with a count for each predicted outcome.
    """
    return evaluation.confusion_matrix(winner_predictions(spark, data_dir))


def sample_match_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual values for the first test match, as a sanity check after training."""
    train, test = _train_test_split(spark, data_dir)
    return scoring.first_match_prediction(test, *fit_winner_and_goals(train))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommendations to check whether higher confidence gives a higher hit rate.

    Returns each tier's share of test matches and its hit rates for the primary market, the secondary market and both.
    """
    train, test = _train_test_split(spark, data_dir)
    return evaluation.backtest_recommendations(
        scoring.recommend(test, *fit_winner_and_goals(train))
    )


def accuracy_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty in the winner model's accuracy gain over the baseline.

    Returns one row with the gain in test accuracy and its 95% bootstrap confidence interval.
    """
    train, test = _train_test_split(spark, data_dir)
    return evaluation.bootstrap_accuracy_gain(
        scoring.predict_results(test, fit_winner(train)), train.majority_result()
    )


def served_form_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of training-serving skew caused by stale form features.

    Returns two rows with both models' test metrics on the same matches: one for true form and one for served form.
    """
    features = inputs.stored_features(spark, data_dir)
    return evaluation.backtest_served_form(
        features, *fit_winner_and_goals(training_set(features))
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest with annual retraining.

    Returns one row per 1 August cutoff, with models trained on all earlier data and tested on the following year.
    """
    return experiments.backtest_walk_forward(inputs.stored_features(spark, data_dir))


def tune_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over the form window length and the winner model's regularisation strength.

    Candidates are compared by log loss on the last training season, so the test period remains held out.
    """
    return experiments.tune_winner(inputs.stored_matches(spark, data_dir))


def tune_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularisation strength of each side's goals model.

    Candidates are compared by Poisson deviance on the last training season, so the test period remains held out.
    """
    return experiments.tune_goals(inputs.stored_features(spark, data_dir))


def winner_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation study on the winner model.

    Returns one row per dropped feature group, with the test log loss of the refitted model.
    """
    return experiments.run_winner_ablation(inputs.stored_features(spark, data_dir))
