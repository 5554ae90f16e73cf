"""Training jobs. Each reads a stored feature table and saves its model under a model folder.

A model ``<name>`` is saved in the subfolder of that name and its test metrics in ``<name>_evaluation``. A
linear model is reloaded before it is evaluated, so its metrics describe the model that scoring will use.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import poisson
from matchform.functions.decisions import predicted_result
from matchform.functions.matches import both_scored, is_training_row, went_over
from matchform.jobs.tables import feature_table
from matchform.models import challenger, evaluation, fitting
from matchform.models.batch import fit_per_group
from matchform.models.linear import (
    LinearModel,
    load_model,
    save_model,
    with_expected_goals,
    with_probabilities,
)
from matchform.models.newton import ModelSpec
from matchform.models.report import training_report
from matchform.schema import GOAL_LINE, MATCH_KEY, PROBABILITY_COLUMNS, SPLIT_DATE
from matchform.sources.stored import StoredTable
from matchform.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

WINNER = "winner"
GOALS = "goals"
CHALLENGER = "challenger"


class Market(NamedTuple):
    """A binary goal market: its label, probability and prediction columns, outcome and Poisson-implied probability."""

    label: str
    probability: str
    call: str
    happened: Callable[[], Column]
    implied_chance: Callable[[], Column]


BOTH_SCORE = Market(
    "btts",
    "p_btts",
    "btts_call",
    both_scored,
    lambda: poisson.both_score_probability(F.col("exp_home"), F.col("exp_away")),
)
OVER_LINE = Market(
    "over_2_5",
    "p_over",
    "over_model_call",
    went_over,
    lambda: poisson.over_line_probability(GOAL_LINE, F.col("exp_total")),
)
MARKETS = (BOTH_SCORE, OVER_LINE)


def evaluation_table(spark: SparkSession, model_folder: str, name: str) -> StoredTable:
    """Return a saved model's test metrics table. It is written last, so it also marks the job as complete."""
    return StoredTable(spark, f"{model_folder}/{name}_evaluation")


def _save_and_reload(
    spark: SparkSession, model: LinearModel, model_folder: str, name: str
) -> LinearModel:
    save_model(spark, model, f"{model_folder}/{name}")
    return load_model(spark, f"{model_folder}/{name}")


def _store_evaluation(metrics: DataFrame, model_folder: str, name: str) -> DataFrame:
    """Store and log evaluation metrics, which are expected to have one or two rows."""
    stored_metrics = (
        evaluation_table(metrics.sparkSession, model_folder, name)
        .replace(metrics)
        .read()
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Evaluation of %s: %s",
            name,
            [row.asDict() for row in stored_metrics.collect()],
        )
    return stored_metrics


def read_training_set(
    spark: SparkSession, feature_folder: str, split_date: date = SPLIT_DATE
) -> fitting.TrainingSet:
    """Build a reusable training set from a stored feature table; raise if it has no training rows."""
    return fitting.training_set(feature_table(spark, feature_folder).read(), split_date)


def train_winner(
    training: fitting.TrainingSet, model_folder: str, c: float = 1.0
) -> DataFrame:
    """Fit and save the home/draw/away model, and compare it with the majority-class baseline."""
    model = _save_and_reload(
        training.rows.sparkSession,
        fitting.fit_winner(training, c),
        model_folder,
        WINNER,
    )
    metrics = evaluation.evaluate_winner(
        training.features, model, training.majority_result(), training.split_date
    )
    return _store_evaluation(metrics, model_folder, WINNER)


def train_goals(
    training: fitting.TrainingSet, model_folder: str, alpha: float = 1.0
) -> DataFrame:
    """Fit and save both expected-goals models, and evaluate their total-goals and over/under predictions."""
    model = _save_and_reload(
        training.rows.sparkSession,
        fitting.fit_goals(training, alpha),
        model_folder,
        GOALS,
    )
    return _store_evaluation(
        evaluation.evaluate_goals(training.features, model, training.split_date),
        model_folder,
        GOALS,
    )


def train_for_scoring(
    training: fitting.TrainingSet, model_folder: str, markets: Sequence[Market] = ()
) -> list[LinearModel]:
    """Fit, save and reload the winner and goals models, plus one per market, without evaluating them.

    MLlib caches a copy of the training rows for each classifier, so the classifiers are fitted sequentially
    while the goals models are fitted in parallel with them.
    """
    spark = training.rows.sparkSession
    fit_fns = {WINNER: fitting.fit_winner, GOALS: fitting.fit_goals}
    fit_fns |= {
        market.label: partial(fitting.fit_event, happened=market.happened())
        for market in markets
    }

    def fit_and_save(*names: str) -> list[LinearModel]:
        return [
            _save_and_reload(spark, fit_fns[name](training), model_folder, name)
            for name in names
        ]

    fit_classifiers = partial(
        fit_and_save, *(name for name in fit_fns if name != GOALS)
    )
    (winner_model, *market_models), (goals_model,) = fitting.run_concurrently(
        spark, fit_classifiers, partial(fit_and_save, GOALS)
    )
    return [winner_model, goals_model, *market_models]


def train_and_report(training: fitting.TrainingSet, model_folder: str) -> DataFrame:
    """Fit and save the winner and goals models, and store their `training_report` in the subfolder ``report``."""
    report = training_report(training, *train_for_scoring(training, model_folder))
    return (
        StoredTable(report.sparkSession, f"{model_folder}/report")
        .replace(report)
        .read()
    )


def train_market(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    market: Market,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Fit and save a market's classifier, then score the test matches with it and with the goals models."""
    features = feature_table(spark, feature_folder).read()
    training = fitting.training_set(features, split_date)
    outcome = market.happened()
    market_model, goals_model = fitting.run_concurrently(
        spark,
        lambda: fitting.fit_event(training, outcome),
        lambda: fitting.fit_goals(training),
    )
    market_model = _save_and_reload(spark, market_model, model_folder, market.label)
    scored = with_probabilities(
        features, market_model.margins(), {"yes": market.probability}
    )
    metrics = evaluation.evaluate_binary_event(
        scored, outcome, F.col(market.probability) > 0.5, split_date
    )
    _store_evaluation(metrics, model_folder, market.label)
    return with_expected_goals(
        scored.filter(~is_training_row(split_date)), goals_model.margins()
    ).select(
        *MATCH_KEY,
        outcome.cast("int").alias(market.label),
        market.probability,
        market.implied_chance().alias(f"{market.probability}_from_goals"),
    )


def train_challenger(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Fit and save the non-linear challenger, compare it with the winner model and score the test matches."""
    features = feature_table(spark, feature_folder).read()
    training = fitting.training_set(features, split_date)
    pipeline, winner_model = fitting.run_concurrently(
        spark,
        lambda: challenger.fit_challenger(training),
        lambda: fitting.fit_winner(training),
    )
    challenger.save_challenger(spark, pipeline, f"{model_folder}/{CHALLENGER}")
    scored = challenger.with_challenger_probabilities(
        features.filter(~is_training_row(split_date)), pipeline
    )
    _store_evaluation(
        evaluation.evaluate_challenger(scored, winner_model), model_folder, CHALLENGER
    )
    return scored.select(
        *MATCH_KEY,
        "ftr",
        *PROBABILITY_COLUMNS,
        predicted_result().alias("predicted_result"),
    )


def train_winner_per_league(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Fit and save a winner model per league, and compare each with a shared model trained on all leagues."""
    features = feature_table(spark, feature_folder).read()
    table = StoredTable(spark, f"{model_folder}/{WINNER}_by_league")
    try:
        models, shared_model = fitting.run_concurrently(
            spark,
            lambda: table.replace(
                fit_per_group(
                    features, "league", ModelSpec("winner", before=split_date)
                )
            ).read(),
            lambda: fitting.fit_winner(fitting.training_set(features, split_date)),
        )
    except fitting.NoTrainingRows:
        schema = "league string, n_train bigint, n_test bigint, log_loss double, shared_log_loss double"
        return create_local_dataframe(spark, [], schema)
    return evaluation.evaluate_winner_by_group(
        features, models, "league", shared_model, split_date
    )


def train_goals_per_division(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Fit, save and evaluate the goals models for each division."""
    features = feature_table(spark, feature_folder).read()
    table = StoredTable(spark, f"{model_folder}/{GOALS}_by_division")
    models = table.replace(
        fit_per_group(features, "division", ModelSpec("goals", before=split_date))
    ).read()
    return evaluation.evaluate_goals_by_group(features, models, "division", split_date)
