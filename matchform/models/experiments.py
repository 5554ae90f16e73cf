"""Tuning, ablation and backtests. Each fits all candidates in shared scans and scores them in one extra scan."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import metrics
from matchform.functions.dates import SEASON_START_MONTH, season_year
from matchform.functions.decisions import predicted_over, predicted_result
from matchform.functions.matches import (
    has_known_result,
    is_training_row,
    total_goals,
    went_over,
)
from matchform.models.batch import fit_recipes
from matchform.models.evaluation import probability_columns
from matchform.models.linear import (
    MODEL_TYPE,
    margins_from_model_column,
    with_expected_goals,
    with_probabilities,
)
from matchform.models.newton import ModelSpec
from matchform.operators.form import match_features
from matchform.schema import (
    AWAY_FEATURES,
    FEATURES,
    GOALS_COLUMN_BY_SIDE,
    HOME_FEATURES,
    MATCH_KEY,
    OUTCOMES,
    SCORE_COLUMNS,
    SPLIT_DATE,
    VALIDATION_DATE,
    model_features,
)
from matchform.sources.scratch import materialize
from matchform.sources.tables import create_local_dataframe

# Feature groups to drop, one per ablation run.
ABLATIONS = {
    "none": (),
    **dict(
        zip(
            ("points", "goals_for", "goals_against", "venue_points"),
            zip(HOME_FEATURES, AWAY_FEATURES),
        )
    ),
    "home_side": HOME_FEATURES,
    "away_side": AWAY_FEATURES,
}


def _compute_log_losses(
    features_df: DataFrame, holdout_df: DataFrame, specs: Sequence[ModelSpec]
) -> tuple[int, list[float | None]]:
    """Fit a winner model per spec and return the labelled holdout row count and each model's holdout log loss."""
    scored_df = holdout_df.filter(has_known_result())
    loss_exprs = []
    for index, model in enumerate(fit_recipes(features_df, specs)):
        if model:
            scored_df = with_probabilities(
                scored_df, model.margins(), probability_columns(index)
            )
        loss_exprs.append(
            metrics.log_loss(F.col("ftr"), probability_columns(index))
            if model
            else F.lit(None)
        )
    n_holdout, *losses = scored_df.agg(F.count("*"), *loss_exprs).first()
    return n_holdout, losses


def _flag_first_minimum(losses: Sequence[float | None]) -> list[bool]:
    """Return a mask marking the first occurrence of the minimum loss, ignoring None."""
    non_null_losses = [loss for loss in losses if loss is not None]
    best_index = losses.index(min(non_null_losses)) if non_null_losses else None
    return [index == best_index for index in range(len(losses))]


def tune_winner(
    matches_df: DataFrame,
    form_lengths: Sequence[int] = (3, 5, 8),
    c_values: Sequence[float] = (0.0001, 0.01, 1.0),
    validation_date: date = VALIDATION_DATE,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Grid search form length and C by validation log loss, on matches with enough history for the longest length.

    Ties prefer the shorter length, then the smaller C.
    """
    history_df = matches_df.filter(is_training_row(split_date)).select(
        "row_id", *MATCH_KEY, *SCORE_COLUMNS
    )
    features_df = materialize(
        match_features(history_df, form_lengths)
        .filter(has_known_result())
        .drop("home_team", "away_team")
    )
    grid = list(product(sorted(form_lengths), sorted(c_values)))
    specs = [
        ModelSpec("winner", model_features(length), 1 / c, validation_date)
        for length, c in grid
    ]
    is_train = is_training_row(validation_date)
    n_fit = features_df.filter(is_train).count()
    n_valid, losses = _compute_log_losses(
        features_df, features_df.filter(~is_train), specs
    )
    return create_local_dataframe(
        matches_df.sparkSession,
        (
            (*params, n_fit, n_valid, loss, is_best)
            for params, loss, is_best in zip(grid, losses, _flag_first_minimum(losses))
        ),
        "form_length int, c double, n_fit bigint, n_valid bigint, log_loss double, is_best boolean",
    )


def tune_goals(
    features_df: DataFrame,
    alphas: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    validation_date: date = VALIDATION_DATE,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Compute validation deviance of each side's goals model for each alpha. Ties prefer the larger alpha."""
    alphas = sorted(alphas, reverse=True)
    models = fit_recipes(
        features_df,
        [ModelSpec("goals", penalty=alpha, before=validation_date) for alpha in alphas],
    )
    model_margins = [model.margins() if model else {} for model in models]

    def build_deviance_exprs(side: str) -> list:
        goals = F.col(GOALS_COLUMN_BY_SIDE[side])
        return [
            (
                metrics.poisson_deviance(goals, F.expr(f"exp({margins[side]})"))
                if side in margins
                else F.lit(None).cast("double")
            )
            for margins in model_margins
        ]

    is_train = is_training_row(validation_date)
    n_fit = features_df.filter(is_train).count()
    validation_df = features_df.filter(is_training_row(split_date) & ~is_train)
    n_valid, *losses_by_side = validation_df.agg(
        F.count("*"),
        *(F.array(*build_deviance_exprs(side)) for side in GOALS_COLUMN_BY_SIDE),
    ).first()
    rows = (
        (side, alpha, n_fit, n_valid, loss, is_best)
        for side, losses in zip(GOALS_COLUMN_BY_SIDE, losses_by_side)
        for alpha, loss, is_best in zip(alphas, losses, _flag_first_minimum(losses))
    )
    schema = "side string, alpha double, n_fit bigint, n_valid bigint, deviance double, is_best boolean"
    return create_local_dataframe(features_df.sparkSession, rows, schema)


def run_winner_ablation(
    features_df: DataFrame, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Refit the winner model without each feature group and report its test log loss."""
    feature_sets = [
        tuple(name for name in FEATURES if name not in dropped)
        for dropped in ABLATIONS.values()
    ]
    specs = [ModelSpec("winner", names, before=split_date) for names in feature_sets]
    n_test, losses = _compute_log_losses(
        features_df, features_df.filter(~is_training_row(split_date)), specs
    )
    rows = (
        (dropped, len(names), n_test, loss)
        for dropped, names, loss in zip(ABLATIONS, feature_sets, losses)
    )
    return create_local_dataframe(
        features_df.sparkSession,
        rows,
        "dropped string, n_features int, n_test bigint, log_loss double",
    )


def _find_backtest_seasons(features_df: DataFrame) -> list[tuple[int, date, int, str]]:
    """Return the year, cutoff, labelled training row count and training majority class for each eligible season.

    There is one summary row per calendar year, so at most 201 rows are collected to the driver.
    """
    summaries_df = features_df.groupBy(
        season_year(F.col("match_date")).alias("year")
    ).agg(
        *(F.count_if(F.col("ftr") == code).alias(code) for code in OUTCOMES),
        *(F.sum(column).alias(side) for side, column in GOALS_COLUMN_BY_SIDE.items()),
    )
    seasons, prior_totals = [], Counter()
    for summary in sorted(summaries_df.collect()):
        if all(
            prior_totals[name] for name in (*OUTCOMES, *GOALS_COLUMN_BY_SIDE)
        ) and any(summary[code] for code in OUTCOMES):
            cutoff = date(summary["year"], SEASON_START_MONTH, 1)
            n_train = sum(prior_totals[code] for code in OUTCOMES)
            seasons.append(
                (cutoff.year, cutoff, n_train, max(OUTCOMES, key=prior_totals.get))
            )
        prior_totals.update(summary.asDict())
    return seasons


def backtest_walk_forward(features_df: DataFrame) -> DataFrame:
    """Refit both models on all data before each season and evaluate them on that season."""
    seasons = _find_backtest_seasons(features_df)
    specs = [
        ModelSpec(kind, before=cutoff)
        for _, cutoff, _, _ in seasons
        for kind in ("winner", "goals")
    ]
    models = [asdict(model) for model in fit_recipes(features_df, specs)]
    folds_df = create_local_dataframe(
        features_df.sparkSession,
        (
            (*season, winner_model, goals_model)
            for season, winner_model, goals_model in zip(
                seasons, models[::2], models[1::2]
            )
        ),
        f"year int, cutoff date, n_train bigint, majority string, winner {MODEL_TYPE}, goals {MODEL_TYPE}",
    )
    test_df = features_df.withColumn("year", season_year(F.col("match_date"))).join(
        F.broadcast(folds_df), "year"
    )
    test_df = with_probabilities(test_df, margins_from_model_column("winner", OUTCOMES))
    test_df = with_expected_goals(
        test_df, margins_from_model_column("goals", list(GOALS_COLUMN_BY_SIDE))
    )
    actual = F.col("actual")
    predicted = F.col("predicted_result")
    return (
        test_df.withColumns(
            {
                "actual": F.when(has_known_result(), F.col("ftr")),
                "predicted_result": predicted_result(),
            }
        )
        .groupBy("cutoff", "n_train")
        .agg(
            F.count(actual).alias("n_test"),
            metrics.accuracy(actual, predicted).alias("accuracy"),
            metrics.macro_f1(actual, predicted).alias("macro_f1"),
            metrics.accuracy(actual, F.col("majority")).alias("baseline_accuracy"),
            metrics.mean_absolute_error(total_goals(), F.col("exp_total")).alias("mae"),
            metrics.accuracy(went_over(), predicted_over()).alias("over_accuracy"),
        )
    )
