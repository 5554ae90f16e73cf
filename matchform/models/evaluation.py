"""Evaluate the models on held-out matches."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import metrics
from matchform.functions.decisions import OVER_MARKET
from matchform.functions.matches import (
    has_known_result,
    is_training_row,
    total_goals,
    went_over,
)
from matchform.models.linear import (
    LinearModel,
    margins_from_model_column,
    with_expected_goals,
    with_probabilities,
)
from matchform.models.scoring import predict_goals, predict_results
from matchform.operators.keyed import null_safe_join
from matchform.operators.packing import apply_packed
from matchform.operators.serving import with_form_as_served
from matchform.schema import (
    FEATURES,
    GOALS_COLUMN_BY_SIDE,
    OUTCOMES,
    PROBABILITY_COLUMN_BY_OUTCOME,
    SCORE_COLUMNS,
    SPLIT_DATE,
    side_features,
)
from matchform.sources.tables import create_local_dataframe

# Display labels for the results in the classification report.
RESULT_LABELS = {"A": "Away (A)", "D": "Draw (D)", "H": "Home (H)"}


def probability_columns(suffix: object) -> dict[str, str]:
    """Return the probability column name for each outcome, suffixed to distinguish between models."""
    return {
        code: f"{name}_{suffix}" for code, name in PROBABILITY_COLUMN_BY_OUTCOME.items()
    }


def evaluate_winner(
    features_df: DataFrame,
    winner_model: LinearModel,
    majority_class: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Compute test accuracy and macro F1 for the winner model and the majority-class baseline.

    ``n_unlabelled`` counts the training and test rows excluded because of an unknown result code.
    """
    is_labelled = has_known_result()
    is_train = is_training_row(split_date)
    scored_df = predict_results(features_df, winner_model).withColumns(
        {
            "actual": F.when(is_labelled & ~is_train, F.col("ftr")),
            "majority": F.lit(majority_class),
        }
    )
    model_metrics = (
        F.struct(
            F.lit(name).alias("model"),
            F.count_if(is_labelled & is_train).alias("n_train"),
            F.count("actual").alias("n_test"),
            metrics.accuracy(F.col("actual"), predicted).alias("accuracy"),
            metrics.macro_f1(F.col("actual"), predicted).alias("macro_f1"),
            F.count_if(~is_labelled).alias("n_unlabelled"),
        )
        for name, predicted in (
            ("winner", F.col("predicted_result")),
            ("baseline", F.col("majority")),
        )
    )
    return scored_df.agg(F.array(*model_metrics).alias("contenders")).select(
        F.inline("contenders")
    )


def _build_event_metrics(
    happened: Column, predicted: Column, split_date: date
) -> dict[str, Column]:
    """Build test accuracy metrics for a binary prediction and the training majority class (negative on a tie)."""
    is_train = is_training_row(split_date)
    actual = F.when(~is_train, happened)
    is_majority_positive = 2 * F.count_if(is_train & happened) > F.count_if(is_train)
    return {
        "n_train": F.count_if(is_train),
        "n_test": F.count(actual),
        "accuracy": metrics.accuracy(actual, predicted),
        "baseline": is_majority_positive.cast("int"),
        "baseline_accuracy": F.when(
            is_majority_positive, metrics.fraction_true(actual)
        ).otherwise(metrics.fraction_true(~actual)),
    }


def evaluate_binary_event(
    scored_df: DataFrame,
    happened: Column,
    predicted: Column,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Return one row comparing a binary prediction with the majority-class baseline."""
    return scored_df.agg(
        *(
            metric.alias(name)
            for name, metric in _build_event_metrics(
                happened, predicted, split_date
            ).items()
        )
    )


def evaluate_goals(
    features_df: DataFrame, goals_model: LinearModel, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute test MAE for total goals, and over/under accuracy for the model and its baseline."""
    over_metrics = _build_event_metrics(
        went_over(), F.col("predicted_over"), split_date
    )
    test_total = F.when(~is_training_row(split_date), total_goals())
    return predict_goals(features_df, goals_model).agg(
        over_metrics["n_train"].alias("n_train"),
        over_metrics["n_test"].alias("n_test"),
        metrics.mean_absolute_error(test_total, F.col("exp_total")).alias("mae"),
        over_metrics["accuracy"].alias("over_accuracy"),
        over_metrics["baseline"].alias("baseline_over"),
        over_metrics["baseline_accuracy"].alias("baseline_accuracy"),
    )


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count matches by actual result (rows) and predicted result (columns), including zero counts."""

    def build_row(actual: str) -> Column:
        is_actual = F.col("ftr") == actual
        cells = (
            F.count_if(is_actual & (F.col("predicted_result") == code)).alias(
                f"pred_{code.lower()}"
            )
            for code in OUTCOMES
        )
        return F.struct(
            F.lit(actual).alias("actual"),
            *cells,
            F.count_if(is_actual).alias("support"),
        )

    return scored_df.agg(F.array(*map(build_row, OUTCOMES)).alias("rows")).select(
        F.inline("rows")
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall and F1, their averages, and accuracy. A zero denominator yields 0."""
    counts = np.array(
        [row[1:-1] for row in sorted(confusion_matrix(scored_df).collect())]
    )
    true_positives = counts.diagonal()
    support = counts.sum(1)
    n_predicted = counts.sum(0)
    total = int(support.sum())
    precision = true_positives / n_predicted.clip(1)
    recall = true_positives / support.clip(1)
    f1 = 2 * true_positives / (n_predicted + support).clip(1)
    scores = np.column_stack([precision, recall, f1])
    rows = [
        *(
            (RESULT_LABELS[code], *score, n)
            for code, score, n in zip(OUTCOMES, scores, support)
        ),
        ("accuracy", None, None, true_positives.sum() / max(total, 1), total),
        ("macro avg", *scores.mean(0), total),
        ("weighted avg", *(support @ scores / max(total, 1)), total),
    ]
    schema = "label string, precision double, recall double, f1 double, support bigint"
    return create_local_dataframe(scored_df.sparkSession, rows, schema)


def bootstrap_accuracy_gain(
    scored_df: DataFrame, majority_class: str, n_resamples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate the accuracy gain over the majority-class baseline, with a 95% bootstrap confidence interval.

    Each match contributes -1, 0 or 1 to the gain, so resampling matches is equivalent to drawing these three
    counts from a multinomial distribution. The data is scanned once, regardless of `n_resamples`.
    """
    gain_expr = f"int(predicted_result = ftr) - int(ftr = '{majority_class}')"
    count_exprs = (f"count_if({gain_expr} = {value})" for value in (-1, 0, 1))
    counts = np.array(
        scored_df.filter(has_known_result()).selectExpr(*count_exprs).first()
    )
    n_test = int(counts.sum())
    gain_stats = (None,) * 4
    if n_test:
        samples = np.random.default_rng(seed).multinomial(
            n_test, counts / n_test, n_resamples
        )
        low, high = np.percentile((samples[:, 2] - samples[:, 0]) / n_test, [2.5, 97.5])
        gain_stats = ((counts[2] - counts[0]) / n_test, low, high, bool(low > 0))
    schema = "n_test bigint, gain double, gain_low double, gain_high double, beats_baseline boolean"
    return create_local_dataframe(
        scored_df.sparkSession, [(n_test, *gain_stats)], schema
    )


def backtest_recommendations(recommendations_df: DataFrame) -> DataFrame:
    """Compute win rates of the recommended markets per confidence tier. The draw market wins only on a draw."""
    primary_won = F.col("predicted_result") == F.col("ftr")
    secondary_won = (F.col("secondary_market") == OVER_MARKET) == went_over()
    win_conditions = {
        "primary_rate": primary_won,
        "secondary_rate": secondary_won,
        "both_rate": primary_won & secondary_won,
    }
    tiers_df = (
        recommendations_df.filter(has_known_result())
        .groupBy("confidence")
        .agg(
            F.count("*").alias("n"),
            *(
                metrics.fraction_true(won).alias(name)
                for name, won in win_conditions.items()
            ),
        )
    )
    return (
        tiers_df.agg(
            F.sum("n").alias("n_all"), F.collect_list(F.struct("*")).alias("tiers")
        )
        .select("n_all", F.inline("tiers"))
        .selectExpr("confidence", "n", "n / n_all AS match_share", *win_conditions)
    )


def backtest_served_form(
    features_df: DataFrame,
    winner_model: LinearModel,
    goals_model: LinearModel,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Compare both models' test metrics on ``true`` pre-match form and on the lagged ``served`` form.

    Both rows cover the same matches: the labelled ones that the scoring job could have scored.
    """
    servable_df = with_form_as_served(features_df).dropna(
        subset=["home_served", "away_served"]
    )
    test_df = servable_df.filter(has_known_result() & ~is_training_row(split_date))
    feature_exprs = {
        name: F.expr(f"if(form = 'true', {name}, {side}_served.{name})")
        for side in GOALS_COLUMN_BY_SIDE
        for name in side_features(side)
    }
    variants_df = test_df.withColumn(
        "form", F.explode(F.lit(["true", "served"]))
    ).withColumns(feature_exprs)
    return (
        predict_goals(predict_results(variants_df, winner_model), goals_model)
        .groupBy("form")
        .agg(
            F.count("*").alias("n"),
            metrics.accuracy(F.col("ftr"), F.col("predicted_result")).alias("accuracy"),
            metrics.log_loss(F.col("ftr")).alias("log_loss"),
            metrics.mean_absolute_error(total_goals(), F.col("exp_total")).alias("mae"),
        )
    )


def evaluate_challenger(
    challenger_df: DataFrame, winner_model: LinearModel
) -> DataFrame:
    """Compare the log loss of the probabilities in `challenger_df` with the winner model's on the same rows."""
    winner_columns = probability_columns("winner")
    return with_probabilities(
        challenger_df, winner_model.margins(), winner_columns
    ).agg(
        F.count_if(has_known_result()).alias("n_test"),
        metrics.log_loss(F.col("ftr")).alias("log_loss"),
        metrics.log_loss(F.col("ftr"), winner_columns).alias("winner_log_loss"),
    )


def _with_training_counts(
    metrics_df: DataFrame, features_df: DataFrame, key: str, split_date: date
) -> DataFrame:
    counts_df = (
        features_df.filter(is_training_row(split_date))
        .groupBy(key)
        .agg(F.count("*").alias("n_train"))
    )
    return counts_df.join(metrics_df, key)


def _join_test_rows_with_models(
    features_df: DataFrame, models_df: DataFrame, key: str, split_date: date
) -> DataFrame:
    test_df = features_df.filter(~is_training_row(split_date)).select(
        key, *SCORE_COLUMNS, *FEATURES
    )
    return apply_packed(
        test_df, lambda df: null_safe_join(df, models_df, [key], "inner")
    )


def evaluate_winner_by_group(
    features_df: DataFrame,
    models_df: DataFrame,
    key: str,
    shared_model: LinearModel,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Compare per-group and shared winner models by test log loss, for group models that cover all three outcomes."""
    labelled_df = features_df.filter(has_known_result())
    complete_models_df = models_df.filter(F.size("model.weights") == len(OUTCOMES))
    test_df = _join_test_rows_with_models(
        labelled_df, complete_models_df, key, split_date
    )
    shared_columns = probability_columns("shared")
    scored_df = with_probabilities(
        test_df, margins_from_model_column("model", OUTCOMES)
    )
    scored_df = with_probabilities(scored_df, shared_model.margins(), shared_columns)
    metrics_df = scored_df.groupBy(key).agg(
        F.count("*").alias("n_test"),
        metrics.log_loss(F.col("ftr")).alias("log_loss"),
        metrics.log_loss(F.col("ftr"), shared_columns).alias("shared_log_loss"),
    )
    return _with_training_counts(metrics_df, labelled_df, key, split_date)


def evaluate_goals_by_group(
    features_df: DataFrame,
    models_df: DataFrame,
    key: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Compute test metrics for each group that has both a home and an away goals model."""
    complete_models_df = models_df.filter(
        F.size("model.weights") == len(GOALS_COLUMN_BY_SIDE)
    )
    test_df = _join_test_rows_with_models(
        features_df, complete_models_df, key, split_date
    )
    metrics_df = (
        with_expected_goals(
            test_df, margins_from_model_column("model", list(GOALS_COLUMN_BY_SIDE))
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("n_test"),
            F.avg("exp_home").alias("mean_exp_home"),
            F.avg("exp_away").alias("mean_exp_away"),
            metrics.mean_absolute_error(total_goals(), F.col("exp_total")).alias("mae"),
        )
    )
    return _with_training_counts(metrics_df, features_df, key, split_date)
