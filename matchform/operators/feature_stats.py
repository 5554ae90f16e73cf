"""Feature table analysis before model training: labels, baselines, drift and correlations."""

from datetime import date
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.matches import (
    both_scored,
    has_known_result,
    is_training_row,
    split_name,
    total_goals,
    went_over,
)
from matchform.schema import FEATURES, SPLIT_DATE


def with_goal_targets(features: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Add the train/test split and the labels total_goals, over_2_5 and btts."""
    return features.withColumns(
        {
            "split": split_name(split_date),
            "total_goals": total_goals(),
            "over_2_5": went_over().cast("int"),
            "btts": both_scored().cast("int"),
        }
    )


def _histograms(df: DataFrame, variable_column: str, split_date: date) -> DataFrame:
    """Count ``train`` and ``test`` rows per league, unpivoted column and non-null value."""
    is_train = is_training_row(split_date)
    return (
        df.unpivot(["league", "match_date"], None, variable_column, "value")
        .filter("value IS NOT NULL")
        .groupBy("league", variable_column, "value")
        .agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test"))
    )


def league_baselines(features: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Evaluate each league's majority training class as a test-set baseline for the result and over/under targets."""
    targets = features.select(
        "league",
        "match_date",
        F.when(has_known_result(), F.col("ftr")).alias("result"),
        F.when(went_over(), "1").otherwise("0").alias("over_2_5"),
    )
    majority_classes = (
        _histograms(targets, "target", split_date)
        .groupBy("league", "target")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.expr("count_if(test > 0) AS n_values"),
            F.expr("min_by(struct(value, test AS hits), struct(-train, value)) AS top"),
        )
    )
    # Only the predicted class can have a positive F1; it counts in the macro average even if absent from the test set.
    return majority_classes.filter("n_train > 0").selectExpr(
        "league",
        "target",
        "n_train",
        "n_test",
        "top.value AS majority",
        "try_divide(top.hits, n_test) AS accuracy",
        "try_divide(2 * top.hits, n_test + top.hits) / (n_values + int(top.hits = 0)) AS macro_f1",
    )


def feature_drift(features: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Measure drift between the training and test distributions per league and feature.

    A feature has at most a few hundred distinct integer values, so statistics are computed from its exact histogram.
    """
    histograms = _histograms(
        features.select("league", "match_date", *FEATURES), "feature", split_date
    )
    feature_window = Window.partitionBy("league", "feature")
    cumulative_window = feature_window.orderBy("value")
    stats = {}
    for split in ("train", "test"):
        n_rows = F.sum(split).over(feature_window)
        stats[f"n_{split}"] = n_rows
        stats[f"{split}_mean"] = F.try_divide(
            F.sum(F.col("value") * F.col(split)).over(feature_window), n_rows
        )
        stats[f"{split}_cdf"] = F.try_divide(
            F.sum(split).over(cumulative_window), n_rows
        )
    return (
        histograms.withColumns(stats)
        .filter("n_train > 0 AND n_test > 0")
        .groupBy("league", "feature", "n_train", "n_test", "train_mean", "test_mean")
        .agg(
            F.expr(
                "sqrt(sum(train * pow(value - train_mean, 2)) / n_train) AS train_std"
            ),
            F.expr("sqrt(sum(test * pow(value - test_mean, 2)) / n_test) AS test_std"),
            F.expr("max(abs(train_cdf - test_cdf)) AS max_cdf_gap"),
        )
    )


def feature_correlations(
    features: DataFrame, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and both goal counts in one pass over the training rows."""
    variables = sorted((*FEATURES, "fthg", "ftag"))
    sums = features.filter(is_training_row(split_date)).selectExpr(
        "count(*) AS n",
        *(f"double(sum({name})) AS {name}" for name in variables),
        *(
            f"double(sum({a} * {b})) AS {a}_by_{b}"
            for a, b in combinations_with_replacement(variables, 2)
        ),
    )

    def scaled_covariance(a: str, b: str) -> str:
        return f"(n * {a}_by_{b} - {a} * {b})"

    pair_exprs = [
        f"'{a}', '{b}', try_divide({scaled_covariance(a, b)}, sqrt({scaled_covariance(a, a)} * {scaled_covariance(b, b)}))"
        for a, b in combinations(variables, 2)
    ]
    stack_expr = f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (variable_a, variable_b, correlation)"
    return sums.selectExpr("n", stack_expr).select(
        "variable_a", "variable_b", "n", "correlation"
    )
