"""Train the production models: classifiers with MLlib, and goals models with Newton's method.

MLlib averages the loss and scales its penalty differently, so each objective's penalty is converted to a ``regParam``.
"""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.matches import has_known_result, is_training_row
from matchform.models.batch import fit_recipes
from matchform.models.linear import LinearModel, Scaling
from matchform.models.newton import ModelSpec
from matchform.schema import FEATURES, GOALS_COLUMN_BY_SIDE, OUTCOMES, SPLIT_DATE

# With these settings MLlib converges to within about 1e-6 of the exact weights.
_LOGISTIC_REGRESSION_PARAMS = {"standardization": False, "maxIter": 1_000, "tol": 1e-7}
_MIN_VARIANCE = 1e-9


class NoTrainingRows(ValueError):
    """Raised when there are no usable training rows."""


@dataclass(frozen=True)
class TrainingSet:
    """A feature table, its training ``rows`` before the split date, and summary statistics shared by all fits.

    ``axes`` holds the principal axes of the standardised features as columns. Rotating onto them leaves the ridge
    penalty, and so the optimum, unchanged, but removes correlations that would triple the L-BFGS iteration count.
    """

    features: DataFrame
    split_date: date
    rows: DataFrame
    size: int
    scaling: Scaling
    axes: np.ndarray
    results: Mapping[str, int]
    goals: Mapping[str, int]

    def rotated(self) -> list[str]:
        """Return SQL expressions that project a row onto each principal axis."""
        return [self.scaling.combination(axis) for axis in self.axes.T]

    def vector(self) -> Column:
        """Return the rotated features as an MLlib vector column."""
        return array_to_vector(F.expr(f"array({', '.join(self.rotated())})")).alias(
            "features"
        )

    def weights(self, coefficients: np.ndarray, intercept: float) -> list[float]:
        """Map principal-axis coefficients back to the standardised features and append the intercept."""
        return [*(self.axes @ coefficients).tolist(), float(intercept)]

    def constant(self, intercepts: Mapping[str, float]) -> LinearModel:
        """Build an intercept-only model."""
        zeros = [0.0] * len(self.scaling.features)
        return LinearModel(
            self.scaling,
            {output: [*zeros, intercept] for output, intercept in intercepts.items()},
        )

    def majority_result(self) -> str:
        """Return the most frequent result, breaking ties in the order A, D, H."""
        return max(self.results, key=self.results.get)


def training_set(features_df: DataFrame, split_date: date = SPLIT_DATE) -> TrainingSet:
    """Compute statistics for the rows before the split date in one pass. The sums are integers, so they are exact."""
    train_df = features_df.filter(is_training_row(split_date))
    upper_idx = np.triu_indices(len(FEATURES))
    summary = train_df.selectExpr(
        "count(*) AS size",
        f"array({', '.join(f'sum({name})' for name in FEATURES)}) AS sums",
        f"array({', '.join(f'sum({FEATURES[i]} * {FEATURES[j]})' for i, j in zip(*upper_idx))}) AS products",
        *(f"count_if(ftr = '{outcome}') AS {outcome}" for outcome in OUTCOMES),
        *(f"sum({column}) AS {side}" for side, column in GOALS_COLUMN_BY_SIDE.items()),
    ).first()
    n_rows = summary["size"]
    if n_rows == 0:
        raise NoTrainingRows(f"The feature table has no rows before {split_date}.")

    sums = np.array(summary["sums"])
    products = np.zeros((len(FEATURES),) * 2)
    products[upper_idx] = products.T[upper_idx] = summary["products"]
    covariance = (n_rows * products - np.outer(sums, sums)) / float(n_rows) ** 2
    std_devs = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1.0))
    variances, axes = np.linalg.eigh(covariance / np.outer(std_devs, std_devs))
    return TrainingSet(
        features=features_df,
        split_date=split_date,
        rows=train_df,
        size=n_rows,
        scaling=Scaling(list(FEATURES), (sums / n_rows).tolist(), std_devs.tolist()),
        axes=axes[:, variances > _MIN_VARIANCE],
        results={outcome: summary[outcome] for outcome in OUTCOMES if summary[outcome]},
        goals={side: summary[side] for side in GOALS_COLUMN_BY_SIDE},
    )


def with_standard_scores(
    features_df: DataFrame, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Add a ``z_`` column per feature, standardised on the training rows only; null if there are none."""
    try:
        z_scores = training_set(features_df, split_date).scaling.scores()
    except NoTrainingRows:
        z_scores = ["double(NULL)"] * len(FEATURES)
    return features_df.selectExpr(
        "*", *(f"{z_score} AS z_{name}" for name, z_score in zip(FEATURES, z_scores))
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent fits in parallel threads to keep the executors busy between iterations."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def labelled_rows(training: TrainingSet) -> DataFrame:
    """Return the training rows with a known result, adding its index among the observed classes as ``label``."""
    if not training.results:
        raise NoTrainingRows("No training row has a result of H, D or A.")
    position = F.array_position(F.lit(list(training.results)), F.col("ftr"))
    return training.rows.filter(has_known_result()).withColumn("label", position - 1.0)


def fit_winner(training: TrainingSet, c: float = 1.0) -> LinearModel:
    """Fit a softmax regression of the match result, minimising the summed log loss plus ``||w||^2 / (2c)``."""
    labelled_df = labelled_rows(training)
    if len(training.results) == 1 or training.axes.size == 0:
        log_counts = np.log(list(training.results.values()))
        return training.constant(
            dict(zip(training.results, (log_counts - log_counts.mean()).tolist()))
        )
    reg_param = 1 / (c * sum(training.results.values()))
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, **_LOGISTIC_REGRESSION_PARAMS
    )
    model = estimator.fit(labelled_df.select(training.vector(), "label"))
    intercepts = model.interceptVector.toArray()
    weights = map(
        training.weights,
        model.coefficientMatrix.toArray(),
        intercepts - intercepts.mean(),
    )
    return LinearModel(training.scaling, dict(zip(training.results, weights)))


def fit_event(training: TrainingSet, happened: Column, c: float = 1.0) -> LinearModel:
    """Fit a logistic regression of a binary event, with one weight vector and outputs ``no`` and ``yes``."""
    n_positive = training.rows.filter(happened).count()
    class_counts = {
        label: n
        for label, n in (("no", training.size - n_positive), ("yes", n_positive))
        if n
    }
    if len(class_counts) == 1 or training.axes.size == 0:
        return training.constant(
            {label: math.log(n) for label, n in class_counts.items()}
        )
    reg_param = 1 / (c * training.size)
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, **_LOGISTIC_REGRESSION_PARAMS
    )
    model = estimator.fit(
        training.rows.select(training.vector(), happened.cast("double").alias("label"))
    )
    weights = training.weights(model.coefficients.toArray(), model.intercept)
    return LinearModel(training.scaling, {"no": [0.0] * len(weights), "yes": weights})


def fit_goals(training: TrainingSet, alpha: float = 1.0) -> LinearModel:
    """Fit a Poisson regression of each side's goals, minimising half the mean deviance plus ``alpha * ||w||^2 / 2``.

    Both sides share one scan per Newton step, and nothing is cached. MLlib would fit them separately.
    """
    for side, goals in training.goals.items():
        if goals == 0:
            raise NoTrainingRows(f"The training rows hold no {side} goal.")
    mean_goals = {side: goals / training.size for side, goals in training.goals.items()}
    if training.axes.size == 0:
        return training.constant(
            {side: math.log(mean) for side, mean in mean_goals.items()}
        )
    return fit_recipes(
        training.rows, [ModelSpec("goals", penalty=alpha, before=training.split_date)]
    )[0]


def fit_winner_and_goals(training: TrainingSet) -> list[LinearModel]:
    """Concurrently fit the winner and goals models used by the decision engine."""
    return run_concurrently(
        training.rows.sparkSession,
        lambda: fit_winner(training),
        lambda: fit_goals(training),
    )
