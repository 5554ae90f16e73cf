"""Evaluation metrics as aggregate expressions, so any number can be computed in a single pass under any grouping.

Rows with a null actual value are excluded, and a metric over zero rows is null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.schema import OUTCOMES, PROBABILITY_COLUMN_BY_OUTCOME

PROBABILITY_FLOOR = 1e-15


def fraction_true(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return the fraction of correct predictions."""
    return fraction_true(actual == predicted)


def macro_f1(
    actual: Column, predicted: Column, labels: Sequence[str] = OUTCOMES
) -> Column:
    """Return the unweighted mean F1 over observed or predicted labels. A label with no true positives scores 0."""
    scores = []
    for label in labels:
        is_actual = actual == label
        is_predicted = (predicted == label) & actual.isNotNull()
        scores.append(
            F.try_divide(
                2 * F.count_if(is_actual & is_predicted),
                F.count_if(is_actual) + F.count_if(is_predicted),
            )
        )
    total = sum(F.coalesce(score, F.lit(0.0)) for score in scores)
    return F.try_divide(total, F.size(F.array_compact(F.array(*scores))))


def log_loss(
    actual: Column,
    probability_columns: Mapping[str, str] = PROBABILITY_COLUMN_BY_OUTCOME,
) -> Column:
    """Return the mean negative log probability of the actual outcome."""
    losses = (
        F.when(
            actual == label, F.expr(f"-ln(greatest({column}, {PROBABILITY_FLOOR}D))")
        )
        for label, column in probability_columns.items()
    )
    return F.avg(F.coalesce(*losses))


def brier_score(
    actual: Column,
    probability_columns: Mapping[str, str] = PROBABILITY_COLUMN_BY_OUTCOME,
) -> Column:
    """Return the mean squared distance between the predicted probabilities and the one-hot actual outcome."""
    errors = (
        F.col(column) - (actual == label).cast("int")
        for label, column in probability_columns.items()
    )
    return F.avg(sum(error * error for error in errors))


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute difference between predicted and actual values."""
    return F.avg(F.abs(predicted - actual))


def poisson_deviance(goals: Column, mean: Column) -> Column:
    """Return the mean Poisson deviance of the predicted means."""
    return F.avg(
        2
        * (F.when(goals > 0, goals * F.log(goals / mean)).otherwise(0.0) - goals + mean)
    )
