"""Goal probabilities, modelling each team's goals as an independent Poisson variable."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def goal_count_probability(goals: Column, mean: Column) -> Column:
    """Return the Poisson probability of an exact goal count, for counts up to 20."""
    return F.exp(-mean) * F.pow(mean, goals) / F.factorial(goals)


def over_line_probability(line: float, mean: Column) -> Column:
    """Return the probability that the goal count exceeds the goal line."""
    probability = -F.expm1(-mean)
    for goals in range(1, math.floor(line) + 1):
        probability = probability - goal_count_probability(F.lit(goals), mean)
    return F.greatest(probability, F.lit(0.0))


def both_score_probability(home_mean: Column, away_mean: Column) -> Column:
    """Return the probability that both teams score."""
    return F.expm1(-home_mean) * F.expm1(-away_mean)


def most_likely_goals(mean: Column) -> Column:
    """Return the Poisson mode. When an integer mean gives two modes, return the smaller one."""
    return F.greatest(F.ceil(mean) - 1, F.lit(0)).cast("int")
