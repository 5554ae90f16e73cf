"""Score matches and fixtures with the fitted models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.decisions import (
    RECOMMENDATION_COLUMNS,
    build_recommendation_columns,
    predicted_over,
    predicted_result,
)
from matchform.functions.matches import total_goals, went_over
from matchform.models.linear import (
    INTERCEPT,
    LinearModel,
    sql_double,
    with_expected_goals,
    with_probabilities,
)
from matchform.operators.serving import fixture_features
from matchform.schema import (
    EXPECTED_GOALS_COLUMNS,
    MATCH_KEY,
    PROBABILITY_COLUMNS,
    SCORE_COLUMNS,
    TEAM_COLUMNS,
)


def predict_results(df: DataFrame, winner_model: LinearModel) -> DataFrame:
    """Add the three outcome probabilities and ``predicted_result``."""
    return with_probabilities(df, winner_model.margins()).withColumn(
        "predicted_result", predicted_result()
    )


def predict_goals(df: DataFrame, goals_model: LinearModel) -> DataFrame:
    """Add the expected goals and ``predicted_over``."""
    return with_expected_goals(df, goals_model.margins()).withColumn(
        "predicted_over", predicted_over()
    )


def recommend(
    df: DataFrame, winner_model: LinearModel, goals_model: LinearModel
) -> DataFrame:
    """Add both models' predictions and the decision engine's recommendation columns."""
    return with_expected_goals(
        with_probabilities(df, winner_model.margins()), goals_model.margins()
    ).withColumns(build_recommendation_columns())


def score_fixtures(
    fixtures_df: DataFrame,
    form_df: DataFrame,
    winner_model: LinearModel,
    goals_model: LinearModel,
) -> DataFrame:
    """Score fixtures using `latest_form`. Unscorable fixtures are kept, with a status and null predictions."""
    scored_df = recommend(
        fixture_features(fixtures_df, form_df), winner_model, goals_model
    )
    return scored_df.select(
        *fixtures_df.columns,
        "status",
        *PROBABILITY_COLUMNS,
        *EXPECTED_GOALS_COLUMNS,
        *RECOMMENDATION_COLUMNS,
    )


def first_match_prediction(
    features_df: DataFrame, winner_model: LinearModel, goals_model: LinearModel
) -> DataFrame:
    """Return the earliest match with its actual outcome and both models' predictions."""
    first_match_df = features_df.orderBy(*MATCH_KEY).limit(1)
    return recommend(first_match_df, winner_model, goals_model).select(
        *MATCH_KEY,
        *SCORE_COLUMNS,
        total_goals().alias("total_goals"),
        *PROBABILITY_COLUMNS,
        "predicted_result",
        *EXPECTED_GOALS_COLUMNS,
        F.when(F.col("predicted_over"), "Yes").otherwise("No").alias("called_over"),
        F.when(went_over(), "Yes").otherwise("No").alias("actual_over"),
    )


def explain_fixtures(
    fixtures_df: DataFrame, form_df: DataFrame, winner_model: LinearModel
) -> DataFrame:
    """Return each term's multiplicative effect on the home-to-away odds, for every distinct scorable team pair."""
    scorable_df = fixture_features(
        fixtures_df.select(*TEAM_COLUMNS).distinct(), form_df
    ).filter("status = 'ok'")
    features = winner_model.scaling.features
    has_odds = "H" in winner_model.weights and "A" in winner_model.weights
    home_weights, away_weights = (
        winner_model.weights.get(outcome, [0.0] * (len(features) + 1))
        for outcome in "HA"
    )
    terms = [
        f"'{term}', {value}, exp({sql_double(home_weight - away_weight)} * {z_score})"
        for term, value, z_score, home_weight, away_weight in zip(
            (*features, INTERCEPT),
            (*features, "double(NULL)"),
            (*winner_model.scaling.scores(), "1"),
            home_weights,
            away_weights,
        )
    ]
    stack_expr = (
        f"stack({len(terms)}, {', '.join(terms)}) AS (term, feature_value, odds_factor)"
    )
    return scorable_df.filter(F.lit(has_odds)).selectExpr(*TEAM_COLUMNS, stack_expr)
