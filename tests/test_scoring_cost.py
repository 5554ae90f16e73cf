"""Tests that form features need a single sort and that goals models match MLlib without caching."""

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression

from matchform.models.fitting import fit_goals, training_set
from matchform.operators import form
from matchform.plans import inputs
from matchform.schema import GOALS_COLUMN_BY_SIDE
from tests.helpers import collect_and_get_plan, create_match_df
from tests.made_up import generate_division_history


def test_features_are_sorted_once(spark):
    plan = collect_and_get_plan(
        form.match_features(
            create_match_df(spark, generate_division_history("OAK-1", 0))
        )
    )

    assert plan.count("Sort [") == 1


def test_goals_models_match_mllib_without_caching(spark, made_up_dir, monkeypatch):
    training = training_set(inputs.stored_features(spark, made_up_dir))
    alpha = 0.3
    training_df = training.rows.select(
        training.vector(), *GOALS_COLUMN_BY_SIDE.values()
    )
    monkeypatch.setattr(
        type(training_df),
        "persist",
        lambda *_: pytest.fail("The training rows were cached."),
    )

    model = fit_goals(training, alpha)

    for side, label_col in GOALS_COLUMN_BY_SIDE.items():
        # MLlib scales its regularization penalty by the total goal count rather than the row count.
        reg_param = alpha * training.size / training.goals[side]
        mllib_model = GeneralizedLinearRegression(
            family="poisson", labelCol=label_col, regParam=reg_param, tol=1e-9
        ).fit(training_df)
        expected = training.weights(
            mllib_model.coefficients.toArray(), mllib_model.intercept
        )
        assert model.weights[side] == pytest.approx(expected, abs=1e-7)
