"""Classifiers are trained sequentially, so only one copy of the training data is cached at a time."""

from pyspark.ml.classification import LogisticRegression

from matchform.jobs.training import GOALS, MARKETS, WINNER, train_for_scoring
from matchform.models.fitting import training_set
from matchform.models.linear import load_model
from matchform.plans import inputs


def test_classifiers_train_sequentially_and_all_models_are_saved(
    spark, made_up_dir, tmp_path, monkeypatch
):
    events, original_fit = [], LogisticRegression.fit

    def fit_and_record(estimator, df):
        events.append("start")
        model = original_fit(estimator, df)
        events.append("end")
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record)

    models = train_for_scoring(
        training_set(inputs.stored_features(spark, made_up_dir)), str(tmp_path), MARKETS
    )

    assert events == ["start", "end"] * 3
    model_names = (WINNER, GOALS, *(market.label for market in MARKETS))
    assert models == [load_model(spark, f"{tmp_path}/{name}") for name in model_names]
