"""Tests that input rows for per-group models are bit-packed and shuffled once."""

import re

from matchform.models.batch import fit_per_group
from matchform.models.evaluation import evaluate_goals_by_group
from matchform.models.newton import ModelSpec
from matchform.plans import inputs
from matchform.sources.scratch import materialize
from tests.helpers import collect_and_get_plan


def test_training_and_evaluation_shuffle_packed_rows(spark, made_up_dir, settings):
    features_df = inputs.stored_features(spark, made_up_dir, ["division"])
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    models_df = fit_per_group(features_df, "division", ModelSpec("goals"))
    training_plan = collect_and_get_plan(models_df)
    evaluation_plan = collect_and_get_plan(
        evaluate_goals_by_group(features_df, materialize(models_df), "division")
    )

    assert re.findall(r"Exchange hashpartitioning\((\w+)", training_plan) == [
        "division"
    ]
    for plan in (training_plan, evaluation_plan):
        assert re.search(
            r"\[division#\d+(, _word_\d#\w+)+\], false, \[_unusual#\d+\]", plan
        )
