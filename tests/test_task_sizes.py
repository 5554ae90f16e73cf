"""Task count scales with row count to bound task size, regardless of the session's shuffle partition setting."""

import re

import pytest
from pyspark.sql import functions as F

from matchform.models.batch import fit_per_group
from matchform.models.newton import ModelSpec
from matchform.operators import form, sizing
from matchform.plans import inputs
from matchform.sources.stored import StoredTable
from tests.helpers import assert_same_rows, collect_and_get_plan

TASK_ROWS = 40
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
STEPS = {
    "cleaning": inputs.matches,
    "form": lambda spark, data_dir: form.rolling_form(
        inputs.stored_matches(spark, data_dir)
    ),
    "features": inputs.features,
}


@pytest.mark.parametrize("step", STEPS)
def test_partition_count_scales_with_rows_without_changing_results(
    spark, made_up_dir, monkeypatch, step
):
    expected = STEPS[step](spark, made_up_dir).collect()
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)

    result_df = STEPS[step](spark, made_up_dir)

    assert_same_rows(result_df, expected)
    assert result_df.rdd.getNumPartitions() >= len(expected) / TASK_ROWS > 4


def test_fit_per_group_scales_partition_count_with_training_rows(
    spark, made_up_dir, monkeypatch
):
    features_df = inputs.stored_features(spark, made_up_dir, ["division"])
    model_spec = ModelSpec("goals")
    n_training_rows = (
        features_df.filter(F.col("match_date") < model_spec.before)
        .dropna(subset="division")
        .count()
    )
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)

    plan = collect_and_get_plan(fit_per_group(features_df, "division", model_spec))

    (n_partitions,) = re.findall(
        r"hashpartitioning\(division#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(n_partitions) >= n_training_rows / TASK_ROWS


def test_scans_are_split_by_row_count_when_writing_matches_and_features(
    spark, made_up_dir, settings, monkeypatch
):
    n_matches = inputs.stored_matches(spark, made_up_dir).count()
    partition_counts = []
    original_replace = StoredTable.replace

    def record_and_replace(table, df, **options):
        partition_counts.append(
            spark.read.parquet(*df.inputFiles()).rdd.getNumPartitions()
        )
        return original_replace(table, df, **options)

    settings({"spark.sql.files.openCostInBytes": "1"})
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(StoredTable, "replace", record_and_replace)

    inputs.prepare_folders(spark, made_up_dir)

    n_raw_partitions, n_match_partitions = partition_counts
    assert n_raw_partitions >= n_matches / TASK_ROWS
    assert n_match_partitions >= 2 * n_matches / TASK_ROWS
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_sized_scans_restores_session_config_after_failure(spark):
    session = spark.newSession()
    session.conf.set(MIN_PARTITION_NUM_KEY, "3")

    with pytest.raises(InterruptedError), sizing.sized_scans(
        session, 100 * sizing.TASK_ROWS
    ):
        assert session.conf.get(MIN_PARTITION_NUM_KEY) == "100"
        raise InterruptedError

    assert session.conf.get(MIN_PARTITION_NUM_KEY) == "3"
