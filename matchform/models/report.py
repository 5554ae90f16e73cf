"""Training report for the winner and goals models, as a single long-format table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from matchform.functions.decisions import format_decimal, format_percent
from matchform.functions.matches import is_training_row
from matchform.models import evaluation
from matchform.models.fitting import TrainingSet
from matchform.models.linear import LinearModel
from matchform.models.scoring import first_match_prediction, predict_results
from matchform.schema import EXPECTED_GOALS_COLUMNS, PROBABILITY_COLUMNS
from matchform.sources.tables import create_local_dataframe


def training_report(
    training: TrainingSet, winner_model: LinearModel, goals_model: LinearModel
) -> DataFrame:
    """Return one row per ``section``, ``item`` and ``measure``, with a numeric ``value`` or a string ``value_text``.

    The sections cover both models' test and baseline metrics, the winner model's classification report and
    confusion matrix, and a sample prediction for the first test match. The sample's probabilities and expected
    goals populate both value columns.
    """
    features_df = training.features
    split_date = training.split_date
    majority_class = training.majority_result()
    test_df = features_df.filter(~is_training_row(split_date))
    predictions_df = predict_results(test_df, winner_model)
    baseline_df = create_local_dataframe(
        features_df.sparkSession, [[majority_class]], "predicted_result string"
    )
    sections = (
        (
            "winner",
            evaluation.evaluate_winner(
                features_df, winner_model, majority_class, split_date
            ).drop("n_unlabelled"),
        ),
        ("winner", baseline_df.select(F.lit("baseline"), "*")),
        (
            "goals",
            evaluation.evaluate_goals(features_df, goals_model, split_date).select(
                F.lit("all"), "*"
            ),
        ),
        ("report", evaluation.classification_report(predictions_df)),
        ("confusion", evaluation.confusion_matrix(predictions_df)),
        (
            "sample",
            first_match_prediction(test_df, winner_model, goals_model).select(
                F.lit("first"), "*"
            ),
        ),
    )
    return reduce(DataFrame.union, (_unpivot_section(*section) for section in sections))


def _unpivot_section(section: str, df: DataFrame) -> DataFrame:
    """Unpivot a report section to long format, using its first column as ``item``."""
    item_field, *measure_fields = df.schema
    measures = F.inline(F.array(*map(_measure_struct, measure_fields)))
    return df.select(
        F.lit(section).alias("section"), df[item_field.name].alias("item"), measures
    )


def _measure_struct(field: StructField) -> Column:
    column = F.col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    value, text = (column, F.lit(None)) if is_numeric else (F.lit(None), column)
    if field.name in PROBABILITY_COLUMNS:
        text = format_percent(column, 2)
    elif field.name in EXPECTED_GOALS_COLUMNS:
        text = format_decimal(column, 2)
    measure = F.lit(field.name).alias("measure")
    return F.struct(
        measure,
        value.cast("double").alias("value"),
        text.cast("string").alias("value_text"),
    )
