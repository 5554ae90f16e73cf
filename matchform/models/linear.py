"""Fitted linear models, stored as plain coefficients and scored with native SQL expressions.

Scoring needs no ML vectors or Python UDFs: it runs in generated code for both batch and streaming queries, and
null inputs produce null scores. A model is stored as one ``model`` struct, with the same schema for a single
model as for a table with one model per league or division.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.decisions import expected_total_goals
from matchform.schema import FEATURES, PROBABILITY_COLUMN_BY_OUTCOME
from matchform.sources.stored import StoredTable
from matchform.sources.tables import create_local_dataframe

INTERCEPT = "intercept"
MODEL_TYPE = (
    "struct<scaling: struct<features: array<string>, means: array<double>, deviations: array<double>>,"
    " weights: map<string, array<double>>>"
)

# Maps each model output to the SQL expression for its linear predictor.
Margins = Mapping[str, str]


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


@dataclass(frozen=True)
class Scaling:
    """Training means and population standard deviations of the features; constant features use a deviation of 1."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def scores(self) -> list[str]:
        """Return the SQL expression for each feature's z-score."""
        stats = zip(self.features, self.means, self.deviations)
        return [
            f"(({name} - {sql_double(mean)}) / {sql_double(std_dev)})"
            for name, mean, std_dev in stats
        ]

    def combination(self, weights: Sequence[float]) -> str:
        """Return the SQL expression for a weighted sum of the z-scores."""
        terms = zip(weights, self.scores(), strict=True)
        return " + ".join(
            f"{sql_double(weight)} * {z_score}" for weight, z_score in terms
        )


@dataclass(frozen=True)
class LinearModel:
    """Feature scaling plus, for each output, one weight per standardised feature followed by the intercept.

    The outputs are the classes seen in training for a classifier, and ``home`` and ``away`` for a goals model.
    """

    scaling: Scaling
    weights: Mapping[str, Sequence[float]]

    def margins(self) -> Margins:
        """Return the linear predictor expressions, with the weights inlined as literals."""
        return {
            output: f"{self.scaling.combination(coefficients)} + {sql_double(intercept)}"
            for output, (*coefficients, intercept) in self.weights.items()
        }


def margins_from_model_column(
    model_col: str, outputs: Sequence[str], features: Sequence[str] = FEATURES
) -> Margins:
    """Return linear predictor expressions that read each row's model from a struct column."""

    def build_margin(weights_expr: str) -> str:
        scaling_expr = f"{model_col}.scaling"
        terms = (
            f"{weights_expr}[{i}] * ({name} - {scaling_expr}.means[{i}]) / {scaling_expr}.deviations[{i}]"
            for i, name in enumerate(features)
        )
        return f"{' + '.join(terms)} + {weights_expr}[{len(features)}]"

    return {
        output: build_margin(f"{model_col}.weights['{output}']") for output in outputs
    }


def with_probabilities(
    df: DataFrame,
    margins: Margins,
    output_cols: Mapping[str, str] = PROBABILITY_COLUMN_BY_OUTCOME,
) -> DataFrame:
    """Add a probability column per class, named by `output_cols`. A class unseen in training gets exactly 0."""
    margin_cols = {label: f"_margin_{label}" for label in margins}

    def build_softmax(label: str) -> str:
        if label not in margin_cols:
            return f"if({min(margin_cols.values())} IS NULL, NULL, 0D)"
        return f"1 / ({' + '.join(f'exp({other} - {margin_cols[label]})' for other in margin_cols.values())})"

    margins_df = df.selectExpr(
        "*", *(f"{margins[label]} AS {name}" for label, name in margin_cols.items())
    )
    probabilities = (
        f"{build_softmax(label)} AS {name}" for label, name in output_cols.items()
    )
    return margins_df.selectExpr(
        f"* EXCEPT ({', '.join(margin_cols.values())})", *probabilities
    )


def with_expected_goals(df: DataFrame, margins: Margins) -> DataFrame:
    """Add the expected goals columns ``exp_home``, ``exp_away`` and ``exp_total``."""
    expected_goals = (
        f"exp({margins[side]}) AS exp_{side}" for side in ("home", "away")
    )
    return df.selectExpr("*", *expected_goals).withColumn(
        "exp_total", expected_total_goals()
    )


def weight_table(spark: SparkSession, model: LinearModel, output_col: str) -> DataFrame:
    """Return one row per output and term, with the weight and its multiplicative factor ``exp(weight)``."""
    terms = (*model.scaling.features, INTERCEPT)
    rows = (
        (output, *term)
        for output, weights in model.weights.items()
        for term in zip(terms, weights)
    )
    weights_df = create_local_dataframe(
        spark, rows, f"{output_col} string, term string, weight double"
    )
    return weights_df.withColumn("factor", F.exp("weight"))


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save the scaling and weights as a single artifact, overwriting any existing model."""
    StoredTable(spark, path).replace(
        create_local_dataframe(spark, [[asdict(model)]], f"model {MODEL_TYPE}")
    )


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest model saved at `path`."""
    try:
        model_row = StoredTable(spark, path).read().first()["model"]
    except FileNotFoundError:
        raise FileNotFoundError(
            f"No model is saved at {path}; train it first"
        ) from None
    return LinearModel(
        Scaling(**model_row.scaling.asDict()), dict(sorted(model_row.weights.items()))
    )
