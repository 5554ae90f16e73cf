"""Tests for decision rule thresholds and for classification metrics on a known confusion matrix."""

import random

import pytest
from pyspark.sql import functions as F

from matchform.functions import metrics
from matchform.functions.decisions import (
    RECOMMENDATION_COLUMNS,
    build_recommendation_columns,
    build_report_labels,
)
from matchform.models.evaluation import classification_report
from matchform.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows

FORECAST_SCHEMA = (
    "p_home double, p_draw double, p_away double, exp_home double, exp_away double"
)
DRAW = "Draw / Double Chance"


def create_decisions_df(spark, forecasts):
    teams = {"home_team": F.lit("Ash"), "away_team": F.lit("Birch")}
    return (
        create_local_dataframe(spark, forecasts, FORECAST_SCHEMA)
        .withColumns(teams)
        .withColumns(build_recommendation_columns())
    )


def test_recommendations_at_threshold_boundaries(spark):
    cases = {
        (0.55, 0.25, 0.20, 1.5, 1.01): (
            "H",
            True,
            "green",
            "Ash Win",
            "Over 2.5 Goals",
        ),
        (0.549, 0.251, 0.20, 1.5, 1.0): (
            "H",
            False,
            "yellow",
            "Ash Win",
            "Under 2.5 Goals",
        ),
        (0.30, 0.28, 0.42, 1.0, 2.0): (
            "A",
            True,
            "yellow",
            "Birch Win",
            "Over 2.5 Goals",
        ),
        (0.30, 0.281, 0.419, 1.0, 1.0): (
            "A",
            False,
            "red",
            "Birch Win",
            "Under 2.5 Goals",
        ),
        (0.20, 0.60, 0.20, 1.6, 1.6): ("D", True, "green", DRAW, "Under 2.5 Goals"),
        (0.40, 0.40, 0.20, 1.0, 1.0): ("D", False, "red", DRAW, "Under 2.5 Goals"),
        (0.40, 0.20, 0.40, 1.3, 1.3): ("A", True, "red", "Birch Win", "Over 2.5 Goals"),
    }

    for row in create_decisions_df(spark, cases).collect():
        markets = row.primary_market, row.secondary_market
        actual = (
            row.predicted_result,
            row.predicted_over,
            row.confidence_marker,
            *markets,
        )
        assert actual == cases[row[:5]]
        assert ("Ash" in row.narrative, "Birch" in row.narrative) == (
            actual[0] == "H",
            actual[0] == "A",
        )


def test_null_forecast_yields_null_recommendations_and_labels(spark):
    row = (
        create_decisions_df(spark, [(None,) * 5])
        .withColumns(build_report_labels())
        .select(*RECOMMENDATION_COLUMNS, *build_report_labels())
        .first()
    )

    assert set(row) == {None}


def test_label_rounding_matches_python_float_formatting(spark):
    rng = random.Random(0)
    forecasts = [
        (n / 2000, rng.random(), 0.0, n / 200, n % 2 * rng.uniform(0, 9))
        for n in range(2001)
    ]

    for row in (
        create_decisions_df(spark, forecasts)
        .withColumns(build_report_labels())
        .collect()
    ):
        assert row.scoreline == f"{row.exp_home:.1f} - {row.exp_away:.1f}"
        assert row.total_text == f"{row.exp_home + row.exp_away:.2f}"
        assert (row.home_pct, row.draw_pct) == (
            f"{row.p_home:.1%}",
            f"{row.p_draw:.1%}",
        )


@pytest.fixture(scope="module")
def never_a_draw(spark):
    """Return 740 predictions from a model that never predicts a draw."""
    counts = {"AA": 128, "AH": 121, "DA": 50, "DH": 117, "HA": 68, "HH": 256}
    pairs = [pair for pair, n in counts.items() for _ in range(n)]
    return create_local_dataframe(spark, pairs, "ftr string, predicted_result string")


@pytest.mark.parametrize(
    ("predicted", "figures"),
    [("predicted_result", (0.518919, 0.381030)), ("'H'", (0.437838, 0.203008))],
)
def test_macro_f1_includes_classes_that_are_never_predicted(
    never_a_draw, predicted, figures
):
    label_and_prediction = F.col("ftr"), F.expr(predicted)

    actual = never_a_draw.agg(
        metrics.accuracy(*label_and_prediction), metrics.macro_f1(*label_and_prediction)
    ).first()

    assert tuple(actual) == pytest.approx(figures, abs=1e-6)


def test_classification_report(never_a_draw):
    expected = [
        ("Away (A)", 0.52, 0.51, 0.52, 249),
        ("Draw (D)", 0.0, 0.0, 0.0, 167),
        ("Home (H)", 0.52, 0.79, 0.63, 324),
        ("accuracy", None, None, 0.52, 740),
        ("macro avg", 0.35, 0.43, 0.38, 740),
        ("weighted avg", 0.40, 0.52, 0.45, 740),
    ]

    assert_same_rows(classification_report(never_a_draw), expected, tolerance=0.005)
