"""Tests that the outlook for active seasons does not shuffle matches from other seasons."""

from matchform.models import projections
from tests.helpers import create_match_df, collect_shuffle_row_counts
from tests.made_up import generate_division_history


def test_finds_active_seasons_without_shuffling_matches(spark, settings, monkeypatch):
    matches_df = create_match_df(spark, generate_division_history("OAK-1", 0))
    prediction_exprs = (
        "'ok' AS status",
        "0.5D AS p_home",
        "0.5D AS p_draw",
        "0D AS p_away",
    )
    predictions_df = matches_df.filter("match_date = '2024-08-01'").selectExpr(
        "*", *prediction_exprs
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(projections, "materialize", lambda df: df)

    outlook_df = projections.season_outlook(matches_df, predictions_df)

    assert max(collect_shuffle_row_counts(outlook_df)) < 30
    assert [row.played for row in outlook_df.collect()] == [10] * 6
