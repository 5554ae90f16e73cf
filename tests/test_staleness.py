"""Tests for served form staleness when a team's matches are split into chunks."""

from functools import partial

from matchform.operators import serving
from matchform.plans import form_sql, inputs
from matchform.sources.scratch import materialize
from tests.helpers import assert_same_rows, connect_duckdb


def test_missed_matches_are_counted_across_chunks(
    spark, made_up_dir, settings, monkeypatch
):
    matches_df = inputs.stored_matches(spark, made_up_dir)
    served_df = materialize(
        serving.latest_form(inputs.stored_features(spark, made_up_dir))
    )
    monkeypatch.setattr(
        serving, "with_pieces", partial(serving.with_pieces, min_piece_rows=1)
    )
    settings({"spark.sql.shuffle.partitions": "50"})

    expected = (
        connect_duckdb(made_up_dir).sql(form_sql.SERVED_FORM_STALENESS).fetchall()
    )
    assert_same_rows(serving.served_form_staleness(served_df, matches_df), expected)
