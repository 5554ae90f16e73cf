"""Tests that diffing two feature tables requires a single shuffle."""

from matchform.operators import form, updates
from matchform.schema import MATCH_KEY
from matchform.sources.scratch import materialize
from tests.helpers import create_match_df, collect_shuffle_row_counts
from tests.made_up import generate_division_history


def test_diff_features_uses_single_shuffle(spark):
    *earlier_matches, last_match = generate_division_history("OAK-1", 0)
    histories = (
        [*earlier_matches, last_match],
        [*earlier_matches, last_match | {"fthg": 40}],
    )
    old_df, new_df = (
        materialize(form.match_features(create_match_df(spark, history)))
        for history in histories
    )

    changes_df = updates.diff_features(old_df, new_df, MATCH_KEY)

    assert len(collect_shuffle_row_counts(changes_df)) == 1
    assert [(row.change_type, row.fthg) for row in changes_df.collect()] == [
        ("changed", 40)
    ]
