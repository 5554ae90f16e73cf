"""Tests that form as of scoring time is computed without a self-join on the feature table."""

from matchform.operators import serving
from matchform.plans import inputs
from matchform.schema import side_features
from tests.helpers import collect_shuffle_row_counts


def test_served_form_lags_features_per_side_in_two_shuffles(spark, made_up_dir):
    served_df = serving.with_form_as_served(inputs.stored_features(spark, made_up_dir))
    previous_features = {}

    assert len(collect_shuffle_row_counts(served_df)) == 2
    for row in sorted(
        served_df.collect(),
        key=lambda row: (row.match_date, row.home_team, row.away_team),
    ):
        for side in ("home", "away"):
            assert row[f"{side}_served"] == previous_features.get(
                (side, row[f"{side}_team"])
            )
            previous_features[side, row[f"{side}_team"]] = tuple(
                row[name] for name in side_features(side)
            )
