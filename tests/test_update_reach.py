"""Finding the matches affected by changed results does not shuffle the match rows."""

from matchform.operators import updates
from matchform.sources.scratch import materialize
from tests.helpers import create_match_df, collect_shuffle_row_counts
from tests.made_up import generate_division_history


def test_prefilter_by_teams_does_not_shuffle_matches(spark, settings):
    matches_df = create_match_df(
        spark,
        generate_division_history("OAK-1", 0) + generate_division_history("FIR-1", 1),
    )
    teams_df = materialize(
        updates.first_match_dates(matches_df.filter("division = 'OAK-1'"))
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    affected_df = updates.prefilter_by_teams(matches_df, teams_df)

    assert max(collect_shuffle_row_counts(affected_df)) <= 6
    assert [row.division for row in affected_df.collect()] == ["OAK-1"] * 150
