"""Static tables cluster matches by team pair and can still be read by season."""

from itertools import groupby
from matchform.jobs.tables import match_table
from matchform.plans import inputs
from tests.helpers import write_data_folder
from tests.made_up import generate_division_history, to_result_lines


def test_matches_are_clustered_by_team_pair_across_seasons(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, match_results=to_result_lines(generate_division_history("OAK-1", 0))
    )

    table = match_table(spark, inputs.prepare_folders(spark, data_dir).matches)

    team_pair_groups = groupby(
        {row.home_team, row.away_team} for row in table.read().collect()
    )
    assert [len(list(group)) for _, group in team_pair_groups] == [10] * 15
    assert table.read([2021]).count() == 30
