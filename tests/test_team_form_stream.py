"""The team form stream stores its state in tables and counts late, duplicate and corrected records exactly once."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from matchform.operators import form
from matchform.operators.cleaning import (
    changed_matches,
    clean_matches,
    filter_valid_lines,
)
from matchform.schema import MATCH_RESULTS_SCHEMA
from matchform.sources.scratch import materialize
from tests.helpers import assert_same_rows, create_input_df
from tests.made_up import make_match, to_result_lines, table


def compute_batch_form(spark, lines):
    return form.current_form(
        clean_matches(create_input_df(spark, "match_results", lines))
    )


def test_chunked_form_update_for_skewed_team_matches_batch_result(spark):
    # Simulate a hot key: a synthetic placeholder team with many matches per day.
    matches = [
        make_match(
            date(2021, 1, 1) + timedelta(n // 50),
            *("TBC", f"Guest {n}" if n % 9 else None)[:: 1 if n % 7 else -1],
        )
        for n in range(300)
    ]
    lines = to_result_lines(
        [*matches, *(line | {"fthg": n} for n, line in enumerate(matches[-9:]))]
    )
    first_batch_df, second_batch_df = (
        filter_valid_lines(create_input_df(spark, "match_results", lines[start::2]), ())
        for start in (0, 1)
    )
    existing_matches_df = materialize(changed_matches(first_batch_df, None))

    initial_form_df = materialize(
        form.update_current_form(existing_matches_df, None, min_piece_rows=1)
    )
    updated_form_df = form.update_current_form(
        materialize(changed_matches(second_batch_df, existing_matches_df)),
        initial_form_df,
        min_piece_rows=1,
    )

    assert_same_rows(
        updated_form_df.select(*form.CURRENT_FORM_COLUMNS),
        compute_batch_form(spark, lines),
    )
