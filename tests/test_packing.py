"""Tests that bit-packed shuffles are lossless and are used to build the match and feature tables."""

import re
from datetime import date

import pyarrow.parquet as pq

from matchform.jobs.results import store_clean_matches
from matchform.operators.packing import repartition_packed
from matchform.sources.scratch import materialize
from matchform.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, get_executed_plan, create_input_df
from tests.made_up import generate_division_history, to_result_lines


def test_packed_shuffle_preserves_values_that_do_not_fit_bit_fields(spark):
    schema = "team string, row_id bigint, match_date date, fthg int, ftr string, gf_last_5 double, ga_last_5 double"
    base_row = ("Ash", 7, date(2024, 1, 1), 2, "H", 9.0, 0.0)
    edge_cases = (
        [],
        [-1, 2**35 - 1, 2**63 - 1],
        [date(1904, 2, 29)],
        [15, 99, -1],
        ["", "AD", "h"],
        [63.0, 0.5],
        [1e30],
    )
    rows = [
        (*base_row[:i], value, *base_row[i + 1 :])
        for i, values in enumerate(edge_cases)
        for value in (*values, None)
    ]

    shuffled_df = repartition_packed(
        materialize(create_local_dataframe(spark, [base_row, *rows], schema)), "team"
    )

    assert_same_rows(shuffled_df, [base_row, *rows])
    assert re.search(
        r"\[team#\d+, _word_0#\w+, _word_1#\w+\], false, \[_unusual#\d+\]",
        get_executed_plan(shuffled_df),
    )


def test_match_table_colocates_both_legs_and_uses_zstd(spark, tmp_path):
    store_clean_matches(
        create_input_df(
            spark,
            "match_results",
            to_result_lines(generate_division_history("OAK-1", 0)),
        ),
        str(tmp_path),
    )

    files = list(tmp_path.glob("*/*/*.parquet"))
    assert files
    for file in map(pq.ParquetFile, files):
        pairs = [
            {row["home_team"], row["away_team"]} for row in file.read().to_pylist()
        ]
        assert pairs[::2] == pairs[1::2]
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
