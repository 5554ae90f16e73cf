"""Incremental updates to the match and feature tables from the result feed."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from matchform.jobs import results
from matchform.jobs.tables import feature_table, match_table
from matchform.operators.updates import changed_since
from matchform.plans import feeds_sql
from matchform.schema import MATCH_KEY, SCORE_COLUMNS
from matchform.sources import folders
from matchform.sources.stored import StoredTable
from matchform.sources.tables import read_table
from tests.helpers import assert_same_rows, connect_duckdb, create_input_df
from tests.made_up import at, generate_division_history


@pytest.fixture
def messages(spark, made_up_dir):
    return read_table(spark, made_up_dir, "result_updates")


@pytest.fixture
def match_folder(spark, made_up_dir, tmp_path):
    results.store_clean_matches(
        read_table(spark, made_up_dir, "match_results"), f"{tmp_path}/matches"
    )
    return f"{tmp_path}/matches"


def test_merge_handles_out_of_order_and_duplicate_messages(
    spark, made_up_dir, messages, match_folder, tmp_path
):
    is_revision = "unix_seconds(issued_at) % 86400 > 20 * 3600"
    expected = connect_duckdb(made_up_dir).sql(feeds_sql.MERGED_MATCHES).fetchall()

    def merge(batch_df):
        merged_df = results.merge_updates(batch_df, match_folder, f"{tmp_path}/bad")
        return merged_df.select(*MATCH_KEY, *SCORE_COLUMNS, "origin", "update_id")

    merge(messages.filter(is_revision))
    assert_same_rows(merge(messages.filter(f"NOT ({is_revision})")), expected)
    assert_same_rows(merge(messages), expected)
    reason_counts = Counter(
        row.reason
        for row in StoredTable(spark, f"{tmp_path}/bad", ["update_id"]).read().collect()
    )
    assert reason_counts == {
        "unknown_kind": 3,
        "incomplete_score": 2,
        "bad_date": 1,
        "bad_teams": 1,
        "bad_goals": 1,
    }


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, messages, match_folder, tmp_path, monkeypatch
):
    feature_folder = f"{tmp_path}/features"
    results.store_match_features(spark, match_folder, feature_folder)
    results.merge_updates(messages, match_folder, f"{tmp_path}/bad")
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match="write_new_text"
    ):
        patch.delattr(folders, "write_new_text")
        results.refresh_features(spark, match_folder, feature_folder)
    results.merge_updates(messages, match_folder, f"{tmp_path}/bad")

    changes_df = results.refresh_features(spark, match_folder, feature_folder)

    assert {row.change_type for row in changes_df.collect()} == {
        "added",
        "changed",
        "removed",
    }
    assert results.refresh_features(spark, match_folder, feature_folder).isEmpty()
    rebuilt_df = results.store_match_features(
        spark, match_folder, f"{tmp_path}/rebuilt"
    )
    assert_same_rows(feature_table(spark, feature_folder).read(), rebuilt_df)


def create_updates_df(spark, lines):
    metadata = {
        "change_kind": "result",
        "issued_at": at(date(2025, 5, 1)),
        "received_at": at(date(2025, 5, 1)),
    }
    return create_input_df(
        spark,
        "result_updates",
        [line | metadata | {"update_id": n} for n, line in enumerate(lines)],
    )


def test_merge_reads_only_affected_season_partitions(spark, match_folder, tmp_path):
    history = generate_division_history("OAK-1", 0)
    other_season_files = list(Path(match_folder).glob("*/*=202[1-3]/*.parquet"))
    for file in other_season_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")

    updates_df = create_updates_df(
        spark, [history[0] | {"fthg": 9}, history[-1] | {"fthg": 8}]
    )
    results.merge_updates(updates_df, match_folder, f"{tmp_path}/bad")

    updated_matches_df = (
        match_table(spark, match_folder)
        .read([2020, 2024])
        .filter("update_id IS NOT NULL")
    )
    assert other_season_files
    assert_same_rows(
        updated_matches_df.select("fthg", "loaded_score.fthg"),
        [(9, history[0]["fthg"]), (8, history[-1]["fthg"])],
    )


def test_changed_since_ignores_no_op_updates_and_duplicate_messages(
    spark, match_folder, tmp_path
):
    table, (first_match, second_match, *_) = match_table(
        spark, match_folder
    ), generate_division_history("OAK-1", 0)

    for expected in ([(second_match["match_date"],)], []):
        version = table.version()
        results.merge_updates(
            create_updates_df(spark, [first_match, second_match | {"fthg": 9}]),
            match_folder,
            f"{tmp_path}/bad",
        )
        assert_same_rows(
            changed_since(table.read(), version).select("match_date"), expected
        )


def test_quarantine_preserves_all_raw_columns(spark, made_up_dir, tmp_path):
    raw_df = read_table(spark, made_up_dir, "match_results")

    quarantined_df = results.quarantine_lines(raw_df, str(tmp_path))

    assert quarantined_df.columns == [*raw_df.columns, "reason", "kept_row_id"]
    assert set(quarantined_df.select(raw_df.columns).collect()) < set(raw_df.collect())
