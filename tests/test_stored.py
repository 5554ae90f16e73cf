"""StoredTable writes are atomic and preserve the data written."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from matchform.sources import folders
from matchform.sources.scratch import materialize, materialized_briefly
from matchform.sources.stored import StoredTable
from matchform.sources.tables import create_local_dataframe
from matchform.sources.versions import (
    commit_path,
    list_live_versions,
    list_superseded_paths,
)
from tests.helpers import assert_same_rows

TABLE_SCHEMA = "team string, points int"
CHANGES_SCHEMA = f"{TABLE_SCHEMA}, is_deleted boolean"


def test_reading_missing_table_raises_error_with_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        StoredTable(spark, f"{tmp_path}/nowhere").read()


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), ["team"]).replace(
        create_local_dataframe(spark, [("Ash", 1)], TABLE_SCHEMA)
    )
    points_expr = "int(if(id = 3, raise_error('lost'), id)) AS points"
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "string(id) AS team", points_expr
    )

    with pytest.raises(SparkRuntimeException):
        write(table, failing_df)

    assert_same_rows(table.read(), [("Ash", 1)])
    assert_same_rows(
        write(table, table.read().selectExpr("team", "points + 1 AS points")).read(),
        [("Ash", 2)],
    )


def test_upsert_inserts_updates_and_deletes_before_and_after_compaction(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), ["team"], compact_after=3)
    expected = {}
    for changes in (
        [("Ash", 1, False), (None, 2, False), ("Elm", 0, True)],
        [("Ash", 3, False), ("Birch", 4, False)],
        [("Birch", 0, True), (None, 5, False)],
        [("Birch", 6, False), ("Ash", 0, True)],
        [],
    ):
        table.upsert(create_local_dataframe(spark, changes, CHANGES_SCHEMA))
        expected |= {
            team: None if is_deleted else points for team, points, is_deleted in changes
        }
        assert_same_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )

    assert [version.kind for version in list_live_versions(spark, table.folder)] == [
        "parquet",
        "changes",
    ]
    retained_dirs = [
        Path(path).name
        for path in list_superseded_paths(spark, table.folder)
        if Path(path).is_dir()
    ]
    assert retained_dirs == [
        "v000001-parquet",
        "v000002-changes",
        "v000003-changes",
        "v000004-changes",
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    base_df = spark.range(50_000).selectExpr("string(id) AS team", "int(id) AS points")
    table = StoredTable(spark, str(tmp_path), ["team"], compact_after=2).replace(
        base_df
    )

    for change in (
        ("1", 0, True),
        ("2", -2, False),
        ("2", -3, False),
        ("Ash", -4, False),
    ):
        table.upsert(create_local_dataframe(spark, [change], CHANGES_SCHEMA))

    assert [version[:2] for version in list_live_versions(spark, table.folder)] == [
        (1, "parquet"),
        (8, "digest"),
    ]
    assert_same_rows(
        table.read().filter("points < 4"), [("0", 0), ("2", -3), ("3", 3), ("Ash", -4)]
    )


def test_upsert_avoids_listing_and_adds_few_filesystem_calls_as_commit_log_grows(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), ["team"]).replace(
        create_local_dataframe(spark, [("Ash", 1)], TABLE_SCHEMA)
    )
    original_resolve = folders.resolve
    calls_by_commit_count = {}
    first_commit = Path(commit_path(table.folder, 1)).read_bytes()
    monkeypatch.delattr(folders, "child_names")

    for n_commits in (10, 10_000):
        for path in (
            Path(commit_path(table.folder, version))
            for version in range(1, n_commits + 1)
        ):
            if not path.exists():
                path.write_bytes(first_commit)
        calls = calls_by_commit_count.setdefault(n_commits, [])
        monkeypatch.setattr(
            folders,
            "resolve",
            lambda *args, calls=calls: calls.append(args) or original_resolve(*args),
        )
        table.upsert(
            create_local_dataframe(spark, [("Birch", n_commits)], TABLE_SCHEMA)
        )

    assert len(calls_by_commit_count[10_000]) < len(calls_by_commit_count[10]) + 50
    assert_same_rows(table.read(), [("Ash", 1), ("Birch", 10_000)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic team names covering the characters and values that CSV treats specially.
    team_names = [
        " Ash ",
        'The "Owls"',
        '"',
        "a,b",
        "back\\slash",
        'end\\"',
        "#1",
        "tab\t",
        "mid\rline",
        " ",
        "null",
    ]
    team_names.append("Ærø \U0001d400")
    csv_schema = "day date, team string, points double"
    rows = [(date(1904, 2, 29), name, 7.0) for name in team_names]

    table = StoredTable(spark, str(tmp_path), csv_schema=csv_schema).replace(
        create_local_dataframe(spark, rows, csv_schema), "csv"
    )

    assert_same_rows(table.read(), rows)
    assert all(
        part_file.read_text().startswith("day,team,points\n1904-02-29,")
        for part_file in tmp_path.glob("*/*.csv")
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_materialization_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))

    with materialized_briefly(retained_df) as temp_df:
        assert temp_df.count() == 3

    assert not any(folders.exists(spark, path) for path in temp_df.inputFiles())
    assert retained_df.count() == 3
