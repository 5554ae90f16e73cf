"""Tests for jobs that ingest a folder of season files. All file contents are synthetic."""

import os
from datetime import date
from itertools import permutations

import pytest

from matchform.jobs import end_to_end, seasons, training
from matchform.jobs.tables import feature_table
from matchform.operators.season_files import deduplicate_matches
from matchform.sources.raw_folder import download_log, restore_season_folder
from matchform.sources.stored import StoredTable
from tests.brute_force import BruteForceReference
from tests.helpers import assert_same_rows, connect_duckdb, create_input_df
from tests.made_up import (
    at,
    generate_division_history,
    make_match,
    to_season_csv,
    make_team_names,
)

HEADER = "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\n"


def write_raw_folder(path, files):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def snapshot_files(path):
    return {
        file: (file.stat().st_mtime_ns, file.read_bytes())
        for file in path.rglob("*")
        if file.is_file()
    }


def test_loading_fails_when_no_file_matches_pattern(spark, tmp_path):
    raw_dir = write_raw_folder(tmp_path / "raw", {"epl_2020.csv": HEADER})

    with pytest.raises(FileNotFoundError, match=r"EPL_\*.csv"):
        seasons.load_season_files(spark, raw_dir, f"{tmp_path}/rejects")


def test_rejects_are_quarantined_with_reason_and_raw_files_are_unchanged(
    spark, tmp_path
):
    lines = [
        "1/8/20,Ash,Birch,1,0,H",
        "31/2/20,Ash,Elm,1,0,H",
        "2/8/20,Ash,Fir,x,0,H",
        '3/8/20,"Broken,Ash,,,',
        "4/8/20,Yew,Ash,2.0,2,D",
    ]
    files = {
        "EPL_a.csv": HEADER + "\n".join(lines),
        "EPL_b.csv": "Date,FTR,HomeTeam\n",
        "EPL_c.csv": "",
    }
    raw_dir = write_raw_folder(tmp_path / "raw", files)
    before = snapshot_files(tmp_path / "raw")

    loaded_df = seasons.load_season_files(spark, raw_dir, f"{tmp_path}/rejects")

    assert_same_rows(loaded_df.select("home_team", "fthg"), [("Ash", 1), ("Yew", 2)])
    assert_same_rows(
        seasons.rejects_table(spark, f"{tmp_path}/rejects").read(),
        [
            ("EPL_a.csv", 3, "bad_date", "31/2/20,Ash,Elm,1,0,H"),
            ("EPL_a.csv", 4, "bad_goals", "2/8/20,Ash,Fir,x,0,H"),
            ("EPL_b.csv", 1, "missing_columns", "AwayTeam,FTHG,FTAG"),
            ("EPL_c.csv", 1, "missing_columns", HEADER.strip()),
        ],
    )
    assert snapshot_files(tmp_path / "raw") == before


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("Date,HomeTeam\n", "line 1: missing_columns"),
        (HEADER + "31/2/20,Ash,Elm,1,0,H", "line 2: bad_date"),
    ],
)
def test_strict_loading_fails_on_invalid_input(spark, tmp_path, text, message):
    raw_dir = write_raw_folder(tmp_path / "raw", {"EPL_a.csv": text})

    with pytest.raises(ValueError, match=f"EPL_a.csv, {message}"):
        seasons.load_season_files(spark, raw_dir, f"{tmp_path}/rejects", strict=True)


def test_deduplication_prefers_last_modified_file_without_download_log(spark, tmp_path):
    file_contents = (
        to_season_csv([make_match(date(2020, 8, 1), "Ash", "Birch", goals)])
        for goals in (5, 1)
    )
    files = dict(zip(("EPL_a.csv", "EPL_b.csv"), file_contents))
    raw_dir = write_raw_folder(tmp_path / "raw", files)
    os.utime(f"{raw_dir}/EPL_b.csv", (0, 86_400))

    assert (
        deduplicate_matches(
            seasons.load_season_files(spark, raw_dir, f"{tmp_path}/rejects")
        )
        .first()
        .fthg
        == 5
    )


def test_column_layout_and_duplicates_do_not_affect_feature_table(spark, tmp_path):
    history = generate_division_history("ELM-1", 1, [2020, 2021])
    reordered_csv = to_season_csv(
        history + history[:7],
        ("FTR", "Crowd", "AwayTeam", "FTAG", "FTHG", "HomeTeam", "Date"),
    )
    output_dir = f"{tmp_path}/features"

    first_counts = seasons.build_feature_table(
        spark,
        write_raw_folder(tmp_path / "a", {"EPL_1.csv": to_season_csv(history)}),
        output_dir,
    )
    before = feature_table(spark, output_dir).read().collect()
    second_counts = seasons.build_feature_table(
        spark,
        write_raw_folder(tmp_path / "b", {"EPL_1.csv": reordered_csv}),
        output_dir,
    )

    assert (first_counts, second_counts) == ((60, 0, 30), (67, 7, 30))
    assert_same_rows(feature_table(spark, output_dir).read(), before)


def test_insufficient_history_yields_empty_feature_table(spark, tmp_path):
    raw_dir = write_raw_folder(
        tmp_path / "raw", {"EPL_1.csv": HEADER + "1/8/20,Ash,Birch,1,0,H"}
    )

    assert seasons.build_feature_table(spark, raw_dir, f"{tmp_path}/features") == (
        1,
        0,
        0,
    )


def test_register_files_upserts_by_file_name(spark, tmp_path):
    def register(*files):
        rows = [
            {
                "file_name": name,
                "file_text": text,
                "downloaded_at": at(date(2021, 1, 1)),
            }
            for name, text in files
        ]
        return seasons.register_files(
            create_input_df(spark, "season_files", rows), str(tmp_path)
        ).select("file_name", "status")

    register(("EPL_a.csv", ""), ("notes.txt", ""))

    assert_same_rows(
        register(("EPL_a.csv", HEADER)),
        [("EPL_a.csv", "loaded"), ("notes.txt", "ignored")],
    )


def test_restore_writes_only_to_new_folder_and_handles_unsafe_file_names(
    spark, tmp_path
):
    names = [
        "EPL_2020-08-01T10:00.csv",
        "EPL_2020/21.csv",
        f"EPL_{'é' * 300}.csv",
        "../EPL_a.csv",
        "notes 1/2.txt",
        "",
    ]
    rows = [
        {"file_name": name, "file_text": HEADER + "1/8/20,Ash,Birch,1,0,H"}
        for name in names
    ]

    with pytest.raises(FileExistsError):
        restore_season_folder(
            create_input_df(spark, "season_files", rows), str(tmp_path)
        )
    restore_season_folder(
        create_input_df(spark, "season_files", rows), f"{tmp_path}/raw"
    )

    assert os.listdir(tmp_path) == ["raw"]
    loaded_df = seasons.load_season_files(
        spark, f"{tmp_path}/raw", f"{tmp_path}/rejects"
    )
    assert_same_rows(loaded_df.select("file_name"), zip(names[:3]))


def test_file_with_unsupported_name_is_quarantined(spark, tmp_path):
    text = HEADER + "1/8/20,Ash,Birch,1,0,H"
    raw_dir = write_raw_folder(
        tmp_path / "raw", {"EPL_10:00.csv": text, "EPL_é 5%.csv": text}
    )

    loaded_df = seasons.load_season_files(spark, raw_dir, f"{tmp_path}/rejects")

    assert_same_rows(loaded_df.select("file_name"), [("EPL_é 5%.csv",)])
    rejects_df = seasons.rejects_table(spark, f"{tmp_path}/rejects").read()
    assert_same_rows(
        rejects_df.select("file_name", "reason"), [("EPL_10:00.csv", "bad_file_name")]
    )


@pytest.mark.parametrize("logged", [[], ["ELM-1"]], ids=["no log", "one file logged"])
def test_files_without_a_division_are_reported_and_not_paired(spark, tmp_path, logged):
    csv_by_division = {
        name: to_season_csv(generate_division_history(name, seed))
        for seed, name in enumerate(("ELM-1", "ELM-2"))
    }
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        {f"EPL_{name}.csv": text for name, text in csv_by_division.items()},
    )
    for name in logged:
        entry_df = create_input_df(
            spark, "season_files", [{"file_name": f"EPL_{name}.csv", "division": name}]
        )
        download_log(spark, raw_dir).upsert(entry_df.drop("file_text"))

    recommendations_df = end_to_end.recommend_from_season_files(
        spark, raw_dir, f"{tmp_path}/work"
    )

    expected = [
        pair for name in logged for pair in permutations(make_team_names(name), 2)
    ]
    assert_same_rows(recommendations_df.select("home_team", "away_team"), expected)
    unassigned_df = StoredTable(spark, f"{tmp_path}/work/unplaced_files").read()
    assert_same_rows(
        unassigned_df,
        [(f"EPL_{name}.csv",) for name in csv_by_division if name not in logged],
    )


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, made_up_dir, tmp_path, monkeypatch
):
    raw_dir = f"{tmp_path}/raw"
    work_dir = tmp_path / "work"
    restore_season_folder(
        spark.read.parquet(f"{made_up_dir}/season_files.parquet"), raw_dir
    )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "train_goals", raise_interrupted)
        end_to_end.recommend_from_season_files(spark, raw_dir, str(work_dir))
    partial_output_dir = work_dir / "recommendations" / "v000001-parquet"
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-0.parquet").write_text("cut off")
    files_before_resume = snapshot_files(work_dir)

    monkeypatch.setattr(training, "train_winner", raise_interrupted)
    monkeypatch.setattr(seasons, "store_season_features", raise_interrupted)
    resumed_df = end_to_end.recommend_from_season_files(
        spark, f"{tmp_path}/gone", str(work_dir)
    )

    assert files_before_resume.items() <= snapshot_files(work_dir).items()
    expected = BruteForceReference(
        connect_duckdb(made_up_dir)
    ).season_files_to_recommendations()
    assert_same_rows(resumed_df.drop("narrative"), expected, tolerance=1e-5)
