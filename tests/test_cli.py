"""End-to-end CLI tests, from synthetic season files to a match report."""

from itertools import permutations

import pytest

from matchform.cli import main
from matchform.sources.stored import StoredTable
from tests.helpers import assert_same_rows
from tests.made_up import generate_division_history, to_season_csv, make_team_names


def test_build_train_and_analyse(spark, tmp_path, capsys):
    (tmp_path / "EPL_all.csv").write_text(
        to_season_csv(generate_division_history("ELM-1", 4)), encoding="utf-8"
    )
    features_dir = f"{tmp_path}/features"
    models_dir = f"{tmp_path}/models"

    main(["build-features", str(tmp_path), features_dir, "--strict"])
    main(["train-winner", features_dir, models_dir, "--split-date", "2024-08-01"])
    main(["train-goals", features_dir, models_dir])
    main(["train-market", "btts", features_dir, models_dir])
    main(["train-market", "over_2_5", features_dir, models_dir])
    main(
        [
            "analyse",
            features_dir,
            models_dir,
            *make_team_names("ELM-1")[:2],
            "--all-models",
        ]
    )

    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "with_history",
            "macro_f1",
            "over_accuracy",
            "CONFIDENCE",
            "scoreline",
        )
    )
    assert all(
        text in stdout
        for text in ("Goals Conceded (Last 5)", "btts_call", "over_model_call")
    )


def test_train_from_files_stores_full_report_and_teams_output_is_sorted(
    spark, tmp_path, capsys
):
    (tmp_path / "EPL_all.csv").write_text(
        to_season_csv(generate_division_history("ELM-1", 4)), encoding="utf-8"
    )

    main(
        [
            "train-from-files",
            str(tmp_path),
            f"{tmp_path}/work",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    main(["teams", f"{tmp_path}/work/features"])

    report_df = StoredTable(spark, f"{tmp_path}/work/models/report").read()
    assert {row.section for row in report_df.collect()} == {
        "winner",
        "goals",
        "report",
        "confusion",
        "sample",
    }
    assert sorted(
        make_team_names("ELM-1"), key=capsys.readouterr().out.index
    ) == sorted(make_team_names("ELM-1"))


def test_division_option_treats_season_files_as_one_division(spark, tmp_path):
    (tmp_path / "EPL_all.csv").write_text(
        to_season_csv(generate_division_history("ELM-1", 4)), encoding="utf-8"
    )

    main(
        [
            "run-all",
            str(tmp_path),
            f"{tmp_path}/work",
            "--division",
            "all",
            "--output",
            f"{tmp_path}/out",
        ]
    )

    predicted_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .filter("status = 'ok'")
        .select("home_team", "away_team")
    )
    assert_same_rows(predicted_df, permutations(make_team_names("ELM-1"), 2))


def test_missing_input_exits_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["train-winner", f"{tmp_path}/absent", f"{tmp_path}/models"])

    assert (
        capsys.readouterr().err
        == f"matchform: No complete table is stored at {tmp_path}/absent\n"
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])

    assert "elo_ratings" in capsys.readouterr().out
