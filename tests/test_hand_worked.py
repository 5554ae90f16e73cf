"""Tests of query output against hand-computed results. All teams, scores and forecasts are synthetic."""

from datetime import date, timedelta
from math import exp, log

import pytest
from pyspark.sql import functions as F

from matchform.functions.dates import parse_match_date
from matchform.plans import features, forecasts, matches, seasons
from matchform.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, write_data_folder
from tests.made_up import FIRST_ID, at, make_match, to_result_lines
from tests.test_form import SCORES, make_weekly_matches

DAY = date(2024, 1, 6)
HEADER = "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"


def test_parse_match_date(spark):
    expected = {
        "01/08/2023": date(2023, 8, 1),
        " 1/8/23 ": date(2023, 8, 1),
        "2023-08-01": date(2023, 8, 1),
        "31/12/68": date(2068, 12, 31),
        "1/1/69": date(1969, 1, 1),
        "29/02/2000": date(2000, 2, 29),
        "1/1/1900": date(1900, 1, 1),
        "2099-12-31": date(2099, 12, 31),
    } | dict.fromkeys(
        (
            "29/02/1900",
            "31/12/1899",
            "2100-01-01",
            "8/13/23",
            "1/8/023",
            "2023-8-1",
            "1.8.23",
            "",
            None,
        )
    )

    input_df = create_local_dataframe(spark, zip(expected), "text string")

    assert (
        dict(input_df.select("text", parse_match_date(F.col("text"))).collect())
        == expected
    )


@pytest.fixture(scope="module")
def derby(tmp_path_factory):
    """Write twelve weekly matches. The last two have features: 3-0 on 25 July and 1-1 on the train/test split date.

    Ash plays at home first. It earns 3 1 0 0 1 3 3 1 0 0 3 1 points, scores 2 1 0 2 1 2 4 0 1 1 3 1 goals and concedes
    0 1 1 3 1 0 1 0 2 2 0 1. Birch earns 0 1 3 3 1 0 0 1 3 3 0 1. Each result is loaded on the evening of the match.
    """
    history = [
        match
        | {
            "match_date": match["match_date"] - timedelta(7),
            "league": "OAK",
            "division": f"OAK-{index}",
        }
        for index, match in enumerate(make_weekly_matches(SCORES))
    ]
    results = [
        row | {"loaded_at": at(match["match_date"], hours=22)}
        for row, match in zip(to_result_lines(history), history)
    ]
    # The tenth match is first loaded as 2-2 and not corrected until the start of the eleventh match's date.
    results.append(results[9] | {"row_id": 1, "ftag": 2, "ftr": "D"})
    results[9]["loaded_at"] = at(date(2023, 7, 25))
    results.append(results[0] | {"row_id": 2, "league": None, "ftr": None})
    request_rows = [
        (1, "Ash", "Birch", at(date(2023, 8, 2), seconds=-1)),
        (1, "Ash", "Birch", at(date(2023, 8, 2), seconds=-1)),
        (2, "Ash", "Nobody", at(date(2023, 6, 14))),
    ]
    requests = [
        dict(zip(("request_id", "home_team", "away_team", "requested_at"), row))
        for row in request_rows
    ]
    leagues = [{"league": "OAK", "league_name": "Oak League", "country": "Arboria"}]
    return write_data_folder(
        tmp_path_factory.mktemp("derby"),
        match_results=results,
        fixture_requests=requests,
        leagues=leagues,
    )


DERBY_RATES = (12, 5 / 12, 4 / 12, 3 / 12, 18 / 12, 12 / 12, 5 / 12, 7 / 12)


def test_detects_result_code_conflicts_same_day_clashes_and_name_variants(
    spark, tmp_path
):
    next_week = DAY + timedelta(7)
    history = [
        make_match(DAY, None, "Ash Town", 1, 1, ftr="H"),
        make_match(DAY, "Ash Town", "Birch", 0, 2, ftr="a"),
        make_match(DAY, "Elm", "Ash Town"),
        make_match(next_week, "ASH \xa0TOWN ", "Élm"),
        make_match(next_week, "ASH \xa0TOWN ", "Élm"),
    ]
    data_dir = write_data_folder(tmp_path, match_results=to_result_lines(history))

    conflicts_df = matches.result_code_conflicts(spark, data_dir).select(
        "ftr", "derived_result", "problem"
    )

    assert_same_rows(
        conflicts_df, [("H", "D", "contradicts_score"), ("a", "A", "unknown_code")]
    )
    assert_same_rows(
        matches.same_day_clashes(spark, data_dir),
        [("Ash Town", DAY, 3, 1, FIRST_ID + 1, FIRST_ID)],
    )
    expected_variants = [
        ("Ash Town", "Ash Town", 3, 2),
        ("ASH \xa0TOWN ", "Ash Town", 1, 2),
    ]
    assert_same_rows(matches.team_name_variants(spark, data_dir), expected_variants)


def test_detects_header_drift_and_row_changes_between_downloads(spark, tmp_path):
    file_contents = {
        "EPL_z.csv": f"{HEADER}\n6/1/24,Ash,Birch,1,0,H\n6/1/24,Elm,Fir,2,2,D\n6/1/24,Oak,Yew,0,1,A",
        "EPL_empty.csv": "",
        "EPL_a.csv": f"Crowd,,{HEADER}\n,,06/01/2024,Ash,Birch,1.0,0,H\n,,6/1/24,Elm,Fir,3,2,H\n,,6/1/24,Bay,Box,0,0,D",
        "notes.csv": "Crowd",
    }
    files = [
        {
            "file_name": name,
            "file_text": text,
            "division": "D",
            "season": "S",
            "downloaded_at": at(DAY, days=index),
        }
        for index, (name, text) in enumerate(file_contents.items())
    ]
    data_dir = write_data_folder(tmp_path, season_files=files)

    assert_same_rows(
        seasons.season_header_drift(spark, data_dir),
        [("S", "Crowd", 1, 1 / 3, 1, 1, False)]
        + [
            ("S", name, 2, 2 / 3, position, position + 2, True)
            for position, name in enumerate(HEADER.split(","), 1)
        ],
    )
    assert_same_rows(
        seasons.season_download_changes(spark, data_dir),
        [
            (
                "EPL_a.csv",
                "EPL_z.csv",
                DAY,
                "Elm",
                "Fir",
                "changed",
                2,
                2,
                "D",
                3,
                2,
                "H",
            ),
            (
                "EPL_a.csv",
                "EPL_z.csv",
                DAY,
                "Oak",
                "Yew",
                "removed",
                0,
                1,
                "A",
                None,
                None,
                None,
            ),
            (
                "EPL_a.csv",
                "EPL_z.csv",
                DAY,
                "Bay",
                "Box",
                "added",
                None,
                None,
                None,
                0,
                0,
                "D",
            ),
        ],
    )


@pytest.fixture(scope="module")
def tipster(tmp_path_factory):
    """Write two home-win forecasts: probability 0.55 for a match that ends 2-1, and 1.0 for one that ends 0-0."""
    history = [
        make_match(DAY, "Ash", "Birch", 2, 1),
        make_match(DAY, "Elm", "Fir", 0, 0),
    ]
    columns = ("forecast_id", "p_home", "p_draw", "p_away", "exp_home", "exp_away")
    metadata = {"forecaster": "tipster", "issued_at": at(DAY, seconds=-1)}
    forecast_values = ((1, 0.55, 0.25, 0.2, 2.0, 0.6), (2, 1.0, 0.0, 0.0, 1.0, 0.0))
    forecast_rows = [
        match | metadata | dict(zip(columns, values))
        for match, values in zip(history, forecast_values)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("tipster"),
        match_results=to_result_lines(history),
        outside_forecasts=forecast_rows,
    )


TIPSTER_ROWS = {
    forecasts.goal_market_probabilities: [
        (
            *(
                1,
                1 - 3.6 * exp(-2.6),
                1 - 6.98 * exp(-2.6),
                1 - (6.98 + 17.576 / 6) * exp(-2.6),
            ),
            *((1 - exp(-2)) * (1 - exp(-0.6)), 1, 0, 2 * exp(-2.6), True),
        ),
        (
            2,
            1 - 2 * exp(-1),
            1 - 2.5 * exp(-1),
            1 - 8 / 3 * exp(-1),
            0.0,
            0,
            0,
            exp(-1),
            False,
        ),
    ],
    forecasts.forecaster_scorecard: [
        ("tipster", 2, 0.5, 1 / 3, -log(0.55e-15) / 2, (0.305 + 2) / 2, 0.7, 1.0)
    ],
    forecasts.forecast_calibration: [
        ("tipster", "H", 5, 1, 1, 0.55, 1.0),
        ("tipster", "H", 9, 1, 0, 1.0, 0.0),
        ("tipster", "D", 2, 1, 0, 0.25, 0.0),
        ("tipster", "D", 0, 1, 1, 0.0, 1.0),
        ("tipster", "A", 2, 1, 0, 0.2, 0.0),
        ("tipster", "A", 0, 1, 0, 0.0, 0.0),
    ],
    forecasts.confidence_threshold_sweep: [
        ("tipster", pct, 2, 1, 1.0, 0.5) for pct in range(33, 56)
    ]
    + [("tipster", pct, 1, 0, 0.5, 0.0) for pct in range(56, 101)],
}


@pytest.mark.parametrize("query", TIPSTER_ROWS, ids=lambda query: query.__name__)
def test_forecast_query_returns_expected_rows(spark, tipster, query):
    assert_same_rows(query(spark, tipster), TIPSTER_ROWS[query])
