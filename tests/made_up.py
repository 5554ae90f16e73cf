"""Synthetic input tables for tests. All teams, scores, forecasts and corrupt records are fictional."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from itertools import count, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FIRST_ID = 1_000_000
_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_GOALS = pa.int32()
_ID = pa.int64()
_COMPETITION_FIELDS = {"league": _TEXT, "division": _TEXT, "season": _TEXT}
_TEAM_FIELDS = {"home_team": _TEXT, "away_team": _TEXT}
_SCORE_FIELDS = {"fthg": _GOALS, "ftag": _GOALS, "ftr": _TEXT}
_FORECAST_FIELDS = dict.fromkeys(
    ("p_home", "p_draw", "p_away", "exp_home", "exp_away"), pa.float64()
)
SCHEMAS = {
    "match_results": {
        "row_id": _ID,
        **_COMPETITION_FIELDS,
        "match_date": _TEXT,
        **_TEAM_FIELDS,
        **_SCORE_FIELDS,
    }
    | {"remark": _TEXT, "loaded_at": _TIMESTAMP},
    "season_files": {"file_name": _TEXT, "source_site": _TEXT, **_COMPETITION_FIELDS}
    | {"downloaded_at": _TIMESTAMP, "file_text": _TEXT},
    "result_updates": {
        "update_id": _ID,
        "change_kind": _TEXT,
        **_COMPETITION_FIELDS,
        "match_date": pa.date32(),
    }
    | {
        **_TEAM_FIELDS,
        **_SCORE_FIELDS,
        "issued_at": _TIMESTAMP,
        "received_at": _TIMESTAMP,
    },
    "fixture_requests": {"request_id": _ID, **_TEAM_FIELDS, "requested_at": _TIMESTAMP},
    "outside_forecasts": {
        "forecast_id": _ID,
        "forecaster": _TEXT,
        "match_date": pa.date32(),
    }
    | {**_TEAM_FIELDS, **_FORECAST_FIELDS, "issued_at": _TIMESTAMP},
    "leagues": {"league": _TEXT, "league_name": _TEXT, "country": _TEXT},
}
# Suffixes that expose bugs in CSV quoting, trimming, and sorting by UTF-16 code unit instead of code point.
_TEAM_SUFFIXES = (
    "Town",
    'the "Owls"',
    "Park, Old Boys",
    "Rovers ",
    "Ａthletic",
    "\U0001d400lbion",
)


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def at(day: date, **offset) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(**offset)


def make_match(day, home, away, fthg=1, ftag=0, **overrides) -> dict:
    ftr = None if None in (fthg, ftag) else "ADH"[np.sign(fthg - ftag) + 1]
    return {
        "match_date": day,
        "home_team": home,
        "away_team": away,
        "fthg": fthg,
        "ftag": ftag,
        "ftr": ftr,
    } | overrides


def make_team_names(division: str) -> list[str]:
    return [f"{division} {suffix}" for suffix in _TEAM_SUFFIXES]


def generate_division_history(
    division: str, seed: int, years=range(2020, 2025)
) -> list[dict]:
    """Generate double round-robin seasons for six teams of varying strength, in chronological order."""
    rng = np.random.default_rng(seed)
    strengths = dict(
        zip(make_team_names(division), np.linspace(-0.4, 0.4, len(_TEAM_SUFFIXES)))
    )
    pairings = list(permutations(strengths, 2))
    matches = []
    for year in years:
        competition = {
            "league": division[:3],
            "division": division,
            "season": f"{year}/{year + 1}",
        }
        for week, pairing_index in enumerate(rng.permutation(len(pairings))):
            home, away = pairings[pairing_index]
            strength_diff = strengths[home] - strengths[away]
            goals = rng.poisson(
                np.exp([0.35 + strength_diff, 0.1 - strength_diff])
            ).tolist()
            matches.append(
                make_match(
                    date(year, 8, 1) + timedelta(weeks=week),
                    home,
                    away,
                    *goals,
                    **competition,
                )
            )
    return matches


def to_result_lines(matches: list[dict]) -> list[dict]:
    """Convert matches to raw `match_results` rows with sequential IDs and mixed date formats."""
    rows = []
    for row_id, match in enumerate(matches, FIRST_ID):
        day = match["match_date"]
        if isinstance(day, date):
            day = (f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day:%y}", f" {day} ")[
                row_id % 3
            ]
        rows.append(
            match
            | {"row_id": row_id, "match_date": day, "loaded_at": at(date(2025, 4, 7))}
        )
    return rows


def _generate_edge_case_lines(history: list[dict]) -> list[dict]:
    team_a, team_b, *_ = make_team_names("OAK-1")
    day = date(2022, 1, 5)
    dates = (
        None,
        "",
        "31/02/2022",
        "1/8/202",
        "2022/01/05",
        "5/1/1899",
        "2022-1-5",
        "05/01/22\n",
        "\t5/1/22",
    )
    return [
        *(make_match(raw_date, team_a, team_b) for raw_date in dates),
        *(
            make_match(raw_date, "Far Past", "Far Future")
            for raw_date in ("01/01/69", "1/1/68", "29/02/1904", "2099-12-31")
        ),
        *(
            make_match(day, home, away)
            for home, away in (
                (team_a, None),
                (None, team_a),
                (None, None),
                (team_a, team_a),
            )
        ),
        *(
            make_match(day, team_a, team_b, *score)
            for score in ((None, 1), (-1, 0), (100, 0), (99, 0))
        ),
        make_match(day, team_b, team_a, 0, 0, league="UNLISTED"),
        make_match(day, "", "Loner"),
        make_match(day, "Hermit", None),
        *(
            make_match(day, spelling, "Loner")
            for spelling in (
                team_a.upper(),
                f" {team_a}\xa0",
                team_a.replace(" ", " \t"),
            )
        ),
        # Later rows for existing matches: duplicates, a null score, corrections and unknown result codes.
        *[history[40]] * 50,
        history[41] | {"fthg": None, "ftag": None, "ftr": None},
        history[42] | {"fthg": 7, "ftag": 0, "ftr": "A"},
        *(
            history[index] | {"ftr": code}
            for index, code in ((200, "X"), (260, "h"), (350, ""), (599, "H "))
        ),
        *(
            history[index] | {"league": None, "division": None}
            for index in (20, 50, 80, 100, 110, 299)
        ),
        history[101] | {"season": None},
        *(
            make_match(date(2025, 5, 3), team_a, away, None, None)
            for away in (team_b, team_b, "Newcomer", None)
        ),
        make_match(date(2025, 5, 3), "Newcomer", team_b, None, None),
    ]


def to_season_csv(
    matches: list[dict],
    header=("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"),
    **dialect,
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(header)
    for match in matches:
        fields = {
            "Date": f"{match['match_date']:%d/%m/%Y}",
            "HomeTeam": match["home_team"],
            "AwayTeam": match["away_team"],
        }
        writer.writerow(
            fields.get(name, match.get(name.lower(), "x")) for name in header
        )
    return buffer.getvalue()


def _generate_season_files() -> list[dict]:
    files = []

    def add_file(name, division, year, text, days=400):
        competition = {
            "league": "ELM",
            "division": division,
            "season": year and f"{year}/{year + 1}",
        }
        downloaded_at = at(date(year or 2020, 8, 1), days=days, hours=23)
        files.append(
            {
                "file_name": name,
                **competition,
                "downloaded_at": downloaded_at,
                "file_text": text,
            }
        )

    shuffled_header = (
        "FTR",
        "",
        "AwayTeam",
        "FTAG",
        "Crowd",
        "FTHG",
        "HomeTeam",
        "Date",
        "Crowd",
    )
    history = generate_division_history("ELM-1", 9)
    for year in range(2020, 2025):
        season = [match for match in history if match["season"].startswith(str(year))]
        quoted_csv_with_bom = "\ufeff" + to_season_csv(
            season, shuffled_header, lineterminator="\r\n", quoting=csv.QUOTE_ALL
        )
        add_file(
            f"EPL_ELM-1_{year}.csv",
            "ELM-1",
            year,
            quoted_csv_with_bom if year % 2 else to_season_csv(season),
        )
    deleted_match = make_match(date(2020, 8, 2), *make_team_names("ELM-1")[:2])
    midseason_snapshot = [
        history[0] | {"fthg": 9},
        history[1],
        history[1] | {"ftag": 8},
        deleted_match,
        history[2] | {"ftr": ""},
    ]
    add_file(
        "EPL_ELM-1 mid+50%.csv",
        "ELM-1",
        2020,
        to_season_csv(midseason_snapshot),
        days=30,
    )
    add_file(
        "EPL_ELM-2.csv",
        "ELM-2",
        None,
        to_season_csv(generate_division_history("ELM-2", 10)),
    )
    malformed_csv = (
        "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,FTR\n\n,,,,,\n1/8/20,Ash\n2/8/20,Ash,NA,2.0,01,H,A,more,cells\n"
        '3/8/20,"N/A",Yew,1,1,D\n,Ash,Yew,1,1,D\n4/8/20,Ash,Yew,1.5,1,D\n5/8/20,Ash,Yew,abd,1,D\n'
        "6/8/20,Ash,Yew, 1,100,D\n31/2/20,Ash,Yew,1,1,D\n ,Ash,Yew,1,1,D\n7/8/20,Ash,Ash,1,1,D\n"
        '8/8/20,Ash,Yew,NaN,1,D\n9/8/20,"""",",",1,1, d\n \n10/8/20,Ash,Yew,1,1,"NULL"'
    )
    add_file("EPL_odd.csv", None, 2020, malformed_csv)
    for name, text in (
        ("EPL_empty.csv", ""),
        ("EPL_error.csv", "<html>Try again later</html>"),
        ("EPL_header_only.csv", "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"),
        (
            "EPL_lower_case.csv",
            to_season_csv([deleted_match]).replace("HomeTeam", "hometeam"),
        ),
        ("epl_other.csv", to_season_csv([deleted_match])),
        ("EPL_other.csv.bak", to_season_csv([deleted_match])),
    ):
        add_file(name, "ELM-1", 2020, text, days=60)
    return files


def _generate_result_updates(history: list[dict]) -> list[dict]:
    ids, updates = count(FIRST_ID), []

    def add_update(match, kind="result", hours=20, delay=5.0, **overrides):
        issued_at = at(match["match_date"], hours=hours)
        timestamps = {
            "issued_at": issued_at,
            "received_at": issued_at + timedelta(seconds=delay),
        }
        updates.append(
            match
            | {"update_id": next(ids), "change_kind": kind}
            | timestamps
            | overrides
        )

    for match in history[120:150]:
        add_update(match)
    add_update(history[121], fthg=6, ftag=6, ftr="D", delay=3600)
    add_update(history[122], "void", hours=21, delay=3600.000001)
    add_update(history[122], hours=19, delay=900_000)
    add_update(history[123], "void", hours=21)
    add_update(history[123], hours=22, fthg=5)
    add_update(history[124], hours=70, ftr="X", delay=-0.5)
    add_update(history[3], "void", fthg=None, ftag=None, ftr=None)
    add_update(history[200])
    add_update(history[154] | {"match_date": date(2020, 7, 1), "league": None})
    add_update(make_match(date(2024, 1, 1), "Ghost", "Phantom"), "void")
    for kind in ("RESULT", "ping", None):
        add_update(history[125], kind, hours=30)
    for invalid_fields in (
        {"match_date": None},
        {"home_team": None},
        {"fthg": 100},
        {"ftag": None},
        {"ftr": None},
    ):
        add_update(history[125], hours=30, **invalid_fields)
    return updates + updates[::3]


def _generate_fixture_requests(history: list[dict]) -> list[dict]:
    team_a, team_b, *_ = make_team_names("OAK-1")
    edge_case_pairs = [
        (team_a, opponent)
        for opponent in (None, team_a, "Nobody", "TBC", make_team_names("FIR-1")[2])
    ]
    edge_case_pairs += [(None, None), ("Nobody", team_a), ("TBC", team_b)]
    requested_matches = [
        *history[::11],
        *(
            make_match(date(2022, 1, day), *pair)
            for pair in edge_case_pairs
            for day in (5, 6)
        ),
    ]
    requests = [
        match
        | {
            "request_id": request_id,
            "requested_at": at(match["match_date"], seconds=request_id % 2 * 86_399),
        }
        for request_id, match in enumerate(requested_matches, FIRST_ID)
    ]
    return requests + requests[::4]


def _generate_external_forecasts(history: list[dict]) -> list[dict]:
    rng = np.random.default_rng(5)
    ids = count(FIRST_ID)
    forecasts = []

    def add_forecast(forecaster, match, values, seconds=-3600, **overrides):
        issued_at = at(match["match_date"], seconds=seconds)
        metadata = {
            "forecast_id": next(ids),
            "forecaster": forecaster,
            "issued_at": issued_at,
        }
        forecasts.append(
            match | metadata | dict(zip(_FORECAST_FIELDS, values)) | overrides
        )

    for match in history[100:270]:
        add_forecast(
            "steady",
            match,
            [*rng.dirichlet([3, 2, 3]).round(2), *rng.uniform(0, 3, 2).round(2)],
        )
    boundary_values = [
        (0.55, 0.25, 0.2, 1.25, 1.25),
        (0.3, 0.28, 0.42, 0.45, 1.15),
        (0.4, 0.2, 0.4, 1.3, 1.3),
        (0.4, 0.4, 0.2, 2.0, 1.0),
        (0.57, 0.29, 0.58, 0.05, 0.005),
        (1.0, 0.0, 0.0, 20.0, 0.0),
        (0.0, 0.0, -0.0, 0.0, 0.0),
        (0.0005, 0.00049, 0.9995, 0.125, 0.25),
    ]
    for match, values in zip(history[120:], boundary_values):
        add_forecast("edgy", match, (0.1, 0.1, 0.8, 1.0, 1.0))
        add_forecast("edgy", match, values)
        add_forecast("edgy", match, (0.8, 0.1, 0.1, 1.0, 1.0), seconds=0)
    invalid_values = (
        {"p_home": None},
        {"p_draw": np.nan},
        {"p_away": 55.0},
        {"exp_home": -0.1},
        {"exp_away": np.nan},
    )
    for invalid_fields in (*invalid_values, {"match_date": None}, {"away_team": None}):
        add_forecast(
            "edgy", history[120], boundary_values[1], seconds=-1, **invalid_fields
        )
    add_forecast(
        "unlucky", make_match(date(2030, 1, 1), "Ghost", "Phantom"), boundary_values[0]
    )
    return forecasts


def _make_placeholder_match(index: int) -> dict:
    day = date(2021, 9, 1) + timedelta(index // 3 if index % 2 else 0)
    opponent = f"Guest {index // 4}"
    teams = ("TBC", opponent) if index % 4 < 2 else (opponent, "TBC")
    return make_match(day, *teams, index % 3, index % 5)


def generate_tables(placeholder_matches: int = 0) -> dict[str, pa.Table]:
    """Generate all six input tables. Team TBC gets `placeholder_matches` matches, half of them on the same date."""
    divisions = ("OAK-1", "OAK-2", "FIR-1", "YEW-1")
    history = [
        match
        for seed, division in enumerate(divisions)
        for match in generate_division_history(division, seed)
    ]
    placeholders = [
        _make_placeholder_match(index) for index in range(placeholder_matches)
    ]
    rows_by_table = {
        "match_results": to_result_lines(
            history + _generate_edge_case_lines(history) + placeholders
        ),
        "season_files": _generate_season_files(),
        "result_updates": _generate_result_updates(history),
        "fixture_requests": _generate_fixture_requests(history),
        "outside_forecasts": _generate_external_forecasts(history),
        "leagues": [
            {"league": league, "league_name": f"{league} League", "country": country}
            for league, country in (
                ("OAK", "Arboria"),
                ("FIR", "Arboria"),
                ("YEW", None),
            )
        ],
    }
    return {name: table(name, rows) for name, rows in rows_by_table.items()}
