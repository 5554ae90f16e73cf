"""Column names, table schemas and default settings shared by all jobs."""

from datetime import date

# Matches have no id, so the date and the two teams form the natural key.
TEAM_COLUMNS = ("home_team", "away_team")
MATCH_KEY = ("match_date", *TEAM_COLUMNS)
# Full-time home goals, away goals and result code.
SCORE_COLUMNS = ("fthg", "ftag", "ftr")
COMPETITION_COLUMNS = ("league", "division", "season")

# Result codes in tie-breaking order: away win, draw, home win.
OUTCOMES = ("A", "D", "H")
PROBABILITY_COLUMN_BY_OUTCOME = {"H": "p_home", "D": "p_draw", "A": "p_away"}
PROBABILITY_COLUMNS = tuple(PROBABILITY_COLUMN_BY_OUTCOME.values())
GOALS_COLUMN_BY_SIDE = {"home": "fthg", "away": "ftag"}
EXPECTED_GOALS_COLUMNS = ("exp_home", "exp_away", "exp_total")

FORM_LENGTH = 5
GOAL_LINE = 2.5
MAX_GOALS = 99
# Models are trained on matches before SPLIT_DATE; tuning validates on the last season before that date.
SPLIT_DATE = date(2023, 8, 1)
VALIDATION_DATE = date(2022, 8, 1)


def form_columns(length: int = FORM_LENGTH) -> tuple[str, ...]:
    """Return the column names of a team's rolling form sums: points, goals for, goals against and venue points."""
    return tuple(
        f"{stat}_last_{length}" for stat in ("points", "gf", "ga", "venue_points")
    )


def side_features(side: str, length: int = FORM_LENGTH) -> tuple[str, ...]:
    """Return the match-level feature names corresponding to `form_columns` for side ``home`` or ``away``."""
    stats = ("points", "goals_for", "goals_against", f"{side}_points")
    return tuple(f"{side}_{stat}_last_{length}" for stat in stats)


def model_features(length: int = FORM_LENGTH) -> tuple[str, ...]:
    """Return the eight model feature names, ordered by statistic with home before away."""
    pairs = zip(side_features("home", length), side_features("away", length))
    return tuple(name for pair in pairs for name in pair)


FORM_COLUMNS = form_columns()
HOME_FEATURES = side_features("home")
AWAY_FEATURES = side_features("away")
FEATURES = model_features()

MATCH_SCHEMA = "match_date date, home_team string, away_team string, fthg int, ftag int, ftr string"
FEATURE_TABLE_COLUMNS = (*MATCH_KEY, *SCORE_COLUMNS, *HOME_FEATURES, *AWAY_FEATURES)
FEATURE_TABLE_SCHEMA = ", ".join(
    [MATCH_SCHEMA, *(f"{name} double" for name in HOME_FEATURES + AWAY_FEATURES)]
)

# Schemas of the feeds that can be read as streams.
MATCH_RESULTS_SCHEMA = (
    "row_id bigint, league string, division string, season string, match_date string, "
    "home_team string, away_team string, fthg int, ftag int, ftr string"
)
RESULT_UPDATES_SCHEMA = (
    "update_id bigint, change_kind string, league string, division string, season string, "
    f"{MATCH_SCHEMA}, issued_at timestamp, received_at timestamp"
)
FIXTURE_REQUESTS_SCHEMA = (
    "request_id bigint, home_team string, away_team string, requested_at timestamp"
)
FORECASTS_SCHEMA = (
    "forecast_id bigint, forecaster string, match_date date, home_team string, away_team string, "
    "p_home double, p_draw double, p_away double, exp_home double, exp_away double, issued_at timestamp"
)
