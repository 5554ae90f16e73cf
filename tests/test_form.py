"""Tests for rolling form features, using a match history small enough to verify by hand."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from matchform.operators import cleaning, form, serving
from matchform.schema import AWAY_FEATURES, FORM_COLUMNS, HOME_FEATURES
from matchform.sources.tables import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    collect_and_get_plan,
    create_input_df,
    create_match_df,
)
from tests.made_up import make_match

SCORES = [
    (2, 0),
    (1, 1),
    (0, 1),
    (3, 2),
    (1, 1),
    (0, 2),
    (4, 1),
    (0, 0),
    (1, 2),
    (2, 1),
    (3, 0),
    (1, 1),
]


def make_weekly_matches(scores):
    """Build weekly matches between two synthetic teams that alternate home and away."""
    teams = ["Ash", "Birch"]
    return [
        make_match(
            date(2023, 5, 23) + timedelta(weeks=n),
            teams[n % 2],
            teams[1 - n % 2],
            *score,
        )
        for n, score in enumerate(scores)
    ]


@pytest.fixture(scope="module")
def derby(spark):
    return create_match_df(spark, make_weekly_matches(SCORES))


def compute_form_features(matches_df):
    return form.match_features(matches_df).select(
        "match_date", *HOME_FEATURES, *AWAY_FEATURES
    )


def test_features_require_five_prior_same_venue_matches_for_both_teams(derby):
    expected = [
        (date(2023, 8, 1), 7, 8, 5, 7, 7, 5, 8, 7),
        (date(2023, 8, 8), 7, 5, 9, 8, 7, 9, 5, 5),
    ]

    assert_same_rows(compute_form_features(derby), expected)


def test_score_change_affects_only_later_rolling_sums(spark, derby):
    before = sorted(compute_form_features(derby).collect())
    after = sorted(
        compute_form_features(
            create_match_df(spark, make_weekly_matches([*SCORES[:10], (0, 9), (5, 5)]))
        ).collect()
    )

    assert after[0] == before[0]
    assert after[1] != before[1]


def test_current_form_equals_form_before_next_match(spark, derby):
    extended_df = create_match_df(spark, make_weekly_matches([*SCORES, (0, 0)]))
    expected_df = (
        form.rolling_form(extended_df)
        .filter("match_date = '2023-08-15' AND team = 'Ash'")
        .select(*FORM_COLUMNS)
    )

    assert_same_rows(
        form.current_form(derby)
        .filter("team = 'Ash'")
        .select(*FORM_COLUMNS[:3], "home_venue_points"),
        expected_df,
    )


def test_served_form_excludes_latest_matches(spark, derby):
    fixture_df = create_local_dataframe(
        spark, [("Ash", "Birch")], "home_team string, away_team string"
    )

    served = serving.fixture_features(
        fixture_df, serving.latest_form(form.match_features(derby))
    ).first()

    assert served.home_points_last_5 == 7
    assert form.current_form(derby).filter("team = 'Ash'").first().points_last_5 == 5


def test_features_shuffle_by_team_once_without_count_or_python_udfs(derby, monkeypatch):
    monkeypatch.delattr(type(derby), "count")
    monkeypatch.delattr(DataFrame, "count")

    plan = collect_and_get_plan(form.match_features(derby, n_matches=len(SCORES)))

    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["xxhash64", "team"]
    assert plan.count("Window [") == 2
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Broadcast"))


def test_cleaning_prunes_columns_and_pushes_down_filters(spark, made_up_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = collect_and_get_plan(
        cleaning.clean_matches(
            spark.read.parquet(f"{made_up_dir}/match_results.parquet")
        )
    )

    assert "remark" not in plan
    assert "LessThanOrEqual(fthg,99)" in plan
    assert plan.count("Exchange") == 1


def test_cleaning_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="away_team, ftr"):
        cleaning.clean_matches(
            create_input_df(spark, "match_results", []).drop("ftr", "away_team")
        )
