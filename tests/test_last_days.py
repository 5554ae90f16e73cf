"""Tests for prefiltering to each team's latest match date before selecting its latest record."""

from matchform.operators.sieve import prefilter_latest_dates
from tests.helpers import assert_same_rows


def test_prefilter_keeps_all_latest_date_rows_and_drops_earlier_rows(spark):
    df = spark.range(600).selectExpr(
        "id", "nullif(id % 3, 0) AS team", "date_from_unix_date(id DIV 6) AS match_date"
    )

    assert_same_rows(
        prefilter_latest_dates(df, "team").select("id"),
        [(row_id,) for row_id in range(594, 600)],
    )
