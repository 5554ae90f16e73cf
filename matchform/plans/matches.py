"""Queries that clean, validate and order ``match_results``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.dates import to_utc_date
from matchform.functions.matches import match_sort_key
from matchform.jobs.results import quarantine_lines
from matchform.operators import form, identities, quality, schedule
from matchform.operators.pieces import with_ranks
from matchform.plans import inputs
from matchform.schema import COMPETITION_COLUMNS, MATCH_KEY, SCORE_COLUMNS, TEAM_COLUMNS
from matchform.sources.scratch import materialize, new_scratch_path
from matchform.sources.tables import read_table


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played matches, typed and deduplicated. Most other queries build on this.

    A valid row has a parseable date, a complete score with 0 to 99 goals per side and distinct teams. The row
    with the highest ``row_id`` is kept for each match.
    """
    return inputs.stored_matches(spark, data_dir, keep=COMPETITION_COLUMNS)


def rejected_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row dropped during cleaning, with its rejection reason.

    ``reason`` is unplayed, bad_date, bad_goals, bad_teams, repeated or corrected. For the last two,
    ``kept_row_id`` references the retained row.
    """
    lines = inputs.read_result_lines(spark, data_dir, keep=COMPETITION_COLUMNS)
    rejected = quarantine_lines(lines, new_scratch_path(spark, "quarantine"))
    return rejected.selectExpr(
        "row_id", "reason", "kept_row_id", "match_date AS date_text", *TEAM_COLUMNS
    )


def result_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with an invalid result code. These matter because points are derived from the code.

    ``derived_result`` is the result implied by the score, and ``problem`` is contradicts_score or unknown_code.
    """
    return quality.result_code_conflicts(
        inputs.matches(spark, data_dir).select("row_id", *MATCH_KEY, *SCORE_COLUMNS)
    )


def same_day_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a team played more than once, the only case where form features can leak a result.

    Returns one row per team and date, with the row ids of its first and last match.
    """
    return quality.same_day_clashes(inputs.matches(spark, data_dir))


def missing_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the match history, which make a five-match rolling window reach too far back.

    Returns one row per match that has no result after team names are normalised, for each division's seasons
    that had ended by the latest load. Includes the date of the reverse fixture, if played, and the likely ``cause``.
    """
    matches = identities.with_clubs(
        inputs.stored_matches(spark, data_dir, keep=["division", "season"])
    )
    last_load_epoch_day = (
        read_table(spark, data_dir, "match_results")
        .agg(F.unix_date(to_utc_date(F.max("loaded_at"))))
        .first()[0]
    )
    as_of_date = F.date_from_unix_date(F.lit(last_load_epoch_day))
    return schedule.missing_return_matches(
        materialize(identities.under_club_names(matches)), as_of_date
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that differ only in case or whitespace and therefore split a team's history.

    Returns one row per spelling, with its match count and the most frequent spelling as ``usual_name``.
    """
    return quality.team_name_variants(inputs.matches(spark, data_dir))


def resolve_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every team name in results and requests to its canonical club, so that typos can be corrected.

    ``link`` gives the matching rule used. A requested name that is unmatched or ambiguous has a null club.
    """
    matches = inputs.stored_matches(spark, data_dir, keep=["division", "season"])
    return identities.resolve_team_identities(matches, inputs.requests(spark, data_dir))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per league at each pipeline stage to show where rows are dropped.

    Covers raw rows, clean matches and feature rows, with feature rows also split into training and test.
    """
    matches = inputs.stored_matches(spark, data_dir, keep=["league"])
    return quality.dataset_counts(
        read_table(spark, data_dir, "match_results"),
        matches,
        form.match_features(matches),
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive sequence numbers to matches, both globally and within each league.

    Matches are sorted by date, home team and away team, so the numbers don't depend on ingestion order.
    """
    matches = inputs.stored_matches(spark, data_dir, keep=["league"]).select(
        "row_id", "league", *MATCH_KEY
    )
    return with_ranks(
        matches, match_sort_key(), {"match_no": (), "league_match_no": ("league",)}
    )
