"""Jobs that build and incrementally update the match and form tables from landed result lines and the result feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.jobs.tables import (
    LAST_SEASON,
    feature_table,
    match_table,
    season_partition,
)
from matchform.operators import cleaning, form, identities, updates
from matchform.operators.sieve import BloomFilter
from matchform.operators.sizing import sized_scans
from matchform.schema import (
    COMPETITION_COLUMNS,
    FORM_COLUMNS,
    MATCH_KEY,
    SCORE_COLUMNS,
    TEAM_COLUMNS,
)
from matchform.sources.scratch import Materializer, Steps, materialize
from matchform.sources.stored import DELETED_COLUMN, StoredTable


def store_clean_matches(
    lines: DataFrame, match_folder: str, by_season: bool = True
) -> DataFrame:
    """Overwrite the match table with the cleaned lines and read it back."""
    spark, n_lines = lines.sparkSession, lines.count()
    with sized_scans(spark, n_lines):
        return (
            match_table(spark, match_folder, by_season)
            .replace(cleaning.clean_matches(lines, n_lines))
            .read()
        )


def quarantine_lines(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Write the lines rejected by cleaning, with all their columns and the rejection reason, and read them back."""
    return (
        StoredTable(lines.sparkSession, quarantine_folder)
        .replace(cleaning.rejected_lines(lines))
        .read()
    )


def _select_feature_inputs(stored_matches: DataFrame) -> DataFrame:
    competition_columns = (
        name for name in COMPETITION_COLUMNS if name in stored_matches.columns
    )
    return updates.active_matches(stored_matches).select(
        *competition_columns, *MATCH_KEY, *SCORE_COLUMNS
    )


def store_match_features(
    spark: SparkSession, match_folder: str, feature_folder: str, by_season: bool = True
) -> DataFrame:
    """Overwrite the feature table with form features computed from the match table and read it back."""
    matches = match_table(spark, match_folder)
    target_table = feature_table(spark, feature_folder, by_season)
    n_matches = matches.rows_written()
    features = form.match_features(
        _select_feature_inputs(matches.read()), n_matches=n_matches
    )
    with sized_scans(spark, 2 * n_matches):
        return target_table.replace(features, source_version=matches.version()).read()


def store_club_features(matches: DataFrame, feature_folder: str) -> DataFrame:
    """Overwrite the feature table with form features for stored clean matches, using canonical club names.

    Return the rows that differ from the features based on source team names, with ``row_id`` and both sets of names.
    """
    resolved_matches = identities.with_clubs(matches).withColumn(
        "match_id", F.col("row_id")
    )
    club_features = form.match_features(
        materialize(identities.under_club_names(resolved_matches).drop("row_id"))
    )
    stored_features = (
        feature_table(matches.sparkSession, feature_folder)
        .replace(club_features)
        .read()
    )
    team_club_columns = list(zip(TEAM_COLUMNS, identities.CLUBS))
    # Carry the canonical club name through the window functions only where it differs from the source name.
    source_matches = resolved_matches.select(
        "match_id",
        *MATCH_KEY,
        *SCORE_COLUMNS,
        *(F.nullif(club, team).alias(club) for team, club in team_club_columns)
    )
    old_features = form.match_features(source_matches).withColumns(
        {team: F.coalesce(club, team) for team, club in team_club_columns}
    )
    changes = updates.diff_features(
        old_features.drop(*identities.CLUBS),
        stored_features,
        ["match_id", *TEAM_COLUMNS],
    )
    changes = materialize(changes.drop(*MATCH_KEY))
    name_lookup = resolved_matches.select(
        "match_id", "row_id", *MATCH_KEY, *identities.CLUBS
    )
    return changes.join(
        BloomFilter(changes, ["match_id"], changes.count()).narrow(name_lookup),
        "match_id",
    ).drop("match_id")


def store_team_form(matches: DataFrame, form_folder: str) -> DataFrame:
    """Overwrite the form table with each team's pre-match rolling form and read it back."""
    team_form = form.rolling_form(matches).select(
        "row_id", "is_home", "match_date", "team", *FORM_COLUMNS, "has_history"
    )
    return StoredTable(matches.sparkSession, form_folder).replace(team_form).read()


def merge_updates(
    messages: DataFrame, match_folder: str, quarantine_folder: str
) -> DataFrame:
    """Upsert feed messages into the match table in a single write and return the active matches.

    The merge is idempotent and order-independent, and reads only the seasons that the messages refer to. Invalid
    messages are upserted into the quarantine table.
    """
    spark = messages.sparkSession
    table = match_table(spark, match_folder)
    upserts = updates.build_match_upserts(
        table.candidates(updates.filter_valid_updates(messages)),
        messages,
        table.version(),
    )
    StoredTable(spark, quarantine_folder, key=["update_id"]).upsert(
        updates.filter_invalid_updates(messages)
    )
    return updates.active_matches(table.upsert(upserts).read())


def get_affected_seasons(changed_matches: DataFrame) -> range:
    """Return the partitions that the changed matches can affect: their earliest season and all later ones."""
    return range(
        changed_matches.agg(F.min(season_partition())).first()[0] or LAST_SEASON,
        LAST_SEASON + 1,
    )


def refresh_features(
    spark: SparkSession,
    match_folder: str,
    feature_folder: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Incrementally refresh the feature table in a single write after `merge_updates` and return the changed rows.

    The feature table tracks which version of the match table it reflects. Only scores changed since that version are
    processed, so confirmations and duplicate messages are no-ops, and a rerun handles only the outstanding changes.
    """
    matches = match_table(spark, match_folder)
    features = feature_table(spark, feature_folder)
    with Steps() as steps:
        changed_matches = steps.keep(
            updates.changed_since(matches.read(), features.source_version())
        )
        seasons = get_affected_seasons(changed_matches)
        recent_matches = _select_feature_inputs(matches.read(seasons))
        all_matches = _select_feature_inputs(matches.read())
        changes = materializer(
            updates.feature_changes(
                steps,
                features.read(seasons),
                recent_matches,
                all_matches,
                changed_matches,
            )
        )
    is_removed = F.col("change_type") == "removed"
    features.upsert(
        changes.withColumn(DELETED_COLUMN, is_removed).drop("change_type"),
        matches.version(),
    )
    return changes
