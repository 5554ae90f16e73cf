"""Process the result feed, whose updates set, correct or void a match's score and may arrive out of order.

The target match table tracks the latest update applied to each match and keeps a voided match as a tombstone row
with a null score. An older update therefore never overwrites a newer one, whichever batch it arrives in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.dates import to_utc_date
from matchform.functions.matches import (
    has_plausible_goals,
    has_distinct_teams,
    is_played,
)
from matchform.operators.form import match_features
from matchform.operators.keyed import (
    null_safe_join,
    get_latest_per_key,
    deduplicate_by_key,
)
from matchform.operators.packing import PAIR_KEY, repartition_by_pair
from matchform.operators.sieve import BloomFilter
from matchform.schema import (
    AWAY_FEATURES,
    COMPETITION_COLUMNS,
    HOME_FEATURES,
    MATCH_KEY,
    SCORE_COLUMNS,
    TEAM_COLUMNS,
)
from matchform.sources.scratch import Steps

LATE_AFTER_SECONDS = 3_600
_MICROS_PER_SECOND = 1_000_000

# Columns that updates add to a clean match table. loaded_score is the score before any update, and
# changed_after is the table version when the score last changed.
_UPDATE_COLUMN_TYPES = {
    "issued_at": "timestamp",
    "update_id": "bigint",
    "loaded_score": "struct<fthg: int, ftag: int, ftr: string>",
    "changed_after": "bigint",
}


def _rejection_reason() -> Column:
    """Return the reason an update fails validation, or null if it is valid."""
    return (
        F.when(F.col("match_date").isNull(), "bad_date")
        .when(~has_distinct_teams(), "bad_teams")
        .when(F.col("change_kind") == "void", None)
        .when(F.expr("change_kind IS DISTINCT FROM 'result'"), "unknown_kind")
        .when(~is_played(), "incomplete_score")
        .when(~has_plausible_goals(), "bad_goals")
    )


def filter_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the valid updates, setting the score of void updates to null."""
    score_exprs = {
        name: F.expr(f"if(change_kind = 'result', {name}, NULL)")
        for name in SCORE_COLUMNS
    }
    return updates_df.filter(_rejection_reason().isNull()).withColumns(score_exprs)


def filter_invalid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the invalid updates with a rejection ``reason``, deduplicated by ``update_id``."""
    return (
        updates_df.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .dropDuplicates(["update_id"])
    )


def update_order() -> Column:
    """Return the ordering key for a match's valid updates. The greatest value takes precedence."""
    return F.struct("issued_at", "update_id")


def _with_update_columns(matches_df: DataFrame) -> DataFrame:
    missing_columns = {
        name: data_type
        for name, data_type in _UPDATE_COLUMN_TYPES.items()
        if name not in matches_df.columns
    }
    return matches_df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in missing_columns.items()
        ),
    )


def build_match_upserts(
    target_df: DataFrame, updates_df: DataFrame, version: int
) -> DataFrame:
    """Build the rows to upsert into a match table at `version`, one per match with a newer valid update.

    `target_df` only needs to contain the table's rows for the matches in `updates_df`.
    """
    competition_columns = [
        name for name in COMPETITION_COLUMNS if name in target_df.columns
    ]
    valid_df = filter_valid_updates(updates_df).select(
        *MATCH_KEY, *competition_columns, *SCORE_COLUMNS, "issued_at", "update_id"
    )
    existing_df = _with_update_columns(target_df).select(
        *MATCH_KEY, F.struct("*").alias("old")
    )
    is_same_score = " AND ".join(f"{name} <=> old.{name}" for name in SCORE_COLUMNS)
    return (
        null_safe_join(
            get_latest_per_key(valid_df, MATCH_KEY, update_order()),
            existing_df,
            MATCH_KEY,
        )
        .filter(
            F.col("old.update_id").isNull()
            | (update_order() > F.struct("old.issued_at", "old.update_id"))
        )
        .selectExpr(
            "old.row_id",
            *(
                f"if(old.row_id IS NULL, {name}, old.{name}) AS {name}"
                for name in competition_columns
            ),
            *MATCH_KEY,
            *SCORE_COLUMNS,
            "issued_at",
            "update_id",
            """CASE WHEN old.update_id IS NOT NULL THEN old.loaded_score
                    WHEN old IS NOT NULL THEN struct(old.fthg, old.ftag, old.ftr) END AS loaded_score""",
            f"if({is_same_score}, old.changed_after, {version}L) AS changed_after",
        )
    )


def active_matches(matches_df: DataFrame) -> DataFrame:
    """Drop voided matches from a stored match table and add ``origin``, which records how the feed affected each row."""
    origin = (
        F.when(F.col("update_id").isNull(), "stored")
        .when(F.col("loaded_score").isNull(), "inserted")
        .when(F.col("loaded_score") == F.struct(*SCORE_COLUMNS), "confirmed")
        .otherwise("updated")
    )
    return (
        _with_update_columns(matches_df)
        .filter(is_played())
        .withColumn("origin", origin)
    )


def changed_since(matches_df: DataFrame, version: int) -> DataFrame:
    """Return the keys of the matches added, corrected or voided since the match table was at `version`."""
    return (
        _with_update_columns(matches_df)
        .filter(F.col("changed_after") >= version)
        .select(*MATCH_KEY)
    )


def first_match_dates(matches_df: DataFrame) -> DataFrame:
    """Return each ``team`` with its earliest match date as ``since``."""
    teams_df = matches_df.select(
        F.explode(F.array(*TEAM_COLUMNS)).alias("team"), "match_date"
    ).dropna()
    return teams_df.groupBy("team").agg(F.min("match_date").alias("since"))


def prefilter_by_teams(
    df: DataFrame, teams_df: DataFrame, whole_history: bool = False
) -> DataFrame:
    """Prefilter `df` to the matches of the teams in `teams_df`, the materialized output of `first_match_dates`.

    Keeps each team's matches from its ``since`` date onward, or all of them if `whole_history` is set, without
    shuffling `df`. Extra rows may remain; which ones depends only on their match key and on `teams_df`.
    """
    n_teams, min_epoch_day = teams_df.agg(
        F.count("*"), F.min(F.unix_date("since"))
    ).first()
    if not whole_history:
        df = df.filter(
            F.col("match_date") >= F.date_from_unix_date(F.lit(min_epoch_day))
        )
    bloom_filter = BloomFilter(teams_df, ["team"], n_teams)
    flagged_df = bloom_filter.mark(
        bloom_filter.mark(df, "_hosts", ["home_team"]), "_visits", ["away_team"]
    )
    return flagged_df.filter("_hosts OR _visits").drop("_hosts", "_visits")


def feature_changes(
    steps: Steps,
    features_df: DataFrame,
    recent_matches_df: DataFrame,
    matches_df: DataFrame,
    changed_keys_df: DataFrame,
) -> DataFrame:
    """Incrementally compute the feature rows to add, change or remove for the match keys in `changed_keys_df`.

    A changed result affects only its two teams' matches from that date onward, and each of those depends only on
    its own two teams' history. Little else is recomputed, and `features_df` and `recent_matches_df` (a subset of
    `matches_df`) only need to go back to the earliest changed date. Removed rows keep their old values.
    """
    changed_teams_df = steps.keep(first_match_dates(changed_keys_df))
    required_teams_df = steps.keep(
        first_match_dates(prefilter_by_teams(recent_matches_df, changed_teams_df))
    )
    recomputed_df = match_features(
        steps.keep(
            prefilter_by_teams(matches_df, required_teams_df, whole_history=True)
        )
    )
    return diff_features(
        prefilter_by_teams(features_df, changed_teams_df),
        prefilter_by_teams(recomputed_df, changed_teams_df),
        MATCH_KEY,
    )


def diff_features(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose score or features differ between two feature tables.

    The result has ``change_type`` and the columns of `old_df`. `keys` must include both team columns.
    """
    value_columns = [name for name in old_df.columns if name not in keys]
    combined_df = old_df.withColumn("is_new", F.lit(False)).union(
        new_df.select(*old_df.columns, F.lit(True))
    )
    version_aggs = (
        F.first(
            F.when(F.col("is_new") == is_new, F.struct(*value_columns)),
            ignorenulls=True,
        ).alias(name)
        for name, is_new in (("old", False), ("new", True))
    )
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}"
        for name in (*SCORE_COLUMNS, *HOME_FEATURES, *AWAY_FEATURES)
    )
    return (
        repartition_by_pair(combined_df)
        .groupBy(PAIR_KEY, *keys)
        .agg(*version_aggs)
        .filter(f"NOT ({is_unchanged})")
        .selectExpr(
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *keys,
            *(f"coalesce(new, old).{name} AS {name}" for name in value_columns),
        )
    )


def match_states(updates_df: DataFrame) -> DataFrame:
    """Return the latest state of each match from the feed alone. Supports streaming in update output mode."""
    return (
        deduplicate_by_key(
            filter_valid_updates(updates_df).select(
                *MATCH_KEY, *SCORE_COLUMNS, "issued_at", "update_id"
            ),
            "update_id",
        )
        .groupBy(*MATCH_KEY)
        .agg(
            F.max_by(F.struct(*SCORE_COLUMNS, "update_id"), update_order()).alias(
                "deciding"
            ),
            F.count("*").alias("n_updates"),
        )
        .selectExpr(
            *MATCH_KEY,
            "if(deciding.ftr IS NULL, 'void', 'played') AS status",
            "deciding.*",
            "n_updates",
        )
    )


def feed_activity(updates_df: DataFrame) -> DataFrame:
    """Aggregate volume, invalid updates and latency per league and issue date. Supports streaming in update output mode."""
    events_df = updates_df.select(
        "update_id",
        "league",
        to_utc_date(F.col("issued_at")).alias("issue_date"),
        F.when(_rejection_reason().isNull(), F.col("change_kind")).alias("valid_kind"),
        F.expr("unix_micros(received_at) - unix_micros(issued_at) AS delay"),
    )
    return (
        deduplicate_by_key(events_df, "update_id")
        .groupBy("league", "issue_date")
        .agg(
            F.expr("count_if(valid_kind = 'result') AS n_results"),
            F.expr("count_if(valid_kind = 'void') AS n_voids"),
            F.expr("count_if(valid_kind IS NULL) AS n_invalid"),
            F.expr(
                f"count_if(delay > {LATE_AFTER_SECONDS * _MICROS_PER_SECOND}) AS n_late"
            ),
            F.expr(
                f"max(delay - pmod(delay, {_MICROS_PER_SECOND})) DIV {_MICROS_PER_SECOND} AS max_delay_seconds"
            ),
        )
    )
