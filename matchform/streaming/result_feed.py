"""Streaming jobs that consume the live result feed. Spark manages the state; each batch writes only changed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.matches import has_known_result
from matchform.jobs.tables import match_table, season_partition
from matchform.operators import updates
from matchform.operators.forecasts import (
    FORECAST_KEY,
    hit_columns,
    filter_pre_match_forecasts,
)
from matchform.operators.keyed import null_safe_join, get_latest_per_key
from matchform.schema import MATCH_KEY, PROBABILITY_COLUMNS, SCORE_COLUMNS
from matchform.sources.scratch import materialized_briefly
from matchform.sources.stored import DELETED_COLUMN, StoredTable
from matchform.streaming.runner import RunningJob, start_writing

_FORECAST_COLUMNS = (
    *FORECAST_KEY,
    "forecast_id",
    *PROBABILITY_COLUMNS,
    "exp_home",
    "exp_away",
)
_RESULT_COLUMNS = (*MATCH_KEY, "update_id", *SCORE_COLUMNS)


def start_results_stream(
    messages: DataFrame, work_folder: str, every: str | None = None
) -> RunningJob:
    """Upsert the latest state of each match into ``results`` and route invalid messages to ``quarantine``."""
    spark = messages.sparkSession
    results_table = match_table(spark, f"{work_folder}/results")
    quarantine_table = StoredTable(
        spark, f"{work_folder}/quarantine", key=["update_id"]
    )

    def quarantine_invalid_updates(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.upsert(updates.filter_invalid_updates(batch_df))

    queries = [
        start_writing(updates.match_states(messages), results_table, every),
        start_writing(messages, quarantine_table, every, quarantine_invalid_updates),
    ]
    return RunningJob(queries, results_table)


def start_feed_activity_stream(
    messages: DataFrame, work_folder: str, every: str | None = None
) -> RunningJob:
    """Maintain feed metrics per league and issue date in ``activity``."""
    activity_table = StoredTable(
        messages.sparkSession, f"{work_folder}/activity", key=["league", "issue_date"]
    )
    return RunningJob(
        [start_writing(updates.feed_activity(messages), activity_table, every)],
        activity_table,
    )


def start_settlements_stream(
    forecasts: DataFrame,
    messages: DataFrame,
    work_folder: str,
    every: str | None = None,
) -> RunningJob:
    """Evaluate the latest pre-match forecasts against match results and upsert the outcomes into ``settlements``.

    A stream-stream join can't retract rows, so both streams are unioned into one aggregation instead, where
    results have a null forecaster. The latest record per key is stored in ``standing``, and each batch
    recomputes the settlements of the matches it affects.
    """
    spark = forecasts.sparkSession
    state_table = StoredTable(
        spark, f"{work_folder}/standing", FORECAST_KEY, season_partition
    )
    settlements_table = StoredTable(
        spark, f"{work_folder}/settlements", FORECAST_KEY, season_partition
    )
    pre_match_forecasts = filter_pre_match_forecasts(forecasts).select(
        *_FORECAST_COLUMNS, "issued_at"
    )
    results = updates.filter_valid_updates(messages).select(
        *_RESULT_COLUMNS, "issued_at"
    )
    events = pre_match_forecasts.unionByName(results, allowMissingColumns=True)
    latest_events = get_latest_per_key(
        events,
        FORECAST_KEY,
        F.expr("struct(issued_at, coalesce(forecast_id, update_id))"),
    )

    def settle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_briefly(
            state_table.upsert(batch_df).look_up(batch_df, MATCH_KEY)
        ) as affected_events:
            settlements_table.upsert(_build_settlements(affected_events))

    return RunningJob(
        [start_writing(latest_events, settlements_table, every, settle_batch)],
        settlements_table,
    )


def _build_settlements(events: DataFrame) -> DataFrame:
    """Join forecasts to results to build settlement rows, marking those with a void or unknown result as deleted."""
    forecasts = events.filter("forecaster IS NOT NULL").select(*_FORECAST_COLUMNS)
    results = events.filter("forecaster IS NULL").select(*_RESULT_COLUMNS)
    settlement_columns = {
        **hit_columns(),
        DELETED_COLUMN: F.col("ftr").isNull() | ~has_known_result(),
    }
    settlements = null_safe_join(forecasts, results, MATCH_KEY, "inner").withColumns(
        settlement_columns
    )
    return settlements.select(
        *FORECAST_KEY, "forecast_id", "update_id", "ftr", *settlement_columns
    )
