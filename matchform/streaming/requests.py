"""Streaming job that scores fixture requests as they arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame

from matchform.jobs.scoring import Analyst
from matchform.schema import FORM_COLUMNS, TEAM_COLUMNS
from matchform.sources.scratch import materialize
from matchform.sources.stored import StoredTable
from matchform.streaming.runner import (
    RunningJob,
    is_new,
    start_writing,
    with_batch_time,
)


def start_requests_stream(
    requests: DataFrame,
    feature_folder: str,
    model_folder: str,
    work_folder: str,
    every: str | None = None,
) -> RunningJob:
    """Write one response per request to ``answers``, deduplicating retries no matter how late they arrive.

    Form features and models are loaded once, before the stream starts, and are refreshed only on restart.
    """
    analyst = Analyst.load(requests.sparkSession, feature_folder, model_folder)
    analyst = replace(
        analyst,
        served=materialize(analyst.served.select("team", "side", *FORM_COLUMNS)),
    )
    answers_table = StoredTable(
        requests.sparkSession, f"{work_folder}/answers", key=["request_id"]
    )
    # Unlike dropDuplicates, an aggregation combines a request's retries map-side, before the shuffle.
    unique_requests = (
        with_batch_time(requests).groupBy("request_id", *TEAM_COLUMNS).agg(is_new())
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers_table.upsert(analyst.for_teams_of(batch_df).answer(batch_df))

    return RunningJob(
        [
            start_writing(
                unique_requests.filter("is_new").drop("is_new"),
                answers_table,
                every,
                score_batch,
            )
        ],
        answers_table,
    )
