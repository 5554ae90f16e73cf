"""End-to-end pipelines from raw season files to a training report or recommendations for all pairings in a division."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import seasons, training
from matchform.jobs.scoring import Analyst
from matchform.jobs.tables import feature_table, match_table
from matchform.models.fitting import run_concurrently, training_set
from matchform.operators.form import with_row_ids
from matchform.operators.season_files import deduplicate_matches
from matchform.operators.serving import division_pairings
from matchform.schema import MATCH_KEY
from matchform.sources.raw_folder import SEASON_FILE_PATTERN
from matchform.sources.scratch import materialized_briefly
from matchform.sources.stored import StoredTable

log = logging.getLogger(__name__)


def _run_stage_if_missing(output: StoredTable, run_stage: Callable[[], object]) -> None:
    if output.exists():
        log.info("Keeping the finished %s", output.folder)
    else:
        run_stage()


def report_on_season_files(
    spark: SparkSession,
    raw_folder: str,
    work_folder: str,
    pattern: str = SEASON_FILE_PATTERN,
) -> DataFrame:
    """Build the feature table, train and save the winner and goals models, and return their stored report."""
    seasons.build_feature_table(spark, raw_folder, f"{work_folder}/features", pattern)
    with materialized_briefly(
        feature_table(spark, f"{work_folder}/features").read()
    ) as features_df:
        return training.train_and_report(
            training_set(features_df), f"{work_folder}/models"
        )


def recommend_from_season_files(
    spark: SparkSession,
    raw_folder: str,
    work_folder: str,
    pattern: str = SEASON_FILE_PATTERN,
    division: str | None = None,
) -> DataFrame:
    """Run the pipeline, skipping stages already completed in `work_folder`, and return the recommendations.

    A stage's output becomes visible only when complete, so rerunning an interrupted job resumes it.
    Use a new work folder to reprocess changed raw files from scratch.

    Files with no division in the download log default to `division`. If that is unset, they are still used for form
    features and training, but their teams are excluded from pairings; such files are listed in ``unplaced_files``.
    """
    matches = match_table(spark, f"{work_folder}/matches")
    features = feature_table(spark, f"{work_folder}/features")
    model_folder = f"{work_folder}/models"
    recommendations = StoredTable(spark, f"{work_folder}/recommendations")

    def load_matches() -> None:
        loaded_df = seasons.load_season_files(
            spark, raw_folder, f"{work_folder}/rejects", pattern, division=division
        )
        unassigned_files = StoredTable(spark, f"{work_folder}/unplaced_files")
        if n_files := unassigned_files.replace(
            loaded_df.filter("division IS NULL").select("file_name").distinct()
        ).rows_written():
            log.warning(
                "%d files have no division, so their teams get no advice; see %s",
                n_files,
                unassigned_files.folder,
            )
        matches.replace(with_row_ids(deduplicate_matches(loaded_df)))

    def train_models() -> None:
        jobs = {
            training.WINNER: training.train_winner,
            training.GOALS: training.train_goals,
        }
        pending_jobs = [
            job
            for name, job in jobs.items()
            if not training.evaluation_table(spark, model_folder, name).exists()
        ]
        if pending_jobs:
            # Parse and summarise the CSV table once for all fits and evaluations.
            with materialized_briefly(features.read()) as features_df:
                training_data = training_set(features_df)
                run_concurrently(
                    spark,
                    *(
                        partial(job, training_data, model_folder)
                        for job in pending_jobs
                    ),
                )

    def score_pairings() -> None:
        analyst = Analyst.load(spark, features.folder, model_folder)
        with materialized_briefly(analyst.served) as serving_features:
            latest_home_matches = (
                serving_features.filter("side = 'home'")
                .select("match_date", "team", "opponent")
                .toDF(*MATCH_KEY)
            )
            teams = latest_home_matches.join(
                matches.read(), list(MATCH_KEY)
            ).selectExpr("division", "home_team AS team")
            recommendations.replace(
                replace(analyst, served=serving_features).answer(
                    division_pairings(teams)
                )
            )

    _run_stage_if_missing(matches, load_matches)
    _run_stage_if_missing(
        features,
        lambda: seasons.store_season_features(
            matches.read(), matches.rows_written(), features.folder
        ),
    )
    train_models()
    _run_stage_if_missing(recommendations, score_pairings)
    return recommendations.read()
