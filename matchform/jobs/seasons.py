"""Dataset jobs that build the feature table from a folder of season files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchform.jobs.tables import feature_table
from matchform.operators import season_files
from matchform.operators.form import match_features, with_row_ids
from matchform.schema import MATCH_KEY, SCORE_COLUMNS
from matchform.sources.raw_folder import SEASON_FILE_PATTERN, read_season_folder
from matchform.sources.scratch import materialize, materialized_briefly
from matchform.sources.stored import StoredTable

log = logging.getLogger(__name__)


class DatasetCounts(NamedTuple):
    """Row counts for played matches loaded, duplicates dropped, and matches written with a full history."""

    loaded: int
    repeats: int
    with_history: int


def rejects_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of rejected files and lines. Line number 1 marks a file-level rejection."""
    return StoredTable(spark, folder, key=["file_name", "line_no"])


def load_season_files(
    spark: SparkSession,
    raw_folder: str,
    rejects_folder: str,
    pattern: str = SEASON_FILE_PATTERN,
    strict: bool = False,
    division: str | None = None,
    counted: Observation | None = None,
) -> DataFrame:
    """Load played matches from a folder of season files, writing rejected files and lines to `rejects_folder`.

    In `strict` mode, an unreadable file, a missing column or a played match with an unparseable date raises an error.
    Files with no division in the download log default to `division`. The `counted` observation collects ``n_loaded``
    and ``n_identified``, the number of loaded lines with a valid match key.
    """
    folder = read_season_folder(spark, raw_folder, pattern, division)
    count_exprs = (
        F.expr("count_if(verdict = 'loaded') AS n_loaded"),
        F.expr(
            f"count_if(verdict = 'loaded' AND {season_files.HAS_VALID_MATCH_KEY}) AS n_identified"
        ),
    )
    lines = materialize(
        season_files.parse_season_lines(folder.files, pattern).observe(
            counted or Observation(), *count_exprs
        )
    )
    unread_files = folder.listed.join(lines.filter("line_no <= 2"), "file_name", "anti")
    rejected_df = season_files.rejected_lines(lines).unionByName(
        season_files.rejected_files(unread_files)
    )
    rejects = rejects_table(spark, rejects_folder).replace(rejected_df)
    if strict and (
        error := rejects.read()
        .filter("reason <> 'bad_goals'")
        .orderBy("file_name", "line_no")
        .first()
    ):
        raise ValueError(
            f"{error.file_name}, line {error.line_no}: {error.reason}: {error.detail}"
        )
    return season_files.loaded_lines(lines)


def store_season_features(
    matches: DataFrame, n_matches: int, feature_folder: str
) -> StoredTable:
    """Overwrite the feature table, as CSV, with form features for `n_matches` materialized, deduplicated matches."""
    features = match_features(
        matches.select("row_id", *MATCH_KEY, *SCORE_COLUMNS), n_matches=n_matches
    )
    return feature_table(matches.sparkSession, feature_folder).replace(features, "csv")


def build_feature_table(
    spark: SparkSession,
    raw_folder: str,
    feature_folder: str,
    pattern: str = SEASON_FILE_PATTERN,
    strict: bool = False,
) -> DatasetCounts:
    """Build the feature table from season files. Rejected files and lines are written to the ``rejects`` subfolder."""
    line_metrics = Observation()
    match_metrics = Observation()
    loaded_df = load_season_files(
        spark,
        raw_folder,
        f"{feature_folder}/rejects",
        pattern,
        strict,
        counted=line_metrics,
    )
    deduped_df = with_row_ids(
        season_files.deduplicate_matches(loaded_df.drop("division")).select(
            *MATCH_KEY, *SCORE_COLUMNS
        )
    )
    with materialized_briefly(
        deduped_df.observe(match_metrics, F.count("*").alias("n"))
    ) as matches:
        features = store_season_features(
            matches, match_metrics.get["n"], feature_folder
        )
    n_duplicates = line_metrics.get["n_identified"] - match_metrics.get["n"]
    counts = DatasetCounts(
        line_metrics.get["n_loaded"], n_duplicates, features.rows_written()
    )
    log.info(
        "Loaded %d matches, dropped %d repeats and stored %d with a full history",
        *counts,
    )
    return counts


def register_files(
    files: DataFrame, registry_folder: str, pattern: str = SEASON_FILE_PATTERN
) -> DataFrame:
    """Upsert files into the file registry by file name and return the full registry."""
    registry = StoredTable(files.sparkSession, registry_folder, key=["file_name"])
    return registry.upsert(season_files.dataset_register(files, pattern)).read()
