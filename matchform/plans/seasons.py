"""Queries over ``season_files``, the archive of raw downloads."""

import math

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import seasons
from matchform.jobs.end_to_end import (
    recommend_from_season_files,
    report_on_season_files,
)
from matchform.jobs.tables import feature_table
from matchform.operators import season_files
from matchform.schema import MATCH_KEY, SCORE_COLUMNS
from matchform.sources.raw_folder import restore_season_folder
from matchform.sources.scratch import new_scratch_path
from matchform.sources.tables import read_table
from matchform.streaming.replay import REPLAY_BATCHES
from matchform.streaming.season_folder import start_season_folder_stream


def _read_season_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_files")


def _prepare_raw_folder(spark: SparkSession, data_dir: str) -> str:
    raw_dir = new_scratch_path(spark, "raw")
    restore_season_folder(_read_season_archive(spark, data_dir), raw_dir)
    return raw_dir


def load_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the played matches from the raw folder into one typed table.

    Column order varies by source, so each file is parsed using its own header. Returns one row per valid line,
    including duplicates, tagged with ``file_name``.
    """
    matches = seasons.load_season_files(
        spark, _prepare_raw_folder(spark, data_dir), new_scratch_path(spark, "rejects")
    )
    return matches.select("file_name", *MATCH_KEY, *SCORE_COLUMNS)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV feature table from raw downloads and read it back.

    Matches are deduplicated by latest download. Only matches with all eight form features are included.
    """
    features_dir = new_scratch_path(spark, "features")
    seasons.build_feature_table(
        spark, _prepare_raw_folder(spark, data_dir), features_dir
    )
    return feature_table(spark, features_dir).read()


def season_files_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations from raw downloads for every possible fixture in each division.

    Builds the features, trains both models and scores from the saved artifacts. A team's division comes from the
    source file of its latest home row.
    """
    return recommend_from_season_files(
        spark, _prepare_raw_folder(spark, data_dir), new_scratch_path(spark, "work")
    )


def season_files_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models from raw downloads, and build the full training report.

    Returns one row per metric, covering both models and their baselines, the classification report, the confusion
    matrix and a sample prediction.
    """
    return report_on_season_files(
        spark, _prepare_raw_folder(spark, data_dir), new_scratch_path(spark, "work")
    )


def dataset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a provenance record for each raw file, so that any result can be traced to a download.

    ``status`` is ignored (file name doesn't match the pattern), rejected (missing columns) or loaded. Only loaded
    files have line counts and a date range.
    """
    return seasons.register_files(
        _read_season_archive(spark, data_dir), new_scratch_path(spark, "register")
    )


def rejected_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and lines rejected during loading, so that they can be fixed or downloaded again.

    ``detail`` is the invalid line. A rejected file is reported as line 1, with its missing column names instead.
    """
    return season_files.rejected_lines(
        season_files.parse_season_lines(_read_season_archive(spark, data_dir))
    )


def season_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the file headers to detect schema drift early.

    Returns one row per season and column name, with the count and share of files that contain the column and its
    minimum and maximum position.
    """
    return season_files.header_drift(read_table(spark, data_dir, "season_files"))


def season_download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive downloads of the same division and season.

    Each file is compared with the previous one that contained matches. A differing match is marked as added,
    removed or changed, with its old and new score.
    """
    return season_files.download_changes(_read_season_archive(spark, data_dir))


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw folder as a stream and return the final match table.

    Files are processed over several micro-batches. Each match comes from its latest download, regardless of
    arrival order.
    """
    files_per_batch = max(
        1,
        math.ceil(read_table(spark, data_dir, "season_files").count() / REPLAY_BATCHES),
    )
    job = start_season_folder_stream(
        spark,
        _prepare_raw_folder(spark, data_dir),
        new_scratch_path(spark, "work"),
        files_per_batch,
    )
    return job.result().select(*MATCH_KEY, *SCORE_COLUMNS, "file_name")
