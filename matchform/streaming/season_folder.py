"""Streaming ingestion of new and re-downloaded season files from the raw folder into a match table."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.seasons import rejects_table
from matchform.jobs.tables import match_table
from matchform.operators import season_files
from matchform.operators.keyed import filter_newer_than_stored
from matchform.schema import MATCH_KEY, MATCH_SCHEMA
from matchform.sources.raw_folder import (
    SEASON_FILE_PATTERN,
    add_download_metadata,
    find_unreadable_files,
    select_whole_text_files,
)
from matchform.sources.scratch import materialized_briefly
from matchform.sources.tables import create_local_dataframe
from matchform.streaming.runner import (
    RunningJob,
    folder_reader,
    paths_of_batch,
    start_writing,
)

_MATCHES_SCHEMA = (
    f"{MATCH_SCHEMA}, file_name string, downloaded_at timestamp, division string"
)
# Limits driver memory use, since the driver holds several objects for each file in a batch.
MAX_FILES_PER_BATCH = 20_000
# By default, Spark caches each batch's file listing on the driver, lists with one task per file and reads 32 files per task.
_SMALL_FILES_CONF = {
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "64k",
}


def start_season_folder_stream(
    spark: SparkSession,
    raw_folder: str,
    work_folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    pattern: str = SEASON_FILE_PATTERN,
) -> RunningJob:
    """Upsert each match's latest download into ``matches`` and record rejected lines and files in ``rejects``.

    A download must be logged before its file lands in the folder. An empty file triggers a batch but yields no rows,
    so each batch checks its input paths for such files. Batches are capped at `MAX_FILES_PER_BATCH` files.
    """
    matches = match_table(spark, f"{work_folder}/matches")
    if not matches.exists():
        matches.replace(create_local_dataframe(spark, [], _MATCHES_SCHEMA))
    rejects = rejects_table(spark, f"{work_folder}/rejects")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = season_files.parse_season_lines(
            add_download_metadata(batch_df, raw_folder), pattern
        )
        with materialized_briefly(parsed) as lines:
            unreadable_files = season_files.rejected_files(
                find_unreadable_files(
                    paths_of_batch(matches, batch_id), batch_df, raw_folder
                )
            )
            rejects.upsert(
                season_files.rejected_lines(lines).unionByName(unreadable_files)
            )
            valid_lines = season_files.loaded_lines(lines)
            incoming = season_files.deduplicate_matches(valid_lines)
            existing = matches.look_up(valid_lines)
            matches.upsert(
                filter_newer_than_stored(
                    incoming, existing, MATCH_KEY, season_files.download_order()
                )
            )

    reader = folder_reader(
        _create_small_files_session(spark),
        files_per_batch and min(files_per_batch, MAX_FILES_PER_BATCH),
    )
    file_stream = reader.text(raw_folder, wholetext=True, pathGlobFilter=pattern)
    return RunningJob(
        [
            start_writing(
                select_whole_text_files(file_stream), matches, every, ingest_batch
            )
        ],
        matches,
    )


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config, tuned for many small files. The caller's session is unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _SMALL_FILES_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
