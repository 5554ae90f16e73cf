"""Streaming jobs produce the correct output across restarts, even when the last micro-batch is replayed."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchform import schema
from matchform.jobs.seasons import rejects_table
from matchform.operators.form import CURRENT_FORM_COLUMNS
from matchform.plans import inputs, seasons_sql
from matchform.sources.raw_folder import download_log
from matchform.sources.stored import StoredTable
from matchform.sources.tables import read_table
from matchform.streaming.season_folder import start_season_folder_stream
from tests.helpers import assert_same_rows, connect_duckdb
from tests.made_up import at, to_result_lines


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a job once per input batch. The second run fails after writing its output but before Spark commits the batch."""

    def run(start_job, *input_writers):
        original_upsert = StoredTable.upsert

        def upsert_then_fail(table, *args):
            original_upsert(table, *args)
            if table.folder == output_dir:
                raise InterruptedError
            return table

        for batch_index in range(3):
            for write_input in input_writers:
                write_input(batch_index)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(StoredTable, "upsert", upsert_then_fail)
                    start_job().result()
            else:
                job = start_job()
                result_df, output_dir = job.result(), job.table.folder
        return result_df

    return run


@pytest.fixture
def expected(made_up_dir):
    return lambda sql: connect_duckdb(made_up_dir).sql(sql).fetchall()


def test_running_stream_rejects_empty_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    job = start_season_folder_stream(
        spark, f"{tmp_path}/raw", f"{tmp_path}/work", every="100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        (tmp_path / "raw" / "EPL_empty.csv").touch()
        # Wait twice: the first call may return based on a directory listing that started before the file arrived.
        job.queries[0].processAllAvailable()
        job.queries[0].processAllAvailable()
    finally:
        job.stop()

    assert_same_rows(
        rejects_table(spark, f"{tmp_path}/work/rejects").read().select("file_name"),
        [("EPL_empty.csv",)],
    )


def test_empty_season_folder_produces_empty_table(spark, tmp_path):
    (tmp_path / "raw").mkdir()

    assert (
        start_season_folder_stream(spark, f"{tmp_path}/raw", f"{tmp_path}/work")
        .result()
        .isEmpty()
    )


def test_season_folder_stream_matches_reference_sql_after_restarts(
    spark, made_up_dir, tmp_path, run_with_stops, expected
):
    raw_dir = f"{tmp_path}/raw"
    season_files_df = read_table(spark, made_up_dir, "season_files")
    files = season_files_df.orderBy(season_files_df.downloaded_at.desc()).collect()

    def write_input_batch(batch_index):
        batch_files = files[
            batch_index * len(files) // 3 : (batch_index + 1) * len(files) // 3
        ]
        downloads_df = season_files_df.filter(
            season_files_df.file_name.isin([file.file_name for file in batch_files])
        )
        download_log(spark, raw_dir).upsert(downloads_df.drop("file_text"))
        for file in batch_files:
            Path(raw_dir, file.file_name).write_bytes(file.file_text.encode())
            os.utime(Path(raw_dir, file.file_name), (0, file.downloaded_at.timestamp()))

    result_df = run_with_stops(
        lambda: start_season_folder_stream(spark, raw_dir, f"{tmp_path}/work"),
        write_input_batch,
    )

    columns = (*schema.MATCH_KEY, *schema.SCORE_COLUMNS, "file_name")
    assert_same_rows(
        result_df.select(*columns), expected(seasons_sql.NEWEST_DOWNLOADED_MATCHES)
    )
    reason_counts = Counter(
        row.reason
        for row in rejects_table(spark, f"{tmp_path}/work/rejects").read().collect()
    )
    assert reason_counts == {"missing_columns": 3, "bad_goals": 3, "bad_date": 2}
