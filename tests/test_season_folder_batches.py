"""Tests that streaming from a folder limits driver load to one bounded micro-batch of files."""

import pytest
from pyspark.sql import DataFrameReader

from matchform.jobs.seasons import rejects_table
from matchform.streaming import season_folder
from tests.helpers import assert_same_rows
from tests.made_up import generate_division_history, to_season_csv


def test_batches_are_bounded_and_do_not_relist_source_folder(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    original_load = DataFrameReader.load
    raw_dir.mkdir()
    (raw_dir / "EPL_a b+c.csv").write_text(
        to_season_csv(generate_division_history("OAK-1", 0, [2020]))
    )
    empty_files = ["EPL_empty.csv", "EPL_100% bare+.csv"]
    for name in empty_files:
        (raw_dir / name).touch()

    def guarded_load(reader, path, *args, **options):
        return (
            pytest.fail("The folder was listed again")
            if path == str(raw_dir)
            else original_load(reader, path, *args, **options)
        )

    monkeypatch.setattr(DataFrameReader, "load", guarded_load)
    monkeypatch.setattr(season_folder, "MAX_FILES_PER_BATCH", 2)
    monkeypatch.setitem(
        season_folder._SMALL_FILES_CONF,
        "spark.sql.streaming.fileSource.log.compactInterval",
        "2",
    )

    job = season_folder.start_season_folder_stream(
        spark, str(raw_dir), f"{tmp_path}/work", files_per_batch=1_000
    )

    assert job.result().count() == 30
    assert job.queries[0].lastProgress.batchId == 1
    rejects_df = (
        rejects_table(spark, f"{tmp_path}/work/rejects").read().select("file_name")
    )
    assert_same_rows(rejects_df, [(name,) for name in empty_files])
    assert spark.conf.get("spark.sql.hive.filesourcePartitionFileCacheSize") != "0"
