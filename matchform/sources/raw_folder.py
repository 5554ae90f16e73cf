"""Access to the raw folder of downloaded season files, which jobs treat as immutable.

The folder may also contain a download log, a stored table that records each file's download time and division.
For files missing from the log, the download time defaults to the modification time, and the division is null
unless the caller provides one.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.sources import folders
from matchform.sources.stored import StoredTable

SEASON_FILE_PATTERN = "EPL_*.csv"
# Spark assumes an open cost of 4 MB per file, so each split of small season files holds very little data.
_SPLITS_PER_TASK = 16
# Names that a file system rejects, that Hadoop parses as a URI, or that Spark treats as hidden.
_INVALID_NAME_PATTERN = r"\A(?:[._]|\z)|[/:\x00]"
_MAX_NAME_BYTES = 240


class SeasonFolder(NamedTuple):
    """Scan result: ``files`` holds the readable files and ``listed`` every ``file_name``, including empty files."""

    files: DataFrame
    listed: DataFrame


def download_log(spark: SparkSession, folder: str) -> StoredTable:
    """Return the folder's download log: one row per file_name, with at least downloaded_at and division.

    ``original_name`` preserves the name of a download that had to be renamed for storage.
    """
    return StoredTable(spark, f"{folder}/_downloads", key=["file_name"])


def is_readable_file_name(file_name: Column) -> Column:
    """Check that a file name contains no colon. Hadoop lists files with a colon but fails to open them."""
    return ~file_name.contains(":")


def _decode_file_name(encoded_name: Column) -> Column:
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def select_whole_text_files(scan: DataFrame) -> DataFrame:
    """Select file_name, modified_at and file_text from a batch or streaming whole-text scan.

    Files that Hadoop can't open because of their name are filtered out.
    """
    name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    readable_files = scan.filter(is_readable_file_name(name))
    return readable_files.select(
        _decode_file_name(name),
        modified_at.alias("modified_at"),
        F.col("value").alias("file_text"),
    )


def get_listed_file_names(scan: DataFrame) -> DataFrame:
    """Return the file names from Spark's existing listing for a scan, without collecting them into Python."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(listing, spark).select(
        _decode_file_name(F.substring_index("value", "/", -1))
    )


def join_download_log(files: DataFrame, folder: str) -> DataFrame:
    """Add downloaded_at and division from the download log (null if absent), and restore original file names."""
    log = download_log(files.sparkSession, folder)
    if not log.exists():
        return files.selectExpr(
            "*", "timestamp(NULL) AS downloaded_at", "string(NULL) AS division"
        )
    joined = files.join(log.read(), "file_name", "left")
    name_columns = (
        name for name in ("original_name", "file_name") if name in joined.columns
    )
    return joined.withColumn("file_name", F.coalesce(*name_columns)).select(
        *files.columns, "downloaded_at", "division"
    )


def add_download_metadata(
    files: DataFrame, folder: str, division: str | None = None
) -> DataFrame:
    """Add downloaded_at and division to a batch from `select_whole_text_files`.

    Values missing from the download log default to the modification time and `division`, respectively.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    coalesced = files.coalesce(
        max(parallelism, files.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    )
    return join_download_log(coalesced, folder).select(
        "file_name",
        F.coalesce("downloaded_at", "modified_at").alias("downloaded_at"),
        F.coalesce("division", F.lit(division)).alias("division"),
        "file_text",
    )


def read_season_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = SEASON_FILE_PATTERN,
    division: str | None = None,
) -> SeasonFolder:
    """Read season files as file_name, downloaded_at, division and file_text, listing the folder only once.

    Files are read as whole text because Spark's CSV source would apply one file's column order to all of them.
    """
    if folders.exists(spark, folder):
        scan = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
        listed_names = get_listed_file_names(scan)
        if not listed_names.isEmpty():
            files = add_download_metadata(
                select_whole_text_files(scan), folder, division
            )
            return SeasonFolder(
                files, join_download_log(listed_names, folder).select("file_name")
            )
    raise FileNotFoundError(f"No file in {folder} is named like {pattern}")


def find_unreadable_files(paths: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Return the names of empty or unreadable files: those in `paths` but not in `select_whole_text_files` output."""
    file_names = paths.select(_decode_file_name(F.substring_index("path", "/", -1)))
    return join_download_log(
        file_names.join(files, "file_name", "anti"), folder
    ).select("file_name")


def _safe_file_name() -> Column:
    """Return the file name, or its sanitised prefix, hash and sanitised suffix if it is invalid or too long."""
    name = F.col("file_name")
    sanitised_name = F.regexp_replace(name, r"\A[._]|[^\w.]", "-")
    fallback_name = F.concat_ws(
        "-",
        F.left(sanitised_name, F.lit(40)),
        F.sha2(name, 256),
        F.right(sanitised_name, F.lit(20)),
    )
    return F.when(
        name.rlike(_INVALID_NAME_PATTERN) | (F.octet_length(name) > _MAX_NAME_BYTES),
        fallback_name,
    ).otherwise(name)


def restore_season_folder(archive: DataFrame, folder: str) -> None:
    """Extract an archive table into a new raw folder, saving its metadata columns as the download log."""
    spark = archive.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"Raw files are never overwritten, and {folder} exists")
    archive = archive.withColumns(
        {"original_name": F.col("file_name"), "file_name": _safe_file_name()}
    )
    download_log(spark, folder).replace(archive.drop("file_text"))
    uri = folders.arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                # Write to a temporary path and rename, so a retried task can't leave a partial file.
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{path}/{name}")
            yield batch.select(["file_name"])

    written_files = archive.select("file_name", "file_text").mapInArrow(
        write_files, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
