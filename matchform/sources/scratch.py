"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchform.sources import folders

# A function that materializes a DataFrame: `materialize`, or `Steps.keep` if the result is only needed temporarily.
Materializer = Callable[[DataFrame], DataFrame]
# Team name cardinality is too high for Parquet dictionary encoding, and Snappy compresses the names poorly.
PARQUET_CODEC = "zstd"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="matchform-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{_shared_folder(spark)}/matchform-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so downstream steps get column pruning and size statistics.
    """
    return _materialize_as_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


class Steps:
    """Context manager that tracks a computation's intermediate results and deletes them on exit.

    Only the uniquely named directories created by `keep` are deleted.
    """

    def __init__(self) -> None:
        self._own_folders: dict[str, DataFrame] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._own_folders.values())

    def keep(self, rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
        """Materialize `rows` until release or context exit, reading them back in the `reader` session if given."""
        path = new_scratch_path(rows.sparkSession, "step")
        self._own_folders[path] = _materialize_as_parquet(rows, path, reader)
        return self._own_folders[path]

    def release(self, *results: DataFrame) -> None:
        """Delete the files of `keep` results that are no longer needed. Other DataFrames are ignored."""
        for path, materialized_df in list(self._own_folders.items()):
            if any(materialized_df is result for result in results):
                file_system, hadoop_path = folders.resolve(
                    materialized_df.sparkSession, path
                )
                file_system.delete(hadoop_path, True)
                del self._own_folders[path]


@contextmanager
def materialized_briefly(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a ``with`` block, so that micro-batches don't leak scratch files."""
    with Steps() as steps:
        yield steps.keep(rows, reader)


def _materialize_as_parquet(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path, compression=PARQUET_CODEC)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
