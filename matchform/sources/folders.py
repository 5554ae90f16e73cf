"""File system helpers that use the Hadoop FileSystem API to support any shared storage."""

import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including scheme and authority."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that tasks use to access a path through ``pyarrow.fs``."""
    return qualify_path(spark, path).replace("s3a://", "s3://", 1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file; fail if the target already exists."""
    file_system, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has made {path}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if the folder doesn't exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()
