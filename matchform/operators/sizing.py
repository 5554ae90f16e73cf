"""Size tasks by row count so that per-task memory stays bounded as a table grows.

Spark sizes tasks by compressed bytes. A match takes about 20 bytes in a file or a packed shuffle, but 300 in a
sort or an aggregation, so default-sized tasks would spill.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS = 1_000_000
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for `n_rows`, rounded up to a multiple of the core count, or None if one task is enough."""
    if n_rows <= TASK_ROWS:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / (n_cores * TASK_ROWS))


@contextmanager
def sized_scans(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise the session's minimum file scan partition count to suit a shuffle of `n_rows`.

    A task that writes to more than 200 shuffle partitions buffers all of its rows, and a default split holds too many.
    """
    n_tasks = task_count(spark, n_rows)
    previous_value = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    if n_tasks is None:
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, max(n_tasks, int(previous_value or 0)))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)
        else:
            spark.conf.set(_MIN_PARTITIONS_CONF, previous_value)
