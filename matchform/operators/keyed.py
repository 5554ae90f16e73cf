"""Deduplication and joins that tolerate skewed keys."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key, treating null keys as equal.

    This is an aggregation, so every task sends at most one row per key into the shuffle.
    """
    columns = df.columns
    value_columns = [name for name in columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), order_by).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in columns)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, treating null keys as equal. Assumes rows with the same key are identical.

    Supports streaming DataFrames. Spark partially deduplicates batch input before the shuffle, but sends all of a
    stream's duplicates to one task, so streams are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates([key])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `left` (many rows per key) to `right` (few rows per key), treating null keys as equal.

    No broadcast hint is used: Spark broadcasts a side if it is small enough and otherwise splits the skewed
    partitions of `left`. It can split them only if both sides are shuffled specifically for this join. The null-safe
    condition ensures that, even when `right` has just been grouped by the same keys.
    """
    key_aliases = {key: f"_joined_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_to_date_range(
    df: DataFrame, reference: DataFrame, date_column: str
) -> DataFrame:
    """Filter `df` to the inclusive date range of `reference`, using a predicate that Spark can push down.

    The bounds are collected as epoch days, because Python can't represent every date that Spark can.
    """
    bounds = reference.agg(
        F.min(F.unix_date(date_column)), F.max(F.unix_date(date_column))
    ).first()
    return df.filter(
        F.col(date_column).between(
            *(F.date_from_unix_date(F.lit(day)) for day in bounds)
        )
    )


def filter_newer_than_stored(
    changes: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the changes whose key is absent from `stored` or whose `order_by` value exceeds the stored one."""
    is_newer = F.col("_stored_order").isNull() | (order_by > F.col("_stored_order"))
    stored_versions = stored.select(*keys, order_by.alias("_stored_order"))
    return (
        null_safe_join(changes, stored_versions, keys)
        .filter(is_newer)
        .drop("_stored_order")
    )
