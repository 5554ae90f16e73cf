"""Sort-merge range join that matches keys to their prefixes.

In sorted order, the keys that share a prefix form a contiguous interval, and any two such intervals are nested or
disjoint. A single sweep with a stack of open intervals therefore finds every prefix of every key. Neither side is
broadcast or held in memory.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_RANGE = 50
_MAX_BOUNDARY_KEY_LENGTH = 512
_MIN_ROW_SENTINEL = -1


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each point to every prefix of its key, returning the non-key columns of both sides.

    Both inputs must be materialized and have a string ``key`` column. `points` also needs a non-negative ``row_no``,
    which is used to split hot keys across tasks. Prefixes must be distinct.
    """
    point_rows = points.select(
        "key", "row_no", F.struct(*points.drop("key").columns).alias("point")
    )
    prefix_rows = prefixes.select(
        "key",
        F.lit(_MIN_ROW_SENTINEL).alias("row_no"),
        F.struct(*prefixes.drop("key").columns).alias("prefix"),
    )
    combined_df = point_rows.unionByName(prefix_rows, allowMissingColumns=True)
    boundaries = _sample_range_boundaries(
        combined_df,
        int(combined_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    @F.arrow_udf("array<int>")
    def assign_ranges_udf(keys: pa.Array, row_nos: pa.Array) -> pa.Array:
        range_ids = [
            _assign_ranges(boundaries, *sort_key)
            for sort_key in zip(keys.to_pylist(), row_nos.to_pylist())
        ]
        return pa.array(range_ids, pa.list_(pa.int32()))

    assigned_df = combined_df.withColumn(
        "range_no", F.explode(assign_ranges_udf("key", "row_no"))
    )
    sorted_df = assigned_df.repartitionById(
        len(boundaries) + 1, F.col("range_no")
    ).sortWithinPartitions("key", "row_no")
    return sorted_df.mapInArrow(
        _sweep_prefix_matches, combined_df.select("point", "prefix").schema
    ).select("point.*", "prefix.*")


def _sample_range_boundaries(df: DataFrame, n_ranges: int) -> list[tuple[str, int]]:
    """Estimate even range partition boundaries from a fixed-size sample. Sampling affects only partition balance."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1))
    sample = (
        df.select(F.left("key", F.lit(_MAX_BOUNDARY_KEY_LENGTH)), "row_no")
        .sample(fraction, seed=0)
        .collect()
    )
    return sorted(map(tuple, sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_ranges(
    boundaries: list[tuple[str, int]], key: str, row_no: int
) -> list[int]:
    """Return the single range partition for a point, or every partition that a prefix's interval overlaps."""
    first_range = bisect_left(boundaries, (key, row_no))
    if row_no != _MIN_ROW_SENTINEL:
        return [first_range]
    return list(
        range(
            first_range,
            bisect_right(boundaries, key, key=lambda boundary: boundary[0][: len(key)])
            + 1,
        )
    )


def _sweep_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack: list[tuple[str, dict]] = []
    for batch in batches:
        point_indices, matched_prefixes = [], []
        for row, (key, prefix) in enumerate(
            zip(batch["key"].to_pylist(), batch["prefix"].to_pylist())
        ):
            while prefix_stack and not key.startswith(prefix_stack[-1][0]):
                prefix_stack.pop()
            if prefix is None:
                point_indices += [row] * len(prefix_stack)
                matched_prefixes += [columns for _, columns in prefix_stack]
            else:
                prefix_stack.append((key, prefix))
        if point_indices:
            yield pa.record_batch(
                {
                    "point": batch["point"].take(point_indices),
                    "prefix": pa.array(matched_prefixes, batch["prefix"].type),
                }
            )
