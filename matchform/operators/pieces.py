"""Ordered window functions over large or skewed groups.

A window sends a whole group to one task. This module first splits oversized groups into contiguous chunks,
so the window runs per chunk. Chunk boundaries come from a sample, which affects only load balancing, never
the result. Computing them takes two extra scans of the input, so pass a stored or materialized table, or a
projection of one.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchform.functions.text import bind_once
from matchform.operators.keyed import null_safe_join
from matchform.sources.scratch import materialize

CHUNK_ID = "_piece"
_IS_OVERLAP = "_borrowed"

MIN_CHUNK_ROWS = 1_000
MAX_CHUNKS = 20_000
_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 20


class _ChunkAssignment(NamedTuple):
    """Whether a row's group is split, and the row's chunk ID, which increases in sort order (0 if not split)."""

    is_cut: Column
    piece: Column


def _plan_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    min_piece_rows: int,
    n_rows: int | None = None,
) -> _ChunkAssignment | None:
    """Return the chunk assignment for oversized groups, or None if no group needs splitting.

    Chunk size grows with the table, so the sample and the boundary list stay bounded by `MAX_CHUNKS`.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = rows.count() if n_rows is None else n_rows
    chunk_size = max(
        min_piece_rows, n_rows // min(_CHUNKS_PER_TASK * n_partitions, MAX_CHUNKS)
    )
    stride = min(_SAMPLES_PER_CHUNK, chunk_size)
    sort_key = _sort_key(rows, keys, order)
    group_hash = F.xxhash64(F.lit(0), *keys)

    sample = rows.select(group_hash.alias("group_hash"), sort_key.alias("at")).sample(
        stride / chunk_size, seed=0
    )
    n_boundaries, split_groups, boundaries_json = (
        sample.groupBy("group_hash")
        .agg(F.expr("sort_array(collect_list(at)) AS in_order"))
        .selectExpr("group_hash", "posexplode(in_order) AS (n, at)")
        .filter(f"(n + 1) % {stride} = 0")
        .selectExpr(
            "count(*)",
            "collect_set(group_hash)",
            "to_json(sort_array(collect_list(at)))",
        )
        .first()
    )
    if n_boundaries == 0:
        return None
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample.schema["at"].dataType)
    )
    is_split = group_hash.isin(split_groups)
    return _ChunkAssignment(
        is_split,
        F.when(
            is_split, _search_boundaries(sort_key, boundaries, n_boundaries)
        ).otherwise(0),
    )


def _sort_key(rows: DataFrame, keys: Sequence[str], order: Column) -> Column:
    """Combine `keys` and `order` into a flat struct, which Spark compares several times faster than a nested one."""
    order_type = rows.select(order).schema[0].dataType
    fields = (
        [order[name] for name in order_type.names]
        if isinstance(order_type, StructType)
        else [order]
    )
    return F.struct(
        *keys, *(field.alias(f"part_{index}") for index, field in enumerate(fields))
    )


def _search_boundaries(
    sort_key: Column, boundaries: Column, n_boundaries: int
) -> Column:
    """Count the sorted boundaries less than or equal to `sort_key`, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(n_boundaries.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return index + F.when(
                F.try_element_at(boundaries, index + step) <= target, step
            ).otherwise(0)

        return F.aggregate(steps, F.lit(0), advance)

    return bind_once(sort_key, binary_search)


def with_pieces(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    min_piece_rows: int = MIN_CHUNK_ROWS,
    n_rows: int | None = None,
) -> tuple[DataFrame, Column | None]:
    """Return the rows with `CHUNK_ID` added, and a predicate for rows in split groups (None if no group is split)."""
    plan = _plan_chunks(rows, keys, order, min_piece_rows, n_rows)
    return (
        rows.withColumn(CHUNK_ID, plan.piece if plan else F.lit(0)),
        plan and plan.is_cut,
    )


def split_with_overlap(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    overlap: int,
    subgroup_keys: Sequence[str] = (),
    min_piece_rows: int = MIN_CHUNK_ROWS,
    n_rows: int | None = None,
) -> DataFrame:
    """Split rows into overlapping chunks for a window that looks back at most `overlap` rows along a unique `order`.

    Partition the window by ``(*keys, CHUNK_ID)``, optionally with `subgroup_keys`, then call `drop_overlap`.
    Each chunk gets a copy of the preceding `overlap` rows per subgroup, even if they are several chunks back.
    Pass an approximate row count as `n_rows` to avoid counting the input.
    """
    chunked, is_split = with_pieces(rows, keys, order, min_piece_rows, n_rows)
    chunked = chunked.withColumn(_IS_OVERLAP, F.lit(False))
    if is_split is None:
        return chunked

    reverse_rank = F.row_number().over(
        Window.partitionBy(*keys, *subgroup_keys, CHUNK_ID).orderBy(order.desc())
    )
    chunk_tails = (
        chunked.filter(is_split)
        .withColumn("_age", reverse_rank)
        .filter(F.col("_age") <= overlap)
        .drop("_age")
    )
    last_target_chunk = F.coalesce(
        F.lead(CHUNK_ID, overlap).over(
            Window.partitionBy(*keys, *subgroup_keys).orderBy(order)
        ),
        F.max(CHUNK_ID).over(Window.partitionBy(*keys)),
    )
    overlap_rows = (
        chunk_tails.withColumn("_until", last_target_chunk)
        .filter(F.col("_until") > F.col(CHUNK_ID))
        .withColumn(
            CHUNK_ID, F.explode(F.sequence(F.col(CHUNK_ID) + 1, F.col("_until")))
        )
        .withColumn(_IS_OVERLAP, F.lit(True))
        .drop("_until")
    )
    return chunked.unionByName(overlap_rows)


def drop_overlap(rows: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by `split_with_overlap` once the windows are computed."""
    return rows.filter(~F.col(_IS_OVERLAP)).drop(CHUNK_ID, _IS_OVERLAP)


def with_ranks(
    rows: DataFrame, order: Column, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a 64-bit rank by `order` for each named grouping. A grouping without keys ranks the whole table.

    A row's rank is its rank within its chunk plus the number of its group's rows in preceding chunks.
    """
    plan = _plan_chunks(rows, (), order, min_piece_rows=1)
    chunked = rows.withColumn(CHUNK_ID, plan.piece if plan else F.lit(0))
    all_keys = dict.fromkeys(key for keys in groupings.values() for key in keys)
    chunk_sizes = materialize(chunked.groupBy(*all_keys, CHUNK_ID).count())
    ranked = chunked
    for rank_col, keys in groupings.items():
        ranked = ranked.withColumn(
            rank_col, F.rank().over(Window.partitionBy(CHUNK_ID, *keys).orderBy(order))
        )
    for rank_col, keys in groupings.items():
        group_sizes = chunk_sizes.groupBy(*keys, CHUNK_ID).agg(
            F.sum("count").alias("count")
        )
        ranked = _add_rank_offsets(ranked, group_sizes, keys, rank_col)
    return ranked.drop(CHUNK_ID)


def _add_rank_offsets(
    ranked: DataFrame, chunk_sizes: DataFrame, keys: Sequence[str], rank_col: str
) -> DataFrame:
    """Offset a rank by the group's row count in preceding chunks. `chunk_sizes` has one row per group and chunk."""
    if not keys:
        size_by_chunk = dict(chunk_sizes.collect())
        offsets = accumulate(
            (
                size_by_chunk.get(chunk, 0)
                for chunk in range(max(size_by_chunk, default=0))
            ),
            initial=0,
        )
        return ranked.withColumn(
            rank_col,
            F.expr(
                f"bigint({rank_col}) + array({', '.join(map(str, offsets))})[{CHUNK_ID}]"
            ),
        )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = chunk_sizes.select(
        *keys, CHUNK_ID, F.sum("count").over(preceding).alias("_start")
    ).filter("_start > 0")
    joined = null_safe_join(ranked, offsets, (*keys, CHUNK_ID))
    return joined.withColumn(
        rank_col, F.expr(f"{rank_col} + coalesce(_start, 0)")
    ).drop("_start")
