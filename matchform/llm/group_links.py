"""Exact search for similarity edges between document groups, without enumerating document pairs.

Pages generated from one template are all near the similarity threshold, so no filter can tell which pairs meet it.
Documents are therefore packed into size-bounded blocks, and a prefix filter selects the tiles (block pairs) that
could contain an edge. One matrix product compares all documents in a tile, and only cross-group edges are returned.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.documents import map_chunks, text_hash
from matchform.llm.sketches import (
    SimilarityConfig,
    exact_shingles,
    hash_shingles,
    compute_intersection_sizes,
)
from matchform.llm.words import lengths_to_offsets
from matchform.operators.keyed import null_safe_join
from matchform.sources.scratch import Steps

# Per-document overhead when sizing blocks. It bounds the number of short documents, and so a tile's matrix size.
_DOCUMENT_BYTES = 2_048


def find_cross_group_edges(
    steps: Steps, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``doc_id``, ``other_id``) that connect any two groups containing similar documents.

    `docs` is a materialized table of ``doc_id``, ``text``, ``group_id`` (documents already known to be connected)
    and ``family`` (documents likely to be similar). Families determine block assignment and affect only performance.
    """
    prefixes = steps.keep(
        _filter_cross_group_prefixes(
            steps.keep(_compute_prefix_shingles(steps, docs, similarity))
        )
    )
    doc_blocks = steps.keep(_assign_blocks(docs, prefixes, similarity.block_bytes))
    tiles = _tiles(
        null_safe_join(
            prefixes,
            doc_blocks.select("doc_id", "version", "block"),
            ["doc_id", "version"],
            "inner",
        )
    )
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array(*tiles.columns)))
    )
    tile_docs = null_safe_join(
        doc_blocks.drop("version"), tile_blocks, ["block"], "inner"
    )
    # Tiles are small but compute-heavy, so set an explicit partition count to stop AQE from coalescing them.
    repartitioned = tile_docs.repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *tiles.columns
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(
                find_spanning_edges(
                    tile["text"].combine_chunks(), tile["group_id"], similarity
                )
            ),
            np.int64,
        )
        return pa.table(
            [tile["doc_id"].take(rows) for rows in edges.reshape(-1, 2).T],
            ["doc_id", "other_id"],
        )

    return repartitioned.groupBy(*tiles.columns).applyInArrow(
        find_tile_edges, "doc_id long, other_id long"
    )


def find_spanning_edges(
    texts: pa.Array, group_ids: pa.Array, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar texts that form a spanning forest over the groups."""
    shingles, sizes = hash_shingles(texts, similarity.shingle_words)
    groups = group_ids.to_numpy().copy()
    hash_matches = similarity.is_reached(
        compute_intersection_sizes(shingles, sizes), sizes[:, None], sizes
    )
    candidates = np.triu(hash_matches & (groups[:, None] != groups))

    @lru_cache(maxsize=2)
    def get_exact_shingles(row: int) -> set:
        return exact_shingles(texts[row].as_py().encode(), similarity.shingle_words)

    for row in np.flatnonzero(candidates.any(axis=1)):
        neighbours = np.flatnonzero(candidates[row])
        while len(neighbours := neighbours[groups[neighbours] != groups[row]]):
            neighbour = neighbours[0]
            neighbours = neighbours[1:]
            if similarity.links(get_exact_shingles(row), get_exact_shingles(neighbour)):
                groups[groups == groups[neighbour]] = groups[row]
                yield row, neighbour


def _compute_shingle_lists(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingles, sizes = hash_shingles(chunk["text"], similarity.shingle_words)
    shingle_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), shingles.view(np.int64)
    )
    return {name: chunk[name] for name in ("doc_id", "group_id", "version")} | {
        "size": sizes,
        "shingles": shingle_lists,
    }


def _compute_prefix_shingles(
    steps: Steps, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one it shares with a similar document.

    In rarest-first order, a pair's intersection is bounded by the number of shingles from the first shared one
    onwards. This gives an upper bound on the other document's size, returned as ``reach``.
    """
    schema = "doc_id long, group_id long, version long, size long, shingles array<long>"
    shingle_sets = steps.keep(
        map_chunks(
            docs.select("*", text_hash()),
            partial(_compute_shingle_lists, similarity),
            schema,
        )
    )
    postings = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shared_shingles = null_safe_join(
        postings,
        postings.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    size_bound_sql = (
        f"rest * {100 + similarity.percent} DIV {similarity.percent} - size AS reach"
    )
    prefixes = ranked.filter(f"100 * rest >= {similarity.percent} * size")
    return prefixes.selectExpr(
        "shingle", "doc_id", "version", "group_id", "size", size_bound_sql
    )


def _filter_cross_group_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep prefix shingles that occur in multiple groups and in documents of compatible sizes.

    ``seeks`` marks documents outside the shingle's largest group as the probe side, so that group is never self-joined.
    """
    by_group = prefixes.groupBy("shingle", "group_id").agg(
        F.count("*").alias("count"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    by_shingle = by_group.groupBy("shingle").agg(
        F.count("*").alias("n_groups"),
        F.max(F.struct("count", "group_id"))["group_id"].alias("largest_group"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cross_group_prefixes = null_safe_join(
        prefixes, by_shingle.filter("n_groups > 1"), ["shingle"], "inner"
    )
    candidates = cross_group_prefixes.filter(
        "least_size <= reach AND size <= most_reach"
    )
    return candidates.selectExpr(
        *prefixes.columns, "group_id <> largest_group AS seeks"
    )


def _assign_blocks(docs: DataFrame, prefixes: DataFrame, block_bytes: int) -> DataFrame:
    """Hash the documents that appear in `prefixes` into per-family blocks with a target size of `block_bytes`."""
    candidates = null_safe_join(
        docs, prefixes.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    total_bytes = F.sum(F.octet_length("text").cast("long") + _DOCUMENT_BYTES)
    families = candidates.groupBy("family").agg(
        F.ceil(total_bytes / block_bytes).alias("n_blocks")
    )
    block = F.xxhash64(
        "family", F.pmod(F.xxhash64("doc_id", "text"), F.col("n_blocks"))
    ).alias("block")
    return null_safe_join(candidates, families, ["family"], "inner").select(
        "doc_id", text_hash(), "group_id", "text", block
    )


def _tiles(prefixes: DataFrame) -> DataFrame:
    """Return the block pairs that pass the prefix filter, including self-pairs."""
    blocks = prefixes.groupBy("shingle", "block").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.bool_or("seeks").alias("seeks"),
        F.min("group_id").alias("first_group"),
        F.max("group_id").alias("last_group"),
    )
    other_blocks = blocks.select("shingle", F.struct("*").alias("other"))
    block_pairs = null_safe_join(
        blocks.filter("seeks"), other_blocks, ["shingle"], "inner"
    ).filter(
        "other.size <= reach AND size <= other.reach"
        " AND least(first_group, other.first_group) < greatest(last_group, other.last_group)"
    )
    return block_pairs.selectExpr(
        "least(block, other.block) AS first", "greatest(block, other.block) AS second"
    ).distinct()
