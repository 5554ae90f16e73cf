"""Near-duplicate detection using MinHash sketches, LSH banding and exact verification.

Buckets are never expanded into all pairs, so a single duplicate cluster can safely cover much of the corpus:

1. Deduplicate documents with identical shingle sets using an aggregation.
2. Verify each document against one pivot, the most central document that shares a bucket with it.
3. Treat a bucket as resolved if all its members are now in one group. Prefix-filter the members of the remaining
   buckets, and run an exact blockwise comparison on those that could still connect two groups.
4. Compute connected components over the verified edges.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.documents import select_id_and_text, map_chunks, split_by_keys
from matchform.llm.group_links import find_cross_group_edges
from matchform.llm.sketches import (
    SimilarityConfig,
    compute_band_keys,
    exact_shingles,
    compute_minhash_sketches,
    hash_shingles,
)
from matchform.llm.words import lengths_to_offsets
from matchform.operators.keyed import null_safe_join
from matchform.operators.pools import connected_components
from matchform.sources.scratch import Steps, materialize


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` for each row.

    Texts with no words are never matched. Neither are rows with a null ID, which are kept with a null component.
    Duplicate rows get the same result. Different texts that share an ID each get a row, and their components may
    be merged through that ID.
    """
    texts = select_id_and_text(docs)
    with Steps() as steps:
        schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
        sketches = steps.keep(
            map_chunks(texts, partial(_compute_sketches, similarity), schema)
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sketches = steps.keep(
            valid_sketches.groupBy("fingerprint", "buckets").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

        components = connected_components(
            _find_similarity_edges(steps, texts, distinct_sketches, similarity),
            keep=steps.keep,
        )
        min_ids = components.groupBy("component").agg(F.min("node").alias("least_id"))
        clusters = null_safe_join(
            distinct_sketches.selectExpr("fingerprint", "doc_id AS node"),
            null_safe_join(components, min_ids, ["component"]),
            ["node"],
        )
        clustered_docs = null_safe_join(sketches, clusters, ["fingerprint"]).selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(least_id, node, doc_id)) AS component_id",
        )
        return materialize(
            clustered_docs.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` marks as kept, deduplicated by ID and text."""
    clusters = cluster_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    stats_by_id = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = materialize(stats_by_id.filter("NOT kept OR n_rows > 1"))
    _, unaffected_docs = split_by_keys(docs, affected_ids, "doc_id")
    duplicate_id_docs, _ = split_by_keys(docs, affected_ids.filter("kept"), "doc_id")
    return unaffected_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def _compute_fingerprints(
    shingles: np.ndarray, shingle_counts: np.ndarray
) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist())
    ]


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingles, shingle_counts = hash_shingles(chunk["text"], similarity.shingle_words)
    band_keys = compute_band_keys(
        compute_minhash_sketches(
            shingles, shingle_counts, similarity.bands * similarity.band_size
        ),
        similarity.band_size,
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": shingle_counts,
        "fingerprint": _compute_fingerprints(shingles, shingle_counts),
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * similarity.bands, band_keys.ravel()
        ),
    }


def _find_similarity_edges(
    steps: Steps,
    texts: DataFrame,
    distinct_sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified edges that put any two similar documents sharing a bucket in the same component."""
    memberships = distinct_sketches.select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = memberships.groupBy("bucket").count().filter("count > 1")
    # The document with the most bucket collisions is likely the original that the others were derived from.
    rank = F.struct(-F.sum("count").over(Window.partitionBy("doc_id")), "doc_id").alias(
        "rank"
    )
    ranked_members = steps.keep(
        null_safe_join(memberships, shared_buckets, ["bucket"], "inner").select(
            "bucket", "doc_id", rank
        )
    )
    candidates, _ = split_by_keys(
        texts, steps.keep(ranked_members.select("doc_id").distinct()), "doc_id"
    )
    candidates = steps.keep(candidates.distinct())

    pivots = ranked_members.groupBy("bucket").agg(F.min("rank").alias("pivot"))
    best_pivot = (
        F.min("pivot").over(Window.partitionBy("doc_id"))["doc_id"].alias("other_id")
    )
    members = steps.keep(
        null_safe_join(ranked_members, pivots, ["bucket"]).select(
            "bucket", "doc_id", best_pivot
        )
    )
    pivot_pairs = (
        members.filter("doc_id <> other_id").select("doc_id", "other_id").distinct()
    )
    pivot_edges = steps.keep(_verified(pivot_pairs, candidates, similarity))

    unresolved_members = steps.keep(_find_unresolved_members(members, pivot_edges))
    unresolved_docs = steps.keep(
        null_safe_join(candidates, unresolved_members, ["doc_id"], "inner")
    )
    return pivot_edges.union(find_cross_group_edges(steps, unresolved_docs, similarity))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs whose full, unhashed shingle sets pass the similarity check."""

    def verify_pairs(chunk: pa.RecordBatch) -> dict:
        text_columns = (
            chunk[name].cast(pa.large_binary()).to_pylist()
            for name in ("text", "other_text")
        )
        to_shingles = partial(exact_shingles, width=similarity.shingle_words)
        is_similar = [
            similarity.links(to_shingles(left), to_shingles(right))
            for left, right in zip(*text_columns)
        ]
        return {name: chunk[name].filter(is_similar) for name in ("doc_id", "other_id")}

    # The pivot may be a hot key, so join on it second, when rows are large enough for Spark to detect the skew.
    with_text = null_safe_join(
        pairs, texts.select("doc_id", "text"), ["doc_id"], "inner"
    )
    with_both_texts = null_safe_join(
        with_text,
        texts.selectExpr("doc_id AS other_id", "text AS other_text"),
        ["other_id"],
        "inner",
    )
    return map_chunks(with_both_texts, verify_pairs, "doc_id long, other_id long")


def _find_unresolved_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple groups. A group is a pivot and its verified matches.

    Each pivot yields two ``family`` values: one for its matches and one for documents that failed verification.
    """
    group_assignments = pivot_edges.withColumnRenamed("other_id", "group_id")
    grouped_members = null_safe_join(members, group_assignments, ["doc_id"]).withColumn(
        "group_id", F.coalesce("group_id", "doc_id")
    )
    is_verified_pair = (
        "count(*) = 2 AND min(other_id) = max(other_id) AND bool_or(doc_id = other_id)"
    )
    is_unresolved = F.expr(
        f"min(group_id) < max(group_id) AND NOT ({is_verified_pair})"
    ).alias("is_open")
    unresolved_buckets = (
        grouped_members.groupBy("bucket").agg(is_unresolved).filter("is_open")
    )
    family = F.xxhash64("other_id", F.col("group_id") == F.col("other_id")).alias(
        "family"
    )
    return (
        null_safe_join(grouped_members, unresolved_buckets, ["bucket"], "semi")
        .select("doc_id", "group_id", family)
        .distinct()
    )
