import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import group_links, near_duplicates, queries, statements
from matchform.llm.documents import split_by_keys
from matchform.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from matchform.llm.sketches import (
    EMPTY_BIN,
    SimilarityConfig,
    compute_minhash_sketches,
    hash_shingles,
    compute_intersection_sizes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_words,
    get_executed_plan,
    generate_text,
    sample_dir,
    words,
)


def shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def reference_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(
        (
            index
            for index, (doc_id, _) in enumerate(rows)
            if doc_id is not None and shingle_sets[index]
        ),
        2,
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if clusters[a] is not clusters[b] and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    min_ids = [min(rows[index][0] for index in members) for members in clusters]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def generate_near_duplicates():
    """Generate variants above and below the similarity threshold, shared boilerplate, a transitive chain and borderline pairs."""
    rng = random.Random(1)
    template = words("template", 120)
    chain = words("chain", 400)
    short = words("short", 8)
    texts = [
        " ".join(replace_words(template, seed, rng.randint(1, 6)))
        for seed in range(150)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(seed, rng.randint(1, 25))}"
        for seed in range(120)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(short),
        " ".join(short[:7]),
        " ".join(short[:6]),
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b c",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_bytes=30_000)],
    ids=["whole", "split"],
)
def test_clusters_match_all_pairs_comparison(spark, similarity):
    rows = generate_near_duplicates() + EDGE_CASE_ROWS

    assert to_multiset(
        cluster_near_duplicates(create_documents_df(spark, rows), similarity)
    ) == to_multiset(reference_clusters(rows))


def test_variants_just_below_threshold_use_few_tiles_without_missing_edges(
    spark, monkeypatch
):
    template = words("template", 150)
    tile_counts = []
    original_tiles = group_links._tiles
    rows = [(seed, " ".join(replace_words(template, seed, 4))) for seed in range(800)]

    def tiles_spy(prefixes_df):
        tile_counts.append(original_tiles(prefixes_df).count())
        return original_tiles(prefixes_df)

    monkeypatch.setattr(group_links, "_tiles", tiles_spy)

    clusters_df = cluster_near_duplicates(create_documents_df(spark, rows))
    expected = reference_clusters(rows)

    assert to_multiset(clusters_df) == to_multiset(expected)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 750
    assert 0 < sum(tile_counts) < 50


def test_tile_emits_one_edge_per_merged_group():
    texts = [
        " ".join(replace_words(words("template", 200), seed, 1)) for seed in range(6)
    ] + [generate_text("other", 200)]
    groups = [1, 1, 1, 2, 2, 3, 4]

    edges = group_links.find_spanning_edges(
        pa.array(texts), pa.array(groups), SimilarityConfig()
    )

    assert [(groups[a], groups[b]) for a, b in edges] == [(1, 2), (1, 3)]


@pytest.mark.parametrize("cells", [1, 100, 10_000])
def test_intersection_sizes_are_exact_for_any_chunk_size(cells):
    rng = random.Random(2)
    sets = [set(rng.sample(range(90), rng.randint(0, 40))) for _ in range(12)]
    elements = np.array([element for members in sets for element in members])
    sizes = np.array([*map(len, sets)])

    intersection_sizes = compute_intersection_sizes(elements, sizes, cells)

    assert all(
        intersection_sizes[a, b] == len(sets[a] & sets[b])
        for a, b in combinations(range(len(sets)), 2)
    )


def test_query_matches_reference_sql(spark):
    duckdb.read_parquet(f"{sample_dir()}/documents.parquet").create_view("documents")

    expected = duckdb.sql(statements.NEAR_DUPLICATE_CLUSTERS_SQL).fetchall()
    assert to_multiset(queries.near_duplicates(spark, sample_dir())) == to_multiset(
        expected
    )


def test_large_cluster_verifies_few_candidate_pairs_per_document(spark, monkeypatch):
    template = words("template", 200)
    pair_counts = []
    original_verify = near_duplicates._verified
    rows = [
        (seed, " ".join(replace_words(template, seed, seed % 4)))
        for seed in range(1, 2_001)
    ]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)

    clusters_df = cluster_near_duplicates(create_documents_df(spark, rows))

    assert to_multiset(clusters_df.groupBy("component_id").count()) == to_multiset(
        [(1, 2_000)]
    )
    assert sum(pair_counts) < 3 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, generate_text(1, 50)),
            (1, generate_text(1, 49)),
            (3, generate_text(1, 50)),
            *EDGE_CASE_ROWS,
        ],
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {(1, generate_text(1, 49)), *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_keys_above_broadcast_limit_use_shuffle_join_with_same_row_counts(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = create_documents_df(spark, [(n, "text") for n in range(6)])
    keys_df = spark.range(2).toDF("doc_id")

    for limit, is_broadcast in ((2, True), (1, False)):
        matched_df, unmatched_df = split_by_keys(
            docs_df, keys_df, "doc_id", broadcast_keys=limit
        )
        assert ("Broadcast" in get_executed_plan(matched_df)) == is_broadcast
        assert (matched_df.count(), unmatched_df.count()) == (2, 4)


def test_hashing_preserves_shingle_set_sizes():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a a a a a a a",
        "x" * 20 + "1 b c d e " + "x" * 20 + "2 b c d e",
    ]

    assert hash_shingles(pa.array(texts), 5)[1].tolist() == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_minhash_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = (
        np.random.default_rng(size).integers(0, 2**63, (300, size)).astype(np.uint64)
    )
    full_sketches = compute_minhash_sketches(hashes.ravel(), np.full(300, size), 128)
    subset_sketches = compute_minhash_sketches(
        hashes[:, : size * 3 // 4].ravel(), np.full(300, size * 3 // 4), 128
    )

    estimates = (full_sketches == subset_sketches).mean(axis=1)

    assert (full_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5
