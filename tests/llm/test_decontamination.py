import random
import re
from itertools import combinations

import pytest

from matchform.llm import queries
from matchform.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from matchform.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_words,
    generate_text,
    sample_dir,
    read_sample_documents,
    read_sample_rows,
    words,
)

ITEM = words("item", 40)
SHORT_ITEM = words("short item", 10)
BENCHMARK_ITEMS = [
    *[(1, " ".join(ITEM))] * 2,
    (None, " ".join(SHORT_ITEM)),
    (3, None),
    (4, ""),
    (5, "too few words"),
]


def create_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, rows, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS seed"
    )


def surround_with_text(passage):
    return f"{generate_text('before', 30)} {' '.join(passage)} {generate_text('after', 30)}"


@pytest.mark.parametrize(("size", "replaced"), [(8, 1), (13, 2), (15, 3)])
def test_masks_tolerate_substitutions_at_any_position(size, replaced):
    for positions in combinations(range(size), replaced):
        match_bits = "".join(
            "0" if position in positions else "1" for position in range(size)
        )
        assert any(
            re.search(mask.replace("0", "."), match_bits)
            for mask in OverlapConfig().masks
        ), positions


def test_overlaps_match_hand_computed_values(spark):
    rows = [
        (1, surround_with_text(ITEM)),
        (2, "“" + "”,\n".join(ITEM).upper()),
        (3, surround_with_text(ITEM[5:18])),
        (4, surround_with_text(ITEM[5:17])),
        (
            5,
            surround_with_text(
                "other" if position % 3 == 2 else word
                for position, word in enumerate(ITEM)
            ),
        ),
        (6, surround_with_text([*SHORT_ITEM[:4], "other", *SHORT_ITEM[5:]])),
        (7, surround_with_text(SHORT_ITEM[:7])),
        (8, surround_with_text(["too few words", *reversed(ITEM)])),
        (9, " ".join(ITEM[:10])),
        (10, " ".join(ITEM[10:20])),
    ]

    overlaps_df = find_benchmark_overlaps(
        create_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id"),
        create_benchmark_df(spark),
    )

    assert to_multiset(overlaps_df.drop("version")) == to_multiset(
        [
            (1, 1, 30, 70, 20),
            (2, 1, 0, 40, 20),
            (3, 1, 30, 43, 13),
            (5, 1, 30, 70, 14),
            (6, None, 30, 40, 9),
        ]
    )


def test_detects_passages_with_random_substitutions_without_false_positives(spark):
    rng = random.Random(8)
    items = [words(f"item {n}", 15 + n) for n in range(40)]
    contaminated_texts = [
        surround_with_text(replace_words(item, n, len(item) // 8))
        for n, item in enumerate(rng.choices(items, k=200))
    ]
    docs_df = create_documents_df(
        spark,
        list(
            enumerate(contaminated_texts + [generate_text(n, 200) for n in range(200)])
        ),
    )

    report_df = build_contamination_report(
        docs_df, create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )

    assert to_multiset(report_df.select("doc_id", "contaminated")) == to_multiset(
        (n, n < 200) for n in range(400)
    )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    contaminated_rows = [
        (None, surround_with_text(ITEM)),
        (905, surround_with_text(SHORT_ITEM)),
        *[(1, surround_with_text(ITEM))] * 2,
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)

    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    report_df = build_contamination_report(docs_df, create_benchmark_df(spark))

    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(EDGE_CASE_ROWS)
    assert to_multiset(report_df.select("doc_id", "n_items")) == to_multiset(
        (row[0], row in contaminated_rows) for row in EDGE_CASE_ROWS + contaminated_rows
    )


def test_handles_empty_tables(spark):
    assert (
        build_contamination_report(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, surround_with_text(ITEM))]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_with_13gram_overlap(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read_sample_rows("benchmark", "text"))
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in read_sample_documents()
    ]

    assert to_multiset(
        queries.benchmark_leaks(spark, sample_dir()).select("doc_id", "contaminated")
    ) == to_multiset(expected)
