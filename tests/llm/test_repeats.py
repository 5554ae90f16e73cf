import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from matchform.llm import queries
from matchform.llm.repeats import RepeatSearchConfig, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_dir,
    read_sample_documents,
    words,
)


def reference_repeated_spans(rows, width):
    """Return each document's repeated spans, removed spans and remaining text, computed by brute force."""
    word_matches = {
        doc_id: list(re.finditer(r"[^\x20\x09-\x0d]+", text)) for doc_id, text in rows
    }
    occurrences = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id in sorted(word_matches):
        tokens = [match[0] for match in word_matches[doc_id]]
        for offset in range(len(tokens) - width + 1):
            occurrences[" ".join(tokens[offset : offset + width])].append(
                (doc_id, offset)
            )
    for positions in occurrences.values():
        for covered, selected in (
            (repeated, positions if len(positions) > 1 else []),
            (removed, positions[1:]),
        ):
            for doc_id, offset in selected:
                covered[doc_id].update(range(offset, offset + width))

    def build_spans(doc_id, covered):
        runs = (
            list(run)
            for is_covered, run in groupby(
                range(len(word_matches[doc_id])), covered[doc_id].__contains__
            )
            if is_covered
        )
        return [
            (
                word_matches[doc_id][run[0]].start(),
                word_matches[doc_id][run[-1]].end(),
                len(run),
            )
            for run in runs
        ]

    results_by_doc = {}
    for doc_id, text in rows:
        for start, end, _ in reversed(build_spans(doc_id, removed)):
            text = text[:start] + text[end:]
        results_by_doc[doc_id] = (
            build_spans(doc_id, repeated),
            build_spans(doc_id, removed),
            text,
        )
    return results_by_doc


def results(df):
    return {row.doc_id: (row.repeated, row.removed, row.text) for row in df.collect()}


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(12, 3, 256),
        RepeatSearchConfig(12, 7, 2),
        RepeatSearchConfig(14, 13, 5),
    ],
)
def test_dense_partial_repeats_match_brute_force_for_any_suffix_partitioning(
    spark, settings, search
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(9)
    rows = [
        (n, "".join(rng.choices(["a ", "é\n"], k=rng.randint(0, 90))))
        for n in range(80)
    ] + [(80, "b " * 70)]

    assert results(
        remove_repeated_passages(create_documents_df(spark, rows), search)
    ) == reference_repeated_spans(rows, search.passage_words)


def test_minimum_repeat_length_is_fifty_words(spark):
    rng = random.Random(10)
    passage = words("passage", 120)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text(size, size)} {generate_text(-n, 9)}x",
        )
        for n, size in enumerate((50, 50, 49, 49), 1)
    ]
    for n in range(10, 700):
        start = rng.randrange(60)
        rows.append(
            (
                n,
                f"{generate_text(f'own {n}', 20)} {' '.join(passage[start : start + rng.randint(40, 70)])} end{n}",
            )
        )

    actual = results(remove_repeated_passages(create_documents_df(spark, rows)))

    assert [[span.n_words for span in actual[n][1]] for n in (1, 2, 3, 4)] == [
        [],
        [50],
        [],
        [],
    ]
    assert actual == reference_repeated_spans(rows, 50)


def test_preserves_text_of_edge_case_rows(spark):
    duplicates = [
        (None, generate_text("twice", 80)),
        (950, generate_text("twice", 80)),
        (950, generate_text("twice", 80)),
    ]

    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    ).select("doc_id", "text")

    assert to_multiset(deduplicated_df) == to_multiset(
        [
            *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
            duplicates[0],
            (950, ""),
            (950, ""),
        ]
    )
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            *(sum(span[2] for span in spans) for spans in span_lists),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (*span_lists, text) in reference_repeated_spans(
            read_sample_documents(), 50
        ).items()
    ]

    assert to_multiset(
        queries.repeated_passages(spark, sample_dir()).drop(
            "has_repeat", "removed_spans"
        )
    ) == to_multiset(expected)
