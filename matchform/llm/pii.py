"""PII detection using weak supervision.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the distinct vote
patterns, expectation-maximisation estimates each labeler's reliability from those counts, and the weighted votes
train the final classifier. Emails, IP addresses, card numbers and international phone numbers are always PII.
"""

import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import select_id_and_text, map_chunks
from matchform.llm.pii_candidates import BASE_KINDS, KINDS, candidates
from matchform.llm.pii_labelers import LABELERS, Mention
from matchform.llm.spans import (
    Span,
    mask_documents,
    scan_documents,
    add_non_overlapping_spans,
)
from matchform.llm.weak_supervision import (
    N_HASH_BUCKETS,
    Classifier,
    estimate_reliabilities,
    train_classifier,
)
from matchform.sources.scratch import materialized_briefly

MAX_TRAINING_SPANS = 20_000
MIN_PII_PROBABILITY = 0.6
_N_FEATURES = 6


def find_pii(docs: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row. If `classifier` is omitted, fit one on `docs`.

    Null and empty texts have no spans. Duplicate rows and rows with a null ID are scanned normally.
    """
    return scan_documents(
        docs, partial(scan_texts, classifier or fit_span_classifier(docs))
    )


def mask_pii(docs: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Return all documents, with the spans reported by `find_pii` replaced by placeholders."""
    return mask_documents(
        docs, partial(scan_texts, classifier or fit_span_classifier(docs))
    )


def fit_span_classifier(
    docs: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
) -> Classifier:
    """Estimate labeler reliabilities from all candidate spans, then train on at most `max_training_spans` of them.

    Eight labelers produce at most 6,561 distinct vote patterns, which bounds the counts collected to the driver.
    """
    schema = "doc_id long, start long, votes array<tinyint>, features array<int>"
    with materialized_briefly(
        map_chunks(select_id_and_text(docs), _build_training_examples, schema)
    ) as examples:
        vote_patterns = examples.groupBy("votes").count().toArrow()
        counts = vote_patterns["count"].to_numpy()
        sample_key = F.pmod(
            F.xxhash64("doc_id", "start", "features"), F.lit(max(int(counts.sum()), 1))
        )
        sampled_examples = examples.filter(sample_key < max_training_spans)
        sample = (
            sampled_examples.orderBy(sample_key, "features", "votes")
            .limit(max_training_spans)
            .toArrow()
        )
    reliabilities = estimate_reliabilities(
        _to_matrix(vote_patterns["votes"], len(LABELERS)), counts
    )
    votes = _to_matrix(sample["votes"], len(LABELERS))
    features = _to_matrix(sample["features"], _N_FEATURES)
    return train_classifier(reliabilities, votes, features)


def scan_texts(classifier: Classifier, texts: pa.Array) -> dict[int, list[Span]]:
    """Return each text's base spans and accepted candidates. On overlap, prefer base spans, then higher probability."""
    spans_by_row = {}
    for row, spans in candidates(texts).items():
        probabilities = classifier.chances(
            *map(np.array, _extract_votes_and_features(texts[row].as_py(), spans))
        )
        accepted = [
            spans[i]
            for i in np.argsort(-probabilities, kind="stable")
            if probabilities[i] >= MIN_PII_PROBABILITY
        ]
        spans_by_row[row] = add_non_overlapping_spans(
            [span for span in spans if span.kind in BASE_KINDS], accepted, KINDS
        )
    return spans_by_row


def _extract_features(mention: Mention) -> list[int]:
    """Return hashed feature indices for the span's kind, shape, first and last words, and two adjacent words."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", mention.text))
    neighbours = (
        re.findall(r"\w+", mention.before)[-1:],
        re.findall(r"\w+", mention.after)[:1],
    )
    values = ("", shape, mention.words[0], mention.words[-1], *map("".join, neighbours))
    return [
        zlib.crc32(f"{mention.kind} {index} {value}".encode()) % N_HASH_BUCKETS
        for index, value in enumerate(values)
    ]


def _extract_votes_and_features(
    text: str, spans: list[Span]
) -> tuple[list[list[int]], list[list[int]]]:
    """Return the labeler votes and hashed features for each span."""
    mentions = [Mention.of(text, span) for span in spans]
    return [[labeler(mention) for labeler in LABELERS] for mention in mentions], [
        *map(_extract_features, mentions)
    ]


def _build_training_examples(chunk: pa.RecordBatch) -> dict:
    columns = {"doc_id": [], "start": [], "votes": [], "features": []}
    for row, spans in candidates(chunk["text"]).items():
        votes, features = _extract_votes_and_features(chunk["text"][row].as_py(), spans)
        columns["doc_id"] += [chunk["doc_id"][row].as_py()] * len(spans)
        columns["start"] += [span.start for span in spans]
        columns["votes"] += votes
        columns["features"] += features
    return columns


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.array(list_column.to_pylist(), np.int64).reshape(-1, width)
