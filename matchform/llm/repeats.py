"""Find and deduplicate repeated passages in a corpus using a sparse suffix array.

Each window of `passage_words` words selects an anchor: its n-gram of `anchor_words` words with the minimum hash (a
minimizer). Identical windows select the same anchor and adjacent windows usually do, so only a few suffixes are
indexed and no duplicate is missed.

1. Drop anchors that occur only once.
2. Sort the suffixes at the remaining anchors. Frequent anchors are salted to spread their suffixes across tasks.
3. Compare adjacent suffixes and extend each match in both directions.
4. Group unresolved windows by hash. This catches matches that step 3 misses because they cross tasks or lie mostly
   to the left of the anchor, and makes the result equivalent to comparing all windows.

Words are delimited by ASCII whitespace and compared by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import (
    select_id_and_text,
    map_chunks,
    split_by_keys,
    text_hash,
)
from matchform.llm.words import (
    WordBatch,
    lengths_to_offsets,
    mix64,
    pack_rows,
    tokenize_whitespace,
    unpack_rows,
    hash_windows,
)
from matchform.operators.keyed import null_safe_join
from matchform.sources.scratch import Steps, materialize

_DOCUMENT_KEY = ["doc_id", "version"]
_SPANS_SCHEMA = "array<struct<start: long, end: long, n_words: long>>"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. Only `passage_words`, the minimum length of a repeated passage, affects the result."""

    passage_words: int = 50
    anchor_words: int = 20
    suffixes_per_task: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.passage_words:
            raise ValueError("An anchor must have words, and fewer than a passage.")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its anchor."""
        return self.passage_words - self.anchor_words


class _Anchors(NamedTuple):
    """Anchors by word position in a batch, with the first and last window that selected each one."""

    text_nos: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id``, ``repeated``, ``removed`` and the remaining ``text`` for every row.

    ``repeated`` holds the code point spans of all windows that also occur elsewhere, in the same or another document.
    ``removed`` holds the spans cut from the text: windows with an earlier occurrence, ordered by ID and then position.
    Rows with the same ID and text count as one document and get the same result. Different texts with the same ID are
    ordered by hash. Rows with a null ID are not compared, and null text is returned as an empty string.
    """
    texts_df = select_id_and_text(docs).select("*", text_hash())
    with Steps() as steps:
        comparisons_df = steps.keep(
            _compare_adjacent_suffixes(
                _find_shared_suffixes(steps, texts_df, search), search
            )
        )
        matches_df = (
            comparisons_df.filter("window IS NULL")
            .drop("anchor", "window")
            .unionByName(_find_duplicate_windows(comparisons_df))
        )
        match_struct = F.struct("first", "last", "is_later")
        grouped_df = matches_df.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set(match_struct).alias("marks")
        )
        doc_matches_df = materialize(grouped_df)
    matched_df, unmatched_df = split_by_keys(texts_df, doc_matches_df, *_DOCUMENT_KEY)
    schema = (
        f"doc_id long, repeated {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}, text string"
    )
    deduplicated_df = map_chunks(
        null_safe_join(matched_df, doc_matches_df, _DOCUMENT_KEY, "inner"),
        partial(_remove_repeated_spans, search),
        schema,
    )
    return deduplicated_df.union(
        unmatched_df.select(
            "doc_id",
            F.array().cast(_SPANS_SCHEMA),
            F.array().cast(_SPANS_SCHEMA),
            "text",
        )
    )


def _select_anchors(words: WordBatch, search: RepeatSearchConfig) -> _Anchors:
    hashes = hash_windows(words.hashes, range(search.anchor_words))
    # Pack the position into the low bits so that ties on the minimum hash resolve to the leftmost one.
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, search.reach + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    text_indices, windows = words.windows(search.passage_words)
    selected = (minima[windows] & _POSITION_MASK).view(np.int64)
    first_indices = np.flatnonzero(np.diff(selected, prepend=-1))
    last_indices = np.flatnonzero(np.diff(selected, append=-1))
    positions = selected[first_indices]
    return _Anchors(
        text_indices[first_indices],
        positions,
        hashes[positions].view(np.int64),
        windows[first_indices],
        windows[last_indices],
    )


def _build_anchor_rows(search: RepeatSearchConfig, chunk: pa.RecordBatch) -> dict:
    anchors = _select_anchors(tokenize_whitespace(chunk["text"]), search)
    return {"doc_id": chunk["doc_id"].take(anchors.text_nos), "anchor": anchors.hashes}


def _find_shared_suffixes(
    steps: Steps, texts_df: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return the suffixes at anchors that occur more than once. Only documents with such anchors are shuffled."""
    with_ids_df = texts_df.filter("doc_id IS NOT NULL").drop("version")
    anchors_df = steps.keep(
        map_chunks(
            with_ids_df, partial(_build_anchor_rows, search), "doc_id long, anchor long"
        )
    )
    shared_df = null_safe_join(
        anchors_df,
        anchors_df.groupBy("anchor").count().filter("count > 1"),
        ["anchor"],
        "inner",
    )
    doc_anchors_df = steps.keep(
        shared_df.groupBy("doc_id").agg(
            F.collect_set(F.struct("anchor", "count")).alias("shared")
        )
    )
    steps.release(anchors_df)
    candidates_df, _ = split_by_keys(texts_df, doc_anchors_df, "doc_id")
    schema = "doc_id long, version long, place int, anchor long, count long, before binary, after binary"
    return map_chunks(
        null_safe_join(candidates_df, doc_anchors_df, ["doc_id"], "inner"),
        partial(_extract_suffixes, search),
        schema,
    )


def _extract_suffixes(search: RepeatSearchConfig, chunk: pa.RecordBatch) -> dict:
    """Extract each shared anchor with its left and right context, bounded by the windows that selected it."""
    words = tokenize_whitespace(chunk["text"])
    anchors = _select_anchors(words, search)
    shared_hashes, counts = (
        column.to_numpy() for column in chunk["shared"].flatten().flatten()
    )
    order = np.argsort(shared_hashes)
    lookup_indices = order[
        np.searchsorted(shared_hashes[order], anchors.hashes) % len(order)
    ]
    is_shared = shared_hashes[lookup_indices] == anchors.hashes
    text_indices, positions, hashes, first_windows, last_windows = (
        column[is_shared] for column in anchors
    )
    context_offsets = {
        "before": range(-search.reach, 0),
        "after": range(search.anchor_words, search.passage_words),
    }
    context_bounds = (first_windows, last_windows + search.passage_words)
    return (
        {name: chunk[name].take(text_indices) for name in _DOCUMENT_KEY}
        | {
            "place": positions - words.bounds[text_indices],
            "anchor": hashes,
            "count": counts[lookup_indices[is_shared]],
        }
        | {
            side: pack_rows(words.around(positions, offsets, *context_bounds))
            for side, offsets in context_offsets.items()
        }
    )


def _compare_adjacent_suffixes(
    suffixes_df: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return window ranges that match an adjacent suffix, plus each unresolved window with its hash."""
    salt = F.pmod(
        F.xxhash64("doc_id", "place"), F.ceil(F.col("count") / search.suffixes_per_task)
    )
    sorted_df = suffixes_df.repartition("anchor", salt).sortWithinPartitions(
        "anchor", "after", *_DOCUMENT_KEY, "place"
    )
    schema = "doc_id long, version long, anchor long, first long, last long, is_later boolean, window long"
    return sorted_df.mapInArrow(
        lambda batches: (
            result
            for batch in batches
            for result in _compare_suffix_batch(search, batch)
        ),
        schema,
    )


def _common_prefix_lengths(words: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in words, of each pair of adjacent rows."""
    return np.logical_and.accumulate(
        (words[:-1] == words[1:]) & (words[1:] != 0), axis=1
    ).sum(axis=1)


def _compare_suffix_batch(
    search: RepeatSearchConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    doc_ids, versions, positions, anchors = (
        batch[name].to_numpy() for name in (*_DOCUMENT_KEY, "place", "anchor")
    )
    before, after = (
        unpack_rows(batch[side], search.reach) for side in ("before", "after")
    )

    def build_window_mask(n_before: np.ndarray, n_after: np.ndarray) -> np.ndarray:
        """Flag the windows that fit within the context. Column j is the window with j words after the anchor."""
        columns = np.arange(search.reach + 1)
        return (search.reach - columns <= n_before[:, None]) & (
            columns <= n_after[:, None]
        )

    def build_result_batch(
        rows: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        is_later: bool,
        hashes=None,
    ) -> pa.RecordBatch:
        base_offsets = positions[rows].astype(np.int64) - search.reach
        return pa.record_batch(
            {name: batch[name].take(rows) for name in (*_DOCUMENT_KEY, "anchor")}
            | {
                "first": base_offsets + first,
                "last": base_offsets + last,
                "is_later": np.full(len(rows), is_later),
            }
            | {"window": pa.nulls(len(rows), pa.int64()) if hashes is None else hashes}
        )

    _, ranks = np.unique(
        np.column_stack([doc_ids, versions, positions]), axis=0, return_inverse=True
    )
    is_pair = (anchors[:-1] == anchors[1:]) & (ranks[:-1] != ranks[1:])
    match_mask = (
        build_window_mask(
            _common_prefix_lengths(before[:, ::-1]), _common_prefix_lengths(after)
        )
        & is_pair[:, None]
    )
    next_is_later = (ranks[:-1] < ranks[1:])[:, None]
    repeated_mask, later_mask = (
        np.zeros((len(batch), search.reach + 1), bool) for _ in range(2)
    )
    for rows, is_later in (
        (slice(1, None), next_is_later),
        (slice(None, -1), ~next_is_later),
    ):
        repeated_mask[rows] |= match_mask
        later_mask[rows] |= match_mask & is_later
    for window_mask, is_later in (
        (later_mask, True),
        (repeated_mask & ~later_mask, False),
    ):
        rows, boundaries = np.nonzero(
            np.diff(window_mask, axis=1, prepend=False, append=False)
        )
        yield build_result_batch(
            rows[::2], boundaries[::2], boundaries[1::2] - 1, is_later
        )

    # An anchor with only two suffixes is resolved once they are compared. For duplicate rows, check only the first.
    is_resolved = (batch["count"].to_numpy() == 2) & (
        np.append(is_pair, False) | np.insert(is_pair, 0, False)
    )
    is_resolved[1:] |= ranks[:-1] == ranks[1:]
    unresolved_mask = (
        build_window_mask((before != 0).sum(axis=1), (after != 0).sum(axis=1))
        & ~later_mask
        & ~is_resolved[:, None]
    )
    unresolved_rows = np.flatnonzero(unresolved_mask.any(axis=1))
    hashes = hash_windows(
        mix64(np.hstack([before, after])[unresolved_rows].astype(np.uint64)),
        range(search.reach),
    )
    rows, columns = np.nonzero(unresolved_mask[unresolved_rows])
    yield build_result_batch(
        unresolved_rows[rows],
        columns,
        columns,
        False,
        hashes[rows, columns].view(np.int64) + columns,
    )


def _find_duplicate_windows(comparisons_df: DataFrame) -> DataFrame:
    """Find duplicates among the unresolved windows. These always include the first occurrence, so none is missed."""
    occurrence = F.struct(*_DOCUMENT_KEY, "first")
    windows_df = comparisons_df.filter("window IS NOT NULL")
    earliest = F.min(occurrence).alias("earliest")
    latest = F.max(occurrence).alias("latest")
    bounds_df = windows_df.groupBy("anchor", "window").agg(earliest, latest)
    duplicates_df = null_safe_join(
        windows_df,
        bounds_df.filter("earliest <> latest"),
        ["anchor", "window"],
        "inner",
    )
    return duplicates_df.select(
        *_DOCUMENT_KEY,
        "first",
        "last",
        (occurrence != F.col("earliest")).alias("is_later"),
    )


def _merge_into_spans(
    words: WordBatch, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge each text's overlapping or adjacent word ranges and return them as code point spans."""
    # Pad each text by one position so that ranges from adjacent texts do not merge.
    text_offsets = lengths_to_offsets(np.diff(words.bounds) + 1)
    start_counts, end_counts = (
        np.bincount(text_offsets[text_indices] + positions, minlength=text_offsets[-1])
        for positions in (starts, ends)
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    span_text_indices = np.searchsorted(text_offsets, boundaries[::2], side="right") - 1
    start_words = boundaries[::2] - text_offsets[span_text_indices]
    end_words = boundaries[1::2] - text_offsets[span_text_indices]
    columns = [
        *words.char_spans(span_text_indices, start_words, end_words),
        end_words - start_words,
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "n_words"])
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries[::2], text_offsets), spans
    )


def _remove_repeated_spans(search: RepeatSearchConfig, chunk: pa.RecordBatch) -> dict:
    words = tokenize_whitespace(chunk["text"])
    text_indices = chunk["marks"].value_parent_indices().to_numpy()
    starts, last_starts, is_later = (
        column.to_numpy(zero_copy_only=False)
        for column in chunk["marks"].flatten().flatten()
    )
    ends = last_starts + search.passage_words
    removed = _merge_into_spans(
        words, text_indices[is_later], starts[is_later], ends[is_later]
    )
    remaining_texts = []
    for text, spans in zip(chunk["text"].to_pylist(), removed.to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        remaining_texts.append(
            "".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    repeated = _merge_into_spans(words, text_indices, starts, ends)
    return {
        "doc_id": chunk["doc_id"],
        "repeated": repeated,
        "removed": removed,
        "text": remaining_texts,
    }
