"""Byte-pair encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively halved, ignoring word boundaries. The resulting leaf segments are repartitioned across
all tasks and encoded independently. Adjacent segments are then merged bottom-up by re-encoding a window around
their boundary, which grows until the new token ids match those of both segments.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.codec import Codec, BroadcastCodec, packed_ids
from matchform.llm.documents import (
    BATCH_BYTES,
    select_id_and_text,
    limit_batch_bytes,
    map_chunks,
)

MAX_SEGMENT_CHARS = 32_768
INITIAL_WINDOW_CHARS = 64
# A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is, so one matching
# token on each side would suffice. The rest cover the few context characters the pre-tokenizer regex inspects.
MIN_MATCHING_TOKENS = 8
# Token ids can be returned as a list, packed as little-endian unsigned 32-bit integers, or decoded back to text.
OUTPUT_FORMATS = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}
_SEGMENT_SCHEMA = (
    "doc_id long, content binary, copies long, n_leaves int, leaf_no int, text string"
)
# Encode whole batches at once, since every chunk incurs a scan of the word cache.
_CHUNK_BYTES = 2 * BATCH_BYTES


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    forms: Sequence[str] = ("ids",),
    leaf_chars: int = MAX_SEGMENT_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and the requested `OUTPUT_FORMATS` for every row, including duplicates and null ids.

    Token ids match the tokenizer's output for the whole text, with no special tokens added. Null or empty text
    yields no tokens. Texts of up to `leaf_chars` characters are encoded in their input partition without a shuffle.
    """
    codec = BroadcastCodec(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs)
    is_long = F.length("text") > leaf_chars
    output_schema = ", ".join(
        ["doc_id long", *(f"{form} {OUTPUT_FORMATS[form]}" for form in forms)]
    )

    def encode_short_texts(chunk: pa.RecordBatch) -> dict:
        return _build_output_columns(
            codec.get(), forms, chunk["doc_id"], codec.get().encode(chunk["text"])
        )

    def encode_segments(chunk: pa.RecordBatch) -> dict:
        return dict(zip(chunk.schema.names, chunk.columns)) | {
            "ids": codec.get().encode(chunk["text"])
        }

    # Key segments by id and content hash, which are stable across task retries. Duplicate rows are encoded once.
    long_texts = (
        texts.filter(is_long)
        .groupBy("doc_id", "text")
        .agg(F.count("*").alias("copies"))
    )
    hashed = long_texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    segments = map_chunks(
        hashed, partial(_segment_documents, leaf_chars), _SEGMENT_SCHEMA
    ).repartition("doc_id", "content", "leaf_no")
    encoded_segments = map_chunks(
        segments, encode_segments, f"{_SEGMENT_SCHEMA}, ids array<int>", _CHUNK_BYTES
    )
    sorted_segments = encoded_segments.repartition(
        "doc_id", "content"
    ).sortWithinPartitions("doc_id", "content", "leaf_no")
    encoded_short_texts = map_chunks(
        texts.filter(~is_long), encode_short_texts, output_schema, _CHUNK_BYTES
    )
    return encoded_short_texts.union(
        sorted_segments.mapInArrow(
            partial(_assemble_documents, codec, forms), output_schema
        )
    )


def decode_token_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode a column of token ids, including special tokens. Null and empty arrays decode to an empty string."""
    limit_batch_bytes(spark)
    codec = BroadcastCodec(spark, tokenizer_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.get().decode(id_lists)

    return decode(ids)


def split_into_segments(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text until no segment is longer than `leaf_chars`."""
    if len(text) <= leaf_chars:
        return [text]
    return split_into_segments(
        text[: len(text) // 2], leaf_chars
    ) + split_into_segments(text[len(text) // 2 :], leaf_chars)


def merge_segments(codec: Codec, segments: Sequence[EncodedSegment]) -> EncodedSegment:
    """Recursively merge encoded segments into the encoding of their concatenated text."""
    if len(segments) == 1:
        return segments[0]
    left = merge_segments(codec, segments[: len(segments) // 2])
    right = merge_segments(codec, segments[len(segments) // 2 :])
    width = INITIAL_WINDOW_CHARS + codec.longest_added_token
    while (ids := _merge_at_boundary(codec, left, right, width)) is None:
        width *= 2
    return EncodedSegment(left.text + right.text, ids)


def _merge_at_boundary(
    codec: Codec, left: EncodedSegment, right: EncodedSegment, width: int
) -> np.ndarray | None:
    """Return the merged token ids, or None if `width` characters on each side of the boundary are not enough."""
    tail = left.text[-width:]
    head = right.text[:width]
    tail_ids, head_ids, window_ids = (
        np.array(codec.encode_one(text), np.int32) for text in (tail, head, tail + head)
    )
    left_splice = (
        (0, 0)
        if width >= len(left.text)
        else _find_splice_point(left.ids, tail_ids, window_ids)
    )
    right_splice = (
        (0, 0)
        if width >= len(right.text)
        else _find_splice_point(right.ids[::-1], head_ids[::-1], window_ids[::-1])
    )
    if left_splice is None or right_splice is None:
        return None
    (n_left, trim_start), (n_right, trim_end) = left_splice, right_splice
    middle_ids = window_ids[trim_start : len(window_ids) - trim_end]
    return np.concatenate(
        [left.ids[:n_left], middle_ids, right.ids[len(right.ids) - n_right :]]
    )


def _find_splice_point(
    segment_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the segment and window offsets at which a run of matching tokens starts, or None if there is none.

    `overlap_ids` encodes only the part of the segment inside the window. It starts with the window and ends with
    the segment, which aligns the two without character offsets.
    """
    min_length = min(len(overlap_ids), len(window_ids))
    mismatches = np.flatnonzero(overlap_ids[:min_length] != window_ids[:min_length])
    window_pos = (
        mismatches[0] if len(mismatches) else min_length
    ) - MIN_MATCHING_TOKENS
    segment_pos = len(segment_ids) - len(overlap_ids) + window_pos
    is_match = (
        window_pos >= 0
        and segment_pos >= 0
        and np.array_equal(segment_ids[segment_pos:], overlap_ids[window_pos:])
    )
    return (segment_pos, window_pos) if is_match else None


def _build_output_columns(
    codec: Codec, forms: Sequence[str], doc_ids: pa.Array, ids: pa.Array
) -> dict:
    converters = {"ids": lambda x: x, "packed_ids": packed_ids, "decoded": codec.decode}
    return {"doc_id": doc_ids} | {form: converters[form](ids) for form in forms}


def _segment_documents(leaf_chars: int, chunk: pa.RecordBatch) -> dict:
    segments_per_doc = [
        split_into_segments(text, leaf_chars) for text in chunk["text"].to_pylist()
    ]
    records = [
        (row, len(segments), *entry)
        for row, segments in enumerate(segments_per_doc)
        for entry in enumerate(segments)
    ]
    row_indices, segment_counts, segment_indices, texts = map(list, zip(*records))
    passthrough_columns = {
        name: chunk[name].take(row_indices) for name in ("doc_id", "content", "copies")
    }
    return passthrough_columns | {
        "n_leaves": segment_counts,
        "leaf_no": segment_indices,
        "text": texts,
    }


def _assemble_documents(
    codec: BroadcastCodec, forms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from sorted segments, holding one document in memory at a time."""
    segment_rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for first_row in segment_rows:
        doc_rows = [
            first_row,
            *islice(segment_rows, first_row["n_leaves"][0].as_py() - 1),
        ]
        segments = [
            EncodedSegment(row["text"][0].as_py(), row["ids"].flatten().to_numpy())
            for row in doc_rows
        ]
        ids = pa.array(
            [merge_segments(codec.get(), segments).ids], pa.list_(pa.int32())
        )
        document = pa.record_batch(
            _build_output_columns(codec.get(), forms, first_row["doc_id"], ids)
        )
        yield from repeat(document, first_row["copies"][0].as_py())
