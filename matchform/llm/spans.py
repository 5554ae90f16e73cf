"""Utilities for listing, summarising and masking the text spans detected by a scanner."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import (
    select_id_and_text,
    limit_batch_bytes,
    map_chunks,
    sanitised_text,
)


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points, and the end is exclusive."""

    kind: str
    start: int
    end: int


# Returns the spans in a batch of texts, keyed by row index. Texts with no spans may be omitted.
Scanner = Callable[[pa.Array], Mapping[int, list[Span]]]


def add_non_overlapping_spans(
    base_spans: Sequence[Span], extra_spans: Sequence[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return all base spans plus each extra span that overlaps none already selected, sorted by start, then `kinds`."""
    covered = bytearray(
        max((span.end for span in (*base_spans, *extra_spans)), default=0)
    )
    selected = []
    for i, span in enumerate((*base_spans, *extra_spans)):
        if i < len(base_spans) or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: (span.start, kinds.index(span.kind)))


def scan_documents(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Apply `scanner` and return ``doc_id`` and ``spans`` for every row."""

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        spans_by_row = scanner(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "spans": [spans_by_row.get(row, []) for row in range(len(chunk))],
        }

    return map_chunks(
        select_id_and_text(docs),
        scan_chunk,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def mask_documents(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return all rows with each detected span replaced by a placeholder such as ``[EMAIL]``.

    ``n_chars``, if present, is recomputed from the masked text. Rows without spans, including null texts, are unchanged.
    """
    limit_batch_bytes(docs.sparkSession)

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_by_row = {
            row: _mask_text(texts[row].as_py(), spans)
            for row, spans in scanner(texts).items()
            if spans
        }
        return pa.array(map(masked_by_row.get, range(len(texts))), pa.string())

    masked_df = docs.select(
        F.struct("*").alias("row"), mask_batch(sanitised_text()).alias("changed")
    )
    replacements = {"text": F.col("changed"), "n_chars": F.length("changed")}
    columns = []
    for field in docs.schema:
        value = F.col("row")[field.name]
        if field.name in replacements:
            value = F.coalesce(replacements[field.name].cast(field.dataType), value)
        columns.append(value.alias(field.name))
    return masked_df.select(columns)


def _mask_text(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def summarise_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each row's span count per base kind, a digest of those spans, and all its spans serialised as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )
