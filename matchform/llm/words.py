"""Vectorised word tokenization and hashing on the byte buffers of Arrow arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(lengths)[segment_indices],
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Pack each row of a matrix of 32-bit hashes into one binary value."""
    packed_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        packed_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).cast(pa.binary())


def unpack_rows(packed: pa.Array, width: int) -> np.ndarray:
    """Restore a matrix packed by `pack_rows`."""
    return flatten_text_bytes(packed)[0].view(np.uint32).reshape(len(packed), width)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch(NamedTuple):
    """Flattened words for a batch of texts; the words of text ``i`` are the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def around(
        self,
        positions: np.ndarray,
        offsets: Sequence[int],
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return one row per position with odd 32-bit hashes of the context words at `offsets` from it.

        Entries outside the row's ``[start, end)`` range are zero.
        """
        rows = np.zeros((len(positions), len(offsets)), np.uint32)
        for column, offset in enumerate(offsets):
            in_bounds = (starts <= positions + offset) & (positions + offset < ends)
            rows[in_bounds, column] = (
                self.hashes[positions[in_bounds] + offset].astype(np.uint32) | 1
            )
        return rows

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of `width` words within a text."""
        text_indices, positions = ragged_indices(
            np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions

    def char_spans(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to code point spans, both relative to their text. Ends are exclusive."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        first_words = self.bounds[text_indices]
        byte_offsets = (
            self.text_starts[text_indices],
            self.byte_starts[first_words + starts],
            self.byte_ends[first_words + ends - 1],
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        )
        return start - text_start, end - text_start


def tokenize_whitespace(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, text_offsets = flatten_text_bytes(texts)
    return _words(data, text_offsets, ~is_ascii_space(data))


def tokenize_normalised(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words, dropping punctuation."""
    data, text_offsets = flatten_text_bytes(pc.utf8_lower(texts))
    word_mask = _IS_WORD_BYTE[data]
    # UTF-8 lead byte C2 covers the symbols U+0080-00BF; E2 covers the quotes, dashes, spaces and symbols U+2000-2FFF.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return _words(data, text_offsets, word_mask)


def _words(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> WordBatch:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    word_offsets = np.searchsorted(starts, text_offsets)
    return WordBatch(
        _hash_spans(data, starts, ends), word_offsets, starts, ends, data, text_offsets
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    segment_indices, positions = ragged_indices((lengths[long_spans] - 1) // 8)
    spans = long_spans[segment_indices]
    block_offsets = 8 * (positions + 1)
    blocks = (
        uint64_view[starts[spans] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        spans,
        mix64(mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at `offsets` in each full sliding window along the last axis. Offsets must be ascending."""
    n_windows = max(hashes.shape[-1] - offsets[-1], 0)
    combined = np.zeros((*hashes.shape[:-1], n_windows), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[..., offset : offset + n_windows]
    return mix64(combined)
