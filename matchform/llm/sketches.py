"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from matchform.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    ragged_indices,
    tokenize_whitespace,
    hash_windows,
)

EMPTY_BIN = np.iinfo(np.uint64).max
# Multiply membership matrices in slices of this many cells, small enough to keep float32 counts exact.
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for shingling, the Jaccard threshold, LSH banding and the block size for exact comparison.

    With the defaults, the probability that a pair shares no bucket is about 5e-6 exactly at the threshold, and
    about 5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4
    block_bytes: int = 2 << 20

    def is_reached(
        self, intersection_size: ArrayLike, left_size: ArrayLike, right_size: ArrayLike
    ) -> ArrayLike:
        """Return whether sets with the given sizes and intersection size meet the Jaccard threshold."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            left_size + right_size
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two shingle sets are near-duplicates. An empty set never matches."""
        return bool(left) and self.is_reached(len(left & right), len(left), len(right))


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of `width` words. A shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute a batch's `exact_shingles` as 64-bit hashes, returning the concatenated sorted sets and their sizes."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than `width` words still yields a full shingle.
    padded_starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_starts[-1], np.uint64)
    text_indices, positions = ragged_indices(n_words)
    padded[padded_starts[text_indices] + positions] = words.hashes

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_indices, positions = ragged_indices(counts)
    shingles = hash_windows(padded, range(width))[
        padded_starts[text_indices] + positions
    ]
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(texts)
    )


def compute_intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, max_cells: int = _MAX_MATRIX_CELLS
) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Diagonal entries are not meaningful."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_indices, columns = (
        values[is_shared[codes]]
        for values in (ragged_indices(sizes)[0], np.cumsum(is_shared)[codes] - 1)
    )
    width = max(min(max_cells // len(sizes), is_shared.sum()), 1)
    slice_indices, columns = np.divmod(columns, width)
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for slice_index in np.unique(slice_indices):
        membership = np.zeros((len(sizes), width), np.float32)
        in_slice = slice_indices == slice_index
        membership[set_indices[in_slice], columns[in_slice]] = 1
        np.add(
            intersection_sizes,
            membership @ membership.T,
            out=intersection_sizes,
            casting="unsafe",
        )
    return intersection_sizes


def compute_minhash_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one sketch of `n_bins` values per set.

    Two sketches agree in a bin with probability equal to the sets' Jaccard similarity. Each pass hashes every element
    to a bin and a value, and a bin keeps the minimum value from the earliest pass that filled it. A set is skipped
    once all its bins are filled, so a large set needs only one pass. After `n_bins` passes, each further pass assigns
    all elements to the next bin in turn, which fills the sketch even for a single-element set.
    The number of matching bins satisfies the same Chernoff bounds as `n_bins` independent MinHashes.
    """
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(sizes)
    for pass_index, seed in enumerate(
        np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        if not len(active_sets):
            break
        hashes = mix64(elements + seed)
        bin_indices = (
            ((hashes & 0xFFFF) * n_bins >> 16).view(np.int64)
            if pass_index < n_bins
            else pass_index - n_bins
        )
        flat_indices = np.repeat(active_sets * n_bins, sizes[active_sets]) + bin_indices
        np.minimum.at(
            sketches.reshape(-1), flat_indices, (hashes >> 16) | (pass_index << 48)
        )
        has_empty_bin = (sketches[active_sets] == EMPTY_BIN).any(axis=1)
        elements = elements[np.repeat(has_empty_bin, sizes[active_sets])]
        active_sets = active_sets[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH bucket key for each band of `band_size` sketch values."""
    keys = hash_windows(
        sketches.reshape(len(sketches), -1, band_size), range(band_size)
    )[:, :, 0]
    return mix64(
        keys + np.arange(keys.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    ).view(np.int64)
