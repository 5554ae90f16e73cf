"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words selected by a mask. Training seeds are joined to benchmark seeds, each with its
context words, and a candidate is accepted if enough of those match. A size-bounded Bloom filter drops nearly all
non-matching training seeds before the shuffle. Word comparison ignores case and punctuation.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import (
    select_id_and_text,
    map_chunks,
    split_by_keys,
    text_hash,
    sanitised_text,
)
from matchform.llm.words import (
    pack_rows,
    tokenize_normalised,
    unpack_rows,
    hash_windows,
)
from matchform.operators.keyed import null_safe_join
from matchform.sources.scratch import Steps, materialize

# The filter is capped at 2^22 64-bit blocks (32 MB). Overfilling it only raises the false positive rate.
_BLOOM_ADDRESS_BITS = (14, 22)
_BLOOM_BIT_SHIFTS = range(0, 36, 6)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds: at least `matching_words` matches in an aligned window of `window_words` words.

    An item too short for that must match `short_item_percent` of its words. Items under `fewest_words` words never
    match, as their overlap is indistinguishable from chance. In a mask, 1 selects a word and 0 skips it. The default
    masks hit any 8 words with one substitution, 13 with two, 15 with three, and text with every third word replaced.
    """

    masks: tuple[str, ...] = ("111111", "1110111", "11011011", "101011011")
    window_words: int = 20
    matching_words: int = 13
    short_item_percent: int = 80
    fewest_words: int = 8

    @property
    def context(self) -> range:
        """Word offsets covered by the windows around a seed, relative to its first word."""
        return range(min(map(len, self.masks)) - self.window_words, self.window_words)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with an item of `benchmark` (``item_id``, ``text``).

    The columns are ``doc_id``, ``version`` (its text hash), ``item_id``, the passage's ``first_word`` and
    exclusive ``end_word`` in the document, and the maximum ``matching_words`` in any window. Null and empty texts
    never match, null ids are preserved, and duplicate rows on either side are reported once.
    """
    with Steps() as steps:
        items = benchmark.select(
            F.col("item_id").cast("long"), sanitised_text().alias("text")
        ).distinct()
        item_seeds = steps.keep(
            _extract_seeds(items, config, lambda seeds: np.arange(len(seeds)))
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        )
        texts = select_id_and_text(docs).select("*", text_hash())
        doc_seeds = _extract_seeds(
            texts, config, lambda seeds: _probe_bloom_filter(bloom_filter.value, seeds)
        ).drop("n_words")

        renamed_item_seeds = item_seeds.withColumnsRenamed(
            {"place": "item_place", "context": "item_context"}
        )
        candidates = null_safe_join(doc_seeds, renamed_item_seeds, ["seed"], "inner")
        short_item_threshold = F.ceil(
            F.col("n_words") * config.short_item_percent / 100
        )
        min_matches = F.greatest(
            F.least(short_item_threshold, F.lit(config.matching_words)),
            F.lit(config.fewest_words),
        )
        # Mark the UDF nondeterministic so Spark doesn't evaluate it for both the filter and the projection.
        verify_udf = F.arrow_udf(
            _make_overlap_verifier(config), "matching int, first int, last int"
        ).asNondeterministic()
        scored = candidates.withColumn(
            "near", verify_udf("context", "item_context", min_matches)
        )
        verified = scored.filter(F.col("near.matching") >= min_matches).selectExpr(
            "*", "place - item_place AS alignment"
        )
        passages = verified.groupBy("doc_id", "version", "item_id", "alignment").agg(
            F.min(F.expr("place + near.first")).alias("first_word"),
            F.max(F.expr("place + near.last + 1")).alias("end_word"),
            F.max("near.matching").alias("matching_words"),
        )
        return materialize(passages.drop("alignment"))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` (in words) for every row."""
    overlaps = find_benchmark_overlaps(docs, benchmark, config).groupBy(
        "doc_id", "version", "item_id"
    )
    by_item = overlaps.agg(F.max(F.expr("end_word - first_word")).alias("words"))
    by_document = by_item.groupBy("doc_id", "version").agg(
        F.count("*").alias("items"), F.max("words").alias("words")
    )
    doc_keys = select_id_and_text(docs).select("doc_id", text_hash())
    return null_safe_join(doc_keys, by_document, ["doc_id", "version"]).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "coalesce(words, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Rows with the same id are checked independently."""
    contaminated_keys = (
        find_benchmark_overlaps(docs, benchmark, config)
        .select("doc_id", "version")
        .distinct()
    )
    _, clean_docs = split_by_keys(docs, contaminated_keys, "doc_id", text_hash())
    return clean_docs


def _extract_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per seed chosen by `select_indices`, passing through the source row's integer columns."""
    passthrough_columns = [name for name in texts.columns if name != "text"]

    def extract_chunk_seeds(chunk: pa.RecordBatch) -> dict:
        words = tokenize_normalised(chunk["text"])
        mask_results = []
        for mask_index, mask in enumerate(config.masks):
            seeds = (
                hash_windows(
                    words.hashes, [i for i, bit in enumerate(mask) if bit == "1"]
                )
                + mask_index
            )
            starts = select_indices(seeds)
            rows = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + len(mask) <= words.bounds[rows + 1]
            mask_results.append(
                (
                    seeds[starts[in_bounds]].view(np.int64),
                    rows[in_bounds],
                    starts[in_bounds],
                )
            )
        seeds, rows, starts = map(np.concatenate, zip(*mask_results))
        return {name: chunk[name].take(rows) for name in passthrough_columns} | {
            "seed": seeds,
            "place": starts - words.bounds[rows],
            "n_words": np.diff(words.bounds)[rows],
            "context": pack_rows(
                words.around(
                    starts, config.context, words.bounds[rows], words.bounds[rows + 1]
                )
            ),
        }

    schema_fields = [
        f"{name} long" for name in (*passthrough_columns, "seed", "place", "n_words")
    ]
    return map_chunks(
        texts, extract_chunk_seeds, ", ".join([*schema_fields, "context binary"])
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select the block, and its low bits select the bits to set."""
    address_bits = int(np.clip(seeds.count().bit_length() + 3, *_BLOOM_ADDRESS_BITS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    block_masks = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - address_bits))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    blocks = np.zeros(1 << address_bits, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(blocks: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seed_blocks = blocks[(seeds >> (65 - len(blocks).bit_length())).view(np.int64)]
    candidates = np.flatnonzero(seed_blocks)
    for shift in _BLOOM_BIT_SHIFTS:
        candidates = candidates[
            (seed_blocks[candidates] >> ((seeds[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def _make_overlap_verifier(
    config: OverlapConfig,
) -> Callable[[pa.Array, pa.Array, pa.Array], pa.Array]:
    context_size = len(config.context)
    window_size = config.window_words

    def verify(
        doc_contexts: pa.Array, item_contexts: pa.Array, min_matches: pa.Array
    ) -> pa.Array:
        """Return each candidate's best window match count and its first and last match offsets in qualifying windows."""
        doc_hashes = unpack_rows(doc_contexts, context_size)
        is_match = (doc_hashes == unpack_rows(item_contexts, context_size)) & (
            doc_hashes != 0
        )
        counts = sliding_window_view(is_match, window_size, axis=1).sum(
            axis=2, dtype=np.int16
        )
        meets_threshold = np.pad(
            counts >= min_matches.to_numpy()[:, None],
            [(0, 0), (window_size - 1, window_size - 1)],
        )
        is_match &= sliding_window_view(meets_threshold, window_size, axis=1).any(
            axis=2
        )
        first = config.context[0] + is_match.argmax(axis=1)
        last = config.context[-1] - is_match[:, ::-1].argmax(axis=1)
        columns = [
            values.astype(np.int32) for values in (counts.max(axis=1), first, last)
        ]
        return pa.StructArray.from_arrays(columns, ["matching", "first", "last"])

    return verify
