"""A ``tokenizers`` wrapper that operates on Arrow batches and is shared across a worker's tasks."""

import os
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from matchform.llm.words import lengths_to_offsets, is_ascii_space, flatten_text_bytes

# Per-worker size limit for the cache of words and their token ids.
CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 2_000
# Cases where tokenizers differ at a split point: whitespace runs, digits, contractions and punctuation.
_PROBE_TEXTS = (
    "It's",
    " 1234",
    " 56",
    "  'll",
    " \n\tÉ!?",
    "\n-",
    " ́a",
    ".b",
    ",1",
    "\tof",
    ".",
    "\r\n日本",
    " ",
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def flatten_token_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and offsets of a list column. Null lists are treated as empty."""
    return ids.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    )


def packed_ids(ids: pa.Array) -> pa.Array:
    """Pack each list of token ids into one binary value of little-endian unsigned 32-bit integers."""
    values, offsets = flatten_token_ids(ids)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(values.astype("<i4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes: printable bytes are unchanged, the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


class Codec:
    """Encodes and decodes like the wrapped tokenizer, without adding special tokens, truncating or padding.

    Most tokenizers split at the whitespace, comma or full stop after a word. For those, each distinct word is
    encoded once and texts are assembled from the cached token ids, which is several times faster.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_added_token = max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._encodes_by_word = (
            self._tokenizer.pre_tokenizer is not None
            and not any(
                token.rstrip or re.search(r"[\s.,]", token.content)
                for token in added_tokens
            )
            and self._pre_tokens("".join(_PROBE_TEXTS))
            == [*chain.from_iterable(map(self._pre_tokens, _PROBE_TEXTS))]
        )
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)
        self._token_bytes: pa.Array | None = None

    def encode_one(self, text: str) -> list[int]:
        """Encode a single text, bypassing the word cache."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not self._encodes_by_word:
            return self._library_ids(texts.to_pylist())
        words, text_offsets = _split_at_word_ends(texts)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[len(self._words) :]
        word_indices = dict_array.indices[len(self._words) :]
        batches = (
            new_words[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._library_ids, batches)])
        self._remember(dict_array.dictionary, word_ids, word_indices.to_numpy())
        ids = word_ids.take(word_indices)
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, including special tokens. Out-of-vocabulary ids are skipped."""
        if not isinstance(self._tokenizer.decoder, decoders.ByteLevel):
            id_lists = [row or [] for row in ids.to_pylist()]
            return pa.array(
                self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
                pa.string(),
            )
        if self._token_bytes is None:
            self._token_bytes = self._spell_tokens()
        values, offsets = flatten_token_ids(ids)
        tokens = pa.ListArray.from_arrays(
            offsets, self._token_bytes.take(np.minimum(values, self.vocabulary_size))
        )
        return pa.array(
            (
                text.as_py().decode(errors="replace")
                for text in pc.binary_join(tokens, b"")
            ),
            pa.string(),
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _library_ids(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _remember(
        self, words: pa.Array, word_ids: pa.Array, word_indices: np.ndarray
    ) -> None:
        """Cache the words and their token ids, evicting the least frequently used when over the size limit."""
        use_counts = np.bincount(word_indices, minlength=len(words))
        use_counts[: len(self._uses)] += self._uses
        while len(words) and words.nbytes + word_ids.nbytes > self._cache_bytes:
            top_indices = np.argsort(-use_counts)[: len(words) * 3 // 4]
            words = words.take(top_indices)
            word_ids = word_ids.take(top_indices)
            use_counts = use_counts[top_indices]
        self._words, self._word_ids, self._uses = words, word_ids, use_counts

    def _spell_tokens(self) -> pa.Array:
        """Build the lookup from token id to bytes, with a trailing empty entry for out-of-vocabulary ids."""
        char_to_byte = _build_char_to_byte_map()
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.vocabulary_size + 1)
        )
        token_bytes = [
            (
                bytes(map(char_to_byte.get, t))
                if all(map(char_to_byte.__contains__, t))
                else t.encode()
            )
            for t in tokens
        ]
        return pa.array(token_bytes, pa.binary())


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offsets into them.

    Splits occur at the start of a whitespace run and at a comma or full stop that follows an ASCII letter.
    """
    data, text_offsets = flatten_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_space = is_ascii_space(data)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary[1 : len(data)] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    # Don't split after possible non-ASCII whitespace: two UTF-8 bytes starting with C2, or three with E1, E2 or E3.
    is_boundary[2 : len(data) + 2] &= data != 0xC2
    is_boundary[3:] &= (data < 0xE1) | (data > 0xE3)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    return words, np.searchsorted(word_offsets, text_offsets)


class BroadcastCodec:
    """A vocabulary file broadcast once to all executors. Its size is independent of the data volume."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text("utf-8")}
        )

    def get(self) -> Codec:
        """Return the worker's `Codec`. It is stored on the broadcast value so later tasks reuse its word cache."""
        state = self._shared.value
        if "codec" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["codec"] = Codec(state["definition"])
        return state["codec"]
