"""Detect credentials using fixed patterns and a Zstandard compressibility test on strings in sensitive contexts.

An identifier such as ``getAccessTokenFromCache`` compresses to a few bytes given the surrounding code and a
dictionary of identifiers. A generated key takes about one byte per character regardless of context.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import (
    BATCH_BYTES,
    select_id_and_text,
    map_chunks,
    iter_matching_texts,
)
from matchform.llm.spans import (
    Span,
    mask_documents,
    scan_documents,
    add_non_overlapping_spans,
)

BASE_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"
MAX_DICTIONARY_IDENTIFIERS = 2_000
NOVEL_BYTES_PER_CHAR = 0.8

# Fixed patterns. An assignment is reported only if its value (capture group 2) meets the minimum length.
_BASE_PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_VALUE_LENGTH = 8

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Keywords that typically precede a credential, and the username part of a URL.
_SECRET_CUE = r"(?i:passw|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|://[^\s/:]{1,32}:)"
# Prefixes of common services' API keys and of JSON Web Tokens.
_KEY_PREFIX_PATTERN = (
    r"gh[pousr]_|glpat-|[sr]k_(?:live|test)_|sk-|xox[abprs]-|AIza|npm_|hf_|eyJ"
)
_CUE_CHARS = 48
_CONTEXT_CHARS = 256
_PIECE_CHARS = 32

# Identifiers in camel or snake case. Digits are excluded to keep leaked keys out of the trained dictionary.
_IDENTIFIER_PATTERN = r"\b(?:[A-Za-z][a-z]{1,15}(?:[A-Z_][a-z]{2,15}){1,6}|[A-Z]{2,15}(?:_[A-Z]{2,15}){1,6})\b"
# Seed vocabulary of common identifier words, for corpora with too few identifiers to train on.
_CODE_WORDS = """
    abstract access account address admin api application argument array auth authentication authorization base
    bearer buffer builder cache callback certificate change check class client config configuration connection
    content context controller cookie count create credential current data database default delete description
    development element encrypted encryption endpoint environment error event example exception expiration factory
    field file filter format from function generate generator get handler hash header here identifier index insert
    instance interface internal invalid key length list load local login manager message method model module name
    number object option parameter password path placeholder private production property provider public read
    refresh replace repository request resolve resource response result sample secret security server service
    session set settings signature signing storage store string system test this timeout token type update user
    validate value variable version with write your
""".split()
# Non-matching filler text. Used as a prefix so that a short candidate's cost excludes block and table headers.
_NEUTRAL_CONTEXT = "".join(_CODE_WORDS[::9])[::-1]


def find_secrets(
    docs: DataFrame, max_identifiers: int = MAX_DICTIONARY_IDENTIFIERS
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row: all `BASE_KINDS` matches plus non-overlapping `NOVEL_KIND` spans.

    Null and empty texts have no spans. Duplicate rows and rows with a null ID are scanned like any other.
    """
    return scan_documents(
        docs, partial(scan_texts, train_identifier_dictionary(docs, max_identifiers))
    )


def mask_secrets(
    docs: DataFrame, max_identifiers: int = MAX_DICTIONARY_IDENTIFIERS
) -> DataFrame:
    """Return all documents with the spans reported by `find_secrets` replaced by placeholders."""
    return mask_documents(
        docs, partial(scan_texts, train_identifier_dictionary(docs, max_identifiers))
    )


def train_identifier_dictionary(
    docs: DataFrame, max_identifiers: int = MAX_DICTIONARY_IDENTIFIERS
) -> bytes:
    """Train a Zstandard dictionary on the corpus's top `max_identifiers` identifiers by document frequency."""

    def count_identifiers(chunk: pa.RecordBatch) -> dict:
        texts = (
            text for _, text in iter_matching_texts(chunk["text"], _IDENTIFIER_PATTERN)
        )
        counts = Counter(
            name
            for text in texts
            for name in set(re.findall(_IDENTIFIER_PATTERN, text, re.ASCII))
        )
        return {"identifier": list(counts), "n_documents": list(counts.values())}

    partial_counts_df = map_chunks(
        select_id_and_text(docs),
        count_identifiers,
        "identifier string, n_documents long",
        BATCH_BYTES,
    )
    frequencies_df = (
        partial_counts_df.groupBy("identifier")
        .agg(F.sum("n_documents").alias("n_documents"))
        .filter("n_documents > 1")
    )
    top_rows = (
        frequencies_df.orderBy(F.desc("n_documents"), "identifier")
        .limit(max_identifiers)
        .collect()
    )
    return build_dictionary([row.identifier for row in top_rows])


def build_dictionary(identifiers: Sequence[str]) -> bytes:
    """Train a dictionary's entropy tables on identifiers, then append the raw identifiers for back-references."""
    pairs = [
        (first, _CODE_WORDS[i - step])
        for step in range(7, 70, 9)
        for i, first in enumerate(_CODE_WORDS)
    ]
    synthetic_identifiers = [
        name
        for a, b in pairs
        for name in (f"{a}_{b}", f"{a}{b.title()}", f"{a}-{b}", f"{a}/{b}")
    ]
    dictionary = zstandard.train_dictionary(
        1_024,
        [name.encode() for name in (*synthetic_identifiers, *identifiers)],
        k=64,
        d=6,
    )
    case_variants = [
        variant
        for word in _CODE_WORDS
        for variant in (word.upper(), word.title(), word)
    ]
    return (
        dictionary.as_bytes()
        + "_".join([*case_variants, *reversed(identifiers)]).encode()
    )


class NoveltyScorer:
    """Scores a string by its marginal compressed size, given a dictionary and context."""

    def __init__(self, dictionary: bytes) -> None:
        self._compressor = zstandard.ZstdCompressor(
            level=15, dict_data=zstandard.ZstdCompressionDict(dictionary)
        )

    def marginal_bytes(self, candidate: str, context: str) -> int:
        """Return the compressed bytes `candidate` adds after `context` or the neutral context, whichever is fewer."""
        return min(
            self._size(prefix + candidate) - self._size(prefix)
            for prefix in (context, _NEUTRAL_CONTEXT)
        )

    def is_novel(self, candidate: str, context: str) -> bool:
        """Return whether any segment is incompressible. Segments are too short to amortise their own entropy table."""
        ends = range(len(candidate), 0, -_PIECE_CHARS)
        segments = {
            candidate[max(end - _PIECE_CHARS, 0) : max(end, _PIECE_CHARS)]
            for end in ends
        }
        return any(
            self.marginal_bytes(segment, context) >= NOVEL_BYTES_PER_CHAR * len(segment)
            for segment in segments
        )

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))


def scan_texts(dictionary: bytes, texts: pa.Array) -> dict[int, list[Span]]:
    """Return the secret spans of each text that passes the regex prefilter, keyed by row index in the batch."""
    base_spans = defaultdict(list)
    for kind, pattern in _BASE_PATTERNS.items():
        for row, text in iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            base_spans[row] += [
                Span(kind, *m.span())
                for m in matches
                if kind != "assign" or len(m[2]) >= _MIN_VALUE_LENGTH
            ]
    scorer = NoveltyScorer(dictionary)
    novel_spans = {
        row: list(_find_novel_spans(scorer, text))
        for row, text in iter_matching_texts(
            texts, f"{_SECRET_CUE}|{_KEY_PREFIX_PATTERN}"
        )
    }
    return {
        row: add_non_overlapping_spans(
            base_spans[row], novel_spans.get(row, ()), (*BASE_KINDS, NOVEL_KIND)
        )
        for row in {*base_spans, *novel_spans}
    }


def _find_novel_spans(scorer: NoveltyScorer, text: str) -> Iterator[Span]:
    continuation_limit = -1
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        candidate, (start, end) = match[0], match.span()
        is_plain_word = candidate.isalpha() and (
            candidate[1:].islower() or candidate.isupper()
        )
        is_sensitive = (
            start <= continuation_limit
            or re.match(_KEY_PREFIX_PATTERN, candidate)
            or re.search(
                _SECRET_CUE, text[max(start - _CUE_CHARS, 0) : start], re.ASCII
            )
        )
        if is_plain_word or not is_sensitive:
            continue
        # Strip other copies of the candidate from the context, or a repeated key would look compressible.
        raw_context = (
            text[max(start - _CONTEXT_CHARS, 0) : start]
            + text[end : end + _CONTEXT_CHARS]
        )
        context = raw_context.replace(candidate, "")
        if scorer.is_novel(candidate, context):
            yield Span(NOVEL_KIND, start, end)
            # Also treat the next line of a key file, or the next part of a dotted token, as sensitive.
            continuation_limit = end + 2
