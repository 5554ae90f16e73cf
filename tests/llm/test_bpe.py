import hashlib
import json
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchform.llm import queries
from matchform.llm.bpe import (
    EncodedSegment,
    merge_segments,
    decode_token_ids,
    encode_documents,
    split_into_segments,
)
from matchform.llm.codec import Codec, get_tokenizer_path
from matchform.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_dir,
    read_sample_documents,
)

FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", " ", "　"),
    *("'", "'s", "'ll", "!!", "-", ".", ",", "12", "0"),
    *(
        "a",
        "aaaa",
        "the",
        "Σ",
        "é",
        "\u0301",
        "ß",
        "語",
        "の",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "\0",
    ),
]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 90])),
    max_size=120,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))
VOCABULARIES = pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])


@cache
def library(vocabulary):
    return Tokenizer.from_file(get_tokenizer_path(vocabulary))


@cache
def forgetful_codec(vocabulary):
    return Codec(
        Path(get_tokenizer_path(vocabulary)).read_text("utf-8"), cache_bytes=4_000
    )


def reference_token_ids(text, vocabulary=BYTE_VOCABULARY):
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def reference_digests(doc_id, text):
    ids = reference_token_ids(text)
    decoded = library(BYTE_VOCABULARY).decode(ids, skip_special_tokens=False).encode()
    packed = struct.pack(f"<{len(ids)}I", *ids)
    return (
        doc_id,
        len(ids),
        hashlib.sha256(packed).hexdigest(),
        hashlib.sha256(decoded).hexdigest(),
    )


@VOCABULARIES
@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_with_word_cache_matches_reference(vocabulary, texts):
    encoded = forgetful_codec(vocabulary).encode(pa.array(texts))

    assert encoded.to_pylist() == [
        reference_token_ids(text, vocabulary) for text in texts
    ]


@VOCABULARIES
@settings(max_examples=150, deadline=None, database=None)
@given(text=TEXTS, leaf_chars=st.integers(40, 400))
def test_merged_segments_match_full_text_encoding(vocabulary, text, leaf_chars):
    text = f"{generate_text(1, 15)}{text}{generate_text(2, 15)}"
    segments = [
        EncodedSegment(leaf, np.array(reference_token_ids(leaf, vocabulary), np.int32))
        for leaf in split_into_segments(text, leaf_chars)
    ]

    assert merge_segments(
        forgetful_codec(vocabulary), segments
    ).ids.tolist() == reference_token_ids(text, vocabulary)


@VOCABULARIES
@settings(max_examples=100, deadline=None, database=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(49_000, 51_000), max_size=12),
        min_size=1,
    )
)
def test_decoding_matches_reference_including_invalid_utf8(vocabulary, lists):
    decoded = forgetful_codec(vocabulary).decode(pa.array(lists, pa.list_(pa.int32())))

    assert decoded.to_pylist() == library(vocabulary).decode_batch(
        lists, skip_special_tokens=False
    )


def test_encodes_full_text_when_tokenizer_does_not_split_on_spaces():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    tokenizer_config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    codec = Codec(json.dumps(tokenizer_config))
    text = "it's \xa0 \xa0 a test of the whole"

    assert codec.encode(pa.array([text])).to_pylist() == [codec.encode_one(text)]
    assert codec.decode(codec.encode(pa.array([text]))).to_pylist() == [text]


def test_segmented_encoding_matches_reference_on_edge_cases(spark):
    path = get_tokenizer_path(BYTE_VOCABULARY)

    encoded_df = encode_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), path, leaf_chars=300
    )

    rows = encoded_df.select(
        "doc_id", decode_token_ids(spark, encoded_df.ids, path), "ids"
    ).collect()
    assert to_multiset((*row[:2], *row.ids) for row in rows) == to_multiset(
        (doc_id, text or "", *reference_token_ids(text))
        for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_handles_edge_cases_and_empty_input(spark, rows):
    assert to_multiset(
        queries.summarise_tokenization(create_documents_df(spark, rows))
    ) == to_multiset(reference_digests(*row) for row in rows)


def test_bpe_round_trip_query_matches_reference(spark):
    expected = [reference_digests(*row) for row in read_sample_documents()]

    assert to_multiset(queries.bpe_round_trip(spark, sample_dir())) == to_multiset(
        expected
    )
