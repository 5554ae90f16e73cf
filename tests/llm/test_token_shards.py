import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from matchform.llm import queries, token_shards
from matchform.llm.codec import get_tokenizer_path
from matchform.llm.queries import WORD_VOCABULARY
from matchform.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from matchform.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    sample_dir,
    read_sample_documents,
)
from tests.llm.test_bpe import reference_token_ids

STORED_TOKEN_IDS = {7: [1, 70_000, 2], None: [2], 9: list(range(500))}


def token_ids_with_eos(text):
    return [*reference_token_ids(text, WORD_VOCABULARY), 2]


def build_shard_bytes():
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, id_bytes=4)
    for doc_id, token_ids in STORED_TOKEN_IDS.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return bytearray(buffer.getvalue())


def create_shard_reader(data):
    return ShardReader(io.BytesIO(data), len(data))


def test_shard_is_readable_by_standard_zstd_decompressor():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(build_shard_bytes()), read_across_frames=True)
        .read()
    )

    assert np.frombuffer(decompressed, "<u4").tolist() == [
        token for token_ids in STORED_TOKEN_IDS.values() for token in token_ids
    ]


def test_corruption_is_detected_and_other_documents_remain_readable():
    data = build_shard_bytes()
    # Simulate corruption by flipping one bit in the first frame's content.
    data[12] ^= 1

    assert create_shard_reader(data).doc_ids == list(STORED_TOKEN_IDS)
    assert create_shard_reader(data).ids(2).tolist() == STORED_TOKEN_IDS[9]
    with pytest.raises(CorruptShardError):
        create_shard_reader(data).ids(0)


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(40, None)])
def test_truncated_shard_is_rejected(kept):
    with pytest.raises(CorruptShardError):
        create_shard_reader(build_shard_bytes()[kept])


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(token_shards, "_TASKS_PER_BLOCK", 2)
    rows = [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(60, 0, -1)
    ] + EDGE_CASE_ROWS
    shard_dir = tmp_path / "a corpus"
    write_token_shards(
        create_documents_df(spark, rows),
        str(shard_dir),
        get_tokenizer_path(WORD_VOCABULARY),
        2,
        shard_tokens=500,
    )
    (shard_dir / "tokens-left-by-a-lost-task.zst").write_bytes(build_shard_bytes())

    actual = read_token_shards(spark, str(shard_dir)).orderBy("start").collect()
    subset_df = read_token_shards(
        spark, str(shard_dir), spark.sql("VALUES 3, 3, 904, 5000").toDF("doc_id")
    ).orderBy("start")

    assert len(list(shard_dir.glob("*.zst"))) > 8
    assert to_multiset((row.doc_id, *row.ids) for row in actual) == to_multiset(
        (doc_id, *token_ids_with_eos(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert subset_df.collect() == [row for row in actual if row.doc_id in (3, 904)]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_VOCABULARY),
        2,
    )

    assert read_token_shards(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_documents()):
        token_ids = token_ids_with_eos(text)
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        start += len(token_ids)

    assert to_multiset(queries.token_shards(spark, sample_dir())) == to_multiset(
        expected
    )
