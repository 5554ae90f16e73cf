"""Store a tokenized corpus as seekable shard files in ascending ``doc_id`` order.

Tasks write shards under unique file names, and Spark commits a manifest that lists them. Readers rely only on
the manifest, so orphan files from failed or retried tasks are never read. Executors access the folder through
``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

import io
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.codec import BroadcastCodec, flatten_token_ids, packed_ids
from matchform.llm.documents import select_id_and_text, limit_batch_bytes, text_hash
from matchform.llm.seekable import ShardReader, ShardWriter
from matchform.llm.words import lengths_to_offsets
from matchform.operators.keyed import null_safe_join
from matchform.sources import folders

TOKENS_PER_SHARD = 1 << 27
MAX_DOCUMENTS_PER_SHARD = 500_000
_TOKENS_PER_BATCH = 1 << 20
_SCAN_BUFFER_BYTES = 4 << 20
# The cumulative token count is computed in two stages: within blocks of this many tasks, then across blocks.
_TASKS_PER_BLOCK = 1_024


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each row, append `end_id` and write the ids to `folder`, which must not already contain a corpus.

    Null or empty text is stored as just `end_id`. Rows with a null id sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    limit_batch_bytes(spark)
    texts_df = select_id_and_text(docs_df).select("*", text_hash())
    # Salt with the source partition id so that even duplicate rows can spread across range partitions.
    partitioned_df = texts_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange("doc_id", "version", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "version").select(
        "doc_id", "text"
    )
    codec = BroadcastCodec(spark, tokenizer_path)
    write_partition = partial(
        _write_shards, codec, folders.arrow_uri(spark, folder), end_id, shard_tokens
    )
    manifest_df = sorted_df.mapInArrow(
        write_partition,
        "shard_no long, file string, n_tokens long, doc_ids array<long>",
    )
    manifest_df.withColumn("task_no", F.spark_partition_id()).write.parquet(
        f"{folder}/manifest"
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    wanted: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's token offset in the corpus) and ``ids``, verifying checksums.

    If `wanted` is given, only the frames of the documents in its ``doc_id`` column are read and decompressed.
    The ids are an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    shards_df = _with_start_offsets(manifest_df.drop("doc_ids"))
    if wanted is None:
        shards_df = shards_df.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        frame_index_df = manifest_df.select(
            "file", F.posexplode("doc_ids").alias("frame", "doc_id")
        )
        requested_df = null_safe_join(
            frame_index_df, wanted.select("doc_id").distinct(), ["doc_id"], "semi"
        )
        shards_df = shards_df.join(
            requested_df.groupBy("file").agg(F.collect_list("frame").alias("frames")),
            "file",
        )
    # Each row represents a whole file, so Spark must not coalesce these partitions based on their small size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = shards_df.select("file", "start", "frames").repartitionByRange(
        n_partitions, "start"
    )
    read_partition = partial(_read_shards, folders.arrow_uri(spark, folder), packed)
    return partitioned_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    shards_df = shards_df.withColumn("block", F.expr(f"task_no DIV {_TASKS_PER_BLOCK}"))
    totals_df = shards_df.groupBy("block").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "block",
        (F.sum("total").over(Window.orderBy("block")) - F.col("total")).alias("before"),
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("block").orderBy("task_no", "shard_no")
    )
    return shards_df.join(offsets_df, "block").withColumn(
        "start", F.col("before") + running_total - F.col("n_tokens")
    )


def _iter_encoded_documents(
    codec: BroadcastCodec, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        ids, offsets = flatten_token_ids(codec.get().encode(batch["text"]))
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets + np.arange(len(offsets)))
        ):
            yield doc_id, terminated_ids[start:end]


def _write_shards(
    codec: BroadcastCodec,
    uri: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    documents = _iter_encoded_documents(codec, end_id, batches)
    for shard_no, first_doc in enumerate(documents):
        file_name = f"tokens-{first_doc[0] or 0:020d}-{uuid.uuid4().hex}.zst"
        doc_ids, n_tokens = [], 0
        with file_system.open_output_stream(
            f"{folder}/{file_name}", None, _SCAN_BUFFER_BYTES
        ) as file:
            writer = ShardWriter(
                file,
                id_bytes=(
                    2 if max(codec.get().vocabulary_size - 1, end_id) < 1 << 16 else 4
                ),
            )
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                doc_ids.append(doc_id)
                n_tokens += len(ids)
                if n_tokens >= shard_tokens or len(doc_ids) >= MAX_DOCUMENTS_PER_SHARD:
                    break
            writer.finish()
        doc_ids_array = pa.array([doc_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "shard_no": [shard_no],
                "file": [file_name],
                "n_tokens": [n_tokens],
                "doc_ids": doc_ids_array,
            }
        )


def _read_shards(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{shard['file']}") as file:
            is_full_scan = shard["frames"] is None
            reader = ShardReader(
                io.BufferedReader(file, _SCAN_BUFFER_BYTES) if is_full_scan else file,
                file.size(),
            )
            frames = (
                np.arange(len(reader.doc_ids))
                if is_full_scan
                else np.sort(shard["frames"])
            )
            for chunk in np.split(
                frames,
                np.flatnonzero(np.diff(reader.starts[frames] // _TOKENS_PER_BATCH)) + 1,
            ):
                id_arrays = [reader.ids(frame) for frame in chunk]
                ids = pa.ListArray.from_arrays(
                    lengths_to_offsets([*map(len, id_arrays)]),
                    np.concatenate(id_arrays).astype(np.int32),
                )
                doc_ids = pa.array(
                    [reader.doc_ids[frame] for frame in chunk], pa.int64()
                )
                starts = shard["start"] + reader.starts[chunk]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "ids": packed_ids(ids) if packed else ids,
                    }
                )
