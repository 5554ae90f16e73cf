"""Helpers for processing documents in size-bounded batches with minimal shuffling of text."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.operators.keyed import null_safe_join

# At up to 16 bytes per key, this many keys are safe to broadcast.
MAX_BROADCAST_KEYS = 500_000
BATCH_BYTES = 8 << 20
# Small enough for the arrays derived from a chunk of text to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitised ``text``, so other columns can't collide with intermediate ones."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )


def text_hash() -> Column:
    """Return a hash of the text as ``version``, to distinguish rows with duplicate or null ids."""
    return F.xxhash64(sanitised_text()).alias("version")


def split_by_keys(
    df: DataFrame,
    keys: DataFrame,
    *key_columns: Column | str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by looking up one or two integer `key_columns` in `keys`.

    `keys` should be materialized, as it is counted first. Up to `broadcast_keys` keys are broadcast to avoid
    shuffling text; larger key sets use a shuffle join.
    """
    keyed_rows = df.select(F.struct("*").alias("row"), *key_columns)
    key_names = keyed_rows.columns[1:]
    keys = keys.select(*key_names)
    if keys.count() <= broadcast_keys:
        keys = F.broadcast(keys)
    matched, unmatched = (
        null_safe_join(keyed_rows, keys, key_names, how).select("row.*")
        for how in ("semi", "anti")
    )
    return matched, unmatched


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`; the default assumes rows much smaller than documents."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `transform` to chunks of rows with about `chunk_bytes` of ``text``. Individual texts are never split."""
    limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
            )
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield pa.RecordBatch.from_pydict(
                    dict(transform(batch[start:end])), arrow_schema
                )

    return df.mapInArrow(process_batches, spark_schema)


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (index, text) pairs for texts containing an RE2 pattern. Only these are converted to Python strings."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())
