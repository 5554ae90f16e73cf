"""Bloom filter pruning that drops non-matching rows of a large table before a shuffle.

The lookup keys are stored in a blocked Bloom filter, a size-bounded table that is broadcast. It has no false
negatives and its false positives are deterministic. The false positive rate rises as the key count exceeds capacity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.keyed import null_safe_join

_WORD_COLUMNS = tuple(f"_bits_{number}" for number in range(8))
_KEYS_PER_BLOCK = 32
# Each block is an 80-byte row, so this caps a filter at 21 MB.
_MAX_BLOCKS = 1 << 18
DEFAULT_EXPECTED_KEYS = 4_000_000


class BloomFilter:
    """Null-safe Bloom filter over the `keys` columns of `keys_df`. `n_keys` is the estimated key count, if known."""

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        n_keys: int = DEFAULT_EXPECTED_KEYS,
    ) -> None:
        self._wanted = keys_df.select(*keys)
        self._n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)

    def mark(
        self, df: DataFrame, flag_column: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely not in the filter.

        Pass `keys` if the key columns have different names in `df`.
        """
        keys, schema = keys or self._wanted.columns, df.schema
        cast_keys = (
            F.col(name).try_cast(schema[key].dataType)
            for name, key in zip(self._wanted.columns, keys)
        )
        block_expr = f"pmod(hash(_hash), {self._n_blocks}) AS _block"
        bit_masks = {
            word: f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i, word in enumerate(_WORD_COLUMNS)
        }
        blocks_df = (
            self._wanted.select(F.xxhash64(*cast_keys).alias("_hash"))
            .selectExpr("*", block_expr)
            .repartition("_block")
            .groupBy("_block")
            .agg(
                *(
                    F.expr(f"bit_or({mask}) AS {word}")
                    for word, mask in bit_masks.items()
                )
            )
        )
        might_contain = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
        )
        hashed_df = df.withColumn("_hash", F.xxhash64(*keys)).selectExpr(
            "*", block_expr
        )
        joined_df = hashed_df.join(F.broadcast(blocks_df), "_block", "left")
        return joined_df.select(
            *df.columns, F.expr(f"coalesce({might_contain}, false) AS {flag_column}")
        )

    def narrow(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the rows that pass the filter, including false positives, without shuffling `df`."""
        return self.mark(df, "_passes", keys).filter("_passes").drop("_passes")


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact semi join against the materialized `keys_df`, prefiltering `df` to reduce the shuffle."""
    candidates_df = BloomFilter(keys_df, keys, keys_df.count()).narrow(df)
    return null_safe_join(candidates_df, keys_df.select(*keys).distinct(), keys, "semi")


def prefilter_latest_dates(
    df: DataFrame,
    key: str,
    latest_dates_df: DataFrame | None = None,
    n_keys: int = DEFAULT_EXPECTED_KEYS,
) -> DataFrame:
    """Prefilter the materialized `df` to each key's latest match_date without sorting. False positives may remain.

    If the latest dates are already known, per key or at a finer grain, pass them as `latest_dates_df` with its
    estimated row count as `n_keys`.
    """
    if latest_dates_df is None:
        latest_dates_df = df.groupBy(key).agg(F.max("match_date").alias("match_date"))
    return BloomFilter(latest_dates_df, latest_dates_df.columns, n_keys).narrow(df)
