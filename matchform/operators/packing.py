"""Bit packing to reduce the shuffle size of match rows.

A shuffled row uses eight bytes per number, however small, and team names account for most of the rest. Numbers are
therefore packed into bit fields, and rows for the same team pair are co-located so that the names compress well.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import prevent_inlining
from matchform.operators.sizing import task_count
from matchform.schema import OUTCOMES, TEAM_COLUMNS

PAIR_KEY = "_pair"
_OVERFLOW_COLUMN = "_unusual"
_WORD_BITS = 63
# Bit width needed for a column's typical values, keyed by column name pattern.
_BIT_WIDTHS = {
    "match_date": 16,
    "fthg|ftag|gf|ga": 4,
    "points|result_no": 3,
    "ftr|is_home": 2,
    r"\w*points_last_\d+": 5,
    r"\w+_last_\d+": 6,
    "row_id|match_id": 35,
}
_RESULT_CODES = "".join(OUTCOMES)
# SQL templates to encode a value as an integer and decode it, for types where a cast doesn't work.
_CODECS = {
    "date": ("unix_date({})", "date_from_unix_date(int({}))"),
    "string": (
        f"instr('{_RESULT_CODES}', {{}}) - 1",
        f"substr('{_RESULT_CODES}', int({{}}) + 1, 1)",
    ),
}
_NUMERIC_TYPES = ("int", "bigint", "double")


def repartition_packed(
    df: DataFrame, *partition_args: int | str | Column, n_rows: int = 0
) -> DataFrame:
    """Run ``df.repartition(*partition_args)`` on bit-packed rows.

    `partition_args` must not reference columns that `apply_packed` packs. If given, the approximate row count
    `n_rows` determines the number of partitions.
    """
    if n_partitions := task_count(df.sparkSession, n_rows):
        partition_args = (n_partitions, *partition_args)
    return apply_packed(df, lambda packed: packed.repartition(*partition_args))


def apply_packed(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Bit-pack the date, score, sum and id columns, apply `transform`, then unpack them.

    `transform` is a shuffle or join that must not read the packed columns. Packing is lossless: if a value doesn't
    fit its bit field, the row's original values are stored in an overflow column.
    """
    words, unpacked, bit_offset = {}, {}, _WORD_BITS
    for name, dtype in df.dtypes:
        width = next(
            (
                width
                for pattern, width in _BIT_WIDTHS.items()
                if re.fullmatch(pattern, name)
            ),
            0,
        )
        if not width or dtype not in (*_CODECS, *_NUMERIC_TYPES):
            continue
        if bit_offset + width > _WORD_BITS:
            word, bit_offset = f"_word_{len(words)}", 0
        encode, decode = _CODECS.get(
            dtype, ("try_cast({} AS bigint)", f"try_cast({{}} AS {dtype})")
        )
        # Null is encoded as a field with all bits set.
        mask = f"{(1 << width) - 1}L"
        words.setdefault(word, []).append(
            f"shiftleft(coalesce({encode.format(name)}, -1) & {mask}, {bit_offset})"
        )
        field = f"shiftright({word}, {bit_offset}) & {mask}"
        unpacked[name] = F.expr(f"if({field} = {mask}, NULL, {decode.format(field)})")
        bit_offset += width
    if not words:
        return transform(df)

    is_lossless = reduce(
        and_, (value.eqNullSafe(F.col(name)) for name, value in unpacked.items())
    )
    overflow = F.col(_OVERFLOW_COLUMN)
    restored = {
        name: F.when(overflow.isNull(), value).otherwise(overflow[name])
        for name, value in unpacked.items()
    }
    packed = (
        df.selectExpr(
            "*", *(f"{' | '.join(fields)} AS {word}" for word, fields in words.items())
        )
        .withColumn(
            _OVERFLOW_COLUMN,
            prevent_inlining(F.when(~is_lossless, F.struct(*unpacked))),
        )
        .drop(*unpacked)
    )
    transformed = transform(packed)
    output_cols = (
        *df.columns,
        *(name for name in transformed.columns if name not in packed.columns),
    )
    return transformed.select(
        *(
            restored[name].alias(name) if name in restored else name
            for name in output_cols
        )
    )


def repartition_by_pair(
    df: DataFrame, team_cols: tuple[str, str] = TEAM_COLUMNS, n_rows: int = 0
) -> DataFrame:
    """Repartition by unordered team pair. Grouping by keys that include `PAIR_KEY` needs no further shuffle."""
    pair_hash = F.xxhash64(F.least(*team_cols), F.greatest(*team_cols))
    return repartition_packed(df, pair_hash, n_rows=n_rows).withColumn(
        PAIR_KEY, pair_hash
    )
