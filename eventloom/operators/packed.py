"""Bitmap joins that match wide rows to a narrow lookup table without shuffling the wide rows.

Row numbers and offsets are mostly consecutive, so adjacent keys can be packed into one row. This
makes a table with millions of keys small enough to broadcast. If it is still too large, the join
falls back to a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from eventloom.operators.frames import aggregate
from eventloom.sources.scratch import ScratchSpace

_MAX_BROADCAST_BYTES = 64 << 20

# Estimated size in a join's hash table of a packed row, and of each value or indexed word in it.
_ROW_BYTES, _VALUE_BYTES, _WORD_BYTES = 128, 4, 16


def bitmap_lookup(
    df: DataFrame, table: DataFrame, number: str, value: str, scratch: ScratchSpace
) -> DataFrame:
    """Left join the int column `value` from `table`, which must be unique on the key `number`.

    Each packed row holds a bitmap of 64 keys and the values of the set bits, highest bit first.
    """
    word_expr = f"{_word(number)} AS _word"
    mask = _bit_mask(number)
    values_expr = (
        f"sort_array(collect_list(struct({number}, {value})), false).{value} AS _values"
    )
    bitmap_df = scratch.keep(
        aggregate(table, [word_expr], f"bit_or({mask}) AS _bits", values_expr)
    )
    bitmap_df = _broadcast_if_small(
        bitmap_df, f"{_ROW_BYTES} + {_VALUE_BYTES} * size(_values)"
    )
    value_index = f"bit_count(shiftrightunsigned(_bits, {_bit_index(number)})) - 1"
    lookup_expr = f"IF((_bits & {mask}) <> 0, get(_values, {value_index}), NULL)"
    joined_df = df.selectExpr("*", word_expr).join(bitmap_df, "_word", "left")
    return joined_df.selectExpr(
        "* EXCEPT (_word, _bits, _values)", f"{lookup_expr} AS {value}"
    )


def bitmap_semi_join(
    left_df: DataFrame, right_df: DataFrame, number: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows of `left_df` whose join key `number` occurs in `right_df`.

    `right_df` is read once, eagerly. Each packed row is a page of up to sixteen 64-bit words.
    """
    word_expr, mask = _word(number), _bit_mask(number)
    bitmap_df = aggregate(
        right_df, [f"{word_expr} AS _word"], f"bit_or({mask}) AS _bits"
    )
    page_words_expr = "map_from_entries(collect_list(struct(_word, _bits))) AS _words"
    pages_df = scratch.keep(
        aggregate(bitmap_df, [f"{_page_index('_word')} AS _page"], page_words_expr)
    )
    pages_df = _broadcast_if_small(
        pages_df, f"{_ROW_BYTES} + {_WORD_BYTES} * size(_words)"
    )
    join_condition = expr(
        f"{_page_index(word_expr)} = _page AND (_words[{word_expr}] & {mask}) <> 0"
    )
    return left_df.join(pages_df, join_condition, "left_semi")


def bitmap_anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the rows of `left_df` with no match in `right_df`. The last join key is the offset.

    `right_df` is read once, eagerly, and its offsets are packed into one 64-bit word per row.
    """
    *partition_keys, offset = join_keys
    word_keys = [*partition_keys, _word(offset)]
    mask = _bit_mask(offset)
    aliased_keys = [f"{key} AS _word_{i}" for i, key in enumerate(word_keys)]
    bitmap_df = scratch.keep(
        aggregate(right_df, aliased_keys, f"bit_or({mask}) AS _bits")
    )
    key_conditions = (f"{key} = _word_{i}" for i, key in enumerate(word_keys))
    join_condition = expr(" AND ".join([*key_conditions, f"(_bits & {mask}) <> 0"]))
    return left_df.join(
        _broadcast_if_small(bitmap_df, str(_ROW_BYTES)), join_condition, "left_anti"
    )


def _page_index(word_index: str) -> str:
    return f"shiftright({word_index}, 4)"


def _word(number: str) -> str:
    return f"shiftright({number}, 6)"


def _bit_index(number: str) -> str:
    return f"int({number} & 63)"


def _bit_mask(number: str) -> str:
    return f"shiftleft(1L, {_bit_index(number)})"


def _broadcast_if_small(materialized_df: DataFrame, row_bytes_expr: str) -> DataFrame:
    [[total_bytes]] = materialized_df.selectExpr(
        f"coalesce(sum({row_bytes_expr}), 0)"
    ).collect()
    return (
        broadcast(materialized_df)
        if total_bytes <= _MAX_BROADCAST_BYTES
        else materialized_df
    )
