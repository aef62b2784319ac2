"""Joining a corpus to a table that is too large to broadcast, without shuffling the corpus.

A Bloom filter of the table's keys is a hundred times smaller than the table. It is broadcast in the
table's place, and only the rows that pass it go on to the exact join. All three bits of a key lie
in one word, so a row costs one lookup (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Everything runs in Spark SQL.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from botsift.llm.frames import MaterializedTable, lookup_join
from botsift.storage import materialize

_WORDS_PER_BLOCK = 32
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# Caps the filter size at 32 MB.
_MAX_BLOCKS = 1 << 17
# These give false positive rates of about 1% and 16%, respectively.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4


def _bloom_position(
    keys: Sequence[Column], num_blocks: int
) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block, and bit mask within the word."""
    key_hash = xxhash64(*keys)

    def hash_bucket(shift: int, num_buckets: int) -> Column:
        return (shiftrightunsigned(key_hash, shift) % num_buckets).cast("int")

    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, hash_bucket(shift, 64)) for shift in (0, 6, 12)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return hash_bucket(24, num_blocks), hash_bucket(18, _WORDS_PER_BLOCK), mask


def _build_bloom_filter(
    table: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    block, word, mask = _bloom_position([table[key] for key in keys], num_blocks)
    key_bits = table.select(
        block.alias("block"), word.alias("word"), mask.alias("mask")
    )
    word_masks = (
        when(key_bits["word"] == i, key_bits["mask"]) for i in range(_WORDS_PER_BLOCK)
    )
    words = array(*(bit_or(word_mask.otherwise(0)) for word_mask in word_masks))
    return materialize(
        key_bits.groupBy("block").agg(words.alias("words")), "bloom-filter"
    )


def split_by_bloom_filter(
    rows: DataFrame, table: MaterializedTable, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may have a match in ``table`` and those that cannot."""
    num_blocks = min(
        _MAX_BLOCKS, max(1, math.ceil(table.count * _BITS_PER_KEY / _BLOCK_BITS))
    )
    bloom = _build_bloom_filter(table.rows, keys, num_blocks)
    # Cast to the table's key types, since equal numbers of different types hash differently.
    cast_keys = [rows[key].try_cast(table.rows.schema[key].dataType) for key in keys]
    block, word, mask = _bloom_position(cast_keys, num_blocks)
    may_match = (bloom["block"] == block) & (
        get(bloom["words"], word).bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(broadcast(bloom), may_match, how)
        for how in ("left_semi", "left_anti")
    )


def bloom_filter_join(
    rows: DataFrame,
    table: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skewed: bool = False
) -> DataFrame:
    """Run ``lookup_join`` with a Bloom pre-filter, for joins in which few rows have a match.

    Supports inner, left semi and left anti joins. A table of more than 67 million rows would
    saturate the filter, so all rows are shuffled instead. The result is the same in every case.
    """
    if (
        table.fits_broadcast
        or table.count * _MIN_BITS_PER_KEY > _MAX_BLOCKS * _BLOCK_BITS
    ):
        return lookup_join(rows, table, keys, how, skewed=skewed)
    candidates, unmatched = split_by_bloom_filter(rows, table, keys)
    joined = lookup_join(candidates, table, keys, how, skewed=skewed)
    return joined.union(unmatched.to(joined.schema)) if how == "left_anti" else joined
