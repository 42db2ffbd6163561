"""A bounded-size Bloom filter for pruning non-matching rows before a shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from contigrade.scratch import checkpoint_dataframe

# Each key sets one bit in every 64-bit word of its block. The blocks total 32 MB regardless of the key count.
FILTER_BLOCKS = 2**20
BLOCK_WORDS = 4
# At this many keys per block, the false positive rate is about 25%.
MAX_KEYS_PER_BLOCK = 80


def bloom_capacity() -> int:
    """Return the maximum key count for which the filter is worth broadcasting."""
    return FILTER_BLOCKS * MAX_KEYS_PER_BLOCK


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may occur in ``lookup`` and those whose key definitely does not.

    The filter is aggregated into a table with one row per block and broadcast, so ``rows`` is not shuffled.
    With 20 million keys, the false positive rate is under 1%.
    """
    # Equal values of different types hash differently, so cast both sides to the common type a join would use.
    key_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*[col(field.name).cast(field.dataType) for field in key_schema])
    block = shiftrightunsigned("_key_hash", 6 * BLOCK_WORDS) % FILTER_BLOCKS
    word_cols = [f"_word_{i}" for i in range(BLOCK_WORDS)]

    def bit_mask(word_index: int) -> Column:
        bit_index = (
            shiftrightunsigned("_key_hash", 6 * word_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    blocks = checkpoint_dataframe(
        lookup.select(key_hash.alias("_key_hash"))
        .groupBy(block.alias("_filter_block"))
        .agg(*[bit_or(bit_mask(i)).alias(word) for i, word in enumerate(word_cols)])
    )
    all_bits_set = reduce(
        and_,
        [col(word).bitwiseAND(bit_mask(i)) != 0 for i, word in enumerate(word_cols)],
    )
    probed = rows.withColumn("_key_hash", key_hash).join(
        broadcast(blocks), block == col("_filter_block"), "left"
    )
    candidates = probed.filter(all_bits_set)
    unmatched = probed.filter(~all_bits_set.eqNullSafe(True))
    return candidates.drop("_key_hash", *blocks.columns), unmatched.drop(
        "_key_hash", *blocks.columns
    )
