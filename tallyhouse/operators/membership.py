"""Null-safe semi and anti joins that filter a large table by the keys of a smaller one.

If the key set is too large to broadcast, a Bloom filter of bounded size is broadcast instead. It
has no false negatives, so only the rows that pass it need to be shuffled for the exact join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.sizing import fits_broadcast_threshold

# Maximum filter size in 64-bit words. With more keys, more false positives reach the exact join.
_FILTER_WORDS = 1 << 20
# The low bits of a key's hash select its word. The bits at these offsets select three bits in it.
_HASH_BIT_OFFSETS = (24, 32, 40)


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` have a match in ``lookup_df``."""
    keys_df = lookup_df.select(*keys)
    if fits_broadcast_threshold(keys_df):
        return join_group_summary(rows, keys_df, keys, "left_semi")
    candidates, _ = _split_by_bloom_filter(rows, keys_df)
    return join_group_summary(candidates, keys_df.hint("merge"), keys, "left_semi")


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` have no match in ``lookup_df``. May scan ``rows`` twice."""
    keys_df = lookup_df.select(*keys)
    if fits_broadcast_threshold(keys_df):
        return join_group_summary(rows, keys_df, keys, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(rows, keys_df)
    return unmatched.unionByName(
        join_group_summary(candidates, keys_df.hint("merge"), keys, "left_anti")
    )


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``semi_join`` result, to reduce the input of a join on ``keys``."""
    keys_df = lookup_df.select(*keys)
    return (
        rows
        if fits_broadcast_threshold(keys_df)
        else _split_by_bloom_filter(rows, keys_df)[0]
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches."""
    # Cast the keys first, since equal values of different types can hash differently.
    cast_keys = keys.withColumns(
        {c: col(c).try_cast(rows.schema[c].dataType) for c in keys.columns}
    )
    digest = xxhash64(*keys.columns)
    word_index = pmod(digest, lit(_FILTER_WORDS))
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(digest, start) for start in _HASH_BIT_OFFSETS),
    )

    bloom_filter = cast_keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    joined = rows.join(
        broadcast(bloom_filter), word_index == col("filter_word"), "left"
    )
    might_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def _bit_mask(digest: Column, start: int) -> Column:
    """Return a single-bit mask selected by the six bits of ``digest`` at offset ``start``."""
    bit_index = shiftright(digest, start).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
