"""Bloom filter joins that look up a batch's rows in a large table without shuffling the whole table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.reshape import null_safe_filter_join
from cohortflow.operators.skew import force_sort_merge_join

# The filter has at most 2^21 64-bit words, giving a false positive rate of about 5% at 20 million keys.
_WORD_BITS = 21
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 8


def _join_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, word_bits: int = _WORD_BITS
) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 64 - word_bits)
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(n)))
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, max_keys: int | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup_df``, plus some false positives, using a map-side Bloom filter.

    The filter size is bounded regardless of ``lookup_df``; more keys only raise the false positive rate.
    ``max_keys``, an upper bound on the key count, shrinks the filter further, with a rate of a few percent.
    """
    required_word_bits = (
        _WORD_BITS
        if max_keys is None
        else (max_keys // _KEYS_PER_WORD + 1).bit_length()
    )
    return _join_bloom_filter(
        df, lookup_df, key, "left_semi", min(required_word_bits, _WORD_BITS)
    )


def bloom_semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Perform an exact semi join on ``key``, shuffling only the rows that pass the Bloom filter."""
    distinct_keys = force_sort_merge_join(lookup_df.select(key).distinct())
    return (
        bloom_prefilter(df, lookup_df, key)
        .join(distinct_keys, key, "left_semi")
        .select(*df.columns)
    )


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact, null-safe anti join on ``keys``, shuffling only the rows that pass the Bloom filter."""
    candidate_matches = bloom_prefilter(df, lookup_df, keys[0])
    return _join_bloom_filter(df, lookup_df, keys[0], "left_anti").unionByName(
        null_safe_filter_join(candidate_matches, lookup_df, keys, "left_anti")
    )
