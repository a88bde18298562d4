"""Salted joins that keep partitions balanced when a join key is skewed.

A small sample of the input identifies the hot keys and the number of salt buckets for each. The
sample only affects partitioning: every row is joined, and the result matches an unsalted join
regardless of the sample. Sampling and salting use content hashes rather than random numbers, so
a task retried after executor loss assigns every row to the same partition as before.

Exact duplicate rows share a salt. They are left to Spark's adaptive skew handling, which
applies to these joins because the salt gives each side its own shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: minimum average number of rows per salt bucket of a hot key.
MIN_PART_ROWS = "spark.cohortflow.minPartRows"
_DEFAULT_MIN_PART_ROWS = 20_000

# Session config: maximum average number of rows per task in a full-table sort.
SORT_TASK_ROWS = "spark.cohortflow.sortTaskRows"
_DEFAULT_SORT_TASK_ROWS = 1_000_000

_SAMPLE_ROWS_PER_PARTITION = 8
_MAX_SAMPLE_ROWS = 65_535


def _min_part_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_PART_ROWS, str(_DEFAULT_MIN_PART_ROWS)))


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partition count needed to sort ``df`` with a bounded number of rows per task.

    The result is at least the session's shuffle partition count. This triggers a row count, which
    reads no columns on an unfiltered Parquet table.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(SORT_TASK_ROWS, str(_DEFAULT_SORT_TASK_ROWS)))
    return max(_shuffle_partitions(spark), math.ceil(df.count() / rows_per_task))


def max_sample_rows(spark: SparkSession, num_partitions: int | None = None) -> int:
    """Return the sample size limit: a few rows per partition, capped at 65,535.

    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    return min(
        (num_partitions or _shuffle_partitions(spark)) * _SAMPLE_ROWS_PER_PARTITION - 1,
        _MAX_SAMPLE_ROWS,
    )


def _sampling_hash(df: DataFrame) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*df.columns), 1)


def _downsample(df: DataFrame) -> DataFrame:
    """Sample about 1 in N rows, where N is the larger of the minimum bucket size and the shuffle partition count."""
    spark = df.sparkSession
    return df.filter(
        _sampling_hash(df)
        <= (2**63 - 1) // max(_min_part_rows(spark), _shuffle_partitions(spark))
    )


def sample_rows(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``max_sample_rows`` rows, each representing one bucket."""
    return (
        _downsample(df)
        .orderBy(_sampling_hash(df), *df.columns)
        .limit(max_sample_rows(df.sparkSession, num_partitions))
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most skewed keys with their salt bucket counts in ``_parts``.

    Both the number of keys and the buckets per key are capped at ``max_sample_rows``.
    """
    sample_limit = max_sample_rows(df.sparkSession)
    key_counts = (
        _downsample(df.filter(F.col(key).isNotNull()))
        .groupBy(key)
        .count()
        .filter("count > 1")
    )
    num_buckets = F.least("count", F.lit(sample_limit)).cast("int")
    return (
        key_counts.orderBy(F.desc("count"), key)
        .limit(sample_limit)
        .select(key, num_buckets.alias("_parts"))
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``. Use when both sides grow with the data.

    Spark estimates a projection's size as its share of the table's compressed files. Ten million
    ids can be estimated at under 10 MB, then take over 1 GB in a single process when broadcast.
    """
    return df.hint("merge")


def _add_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    key: str,
    hash_cols: Sequence[str],
    salt_col: str,
) -> DataFrame:
    """Assign each hot-key row to a salt bucket. Null keys never match, so they can take any salt."""
    row_hash = F.hash(*hash_cols)
    salt = F.when(F.isnull(key), row_hash).otherwise(
        F.coalesce(F.pmod(row_hash, F.col("_parts")), F.lit(0))
    )
    return df.join(F.broadcast(hot_keys), key, "left").select(
        *df.columns, salt.alias(salt_col)
    )


def _replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Replicate each hot-key row across all of the key's salt buckets."""
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_parts") - 1, F.lit(0)))
    return df.join(F.broadcast(hot_keys), key, "left").select(
        *df.columns, F.explode(salts).alias(salt_col)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join on ``key`` where ``left`` may have hot keys and ``right`` has few rows per key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        like: A cheaper DataFrame to sample instead of ``left``, with a subset of its columns
            and the same hot keys. Those columns are also hashed to compute each row's salt.
        also: Additional join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how!r} join would repeat the unmatched rows of the replicated side"
        )
    like = left if like is None else like
    hot_keys = find_hot_keys(like, key)
    salted_left = _add_salt(left, hot_keys, key, like.columns, "_salt")
    replicated_right = force_sort_merge_join(
        _replicate_across_salts(right, hot_keys, key, "_salt")
    )
    return salted_left.join(replicated_right, [key, *also, "_salt"], how).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_like: DataFrame,
    right_like: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """Perform a many-to-many inner join on ``key`` where either side may have hot keys.

    Each side is salted independently, so a key that is hot on both is spread over every pair of salts.
    See ``like`` and ``also`` in ``salted_join`` for ``left_like``, ``right_like`` and ``also``.
    """
    hot_keys = find_hot_keys(left_like, key)
    left = _add_salt(left, hot_keys, key, left_like.columns, "_row")
    right = _replicate_across_salts(right, hot_keys, key, "_row")
    hot_keys = find_hot_keys(right_like, key)
    left = _replicate_across_salts(left, hot_keys, key, "_column")
    right = _add_salt(right, hot_keys, key, right_like.columns, "_column")
    return left.join(
        force_sort_merge_join(right), [key, *also, "_row", "_column"]
    ).drop("_row", "_column")
