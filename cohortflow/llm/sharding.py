"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Each round computes exact byte counts between candidate splitters (probes) across all partitions, then
subdivides the buckets containing a boundary that is still out of tolerance. These rounds read only keys
and sizes. Documents are shuffled once, directly to their target partition. A shard consists of several
partitions, so all executors stay busy even when there are few shards.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.arrays import byte_view
from cohortflow.llm.frames import Carried, get_shuffle_partitions
from cohortflow.sources.scratch import temporary_table

# A key is the sort value followed by a tie-breaker, hex-encoded so that string order matches numeric order.
_TIE_BITS = 64
_KEY_DIGITS = 32
_PROBES_PER_BOUNDARY = 32


class Splitter(NamedTuple):
    """A partition boundary. ``rows`` is the number of rows with a key less than ``key``."""

    key: int
    rows: int


class _HistogramBucket(NamedTuple):
    lowest: int
    highest: int
    size: int
    rows: int


def _sort_key(sort_value: Column, tie_breaker: Column) -> Column:
    unsigned = (
        F.coalesce(col.cast("long"), F.lit(2**63 - 1)).bitwiseXOR(-(2**63))
        for col in (sort_value, tie_breaker)
    )
    return F.concat(*(F.lpad(F.hex(col), _KEY_DIGITS // 2, "0") for col in unsigned))


def _bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the number of sorted boundaries less than or equal to the key."""
    dtype = f"S{_KEY_DIGITS}"
    probes = np.array(
        [
            f"{boundary:0{_KEY_DIGITS}X}"
            for boundary in boundaries
            if boundary < 16**_KEY_DIGITS
        ],
        dtype,
    )

    @F.arrow_udf("int")
    def find_bucket(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(
                np.searchsorted(probes, byte_view(keys)[0].view(dtype), "right"),
                pa.int32(),
            )

    return find_bucket(key)


def _build_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_HistogramBucket]:
    """Return the non-empty buckets between the probes, in key order."""
    buckets = keys.withColumn(
        "cell", _bucket_index(F.col("key"), probes) if probes else F.lit(0)
    ).groupBy("cell")
    stats = buckets.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).collect()
    return [
        _HistogramBucket(int(low, 16), int(high, 16), size, rows)
        for _, low, high, size, rows in sorted(stats)
    ]


def _is_complete_tie_group(buckets: Sequence[_HistogramBucket], index: int) -> bool:
    """Return whether a bucket contains all rows with a single sort value and no others."""
    sort_value = buckets[index].lowest >> _TIE_BITS
    ties_with_next = (
        index + 1 < len(buckets)
        and buckets[index + 1].lowest >> _TIE_BITS == sort_value
    )
    ties_with_previous = (
        index > 0 and buckets[index - 1].highest >> _TIE_BITS == sort_value
    )
    return (
        buckets[index].highest >> _TIE_BITS == sort_value
        and not ties_with_next
        and not ties_with_previous
    )


def _refine_probes(bucket: _HistogramBucket, num_probes: int) -> set[int]:
    """Return evenly spaced keys subdividing a bucket, splitting ties only if it has a single sort value."""
    ignored_bits = (
        _TIE_BITS if bucket.lowest >> _TIE_BITS < bucket.highest >> _TIE_BITS else 0
    )
    candidates = (
        bucket.highest - (bucket.highest - bucket.lowest) * i // num_probes
        for i in range(num_probes)
    )
    return {key >> ignored_bits << ignored_bits for key in candidates}


def find_splitters(
    keys: DataFrame, tolerances: Sequence[float], tie_tolerance: float = 0.0
) -> list[Splitter]:
    """Find splitters that divide rows (key, size) into partitions of equal total size.

    Each boundary's tolerance is a fraction of the total size. A boundary may be off by up to
    ``tie_tolerance`` to avoid splitting a tie group. If the rows of one key are too large to meet the
    tolerance, the boundary goes to their nearer edge. The number of boundaries limits the number of
    probes, and therefore the rows collected.
    """
    probes: set[int] = set()
    while buckets := _build_histogram(keys, sorted(probes)):
        size_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
        total_size = size_offsets[-1]
        splitters = []
        to_refine = {}
        probes = set()
        for boundary_number, tolerance in enumerate(tolerances, start=1):
            target = total_size * boundary_number / (len(tolerances) + 1)
            i = bisect_right(size_offsets, target) - 1
            bucket, undershoot, overshoot = (
                buckets[i],
                target - size_offsets[i],
                size_offsets[i + 1] - target,
            )
            lower = Splitter(bucket.lowest, row_offsets[i])
            upper = Splitter(bucket.highest + 1, row_offsets[i + 1])
            splitters.append(lower if undershoot <= overshoot else upper)
            probes |= {lower.key, upper.key}
            max_error = (
                max(tolerance, tie_tolerance * _is_complete_tie_group(buckets, i))
                * total_size
            )
            if (
                min(undershoot, overshoot) > max_error
                and bucket.lowest < bucket.highest
            ):
                to_refine[bucket] = to_refine.get(bucket, 0) + _PROBES_PER_BOUNDARY
        if not to_refine:
            return splitters
        for bucket, num_probes in to_refine.items():
            probes |= _refine_probes(bucket, num_probes)
    return [Splitter(0, 0)] * len(tolerances)


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    order: Column | None = None,
    tolerance: float = 0.001,
    tie_tolerance: float = 0.02,
) -> DataFrame:
    """Range-partition ``docs`` (doc_id, text) into ``shards`` sorted shards of roughly equal byte size.

    Adds ``size`` (the text's UTF-8 length plus a separator), ``shard``, and ``slot`` (the zero-based row
    index within the shard). Output partitions follow that order and never span two shards. Each
    boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or as close as
    document boundaries allow. Documents are never split, so a very long one may leave other shards empty.

    ``order`` is an integer expression over ``docs`` and defaults to the id; nulls sort last. Tied rows
    stay in one shard if that moves a boundary by at most ``tie_tolerance``. Larger tie groups are
    split by a hash of id and text, so only duplicate rows are guaranteed to share a shard, where they
    get consecutive slots. A null or empty text has size 1.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("need at least one shard and a tolerance that isn't negative")
    aliased = Carried(docs.select("*", F.col("doc_id") if order is None else order))
    order_column = aliased.rows.columns[-1]
    text = aliased.text()
    key = _sort_key(F.col(order_column), F.xxhash64(aliased["doc_id"], text))
    keyed = aliased.rows.withColumns(
        {"key": key, "size": F.octet_length(text).cast("long") + 1}
    ).drop(order_column)

    partitions_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // shards)
    num_partitions = shards * partitions_per_shard
    # Boundaries within a shard only affect task balance, so a tolerance of 10% of a partition is enough.
    tolerances = [
        0.1 / num_partitions if i % partitions_per_shard else tolerance / shards
        for i in range(1, num_partitions)
    ]
    with temporary_table(keyed.select("key", "size")) as keys:
        splitters = find_splitters(keys, tolerances, tie_tolerance / shards)

    row_offsets = np.array([0, *(splitter.rows for splitter in splitters)]).reshape(
        shards, partitions_per_shard
    )
    slot_offsets = F.from_json(
        F.lit(str((row_offsets - row_offsets[:, :1]).ravel().tolist())), "array<long>"
    )
    partition_id = F.col("part")
    assigned = keyed.withColumn(
        "part", _bucket_index(F.col("key"), [splitter.key for splitter in splitters])
    )
    slot = (
        slot_offsets[partition_id]
        + F.row_number().over(Window.partitionBy(partition_id).orderBy("key"))
        - 1
    )
    shard = F.floor(partition_id / partitions_per_shard).cast("int")
    return aliased.restore(
        assigned.repartitionById(num_partitions, partition_id),
        size="size",
        shard=shard,
        slot=slot,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
