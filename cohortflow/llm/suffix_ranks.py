"""Suffix ranking across passages using distributed prefix doubling.

At prefix length h, a position's rank is the earliest position at which the same h bytes start. Two
positions match on h + k bytes if and only if their ranks match and so do the ranks k bytes later, so
sorting those rank pairs and reranking doubles the length. Three optimisations keep the sorts small:

- A position that is its own rank is not stored. Other positions are stored as a ``shift``, the
  distance back to their rank.
- Adjacent positions in a repeated substring have the same shift, so one row encodes up to 64
  positions: the bits set in its ``mask``, relative to its ``origin``.
- A pair of ranks exactly k apart first occurs at the left rank, so it needs no sorting. This covers
  the entire interior of a repeat, so even a passage found in a third of the corpus is not a hot key.

Passages are packed in order into blocks of about a megabyte, which are a task's unit of work. A
position holds the block id in its high bits and the offset within the block in its low bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    byte_view,
    pack_binary,
    concat_ranges,
    find_run_starts,
    lengths_to_offsets,
    substring_hashes,
    unpack_binary,
)
from cohortflow.llm.frames import Materialiser
from cohortflow.operators.reshape import union_all

_BLOCK_BITS = 20
# The last passage may overflow its block, so offsets need one extra bit.
_OFFSET_BITS = _BLOCK_BITS + 1
_OFFSET_MASK = np.uint64(2**_OFFSET_BITS - 1)
MAX_PASSAGE_BYTES = 2**_BLOCK_BITS - 1

# The initial ranking shuffles eight bytes per position, so process its buckets in passes to limit disk usage.
_NUM_PASSES = 2

_RANK_SCHEMA = "block long, origin long, mask long, shift long"


def assign_block_offsets(passages: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Assign each passage (``bytes``) a ``block`` and an offset within it (``place``), in ``sort_columns`` order."""

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = TaskContext.get().partitionId() << 40
        for batch in batches:
            # One byte of padding after each passage stops a match from extending into the next.
            sizes = pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64) + 1
            block_ids, offsets = np.divmod(
                next_offset + lengths_to_offsets(sizes), 2**_BLOCK_BITS
            )
            next_offset += int(sizes.sum())
            yield batch.append_column("block", pa.array(block_ids)).append_column(
                "place", pa.array(offsets)
            )

    return passages.orderBy(*sort_columns).mapInArrow(
        add_offsets, f"{passages.schema.toDDL()}, block long, place long"
    )


def _build_bitmasks(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return one bitmask per run, with bit ``value % 64`` set for each value in the run."""
    return np.bitwise_or.reduceat(np.int64(1) << (values & 63), run_starts)


def shifts_by_offset(ranks: pa.Table) -> np.ndarray:
    """Return the shift at each block offset, up to the last stored one; 0 where a position is its own rank."""
    masks = ranks["mask"].to_numpy().astype("<i8")
    row, bit = np.divmod(
        np.flatnonzero(np.unpackbits(masks.view(np.uint8), bitorder="little")), 64
    )
    offsets = (ranks["origin"].to_numpy()[row] + bit) & int(_OFFSET_MASK)
    shifts = np.zeros(offsets.max(initial=-1) + 1, np.int64)
    shifts[offsets] = ranks["shift"].to_numpy()[row]
    return shifts


class _SortedPrefixes(NamedTuple):
    """A block's prefixes, grouped by hash and sorted by offset. An entry packs the high hash bits with the offset."""

    entries: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


def _sort_prefixes(passages: pa.Table, length: int) -> _SortedPrefixes:
    data, bounds = byte_view(passages["bytes"])
    starts = passages["place"].to_numpy()
    sizes = np.diff(bounds)
    buffer = np.zeros((starts + sizes).max(), np.uint8)
    buffer[concat_ranges(starts, sizes)] = data
    hashes = substring_hashes(buffer, length)
    offsets = concat_ranges(starts, sizes - length + 1)
    entries = np.sort(hashes[offsets] & ~_OFFSET_MASK | offsets.view(np.uint64))
    offsets = (entries & _OFFSET_MASK).view(np.int64)
    hashes = hashes[offsets]
    return _SortedPrefixes(entries, offsets, hashes, find_run_starts(hashes))


def _compute_initial_ranks(
    passages: DataFrame, length: int, checkpoint: Materialiser
) -> DataFrame:
    """Compute ranks at ``length``. Prefixes are deduplicated per block, then shuffled into hash buckets."""
    num_buckets = (
        passages.agg(F.sum(F.length("bytes"))).first()[0] or 0
    ) // 2**_BLOCK_BITS + 1

    def bucket_prefixes(block: pa.Table, pass_index: int) -> pa.Table:
        prefixes = _sort_prefixes(block, length)
        bucket_ids = (prefixes.hashes[prefixes.firsts] % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.flatnonzero(bucket_ids % _NUM_PASSES == pass_index)
        order = order[np.argsort(bucket_ids[order], kind="stable")]
        starts = find_run_starts(bucket_ids[order])
        return pa.table(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int64),
                "block": pa.repeat(block["block"][0], len(starts)),
                "entries": pack_binary(
                    prefixes.entries[prefixes.firsts[order]], starts
                ),
            }
        )

    def compute_shifts(bucket: pa.Table) -> pa.Table:
        entries, counts = unpack_binary(bucket["entries"], np.uint64)
        order = np.argsort(entries)
        block_ids = np.repeat(bucket["block"].to_numpy(), counts)
        positions = (
            block_ids << _OFFSET_BITS | (entries & _OFFSET_MASK).view(np.int64)
        )[order]
        starts = find_run_starts(entries[order] & ~_OFFSET_MASK)
        shifts = positions - np.repeat(
            np.minimum.reduceat(positions, starts), np.diff(starts, append=len(order))
        )
        duplicates = np.flatnonzero(shifts)
        duplicates = duplicates[np.argsort(positions[duplicates])]
        block_ids, offsets = np.divmod(positions[duplicates], 2**_OFFSET_BITS)
        starts = find_run_starts(block_ids)
        packed = {
            "places": pack_binary(offsets.astype(np.int32), starts),
            "shifts": pack_binary(shifts[duplicates], starts),
        }
        return pa.table({"block": block_ids[starts], **packed})

    def rank_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        prefixes = _sort_prefixes(block, length)
        first_offsets = np.repeat(
            prefixes.places[prefixes.firsts],
            np.diff(prefixes.firsts, append=len(prefixes.places)),
        )
        shifts = np.zeros(prefixes.places.max() + 1, np.int64)
        shifts[unpack_binary(matches["places"], np.int32)[0]] = unpack_binary(
            matches["shifts"], np.int64
        )[0]
        shifts[prefixes.places] = (
            prefixes.places - first_offsets + shifts[first_offsets]
        )
        offsets = np.flatnonzero(shifts)
        block_id = block["block"][0].as_py()
        starts = find_run_starts(offsets >> 6, shifts[offsets])
        return pa.table(
            {
                "block": np.full(len(starts), block_id),
                "origin": block_id << _OFFSET_BITS | offsets[starts] & ~63,
                "mask": _build_bitmasks(offsets, starts),
                "shift": shifts[offsets[starts]],
            }
        )

    def run_shuffle_pass(pass_index: int) -> DataFrame:
        bucketed = blocks.applyInArrow(
            lambda block: bucket_prefixes(block, pass_index),
            "bucket long, block long, entries binary",
        )
        return checkpoint(
            bucketed.groupBy("bucket").applyInArrow(
                compute_shifts, "block long, places binary, shifts binary"
            )
        )

    blocks = passages.select("block", "place", "bytes").groupBy("block")
    matches = union_all(
        run_shuffle_pass(pass_index)
        for pass_index in range(min(_NUM_PASSES, num_buckets))
    )
    return blocks.cogroup(matches.groupBy("block")).applyInArrow(
        rank_block, _RANK_SCHEMA
    )


def _build_rank_pairs(ranks: DataFrame, step: int) -> DataFrame:
    """Pair each position's rank with the rank ``step`` bytes later, unless both positions are their own rank.

    A row encodes the left ranks ``64 * tile + bit`` for each bit set in its mask. The right rank is
    the left rank plus ``step + gap``, and the position is the left rank plus ``shift``.
    """

    def pair_ranks(block: pa.Table) -> pa.Table:
        shifts = np.pad(shifts_by_offset(block), (0, step))
        block_id = block["block"][0].as_py()
        offsets = np.flatnonzero(shifts[:-step] | shifts[step:])
        shift = shifts[offsets]
        left_ranks = (block_id << _OFFSET_BITS) + offsets - shift
        gap = shift - shifts[offsets + step]
        starts = find_run_starts(left_ranks >> 6, shift, gap)
        return pa.table(
            {
                "block": np.full(len(starts), block_id),
                "tile": left_ranks[starts] >> 6,
                "gap": gap[starts],
                "mask": _build_bitmasks(left_ranks, starts),
                "shift": shift[starts],
            }
        )

    return ranks.groupBy("block").applyInArrow(
        pair_ranks, "block long, tile long, gap long, mask long, shift long"
    )


def _rerank(pairs: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Sort the rank pairs and set each position's new rank to the earliest position with the same pair."""
    mask = F.col("mask")
    shift = F.col("shift")
    gap = F.col("gap")
    unresolved = pairs.filter(gap != 0)
    preceding_rows = (
        Window.partitionBy("tile", "gap")
        .orderBy("first", "mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_mask = F.coalesce(F.bit_or(mask).over(preceding_rows), F.lit(0))
    # At most 64 rows per (tile, gap) hold a first occurrence, no matter how many positions share a pair.
    first_occurrences = checkpoint(
        unresolved.groupBy("tile", "gap", "mask")
        .agg(F.min(shift).alias("first"))
        .select(
            "tile",
            "gap",
            "first",
            mask.bitwiseAND(F.bitwise_not(seen_mask)).alias("owned"),
        )
        .filter(F.col("owned") != 0)
    )
    origin = (F.col("tile") * 64 + shift).alias("origin")
    overlap_mask = mask.bitwiseAND(F.col("owned"))
    new_shift = shift - F.col("first")
    # If either half of a prefix is a first occurrence, so is the whole prefix.
    reranked = (
        unresolved.filter((shift > 0) & (shift > gap))
        .join(first_occurrences, ["tile", "gap"])
        .filter((overlap_mask != 0) & (new_shift > 0))
        .select("block", origin, overlap_mask.alias("mask"), new_shift.alias("shift"))
    )
    return (
        pairs.filter(gap == 0)
        .select("block", origin, mask, shift)
        .unionByName(reranked)
    )


def find_repeated_positions(
    passages: DataFrame, length: int, first_length: int, checkpoint: Materialiser
) -> DataFrame:
    """Return the ranks of positions whose next ``length`` bytes lie within one passage and also occur earlier.

    ``passages`` must come from ``assign_block_offsets`` and be ``length`` to ``MAX_PASSAGE_BYTES`` bytes
    long. The first ``first_length`` bytes are compared using a hash of at least 43 bits; subsequent
    doubling steps are exact. Doubling stops at ``length``, or earlier if every position is unique.
    """
    ranks = checkpoint(_compute_initial_ranks(passages, first_length, checkpoint))
    prefix_length = first_length
    while prefix_length < length and not ranks.isEmpty():
        step = min(prefix_length, length - prefix_length)
        ranks = checkpoint(
            _rerank(checkpoint(_build_rank_pairs(ranks, step)), checkpoint)
        )
        prefix_length += step
    return ranks
