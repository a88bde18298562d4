"""NumPy and Arrow helpers for vectorised processing of text batches within Spark tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their start offsets plus an end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    if not len(values) or data_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at ``starts`` into binary values, which Spark transfers far more cheaply than lists."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat ``dtype`` array and the element count of each value."""
    data, byte_offsets = byte_view(packed)
    return data.view(dtype), np.diff(byte_offsets) // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(
    hashes: np.ndarray, window_size: int, current_size: int = 1
) -> np.ndarray:
    """Combine hashes of sliding windows of ``current_size`` items into 64-bit hashes of ``window_size`` items."""
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = _mix64(hashes[:-step]) + hashes[step:]
        current_size += step
    return _mix64(hashes)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``length`` bytes."""
    width = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(
        max(len(data) - width + 1, 0), "<u8", padded, strides=(1,)
    )
    return window_hashes(byte_windows & np.uint64(256**width - 1), length, width)


class TokenizedBatch(NamedTuple):
    """A dictionary-encoded batch: the ``distinct`` words, an index per occurrence, and the word count per text."""

    distinct: pa.Array
    indexes: np.ndarray
    per_text: np.ndarray


def tokenize_lowercase(texts: pa.Array) -> TokenizedBatch:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    word_counts = segment_sums(is_word, pc.list_value_length(token_lists).to_numpy())
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), word_counts)
