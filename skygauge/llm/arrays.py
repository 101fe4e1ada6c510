"""Vectorized NumPy and Arrow helpers for tokenizing and hashing batches of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def group_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each contiguous group. ``offsets`` must cover all of ``values``; groups may be empty."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    order = np.argsort(starts, kind="stable")
    max_ends = np.maximum.accumulate(ends[order])
    clipped_starts = np.maximum(starts[order], np.concatenate([[0], max_ends])[:-1])
    boundaries = np.concatenate(
        [[0], np.column_stack([clipped_starts, max_ends]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a large string or binary array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_string()
) -> pa.Array:
    """Build an Arrow array from data and offsets; the inverse of :func:`buffers`."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, arrow_buffers)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def python_values(column: pa.Array) -> list:
    """Convert a null-free column to a list, like ``to_pylist`` but without Arrow scalars."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    flat = python_values(column.flatten())
    offsets = counts_to_offsets(column.value_lengths().to_numpy()).tolist()
    return [flat[start:end] for start, end in zip(offsets, offsets[1:])]


def to_python_rows(batch: pa.RecordBatch) -> list[dict]:
    """Convert a batch to one dict per row using :func:`python_values`."""
    names = batch.schema.names
    return [dict(zip(names, row)) for row in zip(*map(python_values, batch.columns))]


def iter_text_slices(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` pairs of about ``size`` bytes each.

    Texts are never split, and nulls become empty strings.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets = buffers(texts)
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + size)), start + SLICE_ROWS
        )
        yield start, texts[start:end]
        start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[start] & masks[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunk(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
    span_idx, chunk_idx = expand_groups(n_extra_chunks)
    start = starts[long_spans][span_idx] + 8 * chunk_idx + 8
    extra_hashes = hash_chunk(start, ends[long_spans][span_idx] - start)
    hashes[long_spans] += group_sums(
        extra_hashes, counts_to_offsets(n_extra_chunks), np.uint64
    )
    return hashes


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string with :func:`span_hashes`."""
    data, offsets = buffers(strings.cast(pa.large_string()))
    return span_hashes(data, offsets[:-1], offsets[1:])


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


class Words(NamedTuple):
    """A tokenized batch of texts, with words stored as spans of a UTF-8 buffer."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_TABLE) -> "Words":
        """Tokenize into runs of bytes flagged in ``word_bytes``; by default on ASCII whitespace."""
        data, byte_offsets = buffers(texts)
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(word_bytes) + b"\0", bool
        )
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words at ``indices``, which must be ascending. Defaults to all words."""
        boundaries = np.column_stack([self.starts[indices], self.ends[indices]]).ravel()
        with_gaps = from_buffers(self.data, np.append(boundaries, len(self.data)))
        return with_gaps.take(np.arange(0, len(boundaries), 2))
