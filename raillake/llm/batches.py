"""Utilities for processing a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size. Limits the number of short texts in a chunk.
ROW_BYTES = 512
WHITESPACE = b" \t\n\v\f\r"


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes without splitting any text. Nulls become empty strings."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    for start, end in runs((np.cumsum(row_sizes) - row_sizes) // size):
        yield texts[start:end].fill_null("")


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty strings."""
    for chunk in iter_chunks(texts):
        yield from chunk.cast(pa.large_binary()).to_pylist()


def split_text(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Split text into segments of at most ``size`` bytes at word boundaries, falling back to character boundaries."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(space, start, start + size) for space in WHITESPACE) + 1
        if not end:
            candidate_ends = range(start + size, start + size - 4, -1)
            end = next(
                (offset for offset in candidate_ends if text[offset] & 0xC0 != 0x80),
                start + size,
            )
        yield text[start:end]
        start = end
    yield text[start:]


def iter_segment_batches(
    texts: Iterable[bytes], size: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield batches of about ``size`` bytes as (source row indices, segments).

    Segment boundaries depend only on the text itself, so results are independent of batching.
    """
    _raise_malloc_trim_threshold()
    rows, segments, batch_bytes = [], [], 0
    for row, text in enumerate(texts):
        for segment in split_text(text, size):
            rows.append(row)
            segments.append(segment)
            batch_bytes += len(segment) + ROW_BYTES
            if batch_bytes >= size:
                yield np.array(rows), segments
                rows, segments, batch_bytes = [], [], 0
    if segments:
        yield np.array(rows), segments


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key spans multiple tables. Groups must be of bounded size."""
    remainder = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*remainder.to_batches(), batch] if remainder else [batch]
        )
        last_group_start = find_run_starts(table[key].to_numpy())[-1]
        if last_group_start:
            yield table[:last_group_start]
        remainder = table[last_group_start:]
    if remainder:
        yield remainder


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For large integer arrays, sorting is faster than hash-based ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by row index. ``rows`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _raise_malloc_trim_threshold() -> None:
    """Make malloc retain working memory between batches to avoid repeated page faults.

    The glibc allocator retains up to twice the largest block freed so far, provided that block was under 32 MB.
    """
    np.empty(24 << 20, np.uint8)
