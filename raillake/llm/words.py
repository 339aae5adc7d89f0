"""Vectorised 64-bit word hashing for batches of text."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raillake.llm.batches import iter_utf8_bytes, iter_segment_batches, splitmix64

STEM_LENGTH = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_PREFILTER_MASK = (1 << 20) - 1


class Words(NamedTuple):
    """Parallel arrays of each word's row index, hash and prefix hash, in input order."""

    rows: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray


class Vocabulary:
    """Maps distinct hashes to zero-based indices in ascending hash order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[self.hashes & _PREFILTER_MASK] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and vocabulary indices of the hashes that are in the vocabulary."""
        candidates = np.flatnonzero(self._sieve[hashes & _PREFILTER_MASK])
        vocab_ids = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_match = self.hashes[vocab_ids] == hashes[candidates]
        return candidates[is_match], vocab_ids[is_match]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and per-text end offsets."""
    codes = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([len(text) + 2 for text in texts])


def code_point_mask(
    codes: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a boolean mask of the code points that satisfy an ``np.strings`` predicate."""
    return predicate(np.arange(codes.max() + 1, dtype=np.uint32).view("U1")).take(codes)


def hash_words(texts: pa.Array) -> Words:
    """Hash each alphanumeric run in the texts after NFKC normalisation and case folding."""
    results = []
    for row_ids, segments in iter_segment_batches(iter_utf8_bytes(texts)):
        normalized = [
            unicodedata.normalize("NFKC", segment.decode(errors="replace")).casefold()
            for segment in segments
        ]
        codes, text_ends = code_points(normalized)
        starts, ends = (
            np.flatnonzero(np.diff(code_point_mask(codes, np.strings.isalnum)))
            .reshape(-1, 2)
            .T
        )
        # The polynomial hash of a substring is the difference of two prefix sums, rescaled to position 0.
        prefix_sums = np.cumsum(codes * _powers(_HASH_BASE, len(codes)))
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(codes))[starts]
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers
        stems = (
            prefix_sums[np.minimum(ends, starts + STEM_LENGTH)] - prefix_sums[starts]
        ) * inverse_powers
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        results.append(
            (
                np.repeat(row_ids, counts),
                splitmix64(hashes).view(np.int64),
                splitmix64(~stems).view(np.int64),
            )
        )
    return Words(*map(np.concatenate, zip(*results)))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
