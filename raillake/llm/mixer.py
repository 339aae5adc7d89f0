"""Logistic context mixing (Mahoney, 2005), vectorised across many texts.

Each bit is predicted from five hashed contexts: the last 1, 2, 3 and 5 bytes, and the current word prefix. Their
log-odds are combined in a weighted sum. A gate selects the weight set by nibble (high or low) and by the
frequency of the word prefix. An adaptive map then refines the result. The weights and map are trained online:
they take a gradient step only after each block is encoded, so no bit leaks into its own prediction.

Each context has one bucket of 16 counts for the high nibble, and one bucket per high-nibble value for the low nibble.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from raillake.llm.batches import expand_ranges

CONTEXT_ORDERS = (1, 2, 3, 5)
# Size of each table as a right shift of the largest: one entry per context order, then one for the word table.
TABLE_SIZE_SHIFTS = (6, 3, 2, 1, 0)
NUM_PREDICTORS = len(TABLE_SIZE_SHIFTS)
BLOCK_BYTES = 256
# Word-prefix counts at which the next gate is selected, as multiples of a typical bucket's count.
GATE_THRESHOLDS = (1, 32)
NUM_GATES = len(GATE_THRESHOLDS) + 1
# Log-odds are quantised to signed bytes in steps of 1/12, and mixed log-odds are clipped to [-12, 12].
ODDS_STEPS = 12
ODDS_LIMIT = 12
MAP_CELLS = 2 * ODDS_LIMIT + 1
WEIGHT_RATE = 0.0005
MAP_RATE = 0.004
LARGEST_STEP = 0.1

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_GATE_INDICES = np.arange(NUM_GATES, dtype=np.int8)[:, None]
# Packed signs for each nibble value: 1 for a 0 bit and -1 for a 1 bit.
_NIBBLE_SIGNS = (
    (1 - 2 * (np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1))
    .astype(np.int8)
    .view(np.int32)
    .ravel()
)
_MAP_CENTRES = np.tile(
    np.arange(8, dtype=np.float32).reshape(2, 4) * MAP_CELLS + ODDS_LIMIT, BLOCK_BYTES
)


class Blocks(NamedTuple):
    """Concatenated texts, each padded with spaces to whole blocks so that no context spans two texts."""

    data: np.ndarray
    real: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Blocks:
        """Pack texts into blocks. Each word must be followed by a single space."""
        lengths = np.array([len(text) for text in texts])
        block_counts = (lengths + max(CONTEXT_ORDERS)) // BLOCK_BYTES + 1
        data = b"".join(
            text.ljust(num_blocks * BLOCK_BYTES)
            for text, num_blocks in zip(texts, block_counts)
        )
        remaining_bytes = (
            np.repeat(lengths, block_counts)
            - expand_ranges(0, block_counts) * BLOCK_BYTES
        )
        return cls(
            np.frombuffer(data, np.uint8),
            np.arange(BLOCK_BYTES) < remaining_bytes[:, None],
            block_counts,
        )


class Predictors(NamedTuple):
    """Lookup tables: packed log-odds for the four bits leading to each slot, and the gate index of each bucket."""

    odds: np.ndarray
    gates: np.ndarray
    table_bits: int

    @classmethod
    def of(cls, counts: np.ndarray, table_bits: int) -> Predictors:
        """Build bit predictors from nibble counts."""
        odds, totals = map(
            np.concatenate,
            zip(*map(odds_and_totals, np.array_split(counts.reshape(-1, 16), 64))),
        )
        return cls(odds, assign_gates(totals, table_bits), table_bits)


class MixerState(NamedTuple):
    """Parameters learned online: the gated weights and the adaptive map. The first axis is the lane."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> MixerState:
        """Return a single-lane state with uniform weights and zero corrections."""
        weights = np.full(
            (1, 2, NUM_GATES, NUM_PREDICTORS), 1 / NUM_PREDICTORS, np.float32
        )
        return cls(weights, np.zeros((1, 8, MAP_CELLS), np.float32))

    def repeated(self, num_lanes: int) -> MixerState:
        """Replicate a single-lane state across ``num_lanes`` lanes."""
        return MixerState(*(np.repeat(field, num_lanes, axis=0) for field in self))


def slot_count(table_bits: int) -> int:
    """Return the total number of slots across all tables."""
    return sum(16 << table_bits - shift for shift in TABLE_SIZE_SHIFTS)


def odds_and_totals(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed log-odds per slot and the total count per bucket, for any range of whole buckets."""
    buckets = counts.reshape(-1, 16)
    bit_odds = np.empty((len(buckets), 16, 4), np.int8)
    for bit_index in reversed(range(4)):
        zeros, ones = buckets[:, 0::2], buckets[:, 1::2]
        quantised_odds = np.rint(
            ODDS_STEPS * np.log((ones + 0.4) / (zeros + 0.4))
        ).clip(-127, 127)
        bit_odds[:, :, bit_index] = np.repeat(quantised_odds, 16 >> bit_index, axis=1)
        buckets = zeros + ones
    return bit_odds.view(np.int32).ravel(), buckets.ravel()


def assign_gates(totals: np.ndarray, table_bits: int) -> np.ndarray:
    """Return the gate index of each bucket, given the totals of all buckets."""
    thresholds = np.multiply(
        GATE_THRESHOLDS, np.median(totals[-(1 << table_bits) :]) + 1
    )
    return np.searchsorted(thresholds, totals).astype(np.uint8)


def count(blocks: Blocks, counts: np.ndarray, table_bits: int) -> None:
    """Add the nibbles in ``blocks`` to the per-context ``counts``, in place."""
    increments = blocks.real.ravel().astype(counts.dtype)
    for table_offset, slots in _compute_slots(blocks.data, table_bits):
        np.add.at(counts[table_offset:], slots, increments)


def code(
    blocks: Blocks,
    lane_lengths: np.ndarray,
    predictors: Predictors,
    initial_state: MixerState,
) -> tuple[np.ndarray, MixerState]:
    """Encode each lane independently and return the lanes' code lengths in bits and their final states.

    ``lane_lengths`` gives the number of blocks per lane. ``initial_state`` holds one shared state or one per lane.
    """
    bits = np.zeros(len(lane_lengths))

    def accumulate_bits(active_lanes: np.ndarray, inverse_prob: np.ndarray) -> None:
        bits[active_lanes] += np.log2(inverse_prob[:, 0] * inverse_prob[:, 1]).sum(
            axis=1
        )

    final_state = adapt(
        blocks, lane_lengths, predictors, initial_state, accumulate_bits
    )
    # Padding has sign 0, so each padding bit added exactly one bit to the code length.
    padding_bytes = np.add.reduceat(
        np.count_nonzero(~blocks.real, axis=1), np.cumsum(lane_lengths) - lane_lengths
    )
    return bits - 8 * padding_bytes, final_state


def adapt(
    blocks: Blocks,
    lane_lengths: np.ndarray,
    predictors: Predictors,
    initial_state: MixerState,
    on_step: Callable[[np.ndarray, np.ndarray], None] | None = None,
) -> MixerState:
    """Return the same final states as :func:`code`, without the cost of computing code lengths.

    ``on_step`` is called after each step with the active lane indices and the inverse probability of each of their bits.
    """
    # Axes: (block, nibble, predictor, byte). Each element packs the log-odds of the nibble's four bits.
    odds = np.empty((len(blocks.real), 2, NUM_PREDICTORS, BLOCK_BYTES), np.int32)
    for index, (table_offset, slots) in enumerate(
        _compute_slots(blocks.data, predictors.table_bits)
    ):
        odds[:, index % 2, index // 2] = (
            predictors.odds[table_offset:]
            .take(slots, mode="wrap")
            .reshape(-1, BLOCK_BYTES)
        )
        if index == 2 * (NUM_PREDICTORS - 1):
            gates = predictors.gates[table_offset >> 4 :].take(slots >> 4, mode="wrap")
    data, gates = blocks.data.reshape(-1, BLOCK_BYTES), gates.reshape(
        -1, 1, 1, BLOCK_BYTES
    ) * np.uint32(0x01010101)
    signs = (
        _NIBBLE_SIGNS.take(np.stack([data >> 4, data & 15], axis=1), mode="wrap")
        * blocks.real[:, None]
    )
    per_bit_inputs = [packed.view(np.int8) for packed in (odds, gates, signs)]

    order = np.argsort(-lane_lengths, kind="stable")
    lane_offsets = (np.cumsum(lane_lengths) - lane_lengths)[order]
    # An unpickled array has a copy of its dtype, which sends ``ufunc.at`` down a path that is ten times slower.
    weights, corrections = (
        field[order % len(field)].view(np.float32) for field in initial_state
    )
    centres = _MAP_CENTRES + np.arange(len(lane_lengths), dtype=np.float32)[
        :, None, None
    ] * (8 * MAP_CELLS)
    for step, num_active in enumerate(
        np.searchsorted(-lane_lengths[order], -np.arange(lane_lengths.max())).tolist()
    ):
        block_inputs = (
            array.take(lane_offsets[:num_active] + step, axis=0)
            for array in per_bit_inputs
        )
        inverse_prob = _code_block(
            *block_inputs,
            weights[:num_active],
            corrections[:num_active],
            centres[:num_active],
        )
        if on_step:
            on_step(order[:num_active], inverse_prob)
    inverse_order = np.argsort(order)
    return MixerState(weights[inverse_order], corrections[inverse_order])


def _code_block(
    odds: np.ndarray,
    gates: np.ndarray,
    signs: np.ndarray,
    weights: np.ndarray,
    corrections: np.ndarray,
    centres: np.ndarray,
) -> np.ndarray:
    """Compute each bit's inverse probability for one block per lane, then update ``weights`` and ``corrections`` in place."""
    odds = odds.astype(np.float32)
    signs = signs.astype(np.float32)
    gate_mask = (gates == _GATE_INDICES).astype(np.float32)
    gate_logits = (weights / ODDS_STEPS) @ odds
    logits = np.einsum("lhgb,lgb->lhb", gate_logits, gate_mask[:, 0])
    logits.clip(-ODDS_LIMIT, ODDS_LIMIT, out=logits)
    # Two vectorised casts are faster than a single non-vectorised one.
    cells = (np.rint(logits) + centres).astype(np.int32).astype(np.intp)
    logits += corrections.take(cells, mode="wrap")

    error_odds = np.exp(np.multiply(logits, signs, out=logits), out=logits)
    inverse_prob = error_odds + 1
    errors = np.multiply(signs, error_odds / inverse_prob, out=signs)

    gradient = np.vecdot(
        np.multiply(errors[:, :, None], gate_mask, out=gate_logits)[:, :, :, None],
        odds[:, :, None],
    )
    weights -= np.minimum(
        np.maximum(WEIGHT_RATE / ODDS_STEPS * gradient, -LARGEST_STEP), LARGEST_STEP
    )
    np.subtract.at(corrections.reshape(-1), cells.ravel(), MAP_RATE * errors.ravel())
    return inverse_prob


def _compute_slots(
    data: np.ndarray, table_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (table offset, slot indices) for each predictor, first for all high nibbles and then for all low nibbles.

    Indices are relative to the table offset. The array is reused, so it is only valid until the next iteration.
    """
    high = (data >> 4).astype(np.uint32)
    low = (data & 15).astype(np.uint32)
    high_hashes = _mix_hash(high + 1)
    buffer = np.empty_like(high)
    slots = np.empty(len(data), np.intp)
    table_offset = 0
    for context, shift in zip(_hash_contexts(data), TABLE_SIZE_SHIFTS):
        for nibbles in (high, low):
            hashes = (
                context if nibbles is high else np.add(context, high_hashes, out=buffer)
            )
            np.right_shift(hashes, 32 - table_bits + shift, out=buffer)
            buffer <<= 4
            slots[:] = np.bitwise_or(buffer, nibbles, out=buffer)
            yield table_offset, slots
        table_offset += 16 << table_bits - shift


def _hash_contexts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each predictor, a 32-bit hash of the context preceding each byte."""
    max_order = max(CONTEXT_ORDERS)
    padded = np.concatenate([np.full(max_order, ord(" "), np.uint32), data])
    context = np.ones(len(data), np.uint32)
    for order in range(1, max_order + 1):
        context = _mix_hash(context + padded[max_order - order : -order])
        if order in CONTEXT_ORDERS:
            yield context
    previous_bytes = padded[max_order - 1 : -1]
    word_starts = np.flatnonzero(previous_bytes == ord(" "))
    word_lengths = np.diff(word_starts, append=len(data))
    offsets_in_word = np.arange(len(data), dtype=np.uint32) - np.repeat(
        word_starts.astype(np.uint32), word_lengths
    )
    prefix_sums = np.cumsum(
        _mix_hash(offsets_in_word << 8 | previous_bytes), dtype=np.uint32
    )
    yield prefix_sums - np.repeat(prefix_sums[word_starts], word_lengths)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> 15
    values *= _HASH_MULTIPLIER
    return values
