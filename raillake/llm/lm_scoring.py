"""Language-model scoring with online logistic context mixing.

Spark aggregates the bit predictors' counts and averages the mixer's initial state over the whole training corpus.
Each text is then encoded independently: the mixer starts from the same state and updates online within the text, so
a score depends neither on the partitioning nor on the other texts scored. Texts are encoded as token sequences:
each word, ASCII-lowercased and followed by one space, and then an end marker.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import (
    ROW_BYTES,
    WHITESPACE,
    iter_utf8_bytes,
    iter_segment_batches,
)
from raillake.llm.mixer import (
    Blocks,
    Predictors,
    MixerState,
    adapt,
    code,
    count,
    assign_gates,
    odds_and_totals,
    slot_count,
)
from raillake.llm.unigrams import UnigramModel, fit_unigrams

END_MARKER = b"\n"
# Batches of this size fit in the CPU cache. Longer texts are encoded in segments, carrying the mixer state forward.
BATCH_BYTES = 1 << 17
# The initial state is averaged over lanes, each trained on about this much text. A task runs a group in lockstep.
LANE_BYTES, LANES_PER_GROUP = 1 << 19, 16
# Target input size per counting task, since each task shuffles whole tables no matter how little it reads.
COUNTED_BYTES = 256 << 20
# Counts are shuffled in pages of this many slots, each using the smallest integer type that fits its counts.
PAGE_SLOTS = 1024
# Number of pages converted to predictors and compressed at a time.
PAGES_PER_PART = 256
# Tables start at 32 MB and double whenever the corpus has this many tokens per bucket of the largest table.
MIN_TABLE_BITS, TOKENS_PER_BUCKET = 18, 256
# Tables also grow with the vocabulary: a word adds about 2.5 new prefixes, and each prefix takes two buckets.
BUCKETS_PER_WORD = 5
_NORMALISATION_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE)).lower()

Pages = dict[int, np.ndarray]


@dataclass(frozen=True)
class MixingModel:
    """Broadcast predictors, whose size depends only on ``table_bits``, and the initial mixer state for every text."""

    predictors: Broadcast
    start: MixerState

    def measure(self, text: Column | str) -> Column:
        """Return a struct of the full text's code length in ``bits`` and the ``bytes`` encoded (at least 1)."""

        @F.arrow_udf("struct<bits: double, bytes: bigint>")
        def code_length(texts: pa.Array) -> pa.Array:
            predictors = Predictors(*self.predictors.value)
            bits = np.zeros(len(texts))
            byte_counts = np.zeros(len(texts), np.int64)
            # Sort by length so that the lanes in a batch finish at about the same time.
            order = np.argsort(pc.binary_length(texts).fill_null(0).to_numpy())
            binary_texts = texts.cast(pa.large_binary())
            streams = _token_streams(binary_texts[row].as_py() or b"" for row in order)
            for rows, segments, segment_bits in _score_segments(
                streams, predictors, self.start
            ):
                np.add.at(bits, order[rows], segment_bits)
                np.add.at(
                    byte_counts, order[rows], [len(segment) for segment in segments]
                )
            return pa.StructArray.from_arrays([bits, byte_counts], ["bits", "bytes"])

        return code_length(text)


def fit_models(
    documents: DataFrame, max_table_bits: int = 20
) -> tuple[MixingModel, UnigramModel]:
    """Fit both models for :func:`score_texts` on every ``text``, sizing the tables by token count and vocabulary.

    Every task holds the tables in memory, so ``max_table_bits`` caps their size: 20 is 127 MB, and each extra
    bit doubles that. Above the cap all text is still counted, but hash collisions increase.
    """
    unigram_model = fit_unigrams(documents)
    bits_for_tokens = (unigram_model.tokens // TOKENS_PER_BUCKET).bit_length() - 1
    bits_for_vocab = (unigram_model.distinct * BUCKETS_PER_WORD).bit_length()
    return (
        fit_mixing_model(
            documents,
            min(max(bits_for_tokens, bits_for_vocab, MIN_TABLE_BITS), max_table_bits),
        ),
        unigram_model,
    )


def fit_mixing_model(
    documents: DataFrame, table_bits: int = MIN_TABLE_BITS
) -> MixingModel:
    """Fit a mixing model by counting the contexts of every ``text`` in tables of up to ``2 ** table_bits`` buckets.

    The mixer's initial state is learned by encoding every distinct text once. Texts are split into two folds by
    hash, and each fold is encoded with the other's counts, since its own would make the mixer overweight long
    contexts. Null texts are treated as empty. With no documents, every bit starts at probability 0.5.
    """
    if not 12 <= table_bits <= 24:
        raise ValueError("table_bits must be from 12 to 24.")

    def broadcast_predictors(counts: Sequence[Pages]) -> Broadcast:
        return documents.sparkSession.sparkContext.broadcast(
            _CompressedPredictors.of(counts, table_bits)
        )

    texts_df = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    in_first_fold = F.xxhash64("text") < 0
    fold_sizes = dict(
        texts_df.groupBy(in_first_fold)
        .agg(F.sum(F.octet_length("text") + ROW_BYTES))
        .collect()
    )
    counts, state_sums = [], []
    for fold in (False, True):
        counts.append(
            _count_contexts(
                texts_df.filter(in_first_fold != fold),
                fold_sizes.get(not fold, 0),
                table_bits,
            )
        )
        out_of_fold_predictors = broadcast_predictors(counts[-1:])
        if fold in fold_sizes:
            state_sums.append(
                _compute_weighted_state_sums(
                    texts_df.filter(in_first_fold == fold),
                    fold_sizes[fold],
                    out_of_fold_predictors,
                )
            )
        out_of_fold_predictors.destroy()
    return MixingModel(
        broadcast_predictors(counts),
        _mean_state(sum(state_sums)) if state_sums else MixerState.untrained(),
    )


def score_texts(
    documents: DataFrame, model: MixingModel, unigram_model: UnigramModel
) -> DataFrame:
    """Score the full ``text`` of every row with the mixing model and a unigram baseline.

    Returns ``doc_id``, the columns of :meth:`UnigramModel.complete`, the mixing model's log10 probability ``score``
    and its ``bits_per_byte``. A null or empty text is scored as just the end marker. Duplicate rows and rows with
    a null id are preserved. Other columns are ignored.
    """
    measured_df = documents.select(
        "doc_id",
        model.measure("text").alias("code"),
        unigram_model.tally("text").alias("tally"),
    )
    metrics = {
        "score": -math.log10(2) * F.col("code.bits"),
        "bits_per_byte": F.col("code.bits") / F.col("code.bytes"),
    }
    return unigram_model.complete(measured_df).withColumns(metrics).drop("code")


@dataclass(frozen=True)
class _CompressedPredictors:
    """Predictors compressed for broadcast, since every executor keeps a copy on disk. Unpickles as a plain tuple."""

    odds: list[bytes]
    gates: np.ndarray
    table_bits: int

    @classmethod
    def of(cls, counts: Sequence[Pages], table_bits: int) -> _CompressedPredictors:
        """Build predictors from the summed counts, part by part so that only tasks hold the full-size tables."""
        odds = []
        totals = []
        page_ids = range(slot_count(table_bits) // PAGE_SLOTS)
        for offset in page_ids[::PAGES_PER_PART]:
            part_page_ids = page_ids[offset : offset + PAGES_PER_PART]
            sums = np.zeros((len(part_page_ids), PAGE_SLOTS), np.float32)
            for fold_counts in counts:
                for page, page_id in zip(sums, part_page_ids):
                    page += np.float32(fold_counts.get(page_id, 0))
            part_odds, part_totals = odds_and_totals(sums)
            odds.append(pa.compress(part_odds.view(np.uint8), "zstd").to_pybytes())
            totals.append(part_totals)
        return cls(odds, assign_gates(np.concatenate(totals), table_bits), table_bits)

    def __reduce__(self) -> tuple:
        return _decompress_predictors, (self.odds, self.gates, self.table_bits)


def _decompress_predictors(
    parts: list[bytes], gates: np.ndarray, table_bits: int
) -> tuple:
    odds = np.empty(slot_count(table_bits), np.int32)
    part_slots = PAGES_PER_PART * PAGE_SLOTS
    for target, part in zip(
        np.split(odds, range(part_slots, len(odds), part_slots)), parts
    ):
        target[:] = np.frombuffer(pa.decompress(part, target.nbytes, "zstd"), np.int32)
    return odds, gates, table_bits


def _token_streams(texts: Iterable[bytes]) -> Iterator[bytes]:
    for text in texts:
        normalised = text.translate(_NORMALISATION_TABLE) + b" "
        while len(collapsed := normalised.replace(b"  ", b" ")) < len(normalised):
            normalised = collapsed
        yield normalised.lstrip() + END_MARKER


def _iter_block_batches(texts: pa.Array) -> Iterator[Blocks]:
    return (
        Blocks.of(segments)
        for _, segments in iter_segment_batches(
            _token_streams(iter_utf8_bytes(texts)), BATCH_BYTES
        )
    )


def _score_segments(
    streams: Iterable[bytes], predictors: Predictors, start: MixerState
) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Yield (text indices, segments, bits per segment) for each batch, carrying state across a text's segments."""
    last_row, last_state = -1, start
    for rows, segments in iter_segment_batches(streams, BATCH_BYTES):
        # Two segments of the same text cannot be encoded in parallel.
        for begin, end in pairwise(
            [0, *(np.flatnonzero(np.diff(rows) == 0) + 1), len(rows)]
        ):
            blocks = Blocks.of(segments[begin:end])
            states = start.repeated(end - begin)
            if rows[begin] == last_row:
                states.weights[0], states.corrections[0] = (
                    last_state.weights[-1],
                    last_state.corrections[-1],
                )
            bits, last_state = code(blocks, blocks.per_text, predictors, states)
            last_row = rows[end - 1]
            yield rows[begin:end], segments[begin:end], bits


def _count_contexts(texts_df: DataFrame, size: int, table_bits: int) -> Pages:
    """Count contexts per partition, sum the pages across the cluster and collect only the totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slot_count(table_bits), np.uint32)
        for batch in batches:
            for blocks in _iter_block_batches(batch["text"]):
                count(blocks, counts, table_bits)
            if counts.max() >= 1 << 30:
                yield from _serialise_pages(enumerate(counts.reshape(-1, PAGE_SLOTS)))
                counts[:] = 0
        yield from _serialise_pages(enumerate(counts.reshape(-1, PAGE_SLOTS)))

    def sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(PAGE_SLOTS, np.uint64))
        for page_id, page in _deserialise_pages(batches):
            sums[page_id] += page
        yield from _serialise_pages(sums.items())

    schema = "page bigint, counts binary"
    num_partitions = max(
        math.ceil(size / COUNTED_BYTES),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    sums_df = (
        texts_df.coalesce(num_partitions)
        .mapInArrow(count_partition, schema)
        .repartition("page")
        .mapInArrow(sum_pages, schema)
    )
    return dict(_deserialise_pages(sums_df.toArrow().to_batches()))


def _serialise_pages(
    pages: Iterable[tuple[int, np.ndarray]], batch_size: int = 512
) -> Iterator[pa.RecordBatch]:
    nonzero_pages = [(page_id, page) for page_id, page in pages if page.any()]
    for start in range(0, len(nonzero_pages), batch_size):
        page_ids, batch_pages = zip(*nonzero_pages[start : start + batch_size])
        packed = [
            page.astype(np.min_scalar_type(page.max())).tobytes()
            for page in batch_pages
        ]
        yield pa.record_batch({"page": page_ids, "counts": packed})


def _deserialise_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for page_id, page in zip(
            batch["page"].to_pylist(), (packed.as_py() for packed in batch["counts"])
        ):
            yield page_id, np.frombuffer(page, f"u{len(page) // PAGE_SLOTS}")


def _compute_weighted_state_sums(
    texts_df: DataFrame, size: int, out_of_fold_predictors: Broadcast
) -> np.ndarray:
    """Return the total bytes of the distinct texts, followed by the byte-weighted sum of the lanes' final states.

    Texts are grouped by hash and sorted by hash within each group, so the result is independent of partitioning.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A heavily duplicated text is then shuffled to its group only once per batch.
        return (pa.record_batch({"text": batch["text"].unique()}) for batch in batches)

    def train_group(group: pa.Table) -> pa.Table:
        distinct_texts = group.sort_by("draw")["text"].unique()
        num_lanes = min(
            math.ceil(
                (pc.sum(pc.binary_length(distinct_texts)).as_py() + 1) / LANE_BYTES
            ),
            LANES_PER_GROUP,
        )
        predictors = Predictors(*out_of_fold_predictors.value)
        states = MixerState.untrained().repeated(num_lanes)
        lane_bytes = np.zeros(num_lanes)
        for blocks in _iter_block_batches(distinct_texts):
            least_loaded = np.argsort(lane_bytes, kind="stable")[: len(blocks.real)]
            boundaries = (
                np.arange(len(least_loaded) + 1) * len(blocks.real) // len(least_loaded)
            )
            updated_states = adapt(
                blocks,
                np.diff(boundaries),
                predictors,
                MixerState(*(field[least_loaded] for field in states)),
            )
            states.weights[least_loaded], states.corrections[least_loaded] = (
                updated_states
            )
            lane_bytes[least_loaded] += np.add.reduceat(
                blocks.real.sum(axis=1), boundaries[:-1]
            )
        sums = lane_bytes @ np.hstack(
            [
                np.ones((num_lanes, 1)),
                *(field.reshape(num_lanes, -1) for field in states),
            ]
        )
        return pa.table({"place": np.arange(len(sums)), "total": sums})

    hashed_df = texts_df.mapInArrow(deduplicate_batches, "text string").withColumn(
        "draw", F.xxhash64("text")
    )
    num_groups = math.ceil(size / (LANE_BYTES * LANES_PER_GROUP))
    partitioned_df = hashed_df.withColumn(
        "group", F.pmod("draw", F.lit(num_groups)).cast("int")
    ).repartitionById(num_groups, "group")
    sums_df = partitioned_df.groupBy("group").applyInArrow(
        train_group, "place bigint, total double"
    )
    return (
        sums_df.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )


def _mean_state(sums: np.ndarray) -> MixerState:
    template = MixerState.untrained()
    means = np.split((sums[1:] / sums[0]).astype(np.float32), [template.weights.size])
    return MixerState(
        *(mean.reshape(field.shape) for mean, field in zip(means, template))
    )
