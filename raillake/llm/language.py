"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random sign vector. A trigram's vector is the product of its letters' vectors,
each rotated by its position. A text's profile is the sum of its trigram vectors, and a language's prototype is
the sum of its texts' profiles. Trigrams are weighted by their log frequency in the text, so repeated
lines do not dominate. All sums are integers, so the results do not depend on partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import (
    iter_chunks,
    iter_utf8_bytes,
    iter_segment_batches,
    find_run_starts,
    runs,
    splitmix64,
)
from raillake.llm.words import code_points, code_point_mask

UNDETERMINED = "und"
NGRAM_SIZE = 3
# Trigram vectors are recomputed for each batch of texts, so batches are larger than in other modules.
BATCH_BYTES = 1 << 20
NGRAMS_PER_BATCH = 512
# Cosine similarities of unrelated profiles stay within this many standard deviations of 0.
NOISE_STDDEVS = 4
_SPACE = 32


@dataclass(frozen=True)
class Profiler:
    """Encodes texts as hyperdimensional profiles. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    seed: int = 0

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by zero-based group ID, returning one row per group."""
        return self.weighed_profiles(texts, group_ids)[:, :-1]

    def weighed_profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Like :meth:`profiles`, with each group's total trigram weight appended as the last column."""
        sums = np.zeros((group_ids.max() + 1, self.dimensions + 1))
        for rows, segments in iter_segment_batches(iter_utf8_bytes(texts), BATCH_BYTES):
            alphabet, ngrams, segment_ids, weights = _count_ngrams(segments)
            sums[:, -1] += np.bincount(group_ids[rows[segment_ids]], weights, len(sums))
            bits = self.letter_bits(alphabet)
            rotated = [
                np.packbits(np.roll(bits, shift, axis=1), axis=1)
                for shift in reversed(range(NGRAM_SIZE))
            ]
            ngram_ranks = np.cumsum(np.diff(ngrams, prepend=-1) > 0) - 1
            for start, end in runs(ngram_ranks // NGRAMS_PER_BATCH):
                batch = ngrams[start:end]
                letter_indices = np.unravel_index(
                    batch[find_run_starts(batch)], [len(alphabet)] * NGRAM_SIZE
                )
                # Signs are stored as bits, so multiplication is an XOR.
                ngram_bits = np.bitwise_xor.reduce(
                    [
                        vectors[letters]
                        for vectors, letters in zip(rotated, letter_indices)
                    ]
                )
                signs = (
                    1 - 2 * np.unpackbits(ngram_bits, axis=1).view(np.int8)
                ).astype(np.float32)
                flat_indices = (
                    group_ids[rows[segment_ids[start:end]]] * len(signs)
                    + ngram_ranks[start:end] % NGRAMS_PER_BATCH
                )
                weight_matrix = np.bincount(
                    flat_indices, weights[start:end], len(sums) * len(signs)
                ).reshape(len(sums), -1)
                sums[:, :-1] += weight_matrix.astype(np.float32) @ signs
        return sums

    def letter_bits(self, alphabet: np.ndarray) -> np.ndarray:
        """Return each code point's sign vector as bits, where a set bit means a negative sign."""
        seeds = splitmix64(alphabet + (self.seed << 21))[:, None] + np.arange(
            self.dimensions // 64, dtype=np.uint64
        )
        return np.unpackbits(splitmix64(seeds).view(np.uint8), axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model holding the languages in alphabetical order, each with a unit-length prototype.

    ``varieties`` holds each language's effective vocabulary size: the number of equally frequent trigrams
    that would give the same repetition rate.
    """

    profiler: Profiler
    languages: list[str]
    prototypes: np.ndarray
    varieties: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest language (``lang_pred``), its cosine similarity (``score``) and ``likeness``.

        Scores are clipped to [0, 1], and ties go to the first language. A text that is null or has no
        letters is ``und`` with score 0, as is every text if the model has no languages.

        Cosine similarity is low for short texts and large alphabets. ``likeness`` normalises for both: it is the
        score divided by the expected score for that length and language, or 0 if the score is below the noise floor.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double, likeness: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._closest(chunk)
                    for chunk in iter_chunks(texts, BATCH_BYTES * 7 // 8)
                ]
            )

        return predict_language(text)

    def _closest(self, texts: pa.Array) -> pa.StructArray:
        profiles_with_weights = self.profiler.weighed_profiles(
            texts, np.arange(len(texts))
        )
        profiles = profiles_with_weights[:, :-1]
        weights = np.maximum(profiles_with_weights[:, -1], 1)
        norms = np.linalg.norm(profiles, axis=1)
        similarities = profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        best_indices = np.column_stack(
            [similarities, np.where(norms > 0, -np.inf, np.inf)]
        ).argmax(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        scores = similarities.max(axis=1, initial=0).clip(0, 1)
        expected_scores = np.sqrt(
            weights / (weights + np.append(self.varieties, 0)[best_indices])
        )
        likeness = np.where(
            scores >= NOISE_STDDEVS / np.sqrt(self.profiler.dimensions),
            scores / expected_scores,
            0,
        )
        return pa.StructArray.from_arrays(
            [predictions, scores, likeness], ["lang_pred", "score", "likeness"]
        )


def fit_language_model(
    documents: DataFrame, profiler: Profiler = Profiler(), max_languages: int = 1000
) -> LanguageModel:
    """Fit one prototype per ``lang`` from the full ``text`` of all documents.

    Rows with a null language or no letters in their text are ignored, and duplicate rows count each time.
    Prototypes are sent to every task, so more than ``max_languages`` languages raises ``ValueError``.
    """

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, offset = defaultdict(int), 0
            for texts in iter_chunks(batch["text"], BATCH_BYTES * 7 // 8):
                labels = batch["lang"][offset : offset + len(texts)].dictionary_encode()
                profiles = profiler.weighed_profiles(texts, labels.indices.to_numpy())
                for lang, profile in zip(labels.dictionary.to_pylist(), profiles):
                    sums[lang] += profile.astype(np.int64)
                offset += len(texts)
            for lang, profile in sums.items():
                yield pa.record_batch({"lang": [lang], "profile": [profile]})

    partial_sums = (
        documents.select("lang", "text")
        .dropna()
        .mapInArrow(sum_profiles_by_language, "lang string, profile array<bigint>")
    )
    sums = (
        partial_sums.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    width = profiler.dimensions + 1
    sums = (
        sums.limit(max_languages * width + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(sums) > max_languages * width:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    profiles_with_weights = sums["total"].to_numpy().reshape(-1, width).astype(float)
    nonzero_rows = np.flatnonzero(profiles_with_weights[:, :-1].any(axis=1))
    prototypes = profiles_with_weights[nonzero_rows, :-1]
    weights = profiles_with_weights[nonzero_rows, -1]
    norms = np.linalg.norm(prototypes, axis=1)
    languages = sums["lang"].take(nonzero_rows * width)
    effective_vocab_sizes = profiler.dimensions * (weights / norms) ** 2
    return LanguageModel(
        profiler,
        languages.to_pylist(),
        prototypes / norms[:, None],
        effective_vocab_sizes,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing columns of those names."""
    prediction = model.identify("text")
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_likeness: float = 0.25
) -> DataFrame:
    """Return the rows whose ``text`` matches a known language, unchanged, or all rows if the model has no languages.

    The default threshold rejects texts without letters, unknown scripts, and random letters (likeness of about 0.15).
    Short texts are kept unless their score is indistinguishable from noise.
    """
    return (
        documents.filter(model.identify("text")["likeness"] >= min_likeness)
        if model.languages
        else documents
    )


def _count_ngrams(
    segments: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel arrays of trigram, segment index and weight, sorted by trigram.

    Each run of non-letters collapses to one space. A trigram is encoded as an integer whose digits index the alphabet.
    """
    codes, ends = code_points(
        [segment.decode(errors="replace").lower() for segment in segments]
    )
    is_letter = code_point_mask(codes, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[0] = keep_mask[ends[:-1]] = True
    segment_ids = np.repeat(
        np.arange(len(segments), dtype=np.int32), np.diff(ends, prepend=0)
    )[keep_mask]
    codes = np.where(is_letter, codes, _SPACE)[keep_mask].astype(np.int64)
    present = np.bincount(codes) > 0
    alphabet = np.flatnonzero(present)
    letters = (np.cumsum(present) - 1).take(codes)

    num_ngrams = max(len(letters) - NGRAM_SIZE + 1, 0)
    ngrams = letters[:num_ngrams]
    for offset in range(1, NGRAM_SIZE):
        ngrams = ngrams * len(alphabet) + letters[offset : offset + num_ngrams]
    keys = (ngrams * len(segments) + segment_ids[:num_ngrams])[
        segment_ids[:num_ngrams] == segment_ids[NGRAM_SIZE - 1 :]
    ]
    keys, counts = np.unique(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), return_counts=True
    )
    return (
        alphabet,
        *np.divmod(keys.astype(np.int64), len(segments)),
        np.frexp(counts)[1],
    )
