"""Near-duplicate text detection using SimHash fingerprints and pivot filtering.

Each distinct fingerprint gets a vector of Hamming distances to reference fingerprints, the pivots. By the
triangle inequality, the largest coordinate difference between two vectors is a lower bound on the distance between
their fingerprints. Pairs are pruned by this bound, and only the remaining candidates are verified exactly.

The distances also provide blocking keys, which avoid an all-pairs comparison. Pivots come in families whose members
differ only within one band of bits. Fingerprints that agree on a band have the same offsets between their
distances to its family, and a pair can differ in at most as many bands as it has differing bits. Rows are therefore
grouped into cells of equal offsets, one cell per combination of matching bands, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import (
    to_list_array,
    split_text,
    iter_utf8_bytes,
    splitmix64,
    rebatch_by_key,
)
from raillake.llm.tiles import label_components, partition_into_tiles
from raillake.operators.graph import find_component_roots
from raillake.operators.joins import lookup
from raillake.runtime import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42
PIVOTS_PER_FAMILY = 10
# Bands are added until the expected number of unrelated fingerprints per cell is at most this.
EXPECTED_RANDOM_MEMBERS = 4


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace and ASCII-lowercased. A bit is set if it is set in the XXH64 of more than
    half the shingles, including duplicates. A text with fewer than ``shingle_words`` words is a single shingle.
    Null texts and texts with no words hash to 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return simhash(text)


@dataclass(frozen=True)
class PivotTable:
    """Pivot fingerprints, one row per family, and the maximum Hamming distance at which fingerprints match."""

    pivots: np.ndarray
    max_distance: int

    @classmethod
    def sized_for(cls, num_fingerprints: int, max_distance: int) -> PivotTable:
        """Build a table with enough pivot families to keep cells small. The count affects cost, never the matches."""
        for num_families in range(max_distance + 2, 2 * max_distance + 3):
            key_bits = FINGERPRINT_BITS * (num_families - max_distance) / num_families
            if (
                num_fingerprints <= EXPECTED_RANDOM_MEMBERS * 2**key_bits
                or key_bits >= FINGERPRINT_BITS / 2
            ):
                break
        band_masks = np.array(
            [
                sum(1 << bit for bit in range(band, FINGERPRINT_BITS, num_families))
                for band in range(num_families)
            ],
            np.uint64,
        )
        random_bits = splitmix64(
            np.arange(num_families * (PIVOTS_PER_FAMILY + 1))
        ).reshape(num_families, -1)
        return cls(
            random_bits[:, :1] ^ (random_bits[:, 1:] & band_masks[:, None]),
            max_distance,
        )

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint to every pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.pivots.ravel()
        ).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the cell ids (blocking keys) of each fingerprint. Matching fingerprints share at least one."""
        distances = self.distances(fingerprints).reshape(-1, *self.pivots.shape)
        pivot_salts = np.arange(self.pivots.size).reshape(self.pivots.shape) << 8
        band_hashes = splitmix64(pivot_salts + (distances - distances[:, :, :1])).sum(
            axis=2
        )
        band_combinations = list(
            combinations(range(len(self.pivots)), len(self.pivots) - self.max_distance)
        )
        return band_hashes[:, band_combinations].sum(axis=2).view(np.int64)

    def survivors(
        self, fingerprints: np.ndarray, tiles: np.ndarray, sides: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs that share a tile and pass the pivot filter, as index arrays of shape (2, n)."""
        distances = self.distances(fingerprints)
        order = np.lexsort((distances[:, 0], tiles))
        distances = distances[order]
        tiles = tiles[order]
        sides = sides[order]
        # Rows are sorted by distance to the first pivot, so each scans ahead only until that gap exceeds max_distance.
        active, offset = np.arange(len(order)), 1
        while len(active := active[active + offset < len(order)]):
            in_range = (
                distances[active + offset, 0] - distances[active, 0]
                <= self.max_distance
            )
            active = active[in_range & (tiles[active + offset] == tiles[active])]
            left = active[sides[active] * sides[active + offset] <= 0]
            left = left[
                np.abs(distances[left] - distances[left + offset]).max(axis=1)
                <= self.max_distance
            ]
            yield order[np.array([left, left + offset])]
            offset += 1

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs in batches sorted by tile, and yield only the edges needed to preserve connectivity."""
        for batch in rebatch_by_key(batches, "tile"):
            bits, tiles, sides, nodes = (
                batch[name].to_numpy() for name in ("bits", "tile", "side", "node")
            )
            verified_pairs = [np.zeros((2, 0), np.int64)]
            for pairs in self.survivors(bits, tiles, sides):
                hamming_distances = np.bitwise_count(
                    (bits[pairs[0]] ^ bits[pairs[1]]).view(np.uint64)
                )
                verified_pairs.append(pairs[:, hamming_distances <= self.max_distance])
            roots = find_component_roots(np.hstack(verified_pairs))
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"src": nodes[non_roots], "dst": nodes[roots[non_roots]]}
            )


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, part_rows: int = 512
) -> DataFrame:
    """Add ``component_id``, the lowest id in the connected component, to materialised rows of ``doc_id`` and ``bits``.

    Fingerprints are deduplicated before matching. Cells with more than ``part_rows`` of them are split across tasks.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8 bits.")
    nodes_df = stage(
        fingerprints_df.groupBy("bits").agg(F.min("doc_id").alias("node")).dropna(),
        "distinct-fingerprints",
    )
    pivot_table = PivotTable.sized_for(nodes_df.count(), max_distance)

    @F.arrow_udf("array<bigint>")
    def assign_cells(bits: pa.Array) -> pa.Array:
        cell_ids = pivot_table.cells(bits.to_numpy())
        return to_list_array(
            np.arange(cell_ids.size) // cell_ids.shape[1], cell_ids.ravel(), len(bits)
        )

    tiled_df = partition_into_tiles(
        nodes_df.withColumn("cells", assign_cells.asNondeterministic()("bits")),
        ["node", "bits"],
        part_rows,
    )
    edges_df = stage(
        tiled_df.mapInArrow(pivot_table.link, "src bigint, dst bigint"),
        "fingerprint-links",
    )
    clusters_df = nodes_df.join(label_components(edges_df), "node", "left")
    return lookup(
        fingerprints_df,
        clusters_df.selectExpr("bits", "coalesce(component, node) as component_id"),
        ["bits"],
    )


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``documents``.

    Fingerprints match when they differ in at most ``max_distance`` bits, and ``component_id`` is the lowest id in
    the connected component. Null and empty texts have fingerprint 0 and match like any other. Duplicate rows are
    preserved. A row with a null id adds no edges and takes the component of an identical fingerprint, or null if
    there is none. Other columns are ignored.
    """
    fingerprints_df = stage(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("bits")),
        "fingerprints",
    )
    clusters_df = cluster_fingerprints(fingerprints_df, max_distance)
    return clusters_df.selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) as fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the document with the lowest id in each :func:`cluster_by_simhash` cluster, unmodified.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    by_id = cluster_by_simhash(documents, shingle_words, max_distance).groupBy("doc_id")
    id_stats_df = by_id.agg(
        F.expr("bool_or(doc_id = component_id) as stays"), F.count("*").alias("rows")
    )
    affected_df = stage(
        id_stats_df.filter("not stays or rows > 1").drop("rows"), "near-duplicates"
    )
    duplicate_id_df = documents.join(affected_df.filter("stays"), "doc_id", "left_semi")
    deduped_df = (
        duplicate_id_df.groupBy("doc_id")
        .agg(F.expr("min_by(struct(*), coalesce(text, '')) as kept"))
        .select("kept.*")
    )
    return documents.join(
        affected_df, documents["doc_id"] == affected_df["doc_id"], "left_anti"
    ).unionByName(deduped_df)


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for segment in split_text(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + segment.lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), signed=True
        )
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)
