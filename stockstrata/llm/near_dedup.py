"""Cluster near-duplicate documents using HyperMinHash.

1. Compute a sketch of every text in a single scan.
2. Assign documents to buckets by LSH banding of the compressed registers. Only documents that share a bucket become
   candidates, and only their texts are shuffled.
3. Filter the pairs in each bucket by the collision-corrected estimate, then verify them on their full shingle sets:
   first each document against its cluster leader, then the remaining pairs in tiles, as described in ``clans``.
4. Compute connected components from the resulting edges, of which there is at most one per document and tile.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstrata.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_ragged_bytes,
    iter_blocks,
    to_ragged_array,
    lengths_to_offsets,
    concat_ranges,
)
from stockstrata.llm.clans import (
    compare_in_tiles,
    select_cluster_leaders,
    find_shared_buckets,
    min_id_components,
)
from stockstrata.llm.corpus import stored, select_texts
from stockstrata.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_similarity,
    least_estimate,
    compute_registers,
    registers_per_band,
    shingle_sets,
)
from stockstrata.operators.joins import lookup_join, filter_by_key_bitmap

# Approximate number of shingles plus registers on each side of a tile.
SHINGLES_PER_TILE = 2**19


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_chance: float = 1e-5,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Cluster ``docs (doc_id, text)`` and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``similarity``; see
    ``shingle_sets``. ``component_id`` is the smallest ID in the connected component, and that document is marked
    ``kept``. Pairs below the threshold never match. For a pair exactly at the threshold, banding and the similarity
    estimate each have a false negative rate of about ``miss_chance``; the rate is much lower for more similar pairs.

    Null texts and texts without words have no shingles and never match.
    """
    if not (shingle_words >= 1 and 0 < similarity <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "shingle_words must be at least 1, similarity in (0, 1] and miss_chance in (0, 1)"
        )
    matcher = _Matcher(
        shingle_words,
        Fraction(similarity).limit_denominator(10**6),
        registers_per_band(similarity, miss_chance),
        least_estimate(similarity, miss_chance),
    )
    texts = select_texts(docs).withColumnRenamed("doc_id", "id")
    sketches = stored(
        texts.mapInArrow(
            matcher.sketch,
            "id bigint, n_shingles bigint, registers binary, bands array<bigint>",
        )
    )
    components = min_id_components(
        _find_similarity_edges(texts, sketches, matcher, tile_shingles)
    )
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
        "(id > component_id) IS NOT TRUE AS kept",
    )


def _find_similarity_edges(
    texts: DataFrame, sketches: DataFrame, matcher: "_Matcher", tile_shingles: int
) -> DataFrame:
    """Return edges that yield the same connected components as the full set of matching pairs."""
    shared_buckets = find_shared_buckets(
        sketches.selectExpr("id", "explode(bands) AS bucket")
    )
    assignments = select_cluster_leaders(shared_buckets)
    sketches, texts = (
        filter_by_key_bitmap(df, assignments, ["id"]) for df in (sketches, texts)
    )
    candidates = stored(assignments.join(sketches, "id").join(texts, "id"))
    leaders = candidates.selectExpr(
        "id AS leader", "registers AS leader_registers", "text AS leader_text"
    )
    leader_comparisons = stored(
        lookup_join(
            candidates.drop("bands"),
            filter_by_key_bitmap(leaders, assignments, ["leader"]),
            ["leader"],
        ).mapInArrow(
            matcher.compare_with_leaders,
            "id bigint, rank bigint, leader bigint, is_linked boolean",
        )
    )
    cluster_members = leader_comparisons.selectExpr(
        "id", "struct(rank, leader, NOT is_linked AS is_loose) AS clan"
    )
    bucket_members = stored(
        shared_buckets.select("id", "bucket").join(cluster_members, "id")
    )
    bucket_clusters = stored(
        bucket_members.selectExpr("bucket", "clan AS other").distinct()
    )
    max_cluster_per_bucket = bucket_clusters.groupBy("bucket").agg(
        F.max("other").alias("other")
    )
    tile_edges = compare_in_tiles(
        hosts=lookup_join(bucket_members, max_cluster_per_bucket, ["bucket"]).filter(
            "clan < other"
        ),
        guests=bucket_members.join(bucket_clusters, "bucket")
        .filter("other < clan")
        .selectExpr("id", "other AS clan"),
        peers=cluster_members.filter("clan.is_loose"),
        items=candidates.selectExpr(
            "id", f"n_shingles + {BUCKETS} AS weight", "registers", "bands", "text"
        ),
        side_weight=tile_shingles,
        compare=matcher.compare_tile,
        schema="id bigint, root bigint",
    )
    return (
        leader_comparisons.filter("is_linked").select("id", "leader").union(tile_edges)
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for sketching and comparing texts."""

    shingle_words: int
    similarity: Fraction
    registers_per_band: int
    least_estimate: float

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingles = shingle_sets(block["text"], self.shingle_words)
            registers = compute_registers(shingles)
            has_shingles = shingles.lengths > 0
            bands = band_keys(registers[has_shingles], self.registers_per_band)
            yield pa.record_batch(
                {
                    "id": block["id"],
                    "n_shingles": shingles.lengths,
                    "registers": to_binary_array(
                        registers, np.full(len(block), 2 * BUCKETS)
                    ),
                    "bands": RaggedArray(
                        bands.ravel(), lengths_to_offsets(has_shingles * bands.shape[1])
                    ).to_arrow(),
                }
            )

    def compare_with_leaders(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            _, first_rows, leader_idx = np.unique(
                block["leader"], return_index=True, return_inverse=True
            )
            shingles = shingle_sets(block["text"], self.shingle_words)
            leader_shingles = shingle_sets(
                block["leader_text"].take(first_rows), self.shingle_words
            )
            sizes = shingles.lengths
            leader_sizes = leader_shingles.lengths[leader_idx]
            estimates = estimate_similarity(
                _decode_registers(block["registers"]),
                sizes,
                _decode_registers(block["leader_registers"]),
                leader_sizes,
            )
            overlaps = np.zeros(len(block), np.int64)
            for row in np.flatnonzero(estimates >= self.least_estimate):
                overlaps[row] = np.intersect1d(
                    shingles.at(row),
                    leader_shingles.at(leader_idx[row]),
                    assume_unique=True,
                ).size
            is_linked = self._is_similar(overlaps, sizes + leader_sizes)
            yield block.select(["id", "rank", "leader"]).append_column(
                "is_linked", pa.array(is_linked)
            )

    def compare_tile(self, tile: pa.Table, split: int) -> pa.Table:
        """Return a spanning forest of the tile's similarity graph, skipping pairs that are already connected."""
        ids, n_rows = tile["id"].to_numpy(), len(tile)
        registers = _decode_registers(tile["registers"].combine_chunks())
        bands = to_ragged_array(tile["bands"]).values.reshape(n_rows, -1)
        shingles = shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
        vocabulary, codes = np.unique(shingles.values, return_inverse=True)
        shingles, sizes = RaggedArray(codes, shingles.offsets), shingles.lengths
        last_seen_row = np.full(len(vocabulary), -1, np.int32)
        root = np.arange(n_rows)
        smaller_side, larger_side = sorted(
            [range(split), range(split, n_rows)], key=len
        )
        for row in smaller_side or larger_side:
            start, end = (larger_side.start, larger_side.stop) if split else (0, row)
            is_candidate = (root[start:end] != root[row]) & (
                bands[start:end] == bands[row]
            ).any(axis=1)
            candidates = start + np.flatnonzero(is_candidate)
            estimates = estimate_similarity(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= self.least_estimate]
            if candidates.size:
                last_seen_row[shingles.at(row)] = row
                is_shared = (
                    last_seen_row[
                        codes[
                            concat_ranges(
                                shingles.offsets[candidates], sizes[candidates]
                            )
                        ]
                    ]
                    == row
                )
                overlaps = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                matches = candidates[
                    self._is_similar(overlaps, sizes[row] + sizes[candidates])
                ]
                root[np.isin(root, root[matches])] = root[row]
        is_linked = root != np.arange(n_rows)
        return pa.table({"id": ids[is_linked], "root": ids[root[is_linked]]})

    def _is_similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlaps * self.similarity.denominator
            >= (size_sums - overlaps) * self.similarity.numerator
        )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return (
        to_ragged_bytes(column)
        .values[: len(column) * 2 * BUCKETS]
        .view(np.uint16)
        .reshape(-1, BUCKETS)
    )
