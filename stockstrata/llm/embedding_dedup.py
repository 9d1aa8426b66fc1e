"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing.

Each vector is hashed into the tables of a ``LatticeIndex`` and assigned to a cluster leader (see ``clans``). By the
triangle inequality, vectors within half the threshold angle of the same leader are all linked, so their links are
counted without pairwise comparison. Two clusters are a candidate pair if a vector in one occupies or probes the
cell of a vector in the other. All cosine similarities between them are then computed in tiles.

The join on cells excludes the vectors. Each cluster carries only its radius and its leader's 128 sign bits, which
are enough to prune clusters that collide by chance.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stockstrata.llm.arrays import to_ragged_array, matrix_to_list_array
from stockstrata.llm.clans import (
    compare_in_tiles,
    select_cluster_leaders,
    find_shared_buckets,
    min_id_components,
)
from stockstrata.llm.corpus import deduplicate_by_id, stored
from stockstrata.llm.lattice import LatticeIndex, random_directions
from stockstrata.operators.joins import lookup_join

# Approximate number of vectors on each side of a tile.
VECTORS_PER_TILE = 1024

_SIGN_WORDS = 2
_SIGN_BITS = 64 * _SIGN_WORDS
_SIGN_DEVIATIONS = 4
_VECTOR_BATCH_SIZE = 2048


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    index: LatticeIndex = LatticeIndex(),
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each vector in ``embeddings (vec_id, embedding)``.

    Candidate pairs from the index are linked if their double-precision cosine similarity is at least
    ``min_cosine``. The default index has 99% recall at the threshold, and higher recall for closer pairs.
    ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must be between 0 and 1")
    max_angle = math.acos(min_cosine)
    vectors = deduplicate_by_id(
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        ),
        "id",
    )
    hashed = stored(
        vectors.mapInArrow(
            partial(_hash_vectors, index, math.sqrt(2 - 2 * min_cosine)),
            "id bigint, unit array<double>, signs array<bigint>, homes array<bigint>, probed array<bigint>",
        )
    )
    members = stored(_assign_clusters(hashed, max_angle))
    clusters = stored(
        members.groupBy("clan", "signs").agg(
            count("*").alias("size"), F.max("angle").alias("radius")
        )
    )
    members = lookup_join(members.select("id", "clan"), clusters, ["clan"])
    candidate_pairs = stored(_find_candidate_cluster_pairs(members, hashed, max_angle))
    tile_links = compare_in_tiles(
        hosts=members.join(
            candidate_pairs.selectExpr("host AS clan"), "clan", "left_semi"
        ),
        guests=members.join(
            candidate_pairs.selectExpr("guest AS clan", "host"), "clan"
        ).selectExpr("id", "host AS clan"),
        peers=members.filter("NOT clan.is_tight AND size > 1"),
        items=hashed.selectExpr("id", "1 AS weight", "unit"),
        side_weight=tile_vectors,
        compare=partial(_compare_tile, min_cosine),
        schema="id bigint, root bigint, n_links bigint",
    )
    tight_cluster_links = members.filter("clan.is_tight").selectExpr(
        "id", "clan.leader AS root", "size - 1 AS n_links"
    )
    links = stored(tile_links.union(tight_cluster_links))
    return (
        vectors.select("id")
        .join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left")
        .join(min_id_components(links.select("id", "root")), "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "(id > component_id) IS NOT TRUE AS kept",
        )
    )


def _assign_clusters(hashed: DataFrame, max_angle: float) -> DataFrame:
    """Return ``(id, clan, angle, signs)``: each vector's cluster, angle to its leader, and the leader's sign bits.

    A vector that collided with its leader only by chance becomes the leader of its own cluster.
    """
    assignments = select_cluster_leaders(
        find_shared_buckets(hashed.selectExpr("id", "explode(homes) AS bucket"))
    )
    leaders = hashed.selectExpr(
        "id AS leader", "unit AS leader_unit", "signs AS leader_signs"
    )
    cosine_sql = "aggregate(zip_with(unit, leader_unit, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    # The margin sends pairs within rounding error of the threshold to the exact comparison.
    member_sql = f"struct(struct(leader, angle < {max_angle / 2 - 1e-6}D AS is_tight) AS clan, angle, leader_signs AS signs)"
    self_leader_sql = (
        "struct(struct(id AS leader, true AS is_tight) AS clan, 0D AS angle, signs)"
    )
    return (
        hashed.join(
            lookup_join(assignments.filter("id <> leader"), leaders, ["leader"]),
            "id",
            "left",
        )
        .withColumn("cosine", expr(cosine_sql))
        .withColumn("angle", expr("acos(IF(cosine > 1, 1, cosine))"))
        .selectExpr(
            "id",
            f"IF(angle <= {1.5 * max_angle}D, {member_sql}, {self_leader_sql}) AS member",
        )
        .select("id", "member.*")
    )


def _find_candidate_cluster_pairs(
    members: DataFrame, hashed: DataFrame, max_angle: float
) -> DataFrame:
    """Return ``(host, guest)`` for each pair of clusters to compare, where ``host`` is the larger cluster."""
    word_indices = range(_SIGN_WORDS)
    member_cells = members.join(hashed.select("id", "homes", "probed"), "id")
    cluster_cols = [
        "struct(size, clan) AS sized",
        "radius",
        *[f"signs[{i}] AS signs_{i}" for i in word_indices],
    ]
    query_cells = member_cells.selectExpr(
        "explode(concat(homes, probed)) AS cell", *cluster_cols
    ).distinct()
    occupied_cells = member_cells.selectExpr(
        "explode(homes) AS cell", f"struct({', '.join(cluster_cols)}) AS resident"
    ).distinct()
    # A sign bit differs with probability angle / pi. The angle between the leaders of two linked vectors is at most
    # the threshold plus both cluster radii.
    mismatch_prob = f"least(({max_angle}D + radius + resident.radius) / pi(), 1)"
    hamming_distance = " + ".join(
        f"bit_count(signs_{i} ^ resident.signs_{i})" for i in word_indices
    )
    mean_distance = f"{_SIGN_BITS} * {mismatch_prob}"
    max_distance = f"{mean_distance} + {_SIGN_DEVIATIONS} * sqrt({mean_distance} * (1 - {mismatch_prob})) + 1"
    return (
        query_cells.join(occupied_cells, "cell")
        .filter(f"sized <> resident.sized AND {hamming_distance} <= {max_distance}")
        .selectExpr(
            "greatest(sized, resident.sized).clan AS host",
            "least(sized, resident.sized).clan AS guest",
        )
        .distinct()
    )


def _hash_vectors(
    index: LatticeIndex, distance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, unit_vectors in _unit_vectors(batches):
        cell_keys, probe_keys = index.cells(unit_vectors, distance)
        hyperplanes = random_directions(
            np.random.default_rng(index.seed), unit_vectors.shape[1], _SIGN_BITS
        )
        signs = np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)
        columns = {
            "unit": unit_vectors,
            "signs": signs,
            "homes": cell_keys,
            "probed": probe_keys,
        }
        yield pa.record_batch(
            {
                "id": ids,
                **{
                    name: matrix_to_list_array(values)
                    for name, values in columns.items()
                },
            }
        )


def _unit_vectors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and L2-normalized values of valid vectors, grouped by dimension."""
    for batch in batches:
        for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
            rows = batch.slice(offset, _VECTOR_BATCH_SIZE)
            ids = rows["id"].to_numpy()
            vectors = to_ragged_array(rows["vector"])
            for length in np.setdiff1d(vectors.lengths, [0]):
                indices = np.flatnonzero(vectors.lengths == length)
                matrix = vectors.values[
                    vectors.offsets[indices, None] + np.arange(length)
                ]
                max_abs = np.abs(matrix).max(axis=1)
                is_valid = np.isfinite(max_abs) & (max_abs > 0)
                if is_valid.any():
                    scaled = matrix[is_valid] / max_abs[is_valid, None]
                    yield ids[indices[is_valid]], scaled / np.linalg.norm(
                        scaled, axis=1, keepdims=True
                    )


def _compare_tile(min_cosine: float, rows: pa.Table, split: int) -> pa.Table:
    """Return the link count and tile-local component root for each vector with links in the tile."""
    ids, n_rows = rows["id"].to_numpy(), len(rows)
    unit_vectors = to_ragged_array(rows["unit"]).values.reshape(n_rows, -1)
    is_link = unit_vectors[: split or n_rows] @ unit_vectors[split:].T >= min_cosine
    if not split:
        is_link = np.tril(is_link, -1)
    n_links = np.zeros(n_rows, np.int64)
    root = np.arange(n_rows)
    n_links[: len(is_link)] += is_link.sum(axis=1)
    n_links[split:] += is_link.sum(axis=0)
    for row in np.flatnonzero(is_link.any(axis=1)):
        root[np.isin(root, root[split:][is_link[row]])] = root[row]
    return pa.table({"id": ids, "root": ids[root], "n_links": n_links}).filter(
        n_links > 0
    )
