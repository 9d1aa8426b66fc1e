import math

import numpy as np
import pyarrow as pa

from stockstrata.llm.embedding_dedup import group_similar_vectors
from stockstrata.llm.lattice import e8_roots, nearest_e8
from tests.llm.corpora import (
    collect_by_id,
    make_df,
    with_edge_cases,
    find_connected_components,
)


def make_embeddings(spark, rows):
    return make_df(
        spark,
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}),
        rows,
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosines(rng, unit_vectors, cosines):
    """Generate randomly oriented unit vectors with the given cosine similarities to ``unit_vectors``."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def brute_force(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        i: (adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in components.items()
    }


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest, roots = nearest_e8(points), e8_roots()
    assert len(roots) == 240 and ((roots**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ roots.T <= 1 + 1e-9).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            anchors,
            7 * make_vectors_at_cosines(rng, anchors, [0.9001] * 1000 + [0.8999] * 500),
        ]
    )
    link_counts = collect_by_id(
        group_similar_vectors(make_embeddings(spark, enumerate(vectors))), "n_links"
    )
    assert all(
        link_counts[vec_id] <= n_links
        for vec_id, (n_links, _, _) in brute_force(vectors).items()
    )
    assert sum(link_counts.values()) >= 0.97 * 2000


def test_counts_links_once_for_dense_and_sparse_clusters_across_tiles(
    spark, as_at_scale
):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.standard_normal((3, 64)))
    chain = [centroids[2:]]
    for _ in range(30):
        chain.append(make_vectors_at_cosines(rng, chain[-1], 0.94))
    dense_cluster = make_vectors_at_cosines(
        rng, centroids[[0] * 250], np.linspace(0.93, 1, 250)
    )
    vectors = np.vstack(
        [
            centroids[[0] * 40],
            dense_cluster,
            make_vectors_at_cosines(rng, centroids[[1] * 120], 0.95),
            *chain,
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, rng.standard_normal((200, 64))]))
    actual = collect_by_id(
        group_similar_vectors(
            make_embeddings(spark, enumerate(vectors)), tile_vectors=40
        )
    )
    expected = brute_force(vectors)
    assert {vec_id: row[1:] for vec_id, row in actual.items()} == {
        vec_id: row[1:] for vec_id, row in expected.items()
    }
    assert all(actual[vec_id][0] <= expected[vec_id][0] for vec_id in expected)
    assert sum(row[0] for row in actual.values()) >= 0.999 * sum(
        row[0] for row in expected.values()
    )


def test_tiles_with_empty_side_do_not_double_count_links(spark):
    rng = np.random.default_rng(4)
    vectors = make_vectors_at_cosines(
        rng, l2_normalize(rng.standard_normal((1, 64)))[[0] * 40], 0.97
    )
    assert collect_by_id(
        group_similar_vectors(
            make_embeddings(spark, enumerate(vectors)), tile_vectors=1
        )
    ) == brute_force(vectors)


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-320, 1e-320]),
    ]
    rows += [(23, [-1.0, -1.0]), (24, [1.0, 1.0, 0.0]), (25, [2.0]), (26, [3.0])]
    assert collect_by_id(
        group_similar_vectors(with_edge_cases(make_embeddings(spark, rows))),
        "n_links",
        "component_id",
    ) == {
        **{vec_id: (0, vec_id) for vec_id in [*range(12), 23, 24]},
        **dict.fromkeys([20, 21, 22], (2, 20)),
        **dict.fromkeys([25, 26], (1, 25)),
    }


def test_empty_table(spark):
    assert group_similar_vectors(make_embeddings(spark, [])).collect() == []
