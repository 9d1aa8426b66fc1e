import itertools

import numpy as np
import pyarrow as pa
import pytest

from stockstrata.llm import hyperminhash
from stockstrata.llm.arrays import RaggedArray, lengths_to_offsets
from stockstrata.llm.near_dedup import group_near_duplicates
from stockstrata.llm.queries import near_duplicates
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    with_edge_cases,
    generate_text,
    find_connected_components,
    read_dataset_rows,
)


def brute_force(docs, shingle_size):
    shingle_sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if a
        and 4 * len(b) <= 5 * len(a)
        and 4 * len(a) <= 5 * len(b)
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(
            shingle_sets, edges
        ).items()
    }


def build_sketches(hashes):
    return hyperminhash.compute_registers(
        RaggedArray(
            np.sort(hashes).ravel(), lengths_to_offsets([hashes.shape[1]] * len(hashes))
        )
    )


def test_matches_brute_force_on_sample_dataset(spark, data_root):
    expected = brute_force(
        read_dataset_rows(data_root / "sf0.01", "documents", "doc_id", "text"), 2
    )
    assert collect_by_id(near_duplicates(spark, str(data_root / "sf0.01"))) == expected


@pytest.mark.parametrize("size", [2, 5])
def test_large_clusters_chains_and_near_misses_across_tiles(spark, as_at_scale, size):
    base_text = generate_text("original", 150)
    other_text = generate_text("other", 150)
    texts = [base_text] * 30 + [
        replace_words(base_text, i, 1 + i % (30 // size)) for i in range(200)
    ]
    texts += [replace_words(other_text, i, 1 + i % (16 // size)) for i in range(80)]
    texts += itertools.accumulate(
        range(40),
        lambda text, i: replace_words(text, i, 2),
        initial=generate_text("chain", 120),
    )
    docs = list(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))
    assert collect_by_id(
        group_near_duplicates(make_documents(spark, docs), size, tile_shingles=8000)
    ) == brute_force(docs, size)


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, "a b c d e"), (2, "A\tb c d e f"), (3, "p q r s"), (4, "p q r s t")]
    assert collect_by_id(
        group_near_duplicates(make_documents(spark, docs), 2), "component_id"
    ) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_handles_edge_cases(spark):
    long_text = generate_text("long", 200_000)
    docs = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One"),
        (-(2**63), " one "),
        (7, "É"),
        (8, "é"),
    ]
    docs += [
        (9, "a\0"),
        (10, "a"),
        (11, long_text),
        (2**63 - 1, replace_words(long_text, 1, 500)),
        (13, "x" * 100_000),
    ]
    assert collect_by_id(
        group_near_duplicates(with_edge_cases(make_documents(spark, docs)))
    ) == brute_force(docs, 5)


def test_empty_table(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("union", [10, 100, 1000, 10_000])
def test_similarity_estimates_and_band_collisions_at_threshold(union):
    hashes = np.random.default_rng(union).integers(
        2**64, size=(300, union), dtype=np.uint64
    )
    size = union * 9 // 10
    left = build_sketches(hashes[:, :size])
    right = build_sketches(hashes[:, -size:])
    estimates = hyperminhash.estimate_similarity(left, size, right, size)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() >= hyperminhash.least_estimate(0.8, 1e-5)
    band_matches = hyperminhash.band_keys(left, 6) == hyperminhash.band_keys(right, 6)
    assert (
        band_matches.mean() == pytest.approx(0.8**6, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        np.random.default_rng(1).integers(2**64, size=(300, 3000), dtype=np.uint64)
    )
    collisions = (
        (registers[:150, None] == registers[150:]) & (registers[150:] > 0)
    ).sum(axis=2)
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(3000, 3000), rel=0.1
    )


def test_tokens_do_not_cross_document_boundaries():
    shingle_sets = hyperminhash.shingle_sets(
        pa.array(["skipped", "ab", "cd", None, "ab", "abcd"]).slice(1), 1
    )
    assert (
        shingle_sets.lengths.tolist() == [1, 1, 0, 1, 1]
        and len(set(shingle_sets.values)) == 3
    )
