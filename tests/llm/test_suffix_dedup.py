import bisect
import hashlib
import random
import re

import numpy as np
import pytest

from stockstrata.llm.queries import repeated_passages
from stockstrata.llm.suffix_dedup import remove_repeated_passages
from stockstrata.llm.suffix_sort import multikey_ranks
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    with_edge_cases,
    generate_text,
    read_dataset_rows,
)


def brute_force(docs, span):
    seen, expected = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        ngrams, removal_mask = [
            data[offset : offset + span] for offset in range(len(data) - span + 1)
        ], bytearray(len(data))
        for offset, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[offset : offset + span] = b"\1" * span
        seen.update(ngrams)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            deduplicated,
        )
    return expected


@pytest.mark.parametrize("length", [8, 13, 50])
def test_multikey_ranks_match_builtin_sort(length):
    data = np.random.default_rng(length).choice(
        np.uint8([0, 1, 255]), 3000, p=[0.96, 0.02, 0.02]
    )
    substrings = [data[offset : offset + length].tobytes() for offset in range(2900)]
    sorted_substrings = sorted(substrings)
    assert multikey_ranks(data, np.arange(2900), length).tolist() == [
        bisect.bisect_left(sorted_substrings, s) for s in substrings
    ]


def test_matches_brute_force_on_sample_dataset(spark, data_root):
    expected = brute_force(
        read_dataset_rows(data_root / "sf0.01", "documents", "doc_id", "text"), 50
    )
    assert collect_by_id(repeated_passages(spark, str(data_root / "sf0.01"))) == {
        doc_id: (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in expected.items()
    }


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = "".join(map(str, range(10, 35)))
    docs = [(1, f"<{passage}>{passage}"), (2, f"[{passage}]"), (3, f"({passage[1:]})")]
    docs += [(4, passage[:25]), (5, passage[25:])]
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, docs)), "spans"
    )
    assert actual == {1: [], 2: [(1, 51)], 3: [], 4: [], 5: []}


@pytest.mark.parametrize(("span", "rare"), [(50, 0.04), (17, 0.3), (8, 0.5)])
def test_skewed_prefixes_are_compared_across_bucket_boundaries(
    spark, as_at_scale, settings, span, rare
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(span)
    passage = generate_text("passage", 40)
    texts = [
        "".join(rng.choices("aé", [1 - rare, rare], k=rng.randint(0, 300)))
        for _ in range(100)
    ]
    texts += [
        f"{generate_text(i, 3)} {replace_words(passage, i, i % 6)}" for i in range(100)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_by_id(
        remove_repeated_passages(make_documents(spark, docs), span, bucket_snippets=16)
    ) == brute_force(docs, span)


def test_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, long_text),
        (2**63 - 1, replace_words(long_text, 1, 3000)),
        (-(2**63), long_text[-70:]),
    ]
    docs += [
        (7, "\0" * 100_000),
        (8, "\0" * 50),
        (9, "\0" * 49),
        (10, "x" * 49 + "é"),
        (11, "x" * 49 + "è"),
    ]
    assert collect_by_id(
        remove_repeated_passages(with_edge_cases(make_documents(spark, docs)))
    ) == brute_force(docs, 50)


def test_empty_and_duplicate_free_tables(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
    docs = [(1, None), (2, generate_text(1, 30))]
    assert collect_by_id(
        remove_repeated_passages(make_documents(spark, docs))
    ) == brute_force(docs, 50)
