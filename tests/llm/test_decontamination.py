import random
import re

import pytest

from stockstrata.llm.decontamination import find_contamination
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_edge_cases,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("without_python")


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force(docs, items, window):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    ngram_index = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ngram_index.setdefault(
                tuple(item_tokens[start : start + window]), set()
            ).add(item_id)
    expected = {}
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        expected[doc_id] = (
            len(doc_tokens),
            len(matched_positions),
            sorted(matched_item_ids),
        )
    return expected


def test_spans_are_union_of_matched_windows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [
        (1, f"zero {item} gap ONE, two; three-four five six seven eight nine\nten!"),
        (2, "one two three four five six seven eight nine"),
        (3, "Éa b and éa B"),
    ]
    result_df = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, [(7, item), (10, "éa b")])
    )
    assert collect_by_id(result_df) == {
        1: (23, 21, [(1, 12), (13, 23)], [7]),
        2: (9, 0, [], []),
        3: (5, 2, [(3, 5)], [10]),
    }


@pytest.mark.parametrize(
    ("window", "gram", "vocabulary"), [(10, 5, "ab"), (10, 5, "abcdef"), (6, 2, "abc")]
)
def test_finds_all_windows_with_ties_and_varying_item_lengths(
    spark, window, gram, vocabulary
):
    rng = random.Random(window)

    def random_text(n_words):
        return " ".join(rng.choices(vocabulary, k=n_words))

    items = [(size, random_text(size)) for size in range(3, 16)] + [
        (1, "x"),
        (2, "y a"),
        (2, random_text(12)),
        (20, "a " * 11),
    ]
    docs = [
        (
            i,
            f"{random_text(rng.randint(0, 25))} {rng.choice(items)[1]} {random_text(i % 9)}",
        )
        for i in range(150)
    ]
    docs += [(200, "a " * 40), (201, "x"), (202, "a b " * 30)]
    result_df = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, items), window, gram
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == brute_force(
        docs, items, window
    )


def test_handles_edge_cases_and_skewed_passage(spark, as_at_scale):
    passage = generate_text("passage", 14)
    items = [(1, passage), (2, passage), (3, None), (4, " ... "), (5, "")]
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, f"{generate_text('long', 200_000)} {passage}"),
    ]
    docs += [(i, f"{generate_text(i, 5)} {passage}") for i in range(10, 90)]
    result_df = find_contamination(
        with_edge_cases(make_documents(spark, docs)),
        with_edge_cases(make_benchmark(spark, items)),
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == brute_force(
        docs, items, 10
    )


def test_matches_items_at_boundaries_of_ascii_and_non_ascii_text(spark):
    items = [
        (size, " ".join(f"w{size}k{i}" for i in range(size))) for size in range(1, 13)
    ]
    # The Kelvin sign lowercases to ASCII "k" but must not match it.
    variants = [
        variant
        for _, text in items
        for variant in (
            text.upper(),
            f"É {text.upper()}",
            f"{text} É",
            text[1:],
            text[:-1],
            text.replace("k", "\u212a"),
        )
    ]
    docs = list(enumerate(variants))
    result_df = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, items)
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == brute_force(
        docs, items, 10
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [
        *range(0x200),
        0x2028,
        0x3000,
        0xD7FF,
        0xE000,
        0xFFFD,
        0xFFFF,
        0x10000,
        0x1F600,
        0x10FFFF,
    ]
    docs = [(code, f"left{chr(code)}right") for code in code_points]
    items = [(1, "left right"), (2, "leftaright")]
    result_df = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, items)
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == brute_force(
        docs, items, 10
    )


def test_empty_tables(spark):
    assert (
        collect_by_id(
            find_contamination(
                make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
            )
        )
        == {}
    )
    assert collect_by_id(
        find_contamination(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        )
    ) == {1: (2, 0, [], [])}
