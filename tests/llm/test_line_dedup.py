from stockstrata.llm.line_dedup import remove_boilerplate, find_frequent_lines
from tests.llm.corpora import collect_by_id, make_documents, with_edge_cases

PAGES = [
    (1, "Cookies?\nfirst\n\nour footer", "a"),
    (2, "second\n\n Cookies?\r\nour footer\nCookies?", "a"),
    (3, "our footer\n", "a"),
    (4, "Cookies?", "b"),
    (5, "cookies?\n\nCookies?\nour footer", None),
]


def test_removes_lines_based_on_distinct_site_count(spark):
    assert collect_by_id(
        remove_boilerplate(make_documents(spark, PAGES), min_sites=3)
    ) == {
        1: ("first\n\nour footer", 4, 1),
        2: ("second\n\nour footer", 5, 2),
        3: ("our footer\n", 2, 0),
        4: ("", 1, 1),
        5: ("cookies?\n\nour footer", 4, 1),
    }


def test_keep_first_preserves_lines_in_first_document(spark):
    result_df = remove_boilerplate(
        make_documents(spark, PAGES), min_sites=3, keep_first=True
    )
    assert collect_by_id(result_df, "n_removed") == {1: 0, 2: 2, 3: 0, 4: 1, 5: 1}


def test_uses_exact_counts_instead_of_sketch_estimates_near_threshold(spark):
    occurrences_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS n"
    )
    occurrences_df = occurrences_df.selectExpr(
        "line", "xxhash64(line, n) AS site", "n AS doc_id"
    )
    actual = collect_by_id(
        find_frequent_lines(occurrences_df.union(occurrences_df), 300, sketch_bits=8),
        "n_sites",
        "is_exact",
    )
    assert sorted(actual) == list(range(300, 700))
    assert all(
        n_sites == line for line, (n_sites, is_exact) in actual.items() if is_exact
    )
    assert any(n_sites != line for line, (n_sites, _) in actual.items())
    assert actual[300][1] and not actual[699][1]


def test_handles_edge_cases_and_skewed_line(spark, as_at_scale):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = [(1, None, "a"), (2, "", None), (3, "\nmenu\n".join(unique_lines), "a")]
    docs += [(i, f"menu\npage {i}", f"site {i}") for i in range(10, 60)]
    assert collect_by_id(
        remove_boilerplate(with_edge_cases(make_documents(spark, docs)))
    ) == {
        1: (None, 0, 0),
        2: ("", 1, 0),
        3: ("\n".join(unique_lines), 99_999, 49_999),
        **{i: (f"page {i}", 2, 1) for i in range(10, 60)},
    }


def test_empty_table(spark):
    assert remove_boilerplate(make_documents(spark, [])).collect() == []
