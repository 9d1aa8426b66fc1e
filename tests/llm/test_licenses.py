import re

import pytest

from stockstrata.llm.license_notices import NOTICES, Notice
from stockstrata.llm.licenses import HASHES_PER_BAND, band_count_sql, find_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    with_edge_cases,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("without_python")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_identifies_each_notice_at_varying_offsets(spark):
    docs = [
        (i, f"{generate_text(i, i)} {notice.text.upper()} {generate_text(-i, 7)}")
        for i, notice in enumerate(NOTICES)
    ]
    actual = collect_by_id(
        find_licenses(make_documents(spark, docs)), "license", "start", "containment"
    )
    assert actual == {i: (notice.license, i, 1.0) for i, notice in enumerate(NOTICES)}


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    notices = [
        Notice(f"L{size}", generate_text(size, size))
        for size in (12, 25, 26, 27, 60, 150, 400)
    ]
    docs = []
    for i in range(210):
        text = notices[i % len(notices)].text
        docs.append(
            (
                i,
                f"{generate_text(('a', i), i)} {replace_words(text, i, len(text.split()) * (i % 30) // 200)} end",
            )
        )
    containment_scores = {
        (doc_id, notice.license): len(shingles(text) & shingles(notice.text))
        / len(shingles(notice.text))
        for doc_id, text in docs
        for notice in notices
    }
    expected = {
        doc_id: (license, score)
        for (doc_id, license), score in containment_scores.items()
        if score >= 0.8
    }
    assert 60 < len(expected) < 180
    assert (
        collect_by_id(
            find_licenses(make_documents(spark, docs), notices),
            "license",
            "containment",
        )
        == expected
    )


def test_distant_notice_fragments_do_not_match(spark):
    text = f"Licensed under the Apache {generate_text(1, 80)} the Apache License, Version 2.0"
    assert collect_by_id(find_licenses(make_documents(spark, [(1, text)]))) == {}


def test_band_count_bounds_false_negative_rate_at_minimum_similarity(spark):
    sizes_df = spark.range(8, 65).selectExpr("id", "10 AS fewest_shingles")
    for size, n_bands in sizes_df.selectExpr(
        "id", band_count_sql("id", 0.8, 1e-6)
    ).collect():
        assert (1 - (8 / (size + 2)) ** HASHES_PER_BAND) ** n_bands <= 1e-6


def test_handles_edge_cases(spark, as_at_scale):
    long_text = f"Released under the MIT License. {generate_text(1, 200_000)} All rights reserved. All rights reserved."
    result_df = find_licenses(
        with_edge_cases(
            make_documents(spark, [(1, None), (2, ""), (3, "MIT"), (4, long_text)])
        )
    )
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted(result_df.collect()) == [
        (4, all_rights_reserved, 200_005, 200_008, 1.0),
        (4, all_rights_reserved, 200_008, 200_011, 1.0),
        (4, "MIT", 0, 5, 1.0),
    ]


def test_empty_documents_or_notices(spark):
    assert find_licenses(make_documents(spark, [])).collect() == []
    assert (
        find_licenses(make_documents(spark, [(1, "All rights reserved")]), []).collect()
        == []
    )
