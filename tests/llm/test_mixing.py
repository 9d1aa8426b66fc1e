import math
import random

import pytest

from stockstrata.llm.mixing import document_sizes, replicate_documents, plan_mix
from stockstrata.llm.stages import plan_source_mix
from tests.llm.corpora import collect_by_id, make_documents, with_edge_cases


def make_sized_documents(spark, doc_counts):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.3)) + 1)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Split 1,500 words by weights 3, 1, 2, 3. "B" is capped at 20, then "b" at 440; the other two split 1,040.
    docs = [
        (1, "w " * 10, "B"),
        (2, "w " * 370, "a"),
        (3, "w " * 220, "b"),
        (4, "w\n" * 400, None),
    ]
    assert collect_by_id(
        plan_source_mix(make_documents(spark, docs)), "source_size", "target", "copies"
    ) == {
        1: (10, 20.0, 2),
        2: (370, 260.0, 1),
        3: (220, 440.0, 2),
        4: (400, 780.0, 2),
    }


@pytest.mark.parametrize(("budget", "most_copies"), [(0.3, 1), (1.2, 2), (3.0, 8)])
def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(
    spark, budget, most_copies
):
    sizes_df = make_sized_documents(spark, {"hot": 5000, "b": 2500, "c": 300})
    plan = plan_mix(
        sizes_df, weights(spark, hot=30, b=30, c=1), budget, most_copies
    ).collect()
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(
        budget * sum(row.size for row in plan)
    )
    for source in ("hot", "b", "c"):
        rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=0.5
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=0.002
        )
        assert all(
            abs(row.copies - row.rate) < 1 and row.copies <= most_copies for row in rows
        )
        tilts = [
            math.log(row.rate / (most_copies - row.rate) * max(most_copies - 1, 1))
            / row.size
            for row in rows
            if 0.01 < row.rate < most_copies - 0.01
        ]
        assert max(tilts) == pytest.approx(min(tilts))


def test_copy_counts_depend_on_seed_but_not_partitioning(spark):
    sizes_df = make_sized_documents(spark, {"a": 3000, "b": 2000})
    weights_df = weights(spark, a=1, b=1)
    baseline = collect_by_id(plan_mix(sizes_df, weights_df), "copies")
    assert (
        collect_by_id(plan_mix(sizes_df.repartition(5), weights_df), "copies")
        == baseline
    )
    assert collect_by_id(plan_mix(sizes_df, weights_df, seed=1), "copies") != baseline


def test_handles_edge_cases(spark, as_at_scale):
    docs = [
        (1, None, "a"),
        (2, " \t", "blank"),
        (3, "w " * 300_000, "a"),
        (4, "w w", "unlisted"),
        (5, "w\xa0w", "a"),
    ]
    docs = with_edge_cases(make_documents(spark, docs))
    plan_df = plan_mix(
        document_sizes(docs), weights(spark, a=1, blank=5, absent=2), budget=5
    )
    assert collect_by_id(plan_df, "size", "copies") == {
        1: (0, 0),
        2: (0, 0),
        3: (300_000, 2),
        4: (2, 0),
        5: (1, 2),
    }
    mixed_df = replicate_documents(docs, plan_df).select("doc_id", "copy_no", "copies")
    assert sorted(mixed_df.collect()) == [
        (3, 1, "own"),
        (3, 2, "own"),
        (5, 1, "own"),
        (5, 2, "own"),
    ]


def test_empty_table_and_null_text(spark):
    assert plan_source_mix(make_documents(spark, [])).collect() == []
    assert collect_by_id(
        plan_source_mix(make_documents(spark, [(1, None)])), "target", "copies"
    ) == {1: (0.0, 0)}
