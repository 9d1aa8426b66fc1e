import random
import re
import statistics

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from stockstrata.operators.components import connected_components
from stockstrata.operators.hot_keys import MIN_ROWS_SETTING, find_hot_keys
from stockstrata.operators.joins import lookup_join, filter_by_key_bitmap
from stockstrata.operators.latest import (
    latest_per_key,
    sort_and_deduplicate,
    deduplicate_rows,
)
from stockstrata.operators.medians import distinct_with_medians, lower_median
from stockstrata.operators.merge import AmbiguousMergeError, merge_newer, upsert_latest
from stockstrata.operators.sequences import (
    with_sequence_columns,
    with_global_sequence_columns,
    first_after,
    last_before,
    sum_following,
    sum_preceding,
)
from tests.comparison import assert_same_rows
from tests.rows import make_df, get_physical_plan, values

VERSIONS_SCHEMA = "key bigint, time bigint, value bigint"


def make_skewed_df(spark, num_rows=60_000):
    """Build a skewed DataFrame in which key 0 accounts for a third of the rows."""
    return spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id AS time"
    )


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [(1, 1, 5), (1, 2, None), (1, None, 9), (2, 1, 3), (2, 1, 4)],
    )
    assert values(latest_per_key(df, ["key"], ["time", "value"])) == [
        (1, 2, None),
        (2, 1, 4),
    ]


def test_latest_per_key_reduces_hot_key_before_shuffle(spark):
    plan = get_physical_plan(latest_per_key(make_skewed_df(spark), ["key"], ["time"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_deduplication_preserves_non_comparable_columns(spark):
    df = make_df(spark, VERSIONS_SCHEMA, [(1, 1, 5), (1, 2, 6), (1, 2, 6)])
    df = df.selectExpr("*", "parse_json(string(value)) AS extra")
    assert values(latest_per_key(df, ["key"], ["time"]), "time", "to_json(extra)") == [
        (2, "6")
    ]
    assert values(deduplicate_rows(df, count_as="n"), "to_json(extra)", "n") == [
        ("5", 1),
        ("6", 2),
    ]


def test_sort_and_deduplicate_produces_ordered_balanced_partitions(
    spark, as_at_scale, settings
):
    settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 7, id DIV 4) AS time", "double(id % 2) AS value"
    )
    deduped_df = sort_and_deduplicate(df, ["time"])
    assert [tuple(row) for row in deduped_df.collect()] == values(df.distinct())
    assert (
        max(values(deduped_df.groupBy(spark_partition_id()).count(), "count"))
        < deduped_df.count() / 5
    )


def build_reference_sequences(rng: random.Random) -> list[tuple]:
    """Generate ``(key, time, value)`` rows with the previous/next non-null values and preceding/following sums."""
    lengths = {0: 900, None: 300, **{key: rng.randint(1, 20) for key in range(1, 40)}}
    expected = []
    for key, length in lengths.items():
        sequence = [
            rng.choice([*[None] * 9, rng.randint(-5, 5)]) for _ in range(length)
        ]
        for time, value in enumerate(sequence):
            before, after = (
                [v for v in part if v is not None]
                for part in (sequence[:time], sequence[time + 1 :])
            )
            nearest = before[-1] if before else None, after[0] if after else None
            expected.append(
                (key, time or None, value, *nearest, sum(before), sum(after))
            )
    return expected


SEQUENCE_EXPRS = {
    "previous": last_before("value"),
    "following": first_after("value"),
    "behind": sum_preceding("value"),
    "ahead": sum_following("value"),
}


@pytest.mark.parametrize(
    ("partitions", "least_rows"), [(1, 1), (8, 1), (200, 1), (8, 10**6)]
)
@pytest.mark.parametrize("foreign_sample", [False, True])
def test_sequence_columns_match_python_reference(
    spark, settings, partitions, least_rows, foreign_sample
):
    settings({"spark.sql.shuffle.partitions": partitions, MIN_ROWS_SETTING: least_rows})
    rng = random.Random(partitions)
    expected = build_reference_sequences(rng)
    df = make_df(
        spark, VERSIONS_SCHEMA, rng.sample([row[:3] for row in expected], len(expected))
    )
    sample_df = (
        df.selectExpr("key", "time DIV 50 * 70 AS time") if foreign_sample else None
    )
    assert_same_rows(
        with_sequence_columns(
            df, ["key"], ["time"], sample_from=sample_df, **SEQUENCE_EXPRS
        ).collect(),
        expected,
    )


def test_sequence_columns_exclude_superseded_and_duplicate_rows(
    spark, as_at_scale, settings
):
    settings(
        {
            "spark.sql.windowExec.buffer.in.memory.threshold": 4,
            "spark.sql.windowExec.buffer.spill.threshold": 64,
        }
    )
    expected = build_reference_sequences(random.Random(2))
    rows = [(*row[:3], 2) for row in expected]
    rows += [(key, time, 99, 1) for key, time, _, _ in rows[::3]] + [rows[-1]] * 800
    versions_df = make_df(spark, f"{VERSIONS_SCHEMA}, version bigint", rows)
    result_df = with_sequence_columns(
        versions_df, ["key"], ["time"], latest_by=["version"], **SEQUENCE_EXPRS
    )
    assert_same_rows(result_df.drop("version").collect(), expected)


def test_global_sequence_columns_span_entire_table(spark, as_at_scale):
    totals_df = with_global_sequence_columns(
        spark.range(3000), ["id"], earlier=sum_preceding("id")
    )
    assert values(totals_df) == [(n, n * (n - 1) // 2) for n in range(3000)]


def test_hot_key_is_split_into_slices_smaller_than_average_partition(
    spark, as_at_scale
):
    df = make_skewed_df(spark)
    hot_keys = find_hot_keys(df, ["key"], ["time"])
    sizes_df = (
        hot_keys.with_slices(hot_keys.split(df)[0]).groupBy("key", "_slice").count()
    )
    assert (
        set(values(sizes_df, "key")) == {0}
        and sum(values(sizes_df, "count")) == df.filter("key = 0").count()
    )
    assert max(values(sizes_df, "count")) < 60_000 / 8 / 4


def test_find_hot_keys_detects_duplicates_but_not_small_or_uniform_keys(
    spark, settings
):
    assert find_hot_keys(make_skewed_df(spark), ["key"]) is None
    settings({MIN_ROWS_SETTING: 1})
    assert find_hot_keys(make_skewed_df(spark), ["time"]) is None
    duplicates_df = make_skewed_df(spark).selectExpr(
        "key", "IF(key = 0, 0, time) AS time"
    )
    assert values(
        find_hot_keys(duplicates_df, ["key"], ["time"])
        .split(duplicates_df)[0]
        .distinct()
    ) == [(0, 0)]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = values(
        filter_by_key_bitmap(spark.range(200_000), spark.range(0, 400_000, 4), ["id"]),
        "id",
    )
    assert set(range(0, 200_000, 4)) <= set(retained_ids) and len(retained_ids) < 51_000


def test_lower_median_matches_statistics_median_low(spark, as_at_scale):
    rng = random.Random(3)
    groups = {
        key: [rng.randrange(3 + key * 9) for _ in range(1 + key**2)]
        for key in range(25)
    }
    df = make_df(
        spark,
        "key bigint, value bigint",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = [(key, statistics.median_low(group)) for key, group in groups.items()]
    assert values(lower_median(df, ["key"], ["value"])) == expected


@pytest.mark.parametrize("least_rows", [1, 10**6])
def test_distinct_with_medians_deduplicates_and_adds_per_key_medians(
    spark, settings, least_rows
):
    settings({MIN_ROWS_SETTING: least_rows})
    rng = random.Random(6)
    keys = [rng.choice([0, rng.randrange(200)]) for _ in range(900)]
    unique_rows = [
        (key, time, rng.choice([None, *range(9)])) for time, key in enumerate(keys)
    ]

    def median(key: int, column_index: int) -> int | None:
        non_null_values = [
            row[column_index]
            for row in unique_rows
            if row[0] == key and row[column_index] is not None
        ]
        return statistics.median_low(non_null_values) if non_null_values else None

    df = make_df(
        spark, VERSIONS_SCHEMA, unique_rows + unique_rows[::7] + [unique_rows[1]] * 500
    )
    result_df = distinct_with_medians(
        df, "key", middle_time=col("time"), middle_value=col("value")
    )
    assert_same_rows(
        result_df.collect(),
        [(*row, median(row[0], 1), median(row[0], 2)) for row in unique_rows],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, as_at_scale, how):
    rng = random.Random(4)
    keys = [rng.choice([0, 1, None, rng.randrange(300)]) for _ in range(900)]
    df = make_df(
        spark, "key bigint, value bigint", [(key, rng.randrange(2)) for key in keys]
    )
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(key, f"k{key}") for key in [None, *range(0, 300, 2)]],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_keeps_hot_key_distributed_across_partitions(
    spark, as_at_scale, settings
):
    settings({"spark.sql.adaptive.enabled": False})
    df = make_skewed_df(spark).repartition(8, "time")
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.max("time").alias("last")), ["key"]
    )
    partition_sizes = values(
        joined_df.filter("time <= last").groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 8


def test_upsert_keeps_one_row_per_key_and_ignores_stale_updates(spark):
    target_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [(1, 1, 5), (1, 1, 6), (2, 3, 50), (3, 3, 50), (4, None, 1), (6, 1, 1)],
    )
    source_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [(1, 9, 7), (1, 8, 8), (2, 1, 5), (3, 3, 60), (4, 0, None), (5, 1, 4)],
    )
    merged_df = upsert_latest(target_df, source_df, "key", ["time"])
    assert values(merged_df, "key", "value", "merge_action", "previous.value") == [
        (1, 7, "updated", 6),
        (2, 50, "kept", 50),
        (3, 50, "kept", 50),
        (4, None, "updated", 1),
        (5, 4, "inserted", None),
        (6, 1, "kept", 1),
    ]
    replayed_df = upsert_latest(
        merged_df.select(*source_df.columns), source_df, "key", ["time"]
    )
    assert set(values(replayed_df, "merge_action")) == {"kept"}


def test_upsert_limited_to_source_keys_makes_same_changes_as_full_upsert(spark):
    target_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [(None, 1, 1), (1, 1, 5), (1, 1, 6), (2, 3, 50), (4, None, 1), (6, 1, 1)],
    )
    source_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [(None, 2, 2), (1, 9, 7), (2, 3, 5), (4, 0, None), (5, None, None)],
    )
    full_df = upsert_latest(target_df, source_df, "key", ["time"])
    incremental_df = upsert_latest(
        target_df, source_df, "key", ["time"], source_is_keyed=True, offered_only=True
    )
    assert values(incremental_df, "key") == [None, 1, 2, 4, 5]
    assert values(incremental_df.filter("merge_action <> 'kept'")) == values(
        full_df.filter("merge_action <> 'kept'")
    )


@pytest.mark.parametrize("seed", range(3))
def test_merge_newer_matches_sql_merge(spark, as_at_scale, seed):
    rng = random.Random(seed)
    target = [
        (rng.randrange(40), rng.choice([None, 1, 2, 3]), rng.randrange(2))
        for _ in range(90)
    ]
    source = [(key, rng.choice([None, 1, 2, 4]), 7) for key in [None, *range(10, 50)]]
    source += [(key, 0, 8) for key in range(0, 50, 3)] * 2
    with duckdb.connect() as conn:
        for table_name, rows in [("t", target), ("s", source)]:
            conn.execute(f"CREATE TABLE {table_name} ({VERSIONS_SCHEMA})")
            conn.executemany(f"INSERT INTO {table_name} VALUES (?, ?, ?)", rows)
        conn.execute("""MERGE INTO t USING s ON t.key = s.key AND s.time > t.time
               WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN INSERT""")
        expected = conn.table("t").fetchall()
    merged_df = merge_newer(
        make_df(spark, VERSIONS_SCHEMA, target),
        make_df(spark, VERSIONS_SCHEMA, source),
        "key",
        "time",
    )
    assert_same_rows(merged_df.drop("merge_action").collect(), expected)


def test_merge_newer_raises_when_multiple_source_rows_match(spark):
    target_df = make_df(spark, VERSIONS_SCHEMA, [(1, 1, 5)])
    source_df = make_df(spark, VERSIONS_SCHEMA, [(1, 9, 7), (1, 8, 8)])
    with pytest.raises(
        AmbiguousMergeError, match="2 source rows match one target row of key 1"
    ):
        merge_newer(target_df, source_df, "key", "time")


@pytest.mark.parametrize("links_per_block", [50, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, links_per_block
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(5)
    chain = rng.sample(range(2**40, 2**40 + 600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 400)),
        (9999, 9999),
    ]
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(300)]

    component_by_node = {}
    for edge in edges:
        if edge[0] != edge[1]:
            merged_component = frozenset().union(
                *(component_by_node.get(node, {node}) for node in edge)
            )
            component_by_node.update(dict.fromkeys(merged_component, merged_component))

    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_block
    )
    actual = values(
        result_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert actual == sorted(
        sorted(component) for component in set(component_by_node.values())
    )
