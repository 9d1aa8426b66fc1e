"""Check that a run's scans and shuffles scale with the incoming batch, not with table history."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.classic.dataframe import DataFrame

from stockstrata.jobs.bronze import compact_bronze, run_bronze
from stockstrata.jobs.gold import run_gold
from stockstrata.jobs.inventory import merge_inventory_newer, upserted_inventory
from stockstrata.jobs.silver import run_silver
from stockstrata.operators import joins
from stockstrata.plans import deliveries, gold, silver
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.workspace import materialize
from tests.rows import (
    export,
    make_landed_files,
    get_physical_plan,
    make_snapshot,
    snapshots,
    values,
)

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


def load(lake, on: int, products: range):
    """Append a snapshot of each of ``products``, using ``on`` as both day and stock level, then run Silver."""
    lake.snapshots.append(
        snapshots(
            lake.spark, *[make_snapshot(product, on, on=on) for product in products]
        )
    )
    return run_silver(lake)


def count_product_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning(product_id")


def capture_load_plans(lake, on: int, products: range) -> list[str]:
    """Run ``load`` and return the physical plan of every DataFrame it writes or collects."""
    plans = []
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "write",
            property(
                lambda df: plans.append(get_physical_plan(df)) or original_write(df)
            ),
        )
        patch.setattr(
            DataFrame,
            "collect",
            lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
        )
        load(lake, on, products)
    return plans


def test_run_scans_inventory_once_for_merge_and_once_for_totals_and_alerts(lake):
    load(lake, 1, range(20))
    plans = capture_load_plans(lake, 2, range(10, 30))
    assert (
        "".join(plans).count(
            f"FileScan parquet spark_catalog.{lake.inventory.name}_files"
        )
        == 2
    )


def test_merge_ranks_source_once_and_writes_without_extra_shuffle(lake, as_at_scale):
    plans = capture_load_plans(lake, 1, range(20)) + capture_load_plans(
        lake, 2, range(10, 30)
    )
    merge_plans = [
        plan for plan in plans if "Exchange hashpartitioning(product_id" in plan
    ]
    assert [
        (plan.count("Exchange hashpartitioning"), plan.count("Window ["))
        for plan in merge_plans
    ] == [(1, 1)] * 4


def test_merges_and_joins_do_not_shuffle_silver_tables(spark, lake, as_at_scale):
    load(lake, 1, range(200))
    load(lake, 2, range(100, 300))
    inventory_df = lake.inventory.read()
    products_df = lake.products.read()

    source_df = silver.latest_inventory(snapshots(spark, make_snapshot(1, 5, on=3)))
    assert (
        count_product_shuffles(upserted_inventory(inventory_df, source_df))
        == count_product_shuffles(source_df)
        == 1
    )
    assert count_product_shuffles(gold.inventory_summary(inventory_df)) == 0
    assert (
        count_product_shuffles(gold.category_stock_summary(products_df, inventory_df))
        == 0
    )

    assert load(lake, 3, range(250, 350)).updated == 50 and run_gold(lake) == 350
    assert values(lake.category_stock_summary.read()) == [
        ("Uncategorized", 350, 100 + 2 * 150 + 3 * 100, 1.0)
    ]
    assert (
        len(lake.inventory.read().inputFiles())
        == len(lake.products.read().inputFiles())
        == 3 * 8
    )
    assert inventory_df.count() == 300
    assert not any(
        "draft" in table.name
        for table in spark.catalog.listTables(f"{lake.schema_prefix}silver")
    )


@pytest.mark.parametrize("products", [200, 2000])
def test_run_writes_only_changed_products(lake, products):
    load(lake, 1, range(products))
    assert load(lake, 2, range(-5, 15)).products == products + 5
    for table in (lake.inventory, lake.products):
        assert table.last_commit().row_count == table.read_after(1).count() == 20
        rows_before_compaction = values(table.read())
        table.fold()
        assert (
            values(table.read_by_name())
            == values(table.read_after(0))
            == rows_before_compaction
        )


@pytest.mark.parametrize("partitions", [3, 11])
def test_table_keeps_bucket_count_unless_overridden(spark, lake, settings, partitions):
    load(lake, 1, range(200))
    settings({"spark.sql.shuffle.partitions": partitions, BROADCAST_LIMIT: -1})
    reopened_lake = Lakehouse(spark, lake.root, f"later_{lake.schema_prefix}")
    load(reopened_lake, 2, range(50))
    source_df = silver.latest_inventory(snapshots(spark, make_snapshot(1, 5, on=3)))
    assert "SelectedBucketsCount: 8" in get_physical_plan(
        upserted_inventory(reopened_lake.inventory.read(), source_df, is_keyed=True)
    )
    assert reopened_lake.inventory.fold().buckets.number == 8

    rebucketed_table = Lakehouse(
        spark, lake.root, reopened_lake.schema_prefix, buckets=5
    ).inventory
    rebucketed_table.fold()
    assert len(rebucketed_table.read().inputFiles()) == 5
    assert values(rebucketed_table.read().groupBy("stock").count()) == [
        (1, 150),
        (2, 50),
    ]


def test_small_initial_load_is_bucketed_but_duplicate_keys_disable_bucketing(
    spark, lake
):
    load(lake, 1, range(2))
    assert lake.inventory.is_keyed() and lake.products.is_keyed()
    merge_inventory_newer(
        lake.inventory,
        silver.inventory_per_file(snapshots(spark, make_snapshot(1, 5, on=1))),
    )
    assert not lake.inventory.is_keyed() and values(
        lake.inventory.read_by_name(), "product_id"
    ) == [0, 1, 1]


def test_append_does_not_list_existing_data_files(spark, lake):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    for _ in range(5):
        lake.snapshots.append(spark.range(8))
    count_before = files_discovered.getCount()
    commit = lake.snapshots.append(spark.range(1, numPartitions=1))
    assert lake.snapshots.read_after(commit.version - 1).count() == 1
    assert files_discovered.getCount() - count_before == 1
    assert spark.table(lake.snapshots.name).count() == 41


def test_up_to_date_jobs_do_not_read_compacted_files(spark, lake):
    def ingest_file(file_name: str, on: int):
        run_bronze(lake, make_landed_files(spark, (file_name, on, export({"id": on}))))
        return run_silver(lake)

    ingest_file("a", 1)
    for _ in range(2):
        compact_bronze(lake)
    # Deliberately corrupt the compacted files so that any attempt to read them fails.
    for file_uri in lake.snapshots.read().inputFiles():
        Path(file_uri.removeprefix("file://").replace("%20", " ")).write_text(
            "unreadable"
        )
    assert (
        ingest_file("b", 2).inserted,
        values(lake.products.read(), "product_id"),
    ) == (1, [1, 2])


def test_small_batch_prefilters_large_table_unless_over_broadcast_limits(
    spark, settings, monkeypatch
):
    settings({BROADCAST_LIMIT: 20_000})
    table_df = materialize(spark.range(50_000))
    batch_df = materialize(spark.range(49_990, 50_010, numPartitions=1))
    filtered_df = joins.prefilter_for_batch(batch_df, table_df, ["id"])
    assert values(filtered_df, "id") == list(
        range(49_990, 50_000)
    ) and "hashpartitioning" not in get_physical_plan(filtered_df)
    assert joins.prefilter_for_batch(table_df, table_df, ["id"]) is table_df
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 19)
    assert joins.prefilter_for_batch(batch_df, table_df, ["id"]) is table_df


def test_detects_new_files_against_large_load_history(spark, lake, settings):
    history_df = snapshots(spark, make_snapshot(1, 5, on=1)).selectExpr(
        "*", "explode(sequence(1, 30000)) AS number"
    )
    lake.snapshots.append(
        history_df.withColumn("source_file", expr("number || '.json'")).drop("number")
    )
    run_silver(lake)
    settings({BROADCAST_LIMIT: 20_000})
    files_df = materialize(
        make_landed_files(
            spark, ("7.json", 2, export({"id": 2})), ("new.json", 2, export({"id": 3}))
        )
    )
    assert (run_bronze(lake, files_df).files, run_silver(lake).new_files) == (1, 1)
    assert values(lake.inventory.read(), "product_id") == [1, 3]


def test_deliveries_are_deduplicated_before_bodies_are_shuffled(spark, as_at_scale):
    files_df = make_landed_files(
        spark, *[("a", 1, "first")] * 50, ("a", 2, "second"), ("b", 1, "other")
    )
    bodies_df = deliveries.with_bodies(
        make_landed_files(spark, ("a", 1, ""), ("b", 1, "")).drop("body"), files_df
    )
    assert "partial_first(body" in get_physical_plan(bodies_df).partition("Join")[2]
    assert values(bodies_df, "body") == ["first", "other"]
