import pytest

from stockstrata.jobs import silver as silver_job
from stockstrata.jobs.bronze import compact_bronze
from stockstrata.jobs.inventory import (
    merge_inventory_newer,
    deduplicate_inventory,
    upsert_inventory,
)
from stockstrata.jobs.silver import SilverRun, rebuild_products, run_silver
from stockstrata.operators.merge import AmbiguousMergeError
from stockstrata.plans import commit_history, inventory_checks, silver
from stockstrata.sources.lakehouse import Lakehouse
from tests.comparison import assert_same_rows
from tests.rows import day, make_df, make_snapshot, snapshots, values
from tests.stops import stopped_at


def make_inventory(spark, *rows):
    """Build an inventory DataFrame from ``(product_id, stock, day)`` tuples."""
    full_rows = [
        (product_id, stock, 1.0, day(day_no), f"day_{day_no}.json")
        for product_id, stock, day_no in rows
    ]
    return silver.with_status(make_df(spark, "stored_inventory", full_rows))


def collect_stocks(table):
    return values(table.spark.table(table.name), "product_id", "stock")


def test_silver_handles_initial_load_inserts_updates_and_no_new_data(spark, lake):
    batches = [
        [
            make_snapshot(1, 0, on=1, title="Tea"),
            make_snapshot(2, 50, on=1, title="Mug"),
        ],
        [make_snapshot(3, 201, on=2), make_snapshot(None, 1, on=2, file="nameless")],
        [make_snapshot(1, 20, on=3), make_snapshot(2, 60, on=3, title="Cup")],
    ]
    runs = []
    for rows in batches:
        lake.snapshots.append(snapshots(spark, *rows))
        runs.append(run_silver(lake))
    version = lake.inventory.version()
    runs.append(run_silver(lake, run_time=day(9)))

    assert runs == [
        SilverRun(1, 2, 0, 2, 50, 1, 0),
        SilverRun(2, 1, 0, 3, 251, 1, 1),
        SilverRun(1, 0, 2, 3, 281, 0, 1),
        SilverRun(0, 0, 0, 3, 281, 0, 1),
    ]
    assert lake.inventory.version() == version
    assert values(lake.products.read()) == values(
        silver.products(lake.snapshots.read())
    )
    assert collect_stocks(lake.low_stock) == []
    assert values(lake.over_stock.read(), "alert_level", "alert_time") == [
        ("Critical", day(9))
    ]
    metrics_df = commit_history.merge_metrics(lake.inventory.history())
    assert values(metrics_df, "table_version", "inserted", "updated") == [
        (2, 1, 0),
        (3, 0, 2),
    ]


@pytest.mark.parametrize(("reload_rewritten", "stock"), [(False, 5), (True, 6)])
def test_reloaded_file_is_merged_only_with_reload_rewritten(
    spark, lake, as_at_scale, reload_rewritten, stock
):
    for rows in (
        [make_snapshot(1, 5, on=1, file="a")],
        [make_snapshot(1, 6, on=2, file="a"), make_snapshot(2, 7, on=2)],
    ):
        lake.snapshots.append(snapshots(spark, *rows))
        run_silver(lake, reload_rewritten=reload_rewritten)
    assert collect_stocks(lake.inventory) == [(1, stock), (2, 7)]


@pytest.mark.parametrize("merge_rule", ["latest", "newer"])
@pytest.mark.parametrize(
    "table", ["products", "inventory", "merged_files", "low_stock"]
)
def test_next_run_recovers_from_failure_at_any_commit(spark, lake, table, merge_rule):
    lake.snapshots.append(
        snapshots(spark, make_snapshot(1, 50, on=1), make_snapshot(2, 50, on=1))
    )
    run_silver(lake, merge_rule=merge_rule)
    lake.snapshots.append(snapshots(spark, make_snapshot(1, 2, on=2, title="Tea")))
    with stopped_at(getattr(lake, table)):
        run_silver(lake, merge_rule=merge_rule)
    assert collect_stocks(lake.inventory) in ([(1, 50), (2, 50)], [(1, 2), (2, 50)])

    run_silver(lake, merge_rule=merge_rule)
    assert collect_stocks(lake.inventory) == [(1, 2), (2, 50)]
    assert collect_stocks(lake.low_stock) == [(1, 2)]
    assert values(lake.products.read(), "product_name") == ["Tea", "Unknown"]


@pytest.mark.parametrize("merge_rule", ["latest", "newer"])
def test_backlog_results_match_with_and_without_pre_reduction(
    spark, awkward_dir, monkeypatch, merge_rule
):
    bronze_df = spark.read.parquet(f"{awkward_dir}/product_snapshots.parquet")
    results = []
    for backlog_loads in (1, 1000):
        monkeypatch.setattr(silver_job, "_BACKLOG_LOADS", backlog_loads)
        lake = Lakehouse.scratch(spark)
        lake.snapshots.append(bronze_df)
        run_silver(lake, merge_rule=merge_rule)
        results.append(lake.inventory.read().collect() + lake.products.read().collect())
    assert_same_rows(*results)


def test_superseded_files_are_not_reprocessed_after_compaction(spark, lake):
    for day_no in (1, 2):
        lake.snapshots.append(snapshots(spark, make_snapshot(1, day_no, on=day_no)))
        run_silver(lake, merge_rule="newer")
    compact_bronze(lake)
    assert run_silver(lake, merge_rule="newer").new_files == 0
    assert collect_stocks(lake.inventory) == [(1, 2)]


@pytest.mark.parametrize("merge_rule", ["latest", "newer"])
def test_compaction_while_silver_lags_does_not_reprocess_rows(spark, lake, merge_rule):
    first = make_snapshot(1, 5, on=1)
    second = make_snapshot(2, 6, on=2)
    lake.snapshots.append(snapshots(spark, first))
    run_silver(lake, merge_rule=merge_rule, reload_rewritten=True)
    lake.snapshots.append(snapshots(spark, second))
    for _ in range(2):
        compact_bronze(lake)
    assert run_silver(lake, merge_rule=merge_rule, reload_rewritten=True) == SilverRun(
        1, 1, 0, 2, 11, 2, 0
    )
    assert values(spark.table(lake.snapshots.name), "product_id", "commit_no") == [
        (1, 1),
        (2, 2),
    ]


def test_total_stock_is_zero_for_empty_inventory_and_null_on_overflow(spark, lake):
    for rows in (
        [make_snapshot(None, 1, on=1)],
        [make_snapshot(product_id, 2**62, on=2) for product_id in (1, 2, 3)],
    ):
        lake.snapshots.append(snapshots(spark, *rows))
        run_silver(lake)
    assert values(lake.silver_runs.read(), "run_no", "total_stock") == [
        (1, 0),
        (2, None),
    ]


def test_totals_and_alerts_include_duplicates_and_rows_with_nulls(spark, lake):
    edge_case_rows = [
        (1, 5, 1),
        (1, 5, 1),
        (None, 101, 1),
        (2, None, 1),
        (3, 10, 1),
        (4, 100, 1),
        (5, -1, 1),
    ]
    lake.inventory.replace(make_inventory(spark, *edge_case_rows))
    lake.snapshots.append(snapshots(spark, make_snapshot(1, 5, on=1)))
    assert run_silver(lake) == SilverRun(0, 0, 0, 7, 220, 3, 1)
    assert (collect_stocks(lake.low_stock), collect_stocks(lake.over_stock)) == (
        [(1, 5), (1, 5), (5, -1)],
        [(None, 101)],
    )


@pytest.mark.parametrize("merge_rule", ["latest", "newer"])
def test_all_files_are_pending_when_inventory_lacks_source_file_column(
    spark, lake, merge_rule
):
    bronze_df = snapshots(spark, make_snapshot(1, 6, on=2))
    inventory_df = make_inventory(spark, (1, 5, 1)).drop("source_file")
    for existing_df in (None, inventory_df):
        assert values(inventory_checks.pending_files(bronze_df, existing_df)) == [
            ("day_2.json", 1, 1, day(2), 1)
        ]
    lake.snapshots.append(bronze_df)
    lake.inventory.replace(inventory_df)
    run_silver(lake, merge_rule=merge_rule)
    assert collect_stocks(lake.inventory) == [(1, 6)]


def test_rebuild_products_returns_product_count(spark, lake):
    assert (
        rebuild_products(
            lake,
            snapshots(
                spark,
                make_snapshot(1, 1, 1),
                make_snapshot(1, 1, 2),
                make_snapshot(None, 1, 1),
            ),
        )
        == 1
    )


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, awkward_dir):
    bronze_df = spark.read.parquet(f"{awkward_dir}/product_snapshots.parquet")
    cleaned_df = silver.clean(bronze_df)
    rejected_df = silver.rejected_rows(bronze_df)
    assert (
        cleaned_df.count() + sum(values(rejected_df, "dropped_copies"))
        == bronze_df.count()
    )
    assert rejected_df.columns == [*bronze_df.columns, "reason", "dropped_copies"]
    assert cleaned_df.exceptAll(silver.clean(cleaned_df)).isEmpty()


def test_upsert_is_idempotent(spark, lake):
    lake.inventory.replace(make_inventory(spark, (1, 5, 1), (1, 6, 2), (2, 9, 5)))
    updates_df = make_inventory(spark, (1, 7, 3), (2, 1, 4), (3, 4, 1))
    results = [upsert_inventory(lake.inventory, updates_df) for _ in range(2)]
    assert [(result.inserted, result.updated) for result in results] == [(1, 1), (0, 0)]
    assert values(lake.inventory.read()) == values(
        make_inventory(spark, (1, 7, 3), (2, 9, 5), (3, 4, 1))
    )


def test_upsert_preserves_products_missing_from_source(spark, lake):
    lake.inventory.replace(make_inventory(spark, (1, 5, 1), (1, 6, 2), (None, 3, 1)))
    for product_id in (2, 3):
        upsert_inventory(
            lake.inventory,
            make_inventory(spark, (product_id, 7, 3), (product_id, 8, 4)),
        )
    assert collect_stocks(lake.inventory) == [(None, 3), (1, 6), (2, 8), (3, 8)]


def test_ambiguous_merge_leaves_table_unchanged(spark, lake):
    lake.inventory.replace(make_inventory(spark, (1, 5, 1)))
    with pytest.raises(AmbiguousMergeError):
        merge_inventory_newer(
            lake.inventory, make_inventory(spark, (1, 7, 9), (1, 8, 8))
        )
    assert (lake.inventory.version(), collect_stocks(lake.inventory)) == (1, [(1, 5)])


def test_merge_supports_custom_time_column(spark, lake):
    lake.inventory.replace(
        make_inventory(spark, (1, 5, 9)).selectExpr("*", "1 AS counted")
    )
    recount_df = make_inventory(spark, (1, 7, 1)).selectExpr("*", "2 AS counted")
    merge_inventory_newer(lake.inventory, recount_df, time_column="counted")
    assert collect_stocks(lake.inventory) == [(1, 7)]


def test_deduplication_archives_removed_rows_once_and_is_idempotent(spark, lake):
    lake.inventory.replace(
        make_inventory(spark, (1, 5, 1), (1, 6, 2), (1, 6, 2), (2, 9, 1))
    )
    with stopped_at(lake.inventory):
        deduplicate_inventory(lake)
    assert values(deduplicate_inventory(lake), "stock", "copies") == [(5, 1), (6, 1)]
    assert deduplicate_inventory(lake).isEmpty()
    assert (lake.inventory.version(), collect_stocks(lake.inventory)) == (
        2,
        [(1, 6), (2, 9)],
    )
    assert collect_stocks(lake.removed_inventory) == [(1, 5), (1, 6)]
