"""Tests that task count scales with row count while task size stays bounded and results stay unchanged."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from stockstrata.operators.spreading import ROWS_PER_TASK_KEY, reduce_by_key
from stockstrata.plans import bronze_quality, inventory_checks, orders
from stockstrata.sources.workspace import materialize
from tests.rows import get_physical_plan, values

ROWS, TASK_ROWS = 3000, 100


@pytest.fixture(scope="module")
def bronze(spark):
    """Ten days of daily inventory snapshots from 60 stores with five products each."""
    return materialize(
        spark.range(ROWS, numPartitions=2).selectExpr(
            "id % 300 AS product_id",
            "IF(id % 97 = 0, 900D, 1 + id % 7) AS price",
            "id % 41 AS stock",
            "make_timestamp_ntz(2025, 1, 10 + id DIV 300, 18, 0, 0) AS ingestion_time",
            "format_string('s%d/inventory_2025_01_%d_12_00_00.json', id % 300 DIV 5, 10 + id DIV 300) AS source_file",
            "id % 5 AS entry_no",
        )
    )


@pytest.fixture
def assert_spread(as_at_scale, settings, monkeypatch):
    """Assert that every shuffle on one of ``keys``, across all steps of ``build_df``, has enough partitions."""

    def check_partitions(build_df, *keys: str) -> None:
        expected = values(build_df())
        plans = []
        get_writer = DataFrame.write.fget
        settings({ROWS_PER_TASK_KEY: TASK_ROWS})
        monkeypatch.setattr(
            DataFrame,
            "write",
            property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
        )
        assert expected and values(materialize(build_df())) == expected
        shuffles = re.findall(
            rf"Exchange hashpartitioning\((?:{'|'.join(keys)})#.*?(\d+)\),.*\n(.*)",
            "".join(plans),
        )
        # Skip the inventory's single-key aggregations, which process at most a few rows per product.
        partition_counts = [
            int(count)
            for count, child_node in shuffles
            if not re.search(r"keys=\[\w+#\w+\]", child_node)
        ]
        assert partition_counts and min(partition_counts) >= 0.8 * ROWS / TASK_ROWS

    return check_partitions


def test_pending_files_partitions_scale_with_bronze_size(bronze, assert_spread):
    inventory_df = bronze.filter("day(ingestion_time) = 14")
    assert_spread(
        lambda: inventory_checks.pending_files(bronze, inventory_df),
        "product_id",
        "source_file",
    )


def test_reduce_by_key_aggregates_skewed_key_within_input_partitions(
    spark, as_at_scale, settings
):
    def count_by_key_and_partition(df):
        return df.groupBy("key", spark_partition_id().alias("task")).count()

    settings({ROWS_PER_TASK_KEY: TASK_ROWS})
    skewed_df = spark.range(ROWS, numPartitions=15).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key"
    )
    counts = values(
        reduce_by_key(skewed_df, ["key"], count_by_key_and_partition), "count"
    )
    assert sum(counts) == ROWS and max(counts) <= TASK_ROWS


def test_suspect_readings_partitions_scale_with_bronze_size(bronze, assert_spread):
    assert_spread(lambda: bronze_quality.suspect_readings(bronze), "product_id")


def test_merge_conflicts_partitions_scale_with_bronze_size(bronze, assert_spread):
    inventory_df = bronze.filter("day(ingestion_time) = 14")
    assert_spread(
        lambda: inventory_checks.merge_conflicts(bronze, inventory_df),
        "product_id",
        "source_file",
    )


def test_reconcile_stock_partitions_scale_with_event_count(bronze, assert_spread):
    key_exprs = "substring_index(source_file, '/', 1) || '/' AS store", "product_id"
    id_expr = "product_id * 100 + day(ingestion_time)"
    sales_df = bronze.selectExpr(
        f"{id_expr} AS sale_id",
        *key_exprs,
        "date(ingestion_time) AS sale_date",
        "entry_no AS units",
    )
    receipts_df = bronze.selectExpr(
        f"{id_expr} AS order_id",
        *key_exprs,
        "ingestion_time AS received_time",
        "2L AS units",
    )
    sales_df, receipts_df = sales_df.filter(
        "day(sale_date) IN (12, 16)"
    ), receipts_df.filter("day(received_time) = 14")
    assert_spread(
        lambda: orders.reconcile_stock(bronze, sales_df.union(sales_df), receipts_df),
        "store",
        "product_id",
    )
