import re

import pytest
from pyspark.sql.functions import expr, udf

from stockstrata.plans import gold, silver
from stockstrata.sources import dataset
from stockstrata.sources.workspace import materialize
from tests.plan_rules import only_scalable_writes
from tests.rows import day, get_physical_plan, make_snapshot, snapshots


def get_scanned_columns(df) -> list[set[str]]:
    """Return the columns read by each scan in the physical plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    ]


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})


def test_plan_rules_reject_unscalable_plans(spark):
    df = spark.range(9)
    unscalable_plans = {
        "all pairs": df.join(df.toDF("other"), expr("id < other")),
        "each row": df.select(udf(str, useArrow=False)("id")),
        "one task": df.selectExpr("row_number() OVER (ORDER BY id)"),
    }
    for expected_message, plan in unscalable_plans.items():
        with pytest.raises(
            AssertionError, match=expected_message
        ), only_scalable_writes():
            materialize(plan)


def test_stock_threshold_filters_are_pushed_down(spark, awkward_dir):
    inventory_df = dataset.stored_inventory(spark, awkward_dir)
    assert "LessThan(stock,10)" in get_physical_plan(
        silver.low_stock(inventory_df, day(1))
    )
    assert "GreaterThan(stock,100)" in get_physical_plan(
        silver.over_stock(inventory_df, day(1))
    )


def test_report_prunes_unused_columns(spark, awkward_dir):
    products_df = silver.products(dataset.snapshots(spark, awkward_dir))
    summary_df = gold.category_stock_summary(
        products_df, dataset.stored_inventory(spark, awkward_dir)
    )
    assert get_scanned_columns(gold.category_analysis(summary_df)) == [
        {"product_id", "stock"},
        {"product_id", "category", "ingestion_time", "source_file", "entry_no"},
    ]


def test_incremental_read_does_not_list_earlier_commits(spark, lake):
    for day_no in (1, 2, 3):
        lake.snapshots.append(snapshots(spark, make_snapshot(1, 5, on=day_no)))
    listed_commits = [
        {
            file.split("=")[-1][:10]
            for file in lake.snapshots.read_after(version).inputFiles()
        }
        for version in (2, 3)
    ]
    assert listed_commits == [{"0000000003"}, set()]
