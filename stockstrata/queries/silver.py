"""Queries that build the Silver tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockstrata.functions.times import time_literal, utc_now
from stockstrata.jobs import silver as silver_job
from stockstrata.plans import gold, silver
from stockstrata.plans.readings import drop_null_product_ids
from stockstrata.queries.common_sql import (
    ALERT_COLUMNS,
    ALERT_COUNTS,
    FILLED_CTE,
    LATEST_CTE,
    NEWEST_FIRST,
    STOCK_STATUS,
    STORED_NEWEST_FIRST,
)
from stockstrata.queries.scratch import (
    register_bronze_table,
    create_lakehouse_with_inventory,
)
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import SnapshotTable

SILVER_REFRESH_SQL = f"""
WITH {LATEST_CTE}, incoming AS (
    SELECT product_id, stock, price, ingestion_time, source_file
    FROM filled ANTI JOIN stored_inventory USING (source_file)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1),
inventory AS (
    SELECT * FROM (FROM stored_inventory UNION ALL BY NAME FROM incoming)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {STORED_NEWEST_FIRST}) = 1)
SELECT inventory.*, {STOCK_STATUS} AS stock_status, title AS product_name, category, brand, {ALERT_COLUMNS}
FROM inventory LEFT JOIN (SELECT product_id, title, category, brand FROM latest) USING (product_id)"""


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on the stored inventory and return the four Silver tables joined on product ID."""
    lake = create_lakehouse_with_inventory(spark, data_dir)
    register_bronze_table(lake, data_dir)
    silver_job.run_silver(lake)
    alerts = lake.low_stock.read().unionByName(lake.over_stock.read())
    return (
        lake.inventory.read()
        .join(
            lake.products.read().select(
                "product_id", "product_name", "category", "brand"
            ),
            "product_id",
            "left",
        )
        .join(
            alerts.select("product_id", "alert_level", "reorder_qty"),
            "product_id",
            "left",
        )
    )


INCREMENTAL_RUNS_SQL = f"""
WITH arrived AS (
    SELECT *, CASE WHEN ingestion_time < '2025-02-01' THEN 1 WHEN ingestion_time < '2025-03-01' THEN 2 ELSE 3 END
              AS run
    FROM product_snapshots),
taken AS (SELECT * FROM arrived QUALIFY run = min(run) OVER (PARTITION BY source_file)),
runs AS (SELECT unnest([1, 2, 3, 4]) AS run_no),
inventories AS (
    SELECT run_no, run, product_id, coalesce(stock, 0) AS stock,
           min(run) OVER (PARTITION BY product_id) AS first_run
    FROM runs JOIN taken ON run <= run_no WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, product_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT run_no, (SELECT count(DISTINCT source_file) FROM taken WHERE taken.run = run_no) AS new_files,
       count(*) FILTER (first_run = run_no) AS inserted,
       count(*) FILTER (run = run_no AND first_run < run_no) AS updated,
       count(product_id) AS products, coalesce(sum(stock), 0)::BIGINT AS total_stock, {ALERT_COUNTS}
FROM runs LEFT JOIN inventories USING (run_no) GROUP BY run_no"""


def incremental_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2025, 2, 1), datetime(2025, 3, 1)),
) -> DataFrame:
    """Run Silver on Bronze as of each of ``run_times``, then twice on the full table; return each run's counts."""
    lake = Lakehouse.scratch(spark)
    snapshots = dataset.snapshots(spark, data_dir)
    cutoff_filters = [
        col("ingestion_time") < time_literal(run_time) for run_time in sorted(run_times)
    ]
    for previous_filter, current_filter in pairwise(
        [lit(False), *cutoff_filters, lit(True)]
    ):
        lake.snapshots.append(snapshots.filter(current_filter & ~previous_filter))
        silver_job.run_silver(lake)
    silver_job.run_silver(lake)
    return lake.silver_runs.read().drop("run_time")


CLEAN_SNAPSHOTS_SQL = f"""
WITH {FILLED_CTE}
SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY product_id, source_file ORDER BY {NEWEST_FIRST}) = 1"""


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop Bronze rows with a null product ID, fill nulls with defaults, and deduplicate by product and file."""
    return silver.clean(dataset.snapshots(spark, data_dir))


REJECTED_SNAPSHOT_ROWS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER rivals AS place,
           CASE WHEN product_id IS NULL THEN 'null_id'
                WHEN rank() OVER rivals = 1 THEN 'repeat'
                WHEN stock IS DISTINCT FROM first_value(stock) OVER rivals
                     OR price IS DISTINCT FROM first_value(price) OVER rivals THEN 'conflict'
                ELSE 'superseded' END AS reason
    FROM product_snapshots WINDOW rivals AS (PARTITION BY product_id, source_file ORDER BY {NEWEST_FIRST}))
SELECT ingestion_time, source_file, entry_no, product_id, stock, price, reason, count(*) AS dropped_copies
FROM ranked WHERE product_id IS NULL OR place > 1 GROUP BY ALL"""


def rejected_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every Bronze row dropped during cleaning, with its rejection reason."""
    lake = Lakehouse.scratch(spark)
    silver_job.quarantine_rejected_rows(lake, dataset.snapshots(spark, data_dir))
    return lake.rejected_rows.read().select(
        "ingestion_time",
        "source_file",
        "entry_no",
        "product_id",
        "stock",
        "price",
        "reason",
        "dropped_copies",
    )


PRODUCT_DIMENSION_SQL = f"""
WITH {LATEST_CTE} SELECT product_id, title AS product_name, category, brand, source_file FROM latest"""


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the products table from each product's latest Bronze row."""
    lake = Lakehouse.scratch(spark)
    silver_job.rebuild_products(lake, dataset.snapshots(spark, data_dir))
    return lake.products.read().select(*silver.PRODUCT_COLUMNS)


# Both alert SQL statements omit alert_time because it depends on when the query runs.
LOW_STOCK_ALERTS_SQL = f"SELECT *, {STOCK_STATUS} AS stock_status, {ALERT_COLUMNS} FROM stored_inventory WHERE stock < 10"


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the low-stock table with inventory rows where stock < 10, adding alert level and reorder quantity."""
    lake = Lakehouse.scratch(spark)
    silver_job.write_low_stock(
        lake, dataset.stored_inventory(spark, data_dir), utc_now()
    )
    return lake.low_stock.read()


OVER_STOCK_ALERTS_SQL = f"SELECT *, {STOCK_STATUS} AS stock_status, {ALERT_COLUMNS} FROM stored_inventory WHERE stock > 100"


def over_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the overstock table with inventory rows where stock > 100, adding alert level and a reorder hold."""
    lake = Lakehouse.scratch(spark)
    silver_job.write_over_stock(
        lake, dataset.stored_inventory(spark, data_dir), utc_now()
    )
    return lake.over_stock.read()


LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS table_name, count(*) AS row_count FROM product_snapshots
UNION ALL SELECT 'products', count(DISTINCT product_id) FROM product_snapshots
UNION ALL SELECT 'inventory', count(*) FROM stored_inventory
UNION ALL SELECT 'low_stock', count(*) FROM stored_inventory WHERE stock < 10
UNION ALL SELECT 'over_stock', count(*) FROM stored_inventory WHERE stock > 100"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in Bronze and the four Silver tables to verify a run."""
    snapshots = dataset.snapshots(spark, data_dir)
    inventory = dataset.stored_inventory(spark, data_dir)
    return gold.count_table_rows(
        {
            "bronze": snapshots,
            "products": drop_null_product_ids(snapshots)
            .select("product_id")
            .distinct(),
            "inventory": inventory,
            "low_stock": silver.low_stock(inventory, utc_now()),
            "over_stock": silver.over_stock(inventory, utc_now()),
        }
    )


TABLE_PUBLISH_REPLACE_SQL = f"""
SELECT unnest(['name', 'path']) AS read_by, *
FROM (SELECT {STOCK_STATUS} AS stock_status, count(*) AS row_count, sum(stock)::BIGINT AS total_stock
      FROM stored_inventory GROUP BY ALL)"""


def table_publish_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table, overwrite it from itself with an added column, and query it in SQL by name and by path."""
    lake = Lakehouse.scratch(spark)
    table = SnapshotTable(spark, lake.inventory.folder, lake.inventory.name)
    table.replace(dataset.stored_inventory(spark, data_dir))
    new_version = table.replace(silver.with_status(table.read_by_name()))
    by_name, by_path = (
        spark.sql(
            f"""SELECT '{read_by}' AS read_by, stock_status, count(*) AS row_count, sum(stock) AS total_stock
                FROM {source} GROUP BY stock_status"""
        )
        for read_by, source in [
            ("name", table.name),
            ("path", f"parquet.`{new_version.data_folder}`"),
        ]
    )
    return by_name.unionByName(by_path)
