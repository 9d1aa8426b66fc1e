"""Queries for Gold reports, purchasing views and alert notifications."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockstrata.functions.times import time_literal, utc_now
from stockstrata.jobs import silver as silver_job
from stockstrata.jobs.gold import EXPORT_ORDER, REPORTS, run_gold
from stockstrata.jobs.job_log import job_log
from stockstrata.jobs.notifications import notify_low_stock
from stockstrata.jobs.summaries import update_category_totals
from stockstrata.plans import category_totals, gold, silver
from stockstrata.queries.common_sql import (
    ALERT_COLUMNS,
    ALERT_COUNTS,
    FILLED_CTE,
    LATEST_CTE,
    LOW_STOCK_REORDER_QTY,
    NEWEST_FIRST,
    STORED_CTE,
)
from stockstrata.sources import dataset
from stockstrata.sources.exports import export_sorted
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.workspace import materialize, new_work_folder

_MATCHED = f"""{LATEST_CTE}, matched AS (
    SELECT * FROM stored_inventory
    JOIN (SELECT product_id, title AS product_name, category, brand FROM latest) USING (product_id))"""

INVENTORY_SUMMARY_SQL = """
SELECT product_id, sum(stock)::BIGINT AS total_stock, avg(price) AS avg_price FROM stored_inventory GROUP BY ALL"""


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total stock and mean price per product."""
    return gold.inventory_summary(dataset.stored_inventory(spark, data_dir))


CATEGORY_ANALYSIS_SQL = f"WITH {_MATCHED} SELECT category, sum(stock)::BIGINT AS total_stock FROM matched GROUP BY ALL"


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total stock per category."""
    return gold.category_analysis(
        gold.category_stock_summary(*_load_products_and_inventory(spark, data_dir))
    )


CATEGORY_STOCK_SUMMARY_SQL = f"""
WITH {_MATCHED}
SELECT category, count(*) AS total_products, sum(stock)::BIGINT AS total_stock, avg(price) AS avg_price
FROM matched GROUP BY ALL"""


def category_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export product count, total stock and mean price per category, sorted by ascending stock."""
    report = gold.category_stock_summary(*_load_products_and_inventory(spark, data_dir))
    return export_sorted(
        report, new_work_folder(spark, "export"), EXPORT_ORDER["category_stock_summary"]
    )


STOCK_ALERT_COUNTS_SQL = (
    f"SELECT {ALERT_COUNTS}, low_stock_count > 0 AS send_alert FROM stored_inventory"
)


def stock_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report low-stock and overstock row counts, and whether to send an alert."""
    counts = gold.stock_alerts(dataset.stored_inventory(spark, data_dir))
    return counts.selectExpr("*", "low_stock_count > 0 AS send_alert")


LOW_STOCK_DETAIL_SQL = f"""
WITH {_MATCHED}
SELECT product_id, product_name, category, brand, stock, price, 'Low' AS stock_status, {ALERT_COLUMNS}
FROM matched WHERE stock < 10"""


def low_stock_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export low-stock product details, sorted by ascending stock."""
    products, inventory = _load_products_and_inventory(spark, data_dir)
    report = gold.low_stock_detail(products, silver.low_stock(inventory, utc_now()))
    return export_sorted(
        report, new_work_folder(spark, "export"), EXPORT_ORDER["low_stock_detail"]
    )


LOW_STOCK_BY_PRODUCT_SQL = f"""
WITH {_MATCHED} SELECT product_name, category, brand, stock, {ALERT_COLUMNS} FROM matched WHERE stock < 10"""


def low_stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-stock rows with product names from the registered Silver tables."""
    lake = _create_lakehouse_with_silver(spark, data_dir, "products", "low_stock")
    return gold.low_stock_by_product(
        spark.table(lake.products.name), spark.table(lake.low_stock.name)
    )


GOLD_REPORTS_SQL = f"""
SELECT report, product_id, category, total_products, total_stock, avg_price, low_stock_count, over_stock_count,
       stock, reorder_qty
FROM (SELECT 'inventory_summary' AS report, * FROM ({INVENTORY_SUMMARY_SQL})
      UNION ALL BY NAME SELECT 'category_analysis' AS report, * FROM ({CATEGORY_ANALYSIS_SQL})
      UNION ALL BY NAME SELECT 'category_stock_summary' AS report, * FROM ({CATEGORY_STOCK_SUMMARY_SQL})
      UNION ALL BY NAME SELECT 'stock_alerts' AS report, * FROM ({STOCK_ALERT_COUNTS_SQL})
      UNION ALL BY NAME SELECT 'low_stock_detail' AS report, * FROM ({LOW_STOCK_DETAIL_SQL}))"""


def gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job and union the main columns of its five tables, with the table name in ``report``."""
    lake = _create_lakehouse_with_silver(
        spark, data_dir, "products", "inventory", "low_stock", "over_stock"
    )
    run_gold(lake)
    reports = [
        lake.tables[f"gold.{name}"].read().withColumn("report", lit(name))
        for name in REPORTS
    ]
    return reduce(
        lambda acc, report: acc.unionByName(report, allowMissingColumns=True), reports
    ).select(
        "report",
        "product_id",
        "category",
        "total_products",
        "total_stock",
        "avg_price",
        "low_stock_count",
        "over_stock_count",
        "stock",
        "reorder_qty",
    )


# The reference query omits the message text.
LOW_STOCK_NOTIFICATIONS_SQL = f"""
WITH {LATEST_CTE}, {STORED_CTE}
SELECT product_id, coalesce(title, 'Unknown') AS product_name, stock AS current_stock, {ALERT_COLUMNS}
FROM stored LEFT JOIN (SELECT product_id, title FROM latest) USING (product_id) WHERE stock < 10"""


def low_stock_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ready-to-send message to the outbox for each low-stock product, if any."""
    products, inventory = _load_products_and_inventory(spark, data_dir)
    low_stock_count = gold.stock_alerts(inventory).first().low_stock_count
    return notify_low_stock(
        Lakehouse.scratch(spark).message_outbox, products, inventory, low_stock_count
    )


REORDER_PLAN_SQL = f"""
WITH {LATEST_CTE}, orders AS (
    SELECT *, {LOW_STOCK_REORDER_QTY} AS needed, if(minimum_order_quantity > needed, minimum_order_quantity, needed) AS units
    FROM latest WHERE stock < 10)
SELECT brand, count(*) AS products, count(*) FILTER (stock = 0) AS critical_products,
       count(*) FILTER (units > needed) AS raised_products, sum(units)::BIGINT AS order_units,
       sum(units * price) AS order_cost
FROM orders GROUP BY ALL"""


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a purchase plan per brand for low-stock products, respecting minimum order quantities."""
    return gold.reorder_plan(dataset.snapshots(spark, data_dir))


STOCK_VALUE_ROLLUP_SQL = f"""
WITH {LATEST_CTE}
SELECT CASE WHEN category IS NULL THEN 'total' WHEN brand IS NULL THEN 'category' ELSE 'brand' END AS grain,
       category, brand, count(*) AS products, sum(stock)::BIGINT AS total_stock,
       sum(stock * price) AS stock_value, {ALERT_COUNTS}
FROM latest GROUP BY ROLLUP (category, brand) HAVING count(*) > 0"""


def stock_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current stock, its value and alert counts by category and brand, with subtotals and a total."""
    return gold.stock_value_rollup(dataset.snapshots(spark, data_dir))


STORE_STOCK_SUMMARY_SQL = f"""
WITH {FILLED_CTE}, shelves AS (
    SELECT *, regexp_extract(source_file, '(?s).*/') AS folder,
           first_value(stock) OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) AS inventory_stock
    FROM filled QUALIFY row_number() OVER (PARTITION BY product_id, folder ORDER BY {NEWEST_FIRST}) = 1)
SELECT folder, count(*) AS total_products, sum(stock)::BIGINT AS total_stock, sum(stock * price) AS stock_value,
       {ALERT_COUNTS}, count(*) FILTER (stock < 10 AND inventory_stock >= 10) AS hidden_low_count
FROM shelves GROUP BY folder"""


def store_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock and alerts per store, including shortages masked by another store's newer snapshot."""
    return gold.store_stock_summary(dataset.snapshots(spark, data_dir))


TOP_OVERSTOCK_SQL = f"""
WITH {LATEST_CTE}
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY stock DESC, product_id))::INT AS place,
       product_id, title AS product_name, stock, stock - 100 AS excess_units, excess_units * price AS excess_value
FROM latest WHERE stock > 100 QUALIFY place <= 10"""


def top_overstock(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most overstocked products per category to prioritize for clearance."""
    return gold.top_overstock(dataset.snapshots(spark, data_dir))


CATEGORY_SUMMARY_INCREMENTAL_SQL = f"""
WITH {LATEST_CTE}, earlier AS (
    SELECT * FROM filled WHERE ingestion_time < '2025-03-25'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT category, count(*) FILTER (sign = 1) AS total_products, sum(if(sign = 1, stock, 0))::BIGINT AS total_stock,
       avg(price) FILTER (sign = 1) AS avg_price, sum(sign)::BIGINT AS product_change,
       sum(sign * stock)::BIGINT AS stock_change
FROM (SELECT *, 1 AS sign FROM latest UNION ALL SELECT *, -1 FROM earlier) GROUP BY ALL"""


def category_summary_incremental(
    spark: SparkSession, data_dir: str, stored_until: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Store category totals as of ``stored_until``, apply later rows incrementally, and report the changes."""
    lake = Lakehouse.scratch(spark)
    snapshots = dataset.snapshots(spark, data_dir)
    is_before_cutoff = col("ingestion_time") < time_literal(stored_until)
    previous_totals = update_category_totals(lake, snapshots.filter(is_before_cutoff))
    return category_totals.compare_totals(
        previous_totals,
        update_category_totals(lake, snapshots.filter(~is_before_cutoff)),
    )


GOLD_REPORT_FOLDERS_SQL = f"""
WITH {LATEST_CTE}, runs AS (SELECT unnest([1, 2]) AS run_no), inventory AS (
    SELECT 1 AS run_no, product_id, stock, category
    FROM stored_inventory LEFT JOIN (SELECT product_id, category FROM latest) USING (product_id)
    UNION ALL SELECT 2, product_id, stock, category FROM latest),
rows AS (SELECT *, category IS NOT NULL AS is_matched FROM runs LEFT JOIN inventory USING (run_no))
SELECT run_no, 'inventory_summary' AS report, count(DISTINCT product_id) AS row_count,
       coalesce(sum(stock), 0)::BIGINT AS total_stock, NULL::BIGINT AS low_stock_count, NULL::BIGINT AS over_stock_count
FROM rows GROUP BY run_no
UNION ALL SELECT run_no, unnest(['category_analysis', 'category_stock_summary']), count(DISTINCT category),
                 sum(if(is_matched, stock, 0))::BIGINT, NULL, NULL FROM rows GROUP BY run_no
UNION ALL SELECT run_no, 'low_stock_detail', count(*) FILTER (is_matched AND stock < 10),
                 sum(if(is_matched AND stock < 10, stock, 0))::BIGINT, NULL, NULL FROM rows GROUP BY run_no
UNION ALL SELECT run_no, 'stock_alerts', 1, NULL, {ALERT_COUNTS} FROM rows GROUP BY run_no"""


def gold_report_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Gold on the stored inventory, then the latest inventory, and query the reports by path after each run."""
    lake, run_summaries = Lakehouse.scratch(spark), []
    snapshots = dataset.snapshots(spark, data_dir)
    stored_inventory = dataset.stored_inventory(spark, data_dir)
    lake.products.replace(silver.products(snapshots))
    for run_no, inventory in enumerate(
        [stored_inventory, silver.latest_inventory(snapshots)], 1
    ):
        lake.inventory.replace(silver.with_status(inventory))
        for write_alerts in (silver_job.write_low_stock, silver_job.write_over_stock):
            write_alerts(lake, lake.inventory.read(), utc_now())
        run_gold(lake)
        run_summaries.append(
            materialize(
                spark.sql(
                    " UNION ALL ".join(
                        _report_by_path_sql(lake, run_no, report) for report in REPORTS
                    )
                )
            )
        )
    return reduce(DataFrame.union, run_summaries)


def _report_by_path_sql(lake: Lakehouse, run_no: int, report: str) -> str:
    """Build SQL that summarizes a report directly from its Parquet path, as a dashboard would."""
    stock_expr = f"coalesce(sum({'stock' if report == 'low_stock_detail' else 'total_stock'}), 0)"
    low_stock_expr = "NULL"
    over_stock_expr = "NULL"
    if report == "stock_alerts":
        stock_expr = "NULL"
        low_stock_expr = "sum(low_stock_count)"
        over_stock_expr = "sum(over_stock_count)"
    return f"""SELECT {run_no} AS run_no, '{report}' AS report, count(*) AS row_count, {stock_expr} AS total_stock,
        {low_stock_expr} AS low_stock_count, {over_stock_expr} AS over_stock_count FROM parquet.`{lake.root}/gold/{report}`"""


def _load_products_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return silver.products(
        dataset.snapshots(spark, data_dir)
    ), dataset.stored_inventory(spark, data_dir)


def _create_lakehouse_with_silver(
    spark: SparkSession, data_dir: str, *names: str
) -> Lakehouse:
    """Create a scratch lakehouse with the named Silver tables, using the stored inventory as is."""
    lake, now = Lakehouse.scratch(spark), utc_now()
    snapshots = dataset.snapshots(spark, data_dir)
    inventory = dataset.stored_inventory(spark, data_dir)
    writers = {
        "products": lambda: lake.products.replace(silver.products(snapshots)),
        "inventory": lambda: lake.inventory.replace(silver.with_status(inventory)),
        "low_stock": lambda: silver_job.write_low_stock(lake, inventory, now),
        "over_stock": lambda: silver_job.write_over_stock(lake, inventory, now),
    }
    with job_log(lake, "Silver") as log:
        log.steps_together(**{f"write_{name}": writers[name] for name in names})
    return lake
