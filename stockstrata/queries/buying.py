"""Purchasing queries for prioritizing products and alerts and planning replenishment."""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.jobs.migration import import_orders
from stockstrata.jobs.ordering import create_replenishment_orders
from stockstrata.plans import buying, orders
from stockstrata.queries.common_sql import (
    EXPORT_TIME,
    FILLED_CTE,
    LOW_STOCK_LEVEL,
    LOW_STOCK_REORDER_QTY,
    NEWEST_FIRST,
    STOCK_STATUS,
)
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse

_CHECKED = f"""closings AS (
    SELECT product_id, ingestion_time::DATE AS stock_date, stock, price
    FROM product_snapshots WHERE product_id IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, stock_date ORDER BY {NEWEST_FIRST}) = 1),
sound AS (
    SELECT product_id, stock_date, stock FROM closings WHERE stock >= 0
    WINDOW days AS (PARTITION BY product_id ORDER BY stock_date)
    QUALIFY lead(stock) OVER days IS NULL OR stock <= 16 * greatest(lag(stock) OVER days, lead(stock) OVER days, 10)),
steps AS (
    SELECT *, lag(stock) OVER days - stock AS decrease, lead(stock) OVER days AS next_stock,
           lead(stock_date) OVER days - stock_date AS days_to_next
    FROM sound WINDOW days AS (PARTITION BY product_id ORDER BY stock_date)),
products AS (
    SELECT product_id, arg_max(closings.stock, stock_date) AS stock,
           quantile_disc(price, 0.5) FILTER (price > 0 AND isfinite(price)) AS price,
           count(*) - count(steps.stock) AS ignored_closings,
           coalesce(sum(decrease) FILTER (decrease > 0), 0)::BIGINT AS sold_units,
           max(stock_date) FILTER (decrease > 0) AS last_sale_date,
           (max(stock_date) - coalesce(last_sale_date, min(stock_date)))::INT AS idle_days
    FROM closings LEFT JOIN steps USING (product_id, stock_date) GROUP BY product_id)"""

ABC_CLASSES_SQL = f"""
WITH {_CHECKED}, sales AS (SELECT *, sold_units * coalesce(price, 0) AS sold_value FROM products)
SELECT product_id, row_number() OVER best AS place, sold_units, sold_value,
       coalesce(sum(sold_value) OVER best, 0) / nullif(sum(sold_value) OVER (), 0) AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
       {STOCK_STATUS} AS stock_status, ignored_closings
FROM sales WINDOW best AS (ORDER BY sold_value DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by sales value to prioritize stock alerts."""
    return buying.abc_classes(dataset.snapshots(spark, data_dir))


DEAD_STOCK_SQL = f"""
WITH {_CHECKED}
SELECT product_id, stock, {STOCK_STATUS} AS stock_status, last_sale_date, idle_days, stock * price AS stock_value,
       ignored_closings
FROM products WHERE stock > 0 AND idle_days >= 21"""


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-stock products with no sales for at least three weeks and report their inventory value."""
    return buying.dead_stock(dataset.snapshots(spark, data_dir))


STOCKOUT_LOSSES_SQL = f"""
WITH {_CHECKED}
SELECT product_id, (sum(days_to_next) FILTER (stock = 0))::BIGINT AS days_out,
       sum(stock - next_stock) FILTER (stock > 0 AND next_stock <= stock)
           / sum(days_to_next) FILTER (stock > 0 AND next_stock <= stock) AS daily_sales,
       days_out * daily_sales AS lost_units, lost_units * any_value(price) AS lost_value,
       any_value(ignored_closings) AS ignored_closings
FROM steps JOIN (SELECT product_id, price, ignored_closings FROM products) USING (product_id)
GROUP BY product_id HAVING days_out > 0"""


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit sales and revenue lost to stockouts for each product."""
    return buying.stockout_losses(dataset.snapshots(spark, data_dir))


REORDER_FOLLOW_UP_SQL = f"""
WITH {_CHECKED}, events AS (
    SELECT stock, next_stock FROM steps WHERE next_stock > stock
    UNION ALL
    SELECT sound.stock, NULL FROM (FROM closings ANTI JOIN sound USING (product_id, stock_date))
    ASOF JOIN sound USING (product_id, stock_date))
SELECT {LOW_STOCK_LEVEL} AS alert_level, {LOW_STOCK_REORDER_QTY} AS reorder_qty, count(next_stock) AS refills,
       avg(next_stock - stock) AS avg_units, count(*) FILTER (next_stock - stock < {LOW_STOCK_REORDER_QTY}) AS below_suggestion,
       count(*) FILTER (next_stock < 10) AS still_low, count(*) FILTER (next_stock > 100) AS overstocked,
       count(*) - count(next_stock) AS ignored_closings
FROM events WHERE stock < 10 GROUP BY ALL"""


def reorder_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare restocks after low-stock alerts with the suggested reorder quantities."""
    return buying.reorder_follow_up(dataset.snapshots(spark, data_dir))


_STORE = "regexp_extract(source_file, '(?s).*/') AS store"

REPLENISHMENT_ORDERS_SQL = f"""
WITH {FILLED_CTE}, readings AS (
    SELECT {_STORE}, product_id, stock, ingestion_time,
           (SELECT max(ingestion_time) FROM product_snapshots) - INTERVAL 720 HOUR AS lapse
    FROM filled QUALIFY row_number() OVER (PARTITION BY store, product_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT store, product_id, stock, {LOW_STOCK_REORDER_QTY} AS reorder_qty,
       sum(if(received_time > ingestion_time, units, 0))::BIGINT AS received_units,
       sum(if(received_time IS NULL AND ordered_time >= lapse, units, 0))::BIGINT AS open_units,
       sum(if(received_time IS NULL AND ordered_time < lapse, units, 0))::BIGINT AS lapsed_units,
       greatest(reorder_qty - received_units - open_units, 0) AS order_units
FROM readings LEFT JOIN (SELECT DISTINCT * FROM purchase_orders WHERE units > 0) USING (store, product_id)
WHERE stock < 10 GROUP BY store, product_id, stock"""


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create purchase orders for each store's low stock, net of units on order or received since the snapshot."""
    lake = Lakehouse.scratch(spark)
    import_orders(lake, dataset.purchase_orders(spark, data_dir))
    return create_replenishment_orders(lake, dataset.snapshots(spark, data_dir))


SUPPLIER_LEAD_TIMES_SQL = """
WITH orders AS (
    SELECT coalesce(supplier, 'Unknown') AS supplier, date_diff('microsecond', ordered_time, received_time) AS took,
           date_diff('microsecond', ordered_time, max(greatest(ordered_time, received_time)) OVER ()) AS age
    FROM (SELECT DISTINCT * FROM purchase_orders)),
leads AS (SELECT supplier, list(took ORDER BY took) AS times FROM orders WHERE took > 0 GROUP BY ALL),
limits AS (SELECT supplier, times[(len(times) + 1) // 2] AS p50, times[(9 * len(times) + 9) // 10] AS p90 FROM leads)
SELECT supplier, count(*) FILTER (took > 0) AS delivered_orders, count(*) FILTER (took IS NULL) AS open_orders,
       count(*) FILTER (took <= 0) AS invalid_orders, avg(took) FILTER (took > 0) / 864e8 AS avg_lead_days,
       any_value(p50) / 864e8 AS median_lead_days, any_value(p90) / 864e8 AS p90_lead_days,
       count(*) FILTER (took IS NULL AND age > p90) AS overdue_orders
FROM orders LEFT JOIN limits USING (supplier) GROUP BY supplier"""


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead times and the number of overdue open orders per supplier."""
    return orders.compute_supplier_lead_times(dataset.purchase_orders(spark, data_dir))


STOCK_SHRINKAGE_SQL = f"""
WITH readings AS (
    SELECT {_STORE}, product_id, {EXPORT_TIME} AS exported, exported::DATE AS stock_date, stock
    FROM product_snapshots WHERE product_id IS NOT NULL AND stock IS NOT NULL AND exported IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, product_id, stock_date ORDER BY exported DESC, {NEWEST_FIRST}) = 1),
stretches AS (
    SELECT *, lag(exported) OVER shelf AS since, lag(stock) OVER shelf AS previous_stock FROM readings
    WINDOW shelf AS (PARTITION BY store, product_id ORDER BY stock_date) QUALIFY since IS NOT NULL),
events AS (
    SELECT DISTINCT * FROM daily_sales WHERE units > 0
    UNION ALL BY NAME SELECT DISTINCT * FROM purchase_orders WHERE units > 0),
sums AS (
    SELECT store, product_id, stock_date, previous_stock, stock,
           sum(if(received_time > since AND received_time <= exported, units, 0))::BIGINT AS received_units,
           sum(if(sale_date > since::DATE AND sale_date < stock_date, units, 0))::BIGINT AS sold_units,
           sum(if(sale_date IN (since::DATE, stock_date), units, 0))::BIGINT AS edge_units
    FROM stretches LEFT JOIN events USING (store, product_id) GROUP BY ALL)
SELECT * EXCLUDE (gap), if(gap > 0, gap, least(0, gap + edge_units)) AS unexplained_units
FROM (SELECT *, stock - previous_stock - received_units + sold_units AS gap FROM sums)"""


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's stock snapshots with its sales and receipts to find unexplained variances."""
    sales = dataset.daily_sales(spark, data_dir)
    receipts = dataset.purchase_orders(spark, data_dir)
    return orders.reconcile_stock(dataset.snapshots(spark, data_dir), sales, receipts)
