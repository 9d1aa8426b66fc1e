"""Queries that merge into, validate and repair the inventory table."""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.jobs import inventory as inventory_job
from stockstrata.plans import inventory_checks, silver
from stockstrata.queries.common_sql import (
    EXPORT_TIME,
    FILLED_CTE,
    LATEST_CTE,
    NEWEST_FIRST,
    STOCK_STATUS,
    STORED_CTE,
)
from stockstrata.queries.scratch import create_lakehouse_with_inventory
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse

INVENTORY_FIRST_LOAD_SQL = f"""
WITH {FILLED_CTE}
SELECT product_id, stock, price, ingestion_time, source_file, {STOCK_STATUS} AS stock_status
FROM filled QUALIFY row_number() OVER (PARTITION BY product_id, source_file ORDER BY {NEWEST_FIRST}) = 1"""


def inventory_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the inventory table without a merge, with one row per product and file."""
    table = Lakehouse.scratch(spark).inventory
    inventory_job.merge_inventory_newer(
        table, silver.inventory_per_file(dataset.snapshots(spark, data_dir))
    )
    return table.read()


INVENTORY_UPSERT_LATEST_SQL = f"""
WITH {LATEST_CTE}, {STORED_CTE}, winners AS (
    SELECT * FROM (SELECT *, true AS is_stored FROM stored UNION ALL BY NAME SELECT *, false AS is_stored FROM latest)
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY ingestion_time DESC NULLS LAST, source_file DESC NULLS LAST, is_stored DESC) = 1)
SELECT product_id, stock, price, ingestion_time, source_file, {STOCK_STATUS} AS stock_status,
       CASE WHEN is_stored THEN 'kept' WHEN previous_stock IS NULL THEN 'inserted' ELSE 'updated' END
           AS merge_action,
       previous_stock
FROM winners LEFT JOIN (SELECT product_id, stock AS previous_stock FROM stored) USING (product_id)"""


def inventory_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest Bronze row per product; return the committed rows with merge action and previous stock."""
    table = create_lakehouse_with_inventory(spark, data_dir).inventory
    previous_inventory = table.read()
    inventory_job.upsert_inventory(
        table, silver.latest_inventory(dataset.snapshots(spark, data_dir))
    )
    return inventory_job.upserted_inventory(previous_inventory, table.read())


INVENTORY_MERGE_NEWER_SQL = f"""
WITH {LATEST_CTE}, source AS (SELECT product_id, stock, price, ingestion_time, source_file FROM latest), merged AS (
    SELECT s.*, 'updated' AS merge_action
    FROM source s JOIN stored_inventory t ON s.product_id = t.product_id AND s.ingestion_time > t.ingestion_time
    UNION ALL
    SELECT t.*, 'kept'
    FROM stored_inventory t ANTI JOIN source s ON s.product_id = t.product_id AND s.ingestion_time > t.ingestion_time
    UNION ALL
    SELECT s.*, 'inserted'
    FROM source s ANTI JOIN stored_inventory t ON s.product_id = t.product_id AND s.ingestion_time > t.ingestion_time)
SELECT * EXCLUDE (merge_action), {STOCK_STATUS} AS stock_status, merge_action FROM merged"""


def inventory_merge_newer(
    spark: SparkSession, data_dir: str, time_column: str = "ingestion_time"
) -> DataFrame:
    """Merge on product ID and a newer source timestamp; source rows that aren't newer don't match and are inserted."""
    table = create_lakehouse_with_inventory(spark, data_dir).inventory
    source = silver.latest_inventory(dataset.snapshots(spark, data_dir))
    return inventory_job.merge_inventory_newer(
        table, source, time_column=time_column
    ).outcome


SILVER_PENDING_FILES_SQL = """
WITH stored AS (SELECT product_id, max(ingestion_time) AS stored_time FROM stored_inventory GROUP BY ALL)
SELECT source_file, count(*) AS row_count, count(DISTINCT product_id) AS products,
       max(ingestion_time) AS last_ingested,
       count(DISTINCT product_id) FILTER (stored_time IS NULL OR ingestion_time > stored_time) AS newer_products
FROM product_snapshots ANTI JOIN stored_inventory USING (source_file) LEFT JOIN stored USING (product_id)
GROUP BY ALL"""


def silver_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Bronze files not referenced by the inventory, distinguishing new files from superseded ones."""
    has_inventory = dataset.has_table(spark, data_dir, "stored_inventory")
    inventory = dataset.stored_inventory(spark, data_dir) if has_inventory else None
    return inventory_checks.pending_files(dataset.snapshots(spark, data_dir), inventory)


MERGE_CONFLICTS_SQL = """
WITH source AS (
    SELECT product_id, source_file, max(ingestion_time) AS offered
    FROM product_snapshots ANTI JOIN stored_inventory USING (source_file) GROUP BY ALL),
targets AS (
    SELECT product_id, count(*) AS target_rows, count(*) FILTER (matches > 1) AS ambiguous_target_rows,
           max(matches) AS max_matches
    FROM (SELECT product_id,
                 (SELECT count(*) FROM source s WHERE s.product_id = t.product_id AND offered > ingestion_time)
                     AS matches
          FROM stored_inventory t)
    GROUP BY ALL),
sources AS (
    SELECT product_id, count(*) AS source_rows, count(*) FILTER (is_stale) AS stale_source_rows
    FROM (SELECT product_id,
                 NOT EXISTS (FROM stored_inventory t WHERE s.product_id = t.product_id AND offered > ingestion_time)
                     AS is_stale
          FROM source s)
    GROUP BY ALL)
SELECT product_id, source_rows, target_rows, ambiguous_target_rows, max_matches, stale_source_rows
FROM sources JOIN targets USING (product_id) WHERE ambiguous_target_rows > 0 OR stale_source_rows > 0"""


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products for which merging the pending files would be ambiguous or insert stale rows."""
    snapshots = dataset.snapshots(spark, data_dir)
    inventory = dataset.stored_inventory(spark, data_dir)
    return inventory_checks.merge_conflicts(snapshots, inventory)


INVENTORY_KEY_REPAIR_SQL = f"""
WITH {STORED_CTE}, totals AS (
    SELECT product_id, count(*) AS all_rows, sum(stock) AS all_stock FROM stored_inventory GROUP BY ALL)
SELECT stored.*, {STOCK_STATUS} AS stock_status, all_rows - 1 AS removed_rows, (all_stock - stock)::BIGINT AS removed_stock
FROM stored JOIN totals USING (product_id)"""


def inventory_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the inventory by product ID and report the rows and stock removed per product."""
    lake = create_lakehouse_with_inventory(spark, data_dir)
    removed_duplicates = inventory_job.deduplicate_inventory(lake)
    return inventory_checks.with_duplicate_totals(
        lake.inventory.read(), removed_duplicates
    )


INVENTORY_RECONCILIATION_SQL = f"""
WITH {LATEST_CTE}, {STORED_CTE}
SELECT product_id,
       CASE WHEN s.product_id IS NULL THEN 'missing' WHEN b.product_id IS NULL THEN 'orphan'
            WHEN s.ingestion_time IS NULL OR s.ingestion_time < b.ingestion_time THEN 'behind'
            WHEN s.ingestion_time > b.ingestion_time THEN 'ahead'
            WHEN (s.stock, s.price) <> (b.stock, b.price) THEN 'mismatch' END AS finding,
       s.stock AS stored_stock, s.ingestion_time AS stored_time,
       b.stock AS bronze_stock, b.ingestion_time AS bronze_time
FROM stored s FULL JOIN latest b USING (product_id) WHERE finding IS NOT NULL"""


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored inventory against Bronze and return the products with discrepancies."""
    snapshots = dataset.snapshots(spark, data_dir)
    inventory = dataset.stored_inventory(spark, data_dir)
    return inventory_checks.disagreements(snapshots, inventory)


INVENTORY_BY_EXPORT_TIME_SQL = f"""
WITH {LATEST_CTE}
SELECT product_id, stock, price, coalesce({EXPORT_TIME}, ingestion_time) AS effective_time, source_file,
       {STOCK_STATUS} AS stock_status, arrival_stock, arrival_stock <> stock AS differs
FROM filled JOIN (SELECT product_id, stock AS arrival_stock FROM latest) USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_time DESC, {NEWEST_FIRST}) = 1"""


def inventory_by_export_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's latest row by export time, so late-arriving files don't overwrite newer stock."""
    return inventory_checks.inventory_by_export_time(dataset.snapshots(spark, data_dir))


UNFOUNDED_CRITICAL_ALERTS_SQL = f"""
WITH known AS (
    SELECT product_id, stock AS last_known_stock, ingestion_time AS last_known_time, {STOCK_STATUS} AS last_known_status
    FROM product_snapshots WHERE stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT product_id, ingestion_time, source_file, last_known_stock, last_known_time, last_known_status
FROM product_snapshots LEFT JOIN known USING (product_id) WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1 AND stock IS NULL"""


def unfounded_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products flagged Critical only because their null stock defaulted to 0."""
    return inventory_checks.unfounded_critical_alerts(
        dataset.snapshots(spark, data_dir)
    )


STALE_PRODUCTS_SQL = f"""
WITH {LATEST_CTE}
SELECT product_id, title AS product_name, ingestion_time AS last_seen, source_file,
       ((SELECT max(ingestion_time) FROM product_snapshots)::DATE - ingestion_time::DATE)::INT AS days_silent,
       stock, {STOCK_STATUS} AS stock_status
FROM latest WHERE days_silent > 14"""


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products missing from the feed for over two weeks but still counted in reports."""
    return inventory_checks.stale_products(dataset.snapshots(spark, data_dir))
