"""Queries on how products, stock and prices changed over time."""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.jobs.silver import write_product_history
from stockstrata.plans import depletion, history, relisting
from stockstrata.queries.common_sql import (
    ALERT_COUNTS,
    CALENDAR_CTE,
    CLOSINGS_CTE,
    FILLED_CTE,
    NEWEST_FIRST,
    STATES_CTE,
    STOCK_STATUS,
)
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse

_BY_LOAD = "loads AS (PARTITION BY product_id ORDER BY ingestion_time)"
_BY_READING = (
    "readings AS (PARTITION BY product_id ORDER BY ingestion_time, source_file)"
)
_LAST_ENTRY = "row_number() OVER (PARTITION BY product_id, ingestion_time, source_file ORDER BY entry_no DESC) = 1"

PRODUCT_HISTORY_SQL = f"""
WITH {STATES_CTE}, changes AS (
    SELECT * FROM states WINDOW {_BY_LOAD}
    QUALIFY [title, category, brand] IS DISTINCT FROM lag([title, category, brand]) OVER loads)
SELECT product_id, row_number() OVER loads AS version_no, title AS product_name, category, brand,
       ingestion_time AS valid_from, lead(ingestion_time) OVER loads AS valid_to
FROM changes WINDOW {_BY_LOAD}"""


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each product's name, category and brand."""
    lake = Lakehouse.scratch(spark)
    write_product_history(lake, dataset.snapshots(spark, data_dir))
    return lake.product_history.read()


MERGE_COUNTS_BY_LOAD_SQL = f"""
WITH {STATES_CTE}, steps AS (
    SELECT ingestion_time, row_number() OVER loads AS place,
           stock <> lag(stock) OVER loads OR price <> lag(price) OVER loads AS differs
    FROM states WINDOW {_BY_LOAD})
SELECT ingestion_time, count(*) FILTER (place = 1) AS inserted, count(*) FILTER (place > 1) AS updated,
       count(*) FILTER (differs) AS changed, (sum(inserted) OVER (ORDER BY ingestion_time))::BIGINT AS inventory_rows
FROM (SELECT DISTINCT ingestion_time FROM product_snapshots) LEFT JOIN steps USING (ingestion_time)
GROUP BY ingestion_time"""


def merge_counts_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the number of inventory rows each load would have inserted, updated and actually changed."""
    return history.merge_counts_by_load(dataset.snapshots(spark, data_dir))


MONTH_END_INVENTORY_SQL = f"""
WITH {FILLED_CTE}, {CALENDAR_CTE}
SELECT month_end, product_id, stock, price, ingestion_time, {STOCK_STATUS} AS stock_status
FROM (SELECT DISTINCT last_day(stock_date) AS month_end FROM calendar)
JOIN filled ON ingestion_time::DATE <= month_end
QUALIFY row_number() OVER (PARTITION BY month_end, product_id ORDER BY {NEWEST_FIRST}) = 1"""


def month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the inventory as of the end of each month."""
    return history.month_end_inventory(dataset.snapshots(spark, data_dir))


DAILY_CATEGORY_STOCK_SQL = f"""
WITH {FILLED_CTE}, {CALENDAR_CTE}, days AS (
    SELECT stock_date, category, stock FROM calendar JOIN filled ON ingestion_time::DATE <= stock_date
    QUALIFY row_number() OVER (PARTITION BY stock_date, product_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT stock_date, category, count(*) AS total_products, sum(stock)::BIGINT AS total_stock, {ALERT_COUNTS}
FROM days GROUP BY ALL"""


def daily_category_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily category report and its alert counts for trend charts."""
    return history.daily_category_stock(dataset.snapshots(spark, data_dir))


STOCK_MOVEMENTS_SQL = f"""
SELECT product_id, ingestion_time, source_file, lag(ingestion_time) OVER readings AS previous_time,
       lag(stock) OVER readings AS previous_stock, stock, stock - previous_stock AS stock_change,
       if(stock_change > 0, 'restock', 'depletion') AS movement
FROM (SELECT * FROM product_snapshots WHERE product_id IS NOT NULL AND stock IS NOT NULL QUALIFY {_LAST_ENTRY})
WINDOW {_BY_READING} QUALIFY stock_change <> 0"""


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a ledger of restocks and depletions from successive stock readings."""
    return history.stock_movements(dataset.snapshots(spark, data_dir))


STOCK_STATUS_TRANSITIONS_SQL = f"""
WITH {STATES_CTE}, moves AS (
    SELECT product_id, category, lag({STOCK_STATUS}) OVER loads AS from_status, {STOCK_STATUS} AS to_status
    FROM states WINDOW {_BY_LOAD})
SELECT category, from_status, to_status, count(*) AS transitions, count(DISTINCT product_id) AS products,
       transitions / sum(transitions) OVER (PARTITION BY category, from_status) AS share
FROM moves WHERE from_status IS NOT NULL GROUP BY category, from_status, to_status"""


def stock_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock status transitions (Low, Normal, Over) between consecutive loads, per category."""
    return history.status_transitions(dataset.snapshots(spark, data_dir))


LOW_STOCK_EPISODES_SQL = f"""
WITH states AS (
    SELECT * FROM product_snapshots WHERE product_id IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_time ORDER BY {NEWEST_FIRST}) = 1),
spells AS (
    SELECT *, count(*) FILTER (stock >= 10) OVER loads AS spell, lead(ingestion_time) OVER loads AS next_time
    FROM states WINDOW {_BY_LOAD})
SELECT product_id, min(ingestion_time) AS start_time, last(next_time ORDER BY ingestion_time) AS end_time,
       count(*) AS loads, min(stock) AS lowest_stock,
       date_diff('microsecond', start_time, end_time) / 3.6e9 AS hours_low
FROM spells WHERE stock < 10 GROUP BY product_id, spell"""


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-stock episode with its start time, minimum stock and restock time."""
    return history.low_stock_episodes(dataset.snapshots(spark, data_dir))


PRICE_CHANGES_SQL = f"""
WITH prices AS (
    SELECT *, lag(price) OVER readings AS before, row_number() OVER readings AS place
    FROM (SELECT * FROM product_snapshots WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price)
          QUALIFY {_LAST_ENTRY})
    WINDOW {_BY_READING})
SELECT product_id, arg_min(price, place) AS first_price, arg_max(price, place) AS last_price,
       min(price) AS min_price, max(price) AS max_price, count(*) FILTER (price > before) AS rises,
       count(*) FILTER (price < before) AS cuts, max(ingestion_time) FILTER (price <> before) AS last_change_time
FROM prices GROUP BY ALL"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each product's price range and number of price changes."""
    return history.price_changes(dataset.snapshots(spark, data_dir))


DAYS_OF_COVER_SQL = f"""
WITH {CLOSINGS_CTE}, totals AS (
    SELECT product_id, arg_max(stock, stock_date) AS stock, coalesce(sum(gap_days), 0)::INT AS observed_days,
           coalesce(sum(decrease) FILTER (decrease > 0), 0)::BIGINT AS depleted_units
    FROM closings GROUP BY ALL)
SELECT *, depleted_units / nullif(observed_days, 0) AS daily_depletion,
       greatest(stock, 0) / nullif(daily_depletion, 0) AS cover_days
FROM totals"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each product's stock will last at its mean depletion rate."""
    return depletion.days_of_cover(dataset.snapshots(spark, data_dir))


SMOOTHED_DEPLETION_RATE_SQL = f"""
WITH {CLOSINGS_CTE}, observed AS (
    SELECT product_id, list(decrease / gap_days ORDER BY stock_date) FILTER (decrease >= 0) AS rates,
           arg_max(stock, stock_date) AS stock
    FROM closings GROUP BY ALL)
SELECT product_id, len(rates) AS observations,
       list_reduce(rates, lambda smoothed, rate: 0.3 * rate + 0.7 * smoothed) AS smoothed_rate, stock,
       if(stock < 10, 0, (stock - 9) / nullif(smoothed_rate, 0)) AS days_until_low
FROM observed WHERE len(rates) > 0"""


def smoothed_depletion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exponentially smoothed daily depletion rate and projected days until low stock."""
    return depletion.smoothed_depletion(dataset.snapshots(spark, data_dir))


RELISTED_PRODUCT_GROUPS_SQL = """
WITH RECURSIVE labels AS (
    SELECT DISTINCT product_id, lower(trim(title, ' ')) AS title, lower(trim(brand, ' ')) AS brand
    FROM product_snapshots WHERE product_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.product_id, b.product_id AS other
    FROM labels a JOIN labels b USING (title, brand) WHERE title <> '' AND brand <> ''),
reached AS (
    SELECT product_id, product_id AS origin FROM labels
    UNION SELECT other, origin FROM reached JOIN links USING (product_id) WHERE origin < other)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY product_id"""


def relisted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relisted product IDs into connected components by current or historical title and brand."""
    return relisting.product_groups(dataset.snapshots(spark, data_dir))
