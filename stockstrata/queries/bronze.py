"""Queries for Bronze ingestion, maintenance and profiling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, to_date

from stockstrata.functions.times import time_literal
from stockstrata.jobs.bronze import compact_bronze, run_bronze
from stockstrata.jobs.summaries import update_product_sketches
from stockstrata.plans import bronze_quality, carried_fields, deliveries, gold, sketches
from stockstrata.queries.common_sql import (
    CALENDAR_CTE,
    ELEMENTS_CTE,
    EXPORT_TIME,
    LATEST_CTE,
    PARSED_CTE,
    as_bigint,
    as_double,
)
from stockstrata.queries.scratch import register_bronze_table
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import COMMIT_COLUMN

BRONZE_SCHEMA_EVOLUTION_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT source_file, entry_no, if(modified_time < '2025-04-01', 1, 2) AS batch_no,
       element ->> '$.sku' AS sku, element ->> '$.description' AS description,
       if(json_type(element, '$.tags') = 'ARRAY', json_array_length(element, '$.tags'), NULL)::INT AS tag_count,
       if(json_type(element, '$.dimensions.width') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          element ->> '$.dimensions.width', NULL)::DOUBLE AS width
FROM elements WHERE is_latest"""


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Ingest older files, then newer files that extend the schema, and read the added fields from Bronze."""
    lake = Lakehouse.scratch(spark)
    files = dataset.landed_files(spark, data_dir)
    first_batch = deliveries.get_latest_writes(files).filter(
        col("modified_time") < time_literal(second_batch_from)
    )
    run_bronze(lake, deliveries.with_bodies(first_batch, files))
    run_bronze(lake, files)
    bronze = lake.snapshots.read_by_name()
    batch_no = col(COMMIT_COLUMN).cast("int").alias("batch_no")
    return bronze.select(
        "source_file", "entry_no", batch_no, *carried_fields.product_detail_columns()
    )


BRONZE_TYPED_FIELDS_SQL = f"""
WITH {ELEMENTS_CTE}, products AS (
    SELECT {as_bigint("element ->> '$.id'")} AS product_id, coalesce({as_bigint("element ->> '$.stock'")}, 0) AS stock,
           list_distinct(element ->> '$.tags[*]') AS tags,
           {as_double("element ->> '$.dimensions.width'")} AS width,
           {as_double("element ->> '$.dimensions.height'")} AS height,
           {as_double("element ->> '$.dimensions.depth'")} AS depth,
           width > 0 AND height > 0 AND depth > 0 AS is_measured
    FROM elements WHERE is_latest AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY modified_time DESC, source_file DESC, entry_no DESC) = 1)
SELECT tag, count(*) AS products, sum(stock)::BIGINT AS total_stock, count(*) FILTER (stock < 10) AS low_stock_count,
       count(*) FILTER (is_measured) AS measured_products,
       sum(if(is_measured AND stock > 0, width * height * depth * stock, 0)) AS stock_volume
FROM (SELECT *, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM products) GROUP BY tag"""


def bronze_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze with tags and dimensions as typed columns, and report stock and shelf volume per tag."""
    lake = Lakehouse.scratch(spark)
    run_bronze(
        lake,
        dataset.landed_files(spark, data_dir),
        backdate=True,
        typed_fields=gold.TAG_REPORT_FIELDS,
    )
    return gold.stock_by_tag(lake.snapshots.read_by_name())


RELOAD_REWRITTEN_FILES_SQL = f"""
WITH {PARSED_CTE}, loads AS (SELECT source_file, max(ingestion_time) AS loaded FROM product_snapshots GROUP BY ALL)
SELECT source_file, entry_no, modified_time, if(loaded IS NULL, 'new', 'rewritten') AS reason,
       product_id, stock, price
FROM parsed LEFT JOIN loads USING (source_file) WHERE is_latest AND (loaded IS NULL OR modified_time > loaded)"""


def reload_rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files that are new or modified since their last load and return the appended rows."""
    lake = Lakehouse.scratch(spark)
    initial_commit = lake.snapshots.append(dataset.snapshots(spark, data_dir))
    run_bronze(lake, dataset.landed_files(spark, data_dir), reload_rewritten=True)
    appended = lake.snapshots.read_after(initial_commit.version)
    if "load_reason" not in appended.columns:
        appended = appended.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) modified_time", "string(NULL) load_reason"
        )
    return appended.selectExpr(
        "source_file",
        "entry_no",
        "modified_time",
        "load_reason AS reason",
        "product_id",
        "stock",
        "price",
    )


BRONZE_COMPACTION_SQL = """
SELECT ingestion_time::DATE AS ingest_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT source_file) AS source_files, coalesce(sum(stock), 0)::BIGINT AS total_stock
FROM (SELECT *, count(*) AS copies FROM product_snapshots GROUP BY ALL) GROUP BY ALL"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze by ingestion date, dropping duplicate appends, and compare daily counts before and after."""
    lake = Lakehouse.scratch(spark)
    register_bronze_table(lake, data_dir)
    compact_bronze(lake)
    before = dataset.snapshots(spark, data_dir).groupBy(
        to_date("ingestion_time").alias("ingest_date")
    )
    after = lake.snapshots.read().groupBy("ingest_date")
    return before.agg(count("*").alias("rows_before")).join(
        after.agg(
            expr("count(*) AS rows_after"),
            expr("count(DISTINCT source_file) AS source_files"),
            expr("coalesce(sum(stock), 0) AS total_stock"),
        ),
        "ingest_date",
    )


LOAD_QUALITY_PROFILE_SQL = """
SELECT ingestion_time, count(*) AS row_count, count(DISTINCT source_file) AS files,
       count(DISTINCT product_id) AS products, count(*) - count(DISTINCT (source_file, entry_no)) AS repeated_rows,
       count(*) - count(product_id) AS null_ids, count(*) - count(title) AS null_titles,
       count(*) - count(category) AS null_categories, count(*) - count(brand) AS null_brands,
       count(*) - count(price) AS null_prices, count(*) - count(stock) AS null_stocks,
       count(*) FILTER (stock < 0) AS negative_stocks, count(*) FILTER (price < 0) AS negative_prices
FROM product_snapshots GROUP BY ALL"""


def load_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load's volume, duplicate rows, nulls and invalid values."""
    return bronze_quality.load_profile(dataset.snapshots(spark, data_dir))


DAILY_LOAD_VOLUME_SQL = f"""
WITH {CALENDAR_CTE}, days AS (
    SELECT stock_date AS ingest_date, count(DISTINCT source_file) AS files, count(source_file) AS row_count
    FROM calendar LEFT JOIN product_snapshots ON ingestion_time::DATE = stock_date GROUP BY ALL)
SELECT *, median(files) OVER (ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_files,
       CASE WHEN files = 0 THEN 'missing' WHEN files * 1.5 < usual_files THEN 'short'
            WHEN files > usual_files * 1.5 THEN 'surge' ELSE 'usual' END AS verdict
FROM days"""


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates with no files loaded or a file count far from the median of the previous seven days."""
    return bronze_quality.daily_volume(dataset.snapshots(spark, data_dir))


FILE_ARRIVAL_LAG_SQL = f"""
WITH loads AS (
    SELECT source_file, min(ingestion_time) AS loaded, date_diff('microsecond', {EXPORT_TIME}, loaded) / 1e6 AS lag
    FROM product_snapshots GROUP BY source_file)
SELECT regexp_extract(source_file, '(?s).*/') AS folder, count(*) AS files, count(*) - count(lag) AS undated_files,
       count(*) FILTER (lag > 86400) AS late_files, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       max(loaded) AS last_loaded
FROM loads GROUP BY ALL"""


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export-to-ingestion lag per store folder, and count files with a lag of over a day."""
    return bronze_quality.arrival_lag(dataset.snapshots(spark, data_dir))


STORE_DELIVERY_GAPS_SQL = """
WITH gaps AS (
    SELECT *, date_diff('microsecond', lag(ingestion_time) OVER store, ingestion_time) / 3.6e9 AS gap,
           date_diff('microsecond', ingestion_time, max(ingestion_time) OVER ()) / 3.6e9 AS age
    FROM (SELECT DISTINCT regexp_extract(source_file, '(?s).*/') AS folder, ingestion_time FROM product_snapshots)
    WINDOW store AS (PARTITION BY folder ORDER BY ingestion_time))
SELECT folder, count(*) AS loads, avg(gap) AS avg_gap_hours, max(gap) AS longest_gap_hours,
       max(ingestion_time) AS last_delivery, min(age) AS silent_hours,
       silent_hours > 24 AND silent_hours > coalesce(longest_gap_hours, 0) AS is_overdue
FROM gaps GROUP BY folder"""


def store_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery intervals per store and flag stale feeds masked by other stores' successful loads."""
    return bronze_quality.delivery_gaps(dataset.snapshots(spark, data_dir))


LABEL_VARIANTS_SQL = f"""
WITH {LATEST_CTE}, spellings AS (
    SELECT label, spelling, count(*) AS products, sum(stock)::BIGINT AS total_stock
    FROM (SELECT stock, unnest(['category', 'brand']) AS label, unnest([category, brand]) AS spelling FROM latest)
    GROUP BY ALL)
SELECT label, spelling, first(spelling) OVER alike AS usual_spelling, products, total_stock
FROM spellings WINDOW alike AS (PARTITION BY label, lower(trim(spelling, ' ')) ORDER BY products DESC, spelling)
QUALIFY row_number() OVER alike > 1"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category and brand variants that split report groups, each with its most common spelling."""
    return bronze_quality.label_variants(dataset.snapshots(spark, data_dir))


SUSPECT_READINGS_SQL = """
WITH readings AS (SELECT DISTINCT * FROM product_snapshots WHERE product_id IS NOT NULL), sorted AS (
    SELECT product_id, list(price ORDER BY price) FILTER (price > 0 AND isfinite(price)) AS prices,
           list(stock ORDER BY stock) FILTER (stock > 0) AS stocks
    FROM readings GROUP BY ALL),
usual AS (
    SELECT product_id, prices[(len(prices) + 1) // 2] AS usual_price, stocks[(len(stocks) + 1) // 2] AS usual_stock
    FROM sorted)
SELECT ingestion_time, source_file, entry_no, product_id, price, usual_price, stock, usual_stock,
       (NOT isfinite(price) OR price <= 0 OR price > 16 * usual_price OR price < usual_price / 16) IS TRUE
           AS bad_price,
       (stock < 0 OR stock > 16::HUGEINT * usual_stock) IS TRUE AS bad_stock
FROM readings JOIN usual USING (product_id) WHERE bad_price OR bad_stock"""


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price and stock values that are invalid or outliers relative to the product's median."""
    return bronze_quality.suspect_readings(dataset.snapshots(spark, data_dir))


FREQUENT_PRODUCTS_SQL = """
SELECT product_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM product_snapshots WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY estimated_rows * 1000 >= total_rows"""


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: products that account for at least 0.1% of rows and would skew a merge."""
    return bronze_quality.frequent_products(dataset.snapshots(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct products per category by day, by month and overall, from stored daily sketches."""
    daily_sketches = update_product_sketches(
        Lakehouse.scratch(spark), dataset.snapshots(spark, data_dir)
    )
    return sketches.estimate_distinct_products(daily_sketches)


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stock and price percentiles per category to check whether the fixed thresholds fit the data."""
    return sketches.stock_and_price_quantiles(dataset.snapshots(spark, data_dir))
