"""Queries on files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.jobs import intake
from stockstrata.jobs.run_log import log_hourly_fetches
from stockstrata.plans import deliveries
from stockstrata.queries.common_sql import (
    ELEMENTS_CTE,
    WRITES_CTE,
    as_bigint,
    as_double,
)
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse

INGEST_GATE_RUN_LOG_SQL = f"""
WITH {WRITES_CTE}, hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(modified_time)), max(modified_time), INTERVAL 1 HOUR))
           AS start_time
    FROM writes)
SELECT start_time, 'hourly_fetch@' || strftime(start_time, '%Y-%m-%dT%H:%M:%S') AS run_id,
       if(count(source_file) > 0, 'Succeeded', 'Failed') AS status, count(source_file) AS rows_written,
       if(count(source_file) = 0, 'NO_DATA_FOUND', NULL) AS error_code
FROM hours LEFT JOIN writes ON date_trunc('hour', modified_time) = start_time GROUP BY start_time"""


def ingest_gate_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each hourly fetch as succeeded, or as failed if it delivered no files."""
    lake = Lakehouse.scratch(spark)
    log_hourly_fetches(lake, dataset.landed_files(spark, data_dir))
    return lake.run_log.read().select(
        "start_time", "run_id", "status", "rows_written", "error_code"
    )


LANDING_FILE_AUDIT_SQL = f"""
WITH {WRITES_CTE}
SELECT source_file, modified_time, strlen(body) AS size_bytes,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document, '$.products') IS DISTINCT FROM 'ARRAY' THEN 'no_products'
            WHEN json_array_length(document, '$.products') = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(json_array_length(document, '$.products'), 0)::BIGINT AS entries, is_latest,
       source_file IN (SELECT source_file FROM product_snapshots) AS already_loaded
FROM writes"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file delivery as ok, empty, no_products or malformed, and quarantine invalid files."""
    files = dataset.landed_files(spark, data_dir)
    snapshots = dataset.snapshots(spark, data_dir)
    return intake.audit_files(Lakehouse.scratch(spark), files, snapshots)


CONVERSION_FAILURES_SQL = f"""
WITH {ELEMENTS_CTE}, fields AS (
    SELECT unnest(['id', 'price', 'stock', 'discountPercentage', 'rating', 'weight', 'minimumOrderQuantity'])
           AS field_name),
sent AS (
    SELECT field_name, element ->> ('$.' || field_name) AS text,
           field_name IN ('price', 'discountPercentage', 'rating') AS is_double,
           if(is_double, {as_double("text")} IS NOT NULL, {as_bigint("text")} IS NOT NULL) AS fits
    FROM (SELECT element, unnest(list_distinct(json_keys(element))) AS field_name FROM elements)
    SEMI JOIN fields USING (field_name))
SELECT field_name, (SELECT count(*) FROM elements) - count(text) AS missing, count(*) FILTER (fits) AS converted,
       count(text) FILTER (NOT fits) AS rejected,
       count(*) FILTER (fits AND NOT is_double AND try_cast(text AS DECIMAL(38, 18)) % 1 <> 0) AS truncated
FROM fields LEFT JOIN sent USING (field_name) GROUP BY field_name"""


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converted, truncated and rejected values per numeric field, and quarantine the rejected values."""
    return intake.audit_conversions(
        Lakehouse.scratch(spark), dataset.landed_files(spark, data_dir)
    )


SCHEMA_DRIFT_REPORT_SQL = rf"""
WITH {ELEMENTS_CTE}
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN regexp_full_match(field.value::VARCHAR, '-?\d+') THEN 'integer' ELSE 'decimal' END AS json_type,
       count(*) AS entries, count(DISTINCT (source_file, modified_time)) AS writes,
       min(modified_time) AS first_seen, max(modified_time) AS last_seen
FROM elements, json_each(element) AS field WHERE json_type(element) = 'OBJECT' GROUP BY ALL"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product fields and JSON types in the feed, with first-seen and last-seen timestamps."""
    return deliveries.profile_field_types(dataset.landed_files(spark, data_dir))


DUPLICATE_DELIVERIES_SQL = f"""
WITH {WRITES_CTE}
SELECT source_file, modified_time, first(source_file) OVER copies AS original_file,
       first(modified_time) OVER copies AS original_time, source_file = original_file AS same_path
FROM writes WINDOW copies AS (PARTITION BY body ORDER BY modified_time, source_file)
QUALIFY row_number() OVER copies > 1"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file deliveries that duplicate the content of an earlier delivery, regardless of path."""
    return deliveries.find_duplicate_deliveries(dataset.landed_files(spark, data_dir))


LANDING_ARCHIVE_SQL = f"""
WITH {WRITES_CTE}, named AS (
    SELECT *, regexp_extract(source_file, '(?s).*/') || strftime(modified_time, 'inventory_%Y_%m_%d_%H_%M_%S')
              AS stem,
           row_number() OVER (PARTITION BY stem ORDER BY modified_time, source_file) AS place
    FROM writes)
SELECT source_file, modified_time, stem || if(place > 1, '_' || place, '') || '.json' AS archive_path,
       strlen(body) AS size_bytes
FROM named"""


def landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each file delivery under a timestamped name, so reused file names don't overwrite data."""
    lake = Lakehouse.scratch(spark)
    intake.archive_files(
        lake, dataset.landed_files(spark, data_dir), f"{lake.root}/archive"
    )
    return lake.archived_files.read()
