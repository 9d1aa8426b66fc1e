"""Readers for a dataset: a folder containing one Parquet file or folder, ``<name>.parquet``, per input table."""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.sources.storage import Storage

SCHEMAS = {
    "product_snapshots": """product_id bigint, title string, category string, brand string, price double,
        stock bigint, discount_percentage double, rating double, weight bigint,
        minimum_order_quantity bigint, ingestion_time timestamp_ntz, source_file string, entry_no bigint""",
    "landed_files": "source_file string, modified_time timestamp_ntz, body string",
    "stored_inventory": """product_id bigint, stock bigint, price double, ingestion_time timestamp_ntz,
        source_file string""",
    "run_log": """run_id string, job_name string, status string, rows_read string, rows_written string,
        start_time string, end_time string, error_message string""",
    "log_lines": "log_file string, line_no bigint, line_text string",
    "table_history": """table_name string, table_version bigint, commit_time timestamp_ntz, operation string,
        operation_metrics struct<num_source_rows: string, num_target_rows_inserted: string,
            num_target_rows_updated: string, num_output_rows: string, num_files: string>""",
    "daily_sales": "sale_id bigint, store string, product_id bigint, sale_date date, units bigint",
    "purchase_orders": """order_id bigint, store string, product_id bigint, supplier string,
        ordered_time timestamp_ntz, received_time timestamp_ntz, units bigint""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Storage(spark, str(data_dir)).exists(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze snapshots: one row per product entry in each loaded file."""
    return read_table(spark, data_dir, "product_snapshots")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files and their contents: one row per file write to the landing folder."""
    return read_table(spark, data_dir, "landed_files")


def stored_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver inventory from previous runs, which may contain multiple rows per product."""
    return read_table(spark, data_dir, "stored_inventory")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's run log, with all columns as strings."""
    return read_table(spark, data_dir, "run_log")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job log lines with their line numbers."""
    return read_table(spark, data_dir, "log_lines")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table history: one row per commit, with operation metrics as strings."""
    return read_table(spark, data_dir, "table_history")


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point-of-sale totals per store, product and day. Stores are identified by their landing folder name."""
    return read_table(spark, data_dir, "daily_sales")


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores' purchase orders. Open orders have a null ``received_time``."""
    return read_table(spark, data_dir, "purchase_orders")
