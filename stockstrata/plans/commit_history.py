"""Merge metrics derived from table commit history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockstrata.functions.numbers import to_count
from stockstrata.operators.latest import greatest_row

_METRICS = {
    "inserted": "num_target_rows_inserted",
    "updated": "num_target_rows_updated",
    "written": "num_output_rows",
}


def merge_metrics(history: DataFrame) -> DataFrame:
    """Return inserted and updated row counts per merge; null where a count is missing or invalid."""
    return _extract_commit_metrics(
        history.filter("operation = 'MERGE'"), "inserted", "updated"
    ).drop("operation")


def commit_summary(history: DataFrame) -> DataFrame:
    """Summarize each table's last commit, no-op merges and merge write amplification (rows written per row changed)."""
    has_merge_metrics = (
        "operation = 'MERGE' AND inserted + updated + written IS NOT NULL"
    )
    return (
        _extract_commit_metrics(history, *_METRICS)
        .selectExpr(
            "*",
            f"IF({has_merge_metrics}, CAST(inserted + updated AS decimal(28)), NULL) AS changed",
            f"IF({has_merge_metrics}, CAST(written AS decimal(28)), NULL) AS rewritten",
        )
        .groupBy("table_name")
        .agg(
            expr("count(*) AS commits"),
            greatest_row("table_version", "commit_time", "operation").alias("last"),
            expr("count_if(operation = 'MERGE') AS merges"),
            expr("count_if(changed = 0) AS idle_merges"),
            expr("coalesce(sum(changed), 0) AS changed"),
            expr("sum(rewritten) AS rewritten"),
        )
        .selectExpr(
            "table_name",
            "commits",
            "last.table_version AS last_version",
            "last.commit_time AS last_commit_time",
            "last.operation AS last_operation",
            "merges",
            "idle_merges",
            "try_cast(changed AS bigint) AS rows_changed",
            "try_divide(double(rewritten), double(changed)) AS rewrite_ratio",
        )
    )


def _extract_commit_metrics(history: DataFrame, *metrics: str) -> DataFrame:
    metric_columns = [
        to_count(f"operation_metrics.{_METRICS[name]}").alias(name) for name in metrics
    ]
    return history.select(
        "table_name", "table_version", "commit_time", "operation", *metric_columns
    ).distinct()
