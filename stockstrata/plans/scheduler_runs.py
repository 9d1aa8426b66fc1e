"""Parse the scheduler's run log and compute job health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, struct, translate, trim, when

from stockstrata.functions.numbers import to_count
from stockstrata.functions.times import parse_iso_time, seconds_between
from stockstrata.operators.sequences import with_sequence_columns, first_after
from stockstrata.sources.workspace import materialize


def duration_seconds() -> Column:
    """Return the run duration in seconds, or null if a timestamp is missing or the end precedes the start."""
    return when(
        expr("end_time >= start_time"),
        seconds_between("start_time", "end_time").cast("double"),
    )


def parse_run_log(run_log: DataFrame) -> DataFrame:
    """Parse the log's string columns, normalize status to lowercase and deduplicate. Invalid values become null."""
    runs = run_log.select(
        "run_id",
        "job_name",
        lower(trim(translate("status", "'", ""))).alias("status"),
        *[
            to_count(name, padded=True).alias(name)
            for name in ("rows_read", "rows_written")
        ],
        *[parse_iso_time(name).alias(name) for name in ("start_time", "end_time")],
        "error_message",
    ).distinct()
    return runs.select(
        *runs.columns[:-1],
        duration_seconds().alias("duration_seconds"),
        "error_message",
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """Compute run counts, success rate and mean duration per job and day.

    Zero-duration runs were not timed, so they are excluded from the mean.
    """
    return runs.groupBy("job_name", expr("date(start_time) AS run_date")).agg(
        expr("count(*) AS runs"),
        expr("count_if(status = 'succeeded') AS succeeded"),
        expr("count_if(status = 'failed') AS failed"),
        expr("count_if(status = 'succeeded') / count(*) AS success_rate"),
        expr("avg(nullif(duration_seconds, 0)) AS avg_seconds"),
    )


def outages(runs: DataFrame) -> DataFrame:
    """Return one row per outage, grouping each job's consecutive failures by the next successful run."""
    order_columns = ["start_time", "run_id"]
    completed_runs = runs.filter(
        "status IN ('succeeded', 'failed') AND start_time IS NOT NULL"
    )
    completed_runs = materialize(
        completed_runs.select("job_name", *order_columns, "status")
    )
    next_success = first_after(
        "IF(status = 'succeeded', struct(start_time, run_id), NULL)"
    )
    return (
        with_sequence_columns(
            completed_runs, ["job_name"], order_columns, recovery=next_success
        )
        .filter("status = 'failed'")
        .groupBy("job_name", "recovery")
        .agg(
            F.min(struct(*order_columns)).alias("first"),
            count("*").alias("failed_runs"),
        )
        .selectExpr(
            "first.run_id AS first_run_id",
            "job_name",
            "first.start_time AS outage_start",
            "failed_runs",
            "recovery.start_time AS recovered_at",
        )
    )
