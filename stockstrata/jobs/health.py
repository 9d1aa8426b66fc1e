"""Read the lakehouse's operational metadata as input for the health reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from stockstrata.plans import scheduler_runs
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.logs import read_log_files


def log_lines(lake: Lakehouse) -> DataFrame:
    """Read the jobs' text logs as numbered lines."""
    return read_log_files(lake.spark, lake.log_folder)


def runs(lake: Lakehouse) -> DataFrame:
    """Return the union of the job run log and the imported scheduler runs."""
    columns = (
        "run_id",
        "job_name",
        lower("status").alias("status"),
        "start_time",
        "end_time",
    )
    run_dfs = [
        table.read().select(*columns)
        for table in (lake.run_log, lake.scheduler_runs)
        if table.exists()
    ]
    return _union_records(lake, run_dfs).withColumn(
        "duration_seconds", scheduler_runs.duration_seconds()
    )


def commits(lake: Lakehouse) -> DataFrame:
    """Return the commit history of all tables."""
    return _union_records(
        lake, [table.history() for table in lake.tables.values() if table.exists()]
    )


def _union_records(lake: Lakehouse, dfs: list[DataFrame]) -> DataFrame:
    if not dfs:
        raise FileNotFoundError(f"nothing has been recorded in {lake.root}")
    return reduce(DataFrame.unionByName, dfs)
