"""The run log: one row for every run, successful or not."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from stockstrata.functions.times import utc_now
from stockstrata.plans import deliveries
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.records import single_row
from stockstrata.sources.tables import Commit

RUN_LOG_SCHEMA = """run_id string, job_name string, status string, rows_read bigint, rows_written bigint,
    start_time timestamp_ntz, end_time timestamp_ntz, error_code string, error_message string"""


class NoDataFoundError(RuntimeError):
    """Raised when no input file has landed for a scheduled run."""

    code = "NO_DATA_FOUND"

    def __init__(self):
        super().__init__(f"[{self.code}] no file has landed")


@dataclass
class RunRecord:
    """Metadata for one run. The job updates the row counts as it progresses."""

    job_name: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    start_time: datetime = field(default_factory=utc_now)
    rows_read: int = 0
    rows_written: int = 0


@contextmanager
def logged_run(lake: Lakehouse, job_name: str) -> Iterator[RunRecord]:
    """Append a row to the run log when the block exits, including the error if it fails."""
    record = RunRecord(job_name)

    def log_run(**outcome: str) -> None:
        lake.run_log.append(
            single_row(
                lake.spark,
                RUN_LOG_SCHEMA,
                end_time=utc_now(),
                **asdict(record),
                **outcome,
            )
        )

    try:
        yield record
    except Exception as error:
        error_code = str(getattr(error, "code", type(error).__name__))
        try:
            log_run(status="Failed", error_code=error_code, error_message=str(error))
        except Exception as log_error:
            error.add_note(
                f"The failure could not be written to the run log: {log_error}"
            )
        raise
    log_run(status="Succeeded")


def log_hourly_fetches(
    lake: Lakehouse, files: DataFrame, job_name: str = "hourly_fetch"
) -> Commit:
    """Log each clock hour's scheduled fetch as succeeded if it wrote a file, otherwise as ``NO_DATA_FOUND``.

    ``rows_written`` counts files. The run id is derived from the job name and hour, so each hour is logged only once.
    """
    no_data_error = NoDataFoundError()
    is_empty = expr("files_written = 0")
    runs = (
        deliveries.count_hourly_deliveries(files)
        .withColumn("job_name", lit(job_name))
        .select(
            expr("job_name || '@' || replace(string(start_time), ' ', 'T') AS run_id"),
            "job_name",
            when(is_empty, "Failed").otherwise("Succeeded").alias("status"),
            expr("0L AS rows_read"),
            expr("files_written AS rows_written"),
            "start_time",
            expr("start_time + INTERVAL 1 HOUR AS end_time"),
            when(is_empty, no_data_error.code).alias("error_code"),
            when(is_empty, str(no_data_error)).alias("error_message"),
        )
    )
    return lake.run_log.append_missing(runs, ["run_id"])
