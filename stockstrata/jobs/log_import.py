"""Load the scheduler's run log and the jobs' text logs into tables."""

from pyspark.sql import DataFrame

from stockstrata.concurrency import run_concurrently
from stockstrata.plans import scheduler_runs, text_logs
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.logs import read_run_log_files
from stockstrata.sources.tables import Commit
from stockstrata.sources.workspace import materialize, temporary_steps


def import_run_log(lake: Lakehouse, folder: str) -> Commit:
    """Parse the runs in the folder's JSON files and append those not already in the table."""
    runs = scheduler_runs.parse_run_log(read_run_log_files(lake.spark, folder))
    return lake.scheduler_runs.append_missing(runs, ["run_id"])


def import_log_entries(lake: Lakehouse, lines: DataFrame) -> Commit:
    """Overwrite the log entries table and the quarantine table of lines that precede a file's first entry."""
    with temporary_steps(lake.spark):
        continuations = materialize(text_logs.get_continuation_lines(lines))
        _, entries_commit = run_concurrently(
            lake.spark,
            lambda: lake.stray_log_lines.replace(
                continuations.filter("entry_line IS NULL").drop("entry_line")
            ),
            lambda: lake.log_entries.replace(
                text_logs.get_entries_with_detail(lines, continuations)
            ),
        )
        return entries_commit
