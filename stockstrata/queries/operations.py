"""Queries on the run log, the text logs and the commit history of tables."""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.jobs.log_import import import_log_entries
from stockstrata.plans import commit_history, scheduler_runs, text_logs
from stockstrata.queries.common_sql import LOG_ENTRIES_CTE
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse

_ISO_TIME = r"'^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d)(?:(\.\d{1,6})\d*)?Z?$'"
_PADDED_COUNT = r"'^[ \t\r\n]*(\d{1,18})[ \t\r\n]*$'"
TYPED_RUNS = f"""runs AS (
    SELECT DISTINCT run_id, job_name, lower(trim(replace(status, '''', ''), ' ')) AS status,
           try_cast(regexp_extract(COLUMNS('^rows_'), {_PADDED_COUNT}, 1) AS BIGINT),
           try_cast(regexp_extract(COLUMNS('_time$'), {_ISO_TIME}, 1)
                    || regexp_extract(COLUMNS('_time$'), {_ISO_TIME}, 3) AS TIMESTAMP),
           error_message
    FROM run_log)"""

_COMMITS = r"""commits AS (
    SELECT DISTINCT table_name, table_version, commit_time, operation,
           try_cast(regexp_extract(COLUMNS('^num_'), '^\d{1,18}$') AS BIGINT)
    FROM (SELECT *, unnest(operation_metrics) FROM table_history))"""

_COMPLETIONS = rf"""{LOG_ENTRIES_CTE}, completions AS (
    SELECT log_file, line_no, logged_at, logger, split_part(message, ' ', 2) AS step,
           rtrim(split_part(message, ' ', 4), 's')::DOUBLE AS step_seconds
    FROM entries WHERE regexp_full_match(message, 'Completed: \w+ in \d+(\.\d+)?s'))"""

RUN_LOG_DAILY_HEALTH_SQL = f"""
WITH {TYPED_RUNS}
SELECT job_name, start_time::DATE AS run_date, count(*) AS runs, count(*) FILTER (status = 'succeeded') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed, succeeded / count(*) AS success_rate,
       avg(date_diff('microsecond', start_time, end_time) / 1e6) FILTER (end_time > start_time) AS avg_seconds
FROM runs GROUP BY job_name, run_date"""


def run_log_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run counts, failures and average duration per scheduled job and day."""
    return scheduler_runs.daily_health(
        scheduler_runs.parse_run_log(dataset.run_log(spark, data_dir))
    )


RUN_OUTAGES_SQL = f"""
WITH {TYPED_RUNS}, streaks AS (
    SELECT *, count(*) FILTER (status = 'succeeded') OVER job AS streak, row_number() OVER job AS place,
           lead(start_time) OVER job AS next_start
    FROM runs WHERE status IN ('succeeded', 'failed') AND start_time IS NOT NULL
    WINDOW job AS (PARTITION BY job_name ORDER BY start_time, run_id))
SELECT arg_min(run_id, place) AS first_run_id, job_name, min(start_time) AS outage_start, count(*) AS failed_runs,
       last(next_start ORDER BY place) AS recovered_at
FROM streaks WHERE status = 'failed' GROUP BY job_name, streak"""


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each scheduled job's consecutive failed runs into outages, with recovery times."""
    return scheduler_runs.outages(
        scheduler_runs.parse_run_log(dataset.run_log(spark, data_dir))
    )


LOG_ENTRIES_SQL = f"""
WITH {LOG_ENTRIES_CTE}, owned AS (
    SELECT *, max(line_no) FILTER (logged_at IS NOT NULL) OVER (PARTITION BY log_file ORDER BY line_no) AS entry_line
    FROM lines),
details AS (
    SELECT log_file, entry_line, count(*) AS line_count, string_agg(line_text, chr(10) ORDER BY line_no) AS detail
    FROM owned WHERE logged_at IS NULL GROUP BY ALL)
SELECT entries.*, coalesce(line_count, 0) AS extra_lines, detail
FROM entries LEFT JOIN details ON entries.log_file = details.log_file AND line_no = entry_line"""


def log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text logs into a table, keeping each stack trace with its entry."""
    lake = Lakehouse.scratch(spark)
    import_log_entries(lake, dataset.log_lines(spark, data_dir))
    return lake.log_entries.read()


STEP_METRICS_SQL = rf"""
WITH {_COMPLETIONS}, events AS (
    SELECT logger, step, 'Completed' AS event, step_seconds FROM completions
    UNION ALL
    SELECT logger, regexp_extract(message, ': (\w+)', 1), split_part(message, ' ', 1), NULL
    FROM entries WHERE regexp_full_match(message, '(?s)Started  : \w+|Failed   : \w+ → .*'))
SELECT logger, step, count(*) FILTER (event = 'Started') AS started, count(step_seconds) AS completed,
       count(*) FILTER (event = 'Failed') AS failed, sum(step_seconds) AS total_seconds,
       avg(step_seconds) AS avg_seconds, max(step_seconds) AS max_seconds
FROM events GROUP BY ALL"""


def step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report execution counts, durations and failure counts per job step."""
    return text_logs.step_metrics(dataset.log_lines(spark, data_dir))


LAYER_RUNS_SQL = f"""
WITH {LOG_ENTRIES_CTE}, owned AS (
    SELECT *, max(line_no) FILTER (message LIKE '=====%Started =====') OVER (PARTITION BY log_file ORDER BY line_no)
              AS start_line
    FROM entries)
SELECT log_file, start_line, arg_min(logger, line_no) AS logger, arg_min(logged_at, line_no) AS started_at,
       arg_max(logged_at, line_no) AS ended_at, date_diff('millisecond', started_at, ended_at) AS duration_ms,
       CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
            WHEN bool_or(message LIKE '=====%Completed =====') THEN 'completed' ELSE 'unfinished' END AS outcome,
       count(*) FILTER (message LIKE 'Completed: %') AS steps_completed,
       arg_max(message[12:], line_no) FILTER (message LIKE 'Started  : %') AS last_step
FROM owned WHERE start_line IS NOT NULL GROUP BY log_file, start_line"""


def layer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log entries into runs, each with its outcome, duration and last step."""
    return text_logs.runs(dataset.log_lines(spark, data_dir))


FAILURE_CAUSES_SQL = rf"""
WITH {LOG_ENTRIES_CTE}
SELECT logger, regexp_extract(message, ': (\w+)', 1) AS step,
       coalesce(nullif(regexp_extract(message, '^[^→]*→ \[([A-Z0-9_]+)\]', 1), ''), 'none') AS error_code,
       count(*) AS failures, count(DISTINCT log_file) AS log_files,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM entries WHERE regexp_matches(message, '^Failed   : \w+ → ') GROUP BY ALL"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the logged step failures by step and error code."""
    return text_logs.failure_causes(dataset.log_lines(spark, data_dir))


SLOW_STEPS_SQL = f"""
WITH {_COMPLETIONS}, medians AS (
    SELECT logger, step, list(step_seconds ORDER BY step_seconds)[(count(*) + 1) // 2] AS median_seconds
    FROM completions GROUP BY ALL)
SELECT completions.*, median_seconds FROM completions JOIN medians USING (logger, step)
WHERE step_seconds >= 1 AND step_seconds > 4 * median_seconds"""


def slow_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find step executions that took over four times the step's median duration."""
    return text_logs.slow_steps(dataset.log_lines(spark, data_dir))


MERGE_HISTORY_METRICS_SQL = f"""
WITH {_COMMITS}
SELECT table_name, table_version, commit_time,
       num_target_rows_inserted AS inserted, num_target_rows_updated AS updated
FROM commits WHERE operation = 'MERGE'"""


def merge_history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each merge's inserted and updated row counts from the commit history."""
    return commit_history.merge_metrics(dataset.table_history(spark, data_dir))


TABLE_COMMIT_SUMMARY_SQL = f"""
WITH {_COMMITS}, changes AS (
    SELECT *, if(operation = 'MERGE' AND num_output_rows IS NOT NULL,
                 num_target_rows_inserted + num_target_rows_updated, NULL) AS changed
    FROM commits)
SELECT table_name, count(*) AS commits, max(table_version) AS last_version,
       arg_max(commit_time, table_version) AS last_commit_time, arg_max(operation, table_version) AS last_operation,
       count(*) FILTER (operation = 'MERGE') AS merges, count(*) FILTER (changed = 0) AS idle_merges,
       coalesce(sum(changed), 0)::BIGINT AS rows_changed,
       sum(num_output_rows) FILTER (changed IS NOT NULL) / nullif(rows_changed, 0) AS rewrite_ratio
FROM changes GROUP BY table_name"""


def table_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's history: last commit, no-op merges, and rows rewritten per row changed."""
    return commit_history.commit_summary(dataset.table_history(spark, data_dir))
