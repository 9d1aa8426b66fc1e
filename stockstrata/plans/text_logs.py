"""Parse job text logs into DataFrames of log entries, step events and runs.

An entry is a line matching ``yyyy-MM-dd HH:mm:ss,SSS | logger | level | message`` with a valid timestamp.
Any other line, such as a stack trace line, is a continuation of the preceding entry. ``jobs.job_log``
writes this format.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr

from stockstrata.functions.times import (
    TIME_PATTERN,
    DATE_PATTERN,
    hour_start,
    seconds_between,
)
from stockstrata.operators.joins import lookup_join
from stockstrata.operators.medians import lower_median
from stockstrata.operators.projections import with_columns_evaluated_once
from stockstrata.operators.sequences import (
    WindowAggregate,
    with_sequence_columns,
    last_before,
)
from stockstrata.sources.workspace import materialize

# Deduplication key for log lines: rows that match on these columns are duplicates.
LINE_KEY = ("log_file", "line_no")

# Entry prefix: a 23-character timestamp followed by the first delimiter.
_TIMESTAMP_PATTERN = rf"^{DATE_PATTERN} {TIME_PATTERN},\d{{3}} \| \z"

# SQL predicates that match a run's start and completion banners.
IS_RUN_START = "startswith(message, '=====') AND endswith(message, 'Started =====')"
IS_RUN_COMPLETION = (
    "startswith(message, '=====') AND endswith(message, 'Completed =====')"
)

# Step event -> (message prefix, pattern for the remainder). The step name follows the 11-character prefix.
_STEP_EVENTS = {
    "started": ("Started  : ", r"^\w+\z"),
    "completed": ("Completed: ", r"^\w+ in \d+(\.\d+)?s\z"),
    "failed": ("Failed   : ", r"^\w+ → "),
}
_ERROR_CODE_PATTERN = r"^\w+ → \[([A-Z0-9_]+)\]"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``logger``, ``log_level`` and ``message``; ``logged_at`` is null for non-entry lines."""
    timestamp_expr = "try_cast(replace(left(line_text, 23), ',', '.') AS timestamp_ntz)"
    # Locate delimiters by position because ``split`` would recompile its regex for every line.
    logger_end = "locate(' | ', line_text, 27)"
    with_offsets = with_columns_evaluated_once(
        lines,
        _moment=f"IF(left(line_text, 26) RLIKE r'{_TIMESTAMP_PATTERN}', {timestamp_expr}, NULL)",
        _logger_end=logger_end,
        _level_end=f"IF({logger_end} > 0, locate(' | ', line_text, {logger_end} + 3), 0)",
    )
    return with_offsets.selectExpr(
        *lines.columns,
        "IF(_level_end > 0, _moment, NULL) AS logged_at",
        "substr(line_text, 27, _logger_end - 27) AS logger",
        "substr(line_text, _logger_end + 3, _level_end - _logger_end - 3) AS log_level",
        "substr(line_text, _level_end + 3) AS message",
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse entry lines into their fields, without deduplicating."""
    fields = "logged_at", "logger", "log_level", "message"
    return parse_lines(lines).filter("logged_at IS NOT NULL").select(*LINE_KEY, *fields)


def get_continuation_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated continuation lines with their parent ``entry_line``, null if no entry precedes them."""
    masked_lines = parse_lines(lines).selectExpr(
        *LINE_KEY, "IF(logged_at IS NULL, line_text, NULL) AS line_text"
    )
    with_entry_line = _with_file_sequence_columns(
        masked_lines,
        lines,
        entry_line=last_before("IF(line_text IS NULL, line_no, NULL)"),
    )
    return with_entry_line.filter("line_text IS NOT NULL")


def get_entries_with_detail(lines: DataFrame, continuations: DataFrame) -> DataFrame:
    """Return deduplicated entries with their continuation line count (``extra_lines``) and text (``detail``)."""
    details = (
        continuations.filter("entry_line IS NOT NULL")
        .groupBy("log_file", "entry_line")
        .agg(
            count("*").alias("extra_lines"),
            expr(r"listagg(line_text, '\n') WITHIN GROUP (ORDER BY line_no) AS detail"),
        )
        .withColumnRenamed("entry_line", "line_no")
    )
    return (
        parse_entries(lines)
        .distinct()
        .join(details, list(LINE_KEY), "left")
        .fillna(0, ["extra_lines"])
    )


def extract_step_events(lines: DataFrame) -> DataFrame:
    """Extract distinct step start, completion and failure events, with any ``step_seconds`` or ``error_code``."""
    when_clauses = " ".join(
        f"WHEN startswith(message, '{prefix}') AND rest RLIKE r'{pattern}' THEN '{event}'"
        for event, (prefix, pattern) in _STEP_EVENTS.items()
    )
    return (
        with_columns_evaluated_once(
            parse_entries(lines).selectExpr("*", "substr(message, 12) AS rest"),
            event=f"CASE {when_clauses} END",
        )
        .filter("event IS NOT NULL")
        .selectExpr(
            *LINE_KEY,
            "logged_at",
            "logger",
            "substring_index(rest, ' ', 1) AS step",
            "event",
            "IF(event = 'completed', double(replace(substring_index(rest, ' ', -1), 's')), NULL) AS step_seconds",
            f"IF(event = 'failed', nullif(regexp_extract(rest, r'{_ERROR_CODE_PATTERN}'), ''), NULL) AS error_code",
        )
        .distinct()
    )


def step_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate start, completion and failure counts and duration statistics per step."""
    return (
        extract_step_events(lines)
        .groupBy("logger", "step")
        .agg(
            *[
                expr(f"count_if(event = '{event}') AS {event}")
                for event in ("started", "completed", "failed")
            ],
            F.sum("step_seconds").alias("total_seconds"),
            avg("step_seconds").alias("avg_seconds"),
            F.max("step_seconds").alias("max_seconds"),
        )
    )


def failure_causes(lines: DataFrame) -> DataFrame:
    """Aggregate failures by step and by the error message's ``[CODE]`` prefix, if any."""
    return (
        extract_step_events(lines.filter("contains(line_text, 'Failed   : ')"))
        .filter("event = 'failed'")
        .groupBy("logger", "step", expr("coalesce(error_code, 'none') AS error_code"))
        .agg(
            count("*").alias("failures"),
            count_distinct("log_file").alias("log_files"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def slow_steps(
    lines: DataFrame, factor: float = 4, least_seconds: float = 1
) -> DataFrame:
    """Return completions that took at least ``least_seconds`` and over ``factor`` times the step's median."""
    completions = materialize(
        extract_step_events(lines.filter("contains(line_text, 'Completed: ')"))
        .filter("event = 'completed'")
        .drop("event", "error_code")
    )
    keys = ["logger", "step"]
    medians = lower_median(completions, keys, ["step_seconds"]).toDF(
        *keys, "median_seconds"
    )
    return (
        lookup_join(
            completions.filter(f"step_seconds >= {least_seconds}"), medians, keys
        )
        .filter(f"step_seconds > {factor} * median_seconds")
        .select(*completions.columns, "median_seconds")
    )


def runs(lines: DataFrame) -> DataFrame:
    """Split log files into runs at each start banner and return each run's outcome, duration and last step."""
    flagged_entries = parse_entries(lines).selectExpr(
        *LINE_KEY,
        "logged_at",
        "logger",
        f"{IS_RUN_START} AS starts_run",
        f"{IS_RUN_COMPLETION} AS completes_run",
        "log_level = 'ERROR' AS is_error",
        "startswith(message, 'Completed: ') AS completes_step",
        "IF(startswith(message, 'Started  : '), substr(message, 12), NULL) AS started_step",
    )
    return (
        _with_file_sequence_columns(
            flagged_entries,
            lines,
            banner_line=last_before("IF(starts_run, line_no, NULL)"),
        )
        .selectExpr("*", "IF(starts_run, line_no, banner_line) AS start_line")
        .filter("start_line IS NOT NULL")
        .groupBy("log_file", "start_line")
        .agg(
            expr("min_by(logger, line_no) AS logger"),
            expr("min_by(logged_at, line_no) AS started_at"),
            expr("max_by(logged_at, line_no) AS ended_at"),
            expr("""CASE WHEN bool_or(is_error) THEN 'failed'
                        WHEN bool_or(completes_run) THEN 'completed'
                        ELSE 'unfinished' END AS outcome"""),
            expr("count_if(completes_step) AS steps_completed"),
            expr(
                "max_by(started_step, nvl2(started_step, line_no, NULL)) AS last_step"
            ),
        )
        .select(
            "log_file",
            "start_line",
            "logger",
            "started_at",
            "ended_at",
            (seconds_between("started_at", "ended_at") * 1000)
            .cast("bigint")
            .alias("duration_ms"),
            "outcome",
            "steps_completed",
            "last_step",
        )
    )


def hourly_counts(log_entries: DataFrame) -> DataFrame:
    """Count entries, warnings and errors per logger and clock hour."""
    return log_entries.groupBy(
        "logger", hour_start("logged_at").alias("hour_start")
    ).agg(
        expr("count(*) AS entries"),
        expr("count_if(log_level = 'WARNING') AS warnings"),
        expr("count_if(log_level = 'ERROR') AS errors"),
    )


def _with_file_sequence_columns(
    df: DataFrame, lines: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    """Deduplicate ``df``, derived from ``lines``, and add window ``aggregates`` per log file in line order."""
    return with_sequence_columns(
        df,
        ["log_file"],
        ["line_no"],
        latest_by=LINE_KEY,
        sample_from=lines,
        **aggregates,
    )
