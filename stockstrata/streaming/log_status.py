"""Latest run status per log file, maintained from a stream of appended log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from stockstrata.plans.text_logs import IS_RUN_COMPLETION, IS_RUN_START, parse_lines
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.records import single_row
from stockstrata.streaming.batches import MicroBatch, start_stream

_STATUS_SCHEMA = """log_file string, line_count bigint, entries bigint, runs bigint, last_logged_at timestamp_ntz,
    last_outcome string"""


def start_log_status(
    lake: Lakehouse, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each log file's line, entry and run counts, last entry timestamp and latest run outcome.

    A file's lines must arrive exactly once and in order across batches, as they do from ``read_log_stream``.
    """
    table = lake.log_status

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            read_version = table.version()
            status_df = table.read(empty_like=single_row(lake.spark, _STATUS_SCHEMA))
            table.merge(
                _update_status(status_df, batch.rows), read_version, batch.bookmarks
            )

    return start_stream(lake, "log_status", lines_df, process_batch, every)


def _update_status(status_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Merge new lines into each file's status. Uses only counts and maxima, so large files are aggregated map-side."""
    is_entry = "logged_at IS NOT NULL"
    batch_stats_df = (
        parse_lines(lines_df)
        .groupBy("log_file")
        .agg(
            expr("count(*) AS new_line_count"),
            expr(f"count_if({is_entry}) AS new_entries"),
            expr(f"count_if({is_entry} AND {IS_RUN_START}) AS new_runs"),
            expr(f"max_by(logged_at, IF({is_entry}, line_no, NULL)) AS logged_at"),
            expr(f"max(IF({is_entry} AND {IS_RUN_START}, line_no, 0)) AS started"),
            expr(
                f"max(IF({is_entry} AND {IS_RUN_COMPLETION}, line_no, NULL)) AS completed"
            ),
            expr(
                f"max(IF({is_entry} AND log_level = 'ERROR', line_no, NULL)) AS failed"
            ),
        )
    )
    return (
        status_df.join(batch_stats_df, "log_file", "full")
        .withColumn("so_far", expr("IF(new_runs > 0, 'unfinished', last_outcome)"))
        .selectExpr(
            "log_file",
            *[
                f"coalesce({name}, 0) + coalesce(new_{name}, 0) AS {name}"
                for name in ("line_count", "entries", "runs")
            ],
            "coalesce(logged_at, last_logged_at) AS last_logged_at",
            """CASE WHEN so_far IS NOT NULL AND failed >= started THEN 'failed'
                    WHEN so_far = 'unfinished' AND completed >= started THEN 'completed'
                    ELSE so_far END AS last_outcome""",
            "nvl2(line_count, nvl2(new_line_count, 'updated', 'kept'), 'inserted') AS merge_action",
        )
    )
