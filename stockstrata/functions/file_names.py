"""Parse and build store export paths: ``<folder>/inventory_yyyy_MM_dd_HH_mm_ss.json``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, translate

from stockstrata.functions.times import format_seconds

LATE_AFTER_SECONDS = 24 * 60 * 60

_TIMESTAMPED_NAME_PATTERN = r"inventory_(?!0000)\d{4}(_\d\d){5}\.json\z"


def parent_folder(path: str = "source_file") -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)))"
    )


def export_time(path: str = "source_file") -> Column:
    """Parse the timestamp from the file name, returning null if it is missing or invalid."""
    date_sql = f"replace(substr({path}, -24, 10), '_', '-')"
    time_sql = f"replace(substr({path}, -13, 8), '_', ':')"
    return expr(
        f"IF({path} RLIKE r'{_TIMESTAMPED_NAME_PATTERN}', try_cast({date_sql} || ' ' || {time_sql} AS timestamp_ntz), NULL)"
    )


def effective_time() -> Column:
    """Return a Bronze row's event time: its file's export time, falling back to the ingestion time."""
    return coalesce(export_time(), "ingestion_time")


def timestamped_stem(path: str, timestamp: str) -> Column:
    """Build a file path for ``timestamp``, without an extension, in the same folder as ``path``."""
    return concat(
        parent_folder(path),
        lit("inventory_"),
        translate(format_seconds(timestamp), "- :", "___"),
    )
