"""Export reports to files for end users and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Preserve leading and trailing whitespace, quotes and line breaks in string values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sorted(
    df: DataFrame, folder: str, order_by: Sequence[str], data_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to a new folder, sorted ascending by ``order_by`` across files in filename order.

    Tables are unordered, so sorting is done at export time. Returns the exported rows in the same order.
    """
    options = _CSV_OPTIONS if data_format == "csv" else {}
    df.orderBy(*order_by).write.save(str(folder), data_format, **options)
    return df.sparkSession.read.load(
        str(folder), data_format, df.schema, **options
    ).orderBy(*order_by)
