"""Readers for the scheduler's run log and the jobs' text logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, row_number

from stockstrata.sources.dataset import SCHEMAS
from stockstrata.sources.growing_files import GrowingFilesDataSource
from stockstrata.sources.storage import Storage


def read_run_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read run records as string columns from JSON files that each contain an array of objects.

    All fields are optional, and ``job_name`` falls back to ``pipeline_name``. Malformed JSON
    fails the read, since skipping the file would silently drop runs.
    """
    runs_df = spark.read.schema(f"{SCHEMAS['run_log']}, pipeline_name string").json(
        str(folder), multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    return runs_df.withColumn("job_name", coalesce("job_name", "pipeline_name")).drop(
        "pipeline_name"
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under ``folder`` as ``(log_file, line_no, line_text)``, with 1-based line numbers.

    Large files are still read in splits. Lines are numbered within each split, then offset by the
    line count of the preceding splits.
    """
    split_keys = ["log_file", "split_start"]
    lines_df = spark.read.text(str(folder), recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS log_file",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
    cumulative_window = Window.partitionBy("log_file").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(cumulative_window) - col("count")).alias(
                "lines_before"
            ),
        )
    )
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")),
        )
        .join(offsets_df, split_keys)
        .selectExpr("log_file", "lines_before + place AS line_no", "line_text")
    )


def read_log_stream(
    spark: SparkSession, folder: str, split_bytes: int = 2**24
) -> DataFrame:
    """Stream each complete line under ``folder`` once, including lines appended to previously read files.

    ``log_file`` is relative to the folder. ``line_no`` orders lines within a file: it is the 1-based byte offset of
    the start of the line.
    """
    spark.dataSource.register(GrowingFilesDataSource)
    uri = Storage(spark, str(folder)).arrow_uri(str(folder))
    cores = spark.sparkContext.defaultParallelism
    lines_df = spark.readStream.load(
        format=GrowingFilesDataSource.name(),
        uri=uri,
        split_bytes=split_bytes,
        cores=cores,
    )
    return lines_df.selectExpr(
        "path AS log_file",
        "position + 1 AS line_no",
        r"trim(TRAILING '\r\n' FROM string(line)) AS line_text",
    )
