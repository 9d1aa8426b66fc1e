"""Shared helpers for preparing operator input and materializing intermediate results."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, xxhash64

from stockstrata.sources.workspace import materialize, materialize_and_measure

# Intermediate results can be as large as the corpus, so compress them with zstd and clean up their shuffle files.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to shared storage and reading it back."""
    with _low_disk_usage_conf(df.sparkSession):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` like ``stored``, and also return the aggregate ``metrics`` computed in the same pass."""
    with _low_disk_usage_conf(df.sparkSession):
        return materialize_and_measure(df, **metrics)


@contextmanager
def _low_disk_usage_conf(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in _LOW_DISK_USAGE_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row that sorts last when cast to a string.

    Only the ids are shuffled unless duplicates are found.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(col(id_column).alias("id")).count().filter("count > 1").isEmpty():
        return df
    max_row = max_by(struct("*"), struct("*").cast("string"))
    return stored(df.groupBy(id_column).agg(max_row.alias("row")).select("row.*"))


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, with one row per document."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return deduplicate_by_id(
        docs.select(
            col("doc_id").cast("bigint"), col("text").cast("string"), *aliased_columns
        )
    )


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``doc_id`` hashes. ``df`` must have one row per ``doc_id``.

    A plain top-k sends ``sample_size`` rows from every partition to one task, so rows are first filtered to the low
    end of the hash range. The probability that too few pass the filter is below 1e-20.
    """
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(df.count(), 1)
    id_hash = xxhash64("doc_id")
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def ngram_starts_sql(words_column: str, n: int) -> str:
    """Return SQL for the zero-based start positions of the n-grams in the array column ``words_column``."""
    return f"IF(size({words_column}) >= {n}, sequence(0, size({words_column}) - {n}), array())"


def ngram_hash_sql(words_column: str, n: int) -> str:
    """Return SQL for the hash of the n-gram starting at position ``at``.

    On a full corpus, explode ``ngram_starts_sql`` and apply this per row: that uses codegen, whereas a lambda is
    interpreted.
    """
    return f"xxhash64({', '.join(f'{words_column}[at + {offset}]' for offset in range(n))})"


def ngram_hashes_sql(words_column: str, n: int) -> str:
    """Return SQL for the array of all n-gram hashes."""
    return f"transform({ngram_starts_sql(words_column, n)}, at -> {ngram_hash_sql(words_column, n)})"
