"""Detection of hot (skewed) keys, which have too many rows for one task.

A table is modelled as equal-sized buckets, several per shuffle partition. A key is hot if a random sample shows
that it fills at least one bucket. The sample size is bounded by the number of buckets, so the data collected and
broadcast here doesn't grow with the input. Sampling affects only how work is distributed, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, rand

# A key with fewer rows than this setting is never worth splitting.
MIN_ROWS_SETTING = "spark.stockstrata.hotKey.minRows"
DEFAULT_MIN_ROWS = 50_000

_SHARES_PER_PARTITION = 4
_MOST_SHARES = 2**14
_SAMPLES_PER_SHARE = 16
_SAMPLES_PER_SLICE = 4


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and the range boundaries that split their rows into evenly sized slices.

    ``table`` has one row per hot key, with its boundaries in ascending order in ``_cuts``. ``has_hot_position`` is
    true if there are duplicate boundaries, meaning that a single sort key value has too many rows for one slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    most_cuts: int
    has_hot_position: bool

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows, using null-safe key equality."""
        hot_keys_df = broadcast(self.table.drop("_cuts"))
        return df.join(hot_keys_df, self._same_key(), "left_semi"), df.join(
            hot_keys_df, self._same_key(), "left_anti"
        )

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of the key's boundaries at or before each row, or null if the key isn't hot."""
        sliced = df.join(broadcast(self.table), self._same_key(), "left")
        sliced = sliced.withColumn("_slice", expr("IF(_cuts IS NULL, NULL, 0)"))
        # Binary search with one projection per step, which keeps it inside the join's generated code.
        for step in (2**bit for bit in reversed(range(self.most_cuts.bit_length()))):
            reaches_boundary = (
                f"get(_cuts, _slice + {step - 1}) <= {_sort_key_sql(self.order)}"
            )
            sliced = sliced.withColumn(
                "_slice", expr(f"IF({reaches_boundary}, _slice + {step}, _slice)")
            )
        return sliced.select(*df.columns, "_slice")

    def _same_key(self) -> Column:
        return expr(" AND ".join(f"{key} <=> _hot_{key}" for key in self.keys))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    partitions: int | None = None,
) -> HotKeys | None:
    """Return the hot ``keys`` in ``df`` with their range boundaries on ``order_by``, or None if there are none.

    ``partitions`` is the number of shuffle partitions the data will use, and defaults to the session setting.
    ``df`` is sampled eagerly, in one scan of only the named columns, so it should be materialized.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(_SHARES_PER_PARTITION * partitions, _MOST_SHARES)
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    bounds = f"filter(sort_array(collect_list({_sort_key_sql(order_by)})), (_, at) -> (at + 1) % {_SAMPLES_PER_SLICE} = 0)"
    # The sampling fraction assumes buckets of ``min_rows``. On a larger table, the limit downsamples further,
    # which increases the effective bucket size.
    hot_key_stats = (
        df.select(*keys, *order_by)
        .sample(min(_SAMPLES_PER_SHARE / min_rows, 1.0), seed=1)
        .orderBy(rand(seed=2**32))
        .limit(num_buckets * _SAMPLES_PER_SHARE)
        .groupBy(*[col(key).alias(f"_hot_{key}") for key in keys])
        .agg(count("*").alias("_samples"), expr(bounds).alias("_cuts"))
        .filter(f"_samples >= {_SAMPLES_PER_SHARE}")
        .selectExpr(
            "* EXCEPT (_samples)",
            "size(array_distinct(_cuts)) < size(_cuts) AS _is_tied",
        )
    )
    # Collect once so that every consumer sees the same keys, even if tasks are retried.
    table = hot_key_stats.toArrow()
    if not table.num_rows:
        return None
    hot_keys_df = spark.createDataFrame(table, hot_key_stats.schema).drop("_is_tied")
    return HotKeys(
        keys,
        order_by,
        hot_keys_df,
        max(map(len, table["_cuts"])),
        any(table["_is_tied"].to_pylist()),
    )


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(order_by)})" if order_by else "0"
