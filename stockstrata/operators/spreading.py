"""Shuffles whose partition count scales with the row count, to keep per-task memory bounded.

Spark never exceeds ``spark.sql.shuffle.partitions``, and it coalesces partitions by their compressed size. Rows
with repeated paths compress very well, and take many times that size in a task's hash tables and sorts.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stockstrata.operators.hot_keys import find_hot_keys
from stockstrata.sources.storage import get_parallelism

# Approximate maximum number of rows per task.
ROWS_PER_TASK_KEY = "spark.stockstrata.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def estimate_num_partitions(*dfs: DataFrame) -> int | None:
    """Return the partition count for the combined rows of ``dfs``, or None if they fit in one task.

    The result is at least the session's parallelism. The inputs are counted eagerly, so they should be materialized.
    """
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    required_partitions = math.ceil(sum(df.count() for df in dfs) / rows_per_task)
    return (
        max(required_partitions, get_parallelism(spark))
        if required_partitions > 1
        else None
    )


def spread(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Repartition ``df`` by ``keys`` into a fixed number of ``partitions`` that Spark won't coalesce.

    Returns ``df`` unchanged if ``partitions`` is None.
    """
    return df.repartition(partitions, *keys) if partitions else df


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``reduce_fn`` to ``df`` with a partition count based on the row count.

    ``reduce_fn`` may combine only rows with equal ``keys``. All its groupings that include the keys share one
    shuffle. Hot-key rows bypass that shuffle so that they are reduced map-side first. If given, ``sample_from`` is
    used for counting rows and detecting hot keys. It must have the same key columns and should be cheaper to read
    than ``df``.
    """
    stats_df = df if sample_from is None else sample_from
    partitions = estimate_num_partitions(stats_df)
    hot_keys = (
        find_hot_keys(stats_df, keys, partitions=partitions) if partitions else None
    )
    if hot_keys is None:
        return reduce_fn(spread(df, keys, partitions))
    hot_df, cold_df = hot_keys.split(df)
    return reduce_fn(spread(cold_df, keys, partitions)).unionByName(reduce_fn(hot_df))
