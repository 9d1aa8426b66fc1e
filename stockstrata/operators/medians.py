"""Exact medians that avoid collecting a large group in one task. Even-sized groups use the lower median."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    isnotnull,
    row_number,
    when,
)

from stockstrata.operators.hot_keys import find_hot_keys
from stockstrata.operators.sequences import (
    with_sequence_columns,
    sum_following,
    sum_preceding,
)
from stockstrata.operators.spreading import (
    estimate_num_partitions,
    reduce_by_key,
    spread,
)
from stockstrata.sources.workspace import materialize


def lower_median(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the lower median of ``value_cols``.

    Aggregates the rows into a histogram and selects the first bin whose cumulative count reaches half the total.
    """
    bin_cols = [*keys, *value_cols]
    histogram = materialize(
        reduce_by_key(
            df,
            bin_cols,
            lambda part: part.groupBy(*bin_cols).agg(F.expr("count(*) _equal")),
        )
    )
    return (
        with_sequence_columns(
            histogram,
            keys,
            value_cols,
            _below=sum_preceding("_equal"),
            _above=sum_following("_equal"),
        )
        .filter("_below < _equal + _above AND _below + _equal >= _above")
        .select(*keys, *value_cols)
    )


def distinct_with_medians(df: DataFrame, key: str, **value_exprs: Column) -> DataFrame:
    """Deduplicate ``df``, then add the median of each of ``value_exprs`` per non-null ``key``, ignoring nulls.

    All keys that fit in one task share a single shuffle, sized by row count. Medians for hot keys are computed
    with ``lower_median`` instead and broadcast, one row per key.
    """
    partitions = estimate_num_partitions(df)
    hot_keys = find_hot_keys(df, [key], partitions=partitions)
    hot_df, cold_df = hot_keys.split(df) if hot_keys else (None, df)

    cold_df = (
        spread(cold_df, [key], partitions) if partitions else cold_df.repartition(key)
    )
    cold_result = cold_df.distinct().withColumns(value_exprs)
    key_window = Window.partitionBy(key)
    for name in value_exprs:
        window = key_window.orderBy(asc_nulls_last(name))
        count = F.count(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        cold_result = cold_result.withColumn(
            name, when(row_number().over(window) == ceil(count / 2), col(name))
        )
    cold_result = cold_result.withColumns(
        {name: F.max(name).over(key_window) for name in value_exprs}
    )
    if hot_keys is None:
        return cold_result

    hot_result = hot_df = materialize(
        reduce_by_key(hot_df, hot_df.columns, lambda part: part.distinct())
    )
    for name, expr in value_exprs.items():
        medians = lower_median(
            hot_df.select(key, expr.alias(name)).filter(isnotnull(name)), [key], [name]
        )
        hot_result = hot_result.join(broadcast(medians), key, "left")
    return cold_result.unionByName(hot_result)
