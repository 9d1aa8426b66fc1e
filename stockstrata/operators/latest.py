"""Deterministic deduplication. Rows are reduced map-side first, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    first,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import MapType, VariantType

from stockstrata.operators.hot_keys import find_hot_keys


def greatest_row(*columns: str | Column) -> Column:
    """Return the maximum struct of ``columns`` in a group, compared left to right with nulls lowest."""
    return F.max(struct(*columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, with nulls lowest. Tied rows must be duplicates.

    Spark applies the row number limit in every task before the shuffle (``WindowGroupLimit``), so the window
    never holds all rows of a key. Unlike a maximum over structs, this allows column pruning.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_rows(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop duplicate rows, optionally adding each row's occurrence count as the column ``count_as``.

    Map and variant columns aren't comparable, so they are assumed to be equal if the other columns are.
    """
    dedup_cols = _comparable_columns(df)
    passthrough_fields = [field for field in df.schema if field.name not in dedup_cols]
    deduplicated = df.groupBy(*dedup_cols).agg(
        count("*").alias(count_as or "_copies"),
        *[
            first(field.name).alias(field.name, metadata=field.metadata)
            for field in passthrough_fields
        ],
    )
    return deduplicated.select(*df.columns, *([count_as] if count_as else []))


def sort_and_deduplicate(
    df: DataFrame, order_by: Sequence[str], earliest_by: str | None = None
) -> DataFrame:
    """Drop duplicates as ``deduplicate_rows`` does, and range-partition the rows evenly by ``order_by``.

    Duplicates may differ in the numeric column ``earliest_by``, in which case the lowest value is kept. A single
    shuffle both sorts the rows and co-locates duplicates. Only duplicate groups that are too large for one task
    are reduced beforehand.
    """
    hot_keys = find_hot_keys(df, order_by)
    if hot_keys:
        hot_df, cold_df = hot_keys.split(df)
        df = cold_df.unionByName(deduplicate_rows(hot_df))
    dedup_cols = [
        name
        for name in dict.fromkeys([*order_by, *_comparable_columns(df)])
        if name != earliest_by
    ]
    ranked = df.repartitionByRange(*order_by).withColumn(
        "_rank", -col(earliest_by) if earliest_by else lit(0)
    )
    return latest_per_key(ranked, dedup_cols, ["_rank"]).drop("_rank")


def _comparable_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, MapType | VariantType)
    ]
