"""Skew-tolerant lag, lead, fill and running sums over sequences of any length.

A window partitioned by key sorts all of a key's rows in one task. To avoid that, each hot key is split into ordered
slices, while every other key is a single slice. All slices are processed with one scan and one window, and one
summary row per hot-key slice then propagates values across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from stockstrata.operators.hot_keys import find_hot_keys
from stockstrata.operators.latest import latest_per_key
from stockstrata.operators.spreading import estimate_num_partitions, spread
from stockstrata.sources.workspace import materialize


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding or following rows: either a sum or the nearest non-null value."""

    value: str
    ahead: bool
    summed: bool

    def over(self, expr: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression. All aggregates use ascending order so that they share one sort."""
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
        if not self.summed:
            return F.expr(
                f"{'lead' if self.ahead else 'lag'}({expr}) IGNORE NULLS OVER ({window})"
            )
        preceding_sum, running_sum, total_sum = (
            f"coalesce(sum({expr}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}), 0)"
            for frame_end in ("1 PRECEDING", "CURRENT ROW", "UNBOUNDED FOLLOWING")
        )
        return F.expr(f"{total_sum} - {running_sum}" if self.ahead else preceding_sum)

    def summary(self, order_by: Sequence[str]) -> Column:
        """Build the per-slice aggregate that is propagated to the key's other slices."""
        if self.summed:
            return F.expr(f"sum({self.value})")
        sort_key = f"IF(({self.value}) IS NULL, NULL, struct({', '.join(order_by)}))"
        return F.expr(
            f"{'min_by' if self.ahead else 'max_by'}({self.value}, {sort_key})"
        )

    def combine(self, local_col: str, carry_col: str) -> Column:
        return (
            F.expr(f"{local_col} + coalesce({carry_col}, 0)")
            if self.summed
            else coalesce(local_col, carry_col)
        )


def last_before(expr: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value of the SQL expression ``expr`` in the preceding rows."""
    return WindowAggregate(expr, ahead=False, summed=False)


def first_after(expr: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value of the SQL expression ``expr`` in the following rows."""
    return WindowAggregate(expr, ahead=True, summed=False)


def sum_preceding(expr: str) -> WindowAggregate:
    """Build a sum of the SQL expression ``expr`` over the preceding rows, which is 0 if there are none."""
    return WindowAggregate(expr, ahead=False, summed=True)


def sum_following(expr: str) -> WindowAggregate:
    """Build a sum of the integer SQL expression ``expr`` over the following rows, which is 0 if there are none."""
    return WindowAggregate(expr, ahead=True, summed=True)


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    latest_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per entry of ``aggs``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a key unless ``latest_by`` is given, in which case ties are deduplicated to
    the row with the greatest ``latest_by``. If given, ``sample_from`` is used for counting rows and detecting hot
    keys, so that ``rows`` is computed only once. It must have the same key and ordering columns and should be
    cheaper to read.
    """
    stats_df = rows if sample_from is None else sample_from
    partitions = estimate_num_partitions(stats_df)
    hot_keys = find_hot_keys(stats_df, keys, order_by, partitions)
    group_cols = [*keys, "_slice"] if hot_keys else keys
    if hot_keys and latest_by and hot_keys.has_hot_position:
        # Rows with the same sort key can't be split across slices, so deduplicate them map-side first.
        # The ordering columns go first because they sort faster than the keys.
        rows = latest_per_key(rows, [*order_by, *keys], latest_by)
        latest_by = ()
    if hot_keys:
        rows = hot_keys.with_slices(rows)
    rows = spread(rows, group_cols, partitions)
    if latest_by:
        # Deduplication and the window aggregates share one shuffle and one sort.
        rows = latest_per_key(
            rows if partitions else rows.repartition(*group_cols),
            [*group_cols, *order_by],
            latest_by,
        )
    rows = rows.withColumns(
        {name: agg.over(agg.value, group_cols, order_by) for name, agg in aggs.items()}
    )
    return (
        _combine_slice_results(materialize(rows), keys, order_by, aggs)
        if hot_keys
        else rows
    )


def with_global_sequence_columns(
    rows: DataFrame, order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Apply ``with_sequence_columns`` to all of ``rows`` as a single sequence."""
    keyed_df = materialize(rows.withColumn("_whole", lit(0)))
    return with_sequence_columns(keyed_df, ["_whole"], order_by, **aggs).drop("_whole")


def _combine_slice_results(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Combine the partial, per-slice results of ``aggs`` with values from the key's other slices."""
    slice_keys = [*keys, "_slice"]
    # One row per slice, so the size is bounded by the number of hot keys and slice boundaries.
    carryover = (
        rows.filter("_slice IS NOT NULL")
        .groupBy(*slice_keys)
        .agg(*[agg.summary(order_by).alias(name) for name, agg in aggs.items()])
        .select(
            *[col(key).alias(f"_of_{key}") for key in slice_keys],
            *[
                agg.over(name, keys, ["_slice"]).alias(f"_carried_{name}")
                for name, agg in aggs.items()
            ],
        )
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _of_{key}" for key in slice_keys))
    return (
        rows.join(broadcast(carryover), join_condition, "left")
        .withColumns(
            {name: agg.combine(name, f"_carried_{name}") for name, agg in aggs.items()}
        )
        .drop("_slice", *carryover.columns)
    )
