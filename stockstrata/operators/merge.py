"""Two merge strategies for tables without MERGE support. Each returns the table's new contents.

Source columns that are missing from the target are treated as null in the target's rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from stockstrata.operators.joins import fits_broadcast, lookup_join
from stockstrata.operators.latest import latest_per_key
from stockstrata.sources.workspace import materialize


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows would update the same target row."""

    code = "MERGE_AMBIGUOUS"


def upsert_latest(
    target: DataFrame,
    source: DataFrame,
    key: str,
    order_by: Sequence[str],
    target_is_keyed: bool = False,
    *,
    source_is_keyed: bool = False,
    offered_only: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target``, updating a key only if the source is strictly greater in ``order_by``.

    Each side is first deduplicated to its latest row per key, so duplicate keys are safe, stale data never
    overwrites newer data and replays are idempotent. The result has one row per key, with the source's columns,
    ``merge_action`` (inserted, updated or kept) and ``previous``, a struct of the target's prior values.

    Every step operates by key, so a target bucketed by that key isn't shuffled. Set ``target_is_keyed`` or
    ``source_is_keyed`` to skip deduplication if that side already has one row per key.

    ``offered_only`` omits keys that are missing from the source, for tables that append only their changes. This
    avoids a full join, so the result stays partitioned by key and needs no shuffle into the table's buckets.
    """
    value_cols = [name for name in source.columns if name != key]
    ranking_cols = [*order_by, *[name for name in value_cols if name not in order_by]]
    target = _add_missing_columns(source, target)
    if not target_is_keyed:
        target = latest_per_key(target, [key], ranking_cols)
    if not source_is_keyed:
        source = latest_per_key(source, [key], ranking_cols)
    existing = target.select(key, struct(*value_cols).alias("previous"))
    incoming = source.select(key, struct(*value_cols).alias("offered"))
    incoming_version, existing_version = (
        f"struct({', '.join(f'{side}.{name}' for name in order_by)})"
        for side in ("offered", "previous")
    )
    action = f"""CASE WHEN previous IS NULL THEN 'inserted'
                      WHEN {incoming_version} > {existing_version} THEN 'updated'
                      ELSE 'kept' END"""
    joined = existing.join(
        incoming, key, "right" if offered_only else "full"
    ).withColumn("merge_action", expr(action))
    return joined.selectExpr(
        key,
        *[
            f"IF(merge_action = 'kept', previous.{name}, offered.{name}) AS {name}"
            for name in value_cols
        ],
        "merge_action",
        "previous",
    )


def merge_newer(
    target: DataFrame, source: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Emulate SQL MERGE on ``same key AND source time > target time``, updating matches and inserting the rest.

    The time comparison is part of the match condition, so a source row that isn't newer is inserted alongside the
    existing rows for its key. The result has the source's columns and ``merge_action``. Like MERGE, this raises if
    a target row has multiple matches; that check runs eagerly.

    No many-to-many join is needed: a source row has a match if and only if it is newer than the oldest target row
    for its key, and any two such source rows both match that row.
    """
    value_cols = [name for name in source.columns if name != key]
    target = _add_missing_columns(source, target)
    min_target_times = target.groupBy(key).agg(F.min(time_column).alias("_oldest"))
    if not fits_broadcast(min_target_times):
        # The join will sample the source for hot keys, so materialize it to avoid recomputation.
        source = materialize(source)
    joined = materialize(lookup_join(source, min_target_times, [key], "left"))
    has_match = expr(f"coalesce({time_column} > _oldest, false)")
    updates = joined.filter(has_match).select(key, struct(*value_cols).alias("_update"))

    conflict = updates.groupBy(key).count().filter("count > 1").orderBy(key).first()
    if conflict is not None:
        raise AmbiguousMergeError(
            f"[{AmbiguousMergeError.code}] {conflict['count']} source rows match one target row "
            f"of {key} {conflict[key]}"
        )

    is_updated = f"_update.{time_column} > {time_column}"
    existing = lookup_join(target, updates, [key], "left").selectExpr(
        key,
        *[f"IF({is_updated}, _update.{name}, {name}) AS {name}" for name in value_cols],
        f"IF({is_updated}, 'updated', 'kept') AS merge_action",
    )
    return existing.unionByName(
        joined.filter(~has_match).selectExpr(
            key, *value_cols, "'inserted' AS merge_action"
        )
    )


def _add_missing_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    missing_fields = [
        field for field in source.schema if field.name not in target.columns
    ]
    return target.select(
        "*",
        *[lit(None).cast(field.dataType).alias(field.name) for field in missing_fields],
    )
