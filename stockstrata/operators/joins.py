"""Join helpers that handle key skew and avoid shuffling a large table for a small incremental batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stockstrata.operators.hot_keys import find_hot_keys
from stockstrata.operators.spreading import spread

# Row limit for broadcasting a batch's keys, regardless of how well its files compress.
MOST_BROADCAST_KEYS = 100_000

# Maximum size of a key bitmap, in 64-bit words.
_SIEVE_WORDS = 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def should_broadcast_batch(batch: DataFrame, table: DataFrame) -> bool:
    """Return whether ``batch`` is small enough to broadcast while ``table`` is not.

    Triggers a count of ``batch`` if the size estimates meet that condition.
    """
    return (
        not fits_broadcast(table)
        and fits_broadcast(batch)
        and batch.count() <= MOST_BROADCAST_KEYS
    )


def prefilter_for_batch(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table``, keeping at least the rows whose ``keys`` occur in ``batch``.

    An outer or anti join can't broadcast its left side, so even a small batch would shuffle the whole table.
    A broadcast semi join filters the table as it is scanned. If the batch is too large to broadcast, the table
    is returned unchanged.
    """
    keys_df = batch.select(*keys)
    return (
        table.join(broadcast(keys_df), list(keys), "left_semi")
        if should_broadcast_batch(keys_df, table)
        else table
    )


def filter_by_key_bitmap(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` occur in ``keys_df``, plus some false positives, to shrink a later shuffle.

    The key hashes are broadcast as a bitmap (a single-hash Bloom filter) whose size is bounded regardless of the
    number of keys. The false positive rate is under 2 percent for a million keys and rises with more.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"(shiftright({key_hash}, 6) & {_SIEVE_WORDS - 1})"
    mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"_word = {word_index} AND (_bits & {mask}) <> 0"),
        "left_semi",
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` with a ``lookup`` that has at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``partitions``, as returned by
    ``estimate_num_partitions``, overrides the session's partition count if the join shuffles.

    Uses a regular join if the lookup is under the broadcast threshold or there are no hot keys. Otherwise the
    lookup rows for hot keys are broadcast, and only the other keys' rows are shuffled. AQE skew join handling
    can't replace this, because it skips joins whose other side comes directly from an aggregation.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    hot_keys = find_hot_keys(rows, keys, partitions=partitions)
    hot_df, cold_df = hot_keys.split(rows) if hot_keys else (None, rows)
    hot_lookup, cold_lookup = hot_keys.split(lookup) if hot_keys else (None, lookup)
    cold_joined = spread(cold_df, keys, partitions).join(
        spread(cold_lookup, keys, partitions), keys, how
    )
    return (
        hot_df.join(broadcast(hot_lookup), keys, how).unionByName(cold_joined)
        if hot_keys
        else cold_joined
    )
