"""Running counts over streams that may contain duplicates, within or across batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from stockstrata.plans import bronze_quality, text_logs
from stockstrata.plans.readings import ARRIVAL_ORDER
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import SnapshotTable
from stockstrata.streaming.batches import MicroBatch, start_stream


def start_daily_feed_counts(
    lake: Lakehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain reading counts per export date. Late readings count toward their original export date."""
    update_totals = _make_totals_updater(
        lake.daily_feed_counts, ["export_date"], bronze_quality.daily_feed_counts
    )
    return start_stream(
        lake,
        "daily_feed_counts",
        _deduplicate_stream(snapshots.select(*ARRIVAL_ORDER, "stock")),
        update_totals,
        every,
    )


def start_log_error_counts(
    lake: Lakehouse, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of log entries, warnings and errors per logger and hour."""
    update_totals = _make_totals_updater(
        lake.hourly_log_counts, ["logger", "hour_start"], text_logs.hourly_counts
    )
    return start_stream(
        lake,
        "log_error_counts",
        _deduplicate_stream(text_logs.parse_entries(lines_df).drop("message")),
        update_totals,
        every,
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Seen rows are tracked in the state store.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _make_totals_updater(
    table: SnapshotTable,
    group_columns: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[MicroBatch], None]:
    def update_totals(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            # Force evaluation of the replayed batch so that the state store commits it.
            batch.rows.write.save(format="noop", mode="overwrite")
            return
        counts_df = aggregate(batch.rows)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in group_columns
        ]
        totals_df = (
            counts_df.unionByName(table.read()).groupBy(*group_columns).agg(*sum_exprs)
            if table.exists()
            else counts_df
        )
        table.replace(totals_df, bookmarks=batch.bookmarks)

    return update_totals
