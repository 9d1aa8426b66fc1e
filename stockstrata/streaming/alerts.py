"""Alerts from a stream of Bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockstrata.operators.merge import upsert_latest
from stockstrata.plans import alerts
from stockstrata.plans.readings import ARRIVAL_ORDER
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.streaming.batches import MicroBatch, start_stream

_OUTBOX = "change_outbox"


def start_stock_alerts(
    lake: Lakehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an alert for every incoming low-stock or overstock row."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.alert_feed):
            lake.alert_feed.append(batch.rows, bookmarks=batch.bookmarks)

    return start_stream(
        lake,
        "stock_alerts",
        alerts.build_snapshot_alerts(snapshots),
        process_batch,
        every,
    )


def start_alert_changes(
    lake: Lakehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to the outbox only when a product's low-stock alert opens, changes level or clears.

    Loads must arrive complete and in order. Each product's latest alert level is derived from the outbox, so the two
    tables become consistent again if the query stops between their commits.
    """

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.change_outbox):
            levels_df = lake.alert_levels.read() if lake.alert_levels.exists() else None
            lake.change_outbox.append(
                alerts.detect_alert_changes(batch.rows, levels_df),
                bookmarks=batch.bookmarks,
            )
        _sync_alert_levels(lake)

    return start_stream(
        lake,
        "alert_changes",
        snapshots.select("product_id", "stock", *ARRIVAL_ORDER),
        process_batch,
        every,
    )


def _sync_alert_levels(lake: Lakehouse) -> None:
    applied_version = lake.alert_levels.bookmark(_OUTBOX)
    outbox_version = lake.change_outbox.version()
    if applied_version < outbox_version:
        changes_df = lake.change_outbox.read_after(applied_version).select(
            "product_id", "ingestion_time", "alert_level"
        )
        read_version = lake.alert_levels.version()
        levels_df = lake.alert_levels.read(empty_like=changes_df)
        merged_df = upsert_latest(
            levels_df,
            changes_df,
            "product_id",
            ["ingestion_time"],
            target_is_keyed=True,
        )
        lake.alert_levels.merge(
            merged_df.drop("previous"), read_version, {_OUTBOX: outbox_version}
        )
