"""Streaming updates to the inventory and category report from Bronze rows, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockstrata.functions.stock_rules import stock_status
from stockstrata.jobs.summaries import catch_up_category_totals, update_category_totals
from stockstrata.operators.merge import upsert_latest
from stockstrata.plans import category_totals
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    with_defaults,
)
from stockstrata.plans.silver import INVENTORY_COLUMNS
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.streaming.batches import MicroBatch, start_stream


def start_inventory_upsert(
    lake: Lakehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the inventory, as an alternative to the Silver job's merge.

    The table also stores ``entry_no``, since entries from the same file may arrive in different batches.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(lake.inventory):
            return
        read_version = lake.inventory.version()
        inventory_df = lake.inventory.read(empty_like=batch.rows)
        merged_df = upsert_latest(
            inventory_df,
            batch.rows,
            "product_id",
            ARRIVAL_ORDER,
            lake.inventory.is_keyed(),
        )
        output_df = merged_df.drop("previous").withColumn(
            "stock_status", stock_status()
        )
        lake.inventory.merge(output_df, read_version, batch.bookmarks)

    updates_df = with_defaults(
        drop_null_product_ids(snapshots).select(*INVENTORY_COLUMNS, "entry_no")
    )
    return start_stream(lake, "inventory_upsert", updates_df, process_batch, every)


def start_category_report(
    lake: Lakehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish the full category report after each batch, updating it incrementally from the changed products."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.product_state):
            update_category_totals(lake, batch.rows, batch.bookmarks)
        else:
            catch_up_category_totals(lake)

    return start_stream(
        lake,
        "category_report",
        category_totals.select_state_columns(snapshots),
        process_batch,
        every,
    )
