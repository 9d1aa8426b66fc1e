"""The ordering job: create purchase orders for each store's low stock, net of units already on order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stockstrata.functions.times import time_literal, utc_now
from stockstrata.jobs.job_log import job_log
from stockstrata.operators.sequences import (
    with_global_sequence_columns,
    first_after,
    sum_preceding,
)
from stockstrata.plans.orders import STORE_PRODUCT_KEY, compute_replenishment
from stockstrata.sources.dataset import SCHEMAS
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.records import single_row
from stockstrata.sources.workspace import materialize_and_measure


def create_replenishment_orders(lake: Lakehouse, snapshots: DataFrame) -> DataFrame:
    """Append an open order for each low-stock store-product pair that needs one, and return all low-stock pairs.

    Orders are written in a single commit with the latest ingestion time. They count as on order from then on, so
    reruns are idempotent.
    """
    table = lake.purchase_orders
    order_template = single_row(lake.spark, SCHEMAS["purchase_orders"])
    with job_log(lake, "Ordering") as log:
        with log.step("find_needs"):
            version = table.version()
            orders = table.read(empty_like=order_template)
            run_time = snapshots.agg(F.max("ingestion_time")).first()[0] or utc_now()
            needs_order = col("order_units") > 0
            replenishment, metrics = materialize_and_measure(
                compute_replenishment(snapshots, orders, run_time),
                due=count_if(needs_order),
            )
        if metrics["due"]:
            with log.step("append_orders"):
                new_orders = with_global_sequence_columns(
                    replenishment.filter(needs_order),
                    STORE_PRODUCT_KEY,
                    place=sum_preceding("1"),
                ).withColumns(
                    {
                        "order_id": col("place")
                        + _first_free_id(orders, metrics["due"]),
                        "ordered_time": time_literal(run_time),
                        "received_time": lit(None).cast("timestamp_ntz"),
                        "units": col("order_units"),
                    }
                )
                table.append(
                    new_orders.select(*order_template.columns), read_at=version
                )
        log.write(f"{metrics['due']} orders were raised")
        return replenishment.drop("supplier")


def _first_free_id(orders: DataFrame, count: int) -> int:
    """Return the first of ``count`` consecutive unused ids.

    Prefer ids above the maximum. On bigint overflow, try below the minimum, then the first gap that is large enough.
    """
    min_id, max_id = orders.selectExpr(
        "coalesce(min(order_id), 0)", "coalesce(max(order_id), 0)"
    ).first()
    if max_id + count < 2**63:
        return max_id + 1
    if min_id - count >= -(2**63):
        return min_id - count
    used_ids = with_global_sequence_columns(
        orders.select("order_id").distinct(),
        ["order_id"],
        next_id=first_after("order_id"),
    )
    return (
        used_ids.filter(f"next_id > try_add(order_id, {count})")
        .agg(F.min("order_id"))
        .first()[0]
        + 1
    )
