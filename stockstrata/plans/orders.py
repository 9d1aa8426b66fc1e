"""Replenishment, supplier lead times and stock reconciliation from the stores' purchase orders and sales."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, when

from stockstrata.functions.file_names import export_time, parent_folder
from stockstrata.functions.stock_rules import is_low_stock, reorder_qty
from stockstrata.functions.times import seconds_between, time_literal
from stockstrata.operators.joins import lookup_join
from stockstrata.operators.latest import latest_per_key
from stockstrata.operators.sequences import (
    with_sequence_columns,
    sum_following,
    sum_preceding,
)
from stockstrata.operators.spreading import estimate_num_partitions, reduce_by_key
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    with_defaults,
)
from stockstrata.sources.workspace import materialize

# Identifies one product in one store.
STORE_PRODUCT_KEY = ["store", "product_id"]
# Sorting by the numeric product_id first is faster, since store paths share a common prefix.
_STORE_PRODUCT_DATE_KEY = ["product_id", "store", "stock_date"]

# Orders open for longer than this are treated as expired and no longer expected to arrive.
ORDER_EXPIRY_HOURS = 720

_SECONDS_PER_DAY = 24 * 60 * 60

# Stock event types. A late receipt arrives after the stock reading for the same date.
_READING, _SALE, _RECEIPT, _LATE = range(4)


def compute_replenishment(
    snapshots: DataFrame, orders: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the units to order for each store-product pair whose latest reading shows low stock.

    The quantity is net of units received since that reading and of unexpired open orders.
    ``supplier`` is the latest non-null supplier among the pair's orders.
    """
    readings = drop_null_product_ids(snapshots).select(
        parent_folder().alias("store"), "product_id", "stock", *ARRIVAL_ORDER
    )
    low_stock = with_defaults(
        latest_per_key(readings, STORE_PRODUCT_KEY, ARRIVAL_ORDER)
    ).filter(is_low_stock())
    low_stock = materialize(
        low_stock.select(
            *STORE_PRODUCT_KEY,
            "stock",
            reorder_qty().alias("reorder_qty"),
            "ingestion_time",
        )
    )
    is_open = col("received_time").isNull()
    is_expired = col("ordered_time") < time_literal(run_time) - expr(
        f"INTERVAL {ORDER_EXPIRY_HOURS} HOURS"
    )
    conditions = {
        "received_units": col("received_time") > col("ingestion_time"),
        "open_units": is_open & ~is_expired,
        "lapsed_units": is_open & is_expired,
    }
    order_totals = (
        lookup_join(orders.filter("units > 0"), low_stock, STORE_PRODUCT_KEY)
        .distinct()
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            *[
                F.sum(when(condition, col("units"))).alias(name)
                for name, condition in conditions.items()
            ],
            expr(
                "max_by(supplier, nvl2(supplier, struct(ordered_time, order_id), NULL)) AS supplier"
            ),
        )
    )
    return (
        low_stock.drop("ingestion_time")
        .join(order_totals, STORE_PRODUCT_KEY, "left")
        .fillna(0, list(conditions))
        .withColumn(
            "order_units",
            expr("greatest(greatest(reorder_qty - received_units, 0) - open_units, 0)"),
        )
    )


def compute_supplier_lead_times(orders: DataFrame) -> DataFrame:
    """Compute order counts by status, lead times in days and the number of overdue orders per supplier.

    An order received at or before its order time is invalid. An open order is overdue if its age, as of the latest
    timestamp in the table, exceeds the 90th percentile lead time. Percentiles are exact, even for a supplier with
    too many orders for one task.
    """
    as_of_time = orders.selectExpr(
        "max(greatest(ordered_time, received_time))"
    ).scalar()
    orders = materialize(
        orders.selectExpr(
            "order_id",
            "coalesce(supplier, 'Unknown') AS supplier",
            "ordered_time",
            "received_time",
        )
        .distinct()
        .withColumn("until", coalesce("received_time", as_of_time))
        .withColumn("seconds", seconds_between("ordered_time", "until"))
        .selectExpr(
            "supplier",
            "seconds",
            "received_time IS NULL AS is_open",
            "received_time > ordered_time AS came",
        )
    )
    histogram = materialize(
        orders.filter("came").groupBy("supplier", "seconds").count()
    )
    percentiles = (
        with_sequence_columns(
            histogram,
            ["supplier"],
            ["seconds"],
            below=sum_preceding("count"),
            above=sum_following("count"),
        )
        .groupBy("supplier")
        .agg(
            expr("min(IF(below + count >= above, seconds, NULL)) AS median"),
            expr("min(IF(below + count >= 9 * above, seconds, NULL)) AS p90"),
        )
    )
    return (
        lookup_join(orders, materialize(percentiles), ["supplier"], "left")
        .groupBy("supplier")
        .agg(
            expr("count_if(came) AS delivered_orders"),
            expr("count_if(is_open) AS open_orders"),
            expr("count_if(NOT came) AS invalid_orders"),
            expr(
                f"avg(double(seconds)) FILTER (WHERE came) / {_SECONDS_PER_DAY} AS avg_lead_days"
            ),
            expr(f"double(max(median)) / {_SECONDS_PER_DAY} AS median_lead_days"),
            expr(f"double(max(p90)) / {_SECONDS_PER_DAY} AS p90_lead_days"),
            expr("count_if(is_open AND seconds > p90) AS overdue_orders"),
        )
    )


def reconcile_stock(
    snapshots: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile consecutive daily readings per store and product with the receipts and sales between them.

    Uses the last reading of each export date. Sales have no time of day, so those on the two reading dates
    (``edge_units``) may fall before or after a reading. ``unexplained_units`` is the variance that no timing of
    those sales can explain: negative for shrinkage, positive for overage.
    """
    store_snapshots = drop_null_product_ids(snapshots).withColumns(
        {"store": parent_folder(), "exported": export_time()}
    )
    exported = store_snapshots.selectExpr(
        *STORE_PRODUCT_KEY,
        "date(exported) AS stock_date",
        "exported",
        "stock",
        *ARRIVAL_ORDER,
    ).dropna()
    readings = materialize(
        reduce_by_key(
            exported,
            STORE_PRODUCT_KEY,
            _get_latest_daily_readings,
            sample_from=store_snapshots,
        )
    )
    valid_sales = (
        sales.filter("units > 0")
        .selectExpr("sale_id", *STORE_PRODUCT_KEY, "sale_date AS stock_date", "units")
        .dropna()
    )
    receipts = (
        orders.filter("units > 0")
        .select("order_id", *STORE_PRODUCT_KEY, "received_time", "units")
        .dropna()
    )
    receipts = receipts.withColumn("stock_date", expr("date(received_time)"))
    enriched_receipts = lookup_join(
        receipts,
        readings,
        _STORE_PRODUCT_DATE_KEY,
        "left",
        estimate_num_partitions(receipts, readings),
    )
    events = (
        readings.selectExpr(
            *_STORE_PRODUCT_DATE_KEY,
            f"{_READING} AS kind",
            "0L AS event_id",
            "stock AS units",
        )
        .union(
            valid_sales.selectExpr(
                *_STORE_PRODUCT_DATE_KEY, f"{_SALE}", "sale_id", "units"
            )
        )
        .union(
            enriched_receipts.selectExpr(
                *_STORE_PRODUCT_DATE_KEY,
                f"IF(received_time > exported, {_LATE}, {_RECEIPT})",
                "order_id",
                "units",
            )
        )
    )
    event_keys = (
        readings.select(*STORE_PRODUCT_KEY)
        .union(valid_sales.select(*STORE_PRODUCT_KEY))
        .union(receipts.select(*STORE_PRODUCT_KEY))
    )
    return reduce_by_key(
        events, STORE_PRODUCT_KEY, _compute_balances, sample_from=event_keys
    )


def _get_latest_daily_readings(exported: DataFrame) -> DataFrame:
    return latest_per_key(
        exported, _STORE_PRODUCT_DATE_KEY, ["exported", *ARRIVAL_ORDER]
    ).drop(*ARRIVAL_ORDER)


def _compute_balances(events: DataFrame) -> DataFrame:
    """Compute the units received, sold and unexplained between consecutive readings.

    Events are first aggregated to one row per store, product and date, so window partitions stay bounded
    regardless of event volume.
    """
    conditions = {
        "sold": f"kind = {_SALE}",
        "received": f"kind IN ({_RECEIPT}, {_LATE})",
        "late": f"kind = {_LATE}",
    }
    # Use decimals because running totals can overflow a bigint even when no single interval does.
    unit_sums = [
        expr(f"sum(CAST(IF({condition}, units, 0) AS decimal(20))) AS {name}")
        for name, condition in conditions.items()
    ]
    # The struct forces sort-based aggregation, so deduplication, daily totals and windows share one sort.
    stock = expr(f"max(IF(kind = {_READING}, struct(units), NULL)).units AS stock")
    daily_activity = latest_per_key(
        events, [*_STORE_PRODUCT_DATE_KEY, "kind", "event_id", "units"], ["units"]
    )
    daily_activity = daily_activity.groupBy(*_STORE_PRODUCT_DATE_KEY).agg(
        stock, *unit_sums
    )
    date_window = Window.partitionBy("product_id", "store").orderBy("stock_date")
    cumulative_sold, cumulative_received = (
        F.sum(name).over(date_window) for name in ("sold", "received")
    )
    interval_columns = {
        "previous_stock": lag("stock").over(date_window),
        "stock": col("stock"),
        "received_units": col("received_by") - lag("received_by").over(date_window),
        "sold_units": col("sold_by") - col("sold") - lag("sold_by").over(date_window),
        "edge_units": col("sold") + lag("sold").over(date_window),
    }
    return (
        daily_activity.withColumns(
            {
                "sold_by": cumulative_sold,
                "received_by": cumulative_received - col("late"),
            }
        )
        .filter("stock IS NOT NULL")
        .withColumns(interval_columns)
        .filter("previous_stock IS NOT NULL")
        .withColumn("gap", expr("sold_units - received_units + stock - previous_stock"))
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "stock_date",
            *[f"bigint({name}) AS {name}" for name in interval_columns],
            "bigint(IF(gap > 0, gap, least(gap + edge_units, 0))) AS unexplained_units",
        )
    )
