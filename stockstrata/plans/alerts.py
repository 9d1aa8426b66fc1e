"""User-facing stock alerts: notification messages, per-reading alerts and alert level transitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json, when

from stockstrata.functions.stock_rules import (
    LOW_STOCK_THRESHOLD,
    alert_level,
    is_low_stock,
    is_overstock,
    reorder_qty,
    stock_status,
)
from stockstrata.functions.times import format_seconds
from stockstrata.operators.joins import filter_by_key_bitmap
from stockstrata.operators.sequences import with_sequence_columns, last_before
from stockstrata.plans import silver
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    DEFAULTS,
    drop_null_product_ids,
    with_defaults,
)

CLEAR = "Clear"


def build_low_stock_messages(
    products: DataFrame, inventory: DataFrame, alert_time: datetime
) -> DataFrame:
    """Build a message with a subject and a JSON payload for each product whose current stock is low."""
    payload = struct(
        lit("Low stock detected").alias("message"),
        "product_name",
        "product_id",
        "current_stock",
        "alert_level",
        lit(LOW_STOCK_THRESHOLD).alias("reorder_threshold"),
        expr("'Reorder ' || reorder_qty || ' units'").alias("suggested_action"),
        format_seconds("alert_time").alias("alert_time"),
    )
    # Collapse whitespace: the subject must be a single line, but titles may contain line breaks.
    subject = r"'[' || upper(alert_level) || '] Low stock: ' || regexp_replace(product_name, r'\s+', ' ')"
    return (
        silver.low_stock(silver.get_current_inventory(inventory), alert_time)
        .withColumnRenamed("stock", "current_stock")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .withColumn(
            "product_name", expr(f"coalesce(product_name, {DEFAULTS['title']})")
        )
        .select(
            "product_id",
            "product_name",
            "current_stock",
            "alert_level",
            "reorder_qty",
            expr(subject).alias("subject"),
            to_json(payload).alias("payload"),
        )
    )


def build_snapshot_alerts(snapshots: DataFrame) -> DataFrame:
    """Build an alert for each low-stock or overstock Bronze row. This is stateless, so it also supports streaming."""
    df = with_defaults(
        drop_null_product_ids(snapshots).select(
            "product_id", "ingestion_time", "source_file", "stock"
        )
    )
    return df.filter(is_low_stock() | is_overstock()).withColumns(
        {
            "stock_status": stock_status(),
            "alert_level": alert_level(),
            "reorder_qty": reorder_qty(),
        }
    )


def detect_alert_changes(
    snapshots: DataFrame, previous_levels: DataFrame | None = None
) -> DataFrame:
    """Return the loads at which a product's low-stock alert opens, changes level or clears.

    ``previous_levels`` holds each product's ``alert_level`` before these snapshots. Missing products start as clear.
    """
    df = with_defaults(
        drop_null_product_ids(snapshots).select("product_id", "stock", *ARRIVAL_ORDER)
    )
    levels = df.withColumn(
        "alert_level", when(is_low_stock(), alert_level()).otherwise(CLEAR)
    )
    if previous_levels is not None:
        # These rows have a null ingestion time, so they sort first for each product.
        initial_levels = filter_by_key_bitmap(
            previous_levels, df, ["product_id"]
        ).select("product_id", "alert_level")
        levels = levels.unionByName(initial_levels, allowMissingColumns=True)
    return (
        with_sequence_columns(
            levels,
            ["product_id"],
            ["ingestion_time"],
            latest_by=["source_file", "entry_no"],
            previous_level=last_before("alert_level"),
        )
        .fillna(CLEAR, ["previous_level"])
        .filter("ingestion_time IS NOT NULL AND alert_level <> previous_level")
        .selectExpr(
            "product_id",
            "ingestion_time",
            "stock",
            "previous_level",
            "alert_level",
            f"""CASE WHEN previous_level = '{CLEAR}' THEN 'opened'
                     WHEN alert_level = '{CLEAR}' THEN 'cleared'
                     ELSE 'changed' END AS change_kind""",
        )
    )
