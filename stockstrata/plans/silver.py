"""Clean Bronze and derive the Silver tables: products, inventory, low stock and overstock."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from stockstrata.functions.stock_rules import (
    alert_level,
    is_low_stock,
    is_overstock,
    reorder_qty,
    stock_status,
)
from stockstrata.functions.times import time_literal
from stockstrata.operators.joins import lookup_join, prefilter_for_batch
from stockstrata.operators.latest import greatest_row, latest_per_key, deduplicate_rows
from stockstrata.operators.merge import upsert_latest
from stockstrata.operators.spreading import estimate_num_partitions
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    get_latest_snapshots,
    with_defaults,
)
from stockstrata.sources.workspace import materialize

PRODUCT_COLUMNS = ("product_id", "product_name", "category", "brand", "source_file")
INVENTORY_COLUMNS = ("product_id", "stock", "price", "ingestion_time", "source_file")

# Orders inventory rows by arrival.
INVENTORY_ORDER = ("ingestion_time", "source_file")
# Selects a product's current row during deduplication, with stock and price as tiebreakers.
INVENTORY_DEDUP_ORDER = (*INVENTORY_ORDER, "stock", "price")


def clean(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null product ID, keep each product's latest entry per file, and fill defaults."""
    latest_entries = latest_per_key(
        drop_null_product_ids(snapshots),
        ["product_id", "source_file"],
        ["ingestion_time", "entry_no"],
    )
    return with_defaults(latest_entries)


def rejected_rows(snapshots: DataFrame) -> DataFrame:
    """Return the distinct rows that ``clean`` drops, with all their columns plus ``reason`` and ``dropped_copies``.

    The reason is ``null_id`` for a null product ID, ``repeat`` for duplicates of the retained row, ``conflict`` if
    stock or price differs from the retained row, and ``superseded`` otherwise.
    """
    keys = ["product_id", "source_file"]
    duplicate_keys = materialize(
        drop_null_product_ids(snapshots)
        .groupBy(*keys)
        .agg(
            greatest_row("ingestion_time", "entry_no", "stock", "price").alias("_kept"),
            count("*").alias("_entries"),
        )
        .filter("_entries > 1")
    )
    reject_candidates = lookup_join(
        snapshots, duplicate_keys, keys, "left", estimate_num_partitions(snapshots)
    )
    reject_candidates = reject_candidates.filter(
        "product_id IS NULL OR _entries IS NOT NULL"
    )
    reason_expr = """CASE WHEN product_id IS NULL THEN 'null_id'
                     WHEN ingestion_time = _kept.ingestion_time AND entry_no = _kept.entry_no THEN 'repeat'
                     WHEN stock <=> _kept.stock AND price <=> _kept.price THEN 'superseded'
                     ELSE 'conflict' END AS reason"""
    return (
        deduplicate_rows(
            reject_candidates.select(*snapshots.columns, expr(reason_expr)),
            count_as="dropped_copies",
        )
        .withColumn(
            "dropped_copies", expr("dropped_copies - IF(reason = 'repeat', 1, 0)")
        )
        .filter("dropped_copies > 0")
    )


def products(snapshots: DataFrame) -> DataFrame:
    """Build the products table from the name, category, brand and arrival columns of each product's latest row."""
    return get_latest_snapshots(
        snapshots, "title", "category", "brand"
    ).withColumnRenamed("title", "product_name")


def upsert_products(
    existing_products: DataFrame, snapshots: DataFrame, offered_only: bool = False
) -> DataFrame:
    """Upsert new Bronze rows into ``existing_products`` and return the merged table with ``merge_action``.

    If ``offered_only`` is set, return only the products present in ``snapshots``.
    """
    merged = upsert_latest(
        existing_products,
        products(snapshots),
        "product_id",
        ARRIVAL_ORDER,
        target_is_keyed=True,
        source_is_keyed=True,
        offered_only=offered_only,
    )
    return merged.drop("previous")


def get_merge_candidates(snapshots: DataFrame, *group_columns: str) -> DataFrame:
    """Return the rows eligible for Silver: each product's latest per ``group_columns``, pruned to the needed columns."""
    columns = dict.fromkeys(
        [
            "product_id",
            *group_columns,
            "title",
            "category",
            "brand",
            "stock",
            "price",
            *ARRIVAL_ORDER,
        ]
    )
    return latest_per_key(
        drop_null_product_ids(snapshots).select(*columns),
        ["product_id", *group_columns],
        ARRIVAL_ORDER,
    )


def with_status(df: DataFrame) -> DataFrame:
    """Select the inventory columns and add ``stock_status``. ``source_file`` is null for legacy tables that lack it."""
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", lit(None).cast("string"))
    return df.select(*INVENTORY_COLUMNS, stock_status().alias("stock_status"))


def inventory_per_file(snapshots: DataFrame) -> DataFrame:
    """Return one inventory row per product and file."""
    return with_status(clean(snapshots.select(*INVENTORY_COLUMNS, "entry_no")))


def latest_inventory(snapshots: DataFrame) -> DataFrame:
    """Build the inventory from each product's latest Bronze row."""
    return with_status(get_latest_snapshots(snapshots, "stock", "price"))


def get_current_inventory(inventory: DataFrame) -> DataFrame:
    """Deduplicate the inventory, keeping the latest row per product."""
    return latest_per_key(
        inventory.select(*INVENTORY_COLUMNS), ["product_id"], INVENTORY_DEDUP_ORDER
    )


def get_source_files(inventory: DataFrame | None) -> DataFrame | None:
    """Return the inventory's distinct source files, or None if the table or its ``source_file`` column is missing."""
    if inventory is None or "source_file" not in inventory.columns:
        return None
    return inventory.select("source_file").filter("source_file IS NOT NULL").distinct()


def with_seen_flag(files: DataFrame, seen_files: DataFrame | None) -> DataFrame:
    """Add ``is_seen``, which is true for files in ``seen_files``. Both inputs must have one row per file."""
    if seen_files is None:
        return files.withColumn("is_seen", lit(False))
    seen_flags = prefilter_for_batch(files, seen_files, ["source_file"]).withColumn(
        "is_seen", lit(True)
    )
    return files.join(seen_flags, "source_file", "left").fillna(False, ["is_seen"])


def exclude_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    """Drop rows whose ``source_file`` is in ``files``, which has one row per file."""
    return (
        df
        if files is None
        else lookup_join(
            df, files, ["source_file"], "left_anti", estimate_num_partitions(df)
        )
    )


def low_stock(inventory: DataFrame, alert_time: datetime) -> DataFrame:
    """Return low-stock inventory rows with their alert level and reorder quantity."""
    return _build_alerts(inventory, is_low_stock(), alert_time)


def over_stock(inventory: DataFrame, alert_time: datetime) -> DataFrame:
    """Return overstocked inventory rows with their alert level and a reorder quantity of 0."""
    return _build_alerts(inventory, is_overstock(), alert_time)


def _build_alerts(
    inventory: DataFrame, condition: Column, alert_time: datetime
) -> DataFrame:
    return with_status(inventory.filter(condition)).withColumns(
        {
            "alert_level": alert_level(),
            "alert_time": time_literal(alert_time),
            "reorder_qty": reorder_qty(),
        }
    )
