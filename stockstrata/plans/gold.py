"""Gold reports and purchasing views of current stock."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, greatest, lit, row_number

from stockstrata.functions.file_names import parent_folder
from stockstrata.functions.stock_rules import (
    OVERSTOCK_THRESHOLD,
    alert_counts,
    is_low_stock,
    is_overstock,
    reorder_qty,
)
from stockstrata.operators.joins import lookup_join
from stockstrata.operators.latest import latest_per_key
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    get_latest_snapshots,
    with_defaults,
)
from stockstrata.sources.workspace import materialize

_LABEL_COLUMNS = ("product_name", "category", "brand")


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Return total stock and mean price per product."""
    return inventory.groupBy("product_id").agg(
        expr("sum(stock) AS total_stock"), expr("avg(price) AS avg_price")
    )


def category_stock_summary(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the inventory row count, total stock and mean price per category.

    Inventory is pre-aggregated by product, so the join is one-to-one even if a product has multiple inventory rows.
    """
    product_totals = inventory.groupBy("product_id").agg(
        expr("count(*) AS stored_rows"),
        expr("sum(stock) AS stock"),
        expr("sum(price) AS price_sum"),
        expr("count(price) AS prices"),
    )
    return (
        product_totals.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            expr("sum(stored_rows) AS total_products"),
            expr("sum(stock) AS total_stock"),
            expr("try_divide(sum(price_sum), sum(prices)) AS avg_price"),
        )
    )


def category_analysis(category_summary: DataFrame) -> DataFrame:
    """Select total stock per category from the output of ``category_stock_summary``."""
    return category_summary.select("category", "total_stock")


def stock_alerts(inventory: DataFrame) -> DataFrame:
    """Return a single row with the low-stock and overstock row counts."""
    return inventory.agg(*alert_counts())


def low_stock_detail(products: DataFrame, low_stock: DataFrame) -> DataFrame:
    """Return the low-stock rows of known products, enriched with product name, category and brand."""
    enriched = lookup_join(
        low_stock, products.select("product_id", *_LABEL_COLUMNS), ["product_id"]
    )
    return enriched.select(
        "product_id",
        *_LABEL_COLUMNS,
        "stock",
        "price",
        "stock_status",
        "alert_level",
        "reorder_qty",
    ).fillna("Unknown", ["category", "brand"])


def low_stock_by_product(products: DataFrame, low_stock: DataFrame) -> DataFrame:
    """Select a subset of the ``low_stock_detail`` columns for manual review."""
    return low_stock_detail(products, low_stock).select(
        *_LABEL_COLUMNS, "stock", "alert_level", "reorder_qty"
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each of ``tables``."""
    counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def count_alerts_by_category(products: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count low-stock and overstock rows per category."""
    return (
        alerts.groupBy("product_id")
        .agg(*alert_counts())
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("low_stock_count", "over_stock_count")
            ]
        )
    )


def reorder_plan(snapshots: DataFrame) -> DataFrame:
    """Aggregate low-stock reorder quantities per brand, raising each to the product's minimum order quantity."""
    return (
        get_latest_snapshots(
            snapshots, "brand", "stock", "price", "minimum_order_quantity"
        )
        .filter(is_low_stock())
        .withColumn("needed", reorder_qty())
        .withColumn("ordered", greatest("needed", "minimum_order_quantity"))
        .groupBy("brand")
        .agg(
            expr("count(*) AS products"),
            expr("count_if(stock = 0) AS critical_products"),
            expr("count_if(ordered > needed) AS raised_products"),
            expr("sum(ordered) AS order_units"),
            expr("sum(ordered * price) AS order_cost"),
        )
    )


def stock_value_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up current stock, stock value and alert counts by category and brand, by category, and overall."""
    totals = (
        get_latest_snapshots(snapshots, "category", "brand", "stock", "price")
        .rollup("category", "brand")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS grain"
            ),
            expr("count(*) AS products"),
            expr("sum(stock) AS total_stock"),
            expr("sum(stock * price) AS stock_value"),
            *alert_counts(),
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def store_stock_summary(snapshots: DataFrame) -> DataFrame:
    """Return stock and alert counts per store folder, using each store's latest row for each product.

    The inventory keeps only a product's latest row across all stores. ``hidden_low_count`` counts products that are
    low in this store but raise no alert, because another store has since reported higher stock.
    """
    store_snapshots = drop_null_product_ids(snapshots).select(
        parent_folder().alias("folder"), "product_id", "stock", "price", *ARRIVAL_ORDER
    )
    store_inventory = materialize(
        with_defaults(
            latest_per_key(store_snapshots, ["product_id", "folder"], ARRIVAL_ORDER)
        )
    )
    inventory = get_latest_snapshots(store_inventory, "stock").selectExpr(
        "product_id", "stock AS inventory_stock"
    )
    return (
        lookup_join(store_inventory, inventory, ["product_id"])
        .groupBy("folder")
        .agg(
            expr("count(*) AS total_products"),
            expr("sum(stock) AS total_stock"),
            expr("sum(stock * price) AS stock_value"),
            *alert_counts(),
            count_if(is_low_stock() & ~is_low_stock("inventory_stock")).alias(
                "hidden_low_count"
            ),
        )
    )


def top_overstock(snapshots: DataFrame, places: int = 10) -> DataFrame:
    """Return the most overstocked products in each category.

    Spark applies the limit on ``place`` in every task before the shuffle, so even a large category shuffles few rows.
    """
    rank_window = Window.partitionBy("category").orderBy(desc("stock"), "product_id")
    return (
        get_latest_snapshots(snapshots, "category", "title", "stock", "price")
        .filter(is_overstock())
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {places}")
        .selectExpr(
            "category",
            "place",
            "product_id",
            "title AS product_name",
            "stock",
            f"stock - {OVERSTOCK_THRESHOLD} AS excess_units",
            f"(stock - {OVERSTOCK_THRESHOLD}) * price AS excess_value",
        )
    )


# ``stock_by_tag`` requires Bronze to be loaded with these field types.
TAG_REPORT_FIELDS = {
    "tags": "array<string>",
    "dimensions": "struct<width: double, height: double, depth: double>",
}


def stock_by_tag(snapshots: DataFrame) -> DataFrame:
    """Return current stock and its volume per distinct product tag. Untagged products are grouped under null."""
    has_dimensions = (
        "dimensions.width > 0 AND dimensions.height > 0 AND dimensions.depth > 0"
    )
    volume = "dimensions.width * dimensions.height * dimensions.depth * stock"
    return (
        get_latest_snapshots(snapshots, "stock", *TAG_REPORT_FIELDS)
        .withColumn("tag", expr("explode_outer(array_except(tags, array(NULL)))"))
        .groupBy("tag")
        .agg(
            expr("count(*) AS products"),
            expr("sum(stock) AS total_stock"),
            count_if(is_low_stock()).alias("low_stock_count"),
            expr(f"count_if({has_dimensions}) AS measured_products"),
            expr(
                f"sum(IF({has_dimensions} AND stock > 0, {volume}, 0)) AS stock_volume"
            ),
        )
    )
