"""Purchasing reports: ABC classification, dead stock, stockout losses and reorder follow-up.

The feed has no sales data, so a decrease in a product's daily closing stock is a proxy for units sold. Closings that
``get_validated_closings`` flags as errors are excluded from sales and restocks; each report counts them in
``ignored_closings``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide, when

from stockstrata.functions.numbers import is_positive
from stockstrata.functions.stock_rules import (
    alert_level,
    is_low_stock,
    is_overstock,
    reorder_qty,
    stock_status,
)
from stockstrata.operators.sequences import with_global_sequence_columns, sum_preceding
from stockstrata.plans.readings import get_validated_closings, product_day_window
from stockstrata.sources.workspace import materialize


def _aggregate_by_product(snapshots: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate closings per product with SQL ``agg_exprs``, plus the last reported ``stock`` and ``ignored_closings``.

    ``usual_price`` is the median positive closing price, or null if there is none. A product has one closing
    per day, so the median is computed over few values.
    """
    return (
        get_validated_closings(snapshots, "price")
        .withColumn("price", when(is_positive("price"), col("price")))
        .groupBy("product_id")
        .agg(
            expr("max_by(stock, stock_date) AS stock"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price) AS usual_price"),
            expr("count_if(is_error) AS ignored_closings"),
            *map(expr, agg_exprs),
        )
    )


def abc_classes(
    snapshots: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by sales value and assign ABC classes to prioritize alerts.

    Class A holds the best sellers that make up ``a_share`` of total sales, B those up to ``b_share``, and C the
    rest. ``share_before`` is the cumulative share of higher-ranked products. A missing price is treated as 0.
    """
    sales = _aggregate_by_product(snapshots, "sum(greatest(decrease, 0)) AS sold_units")
    sales = materialize(
        sales.withColumn("sold_value", expr("sold_units * coalesce(usual_price, 0)"))
    )
    ranked = with_global_sequence_columns(
        sales.selectExpr("*", "-sold_value AS best_first"),
        ["best_first", "product_id"],
        products_before=sum_preceding("1"),
        value_before=sum_preceding("sold_value"),
    )
    total_sales = sales.agg(F.sum("sold_value")).scalar()
    return ranked.withColumn(
        "share_before", try_divide("value_before", total_sales)
    ).select(
        "product_id",
        expr("products_before + 1 AS place"),
        "sold_units",
        "sold_value",
        "share_before",
        expr(
            f"IF(share_before < {a_share}, 'A', IF(share_before < {b_share}, 'B', 'C')) AS abc_class"
        ),
        stock_status().alias("stock_status"),
        "ignored_closings",
    )


def dead_stock(snapshots: DataFrame, least_idle_days: int = 21) -> DataFrame:
    """Return in-stock products observed for at least ``least_idle_days`` without a sale, with their stock value.

    The fixed overstock threshold misses these, since even a few dozen units may never sell.
    """
    return (
        _aggregate_by_product(
            snapshots,
            "min(stock_date) AS first_date",
            "max(stock_date) AS last_date",
            "max(IF(decrease > 0, stock_date, NULL)) AS last_sale_date",
        )
        .select(
            "product_id",
            "stock",
            stock_status().alias("stock_status"),
            "last_sale_date",
            expr(
                "datediff(last_date, coalesce(last_sale_date, first_date)) AS idle_days"
            ),
            expr("stock * usual_price AS stock_value"),
            "ignored_closings",
        )
        .filter(f"stock > 0 AND idle_days >= {least_idle_days}")
    )


def stockout_losses(snapshots: DataFrame) -> DataFrame:
    """Estimate lost sales for each product with a stockout, based on its in-stock sales rate.

    A stockout lasts from a closing of 0 until the next closing. The rate is computed over intervals that start
    in stock and have no restock; without such an interval, the loss is null.
    """
    is_selling = "stock + decrease > 0 AND decrease >= 0"
    return (
        _aggregate_by_product(
            snapshots,
            "sum(IF(stock + decrease = 0, gap_days, 0)) AS days_out",
            f"sum(IF({is_selling}, decrease, NULL)) / sum(IF({is_selling}, gap_days, NULL)) AS daily_sales",
        )
        .filter("days_out > 0")
        .selectExpr(
            "product_id",
            "days_out",
            "daily_sales",
            "days_out * daily_sales AS lost_units",
            "days_out * daily_sales * usual_price AS lost_value",
            "ignored_closings",
        )
    )


def reorder_follow_up(snapshots: DataFrame) -> DataFrame:
    """Compare restocks of low-stock products with the suggested reorder quantity, per alert level.

    A restock is an increase between consecutive closings. High ``still_low`` or ``overstocked`` counts indicate an
    unsuitable quantity. An ignored closing is attributed to the alert that was open before it.
    """
    alerted_stock = expr("lag(IF(is_error, NULL, stock)) IGNORE NULLS").over(
        product_day_window()
    )
    is_restock = col("units").isNotNull()
    return (
        get_validated_closings(snapshots)
        .withColumns({"alerted_stock": alerted_stock, "units": -col("decrease")})
        .filter(is_low_stock("alerted_stock") & expr("units > 0 OR is_error"))
        .withColumns(
            {
                "alert_level": alert_level("alerted_stock"),
                "reorder_qty": reorder_qty("alerted_stock"),
            }
        )
        .groupBy("alert_level", "reorder_qty")
        .agg(
            expr("count(units) AS refills"),
            expr("avg(units) AS avg_units"),
            expr("count_if(units < reorder_qty) AS below_suggestion"),
            count_if(is_restock & is_low_stock()).alias("still_low"),
            count_if(is_restock & is_overstock()).alias("overstocked"),
            expr("count_if(is_error) AS ignored_closings"),
        )
    )
