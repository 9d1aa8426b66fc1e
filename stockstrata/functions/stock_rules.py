"""Business rules that map a stock level to a status, an alert level and a reorder quantity."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, expr

# Stock thresholds, in units on hand.
HIGH_SHORTAGE_THRESHOLD = 3
LOW_STOCK_THRESHOLD = 10
OVERSTOCK_THRESHOLD = 100
HIGH_SURPLUS_THRESHOLD = 150
CRITICAL_SURPLUS_THRESHOLD = 200

# Reorder quantity for each low-stock alert level.
CRITICAL_ORDER_QUANTITY = 100
HIGH_ORDER_QUANTITY = 75
MEDIUM_ORDER_QUANTITY = 50

# A reading this many times its product's typical value is treated as a data error.
SUSPECT_FACTOR = 16


def is_low_stock(stock: str = "stock") -> Column:
    return expr(f"{stock} < {LOW_STOCK_THRESHOLD}")


def is_overstock(stock: str = "stock") -> Column:
    return expr(f"{stock} > {OVERSTOCK_THRESHOLD}")


def stock_status(stock: str = "stock") -> Column:
    """Classify a stock level as Low, Over or Normal, returning null if it is unknown."""
    return expr(f"""CASE WHEN {stock} < {LOW_STOCK_THRESHOLD} THEN 'Low'
                 WHEN {stock} > {OVERSTOCK_THRESHOLD} THEN 'Over'
                 WHEN {stock} IS NOT NULL THEN 'Normal' END""")


def alert_level(stock: str = "stock") -> Column:
    """Classify a shortage or surplus as Critical, High or Medium, returning null for normal stock.

    A shortage is Critical only at exactly 0. Negative stock is a counting error and is classified as High.
    """
    return expr(
        f"""CASE WHEN {stock} = 0 OR {stock} > {CRITICAL_SURPLUS_THRESHOLD} THEN 'Critical'
                 WHEN {stock} <= {HIGH_SHORTAGE_THRESHOLD} OR {stock} > {HIGH_SURPLUS_THRESHOLD} THEN 'High'
                 WHEN {stock} < {LOW_STOCK_THRESHOLD} OR {stock} > {OVERSTOCK_THRESHOLD} THEN 'Medium' END"""
    )


def reorder_qty(stock: str = "stock") -> Column:
    """Return the reorder quantity: by alert level for a shortage, 0 for a surplus and null for normal stock."""
    return expr(f"""CASE WHEN {stock} = 0 THEN {CRITICAL_ORDER_QUANTITY}
                 WHEN {stock} <= {HIGH_SHORTAGE_THRESHOLD} THEN {HIGH_ORDER_QUANTITY}
                 WHEN {stock} < {LOW_STOCK_THRESHOLD} THEN {MEDIUM_ORDER_QUANTITY}
                 WHEN {stock} > {OVERSTOCK_THRESHOLD} THEN 0 END""")


def alert_counts(stock: str = "stock") -> list[Column]:
    """Return the ``low_stock_count`` and ``over_stock_count`` aggregate expressions."""
    return [
        count_if(is_low_stock(stock)).alias("low_stock_count"),
        count_if(is_overstock(stock)).alias("over_stock_count"),
    ]
