"""Incrementally maintained category totals.

The product state holds each product's latest row and the previous values it replaced. For each changed row, an
update adds the new values to the totals and subtracts the previous ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockstrata.functions.stock_rules import is_low_stock, is_overstock
from stockstrata.operators.merge import upsert_latest
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    with_defaults,
)

REPORT_COLUMNS = (
    "category",
    "total_products",
    "total_stock",
    "avg_price",
    "low_stock_count",
    "over_stock_count",
)

_SUM_COLUMNS = (
    "total_products",
    "total_stock",
    "low_stock_count",
    "over_stock_count",
    "price_sum",
)

# Sum prices as decimals so that subtracting one leaves no rounding error. Prices that don't fit a decimal,
# such as NaN, are excluded from the running sum and re-aggregated on each update.
_FITS_DECIMAL = "(price = 0 OR abs(price) BETWEEN 1e-4 AND 1e9)"


def select_state_columns(snapshots: DataFrame) -> DataFrame:
    """Select the Bronze columns the report needs, dropping null product IDs and applying defaults."""
    return with_defaults(
        drop_null_product_ids(snapshots).select(
            "product_id", "category", "stock", "price", *ARRIVAL_ORDER
        )
    )


def merge_product_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, the output of ``select_state_columns``, into the product state and add ``merge_action``."""
    return upsert_latest(
        state, updates, "product_id", ARRIVAL_ORDER, target_is_keyed=True
    ).selectExpr(
        *updates.columns,
        "merge_action",
        "IF(merge_action = 'updated', struct(previous.category, previous.stock, previous.price), NULL) AS displaced",
        f"IF({_FITS_DECIMAL}, NULL, price) AS outsize_price",
    )


def update_totals(
    totals: DataFrame | None, changes: DataFrame, state: DataFrame
) -> DataFrame:
    """Compute the totals for the current ``state`` by applying ``changes`` to the previous ``totals``."""
    contributions = (
        _signed_contributions(changes, sign=1)
        .unionByName(
            _signed_contributions(
                changes.filter("displaced IS NOT NULL").select("displaced.*"), sign=-1
            )
        )
        .unionByName(
            state.filter("outsize_price IS NOT NULL").select(
                "category", "outsize_price"
            ),
            allowMissingColumns=True,
        )
    )
    if totals is not None:
        contributions = contributions.unionByName(
            totals.select("category", *_SUM_COLUMNS), allowMissingColumns=True
        )
    return (
        contributions.groupBy("category")
        .agg(*[F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "outsize_price")])
        .filter("total_products > 0")
        .withColumn(
            "avg_price",
            expr("(double(price_sum) + coalesce(outsize_price, 0)) / total_products"),
        )
        .select(*REPORT_COLUMNS, "price_sum")
    )


def compare_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the new totals and their change from the old totals for every category in either report."""
    baseline = old_totals.selectExpr(
        "category", "total_products AS old_products", "total_stock AS old_stock"
    )
    return (
        new_totals.join(baseline, "category", "full")
        .fillna(0, ["total_products", "total_stock", "old_products", "old_stock"])
        .selectExpr(
            "category",
            "total_products",
            "total_stock",
            "avg_price",
            "total_products - old_products AS product_change",
            "total_stock - old_stock AS stock_change",
        )
    )


def _signed_contributions(products: DataFrame, sign: int) -> DataFrame:
    return products.select(
        "category",
        expr(f"{sign}L AS total_products"),
        expr(f"{sign} * stock AS total_stock"),
        (is_low_stock().cast("bigint") * sign).alias("low_stock_count"),
        (is_overstock().cast("bigint") * sign).alias("over_stock_count"),
        expr(
            f"CAST(IF({_FITS_DECIMAL}, {sign} * price, 0) AS decimal(38, 18)) AS price_sum"
        ),
    )
