"""Tune a reorder threshold and quantity for each product to replace the fixed stock bands.

The threshold is the stock needed to cover the lead time: expected demand plus safety stock. The history contains
no orders, so lead time is estimated as the median time from low stock to replenishment. Safety stock is calibrated
across the whole catalogue with a walk-forward backtest: at each past closing, the demand forecast from the data
available then is compared with the actual demand that followed. The last weeks are held out from calibration and
used to evaluate the rule. Closings that ``get_validated_closings`` flags as errors count as zero demand.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    max_by,
    percentile_approx,
    when,
)

from stockstrata.functions.stock_rules import LOW_STOCK_THRESHOLD, is_low_stock
from stockstrata.plans.depletion import with_running_rate
from stockstrata.plans.readings import (
    get_validated_closings,
    days_before_last_closing,
    get_latest_non_null,
    product_day_window,
)
from stockstrata.sources.workspace import materialize

# Fallbacks for when there is too little history to estimate these values.
DEFAULT_LEAD_DAYS = 7
DEFAULT_SAFETY_FACTOR = 1.0


def tune_reorder_rules(
    snapshots: DataFrame,
    service_level: float = 0.95,
    order_days: int = 21,
    held_out_days: int = 28,
) -> DataFrame:
    """Return one rule per product with a closing: order ``reorder_qty`` when stock is below ``reorder_threshold``.

    ``service_level`` is the target fraction of lead times without a stockout. Each order covers ``order_days`` and
    respects the product's minimum order quantity. ``held_out_lead_times`` counts the product's lead times within the
    last ``held_out_days``. ``tuned_service`` and ``fixed_service`` are the fractions of those that would have been
    covered by the tuned threshold (as of the start of each lead time) and the fixed threshold, respectively.
    """
    closings = with_running_rate(get_validated_closings(snapshots))
    closings = materialize(
        closings.withColumn("days_back", days_before_last_closing(snapshots))
    )
    lead_days = median_lead_days(
        closings.filter(f"days_back >= {held_out_days} AND NOT is_error")
    )
    backtest_df = _with_lead_time_demand(closings, lead_days)
    train_df = backtest_df.filter(f"days_back >= {held_out_days + lead_days}")
    safety_factor = train_df.agg(
        percentile_approx(expr("(lost - expected) / error_scale"), service_level)
    ).first()[0]
    safety_factor = (
        DEFAULT_SAFETY_FACTOR if safety_factor is None else max(safety_factor, 0.0)
    )

    return (
        backtest_df.withColumn(
            "threshold", expr(f"floor(expected + {safety_factor}D * error_scale + 1)")
        )
        .withColumn("lost", expr(f"IF(days_back < {held_out_days}, lost, NULL)"))
        .groupBy("product_id")
        .agg(
            *[
                max_by(name, "stock_date").alias(name)
                for name in ("stock", "daily_rate", "threshold")
            ],
            expr("count(lost) AS held_out_lead_times"),
            expr("avg(int(lost < threshold)) AS tuned_service"),
            expr(f"avg(int(lost < {LOW_STOCK_THRESHOLD})) AS fixed_service"),
        )
        .join(
            get_latest_non_null(snapshots, minimum="minimum_order_quantity"),
            "product_id",
        )
        .selectExpr(
            "product_id",
            "threshold AS reorder_threshold",
            f"greatest(ceil(daily_rate * {order_days}), minimum) AS reorder_qty",
            "stock",
            "stock < threshold AS order_now",
            "daily_rate AS daily_depletion",
            f"{lead_days} AS lead_days",
            "held_out_lead_times",
            "tuned_service",
            "fixed_service",
        )
    )


def median_lead_days(closings: DataFrame) -> int:
    """Return the median number of days from the start of a low-stock episode to the next closing that isn't low."""
    reverse_window = Window.partitionBy("product_id").orderBy(desc("stock_date"))
    restock_date = F.min(when(~is_low_stock(), col("stock_date"))).over(reverse_window)
    lead_times = closings.withColumn(
        "wait", datediff(restock_date, "stock_date")
    ).filter(is_low_stock() & ~is_low_stock("stock + decrease"))
    return (
        lead_times.agg(percentile_approx("wait", 0.5)).first()[0] or DEFAULT_LEAD_DAYS
    )


def _with_lead_time_demand(closings: DataFrame, lead_days: int) -> DataFrame:
    """Add ``expected`` lead-time demand at each closing, and actual demand (``lost``) if the lead time has elapsed."""
    window = product_day_window()
    last_date = F.max("stock_date").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    actual_demand = F.sum(expr("double(greatest(decrease, 0))")).over(
        window.rangeBetween(1, lead_days)
    )
    return closings.withColumns(
        {
            "expected": col("daily_rate") * lead_days,
            # Forecast error grows with expected demand and is larger when the rate is estimated from only a few days.
            "error_scale": expr(
                f"pow(daily_rate * {lead_days} + 1, 0.75) * sqrt(1 + {lead_days} / rate_days)"
            ),
            "lost": when(
                (datediff(last_date, "stock_date") >= lead_days) & ~col("is_error"),
                actual_demand,
            ),
        }
    )
