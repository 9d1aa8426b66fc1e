"""Depletion rates and days of cover, derived from daily closing stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide, when

from stockstrata.functions.stock_rules import LOW_STOCK_THRESHOLD, is_low_stock
from stockstrata.plans.readings import get_daily_closings, product_day_window

# Prior for products with little history: assume sales of one unit per day for this many days.
_ASSUMED_DAYS = 2


def with_running_rate(closings: DataFrame) -> DataFrame:
    """Add ``daily_rate``, the mean daily depletion up to each closing, over ``rate_days`` days without a restock."""
    running_window = product_day_window()
    cumulative_units, cumulative_days = (
        F.sum(expr(f"IF(decrease >= 0, double({name}), 0)")).over(running_window)
        + _ASSUMED_DAYS
        for name in ("decrease", "gap_days")
    )
    return closings.withColumns(
        {"daily_rate": cumulative_units / cumulative_days, "rate_days": cumulative_days}
    )


def days_of_cover(snapshots: DataFrame) -> DataFrame:
    """Divide each product's latest stock by its mean daily depletion. Restocks don't count as sales."""
    return (
        get_daily_closings(snapshots)
        .groupBy("product_id")
        .agg(
            expr("max_by(stock, stock_date) AS stock"),
            expr("datediff(max(stock_date), min(stock_date)) AS observed_days"),
            expr("sum(greatest(decrease, 0)) AS depleted_units"),
        )
        .withColumn("daily_depletion", try_divide("depleted_units", "observed_days"))
        .withColumn(
            "cover_days", expr("try_divide(greatest(stock, 0), daily_depletion)")
        )
    )


def smoothed_depletion(snapshots: DataFrame, newest_weight: float = 0.3) -> DataFrame:
    """Return each product's exponentially smoothed daily depletion and the days until low stock at that rate.

    The recurrence is unrolled into a weighted sum: an observation's weight decays by a factor of
    ``1 - newest_weight`` with each later observation, and the first starts with a weight of 1.
    """
    running_window = product_day_window()
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = f"IF(place = 1, 1D, {newest_weight}D) * pow(1 - {newest_weight}D, observations - place)"
    return (
        get_daily_closings(snapshots)
        .withColumn("rate", expr("IF(decrease >= 0, decrease / gap_days, NULL)"))
        .withColumns(
            {
                "place": count("rate").over(running_window),
                "observations": count("rate").over(full_window),
            }
        )
        .groupBy("product_id")
        .agg(
            expr("count(rate) AS observations"),
            expr(f"sum(rate * {weight}) AS smoothed_rate"),
            expr("max_by(stock, stock_date) AS stock"),
        )
        .filter("observations > 0")
        .withColumn(
            "days_until_low",
            when(is_low_stock(), 0.0).otherwise(
                expr(f"try_divide(stock - {LOW_STOCK_THRESHOLD - 1}, smoothed_rate)")
            ),
        )
    )
