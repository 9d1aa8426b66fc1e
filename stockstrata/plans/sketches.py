"""Approximate distinct counts and quantiles from fixed-size sketches of Bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from stockstrata.functions.numbers import is_finite
from stockstrata.plans.readings import drop_null_product_ids, with_defaults

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 2000


def build_daily_product_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of product IDs per category and ingestion date."""
    rows = drop_null_product_ids(snapshots).selectExpr(
        "category", "date(ingestion_time) AS ingest_date", "product_id"
    )
    return (
        with_defaults(rows)
        .groupBy("category", "ingest_date")
        .agg(hll_sketch_agg("product_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_products(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct products per category by day, by month and overall."""
    periods_expr = """stack(3, 'day', ingest_date, 'month', trunc(ingest_date, 'month'), 'all', date(NULL))
                 AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("category", "sketch", periods_expr)
        .groupBy("category", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("products"))
    )


def stock_and_price_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite stock and price readings in each category."""
    fractions = [pct / 100 for pct in percentiles]
    return (
        with_defaults(
            drop_null_product_ids(snapshots).selectExpr(
                "category",
                "explode(map('stock', double(stock), 'price', price)) AS (measure, value)",
            )
        )
        .filter(is_finite("value"))
        .groupBy("category", "measure")
        .agg(
            count("*").alias("readings"),
            percentile_approx("value", fractions, _PERCENTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr(
            "category", "measure", "readings", "inline(arrays_zip(pct, estimate))"
        )
        .select("category", "measure", "pct", "readings", "estimate")
    )
