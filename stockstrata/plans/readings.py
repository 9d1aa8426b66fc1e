"""Bronze views shared by the other plans: each product's latest row overall, per load or per day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from stockstrata.functions.stock_rules import LOW_STOCK_THRESHOLD, SUSPECT_FACTOR
from stockstrata.operators.latest import latest_per_key
from stockstrata.operators.sequences import WindowAggregate, with_sequence_columns

# Orders Bronze rows by arrival. Rows that match on all of these columns are duplicates.
ARRIVAL_ORDER = ("ingestion_time", "source_file", "entry_no")

# Default values for nulls in Silver, as SQL literals.
DEFAULTS = {
    "title": "'Unknown'",
    "category": "'Uncategorized'",
    "brand": "'Unknown'",
    "price": "0D",
    "stock": "0L",
}


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the ``DEFAULTS`` columns present in ``df``. Unlike ``fillna``, this preserves NaN."""
    filled_columns = {
        name: F.expr(f"coalesce({name}, {DEFAULTS[name]})")
        for name in df.columns
        if name in DEFAULTS
    }
    return df.withColumns(filled_columns)


def drop_null_product_ids(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id``."""
    return snapshots.filter("product_id IS NOT NULL")


def get_latest_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the ID, arrival columns and ``columns`` of each product's latest row by arrival, with defaults filled."""
    rows = drop_null_product_ids(snapshots).select(
        "product_id", *columns, *ARRIVAL_ORDER
    )
    return with_defaults(latest_per_key(rows, ["product_id"], ARRIVAL_ORDER))


def get_latest_non_null(snapshots: DataFrame, **values: Column | str) -> DataFrame:
    """Return one row per product with the latest non-null value for each of ``values``."""
    arrival_order = struct(*ARRIVAL_ORDER)
    agg_exprs = [
        max_by(value, when(isnotnull(value), arrival_order)).alias(name)
        for name, value in values.items()
    ]
    return drop_null_product_ids(snapshots).groupBy("product_id").agg(*agg_exprs)


def get_latest_per_load(
    snapshots: DataFrame, *columns: str, **window_aggs: WindowAggregate
) -> DataFrame:
    """Return each product's latest row per load, with defaults filled and ``window_aggs`` computed over its loads."""
    rows = with_defaults(
        drop_null_product_ids(snapshots).select("product_id", *columns, *ARRIVAL_ORDER)
    )
    latest_rows = with_sequence_columns(
        rows,
        ["product_id"],
        ["ingestion_time"],
        latest_by=["source_file", "entry_no"],
        **window_aggs,
    )
    return latest_rows.drop("source_file", "entry_no")


def get_latest_per_file(
    snapshots: DataFrame, *columns: str, **window_aggs: WindowAggregate
) -> DataFrame:
    """Return each product's latest entry per load and file, with ``window_aggs`` computed over its readings."""
    rows = drop_null_product_ids(snapshots).select(
        "product_id", *columns, *ARRIVAL_ORDER
    )
    latest_rows = with_sequence_columns(
        rows,
        ["product_id"],
        ["ingestion_time", "source_file"],
        latest_by=["entry_no"],
        **window_aggs,
    )
    return latest_rows.drop("entry_no")


def get_latest_per_day(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return each product's latest row per ``stock_date``, with defaults filled."""
    rows = drop_null_product_ids(snapshots).selectExpr(
        "product_id", "date(ingestion_time) AS stock_date", *columns, *ARRIVAL_ORDER
    )
    latest_rows = latest_per_key(rows, ["product_id", "stock_date"], ARRIVAL_ORDER)
    return with_defaults(
        latest_rows.selectExpr(
            "product_id", "stock_date", "unix_date(stock_date) AS day_no", *columns
        )
    )


def product_day_window() -> WindowSpec:
    """Return a per-product window over ``get_latest_per_day`` rows, with range frames measured in days.

    A product has at most one such row per calendar day, so window partitions stay bounded however often it is loaded.
    """
    return Window.partitionBy("product_id").orderBy("day_no")


def get_daily_closings(snapshots: DataFrame) -> DataFrame:
    """Return each product's last non-null stock per day, with the columns added by ``with_closing_deltas``."""
    return with_closing_deltas(
        get_latest_per_day(snapshots.filter("stock IS NOT NULL"), "stock")
    )


def get_validated_closings(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return daily closings with ``columns``, excluding rows flagged ``is_error`` from the delta calculation.

    An error is a negative stock, or an isolated spike far above both adjacent closings, whose drop would look like a
    very large sale. The first closing is compared only with the next one, and the last is never a spike. A restock
    is not a spike either, since the stock stays high afterwards.
    """
    previous_stock, next_stock = (
        F.expr(f"{window_fn}(IF(stock >= 0, stock, NULL)) IGNORE NULLS").over(
            product_day_window()
        )
        for window_fn in ("lag", "lead")
    )
    is_spike = next_stock.isNotNull() & (
        col("stock") / SUSPECT_FACTOR
        > greatest(previous_stock, next_stock, lit(LOW_STOCK_THRESHOLD))
    )
    closings = get_latest_per_day(
        snapshots.filter("stock IS NOT NULL"), "stock", *columns
    )
    return with_closing_deltas(
        closings.withColumn("is_error", (col("stock") < 0) | is_spike), skip="is_error"
    )


def with_closing_deltas(closings: DataFrame, skip: str = "false") -> DataFrame:
    """Add ``gap_days`` and ``decrease`` since the product's previous closing, ignoring rows that match ``skip``.

    Expects ``get_latest_per_day`` rows. Both columns are null for skipped rows and for a product's first closing.
    ``decrease`` is negative after a restock.
    """
    date_expr, stock_expr = (
        f"IF({skip}, NULL, {name})" for name in ("stock_date", "stock")
    )
    previous_date, previous_stock = (
        F.expr(f"lag({expr}) IGNORE NULLS").over(product_day_window())
        for expr in (date_expr, stock_expr)
    )
    return closings.withColumns(
        {
            "gap_days": datediff(F.expr(date_expr), previous_date),
            "decrease": previous_stock - F.expr(stock_expr),
        }
    )


def days_before_last_closing(snapshots: DataFrame) -> Column:
    """Return the days from a ``get_daily_closings`` row's date to the latest closing across all products."""
    last_date = (
        drop_null_product_ids(snapshots)
        .filter("stock IS NOT NULL")
        .selectExpr("date(max(ingestion_time))")
    )
    return datediff(last_date.scalar(), "stock_date")
