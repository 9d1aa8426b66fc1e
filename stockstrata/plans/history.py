"""Reconstruct from Bronze the history that Silver overwrites.

Sequences of loads or readings are unbounded in length, so they use ``with_sequence_columns``.
Sequences of days or months are bounded by the calendar and use regular window functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    struct,
    when,
)

from stockstrata.functions.numbers import is_positive
from stockstrata.functions.stock_rules import (
    LOW_STOCK_THRESHOLD,
    is_low_stock,
    is_overstock,
    stock_status,
)
from stockstrata.functions.times import hours_between
from stockstrata.operators.latest import latest_per_key
from stockstrata.operators.sequences import (
    with_sequence_columns,
    with_global_sequence_columns,
    first_after,
    last_before,
    sum_preceding,
)
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    get_latest_per_day,
    get_latest_per_file,
    drop_null_product_ids,
    get_latest_per_load,
    product_day_window,
    with_defaults,
)
from stockstrata.sources.workspace import materialize


def product_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks changes to each product's name, category and brand."""
    tracked_attributes = "struct(title, category, brand)"
    states = get_latest_per_load(
        snapshots,
        "title",
        "category",
        "brand",
        previous=last_before(tracked_attributes),
    )
    changes = materialize(
        states.filter(f"NOT previous <=> {tracked_attributes}").drop("previous")
    )
    window_aggs = {
        "earlier": sum_preceding("1"),
        "valid_to": first_after("ingestion_time"),
    }
    return with_sequence_columns(
        changes, ["product_id"], ["ingestion_time"], **window_aggs
    ).selectExpr(
        "product_id",
        "earlier + 1 AS version_no",
        "title AS product_name",
        "category",
        "brand",
        "ingestion_time AS valid_from",
        "valid_to",
    )


def merge_counts_by_load(snapshots: DataFrame) -> DataFrame:
    """Count the rows each load would insert, update and actually change, starting from an empty inventory."""
    counts = (
        get_latest_per_load(
            snapshots, "stock", "price", previous=last_before("struct(stock, price)")
        )
        .groupBy("ingestion_time")
        .agg(
            expr("count_if(previous IS NULL) AS inserted"),
            expr("count(previous) AS updated"),
            expr(
                "count_if(previous.stock <> stock OR previous.price <> price) AS changed"
            ),
        )
    )
    loads = (
        snapshots.select("ingestion_time")
        .distinct()
        .join(counts, "ingestion_time", "left")
        .fillna(0)
    )
    return with_global_sequence_columns(
        loads, ["ingestion_time"], earlier=sum_preceding("inserted")
    ).selectExpr(*loads.columns, "earlier + inserted AS inventory_rows")


def month_end_inventory(snapshots: DataFrame) -> DataFrame:
    """Return month-end inventory through the month of the last load. Products are forward-filled without expiry."""
    rows = drop_null_product_ids(snapshots).selectExpr(
        "product_id",
        "last_day(date(ingestion_time)) AS month_end",
        "stock",
        "price",
        *ARRIVAL_ORDER,
    )
    next_reported = lead("month_end").over(
        Window.partitionBy("product_id").orderBy("month_end")
    )
    end_month_exclusive = snapshots.agg(
        expr("last_day(add_months(date(max(ingestion_time)), 1))")
    ).scalar()
    return (
        with_defaults(latest_per_key(rows, ["product_id", "month_end"], ARRIVAL_ORDER))
        .withColumn("next_reported", next_reported)
        .withColumn("until", coalesce("next_reported", end_month_exclusive))
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(until, month_end)) - 1)) AS carried",
        )
        .select(
            expr("last_day(add_months(month_end, carried)) AS month_end"),
            "product_id",
            "stock",
            "price",
            "ingestion_time",
            stock_status().alias("stock_status"),
        )
    )


def daily_category_stock(snapshots: DataFrame) -> DataFrame:
    """Return category totals and alert counts as of every date through the last load.

    To avoid a row per product and date, each change is a delta that adds the product's new state and subtracts
    its previous one. Only the running totals per category are forward-filled across dates.
    """
    measures = {
        "total_products": col("sign"),
        "total_stock": expr("sign * stock"),
        "low_stock_count": when(is_low_stock(), col("sign")).otherwise(0),
        "over_stock_count": when(is_overstock(), col("sign")).otherwise(0),
    }
    product_window = product_day_window()
    deltas = (
        get_latest_per_day(snapshots, "category", "stock")
        .withColumn("state", struct("category", "stock"))
        .withColumn("previous", lag("state").over(product_window))
        .selectExpr(
            "stock_date", "explode(map(1, state, -1, previous)) AS (sign, counted)"
        )
        .filter("counted IS NOT NULL")
        .select("stock_date", "sign", "counted.*")
        .groupBy("category", "stock_date")
        .agg(*[F.sum(delta).alias(name) for name, delta in measures.items()])
    )
    category_window = Window.partitionBy("category").orderBy("stock_date")
    end_date_exclusive = snapshots.agg(expr("date(max(ingestion_time)) + 1")).scalar()
    return (
        deltas.select(
            "category",
            "stock_date",
            lead("stock_date").over(category_window).alias("next_change"),
            *[F.sum(name).over(category_window).alias(name) for name in measures],
        )
        .filter("total_products > 0")
        .withColumn(
            "days", datediff(coalesce("next_change", end_date_exclusive), "stock_date")
        )
        .selectExpr("*", "explode(sequence(0, days - 1)) AS carried")
        .selectExpr("stock_date + carried AS stock_date", "category", *measures)
    )


def stock_movements(snapshots: DataFrame) -> DataFrame:
    """Return one restock or depletion row for each reading whose stock differs from the previous reading."""
    previous = last_before("struct(ingestion_time, stock)")
    return (
        get_latest_per_file(
            snapshots.filter("stock IS NOT NULL"), "stock", previous=previous
        )
        .filter("stock <> previous.stock")
        .selectExpr(
            "product_id",
            "ingestion_time",
            "source_file",
            "previous.ingestion_time AS previous_time",
            "previous.stock AS previous_stock",
            "stock",
            "stock - previous.stock AS stock_change",
            "IF(stock > previous.stock, 'restock', 'depletion') AS movement",
        )
    )


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Summarize each product's price range and number of price changes, using only positive prices."""
    window_aggs = {"previous": last_before("price"), "following": first_after("price")}
    return (
        get_latest_per_file(
            snapshots.filter(is_positive("price")), "price", **window_aggs
        )
        .groupBy("product_id")
        .agg(
            expr("max(IF(previous IS NULL, price, NULL)) AS first_price"),
            expr("max(IF(following IS NULL, price, NULL)) AS last_price"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
            expr("count_if(price > previous) AS rises"),
            expr("count_if(price < previous) AS cuts"),
            expr(
                "max(IF(price <> previous, ingestion_time, NULL)) AS last_change_time"
            ),
        )
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Count product transitions between Low, Normal and Over across consecutive loads, per category."""
    from_status_window = Window.partitionBy("category", "from_status")
    return (
        get_latest_per_load(
            snapshots, "stock", "category", previous=last_before("stock")
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            "category",
            stock_status("previous").alias("from_status"),
            stock_status().alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("product_id").alias("products"),
        )
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_status_window)
        )
    )


def low_stock_episodes(snapshots: DataFrame) -> DataFrame:
    """Return one row per low-stock episode, grouping a product's low-stock loads by the restock that ends them."""
    next_restock_time = first_after(
        f"IF(stock >= {LOW_STOCK_THRESHOLD}, ingestion_time, NULL)"
    )
    return (
        get_latest_per_load(
            snapshots.filter("stock IS NOT NULL"), "stock", end_time=next_restock_time
        )
        .filter(is_low_stock())
        .groupBy("product_id", "end_time")
        .agg(
            F.min("ingestion_time").alias("start_time"),
            count("*").alias("loads"),
            F.min("stock").alias("lowest_stock"),
        )
        .select(
            "product_id",
            "start_time",
            "end_time",
            "loads",
            "lowest_stock",
            hours_between("start_time", "end_time").alias("hours_low"),
        )
    )
