"""Pre- and post-merge checks that reconcile the inventory with Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from stockstrata.functions.file_names import effective_time
from stockstrata.functions.stock_rules import stock_status
from stockstrata.operators.joins import lookup_join
from stockstrata.operators.latest import greatest_row
from stockstrata.operators.sequences import with_sequence_columns, sum_following
from stockstrata.operators.spreading import estimate_num_partitions, reduce_by_key
from stockstrata.plans import silver
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    get_latest_snapshots,
    with_defaults,
)
from stockstrata.sources.workspace import materialize


def pending_files(snapshots: DataFrame, inventory: DataFrame | None) -> DataFrame:
    """Return Bronze files not referenced by the inventory, with a count of products newer than the stored rows.

    An update overwrites a row's source file, so processed files can appear pending again; these have
    ``newer_products`` 0. If the inventory or its ``source_file`` column is missing, every file is pending.
    """
    rows = snapshots.select("source_file", "product_id", "ingestion_time")
    if inventory is None:
        rows = rows.withColumn("stored_time", lit(None).cast("timestamp_ntz"))
    else:
        stored_times = inventory.groupBy("product_id").agg(
            F.max("ingestion_time").alias("stored_time")
        )
        rows = lookup_join(
            rows, stored_times, ["product_id"], "left", estimate_num_partitions(rows)
        )
    file_stats = reduce_by_key(
        rows, ["source_file"], _aggregate_by_file_and_product, sample_from=snapshots
    )
    return (
        silver.with_seen_flag(file_stats, silver.get_source_files(inventory))
        .filter("NOT is_seen")
        .drop("is_seen")
    )


def _aggregate_by_file_and_product(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("source_file", "product_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("max(ingestion_time) AS last_ingested"),
            expr(
                "bool_or(stored_time IS NULL OR ingestion_time > stored_time) AS is_newer"
            ),
        )
        .groupBy("source_file")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count(product_id) AS products"),
            expr("max(last_ingested) AS last_ingested"),
            expr("count_if(product_id IS NOT NULL AND is_newer) AS newer_products"),
        )
    )


def merge_conflicts(snapshots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find products for which ``merge_newer`` of the pending files would be ambiguous or insert stale rows.

    Source and target rows are unioned into one timeline per product. A target row matches the source rows
    that follow it, so a running sum counts the matches without a many-to-many join.
    """
    timeline_key = ["product_id", "ingestion_time"]
    rows = drop_null_product_ids(snapshots).select("source_file", *timeline_key)
    target = inventory.select(*timeline_key)
    source = reduce_by_key(
        silver.exclude_files(rows, silver.get_source_files(inventory)),
        ["source_file"],
        lambda df: df.groupBy("product_id", "source_file").agg(
            F.max("ingestion_time").alias("ingestion_time")
        ),
        sample_from=rows,
    )
    count_exprs = expr("count_if(is_source) AS sources"), expr(
        "count_if(NOT is_source) AS targets"
    )
    timeline = reduce_by_key(
        source.selectExpr(*timeline_key, "true AS is_source").unionByName(
            target.selectExpr("*", "false AS is_source")
        ),
        timeline_key,
        lambda df: df.groupBy(*timeline_key).agg(*count_exprs),
        sample_from=rows.select(*timeline_key).unionByName(target),
    )
    return (
        with_sequence_columns(
            materialize(timeline),
            ["product_id"],
            ["ingestion_time"],
            later=sum_following("sources"),
        )
        .selectExpr(
            "*", "IF(targets > 0 AND ingestion_time IS NOT NULL, later, 0) AS matches"
        )
        .groupBy("product_id")
        .agg(
            expr("sum(sources) AS source_rows"),
            expr("sum(targets) AS target_rows"),
            expr("sum(IF(matches > 1, targets, 0)) AS ambiguous_target_rows"),
            expr("max(matches) AS max_matches"),
            expr("sum(sources) - max(matches) AS stale_source_rows"),
        )
        .filter(
            "target_rows > 0 AND (ambiguous_target_rows > 0 OR stale_source_rows > 0)"
        )
    )


def find_duplicate_rows(inventory: DataFrame) -> DataFrame:
    """Return the distinct rows that deduplicating by product would drop, with the number dropped in ``copies``."""
    duplicated_products = (
        inventory.groupBy("product_id")
        .agg(
            greatest_row(*silver.INVENTORY_DEDUP_ORDER).alias("current"),
            count("*").alias("stored_rows"),
        )
        .filter("stored_rows > 1")
    )
    is_current = struct(*silver.INVENTORY_DEDUP_ORDER) == col("current")
    return (
        lookup_join(inventory, duplicated_products, ["product_id"])
        .groupBy(*silver.INVENTORY_COLUMNS)
        .agg((count("*") - F.max(is_current.cast("int"))).alias("copies"))
        .filter("copies > 0")
    )


def with_duplicate_totals(inventory: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each product's row count and total stock from ``find_duplicate_rows`` to a deduplicated inventory."""
    duplicate_totals = duplicates.groupBy("product_id").agg(
        expr("sum(copies) AS removed_rows"),
        expr("sum(copies * stock) AS removed_stock"),
    )
    return inventory.join(duplicate_totals, "product_id", "left").fillna(
        0, ["removed_rows", "removed_stock"]
    )


def with_bronze_row_counts(inventory: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each product's Bronze row count to a deduplicated inventory, to detect missing or double-loaded files."""
    counts = snapshots.groupBy("product_id").agg(count("*").alias("bronze_rows"))
    return inventory.join(counts, "product_id", "left").fillna(0, ["bronze_rows"])


def disagreements(snapshots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find and classify discrepancies between each product's current inventory row and its latest Bronze row."""
    join_inputs = [
        df.selectExpr(
            "product_id",
            f"stock AS {prefix}_stock",
            f"price AS {prefix}_price",
            f"ingestion_time AS {prefix}_time",
        )
        for prefix, df in [
            ("stored", silver.get_current_inventory(inventory)),
            ("bronze", get_latest_snapshots(snapshots, "stock", "price")),
        ]
    ]
    finding_expr = """CASE WHEN stored_stock IS NULL THEN 'missing'
                      WHEN bronze_stock IS NULL THEN 'orphan'
                      WHEN stored_time IS NULL OR stored_time < bronze_time THEN 'behind'
                      WHEN stored_time > bronze_time THEN 'ahead'
                      WHEN stored_stock <> bronze_stock OR stored_price <> bronze_price THEN 'mismatch'
                 END AS finding"""
    return (
        join_inputs[0]
        .join(join_inputs[1], "product_id", "full")
        .selectExpr(
            "product_id",
            finding_expr,
            "stored_stock",
            "stored_time",
            "bronze_stock",
            "bronze_time",
        )
        .filter("finding IS NOT NULL")
    )


def inventory_by_export_time(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest row by export time, with its latest stock by arrival for comparison."""
    latest_rows = (
        drop_null_product_ids(snapshots)
        .withColumn("effective_time", effective_time())
        .groupBy("product_id")
        .agg(
            greatest_row("effective_time", *ARRIVAL_ORDER, "stock", "price").alias(
                "exported"
            ),
            greatest_row(*ARRIVAL_ORDER, "stock").alias("arrived"),
        )
        .selectExpr(
            "product_id", "exported.*", "coalesce(arrived.stock, 0) AS arrival_stock"
        )
    )
    return with_defaults(latest_rows).select(
        "product_id",
        "stock",
        "price",
        "effective_time",
        "source_file",
        stock_status().alias("stock_status"),
        "arrival_stock",
        expr("arrival_stock <> stock AS differs"),
    )


def unfounded_critical_alerts(snapshots: DataFrame) -> DataFrame:
    """Return products whose latest stock is null, which Silver defaults to 0, with their last non-null stock."""
    non_null_reading = when(isnotnull("stock"), struct(*ARRIVAL_ORDER, "stock"))
    return (
        drop_null_product_ids(snapshots)
        .groupBy("product_id")
        .agg(
            greatest_row(*ARRIVAL_ORDER, "stock").alias("latest"),
            F.max(non_null_reading).alias("known"),
        )
        .filter("latest.stock IS NULL")
        .select(
            "product_id",
            "latest.ingestion_time",
            "latest.source_file",
            expr("known.stock AS last_known_stock"),
            expr("known.ingestion_time AS last_known_time"),
            stock_status("known.stock").alias("last_known_status"),
        )
    )


def stale_products(snapshots: DataFrame, silent_days: int = 14) -> DataFrame:
    """Return the latest row of each product last seen more than ``silent_days`` days before the last load."""
    last_load_date = snapshots.agg(expr("date(max(ingestion_time))")).scalar()
    return (
        get_latest_snapshots(snapshots, "title", "stock")
        .select(
            "product_id",
            expr("title AS product_name"),
            expr("ingestion_time AS last_seen"),
            "source_file",
            datediff(last_load_date, to_date("ingestion_time")).alias("days_silent"),
            "stock",
            stock_status().alias("stock_status"),
        )
        .filter(f"days_silent > {silent_days}")
    )
