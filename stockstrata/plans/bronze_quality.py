"""Data quality metrics for the feed data ingested into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    shiftright,
    to_date,
    trim,
    when,
)

from stockstrata.functions.file_names import (
    LATE_AFTER_SECONDS,
    effective_time,
    export_time,
    parent_folder,
)
from stockstrata.functions.numbers import is_positive
from stockstrata.functions.stock_rules import SUSPECT_FACTOR, is_low_stock, is_overstock
from stockstrata.functions.times import hours_between, seconds_between
from stockstrata.operators.joins import lookup_join
from stockstrata.operators.medians import distinct_with_medians
from stockstrata.operators.sequences import with_sequence_columns, last_before
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    get_latest_snapshots,
)
from stockstrata.sources.workspace import materialize

_NULL_COUNTS = {
    "null_ids": "product_id",
    "null_titles": "title",
    "null_categories": "category",
    "null_brands": "brand",
    "null_prices": "price",
    "null_stocks": "stock",
}


def load_profile(snapshots: DataFrame) -> DataFrame:
    """Profile each load's volume, duplicate rows, nulls and negative values.

    A file's distinct entries are counted with a bitmap of 64-bit words, so most files shuffle only a single row.
    """
    count_exprs = {
        **{
            name: f"count_if({column} IS NULL)" for name, column in _NULL_COUNTS.items()
        },
        "negative_stocks": "count_if(stock < 0)",
        "negative_prices": "count_if(price < 0)",
    }
    load_stats = (
        snapshots.groupBy("ingestion_time", "source_file", shiftright("entry_no", 6))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("bit_count(bit_or(shiftleft(1L, int(entry_no & 63)))) AS entries"),
            *[F.expr(expr).alias(name) for name, expr in count_exprs.items()],
        )
        .groupBy("ingestion_time")
        .agg(
            F.expr("count(DISTINCT source_file) AS files"),
            F.expr("sum(row_count - entries) AS repeated_rows"),
            *[F.sum(name).alias(name) for name in ("row_count", *count_exprs)],
        )
    )
    product_counts = snapshots.groupBy("ingestion_time").agg(
        count_distinct("product_id").alias("products")
    )
    return load_stats.join(product_counts, "ingestion_time").select(
        "ingestion_time",
        "row_count",
        "files",
        "products",
        "repeated_rows",
        *count_exprs,
    )


def daily_volume(
    snapshots: DataFrame, factor: float = 1.5, usual_days: int = 7
) -> DataFrame:
    """Compare each date's file count with the median of the preceding ``usual_days`` days.

    Covers every date from the first load to the last. A run succeeds even with a single file, so run status won't
    reveal volume anomalies. A date is ``missing`` if it has no files, ``short`` or ``surge`` if it is more than
    ``factor`` times below or above the median, and ``usual`` otherwise.
    """
    count_exprs = count_distinct("source_file").alias("files"), count("*").alias(
        "row_count"
    )
    daily_counts = materialize(
        snapshots.groupBy(to_date("ingestion_time").alias("ingest_date")).agg(
            *count_exprs
        )
    )
    date_range = daily_counts.selectExpr(
        "min(ingest_date) AS first_date",
        "datediff(max(ingest_date), first_date) AS days",
    )
    dates = date_range.selectExpr("first_date", "explode(sequence(0, days)) AS day_no")
    return (
        dates.selectExpr("first_date + day_no AS ingest_date")
        .join(daily_counts, "ingest_date", "left")
        .fillna(0)
        .selectExpr("*", f"explode(sequence(0, {usual_days})) AS days_ago")
        .groupBy(F.expr("ingest_date + days_ago AS ingest_date"))
        .agg(
            *[
                F.expr(f"max({name}) FILTER (WHERE days_ago = 0) AS {name}")
                for name in ("files", "row_count")
            ],
            F.expr("median(files) FILTER (WHERE days_ago > 0) AS usual_files"),
        )
        .filter("files IS NOT NULL")
        .selectExpr(
            "*",
            f"""CASE WHEN files = 0 THEN 'missing'
                     WHEN files * {factor}D < usual_files THEN 'short'
                     WHEN files > usual_files * {factor}D THEN 'surge'
                     ELSE 'usual' END AS verdict""",
        )
    )


def arrival_lag(snapshots: DataFrame) -> DataFrame:
    """Summarize ingestion lag per store folder, from the export time in a file's path to the file's first load."""
    file_lags = (
        snapshots.groupBy("source_file")
        .agg(F.min("ingestion_time").alias("loaded"))
        .withColumn("exported", export_time())
        .withColumn("lag", seconds_between("exported", "loaded").cast("double"))
    )
    return file_lags.groupBy(parent_folder().alias("folder")).agg(
        F.expr("count(*) AS files"),
        F.expr("count_if(lag IS NULL) AS undated_files"),
        F.expr(f"count_if(lag > {LATE_AFTER_SECONDS}) AS late_files"),
        F.expr("avg(lag) AS avg_lag_seconds"),
        F.expr("max(lag) AS max_lag_seconds"),
        F.expr("max(loaded) AS last_loaded"),
    )


def delivery_gaps(snapshots: DataFrame) -> DataFrame:
    """Compute, per store folder, the hours between loads that included its files and since the last such load.

    A run succeeds as long as any store delivers, so run status won't reveal a stale store. A store ``is_overdue``
    if the time since its last delivery exceeds both one day and its longest previous gap.
    """
    deliveries = materialize(
        snapshots.select(parent_folder().alias("folder"), "ingestion_time").distinct()
    )
    last_load = deliveries.agg(F.max("ingestion_time")).scalar()
    gap_hours = hours_between("previous", "ingestion_time")
    return (
        with_sequence_columns(
            deliveries,
            ["folder"],
            ["ingestion_time"],
            previous=last_before("ingestion_time"),
        )
        .groupBy("folder")
        .agg(
            count("*").alias("loads"),
            avg(gap_hours).alias("avg_gap_hours"),
            F.max(gap_hours).alias("longest_gap_hours"),
            F.max("ingestion_time").alias("last_delivery"),
        )
        .withColumn("last_load", last_load)
        .withColumn("silent_hours", hours_between("last_delivery", "last_load"))
        .withColumn(
            "is_overdue",
            F.expr(
                f"silent_hours > greatest(longest_gap_hours, {LATE_AFTER_SECONDS} / 3600)"
            ),
        )
        .drop("last_load")
    )


def label_variants(snapshots: DataFrame) -> DataFrame:
    """Find current categories and brands that differ from the most common spelling only in case or surrounding spaces.

    Reports don't normalize labels, so each such ``spelling`` appears as a separate row.
    """
    spellings = materialize(
        get_latest_snapshots(snapshots, "category", "brand", "stock")
        .selectExpr(
            "stock",
            "explode(map('category', category, 'brand', brand)) AS (label, spelling)",
        )
        .groupBy("label", "spelling")
        .agg(count("*").alias("products"), F.sum("stock").alias("total_stock"))
        .withColumn("folded", lower(trim("spelling")))
    )
    canonical_spellings = spellings.groupBy("label", "folded").agg(
        F.expr("min_by(spelling, struct(-products, spelling)) AS usual_spelling")
    )
    return (
        lookup_join(spellings, canonical_spellings, ["label", "folded"])
        .filter("spelling <> usual_spelling")
        .select("label", "spelling", "usual_spelling", "products", "total_stock")
    )


def daily_feed_counts(readings: DataFrame) -> DataFrame:
    """Count the total, late, low-stock and overstock ``readings`` per export date."""
    return (
        readings.withColumn("event_time", effective_time())
        .groupBy(F.expr("date(event_time) AS export_date"))
        .agg(
            count("*").alias("readings"),
            count_if(
                seconds_between("event_time", "ingestion_time") > LATE_AFTER_SECONDS
            ).alias("late_readings"),
            count_if(is_low_stock("coalesce(stock, 0)")).alias("low_readings"),
            count_if(is_overstock()).alias("over_readings"),
        )
    )


def frequent_products(snapshots: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return products that account for at least ``1 / one_in`` of the rows with a product ID. Counts are exact."""
    product_ids = drop_null_product_ids(snapshots).select("product_id")
    return (
        product_ids.groupBy("product_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", product_ids.agg(count("*")).scalar())
        .filter(f"estimated_rows * {one_in} >= total_rows")
    )


def suspect_readings(snapshots: DataFrame, factor: int = SUSPECT_FACTOR) -> DataFrame:
    """Return readings whose price or stock is invalid or an outlier.

    A price is an outlier if it is more than ``factor`` times above or below the product's median, and stock if it
    is more than ``factor`` times above. Medians are computed from positive values only.
    """
    readings = distinct_with_medians(
        drop_null_product_ids(snapshots).select(
            *ARRIVAL_ORDER, "product_id", "price", "stock"
        ),
        "product_id",
        usual_price=when(is_positive("price"), col("price")),
        usual_stock=F.expr("IF(stock > 0, stock, NULL)"),
    )
    is_price_outlier = F.expr(
        f"price > usual_price * {factor} OR price < usual_price / {factor}"
    )
    return readings.select(
        *ARRIVAL_ORDER,
        "product_id",
        "price",
        "usual_price",
        "stock",
        "usual_stock",
        coalesce(~is_positive("price") | is_price_outlier, lit(False)).alias(
            "bad_price"
        ),
        F.expr(
            f"(stock < 0 OR stock > try_multiply(usual_stock, {factor})) IS TRUE AS bad_stock"
        ),
    ).filter("bad_price OR bad_stock")
