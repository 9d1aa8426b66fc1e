"""Gold job: build five report tables from the four Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockstrata.jobs.job_log import job_log
from stockstrata.plans import gold
from stockstrata.sources.lakehouse import Lakehouse

REPORTS = (
    "inventory_summary",
    "category_analysis",
    "stock_alerts",
    "low_stock_detail",
    "category_stock_summary",
)

# Sort keys for each exported report; the second key, if any, is only a tiebreaker.
EXPORT_ORDER = {
    "inventory_summary": ("product_id",),
    "category_analysis": ("category",),
    "stock_alerts": ("low_stock_count",),
    "low_stock_detail": ("stock", "product_id"),
    "category_stock_summary": ("total_stock", "category"),
}


def run_gold(lake: Lakehouse) -> int:
    """Overwrite the five report tables and return the low-stock count used for alerting."""
    with job_log(lake, "Gold") as log:
        with log.step("read_silver"):
            products_df, inventory_df, low_stock_df, over_stock_df = (
                table.read_by_name()
                for table in (
                    lake.products,
                    lake.inventory,
                    lake.low_stock,
                    lake.over_stock,
                )
            )

        def write_category_reports() -> None:
            lake.category_stock_summary.replace(
                gold.category_stock_summary(products_df, inventory_df)
            )
            lake.category_analysis.replace(
                gold.category_analysis(lake.category_stock_summary.read())
            )

        def write_stock_alerts() -> int:
            counts_df = gold.stock_alerts(low_stock_df.unionByName(over_stock_df))
            metric_name = "low_stock_count"
            return lake.stock_alerts.replace(
                counts_df, metrics={metric_name: F.max(metric_name)}
            ).metrics[metric_name]

        *_, low_stock_count = log.steps_together(
            category_reports=write_category_reports,
            inventory_summary=lambda: lake.inventory_summary.replace(
                gold.inventory_summary(inventory_df)
            ),
            low_stock_detail=lambda: lake.low_stock_detail.replace(
                gold.low_stock_detail(products_df, low_stock_df)
            ),
            stock_alerts=write_stock_alerts,
        )
        return low_stock_count


def layer_row_counts(lake: Lakehouse) -> DataFrame:
    """Return row counts for Bronze and the four Silver tables, used to verify a run."""
    silver_tables = {
        name: lake.tables[f"silver.{name}"]
        for name in ("products", "inventory", "low_stock", "over_stock")
    }
    return gold.count_table_rows(
        {
            name: table.read_by_name()
            for name, table in {"bronze": lake.snapshots, **silver_tables}.items()
        }
    )


def category_overview(lake: Lakehouse) -> DataFrame:
    """Join the stored category summary with the low-stock and overstock row counts per category."""
    alerts_df = lake.low_stock.read().unionByName(lake.over_stock.read())
    return (
        lake.category_stock_summary.read()
        .join(
            gold.count_alerts_by_category(lake.products.read(), alerts_df),
            "category",
            "left",
        )
        .fillna(0, ["low_stock_count", "over_stock_count"])
    )
