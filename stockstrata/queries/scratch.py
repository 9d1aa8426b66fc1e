"""Helpers for seeding scratch lakehouses from a dataset's tables."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stockstrata.plans import silver
from stockstrata.sources import catalog, dataset
from stockstrata.sources.lakehouse import Lakehouse


def register_bronze_table(lake: Lakehouse, data_dir: str) -> None:
    """Register the dataset's snapshots as the Bronze table without copying the data."""
    lake.create_schemas()
    layout = catalog.TableLayout(
        StructType.fromDDL(dataset.SCHEMAS["product_snapshots"])
    )
    catalog.register_folder(
        lake.spark,
        lake.snapshots.name,
        dataset.table_path(data_dir, "product_snapshots"),
        layout,
    )


def create_lakehouse_with_inventory(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse seeded with the dataset's stored inventory."""
    lake = Lakehouse.scratch(spark)
    lake.inventory.replace(
        silver.with_status(dataset.stored_inventory(spark, data_dir))
    )
    return lake
