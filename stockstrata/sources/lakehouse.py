"""Lakehouse table definitions and storage locations."""

import uuid
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import SparkSession

from stockstrata.sources import catalog
from stockstrata.sources.storage import Storage, limit_listing_parallelism
from stockstrata.sources.tables import (
    AppendTable,
    KeyedTable,
    ReportTable,
    SnapshotTable,
    Table,
)
from stockstrata.sources.workspace import new_work_folder

LAYERS = ("bronze", "silver", "gold", "ops")

_Table = TypeVar("_Table", bound=Table)


class Lakehouse:
    """Tables stored in ``<root>/<layer>/<table>`` and registered as ``<schema_prefix><layer>.<table>``.

    ``names`` overrides the catalog names of individual tables, e.g. ``{"silver.inventory": "retail.stock"}``.
    ``buckets`` is the bucket count for merge target tables; see ``KeyedTable``.
    Each table is created on its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        names: Mapping[str, str] | None = None,
        buckets: int | None = None,
    ):
        limit_listing_parallelism(spark)
        self.spark = spark
        self.storage = Storage(spark, str(root))
        self.root = self.storage.qualified(str(root)).rstrip("/")
        self.schema_prefix = schema_prefix
        self.names = dict(names or {})
        self.tables: dict[str, Table] = {}

        self.snapshots = self._add(AppendTable, "bronze.snapshots")
        self.loaded_files = self._add(AppendTable, "bronze.loaded_files")
        self.rejected_files = self._add(AppendTable, "bronze.rejected_files")
        self.rejected_values = self._add(AppendTable, "bronze.rejected_values")
        self.archived_files = self._add(AppendTable, "bronze.archived_files")

        self.products = self._add(KeyedTable, "silver.products", "product_id", buckets)
        self.inventory = self._add(
            KeyedTable, "silver.inventory", "product_id", buckets
        )
        self.low_stock = self._add(SnapshotTable, "silver.low_stock")
        self.over_stock = self._add(SnapshotTable, "silver.over_stock")
        self.merged_files = self._add(AppendTable, "silver.merged_files")
        self.product_history = self._add(SnapshotTable, "silver.product_history")
        self.product_state = self._add(
            KeyedTable, "silver.product_state", "product_id", buckets
        )
        self.rejected_rows = self._add(SnapshotTable, "silver.rejected_rows")
        self.removed_inventory = self._add(AppendTable, "silver.removed_inventory")
        self.alert_feed = self._add(AppendTable, "silver.alert_feed")
        self.alert_levels = self._add(
            KeyedTable, "silver.alert_levels", "product_id", buckets
        )

        self.inventory_summary = self._add(ReportTable, "gold.inventory_summary")
        self.category_analysis = self._add(ReportTable, "gold.category_analysis")
        self.stock_alerts = self._add(ReportTable, "gold.stock_alerts")
        self.low_stock_detail = self._add(ReportTable, "gold.low_stock_detail")
        self.category_stock_summary = self._add(
            ReportTable, "gold.category_stock_summary"
        )
        self.category_totals = self._add(SnapshotTable, "gold.category_totals")
        self.daily_feed_counts = self._add(SnapshotTable, "gold.daily_feed_counts")
        self.product_sketches = self._add(SnapshotTable, "gold.product_sketches")
        self.reorder_rules = self._add(SnapshotTable, "gold.reorder_rules")

        self.run_log = self._add(AppendTable, "ops.run_log")
        self.scheduler_runs = self._add(AppendTable, "ops.scheduler_runs")
        self.silver_runs = self._add(AppendTable, "ops.silver_runs")
        self.message_outbox = self._add(AppendTable, "ops.message_outbox", "json")
        self.change_outbox = self._add(AppendTable, "ops.change_outbox")
        self.log_entries = self._add(SnapshotTable, "ops.log_entries")
        self.stray_log_lines = self._add(SnapshotTable, "ops.stray_log_lines")
        self.purchase_orders = self._add(AppendTable, "ops.purchase_orders")
        self.log_status = self._add(KeyedTable, "ops.log_status", "log_file", buckets)
        self.hourly_log_counts = self._add(SnapshotTable, "ops.hourly_log_counts")

        if unknown_tables := sorted(self.names.keys() - self.tables.keys()):
            raise ValueError(f"no such tables to rename: {', '.join(unknown_tables)}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared work folder, with a unique schema prefix."""
        return cls(
            spark,
            new_work_folder(spark, "lakehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    @property
    def log_folder(self) -> str:
        return f"{self.root}/logs"

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables because they must stay in sync."""
        return f"{self.root}/streams/{stream_name}"

    def create_schemas(self) -> None:
        for layer in LAYERS:
            catalog.create_schema(
                self.spark, self.schema_prefix + layer, f"{self.root}/{layer}"
            )

    def register_tables(self) -> None:
        """Register all stored tables, for a session whose catalog doesn't contain them yet."""
        for table in self.tables.values():
            table.register()

    def _add(self, table_cls: type[_Table], key: str, *options: object) -> _Table:
        name = self.names.get(key, self.schema_prefix + key)
        table = table_cls(
            self.spark, f"{self.root}/{key.replace('.', '/')}", name, *options
        )
        self.tables[key] = table
        return table
