"""Bootstrap a lakehouse from a legacy system's Bronze, inventory and order tables.

The legacy tables are never modified. Later runs resume where that system stopped, without reloading any file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_variant_object,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from stockstrata.functions.times import to_utc_ntz
from stockstrata.jobs.bronze import passthrough_columns
from stockstrata.plans import feed, silver
from stockstrata.plans.readings import (
    ARRIVAL_ORDER,
    drop_null_product_ids,
    with_defaults,
)
from stockstrata.sources.dataset import SCHEMAS
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import Commit, Table


def import_bronze(
    lake: Lakehouse, rows: DataFrame, landed_in: str | None = None
) -> Commit:
    """Seed Bronze from ``rows``, which has one row per product entry with ``ingestion_time`` and ``source_file``.

    Product fields may use their feed names or their Bronze names. Extra columns are passed through like undeclared
    fields. If ``entry_no`` is missing, entries are numbered in storage order. ``landed_in`` is the URL of the
    landing folder, for legacy tables that record source files by full URL.
    """
    _require_empty(lake.snapshots)
    rows = _with_arrival_columns(rows, landed_in)
    if "entry_no" not in rows.columns:
        rows = rows.withColumn("entry_no", monotonically_increasing_id())
    known_columns = {
        *ARRIVAL_ORDER,
        *feed.PRODUCT_COLUMNS,
        *(field for field, _, _ in feed.FIELDS),
    }
    extra_fields = [name for name in rows.columns if name not in known_columns]
    extra_struct = struct(
        *[col("`" + name.replace("`", "``") + "`") for name in extra_fields]
    )
    entries = rows.select(
        *_product_columns(rows),
        "ingestion_time",
        "source_file",
        col("entry_no").cast("bigint"),
        to_variant_object(extra_struct)
        .cast("map<string, variant>")
        .alias("other_fields"),
    )
    extra_columns = passthrough_columns(lake, extra_fields) if extra_fields else []
    return lake.snapshots.append(
        entries.select(*feed.PRODUCT_COLUMNS, *ARRIVAL_ORDER, *extra_columns)
    )


def import_inventory(
    lake: Lakehouse, rows: DataFrame, landed_in: str | None = None
) -> Commit:
    """Seed the inventory from ``rows``, including duplicate products. This preserves manual stock counts."""
    _require_empty(lake.inventory)
    rows = _with_arrival_columns(rows, landed_in)
    typed_df = rows.select(
        *_product_columns(rows),
        *[name for name in silver.INVENTORY_ORDER if name in rows.columns],
    )
    return lake.inventory.replace(
        silver.with_status(with_defaults(drop_null_product_ids(typed_df)))
    )


def import_orders(lake: Lakehouse, rows: DataFrame) -> Commit:
    """Seed the order table from ``rows``, conformed to the ``purchase_orders`` schema."""
    _require_empty(lake.purchase_orders)
    return lake.purchase_orders.append(
        rows.to(StructType.fromDDL(SCHEMAS["purchase_orders"]))
    )


def _require_empty(table: Table) -> None:
    if table.exists():
        raise ValueError(
            f"{table.name} has been written already, and an import can only start it"
        )


def _with_arrival_columns(rows: DataFrame, landed_in: str | None) -> DataFrame:
    """Convert ``ingestion_time`` to UTC ``timestamp_ntz``, and file URLs under ``landed_in`` to relative paths."""
    if isinstance(rows.schema["ingestion_time"].dataType, TimestampType):
        rows = rows.withColumn("ingestion_time", to_utc_ntz("ingestion_time"))
    if landed_in and "source_file" in rows.columns:
        url = col("source_file")
        folder = landed_in.rstrip("/") + "/"
        # A plus sign is literal in a URL path, so escape it to avoid decoding it as a space.
        path = try_url_decode(
            expr(f"replace(substr(source_file, {len(folder) + 1}), '+', '%2B')")
        )
        rows = rows.withColumn(
            "source_file", coalesce(when(url.startswith(folder), path), url)
        )
    return rows


def _product_columns(rows: DataFrame) -> list[Column]:
    def resolve_column(*names: str) -> Column:
        return next((col(name) for name in names if name in rows.columns), lit(None))

    return [
        resolve_column(column, field).try_cast(data_type).alias(column)
        for field, column, data_type in feed.FIELDS
    ]
