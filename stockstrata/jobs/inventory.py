"""Write operations on the inventory table. Each is a single commit that records its row counts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stockstrata.functions.stock_rules import stock_status
from stockstrata.operators.merge import merge_newer, upsert_latest
from stockstrata.plans import inventory_checks, silver
from stockstrata.plans.silver import INVENTORY_COLUMNS, INVENTORY_ORDER
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import Commit, KeyedTable

_INVENTORY = "inventory"


@dataclass(frozen=True)
class Merge:
    """Result of a committed merge. ``outcome`` is a lazy DataFrame of the merged rows with their ``merge_action``.

    After an upsert into a keyed table, it contains only the products present in the source.
    """

    inserted: int
    updated: int
    outcome: DataFrame

    @classmethod
    def of(cls, commit: Commit, outcome: DataFrame) -> "Merge":
        return cls(
            commit.metrics["num_target_rows_inserted"],
            commit.metrics["num_target_rows_updated"],
            outcome,
        )


def upserted_inventory(
    inventory: DataFrame, rows: DataFrame, is_keyed: bool = False, **options: bool
) -> DataFrame:
    """Return the inventory after upserting ``rows``, with ``merge_action`` and ``previous_stock`` columns.

    ``options`` are passed to ``upsert_latest``.
    """
    target, source = (
        silver.with_status(df).select(*INVENTORY_COLUMNS) for df in (inventory, rows)
    )
    return upsert_latest(
        target, source, "product_id", INVENTORY_ORDER, is_keyed, **options
    ).select(
        *INVENTORY_COLUMNS,
        stock_status().alias("stock_status"),
        "merge_action",
        expr("previous.stock AS previous_stock"),
    )


def upsert_inventory(
    table: KeyedTable,
    rows: DataFrame,
    bookmarks: Mapping[str, int] | None = None,
    *,
    source_is_keyed: bool = False,
) -> Merge:
    """Upsert ``rows``, keeping the latest row per product. Create the table if it doesn't exist.

    Set ``source_is_keyed`` if ``rows`` already has one row per product.
    """
    version = table.version()
    inventory = table.read(empty_like=rows)
    is_keyed = table.is_keyed()
    # An existing table that may have duplicate products is fully rewritten, so it also needs the unmatched target rows.
    merged_df = upserted_inventory(
        inventory,
        rows,
        is_keyed,
        source_is_keyed=source_is_keyed,
        offered_only=is_keyed or not version,
    ).drop("previous_stock")
    return Merge.of(table.merge(merged_df, version, bookmarks), merged_df)


def merge_inventory_newer(
    table: KeyedTable,
    rows: DataFrame,
    bookmarks: Mapping[str, int] | None = None,
    time_column: str = "ingestion_time",
) -> Merge:
    """Update target rows that have a strictly newer match in ``rows``, and insert the remaining source rows.

    This rule doesn't keep products unique: the initial load is written as is, and stale rows are inserted. An
    ambiguous source raises ``AmbiguousMergeError`` before the table is modified.
    """
    if version := table.version():
        merged_df = merge_newer(table.read(), rows, "product_id", time_column)
    else:
        merged_df = rows.withColumn("merge_action", lit("inserted"))
    return Merge.of(
        table.merge(merged_df, version, bookmarks, is_keyed=False), merged_df
    )


def deduplicate_inventory(lake: Lakehouse) -> DataFrame:
    """Keep only the current row for each product, and return the removed rows with their ``copies`` count.

    Removed rows are written to an audit table first, so an interrupted run cannot lose them.
    """
    version = lake.inventory.version()
    inventory = silver.with_status(lake.inventory.read())
    if lake.removed_inventory.bookmark(_INVENTORY) < version:
        duplicates = inventory_checks.find_duplicate_rows(inventory).selectExpr(
            "*", f"{version}L AS inventory_version"
        )
        lake.removed_inventory.append(duplicates, bookmarks={_INVENTORY: version})
    if lake.removed_inventory.last_commit().row_count:
        deduplicated_df = silver.with_status(silver.get_current_inventory(inventory))
        lake.inventory.replace(deduplicated_df, is_keyed=True, read_at=version)
    return lake.removed_inventory.read().filter(f"inventory_version = {version}")
