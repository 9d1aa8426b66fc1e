"""Summary tables that are updated incrementally from new Bronze rows, without rereading earlier ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg

from stockstrata.plans import category_totals, sketches
from stockstrata.sources.lakehouse import Lakehouse

_STATE_TABLE = "product_state"


def update_category_totals(
    lake: Lakehouse, snapshots: DataFrame, bookmarks: Mapping[str, int] | None = None
) -> DataFrame:
    """Apply Bronze rows to the category report and return it. Updates are idempotent and order-independent."""
    version = lake.product_state.version()
    updates = category_totals.select_state_columns(snapshots)
    state = category_totals.merge_product_state(
        lake.product_state.read(empty_like=updates), updates
    )
    lake.product_state.merge(state, version, bookmarks)
    catch_up_category_totals(lake)
    return lake.category_totals.read().select(*category_totals.REPORT_COLUMNS)


def catch_up_category_totals(lake: Lakehouse) -> None:
    """Apply pending product state changes to the totals. This must run before the state table is compacted."""
    state = lake.product_state
    bookmark = lake.category_totals.bookmark(_STATE_TABLE)
    if bookmark < (version := state.version()):
        totals = lake.category_totals.read() if lake.category_totals.exists() else None
        lake.category_totals.replace(
            category_totals.update_totals(
                totals, state.read_after(bookmark), state.read()
            ),
            bookmarks={_STATE_TABLE: version},
        )


def update_product_sketches(lake: Lakehouse, snapshots: DataFrame) -> DataFrame:
    """Merge Bronze rows into the stored daily HLL sketches and return the sketches. Duplicate rows have no effect."""
    daily_sketches = sketches.build_daily_product_sketches(snapshots)
    if version := lake.product_sketches.version():
        daily_sketches = (
            daily_sketches.unionByName(lake.product_sketches.read())
            .groupBy("category", "ingest_date")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
    lake.product_sketches.replace(daily_sketches, read_at=version)
    return lake.product_sketches.read()
