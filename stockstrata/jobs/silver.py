"""The Silver job: incrementally refresh products, inventory, low stock and overstock from Bronze.

Each table bookmarks the last Bronze commit it processed, so a run reads only the partitions added since.
An externally managed Bronze table has no such partitions and is read in full.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from stockstrata.functions.stock_rules import is_low_stock, is_overstock
from stockstrata.functions.times import utc_now
from stockstrata.jobs.bronze import BRONZE
from stockstrata.jobs.inventory import Merge, merge_inventory_newer, upsert_inventory
from stockstrata.jobs.job_log import job_log
from stockstrata.operators.joins import fits_broadcast, lookup_join
from stockstrata.plans import history, silver
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.records import single_row
from stockstrata.sources.tables import COMMIT_COLUMN, Commit, KeyedTable
from stockstrata.sources.workspace import (
    materialize,
    materialize_and_measure,
    temporary_steps,
)

_RUNS = "runs"

# With this many loads, products repeat enough that it pays to deduplicate once for both products and inventory.
_BACKLOG_LOADS = 4


@dataclass(frozen=True)
class MergeRule:
    """``prepare`` builds a source with one row per product and ``grain``; ``merge`` commits it to the inventory."""

    grain: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    merge: Callable[[KeyedTable, DataFrame, Mapping[str, int]], Merge]


MERGE_RULES = {
    "latest": MergeRule(
        (), silver.latest_inventory, partial(upsert_inventory, source_is_keyed=True)
    ),
    "newer": MergeRule(
        ("source_file",), silver.inventory_per_file, merge_inventory_newer
    ),
}


@dataclass(frozen=True)
class SilverRun:
    """A run's merge counts and resulting inventory totals. ``total_stock`` is None if it overflows a bigint."""

    new_files: int
    inserted: int
    updated: int
    products: int
    total_stock: int | None
    low_stock_count: int
    over_stock_count: int


class _PinnedBronze:
    """The Bronze table, pinned to its version at the start of the run. A table without commits is read by name."""

    def __init__(self, lake: Lakehouse):
        self.version = lake.snapshots.version()
        self._table = lake.snapshots

    def rows_after(self, bookmark: int) -> DataFrame:
        rows = (
            self._table.read_numbered(bookmark)
            if self.version
            else self._table.read_by_name()
        )
        return rows.filter(self.is_after(bookmark))

    def has_news(self, bookmark: int) -> bool:
        return self.version == 0 or bookmark < self.version

    def is_after(self, bookmark: int) -> Column:
        return (
            col(COMMIT_COLUMN).between(bookmark + 1, self.version)
            if self.version
            else lit(True)
        )


class _PendingFiles:
    """Tracks the source files of unprocessed Bronze commits, and which of them to merge into the inventory.

    Processed files are recorded in ``merged_files``. The inventory can't serve that purpose, because a file
    disappears from it once all its rows are superseded; it is only a fallback until ``merged_files`` exists.
    """

    def __init__(self, lake: Lakehouse, bronze: _PinnedBronze, reload_rewritten: bool):
        self._lake, self._bronze = lake, bronze
        files_bookmark = lake.merged_files.bookmark(BRONZE)
        # If a run was interrupted between their two commits, the inventory is ahead of merged_files.
        self.merged_through = max(files_bookmark, lake.inventory.bookmark(BRONZE))
        self._files = None
        metrics = {"arrived": 0, "seen": 0, "loads": 0}
        if bronze.has_news(files_bookmark):
            rows = bronze.rows_after(files_bookmark)
            files = rows.groupBy("source_file").agg(
                F.max("ingestion_time").alias("loaded")
            )
            self._files, metrics = materialize_and_measure(
                silver.with_seen_flag(files, self._seen()),
                arrived=count("*"),
                seen=count_if("is_seen"),
                loads=approx_count_distinct("loaded"),
            )
        self.is_backlog = metrics["loads"] >= _BACKLOG_LOADS
        self._skipped_files = 0 if reload_rewritten else metrics["seen"]
        self.new_files = metrics["arrived"] - self._skipped_files

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_due`` flag marking the Bronze rows to merge into the inventory in this run."""
        is_due = self._bronze.is_after(self.merged_through)
        if self._skipped_files:
            skipped_df = self._files.filter("is_seen").drop("loaded")
            # Usually only a few files: materializing them gives accurate size statistics and enables a broadcast join.
            skipped_df = (
                skipped_df if fits_broadcast(skipped_df) else materialize(skipped_df)
            )
            rows = lookup_join(rows, skipped_df, ["source_file"], "left")
            is_due = is_due & isnull("is_seen")
        return rows.withColumn("is_due", is_due)

    def record(self) -> None:
        """Record the files as processed. The inventory must be committed first."""
        if self._files is not None:
            unrecorded_df = (
                self._files.filter("NOT is_seen")
                if self._lake.merged_files.exists()
                else self._files
            )
            self._lake.merged_files.append(
                unrecorded_df.select("source_file"),
                bookmarks={BRONZE: self._bronze.version},
            )

    def _seen(self) -> DataFrame | None:
        if self._lake.merged_files.exists():
            return self._lake.merged_files.read()
        return (
            silver.get_source_files(self._lake.inventory.read())
            if self._lake.inventory.exists()
            else None
        )


def run_silver(
    lake: Lakehouse,
    *,
    run_time: datetime | None = None,
    merge_rule: str = "latest",
    reload_rewritten: bool = False,
) -> SilverRun:
    """Refresh the four Silver tables and record the run's counts.

    Only files that no earlier run processed are merged into the inventory; ``reload_rewritten`` also includes later
    loads of a known path. ``merge_rule`` is ``latest`` (one row per product) or ``newer`` (see
    ``merge_inventory_newer``).
    """
    run_time, rule = run_time or utc_now(), MERGE_RULES[merge_rule]
    with job_log(lake, "Silver") as log, temporary_steps(lake.spark):
        with log.step("find_new_files"):
            bronze = _PinnedBronze(lake)
            pending = _PendingFiles(lake, bronze, reload_rewritten)
        with log.step("read_new_rows"):
            min_bookmark = min(lake.products.bookmark(BRONZE), pending.merged_through)
            rows = pending.marked(bronze.rows_after(min_bookmark))
            if pending.is_backlog:
                rows = materialize(
                    silver.get_merge_candidates(rows, "is_due", *rule.grain)
                )
        _, merge_counts = log.steps_together(
            refresh_products=lambda: _refresh_products(lake, bronze, rows),
            merge_new_files=lambda: _merge_new_files(
                lake, bronze, rows.filter("is_due"), pending.new_files, rule
            ),
        )
        log.write(f"The products table has {lake.products.row_count()} products")

        inventory = lake.inventory.read()
        _, (*totals, alert_rows) = log.steps_together(
            list_merged_files=pending.record,
            total_inventory=lambda: _summarize_inventory(inventory),
        )
        low_stock_commit, over_stock_commit = log.steps_together(
            write_low_stock=lambda: write_low_stock(lake, alert_rows, run_time),
            write_over_stock=lambda: write_over_stock(lake, alert_rows, run_time),
        )
        run = SilverRun(
            pending.new_files,
            *merge_counts,
            *totals,
            low_stock_commit.row_count,
            over_stock_commit.row_count,
        )
        with log.step("record_counts"):
            _record_run(lake, run, run_time)
        return run


def rebuild_products(lake: Lakehouse, snapshots: DataFrame) -> int:
    """Rebuild the products table from all of Bronze, then log and return the product count."""
    with job_log(lake, "Silver") as log, log.step("rebuild_products"):
        commit = lake.products.replace(
            silver.products(snapshots), is_keyed=True, bookmarks={BRONZE: 0}
        )
        log.write(f"The products table has {commit.row_count} products")
        return commit.row_count


def write_low_stock(
    lake: Lakehouse, inventory: DataFrame, alert_time: datetime
) -> Commit:
    return lake.low_stock.replace(silver.low_stock(inventory, alert_time))


def write_over_stock(
    lake: Lakehouse, inventory: DataFrame, alert_time: datetime
) -> Commit:
    return lake.over_stock.replace(silver.over_stock(inventory, alert_time))


def quarantine_rejected_rows(lake: Lakehouse, snapshots: DataFrame) -> Commit:
    """Overwrite the quarantine table with the Bronze rows dropped during cleaning."""
    with temporary_steps(lake.spark):
        return lake.rejected_rows.replace(silver.rejected_rows(snapshots))


def write_product_history(lake: Lakehouse, snapshots: DataFrame) -> Commit:
    """Overwrite the product version history table."""
    with temporary_steps(lake.spark):
        return lake.product_history.replace(history.product_versions(snapshots))


def _summarize_inventory(inventory: DataFrame) -> tuple[int, int | None, DataFrame]:
    """Return the row count, the total stock, and the materialized low-stock and overstock rows for the alert tables.

    All three are computed in one pass, since every read of the inventory also has to rank its superseded rows.
    """
    totals = Observation()
    observed_df = inventory.observe(
        totals,
        expr("count(*) AS products"),
        expr("IF(count(*) = 0, 0, try_sum(stock)) AS total_stock"),
    )
    alert_rows = materialize(observed_df.filter(is_low_stock() | is_overstock()))
    return totals.get["products"], totals.get["total_stock"], alert_rows


def _record_run(lake: Lakehouse, run: SilverRun, run_time: datetime) -> None:
    schema = "run_no int, run_time timestamp_ntz, " + ", ".join(
        f"{field.name} bigint" for field in fields(run)
    )
    run_no = lake.silver_runs.bookmark(_RUNS) + 1
    row = single_row(
        lake.spark, schema, run_no=run_no, run_time=run_time, **asdict(run)
    )
    lake.silver_runs.append(row, bookmarks={_RUNS: run_no})


def _refresh_products(lake: Lakehouse, bronze: _PinnedBronze, rows: DataFrame) -> None:
    table = lake.products
    bookmarks = {BRONZE: bronze.version}
    version = table.version()
    bookmark = table.bookmark(BRONZE)
    if not bronze.has_news(bookmark):
        table.register()
    elif bookmark:
        table.merge(
            silver.upsert_products(table.read(), rows, offered_only=table.is_keyed()),
            version,
            bookmarks,
        )
    else:
        table.replace(silver.products(rows), is_keyed=True, bookmarks=bookmarks)


def _merge_new_files(
    lake: Lakehouse,
    bronze: _PinnedBronze,
    rows: DataFrame,
    new_file_count: int,
    rule: MergeRule,
) -> tuple[int, int]:
    """Merge ``rows`` into the inventory and return the inserted and updated row counts.

    Skip the write if there are no new files and the inventory already exists.
    """
    if not new_file_count and lake.inventory.exists():
        lake.inventory.register()
        return 0, 0
    result = rule.merge(lake.inventory, rule.prepare(rows), {BRONZE: bronze.version})
    return result.inserted, result.updated
