"""Compaction for tables that accumulate a small commit per run or batch, which slows down file listing."""

from stockstrata.jobs.summaries import catch_up_category_totals
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.tables import KeyedTable


def compact_small_commits(lake: Lakehouse, least_commits: int = 100) -> list[str]:
    """Compact tracking, log, quarantine and keyed tables with at least ``least_commits`` commits; return their names.

    Visible rows and bookmarks are unchanged. Keyed tables drop their superseded rows. The others are sorted by their
    lookup columns to keep data skipping effective. Outboxes are not compacted, because their consumers read by commit.
    """
    sort_columns = {
        lake.loaded_files: ["ingestion_time", "source_file"],
        lake.rejected_files: ["source_file", "modified_time"],
        lake.rejected_values: ["source_file", "modified_time", "entry_no"],
        lake.archived_files: ["archive_path"],
        lake.merged_files: ["source_file"],
        lake.run_log: ["start_time", "run_id"],
        lake.scheduler_runs: ["start_time", "run_id"],
        lake.silver_runs: ["run_no"],
        lake.purchase_orders: ["order_id"],
    }
    keyed_tables = [
        table for table in lake.tables.values() if isinstance(table, KeyedTable)
    ]
    to_compact = [
        table
        for table in [*sort_columns, *keyed_tables]
        if table.commits_stored() >= max(least_commits, 2)
    ]
    catch_up_category_totals(lake)
    for table in to_compact:
        if table in keyed_tables:
            table.fold()
        else:
            version = table.version()
            table.rewrite(
                table.read_numbered().orderBy(*sort_columns[table]), read_at=version
            )
    return [table.name for table in to_compact]
