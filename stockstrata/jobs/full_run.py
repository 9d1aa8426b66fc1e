"""Entry points for scheduled runs. A failed layer stops downstream layers, and every run is recorded in the run log."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockstrata.jobs.bronze import BronzeRun, run_bronze
from stockstrata.jobs.gold import run_gold
from stockstrata.jobs.notifications import notify_low_stock, should_alert
from stockstrata.jobs.run_log import NoDataFoundError, RunRecord, logged_run
from stockstrata.jobs.silver import SilverRun, run_silver
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.landing import LandingFolder


@dataclass(frozen=True)
class LoadOptions:
    """Ingestion and merge options. See ``run_bronze`` and ``run_silver`` for details."""

    reload_rewritten: bool = False
    backdate: bool = False
    merge_rule: str = "latest"
    typed_fields: Mapping[str, str] | None = None


@dataclass(frozen=True)
class FullRun:
    run_id: str
    bronze: BronzeRun
    silver: SilverRun
    low_stock_count: int

    @property
    def send_alert(self) -> bool:
        return should_alert(self.low_stock_count)


def run_all(
    lake: Lakehouse,
    landing: LandingFolder,
    options: LoadOptions = LoadOptions(),
    job_name: str = "full_run",
) -> FullRun:
    """Check for input files, run Bronze, Silver and Gold, and write alert messages for any low stock.

    Raises ``NoDataFoundError`` if the landing folder is missing or empty. Having no new files is not an error.
    """
    with logged_run(lake, job_name) as run_record:
        files_df = landing.read() if landing.exists() else None
        if files_df is None or files_df.isEmpty():
            raise NoDataFoundError()
        lake.create_schemas()
        bronze_run, silver_run = _run_bronze_and_silver(
            lake, files_df, options, run_record
        )
        low_stock_count = run_gold(lake)
        notify_low_stock(
            lake.message_outbox,
            lake.products.read(),
            lake.inventory.read(),
            low_stock_count,
            run_record.start_time,
        )
        return FullRun(run_record.run_id, bronze_run, silver_run, low_stock_count)


def run_load(
    lake: Lakehouse,
    files_df: DataFrame,
    options: LoadOptions = LoadOptions(),
    job_name: str = "load",
) -> tuple[BronzeRun, SilverRun]:
    """Run Bronze and Silver only. Rerunning after an interruption resumes from the committed table state."""
    with logged_run(lake, job_name) as run_record:
        return _run_bronze_and_silver(lake, files_df, options, run_record)


def _run_bronze_and_silver(
    lake: Lakehouse, files_df: DataFrame, options: LoadOptions, run_record: RunRecord
) -> tuple[BronzeRun, SilverRun]:
    """Run both layers and record the counts of product entries read and inventory rows upserted."""
    bronze_kwargs = {"backdate": options.backdate, "typed_fields": options.typed_fields}
    bronze_run = run_bronze(
        lake, files_df, reload_rewritten=options.reload_rewritten, **bronze_kwargs
    )
    run_record.rows_read = bronze_run.rows
    silver_run = run_silver(
        lake,
        run_time=run_record.start_time,
        merge_rule=options.merge_rule,
        reload_rewritten=options.reload_rewritten,
    )
    run_record.rows_written = silver_run.inserted + silver_run.updated
    return bronze_run, silver_run
