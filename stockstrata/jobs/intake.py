"""Audit and archive files in the landing folder."""

from pyspark.sql import DataFrame

from stockstrata.plans import deliveries
from stockstrata.plans.feed import WRITE_KEY
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.landing import store_files
from stockstrata.sources.workspace import materialize, temporary_steps


def audit_files(
    lake: Lakehouse, files: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Validate every file version and quarantine those whose payload isn't a product list."""
    inspected_df = materialize(deliveries.inspect_writes(files))
    invalid_df = inspected_df.filter("verdict IN ('malformed', 'no_products')")
    lake.rejected_files.append_missing(
        invalid_df.select(*WRITE_KEY, "verdict", "body"), WRITE_KEY
    )
    return deliveries.audit_writes(inspected_df, snapshots_df)


def audit_conversions(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Count accepted, truncated and rejected conversions per numeric field, and quarantine the rejected values."""
    outcomes_df = materialize(deliveries.classify_conversions(files))
    rejected_df = outcomes_df.filter("outcome = 'rejected'").select(
        "rejection.*", "field_name"
    )
    lake.rejected_values.append_missing(
        rejected_df.selectExpr(
            *WRITE_KEY, "bigint(entry_no) AS entry_no", "field_name", "value"
        ),
        [*WRITE_KEY, "entry_no", "field_name"],
    )
    return deliveries.count_conversion_outcomes(outcomes_df)


def archive_files(lake: Lakehouse, files: DataFrame, archive_folder: str) -> int:
    """Archive new file versions under timestamped names and return the number archived.

    The archive manifest is committed last, so an interrupted run is safe to retry.
    """
    archived_df = lake.archived_files.read() if lake.archived_files.exists() else None
    with temporary_steps(lake.spark):
        archive_paths_df = materialize(
            deliveries.assign_archive_paths(files, archived_df)
        )
        archived_count = store_files(
            deliveries.with_bodies(archive_paths_df, files),
            archive_folder,
            "archive_path",
            verbatim=True,
        )
        if archived_count or archived_df is None:
            lake.archived_files.append(archive_paths_df)
        return archived_count
