"""Bronze job: incrementally append product records from new files.

Bronze is the source of truth for what has been loaded, so a failure at any point can't lose or duplicate a file.
The loaded-files manifest only avoids a Bronze scan: files missing from it are recovered from later commits.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date
from pyspark.sql.types import StructType

from stockstrata.functions.times import time_literal, utc_now
from stockstrata.jobs.job_log import JobLog, job_log
from stockstrata.operators.latest import sort_and_deduplicate
from stockstrata.plans import carried_fields, deliveries, feed
from stockstrata.plans.feed import WRITE_KEY
from stockstrata.plans.readings import ARRIVAL_ORDER
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.records import single_row
from stockstrata.sources.tables import COMMIT_COLUMN, Commit
from stockstrata.sources.workspace import (
    materialize,
    materialize_and_measure,
    temporary_steps,
)

# Bookmark key under which downstream tables record the last Bronze commit they processed.
BRONZE = "bronze"

_RESERVED_COLUMNS = (
    *ARRIVAL_ORDER,
    "modified_time",
    "load_reason",
    "ingest_date",
    "other_fields",
    COMMIT_COLUMN,
)


@dataclass(frozen=True)
class BronzeRun:
    """Bronze run metrics: processed files, invalid files, files with an empty array, rows and rejected values."""

    files: int = 0
    broken_files: int = 0
    empty_files: int = 0
    rows: int = 0
    rejected_values: int = 0


def run_bronze(
    lake: Lakehouse,
    files: DataFrame,
    *,
    reload_rewritten: bool = False,
    backdate: bool = False,
    typed_fields: Mapping[str, str] | None = None,
) -> BronzeRun:
    """Ingest new files from ``files``, a DataFrame of ``(source_file, modified_time, body)``.

    Only the latest version of each path is loaded. Paths already in Bronze are skipped unless they have since been
    modified and ``reload_rewritten`` is set. Unusable files and values are quarantined without failing the run.

    All new rows get the run's timestamp as ``ingestion_time``. With ``backdate`` they get their file's
    modification time instead, which preserves ordering during a backfill.

    Extra product fields become columns. ``typed_fields`` maps field names to SQL types, for example
    ``{"tags": "array<string>"}``, and later runs reuse those types. See ``plans.carried_fields``.
    """
    with job_log(lake, "Bronze") as log, temporary_steps(lake.spark):
        with log.step("read_loaded_files"):
            read_version = lake.snapshots.version()
            untracked_df = _find_untracked_files(lake)
            loaded_df = lake.loaded_files.read(empty_like=untracked_df).unionByName(
                untracked_df
            )
        (pending_df, pending_metrics), load_time = log.steps_together(
            find_new_files=lambda: _select_files_to_load(
                lake, files, loaded_df, reload_rewritten
            ),
            choose_load_time=lambda: None if backdate else _next_load_time(loaded_df),
        )
        if pending_metrics["files"] or not lake.snapshots.exists():
            # This filter is pushed down to the source, so files from earlier runs aren't opened.
            recent_df = files.filter(
                col("modified_time")
                >= time_literal(pending_metrics["oldest"] or utc_now())
            )
            ingestion_time = (
                col("modified_time") if backdate else time_literal(load_time)
            )
            with log.step("parse_files"):
                parsed_df, run = _parse_files(
                    deliveries.with_bodies(pending_df, recent_df)
                )
            _commit_load(
                lake,
                log,
                parsed_df.withColumn("ingestion_time", ingestion_time),
                run,
                untracked_df,
                read_version,
                typed_fields,
            )
        else:
            run = BronzeRun()
        with log.step("register_table"):
            lake.snapshots.register()

        log.write(
            f"{run.files} new files gave {run.rows} rows; {run.broken_files} files were broken, "
            f"{run.empty_files} empty, and {run.rejected_values} values rejected",
            (
                logging.WARNING
                if run.broken_files or run.rejected_values
                else logging.INFO
            ),
        )
        return run


def compact_bronze(lake: Lakehouse) -> Commit:
    """Deduplicate Bronze and compact it into a few large files per ``ingest_date`` partition.

    Rows are sorted in arrival order, so filters on time or path can skip most of a file. Readers see the old files
    until the rewrite completes. Each row keeps its commit version, and later loads use the new partitioning.
    """
    version = lake.snapshots.version()
    snapshots_df = lake.snapshots.read_by_name().withColumn(
        "ingest_date", to_date("ingestion_time")
    )
    deduplicated_df = sort_and_deduplicate(
        snapshots_df,
        ["ingest_date", *ARRIVAL_ORDER],
        COMMIT_COLUMN if version else None,
    )
    return lake.snapshots.rewrite(
        deduplicated_df, partition_by=["ingest_date"], read_at=version
    )


def passthrough_columns(
    lake: Lakehouse,
    fields: Iterable[str],
    typed_fields: Mapping[str, str] | None = None,
) -> list[Column]:
    """Return the ``other_fields`` map plus an existing or new Bronze column for each of ``fields``.

    Columns that a load doesn't populate aren't written, so a wide schema doesn't slow down ingestion.
    """
    last_commit = lake.snapshots.last_commit()
    existing_schema = last_commit.schema if last_commit else StructType()
    reserved_columns = [*feed.PRODUCT_COLUMNS, *_RESERVED_COLUMNS]
    return [
        col("other_fields"),
        *carried_fields.build_extra_columns(
            fields, typed_fields or {}, existing_schema, reserved_columns
        ),
    ]


def _select_files_to_load(
    lake: Lakehouse, files: DataFrame, loaded_df: DataFrame, reload_rewritten: bool
) -> tuple[DataFrame, dict]:
    """Return the pending file versions, with their count (``files``) and earliest modification time (``oldest``)."""
    pending_df = deliveries.get_pending_writes(files, loaded_df, reload_rewritten)
    if lake.rejected_files.exists():
        pending_df = pending_df.join(
            lake.rejected_files.read(), list(WRITE_KEY), "left_anti"
        )
    return materialize_and_measure(
        pending_df, files=count("*"), oldest=F.min("modified_time")
    )


def _parse_files(files: DataFrame) -> tuple[DataFrame, BronzeRun]:
    """Return one typed row per entry, plus run metrics. A file with no entries gets a row with null ``entry_no``."""
    parsed_df, counts = materialize_and_measure(
        feed.parse_product_rows(files)
        .withColumns(
            {"rejected": feed.rejected_fields(), "other_fields": feed.extra_fields()}
        )
        .drop("entry", "sent"),
        files=expr("count_if(coalesce(entry_no, 0) = 0)"),
        broken_files=expr("count_if(verdict IN ('malformed', 'no_products'))"),
        empty_files=expr("count_if(verdict = 'empty')"),
        rows=count("entry_no"),
        rejected_values=expr("coalesce(sum(size(rejected)), 0)"),
    )
    return parsed_df.withColumn("entry_no", expr("bigint(entry_no)")), BronzeRun(
        **counts
    )


def _commit_load(
    lake: Lakehouse,
    log: JobLog,
    parsed_df: DataFrame,
    run: BronzeRun,
    untracked_df: DataFrame,
    read_version: int,
    typed_fields: Mapping[str, str] | None,
) -> None:
    """Commit to the quarantine tables, then Bronze, then the loaded-files manifest."""
    entries_df = parsed_df.filter("entry_no IS NOT NULL")

    def quarantine_files() -> None:
        if run.broken_files or run.empty_files:
            rejected_files_df = parsed_df.filter("verdict <> 'ok'").select(
                *WRITE_KEY, "verdict", "body"
            )
            lake.rejected_files.append_missing(rejected_files_df, WRITE_KEY)

    def quarantine_values() -> None:
        if run.rejected_values:
            rejected_values_df = entries_df.selectExpr(
                *WRITE_KEY, "entry_no", "inline(rejected)"
            )
            lake.rejected_values.append_missing(
                rejected_values_df, [*WRITE_KEY, "entry_no", "field_name"]
            )

    def find_new_fields() -> list[Column]:
        field_rows = (
            entries_df.selectExpr("explode(map_keys(other_fields)) AS field")
            .distinct()
            .collect()
        )
        return passthrough_columns(
            lake, sorted(row.field for row in field_rows), typed_fields
        )

    # Quarantine first: once the rows are committed to Bronze, their files are never reprocessed.
    _, _, extra_columns = log.steps_together(
        quarantine_files=quarantine_files,
        quarantine_values=quarantine_values,
        find_new_fields=find_new_fields,
    )
    if not run.rows and lake.snapshots.exists():
        return

    with log.step("append_rows"):
        commit = lake.snapshots.append(
            entries_df.select(
                *feed.PRODUCT_COLUMNS,
                *ARRIVAL_ORDER,
                "modified_time",
                col("reason").alias("load_reason"),
                to_date("ingestion_time").alias("ingest_date"),
                *extra_columns,
            ),
            read_at=read_version,
        )
    with log.step("list_loaded_files"):
        appended_files_df = entries_df.filter("entry_no = 0").select(
            *untracked_df.columns
        )
        lake.loaded_files.append(
            appended_files_df.unionByName(untracked_df),
            bookmarks={BRONZE: commit.version},
        )


def _find_untracked_files(lake: Lakehouse) -> DataFrame:
    """Return the latest load per path from Bronze commits not yet in the loaded-files manifest (usually none)."""
    last_tracked_version = lake.loaded_files.bookmark(BRONZE)
    if last_tracked_version == lake.snapshots.version():
        schema = "source_file string, ingestion_time timestamp_ntz, modified_time timestamp_ntz"
        return single_row(lake.spark, schema).limit(0)
    snapshots_df = lake.snapshots.read_after(last_tracked_version)
    modified_time_col = (
        "modified_time" if "modified_time" in snapshots_df.columns else "ingestion_time"
    )
    max_time_exprs = F.max("ingestion_time").alias("ingestion_time"), F.max(
        modified_time_col
    ).alias("modified_time")
    return materialize(snapshots_df.groupBy("source_file").agg(*max_time_exprs))


def _next_load_time(loaded_df: DataFrame) -> datetime:
    """Return the current time, advanced past all earlier loads if needed so clock skew can't break arrival order."""
    last_load_time = loaded_df.agg(F.max("ingestion_time")).first()[0]
    return (
        max(utc_now(), last_load_time + timedelta(microseconds=1))
        if last_load_time
        else utc_now()
    )
