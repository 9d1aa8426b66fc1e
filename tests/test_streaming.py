"""Interrupt each stream mid-batch at each of its commits and check that the result matches an uninterrupted run."""

from pathlib import Path

import pytest

from stockstrata.jobs.bronze import compact_bronze
from stockstrata.jobs.upkeep import compact_small_commits
from stockstrata.plans.category_totals import REPORT_COLUMNS
from stockstrata.sources.growing_files import GrowingFilesDataSource
from stockstrata.sources.landing import LandingFolder
from stockstrata.sources.logs import read_log_stream
from stockstrata.sources.tables import AppendTable
from stockstrata.streaming.alerts import start_alert_changes, start_stock_alerts
from stockstrata.streaming.counts import start_daily_feed_counts, start_log_error_counts
from stockstrata.streaming.ingest import start_bronze_ingest
from stockstrata.streaming.inventory import (
    start_category_report,
    start_inventory_upsert,
)
from stockstrata.streaming.log_status import start_log_status
from tests.rows import (
    day,
    export,
    make_df,
    write_file,
    make_snapshot,
    snapshots,
    values,
)
from tests.stops import stopped_at, list_table_files


def append_and_process(lake, start_stream, *rows):
    """Append ``rows``, if any, to Bronze and run the stream until all available data is processed."""
    if rows:
        lake.snapshots.append(snapshots(lake.spark, *rows))
    start_stream(lake, lake.snapshots.read_stream()).awaitTermination()


def test_each_path_is_ingested_once(spark, lake, tmp_path):
    folder = tmp_path / "landing"

    def run_ingest():
        start_bronze_ingest(
            lake, LandingFolder(spark, folder).read_stream()
        ).awaitTermination()

    write_file(folder, "a.json", export({"id": 1}))
    # The truncated file is synthetic test data.
    write_file(folder, "broken.json", "{")
    with stopped_at(lake.snapshots, after_commit=True):
        run_ingest()
    write_file(folder, "store/b.json", export({"id": 2}))
    run_ingest()
    bronze_files = list_table_files(lake, "bronze")
    for file_name in ("a.json", "broken.json"):
        write_file(folder, file_name, export({"id": 3}))
    run_ingest()

    assert values(lake.snapshots.read(), "source_file", "product_id") == [
        ("a.json", 1),
        ("store/b.json", 2),
    ]
    assert list_table_files(lake, "bronze") == bronze_files


def collect_streamed_files(landing, checkpoint) -> list:
    collected_rows = []
    writer = landing.read_stream().writeStream.foreachBatch(
        lambda batch_df, _: collected_rows.extend(values(batch_df))
    )
    writer.option("checkpointLocation", str(checkpoint)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return collected_rows


def test_stream_lists_landed_files_only_on_executors(spark, tmp_path):
    landing = LandingFolder(spark, folder := tmp_path / "landing")
    names = sorted(f"store_{i % 5}/{i}.json" for i in range(40))
    for name in names:
        write_file(folder, name, "{}")
    write_file(folder, "empty.json", "")
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    assert [
        name for name, _, _ in collect_streamed_files(landing, tmp_path / "checkpoint")
    ] == names
    assert files_discovered.getCount() == initial_count

    for name in (names[0], "empty.json", "new.json"):
        write_file(folder, name, "[]")
    assert [
        name for name, _, _ in collect_streamed_files(landing, tmp_path / "checkpoint")
    ] == ["new.json"]


@pytest.mark.parametrize(("within", "files"), [(None, 5), ("{a,b ?}/[^x]*", 2)])
def test_streamed_files_and_timestamps_match_batch_read(spark, tmp_path, within, files):
    visible_files = [
        "top.json",
        "a/x.json",
        "a/1/2/3/4/deep.json",
        "b é/new%20+.json",
        "_day=1/c.json",
    ]
    for name in [*visible_files, "_hidden/d.json", "a/.e.json", "a/f.json._COPYING_"]:
        write_file(tmp_path / "the landing", name, f"{name}\r\n")
    landing = LandingFolder(spark, tmp_path / "the landing", within=within)
    streamed_files = collect_streamed_files(landing, tmp_path / "checkpoint")
    assert len(streamed_files) == files and streamed_files == values(landing.read())


@pytest.mark.parametrize("after_commit", [False, True])
def test_late_rows_never_replace_newer_stock(lake, after_commit):
    append_and_process(
        lake,
        start_inventory_upsert,
        make_snapshot(1, 5, on=2, entry_no=7),
        make_snapshot(2, 50, on=2, entry_no=8),
    )
    late_rows = [
        make_snapshot(1, 900, on=1),
        make_snapshot(1, 800, on=2, entry_no=6),
        make_snapshot(2, None, on=2, entry_no=9),
    ]
    with stopped_at(lake.inventory, after_commit):
        append_and_process(lake, start_inventory_upsert, *late_rows)
    append_and_process(lake, start_inventory_upsert)
    assert values(lake.inventory.read(), "product_id", "stock", "stock_status") == [
        (1, 5, "Low"),
        (2, 0, "Low"),
    ]
    assert lake.inventory.version() == 2


@pytest.mark.parametrize("after_commit", [False, True])
def test_alert_is_written_exactly_once_across_restart_and_compaction(
    lake, after_commit
):
    with stopped_at(lake.alert_feed, after_commit):
        append_and_process(
            lake,
            start_stock_alerts,
            make_snapshot(1, None, on=1),
            make_snapshot(2, 50, on=1),
        )
    compact_bronze(lake)
    lake.snapshots.append(
        snapshots(lake.spark, make_snapshot(2, 151, on=2)).selectExpr(
            "*", "current_date() ingest_date"
        )
    )
    append_and_process(lake, start_stock_alerts)
    assert values(lake.alert_feed.read(), "product_id", "alert_level") == [
        (1, "Critical"),
        (2, "High"),
    ]


def test_stream_supports_processing_time_trigger(spark, lake):
    lake.snapshots.append(snapshots(spark, make_snapshot(1, 0, on=1)))
    query = start_stock_alerts(
        lake, lake.snapshots.read_stream(), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        lake.snapshots.append(snapshots(spark, make_snapshot(2, 0, on=2)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.alert_feed.read(), "product_id") == [1, 2]


@pytest.mark.parametrize(
    ("table", "after_commit"),
    [("change_outbox", False), ("alert_levels", False), ("alert_levels", True)],
)
def test_only_alert_level_changes_are_written_to_outbox(lake, table, after_commit):
    append_and_process(
        lake,
        start_alert_changes,
        make_snapshot(1, 50, on=1),
        make_snapshot(1, 8, on=2),
        make_snapshot(2, 0, on=2),
    )
    with stopped_at(getattr(lake, table), after_commit):
        append_and_process(
            lake,
            start_alert_changes,
            make_snapshot(1, 5, on=3),
            make_snapshot(1, 2, on=4),
        )
    append_and_process(
        lake, start_alert_changes, make_snapshot(1, 90, on=5), make_snapshot(2, 0, on=5)
    )
    assert values(lake.change_outbox.read()) == [
        (1, day(2), 8, "Clear", "Medium", "opened"),
        (1, day(4), 2, "Medium", "High", "changed"),
        (1, day(5), 90, "High", "Clear", "cleared"),
        (2, day(2), 0, "Clear", "Critical", "opened"),
    ]


@pytest.mark.parametrize(
    ("table", "after_commit"),
    [("product_state", False), ("category_totals", False), ("category_totals", True)],
)
def test_category_report_retracts_superseded_values(lake, table, after_commit):
    prices = {1: float("nan"), 2: 1e300, 3: 0.1}
    initial_rows = [
        make_snapshot(product_id, 5, on=2, category="tea", price=price)
        for product_id, price in prices.items()
    ]
    append_and_process(
        lake,
        start_category_report,
        *initial_rows,
        make_snapshot(4, 1, on=2, category="gone"),
    )
    recategorized_rows = [
        make_snapshot(product_id, 200, on=3, category="cups")
        for product_id in (1, 2, 4)
    ]
    with stopped_at(getattr(lake, table), after_commit):
        append_and_process(lake, start_category_report, *recategorized_rows)
    append_and_process(
        lake,
        start_category_report,
        *initial_rows,
        *recategorized_rows,
        make_snapshot(3, 70, on=1, category="late"),
    )
    report = values(lake.category_totals.read(), *REPORT_COLUMNS)
    assert report == [("cups", 3, 600, 1.0, 0, 3), ("tea", 1, 5, 0.1, 1, 0)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_daily_feed_counts_deduplicate_and_group_by_export_date(lake, after_commit):
    file = "inventory_2025_01_01_00_00_00.json"
    on_time_row = make_snapshot(1, None, on=1, file=file)
    late_row = make_snapshot(None, 101, on=12, file=file)
    append_and_process(lake, start_daily_feed_counts, on_time_row, on_time_row)
    with stopped_at(lake.daily_feed_counts, after_commit):
        append_and_process(lake, start_daily_feed_counts, on_time_row, late_row)
    append_and_process(lake, start_daily_feed_counts, late_row)
    assert values(lake.daily_feed_counts.read()) == [(day(0).date(), 2, 1, 1, 1)]


def list_state_files(lake) -> list[str]:
    """List the state store snapshot and changelog files of the daily feed counts stream, named by batch."""
    state_dir = Path(
        lake.checkpoint_folder("daily_feed_counts").removeprefix("file:"), "state"
    )
    return sorted(
        {
            file.name
            for file in state_dir.rglob("*")
            if file.suffix in (".zip", ".changelog")
        }
    )


def test_available_now_run_snapshots_state_and_deduplicates_edge_case_rows(spark, lake):
    # Synthetic rows: one has a null source_file and entry_no, and two differ only in stock.
    edge_case_rows = [
        make_snapshot(None, None, on=1, source_file=None, entry_no=None),
        make_snapshot(1, 5, on=1),
        make_snapshot(1, 500, on=1),
    ]
    append_and_process(lake, start_daily_feed_counts, *edge_case_rows, *edge_case_rows)
    lake.snapshots.append(
        snapshots(spark, *edge_case_rows, make_snapshot(1, 50, on=2, source_file=""))
    )
    query = start_daily_feed_counts(lake, lake.snapshots.read_stream())
    query.awaitTermination()
    assert values(lake.daily_feed_counts.read()) == [
        (day(1).date(), 3, 0, 2, 1),
        (day(2).date(), 1, 0, 0, 0),
    ]
    assert list_state_files(lake) == ["1.zip", "2.zip"]
    state_operator = query.lastProgress.stateOperators[0]
    assert (
        state_operator.customMetrics["rocksdbGetCount"]
        == state_operator.numRowsUpdated
        == 4
    )


def test_state_is_preserved_when_switching_triggers(spark, lake):
    first, second, third = (
        make_snapshot(product_id, 50, on=1) for product_id in (1, 2, 3)
    )
    append_and_process(lake, start_daily_feed_counts, first)
    lake.snapshots.append(snapshots(spark, first, second))
    query = start_daily_feed_counts(
        lake, lake.snapshots.read_stream(), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    append_and_process(lake, start_daily_feed_counts, first, second, third)
    assert values(lake.daily_feed_counts.read(), "readings") == [3]
    assert list_state_files(lake) == ["1.zip", "2.changelog", "3.zip"]


def test_product_state_compaction_preserves_changes_not_yet_in_report(lake):
    append_and_process(
        lake,
        start_category_report,
        make_snapshot(1, 5, on=1, category="tea"),
        make_snapshot(2, 20, on=1, category="tea"),
    )
    with stopped_at(lake.category_totals):
        append_and_process(
            lake, start_category_report, make_snapshot(1, 50, on=2, category="cups")
        )
    assert compact_small_commits(lake, least_commits=2) == [lake.product_state.name]
    append_and_process(
        lake, start_category_report, make_snapshot(2, 30, on=3, category="tea")
    )
    assert values(lake.category_totals.read(), *REPORT_COLUMNS[:3]) == [
        ("cups", 1, 50),
        ("tea", 1, 30),
    ]


def test_hourly_log_counts_deduplicate_lines(spark, lake, tmp_path):
    log_table = AppendTable(spark, tmp_path / "lines")
    error_line = "2025-01-01 00:59:59,999 | Job | ERROR | lost"
    for batch in (
        [("f", 1, error_line)],
        [("f", 3, "ERROR in a trace")],
        [("f", 1, error_line), ("f", 2, error_line)],
    ):
        log_table.append(make_df(spark, "log_lines", batch))
        start_log_error_counts(lake, log_table.read_stream()).awaitTermination()
    assert values(lake.hourly_log_counts.read()) == [("Job", day(0), 2, 0, 2)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_log_tailing_handles_restarts_and_partial_lines(
    spark, lake, tmp_path, after_commit
):
    def make_log_line(day_no: int, level: str, message: str) -> str:
        return f"{day(day_no)},000 | Job | {level} | {message}\r\n"

    def append_and_tail(**text_by_file: str) -> list[tuple]:
        for name, text in text_by_file.items():
            with (tmp_path / "logs" / name).open("a", newline="") as file:
                file.write(text)
        start_log_status(
            lake, read_log_stream(spark, tmp_path / "logs", split_bytes=50)
        ).awaitTermination()
        return values(lake.log_status.read())

    start_message = "===== Job Started ====="
    completion_line = make_log_line(2, "INFO", "===== Job Completed =====")
    write_file(tmp_path / "logs", "b", make_log_line(9, "ERROR", "before any run"))
    assert append_and_tail(
        a=make_log_line(1, "INFO", start_message) + "\n\n" + completion_line[:-9]
    ) == [
        ("a", 3, 1, 1, day(1), "unfinished"),
        ("b", 1, 1, 0, day(9), None),
    ]
    with stopped_at(lake.log_status, after_commit):
        append_and_tail(
            a=completion_line[-9:],
            b=make_log_line(3, "INFO", start_message)
            + make_log_line(3, "ERROR", "é" * 90),
        )
    expected = [("a", 4, 2, 1, day(2), "completed"), ("b", 4, 4, 1, day(2), "failed")]
    assert append_and_tail(b=completion_line) == expected
    assert (
        lake.log_status.version(),
        append_and_tail(),
        lake.log_status.version(),
    ) == (3, expected, 3)


def test_log_stream_partition_count_depends_on_bytes_not_file_count():
    reader = GrowingFilesDataSource(
        {"uri": "file:/logs", "split_bytes": 2**24, "cores": 4}
    ).streamReader(None)

    def count_partitions(num_files: int, file_size: int) -> int:
        return len(
            reader.partitions({}, {f"{i}.log": file_size for i in range(num_files)})
        )

    assert (
        count_partitions(0, 100),
        count_partitions(200, 0),
        count_partitions(200, 100),
    ) == (0, 0, 4)
    assert count_partitions(1, 2**30) == count_partitions(2**10, 2**20) == 64


def test_edge_case_logs_in_same_partition_are_read_independently(spark, tmp_path):
    def write_and_tail(**text_by_file: str) -> list[tuple]:
        for folder in folders:
            for name, text in text_by_file.items():
                write_file(tmp_path / "logs" / folder, name, text)
        collected_rows = []
        writer = read_log_stream(spark, tmp_path / "logs").writeStream.trigger(
            availableNow=True
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: collected_rows.extend(values(batch_df))
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
        return collected_rows

    def repeat_per_folder(*lines: tuple) -> list[tuple]:
        return sorted(
            (f"{folder}/{name}", *line) for folder in folders for name, *line in lines
        )

    folders = [f"job_{i}" for i in range(2 * spark.sparkContext.defaultParallelism)]
    first_run_rows = write_and_tail(
        begun="hal", empty="", equal="é\né\r\n\n", rotated="older\n"
    )
    assert first_run_rows == repeat_per_folder(
        ("equal", 1, "é"), ("equal", 4, "é"), ("equal", 8, ""), ("rotated", 1, "older")
    )
    second_run_rows = write_and_tail(
        begun="half\nmore", empty="no end", rotated="new\n"
    )
    assert second_run_rows == repeat_per_folder(
        ("begun", 1, "half"), ("rotated", 1, "new")
    )
