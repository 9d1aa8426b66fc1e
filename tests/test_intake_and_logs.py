import json

from stockstrata.jobs import intake
from stockstrata.jobs.log_import import import_log_entries, import_run_log
from stockstrata.jobs.run_log import log_hourly_fetches
from stockstrata.sources.landing import ESCAPED_FOLDER
from tests.rows import day, export, make_df, make_landed_files, write_file, values
from tests.stops import stopped_at


def test_audits_quarantine_invalid_files_and_values_idempotently(spark, lake):
    # The invalid file bodies are synthetic test data.
    files_df = make_landed_files(
        spark,
        ("a", 1, "<html>"),
        ("a", 2, "[]"),
        ("b", 1, export()),
        ("c", 1, export({}, {"stock": "x"})),
    )
    for _ in range(2):
        intake.audit_files(lake, files_df, make_df(spark, "product_snapshots", []))
        intake.audit_conversions(lake, files_df)
    quarantined = values(lake.rejected_files.read())
    assert quarantined == [
        ("a", day(1), "malformed", "<html>"),
        ("a", day(2), "no_products", "[]"),
    ]
    assert values(lake.rejected_values.read()) == [("c", day(1), 1, "stock", "x")]


def test_archive_preserves_file_contents_and_avoids_name_collisions(
    spark, lake, tmp_path
):
    archive_dir = tmp_path / "archive"
    files = [("s/b.json", 1, "first\r\n"), ("s/c.json", 1, ""), ("s/b.json", 2, "é")]
    with stopped_at(lake.archived_files):
        intake.archive_files(lake, make_landed_files(spark, *files), archive_dir)
    assert (
        intake.archive_files(
            lake, make_landed_files(spark, *files, *files), archive_dir
        )
        == 3
    )
    assert (
        intake.archive_files(lake, make_landed_files(spark, *files), archive_dir) == 0
    )
    assert (
        intake.archive_files(
            lake, make_landed_files(spark, *files, ("s/a.json", 1, "late")), archive_dir
        )
        == 1
    )

    assert {
        path.name: path.read_bytes().decode() for path in (archive_dir / "s").iterdir()
    } == {
        "inventory_2025_01_02_00_00_00.json": "first\r\n",
        "inventory_2025_01_02_00_00_00_2.json": "",
        "inventory_2025_01_02_00_00_00_3.json": "late",
        "inventory_2025_01_03_00_00_00.json": "é",
    }
    assert (lake.archived_files.version(), lake.archived_files.read().count()) == (2, 4)


def test_archive_writes_to_recorded_path_and_escapes_unsafe_paths(
    spark, lake, tmp_path
):
    folders = ["münchen", "store=1", "a+b (c) [d] {e}", "100%", "_hidden/.dot", "x:y*?"]
    files = [
        (f"{folder}/a.json", 1, folder)
        for folder in [*folders, "../out", "/rooted", "x" * 300]
    ]
    intake.archive_files(lake, make_landed_files(spark, *files), tmp_path / "archive")
    archive_paths = dict(
        values(lake.archived_files.read(), "source_file", "archive_path")
    )
    assert [
        (tmp_path / "archive" / archive_paths[f"{folder}/a.json"]).read_text()
        for folder in folders
    ] == folders
    assert (
        len(list((tmp_path / "archive" / ESCAPED_FOLDER).rglob("*.json"))) == 3
        and not (tmp_path / "out").exists()
    )


def test_hourly_fetches_are_logged_only_once(spark, lake):
    files = [("a", 0, ""), ("a", 2.5 / 24, "")]
    log_hourly_fetches(lake, make_landed_files(spark, *files))
    assert (
        log_hourly_fetches(
            lake, make_landed_files(spark, *files, ("b", 3 / 24, ""))
        ).row_count
        == 1
    )
    logged_runs = values(
        lake.run_log.read(),
        "hour(start_time)",
        "hour(end_time)",
        "status",
        "error_message IS NULL",
    )
    assert logged_runs == [
        (0, 1, "Succeeded", True),
        (1, 2, "Failed", False),
        (2, 3, "Succeeded", True),
        (3, 4, "Succeeded", True),
    ]


def test_run_log_import_deduplicates_runs_and_handles_missing_fields(
    spark, lake, tmp_path
):
    timestamps = {
        "start_time": "2025-01-02T00:00:00.0000000",
        "end_time": "2025-01-02T00:00:01.5Z",
    }
    first_run = {
        "run_id": "r1",
        "pipeline_name": "sync",
        "status": "'Succeeded'",
        "rows_read": "0\n",
        **timestamps,
    }
    second_run = {
        "run_id": "r2",
        "job_name": "sync",
        "status": "Failed",
        "rows_read": 4,
        "error_message": "a\nb",
    }
    write_file(
        tmp_path / "runs", "a.json", json.dumps([first_run, first_run], indent=2)
    )
    import_run_log(lake, tmp_path / "runs")
    write_file(
        tmp_path / "runs", "b.json", json.dumps([first_run, second_run], indent=2)
    )
    assert [import_run_log(lake, tmp_path / "runs").row_count for _ in range(2)] == [
        1,
        0,
    ]

    actual = values(
        lake.scheduler_runs.read(),
        "job_name",
        "rows_read",
        "status",
        "duration_seconds",
        "error_message",
    )
    assert actual == [
        ("sync", 0, "succeeded", 1.5, None),
        ("sync", 4, "failed", None, "a\nb"),
    ]


def test_lines_before_first_log_entry_are_quarantined(spark, lake):
    lines = [
        "\tat cut.off",
        "2025-01-01 00:00:00,000 | Job | ERROR | a | b",
        "\tat here",
        "",
    ]
    import_log_entries(
        lake,
        make_df(spark, "log_lines", [("f", *line) for line in enumerate(lines, 1)]),
    )
    assert values(lake.log_entries.read(), "line_no", "message", "detail") == [
        (2, "a | b", "\tat here\n")
    ]
    assert values(lake.stray_log_lines.read()) == [("f", 1, "\tat cut.off")]
