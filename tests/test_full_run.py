import json

import pytest

from stockstrata.jobs.full_run import run_all
from stockstrata.jobs.gold import REPORTS, category_overview, layer_row_counts, run_gold
from stockstrata.jobs.notifications import notify_low_stock
from stockstrata.jobs.run_log import NoDataFoundError
from stockstrata.plans import text_logs
from stockstrata.sources import workspace
from stockstrata.sources.landing import LandingFolder
from stockstrata.sources.logs import read_log_files
from tests.rows import day, export, make_df, write_file, values
from tests.stops import stopped_at

TEA = {"id": 1, "title": "Tea", "category": "drinks", "price": 2.0, "stock": 0}
COCOA = {"id": 2, "title": "Cocoa", "category": "drinks", "price": 4.0, "stock": 160}
MUG = {"id": 3, "title": "Mug", "stock": 50}


@pytest.fixture
def landing(spark, tmp_path):
    write_file(tmp_path / "landing", "store_1/inventory.json", export(TEA, COCOA, MUG))
    return LandingFolder(spark, tmp_path / "landing")


def collect_reports(lake):
    return {
        name: values(lake.spark.table(f"{lake.schema_prefix}gold.{name}"))
        for name in REPORTS
    }


def test_full_run_populates_all_layers_and_outbox(
    spark, lake, landing, tmp_path, monkeypatch
):
    workspace_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(workspace_dir))
    run = run_all(lake, landing)
    assert workspace_dir.exists() and not list(workspace_dir.glob("*/step-*"))

    expected = {
        "inventory_summary": [(1, 0, 2.0), (2, 160, 4.0), (3, 50, 0.0)],
        "category_analysis": [("Uncategorized", 50), ("drinks", 160)],
        "stock_alerts": [(1, 1)],
        "low_stock_detail": [
            (1, "Tea", "drinks", "Unknown", 0, 2.0, "Low", "Critical", 100)
        ],
        "category_stock_summary": [
            ("Uncategorized", 1, 50, 0.0),
            ("drinks", 2, 160, 3.0),
        ],
    }
    assert collect_reports(lake) == expected
    assert (run_gold(lake), collect_reports(lake)) == (1, expected)
    expected_counts = {
        "bronze": 3,
        "products": 3,
        "inventory": 3,
        "low_stock": 1,
        "over_stock": 1,
    }
    assert dict(values(layer_row_counts(lake))) == expected_counts
    assert values(category_overview(lake), "low_stock_count", "over_stock_count") == [
        (0, 0),
        (1, 1),
    ]
    assert run.send_alert and values(lake.message_outbox.read(), "subject") == [
        "[CRITICAL] Low stock: Tea"
    ]
    logged_runs = values(
        lake.run_log.read(),
        "run_id",
        "status",
        "rows_read",
        "rows_written",
        "end_time > start_time",
    )
    assert logged_runs == [(run.run_id, "Succeeded", 3, 3, True)]


def test_no_alert_is_written_without_low_stock(spark, lake, tmp_path):
    write_file(tmp_path / "landing", "a.json", export(MUG))
    assert not run_all(lake, LandingFolder(spark, tmp_path / "landing")).send_alert
    assert not lake.message_outbox.exists()


@pytest.mark.parametrize("folder_exists", [False, True])
def test_run_without_input_files_raises_and_logs_failure(
    spark, lake, tmp_path, folder_exists
):
    if folder_exists:
        write_file(tmp_path / "landing", "_SUCCESS", "")
    with pytest.raises(NoDataFoundError):
        run_all(lake, LandingFolder(spark, tmp_path / "landing"))
    assert values(lake.run_log.read(), "status", "error_code") == [
        ("Failed", "NO_DATA_FOUND")
    ]
    assert not lake.snapshots.exists()


def test_run_recovers_from_two_crashes_and_logs_each_attempt(spark, lake, landing):
    with stopped_at(lake.snapshots, after_commit=True):
        run_all(lake, landing)
    with stopped_at(lake.inventory):
        run_all(lake, landing)
    assert not lake.inventory.exists() and not lake.inventory_summary.exists()
    run_all(lake, landing)

    assert (
        values(lake.snapshots.read(), "product_id")
        == values(lake.inventory.read(), "product_id")
        == [1, 2, 3]
    )
    expected_outcomes = [
        ("Failed", "power cut"),
        ("Failed", "power cut"),
        ("Succeeded", None),
    ]
    assert values(lake.run_log.read(), "status", "error_message") == expected_outcomes

    log_lines_df = read_log_files(spark, lake.log_folder)
    assert [
        row[1:]
        for row in values(
            text_logs.runs(log_lines_df), "started_at", "logger", "outcome"
        )
    ] == [
        ("BronzeJob", "failed"),
        ("BronzeJob", "completed"),
        ("SilverJob", "failed"),
        ("BronzeJob", "completed"),
        ("SilverJob", "completed"),
        ("GoldJob", "completed"),
    ]
    assert values(text_logs.failure_causes(log_lines_df), "step") == [
        "append_rows",
        "merge_new_files",
    ]
    assert set(
        values(text_logs.step_metrics(log_lines_df), "started - completed - failed")
    ) == {0}


def test_alert_payload_is_valid_json_with_special_characters_in_product_name(
    spark, lake
):
    product_name = 'Tea "大"\\\n\x01'
    products_df = make_df(
        spark, "product_id bigint, product_name string", [(1, product_name)]
    )
    inventory_df = make_df(
        spark,
        "stored_inventory",
        [(1, 500, 1.0, day(1), "a"), (1, 3, 1.0, day(2), "b")],
    )
    for low_stock_count in (None, 0):
        assert notify_low_stock(
            lake.message_outbox, products_df, inventory_df, low_stock_count
        ).isEmpty()
    assert not lake.message_outbox.exists()

    (message,) = notify_low_stock(
        lake.message_outbox, products_df, inventory_df, 1, alert_time=day(2.5)
    ).collect()
    assert message.subject.startswith("[HIGH]") and "\n" not in message.subject
    assert json.loads(message.payload) == {
        "message": "Low stock detected",
        "product_name": product_name,
        "product_id": 1,
        "current_stock": 3,
        "alert_level": "High",
        "reorder_threshold": 10,
        "suggested_action": "Reorder 75 units",
        "alert_time": "2025-01-03 12:00:00",
    }
