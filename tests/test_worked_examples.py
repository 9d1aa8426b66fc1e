"""Tests for ties, nulls and boundary values in the history and health reports, with hand-computed expected results."""

from datetime import date

from stockstrata.plans import (
    depletion,
    history,
    inventory_checks,
    scheduler_runs,
    text_logs,
)
from tests.comparison import assert_same_rows
from tests.rows import day, make_df, make_snapshot, snapshots, values


def test_merge_conflicts_counts_strictly_older_stored_rows_including_duplicates(spark):
    stored_product_days = [(1, 1), (1, 1), (1, 3), (1, None), (2, 5), (3, 1), (4, None)]
    inventory_rows = [
        (product_id, 5, 1.0, offset and day(offset), "named")
        for product_id, offset in stored_product_days
    ]
    rows = [
        make_snapshot(1, 5, on=1, file="equal"),
        make_snapshot(1, 5, on=0, file="twice"),
        make_snapshot(1, 5, on=3, file="twice"),
        make_snapshot(1, 5, on=4),
        make_snapshot(2, 5, on=1, file="named"),
        make_snapshot(3, 5, on=2),
        make_snapshot(4, 5, on=2),
        make_snapshot(5, 5, on=2),
        make_snapshot(None, 5, on=2),
    ]
    conflicts_df = inventory_checks.merge_conflicts(
        snapshots(spark, *rows), make_df(spark, "stored_inventory", inventory_rows)
    )
    assert values(conflicts_df) == [(1, 3, 4, 2, 2, 1), (4, 1, 1, 0, 0, 1)]


def test_product_version_starts_when_null_filled_attributes_change(spark):
    rows = [
        make_snapshot(1, 5, on=1),
        make_snapshot(1, 6, on=2, title="Unknown", category="Uncategorized"),
        make_snapshot(1, 6, on=3, file="a", title="Overtaken"),
        make_snapshot(1, 6, on=3, file="b", entry_no=2, title=""),
        make_snapshot(1, 6, on=3, file="b", entry_no=1, title="Overtaken"),
        make_snapshot(1, 6, on=5),
        make_snapshot(None, 6, on=4, title="Nameless"),
    ]
    assert values(history.product_versions(snapshots(spark, *rows, *rows))) == [
        (1, 1, "Unknown", "Uncategorized", "Unknown", day(1), day(3)),
        (1, 2, "", "Uncategorized", "Unknown", day(3), day(5)),
        (1, 3, "Unknown", "Uncategorized", "Unknown", day(5), None),
    ]


def test_month_end_inventory_forward_fills_products_without_lookahead(spark):
    rows = [
        make_snapshot(1, 101, on=30.999),
        make_snapshot(1, None, on=31, price=None),
        make_snapshot(2, 10, on=58, file="b"),
        make_snapshot(2, 9, on=58, file="a"),
        make_snapshot(None, 1, on=59),
    ]
    assert values(history.month_end_inventory(snapshots(spark, *rows))) == [
        (date(2025, 1, 31), 1, 101, 1.0, day(30.999), "Over"),
        (date(2025, 2, 28), 1, 0, 0.0, day(31), "Low"),
        (date(2025, 2, 28), 2, 10, 1.0, day(58), "Normal"),
        (date(2025, 3, 31), 1, 0, 0.0, day(31), "Low"),
        (date(2025, 3, 31), 2, 10, 1.0, day(58), "Normal"),
    ]


def test_daily_category_stock_counts_product_once_per_day_from_first_snapshot(spark):
    rows = [
        make_snapshot(1, 500, on=0.25, category="gone by evening"),
        make_snapshot(1, 100, on=0.5, category="tea"),
        make_snapshot(2, None, on=0, category="tea"),
        make_snapshot(1, 101, on=2),
        make_snapshot(None, 7, on=3, category="tea"),
    ]
    assert values(history.daily_category_stock(snapshots(spark, *rows))) == [
        (date(2025, 1, 1), "tea", 2, 100, 1, 0),
        (date(2025, 1, 2), "tea", 2, 100, 1, 0),
        (date(2025, 1, 3), "Uncategorized", 1, 101, 0, 1),
        (date(2025, 1, 3), "tea", 1, 0, 1, 0),
        (date(2025, 1, 4), "Uncategorized", 1, 101, 0, 1),
        (date(2025, 1, 4), "tea", 1, 0, 1, 0),
    ]


def test_low_stock_episode_ends_only_at_non_null_stock_of_at_least_ten(spark):
    rows = [
        make_snapshot(1, stock, on=offset)
        for offset, stock in [(1, 9), (2, None), (30, -2), (30.5, 10), (31, 0)]
    ]
    rows += [
        make_snapshot(1, 50, on=30, file="a"),
        make_snapshot(1, None, on=31, file="z"),
        make_snapshot(2, 10, on=1),
    ]
    assert values(history.low_stock_episodes(snapshots(spark, *rows, *rows))) == [
        (1, day(1), day(30.5), 2, -2, 708.0),
        (1, day(31), None, 1, 0, None),
    ]


def test_smoothed_depletion_ignores_increases_and_averages_decreases_over_elapsed_days(
    spark,
):
    closing_stock = {
        1: [(0, 100), (2, 80), (3, 120), (4, 120), (5, None), (8, 40)],
        2: [(0, 10), (1, 10)],
        3: [(0, 12), (1, 9)],
        4: [(0, 5), (1, 6)],
    }
    rows = [
        make_snapshot(product_id, stock, on=offset)
        for product_id in closing_stock
        for offset, stock in closing_stock[product_id]
    ]
    # Product 1 depletes by 10, 0 and 20 units per day, giving smoothed rates of 10, 7 and 0.3 * 20 + 0.7 * 7.
    expected = [(1, 3, 10.9, 40, 31 / 10.9), (2, 1, 0.0, 10, None), (3, 1, 3.0, 9, 0.0)]
    assert_same_rows(
        depletion.smoothed_depletion(snapshots(spark, *rows)).collect(), expected
    )


def test_outage_continues_through_runs_that_neither_fail_nor_succeed(spark):
    runs = [
        ("a", "'Failed'", "2025-01-02T00:00:00"),
        ("b", "Cancelled", "2025-01-03T00:00:00"),
        ("c", "'Succeeded'", "2025-01-32T00:00:00"),
        ("d", "' FAILED '", "2025-01-05T00:00:00.0000009Z"),
        ("e", "Succeeded", "2025-01-05T00:00:00"),
        ("f", "Failed", "2025-01-05T00:00:00"),
    ]
    log_rows = [
        {"run_id": run_id, "job_name": "sync", "status": status, "start_time": start}
        for run_id, status, start in runs
    ]
    outages_df = scheduler_runs.outages(
        scheduler_runs.parse_run_log(make_df(spark, "run_log", log_rows * 2))
    )
    assert values(outages_df) == [
        ("a", "sync", day(1), 2, day(4)),
        ("f", "sync", day(4), 1, None),
    ]


def test_slow_steps_take_at_least_one_second_and_exceed_four_times_lower_median(spark):
    durations = {
        "read": ["1", "1", "1", "2", "4", "4.01"],
        "ping": ["0.1", "0.1", "0.99", "1"],
        "odd-name": ["1", "9"],
    }
    messages = [
        f"Completed: {step} in {seconds}s"
        for step in durations
        for seconds in durations[step]
    ]
    lines = [
        ("f", line_no, f"2025-01-01 00:00:00,000 | Job | INFO | {message}")
        for line_no, message in enumerate(messages, 1)
    ]
    assert values(
        text_logs.slow_steps(make_df(spark, "log_lines", lines + [lines[4]] * 9))
    ) == [
        ("f", 6, day(0), "Job", "read", 4.01, 1.0),
        ("f", 10, day(0), "Job", "ping", 1.0, 0.1),
    ]
