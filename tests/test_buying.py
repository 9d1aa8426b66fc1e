import pytest

from stockstrata.plans import bronze_quality, buying
from tests.rows import day, make_snapshot, snapshots, values


def readings(product_id, stock_levels, **overrides):
    """Build one Bronze row per day from a sequence of stock levels."""
    return [
        make_snapshot(product_id, stock, on=day_offset, **overrides)
        for day_offset, stock in enumerate(stock_levels)
    ]


def test_abc_classes_ignore_stock_and_price_outliers(spark):
    rows = [
        *readings(1, [90, 50, 5], price=10.0),
        *readings(2, [40, 9999, 30, -5, 25], price=10.0),
        make_snapshot(2, 25, on=9, price=1e6),
        *readings(3, [50, 40], price=None),
    ]
    classes_df = buying.abc_classes(snapshots(spark, *rows))
    assert values(
        classes_df,
        "place",
        "product_id",
        "sold_units",
        "sold_value",
        "abc_class",
        "stock_status",
    ) == [
        (1, 1, 85, 850.0, "A", "Low"),
        (2, 2, 15, 150.0, "B", "Normal"),
        (3, 3, 10, 0.0, "C", "Normal"),
    ]
    assert values(classes_df, "product_id", "ignored_closings") == [
        (1, 0),
        (2, 2),
        (3, 0),
    ]


def test_restock_of_usually_low_stock_product_counts_in_all_reports(spark):
    snapshots_df = snapshots(
        spark,
        *readings(1, [0, *[2] * 25, 77, 65, 52, 40]),
        *readings(2, [*[2] * 25, 5000]),
    )
    assert values(buying.abc_classes(snapshots_df), "product_id", "sold_units") == [
        (1, 37),
        (2, 0),
    ]
    assert values(buying.dead_stock(snapshots_df), "product_id", "stock") == [(2, 5000)]
    assert values(buying.stockout_losses(snapshots_df), "days_out", "daily_sales") == [
        (1, 37 / 27)
    ]
    assert ("High", 2, (75 + 4998) / 2) in values(
        buying.reorder_follow_up(snapshots_df), "alert_level", "refills", "avg_units"
    )


def test_dead_stock_must_be_on_hand_still_reported_and_unsold(spark):
    rows = [
        *readings(1, [30, 20, *[20] * 10, *[60] * 11], price=2.0),
        *readings(2, [0] * 30),
        *readings(3, [20] * 5),
        *readings(4, [*[20] * 25, 19]),
    ]
    assert values(buying.dead_stock(snapshots(spark, *rows))) == [
        (1, 60, "Normal", day(1).date(), 21, 120.0, 0)
    ]


def test_stockout_losses_use_in_stock_sales_rate(spark):
    rows = [
        *readings(1, [8, 4, 0, 0, 0, 50, 46], price=2.5),
        *readings(2, [0, 0]),
        *readings(3, [5, 0]),
    ]
    losses_df = buying.stockout_losses(snapshots(spark, *rows))
    assert values(losses_df) == [
        (1, 3, 4.0, 12.0, 30.0, 0),
        (2, 1, None, None, None, 0),
    ]


def test_restocks_are_compared_with_preceding_alert(spark):
    rows = readings(1, [0, 120, 2, 9999, 8, 58, 90])
    assert values(buying.reorder_follow_up(snapshots(spark, *rows))) == [
        ("Critical", 100, 1, 120.0, 0, 0, 1, 0),
        ("High", 75, 1, 6.0, 1, 1, 0, 1),
        ("Medium", 50, 1, 50.0, 0, 0, 0, 0),
    ]


def test_store_is_overdue_only_after_exceeding_its_longest_delivery_gap(spark):
    load_days_by_store = {"daily": [0, 1, 2, 3], "weekly": [-7, 0], "busy": [4.5, 5]}
    rows = [
        make_snapshot(1, 1, on=day_offset, file=f"{store}/{day_offset}.json")
        for store, days in load_days_by_store.items()
        for day_offset in days
    ]
    gaps_df = bronze_quality.delivery_gaps(snapshots(spark, *rows))
    assert values(gaps_df, "folder", "silent_hours", "is_overdue") == [
        ("busy/", 0, False),
        ("daily/", pytest.approx(48), True),
        ("weekly/", pytest.approx(120), False),
    ]


def test_label_variants_map_to_most_frequent_spelling(spark):
    rows = [
        make_snapshot(product_id, 5, on=1, category=category)
        for product_id, category in enumerate(["tea", "tea", " Tea", "teas"])
    ]
    assert values(bronze_quality.label_variants(snapshots(spark, *rows))) == [
        ("category", " Tea", "tea", 1, 5)
    ]
