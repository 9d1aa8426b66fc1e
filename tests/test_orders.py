import pytest

from stockstrata.cli import main
from stockstrata.jobs.migration import import_orders
from stockstrata.jobs.ordering import create_replenishment_orders
from stockstrata.plans.orders import reconcile_stock, compute_supplier_lead_times
from tests.rows import day, make_df, make_snapshot, snapshots, values
from tests.stops import stopped_at


def make_orders(spark, *rows):
    """Build purchase orders for store ``s/`` from ``(order_id, product_id, day ordered, day received, units)`` tuples."""
    full_rows = [
        (
            order_id,
            "s/",
            product_id,
            "Acme",
            day(ordered),
            received and day(received),
            units,
        )
        for order_id, product_id, ordered, received, units in rows
    ]
    return make_df(spark, "purchase_orders", full_rows)


def test_received_and_on_order_units_are_not_reordered(spark, lake):
    rows = [
        make_snapshot(1, None, on=35, file="s/a"),
        make_snapshot(1, 3, on=40, file="t/a"),
        make_snapshot(2, 9, on=35, file="s/a"),
    ]
    bronze_df = snapshots(
        spark,
        *rows,
        make_snapshot(3, 0, on=1, file="s/b"),
        make_snapshot(3, 10, on=2, file="s/c"),
    )
    existing_orders = [
        (1, 1, 30, 35, 50),
        (2, 1, 30, 36, 20),
        (3, 1, 10, None, 5),
        (4, 1, 9.9, None, 7),
        (9, 2, 39, None, 80),
    ]
    import_orders(
        lake,
        make_orders(spark, *existing_orders, existing_orders[1], (5, 1, 39, None, -4)),
    )
    with stopped_at(lake.purchase_orders):
        create_replenishment_orders(lake, bronze_df)

    assert values(create_replenishment_orders(lake, bronze_df)) == [
        ("s/", 1, 0, 100, 20, 5, 7, 75),
        ("s/", 2, 9, 50, 0, 80, 0, 0),
        ("t/", 1, 3, 75, 0, 0, 0, 75),
    ]
    assert (
        values(create_replenishment_orders(lake, bronze_df), "order_units") == [0, 0, 0]
        and lake.purchase_orders.version() == 2
    )
    new_orders = [
        (10, "s/", 1, "Acme", day(40), None, 75),
        (11, "t/", 1, None, day(40), None, 75),
    ]
    assert values(lake.purchase_orders.read_after(1)) == new_orders


@pytest.mark.parametrize("used", [[], [5, 2**63 - 2], [-(2**63), 2 - 2**63, 2**63 - 1]])
def test_new_order_ids_are_unique_at_bigint_limits(spark, lake, used):
    if used:
        import_orders(
            lake, make_orders(spark, *[(order_id, 7, 1, 2, 1) for order_id in used])
        )
    lake.snapshots.append(
        snapshots(spark, make_snapshot(1, 0, on=1), make_snapshot(2, 0, on=1))
    )
    assert (
        main(
            ["order", "--lake", lake.root, "--schema-prefix", lake.schema_prefix], spark
        )
        == 0
    )
    assert len(set(values(lake.purchase_orders.read(), "order_id"))) == len(used) + 2


def test_lead_time_percentiles_are_discrete_and_overdue_orders_exceed_p90(
    spark, as_at_scale
):
    delivered_orders = [
        (lead_days, None, 1, 1 + lead_days, None) for lead_days in range(1, 11)
    ]
    other_orders = [(20, 1, 2, None, 1), (21, 1, 1.5, None, 1), (22, 1, 5, 5, 1)]
    orders_df = make_orders(
        spark, *delivered_orders, *other_orders, *[delivered_orders[0]] * 20
    )
    assert values(compute_supplier_lead_times(orders_df)) == [
        ("Acme", 10, 2, 1, 5.5, 5.0, 9.0, 1)
    ]


def test_reconciliation_reports_only_variance_not_explained_by_sales_timing(spark):
    stock_by_day = {1: 50, 4: 46, 5: 30, 6: 33}
    rows = [
        make_snapshot(
            1, stock, on=9, file=f"s/inventory_2025_01_0{day_no}_12_00_00.json"
        )
        for day_no, stock in stock_by_day.items()
    ]
    daily_units = [(0, 2), (1, 3), (2, 4), (3, 5), (3, -1)]
    sales_df = make_df(
        spark,
        "daily_sales",
        [
            (sale_id, "s/", 1, day(day_no).date(), units)
            for sale_id, (day_no, units) in enumerate(daily_units)
        ]
        * 2,
    )
    receipts_df = make_orders(
        spark,
        (1, 1, -9, 0.5, 100),
        (2, 1, -9, 0.75, 1),
        (3, 1, -9, 3.5, 6),
        (4, 1, -9, 3.75, 10),
    )
    assert values(
        reconcile_stock(snapshots(spark, *rows), sales_df, receipts_df).drop(
            "store", "product_id"
        )
    ) == [
        (day(3).date(), 50, 46, 7, 7, 7, 0),
        (day(4).date(), 46, 30, 10, 0, 5, -21),
        (day(5).date(), 30, 33, 0, 0, 0, 3),
    ]
