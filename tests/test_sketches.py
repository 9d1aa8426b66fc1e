import bisect

import pytest

from stockstrata.jobs.summaries import update_product_sketches
from stockstrata.plans import sketches
from stockstrata.queries.bronze import approx_distinct_products, approx_stock_quantiles
from stockstrata.queries.common_sql import FILLED_CTE
from tests.comparison import connect
from tests.rows import make_snapshot, snapshots, values


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "supplied" else awkward_dir


def test_distinct_product_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {FILLED_CTE}, periods AS (
            SELECT category, product_id, unnest(['day', 'month', 'all']) AS grain,
                   unnest([ingestion_time, date_trunc('month', ingestion_time), NULL])::DATE AS period_start
            FROM filled)
        SELECT category, grain, period_start, count(DISTINCT product_id) FROM periods GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in connect(data_dir).execute(sql).fetchall()}
    estimated = {
        row[:3]: row[3] for row in approx_distinct_products(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_stored_sketches_merge_new_rows_without_double_counting(spark, lake):
    update_product_sketches(
        lake, snapshots(spark, make_snapshot(1, 1, on=0), make_snapshot(2, 1, on=0))
    )
    daily_sketches_df = update_product_sketches(
        lake, snapshots(spark, make_snapshot(2, 1, on=0), make_snapshot(3, 1, on=40))
    )
    estimates = values(
        sketches.estimate_distinct_products(daily_sketches_df), "grain", "products"
    )
    assert estimates == [("all", 3), ("day", 1), ("day", 2), ("month", 1), ("month", 2)]


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    sql = """
        SELECT category, measure, list(value ORDER BY value)
        FROM (SELECT coalesce(category, 'Uncategorized') AS category,
                     unnest(['stock', 'price']) AS measure, unnest([stock, price]) AS value
              FROM product_snapshots WHERE product_id IS NOT NULL)
        WHERE isfinite(value) GROUP BY ALL"""
    values_by_group = {
        row[:2]: row[2] for row in connect(data_dir).execute(sql).fetchall()
    }
    rows = approx_stock_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in values_by_group for pct in sketches.PERCENTILES
    )
    for row in rows:
        sorted_values = values_by_group[row[:2]]
        min_rank = bisect.bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, row.estimate)
        target_rank = len(sorted_values) * row.pct / 100
        tolerance = len(sorted_values) / 100 + 1
        assert (
            row.readings == len(sorted_values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
