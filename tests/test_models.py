"""Check model targets against reference SQL and independently recompute accuracy on held-out data."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stockstrata.models.category import CategoryLearner
from stockstrata.models.depletion_forecast import DepletionForecaster
from stockstrata.models.low_stock_risk import LowStockRiskLearner
from stockstrata.models.price import PriceLearner
from stockstrata.models.reorder_rules import tune_reorder_rules
from stockstrata.models.segments import SegmentLearner
from stockstrata.queries import learning
from stockstrata.sources import dataset
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import make_snapshot, snapshots, values

# For each learner: (prediction column, validity predicate, reference SQL for the other columns).
EXPECTED = {
    CategoryLearner: (
        "predicted_category",
        "predicted_category <> ''",
        learning.CATEGORY_IMPUTATION_SQL,
    ),
    PriceLearner: (
        "predicted_price",
        "predicted_price > 0 AND predicted_price < double('Infinity')",
        learning.PRICE_IMPUTATION_SQL,
    ),
    LowStockRiskLearner: ("risk", "risk BETWEEN 0 AND 1", learning.LOW_STOCK_RISK_SQL),
    DepletionForecaster: (
        "forecast_units",
        "forecast_units >= 0 AND forecast_units < double('Infinity')",
        learning.DEPLETION_FORECAST_SQL,
    ),
    SegmentLearner: (
        "segment",
        "segment BETWEEN 0 AND 4",
        learning.PRODUCT_SEGMENTS_SQL,
    ),
}


@pytest.fixture
def bronze(spark, data_root):
    return dataset.snapshots(spark, data_root / "sf0.01")


@pytest.mark.parametrize("learner", EXPECTED)
def test_targets_match_sql_and_predictions_are_valid_on_edge_cases(
    spark, awkward_dir, tmp_path, learner
):
    prediction_col, validity_predicate, reference_sql = EXPECTED[learner]
    snapshots_df = dataset.snapshots(spark, awkward_dir)
    result = learner().train(snapshots_df, tmp_path)
    assert_matches_sql(result.predictions, reference_sql, awkward_dir, [prediction_col])
    assert json.loads((tmp_path / "scores.json").read_text()) == result.scores
    for predictions_df in (result.predictions, learner().score(snapshots_df, tmp_path)):
        assert set(values(predictions_df, validity_predicate)) == {True}


@pytest.mark.parametrize("learner", EXPECTED)
@pytest.mark.parametrize("products", [1, 3])
def test_training_handles_identical_products(spark, tmp_path, learner, products):
    rows = [
        make_snapshot(product + 1, 50, on=day, category="tea")
        for product in range(products)
        for day in (0, 60)
    ]
    predictions_df = learner().train(snapshots(spark, *rows), tmp_path).predictions
    assert set(values(predictions_df, EXPECTED[learner][1])) == {True}


def test_category_model_beats_majority_baseline_without_label_leakage(bronze, tmp_path):
    result = CategoryLearner().train(bronze, tmp_path / "first")
    pdf = result.predictions.toPandas()
    train, test = (pdf[pdf.data_split == split] for split in ("train", "test"))
    accuracy = (test.predicted_category == test.known_category).mean()
    assert (
        accuracy >= (test.known_category == train.known_category.mode()[0]).mean() + 0.4
    )
    assert result.scores["test_accuracy"] == pytest.approx(accuracy)
    assert set(pdf.predicted_category) <= set(train.known_category)

    relabelled_df = bronze.withColumn(
        "category", expr("IF(product_id % 5 = 0, 'other', category)")
    ).repartition(5)
    retrained_df = (
        CategoryLearner().train(relabelled_df, tmp_path / "second").predictions
    )
    assert values(retrained_df, "product_id", "predicted_category") == sorted(
        zip(pdf.product_id, pdf.predicted_category)
    )


def test_price_model_beats_median_baseline(bronze, tmp_path):
    result = PriceLearner().train(bronze, tmp_path)
    pdf = result.predictions.toPandas()
    train, test = (pdf[pdf.data_split == split] for split in ("train", "test"))
    log_mae = np.log(test.predicted_price / test.known_price).abs().mean()
    assert (
        log_mae
        <= 0.55 * np.log(train.known_price.median() / test.known_price).abs().mean()
    )
    assert result.scores["test_log_error"] == pytest.approx(log_mae)


def test_risk_model_meets_holdout_auc_without_lookahead(bronze, tmp_path):
    result = LowStockRiskLearner().train(bronze, tmp_path)
    test = result.predictions.where("data_split = 'test'").toPandas()
    n_positive = test.went_low.sum()
    n_negative = (~test.went_low).sum()
    roc_auc = (
        test.risk.rank()[test.went_low].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert roc_auc >= 0.85 and result.scores["test_roc_area"] == pytest.approx(
        roc_auc, abs=0.005
    )

    january_df = LowStockRiskLearner().score(
        bronze.where("month(ingestion_time) = 1"), tmp_path
    )
    columns = "product_id", "stock_date", "risk"
    assert_same_rows(
        values(january_df, *columns),
        values(result.predictions.where("month(stock_date) = 1"), *columns),
    )


def test_forecast_beats_constant_baseline_without_test_period_leakage(bronze, tmp_path):
    result = DepletionForecaster().train(bronze, tmp_path / "first")
    pdf = result.predictions.toPandas()
    log_actual = np.log1p(pdf.actual_units)
    log_mae = (np.log1p(pdf.forecast_units) - log_actual).abs().mean()
    assert log_mae <= 0.8 * (log_actual - log_actual.median()).abs().mean()
    assert result.scores["test_log_error"] == pytest.approx(log_mae)

    cutoff_date = bronze.selectExpr("date(max(ingestion_time)) - 14").first()[0]
    perturbed_df = bronze.withColumn(
        "stock", expr(f"stock * IF(date(ingestion_time) > '{cutoff_date}', 3, 1)")
    )
    retrained_df = (
        DepletionForecaster().train(perturbed_df, tmp_path / "second").predictions
    )
    assert_same_rows(
        values(retrained_df, "product_id", "forecast_units"),
        zip(pdf.product_id, pdf.forecast_units),
    )


def test_forecast_falls_back_to_run_rate_for_short_history(spark, tmp_path):
    snapshots_df = snapshots(
        spark,
        make_snapshot(1, 90, on=0),
        make_snapshot(1, 80, on=5),
        make_snapshot(1, 50, on=20),
    )
    assert values(DepletionForecaster().train(snapshots_df, tmp_path).predictions) == [
        (1, 30, 28.0)
    ]


def test_segment_clusters_are_compact_and_converged(bronze, tmp_path):
    result = SegmentLearner().train(bronze, tmp_path)
    pdf = result.predictions.toPandas()
    features = np.c_[np.log1p(pdf.mean_stock), pdf.low_share, pdf.over_share]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    inertia_ratio = (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum() / (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert inertia_ratio <= 0.35 and result.scores[
        "spread_left_share"
    ] == pytest.approx(inertia_ratio, abs=0.01)


def test_tuned_thresholds_reach_service_level_on_holdout_period(spark, bronze):
    rules = tune_reorder_rules(
        bronze.where("ingestion_time < '2025-03-10'"), service_level=0.9
    ).toPandas()
    readings = bronze.where("stock IS NOT NULL AND product_id IS NOT NULL").toPandas()
    readings = readings.sort_values(["ingestion_time", "source_file", "entry_no"])
    closing_stock = (
        readings.groupby(["product_id", readings.ingestion_time.dt.normalize()])
        .stock.last()
        .reset_index()
    )
    closing_stock["lost"] = (-closing_stock.groupby("product_id").stock.diff()).clip(
        lower=0
    )
    days_since_cutoff = (
        closing_stock.ingestion_time - np.datetime64("2025-03-10")
    ).dt.days
    depletion = (
        closing_stock[days_since_cutoff.between(0, rules.lead_days[0] - 1)]
        .groupby("product_id")
        .lost.sum()
    )

    backtest = rules.join(depletion, on="product_id", how="inner")
    assert (
        (backtest.lost < backtest.reorder_threshold).mean()
        >= 0.8
        > (backtest.lost < 10).mean() + 0.2
    )


def test_reorder_rules_scale_with_demand_and_respect_minimum_order_quantity(spark):
    rows = [make_snapshot(1, 1000 - 20 * day, on=day) for day in range(30)]
    rows += [
        make_snapshot(2, 40 - day, on=day, minimum_order_quantity=144)
        for day in range(30)
    ]
    rules_df = tune_reorder_rules(
        snapshots(
            spark, *rows, make_snapshot(3, -4, on=1), make_snapshot(4, None, on=1)
        )
    )
    fast_seller, slow_seller, new_product = rules_df.orderBy("product_id").collect()
    assert fast_seller.reorder_threshold > 7 * 19 and fast_seller.reorder_qty > 21 * 18
    assert 7 < slow_seller.reorder_threshold < 20 and slow_seller.reorder_qty == 144
    assert new_product.order_now and (
        new_product.held_out_lead_times,
        new_product.tuned_service,
    ) == (0, None)


def test_reorder_rules_ignore_single_outlier_but_count_sales_after_restock(spark):
    steady_stock = [200 - 3 * day for day in range(60)]
    stocks = {
        1: steady_stock,
        2: [*steady_stock[:20], 9999, *steady_stock[21:]],
        3: [2] * 60,
        4: [*[2] * 56, 77, 65, 52, 40],
    }
    rows = [
        make_snapshot(product, stock, on=day)
        for product in stocks
        for day, stock in enumerate(stocks[product])
    ]
    baseline, spiked, idle, restocked = (
        tune_reorder_rules(snapshots(spark, *rows)).orderBy("product_id").collect()
    )
    assert (spiked.reorder_threshold, spiked.reorder_qty) == (
        baseline.reorder_threshold,
        baseline.reorder_qty,
    )
    assert restocked.daily_depletion == pytest.approx(
        39 / 60
    ) and idle.daily_depletion == pytest.approx(2 / 61)


def test_service_level_is_measured_on_weeks_excluded_from_margin_tuning(spark):
    rows = [
        make_snapshot(1, 9000 - 2 * day - 200 * max(day - 61, 0), on=day)
        for day in range(90)
    ]
    (rule,) = tune_reorder_rules(snapshots(spark, *rows)).collect()
    assert (rule.held_out_lead_times, rule.tuned_service) == (21, 0.0)


def test_price_model_learns_rare_brand_effect(spark, tmp_path):
    rows = [
        make_snapshot(product, 5, on=1, brand=f"b{product // 10}", price=2.0)
        for product in range(600)
    ]
    rows += [
        make_snapshot(product, 5, on=1, brand="zz", price=500.0)
        for product in range(601, 610)
    ]
    rows = snapshots(spark, *rows, make_snapshot(999, 5, on=1, brand="zz", price=None))
    assert (
        values(
            PriceLearner().train(rows, tmp_path).predictions.where("product_id = 999"),
            "predicted_price",
        )[0]
        > 20
    )


def test_forecast_examples_include_periods_without_snapshots(spark):
    df = snapshots(
        spark,
        *[
            make_snapshot(1, stock, on=day)
            for day, stock in [(0, 90), (14, 80), (42, 60), (84, 55)]
        ],
    )
    examples = values(
        DepletionForecaster().examples(df),
        "data_split",
        "actual_units",
        "run_rate_units",
    )
    expected_train = [(0, 10.0), (0, 10.0), (0, 10.0), (10, 0.0), (20, 10.0)]
    assert examples == [
        ("test", 5, 10.0),
        *[("train", *example) for example in expected_train],
    ]
