"""Queries that train a model, save it with its metrics in the shared work folder, and return its predictions.

The reference SQL covers every output column except the prediction.
"""

from pyspark.sql import DataFrame, SparkSession

from stockstrata.models.category import CategoryLearner
from stockstrata.models.depletion_forecast import DepletionForecaster
from stockstrata.models.learner import Learner
from stockstrata.models.low_stock_risk import LowStockRiskLearner
from stockstrata.models.price import PriceLearner
from stockstrata.models.reorder_rules import tune_reorder_rules
from stockstrata.models.segments import SegmentLearner
from stockstrata.queries.common_sql import CLOSINGS_CTE, NEWEST_FIRST
from stockstrata.sources import dataset
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.workspace import new_work_folder

_SPLIT = "CASE WHEN known IS NULL THEN 'unlabeled' WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split"
_AGED = f"{CLOSINGS_CTE}, aged AS (SELECT *, max(stock_date) OVER () - stock_date AS age FROM closings)"

CATEGORY_IMPUTATION_SQL = f"""
SELECT product_id, {_SPLIT}, lower(trim(known)) AS known_category
FROM (SELECT product_id, first(category ORDER BY {NEWEST_FIRST}) FILTER (trim(category) <> '') AS known
      FROM product_snapshots WHERE product_id IS NOT NULL GROUP BY ALL)"""


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from titles and brands to impute values that would default to Uncategorized."""
    return _train_and_predict(CategoryLearner(), spark, data_dir)


PRICE_IMPUTATION_SQL = f"""
SELECT product_id, {_SPLIT}, known AS known_price
FROM (SELECT product_id, first(price ORDER BY {NEWEST_FIRST}) FILTER (price > 0 AND isfinite(price)) AS known
      FROM product_snapshots WHERE product_id IS NOT NULL GROUP BY ALL)"""


def price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's price to impute prices that were never observed and would default to 0."""
    return _train_and_predict(PriceLearner(), spark, data_dir)


LOW_STOCK_RISK_SQL = f"""
WITH {_AGED}
SELECT product_id, stock_date, stock,
       CASE WHEN age >= 28 THEN 'train' WHEN age >= 21 THEN 'gap' WHEN age >= 7 THEN 'test' ELSE 'score' END
           AS data_split,
       if(age < 7, NULL, EXISTS (FROM closings c WHERE c.product_id = a.product_id AND c.stock < 10
                                                   AND c.stock_date - a.stock_date BETWEEN 1 AND 7)) AS went_low
FROM aged a WHERE stock >= 10"""


def low_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of low stock within a week for each daily closing balance that isn't already low."""
    return _train_and_predict(LowStockRiskLearner(), spark, data_dir)


DEPLETION_FORECAST_SQL = f"""
WITH {_AGED}
SELECT product_id, sum(if(age < 14 AND decrease > 0, decrease, 0))::BIGINT AS actual_units
FROM aged GROUP BY ALL HAVING max(age) >= 14"""


def depletion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's depleted units from earlier data, holding out the last two weeks."""
    return _train_and_predict(DepletionForecaster(), spark, data_dir)


PRODUCT_SEGMENTS_SQL = f"""
WITH {CLOSINGS_CTE}
SELECT product_id, avg(greatest(stock, 0)) AS mean_stock, avg((stock < 10)::INT) AS low_share,
       avg((stock > 100)::INT) AS over_share
FROM closings GROUP BY ALL"""


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by mean stock and frequency of low stock and overstock."""
    return _train_and_predict(SegmentLearner(), spark, data_dir)


def reorder_rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the reorder threshold and quantity per product, and compare the threshold with the fixed baseline."""
    table = Lakehouse.scratch(spark).reorder_rules
    table.replace(tune_reorder_rules(dataset.snapshots(spark, data_dir)))
    return table.read()


def _train_and_predict(
    learner: Learner, spark: SparkSession, data_dir: str
) -> DataFrame:
    return learner.train(
        dataset.snapshots(spark, data_dir), new_work_folder(spark, "model")
    ).predictions
