"""Predict the probability that a product not currently low on stock will run low within a week."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, exp, floor, lit

from stockstrata.functions.stock_rules import LOW_STOCK_THRESHOLD, is_low_stock
from stockstrata.models.learner import Learner
from stockstrata.plans.depletion import with_running_rate
from stockstrata.plans.readings import (
    get_daily_closings,
    days_before_last_closing,
    product_day_window,
)

HORIZON_DAYS = 7

# Number of risk score bins, which bounds the points on the ROC curve regardless of test set size.
_RISK_STEPS = 2000

_LOG_DAYS_LEFT = f"ln((stock - {LOW_STOCK_THRESHOLD - 1}) / daily_rate)"
_FEATURES = {
    "log_stock": "ln(stock)",
    "log_days_left": _LOG_DAYS_LEFT,
    "log_days_to_spare": f"greatest({_LOG_DAYS_LEFT} - ln({HORIZON_DAYS}), 0)",
    "low_share": "(low_closings + 0.3D) / (closings + 2)",
    "log_report_rate": "ln((closings + 1) / (days_listed + 5))",
    "log_least_stock": "log1p(greatest(least_stock, 0))",
}


class LowStockRiskLearner(Learner):
    """Logistic regression on point-in-time product features at each closing.

    The split is time-based. The last week has no labels yet, the two weeks before it are the test set, and a
    one-week gap prevents leakage from the test period into the training labels.
    """

    def examples(self, snapshots: DataFrame) -> DataFrame:
        window = product_day_window()
        return (
            with_running_rate(get_daily_closings(snapshots))
            .withColumns(
                {
                    "closings": count("*").over(window),
                    "low_closings": count_if(is_low_stock()).over(window),
                    "least_stock": F.min("stock").over(window),
                    "days_listed": datediff(
                        "stock_date", F.min("stock_date").over(window)
                    ),
                    "low_ahead": count_if(is_low_stock()).over(
                        window.rangeBetween(1, HORIZON_DAYS)
                    ),
                }
            )
            .filter(~is_low_stock())
            .withColumn("age", days_before_last_closing(snapshots))
            .selectExpr(
                "product_id",
                "stock_date",
                "stock",
                f"""CASE WHEN age >= {4 * HORIZON_DAYS} THEN 'train'
                         WHEN age >= {3 * HORIZON_DAYS} THEN 'gap'
                         WHEN age >= {HORIZON_DAYS} THEN 'test'
                         ELSE 'score' END AS data_split""",
                f"IF(age >= {HORIZON_DAYS}, low_ahead > 0, NULL) AS went_low",
                *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
            )
        )

    def fit(self, train_df: DataFrame, train_count: int) -> PipelineModel:
        stages = [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=0.001, maxIter=30, tol=1e-4),
        ]
        return Pipeline(stages=stages).fit(
            train_df.withColumn("label", col("went_low").cast("double"))
        )

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        risk = _probability(model.stages[-1]) if model else lit(None).cast("double")
        return examples.select(
            "product_id",
            "stock_date",
            "stock",
            "data_split",
            "went_low",
            risk.alias("risk"),
        )

    def evaluate(
        self, model: PipelineModel, predictions: DataFrame
    ) -> dict[str, float | None]:
        risk_bins = (
            predictions.filter("data_split = 'test'")
            .groupBy(floor(col("risk") * _RISK_STEPS))
            .agg(F.expr("count_if(went_low)"), F.expr("count_if(NOT went_low)"))
            .collect()
        )
        positives = negatives = concordant_pairs = 0
        for _, bin_positives, bin_negatives in sorted(risk_bins):
            concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
            positives = positives + bin_positives
            negatives = negatives + bin_negatives
        return {
            "test_roc_area": (
                concordant_pairs / (positives * negatives)
                if positives and negatives
                else None
            ),
            "test_went_low_share": (
                positives / (positives + negatives) if risk_bins else None
            ),
        }


def _probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` serialises the training summary, which references the session, into the tasks. This fails in
    Spark 4.1 once the session has observed a write.
    """
    terms = (
        col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
