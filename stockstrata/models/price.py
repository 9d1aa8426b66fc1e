"""Impute missing product prices instead of defaulting to 0."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, percentile_approx, when

from stockstrata.functions.numbers import is_positive
from stockstrata.models.learner import Learner
from stockstrata.models.product_facts import data_split, terms
from stockstrata.plans.readings import get_latest_non_null

# Ridge penalty in pseudo-observations: each weight shrinks as if the term had no effect on this many extra products.
_RIDGE_ROWS = 3
# Clamp log prices to this magnitude so that their exponential stays finite and positive.
_LOG_PRICE_LIMIT = 700


class PriceLearner(Learner):
    """Ridge regression of log price on title tokens, category, brand, and bucketed weight and rating.

    Terms are hashed into ``hash_size`` features, regardless of the number of products.
    """

    def __init__(self, hash_size: int = 2**18):
        self.hash_size = hash_size

    def examples(self, snapshots: DataFrame) -> DataFrame:
        products = get_latest_non_null(
            snapshots,
            known_price=when(is_positive("price"), col("price")),
            **{
                name: name
                for name in ("title", "category", "brand", "weight", "rating")
            },
        )
        return products.select(
            "product_id",
            data_split("known_price"),
            "known_price",
            terms(
                category="category",
                brand="brand",
                weight="floor(2 * log2(weight + 1D))",
                rating="rint(rating)",
            ),
        )

    def fit(self, train_df: DataFrame, train_count: int) -> PipelineModel:
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=self.hash_size
            ),
            LinearRegression(
                regParam=_RIDGE_ROWS / train_count,
                standardization=False,
                solver="l-bfgs",
                tol=1e-4,
            ),
        ]
        return Pipeline(stages=stages).fit(
            train_df.withColumn("label", log("known_price"))
        )

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        price_expr = (
            f"exp(greatest(-{_LOG_PRICE_LIMIT}, least({_LOG_PRICE_LIMIT}, prediction)))"
        )
        scored, price_expr = (
            (model.transform(examples), price_expr)
            if model
            else (examples, "double(NULL)")
        )
        return scored.selectExpr(
            "product_id",
            "data_split",
            "known_price",
            f"{price_expr} AS predicted_price",
        )

    def evaluate(
        self, model: PipelineModel, predictions: DataFrame
    ) -> dict[str, float | None]:
        median = (
            predictions.filter("data_split = 'train'")
            .agg(percentile_approx("known_price", 0.5))
            .scalar()
        )
        return (
            predictions.filter("data_split = 'test'")
            .withColumn("median_price", median)
            .selectExpr(
                "avg(abs(ln(predicted_price) - ln(known_price))) AS test_log_error",
                "avg(abs(ln(median_price) - ln(known_price))) AS median_price_log_error",
            )
            .first()
            .asDict()
        )
