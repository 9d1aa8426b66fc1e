"""Cluster products by stock behaviour to find candidates for segment-specific rules."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from stockstrata.functions.stock_rules import is_low_stock, is_overstock
from stockstrata.models.learner import Learner
from stockstrata.plans.readings import get_daily_closings


class SegmentLearner(Learner):
    """K-means on standardised product features: log mean stock and the fractions of low-stock and overstock closings.

    The saved model includes the fitted scaler and the cluster centres.
    """

    def __init__(self, segments: int = 5, seed: int = 1):
        self.segments = segments
        self.seed = seed

    def examples(self, snapshots: DataFrame) -> DataFrame:
        return (
            get_daily_closings(snapshots)
            .groupBy("product_id")
            .agg(
                expr("avg(greatest(stock, 0)) AS mean_stock"),
                avg(is_low_stock().cast("int")).alias("low_share"),
                avg(is_overstock().cast("int")).alias("over_share"),
            )
            .selectExpr("*", "log1p(mean_stock) AS log_stock", "'train' AS data_split")
        )

    def fit(self, train_df: DataFrame, train_count: int) -> PipelineModel:
        stages = [
            VectorAssembler(
                inputCols=["log_stock", "low_share", "over_share"], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            # The block solver fails when there are fewer distinct points than segments.
            KMeans(
                k=self.segments,
                seed=self.seed,
                maxIter=100,
                tol=0.005,
                solver="row",
                predictionCol="segment",
            ),
        ]
        return Pipeline(stages=stages).fit(train_df)

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        scored = (
            model.transform(examples)
            if model
            else examples.withColumn("segment", lit(0))
        )
        return scored.select(
            "product_id", "mean_stock", "low_share", "over_share", "segment"
        )

    def evaluate(
        self, model: PipelineModel, predictions: DataFrame
    ) -> dict[str, float | None]:
        _, scaler, kmeans = model.stages
        total_sum_squares = (sum(kmeans.summary.clusterSizes) - 1) * sum(
            1 for std in scaler.std if std > 0
        )
        return {
            "spread_left_share": (
                kmeans.summary.trainingCost / total_sum_squares
                if total_sum_squares
                else None
            )
        }
