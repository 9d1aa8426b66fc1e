"""Predict missing product categories from title and brand."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, lower

from stockstrata.models.learner import Learner
from stockstrata.models.product_facts import data_split, terms
from stockstrata.plans.readings import get_latest_non_null


class CategoryLearner(Learner):
    """Complement naive Bayes classifier on hashed terms.

    Training is a single pass over exact counts, so it is deterministic. Unlike standard naive Bayes, it isn't biased
    towards majority classes. The model has ``hash_size`` weights per category, regardless of the number of products.
    """

    def __init__(self, hash_size: int = 2**14):
        self.hash_size = hash_size

    def examples(self, snapshots: DataFrame) -> DataFrame:
        products = get_latest_non_null(
            snapshots,
            title="title",
            brand="brand",
            category=expr("nullif(trim(category), '')"),
        )
        return products.select(
            "product_id",
            data_split("category"),
            lower("category").alias("known_category"),
            terms(brand="brand"),
        )

    def fit(self, train_df: DataFrame, train_count: int) -> PipelineModel:
        label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
            train_df
        )
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=self.hash_size
            ),
            NaiveBayes(modelType="complement"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
        return Pipeline(stages=stages).fit(label_indexer.transform(train_df))

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        scored = (
            model.transform(examples)
            if model
            else examples.selectExpr("*", "string(NULL) predicted_category")
        )
        return scored.select(
            "product_id", "data_split", "known_category", "predicted_category"
        )

    def evaluate(
        self, model: PipelineModel, predictions: DataFrame
    ) -> dict[str, float | None]:
        majority_class = lit(model.stages[-1].getLabels()[0])
        pred_cols = {
            "test_accuracy": col("predicted_category"),
            "commonest_category_accuracy": majority_class,
        }
        metrics = [
            avg((pred == col("known_category")).cast("int")).alias(name)
            for name, pred in pred_cols.items()
        ]
        return predictions.filter("data_split = 'test'").agg(*metrics).first().asDict()
