"""Shared model workflow: build examples, fit, evaluate, save, and score new loads."""

import json
import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from stockstrata.concurrency import run_concurrently
from stockstrata.sources.storage import Storage
from stockstrata.sources.workspace import materialize_and_measure

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all examples and held-out metrics. ``model`` is None if there were no training rows."""

    model: PipelineModel | None
    predictions: DataFrame
    scores: dict[str, float | None]


class Learner(ABC):
    @abstractmethod
    def examples(self, snapshots: DataFrame) -> DataFrame:
        """Build features, labels and ``data_split`` from Bronze. Only ``train`` rows are used for fitting."""

    @abstractmethod
    def fit(self, train_df: DataFrame, train_count: int) -> PipelineModel:
        """Fit the model on a non-empty training set."""

    @abstractmethod
    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        """Return predictions for ``examples``."""

    @abstractmethod
    def evaluate(
        self, model: PipelineModel, predictions: DataFrame
    ) -> dict[str, float | None]:
        """Return evaluation metrics for the model and a naive baseline."""

    def train(self, snapshots: DataFrame, folder: str) -> TrainingResult:
        """Fit the model, save it with its metrics to a new ``folder``, and predict for all examples."""
        is_train = expr("data_split = 'train'")
        examples, counts = materialize_and_measure(
            self.examples(snapshots), train=count_if(is_train)
        )
        if not counts["train"]:
            logger.warning("%s has nothing to learn from", type(self).__name__)
            return TrainingResult(None, self.predict(None, examples), {})

        model = self.fit(examples.filter(is_train), counts["train"])
        predictions = self.predict(model, examples)
        metrics, _ = run_concurrently(
            snapshots.sparkSession,
            lambda: self.evaluate(model, predictions),
            lambda: model.save(f"{folder}/model"),
        )
        scores = {"train_rows": counts["train"], **metrics}
        Storage(snapshots.sparkSession, str(folder)).write_text(
            f"{folder}/scores.json", json.dumps(scores)
        )
        logger.info(
            "%s saved in %s with scores %s", type(self).__name__, folder, scores
        )
        return TrainingResult(model, predictions, scores)

    def score(self, snapshots: DataFrame, folder: str) -> DataFrame:
        """Score new Bronze rows with the model that ``train`` saved in ``folder``."""
        return self.predict(
            PipelineModel.load(f"{folder}/model"), self.examples(snapshots)
        )
