"""Forecast each product's stock depletion, in units, over the next two weeks."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, percentile_approx, struct, try_divide

from stockstrata.models.learner import Learner
from stockstrata.plans.readings import get_daily_closings, days_before_last_closing

HORIZON_DAYS = 14

_REWEIGHTING_ITERATIONS = 2
# Cap on log predictions: its exponential exceeds any stock level but does not overflow.
_LOG_UNITS_LIMIT = 50

# Each feature is multiplied by the probability that the product is still listed, as delisted products don't deplete.
_FEATURES = {
    "listed": "1",
    "trust": "closings / (closings + 3)",
    "trusted_run_rate": "closings / (closings + 3) * log1p(run_rate_units)",
    "last_period": "log1p(last_period_units)",
    "period_before": "log1p(period_before_units)",
    "on_hand": "log1p(greatest(stock, 0))",
    "typical_pace": "coalesce(log_pace, 0)",
    "report_rate": "ln((closings + 1) / (days_listed + 5))",
}


class DepletionForecaster(Learner):
    """Median regression of ``ln(1 + units)``, trained on rolling historical cut-offs.

    The last two weeks are the test set. Training labels come from every complete period before them, so no data leaks
    from after the test cut-off. If the history is too short, the forecast falls back to each product's run rate.
    """

    def examples(self, snapshots: DataFrame) -> DataFrame:
        return _build_examples(snapshots).filter("data_split <> 'score'")

    def fit(self, train_df: DataFrame, train_count: int) -> PipelineModel:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        assembled = assembler.transform(train_df).selectExpr(
            "features", "log1p(actual_units) AS label", "1D AS weight"
        )
        regression = LinearRegression(weightCol="weight", regParam=0.001)
        model = regression.fit(assembled)
        # Iteratively reweighted least squares: inverse-error weights approximate a least absolute deviations fit.
        inverse_error = F.expr("1 / greatest(abs(prediction - label), 0.2)")
        for _ in range(_REWEIGHTING_ITERATIONS):
            model = regression.fit(
                model.transform(assembled)
                .withColumn("weight", inverse_error)
                .drop("prediction")
            )
        return PipelineModel([assembler, model])

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        df = examples.filter("data_split <> 'train'")
        forecast_expr = "run_rate_units"
        if model:
            df = model.transform(df)
            forecast_expr = f"expm1(greatest(0, least({_LOG_UNITS_LIMIT}, prediction)))"
        return df.selectExpr(
            "product_id", "actual_units", f"{forecast_expr} AS forecast_units"
        )

    def evaluate(
        self, model: PipelineModel, predictions: DataFrame
    ) -> dict[str, float | None]:
        median_baseline = predictions.agg(
            percentile_approx("actual_units", 0.5)
        ).scalar()
        return (
            predictions.withColumn("single_value", median_baseline)
            .selectExpr(
                "avg(abs(log1p(forecast_units) - log1p(actual_units))) AS test_log_error",
                "avg(abs(log1p(single_value) - log1p(actual_units))) AS single_value_log_error",
            )
            .first()
            .asDict()
        )

    def score(self, snapshots: DataFrame, folder: str) -> DataFrame:
        """Forecast the two weeks after the last closing."""
        model = PipelineModel.load(f"{folder}/model")
        return self.predict(
            model, _build_examples(snapshots).filter("data_split = 'score'")
        ).drop("actual_units")


def _build_examples(snapshots: DataFrame) -> DataFrame:
    """Build one row per product and cut-off, starting from the product's first closing.

    Cut-offs are spaced one horizon apart, counting back from the latest closing in the dataset.
    """
    periods = (
        get_daily_closings(snapshots)
        .withColumn("days_back", days_before_last_closing(snapshots))
        .withColumn(
            "pace", F.expr("IF(decrease >= 0, log1p(decrease / gap_days), NULL)")
        )
        .groupBy("product_id", F.expr(f"days_back DIV {HORIZON_DAYS} AS period"))
        .agg(
            F.expr("sum(greatest(decrease, 0)) AS units"),
            F.expr("count(*) AS closings"),
            F.expr("max(days_back) AS first_day"),
            F.expr("min(days_back) AS last_day"),
            F.expr("min_by(stock, days_back) AS stock"),
            F.expr("sum(pace) AS pace"),
            F.expr("count(pace) AS paces"),
        )
    )
    window = Window.partitionBy("product_id").orderBy(desc("period"))
    outcome = struct("period", "units")
    window_cols = {
        "earlier": lag(outcome).over(window),
        "later": lead(outcome).over(window),
        "closings": F.sum("closings").over(window),
        "first_day": F.max("first_day").over(window),
        "past_units": F.sum("units").over(window),
        "log_pace": try_divide(F.sum("pace").over(window), F.sum("paces").over(window)),
    }
    # Forward-fill end-of-period values to the cut-offs of subsequent periods that have no closings.
    history = (
        periods.withColumns(window_cols)
        .withColumn(
            "periods_back",
            F.expr("explode(sequence(coalesce(later.period + 1, 0), period))"),
        )
        .selectExpr(
            "*",
            "IF(later.period = periods_back - 1, later.units, 0) AS actual_units",
            "IF(period = periods_back, units, 0) AS last_period_units",
            """CASE periods_back + 1 WHEN period THEN units WHEN earlier.period THEN earlier.units ELSE 0 END
               AS period_before_units""",
            f"first_day - periods_back * {HORIZON_DAYS} AS days_listed",
            f"last_day - periods_back * {HORIZON_DAYS} AS days_silent",
        )
    )
    missed_reports = "days_silent * closings / (days_listed - days_silent + 4)"
    return history.selectExpr(
        "*",
        f"past_units / greatest(days_listed - days_silent, 1) * {HORIZON_DAYS} AS run_rate_units",
        f"1 / (1 + exp({missed_reports} - 4)) AS still_listed",
    ).selectExpr(
        "product_id",
        "CASE periods_back WHEN 0 THEN 'score' WHEN 1 THEN 'test' ELSE 'train' END AS data_split",
        "actual_units",
        "run_rate_units",
        *[f"still_listed * {expr} AS {name}" for name, expr in _FEATURES.items()],
    )
