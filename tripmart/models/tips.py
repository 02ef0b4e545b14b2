"""Tip propensity model: predict the probability that a trip is tipped."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import literal, alias_exprs
from tripmart.functions.trips import IS_CLEAN
from tripmart.models.evaluation import (
    HOLDOUT_START,
    NoTrainingDataError,
    Predictions,
    evaluate_predictions,
    starts_before,
)
from tripmart.operators.materialize import MaterializedFrame, measure
from tripmart.session import scratch_folder
from tripmart.sources.inputs import read_trips

# All features are categorical, so trips are pre-aggregated into counts before the iterative fit.
FEATURES = {
    "payment": "lower(trim(payment_type))",
    "fare_band": "int(log2(1 + greatest(fare, 0)))",
    "day_part": "trip_hour div 6",
    "weekend": "trip_weekday >= 5",
    "leaves_city": "dropoff_community_area IS NULL",
}

MAX_ITERATIONS = 500


def count_outcomes(trips: DataFrame) -> MaterializedFrame:
    """Count trips by features and label, with ``trips`` and ``tipped`` totals in ``figures``."""
    counts = trips.groupBy(*alias_exprs(**FEATURES, label="double(tips > 0)")).count()
    return measure(counts, trips=total("count"), tipped=total("count * label"))


@dataclass(frozen=True)
class TipModel:
    """Logistic regression on hashed categorical features. Null or unseen values have no effect."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, outcomes: MaterializedFrame) -> TipModel:
        if not outcomes.count:
            raise NoTrainingDataError("no trip to learn tipping from")
        # Regularization weakens as the training set grows, like a fixed prior.
        reg_param = 1e-3 + 5 / outcomes.figures["trips"]
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        regression = estimator.fit(_hashed(outcomes.rows))
        if regression.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the tip model did not settle in {MAX_ITERATIONS} iterations"
            )
        return cls(regression)

    @classmethod
    def load(cls, path: str) -> TipModel:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``tip_probability``."""
        scored = self.regression.transform(
            _hashed(trips.select("*", *alias_exprs(**FEATURES)))
        )
        scored = scored.withColumn(
            "tip_probability", 1 - vector_to_array("probability")[0]
        )
        return scored.selectExpr(*trips.columns, "tip_probability")


def _hashed(df: DataFrame) -> DataFrame:
    feature_cols = list(FEATURES)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=1 << 12,
    )
    return hasher.transform(df)


def predict_tip_propensity(
    trips: DataFrame, model_path: str, holdout_start: datetime = HOLDOUT_START
) -> Predictions:
    """Train on clean pre-holdout trips, save the model, and score the holdout."""
    labelled = trips.filter(f"{IS_CLEAN} AND tips IS NOT NULL")
    outcomes = count_outcomes(labelled.filter(starts_before(holdout_start)))
    TipModel.fit(outcomes).save(model_path)

    holdout = labelled.filter(f"NOT {starts_before(holdout_start)}")
    scored = TipModel.load(model_path).predict(holdout)
    scored = scored.selectExpr("trip_id", "tips > 0 AS tipped", "tip_probability")
    baseline_rate = outcomes.figures["tipped"] / outcomes.figures["trips"]
    return evaluate_predictions(
        scored, "tipped", "tip_probability", literal(baseline_rate)
    )


def tip_propensity_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's tip probability, to estimate the value of moving riders off cash."""
    return predict_tip_propensity(
        read_trips(spark, data_dir), scratch_folder(spark, "tip-model")
    ).rows
