"""Imputation of fares missing from the source data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.functions.sql import literal
from tripmart.functions.trips import IS_CLEAN
from tripmart.models.evaluation import (
    HOLDOUT_START,
    NoTrainingDataError,
    Predictions,
    evaluate_predictions,
    starts_before,
)
from tripmart.session import scratch_folder
from tripmart.sources.inputs import read_trips

_MILES = "greatest(trip_miles, 0)"
_MINUTES = "greatest(trip_seconds, 0) / 60"

# Metered fares depend on distance and duration. When only one was recorded, it gets a separate
# intercept and slope.
FEATURES = (
    _MILES,
    _MINUTES,
    *(f"if({_MILES} = 0, {term}, 0)" for term in ("1", _MINUTES)),
    *(f"if({_MINUTES} = 0, {term}, 0)" for term in ("1", _MILES)),
    "int(dropoff_community_area IS NULL)",
)


@dataclass(frozen=True)
class FareModel:
    """Linear regression model for fares, fitted in closed form using the normal equations."""

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, trips: DataFrame) -> FareModel:
        training_df = _with_features(trips).selectExpr(
            "features", "double(fare) AS label"
        )
        return cls(LinearRegression(solver="normal", regParam=1e-3).fit(training_df))

    @classmethod
    def load(cls, path: str) -> FareModel:
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_fare``, which is never null or negative."""
        scored_df = self.regression.transform(_with_features(trips))
        return scored_df.selectExpr(
            "* EXCEPT (features, prediction)",
            "greatest(prediction, 0) AS predicted_fare",
        )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(FEATURES)})"))
    )


def impute_fares(
    trips: DataFrame, model_path: str, holdout_start: datetime = HOLDOUT_START
) -> Predictions:
    """Train and save a model on clean pre-holdout trips with a fare; score the other clean trips."""
    clean_df = trips.filter(IS_CLEAN)
    is_training = f"fare IS NOT NULL AND {starts_before(holdout_start)}"
    training_df = clean_df.filter(is_training)
    (median_fare,) = training_df.selectExpr(
        "approx_percentile(double(fare), 0.5)"
    ).first()
    if median_fare is None:
        raise NoTrainingDataError(
            f"no clean trip with a fare starts before {holdout_start}"
        )

    FareModel.fit(training_df).save(model_path)
    scored_df = FareModel.load(model_path).predict(
        clean_df.filter(f"({is_training}) IS NOT TRUE")
    )
    scored_df = scored_df.select("trip_id", "fare", "predicted_fare")
    return evaluate_predictions(
        scored_df, "fare", "predicted_fare", literal(median_fare), power=1
    )


def fare_imputation_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips with a missing fare and, for evaluation, for held-out trips."""
    return impute_fares(
        read_trips(spark, data_dir), scratch_folder(spark, "fare-model")
    ).rows
