"""Evaluation of model error on held-out trips against a naive baseline."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tripmart.functions.sql import literal

log = logging.getLogger(__name__)

# Trips from this time on are held out: the last two weeks of the reporting period.
HOLDOUT_START = datetime(2026, 1, 18)


class NoTrainingDataError(ValueError):
    """Raised when no trips are available for training."""


@dataclass(frozen=True)
class Predictions:
    """Scored rows, with the number of labelled rows (``tested``) and the mean errors over them."""

    rows: DataFrame
    tested: int
    model_error: float | None
    baseline_error: float | None


def starts_before(cutoff: datetime) -> str:
    return f"trip_start_timestamp < {literal(cutoff)}"


def evaluate_predictions(
    df: DataFrame, actual: str, predicted: str, baseline: str, power: int = 2
) -> Predictions:
    """Compute and log the MAE (``power=1``) or MSE (``power=2``) of the model and the baseline."""
    error_exprs = (
        f"avg(pow(abs({estimate} - double({actual})), {power}))"
        for estimate in (predicted, baseline)
    )
    result = Predictions(df, *df.selectExpr(f"count({actual})", *error_exprs).first())
    log.info(
        "%s has a mean %s error of %s on %d held-out rows; the baseline's is %s",
        predicted,
        "absolute" if power == 1 else "squared",
        result.model_error,
        result.tested,
        result.baseline_error,
    )
    return result
