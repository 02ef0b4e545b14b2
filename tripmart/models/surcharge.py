"""Predict which trips include the unlisted surcharge.

Surcharge policy varies by company and payment type, and can change over time. The model is
therefore a recency-weighted rate per company and payment type, smoothed toward the payment type's
overall rate when a company has few trips.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.dates import week_start
from tripmart.functions.measures import total
from tripmart.functions.sql import (
    explode_records,
    literal,
    alias_exprs,
    safe_divide,
    record,
)
from tripmart.functions.trips import UNLISTED_CHARGE
from tripmart.models.evaluation import (
    HOLDOUT_START,
    Predictions,
    evaluate_predictions,
    starts_before,
)
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import MaterializedFrame, measure
from tripmart.session import run_concurrently
from tripmart.settings import SURCHARGE
from tripmart.sources.inputs import read_trips

log = logging.getLogger(__name__)

HALF_LIFE_DAYS = 10

# Smoothing pseudo-count: the weight of the prior rate, measured in undecayed trips.
PRIOR_WEIGHT = 1

SEGMENT_EXPRS = {
    "payment": "lower(trim(payment_type))",
    "firm": "lower(translate(company, ' .,-', ''))",
}

CANDIDATE_FIELDS = {
    "payment_type": SEGMENT_EXPRS["payment"],
    "company": SEGMENT_EXPRS["firm"],
    "week": week_start("trip_date"),
    "hour": "trip_hour",
    "pickup_area": "pickup_community_area",
    "dropoff_area": "dropoff_community_area",
    "distance": "int(log2(1 + trip_miles))",
    "duration": "int(log2(trip_seconds))",
}


def with_surcharge_label(trips: DataFrame) -> DataFrame:
    """Add the boolean ``surcharged`` label, dropping trips whose total cannot be checked."""
    labelled = trips.selectExpr("*", f"{UNLISTED_CHARGE} = {SURCHARGE} AS surcharged")
    return labelled.filter("surcharged IS NOT NULL")


@dataclass(frozen=True)
class SurchargeModel:
    overall_rate: float
    by_payment: MaterializedFrame
    by_firm: MaterializedFrame

    @classmethod
    def fit(cls, labelled: DataFrame, as_of: datetime) -> SurchargeModel:
        decay_weight = (
            f"pow(0.5, datediff({literal(as_of.date())}, trip_date) / {HALF_LIFE_DAYS})"
        )
        segments = measure(
            labelled.groupBy(*alias_exprs(**SEGMENT_EXPRS)).agg(
                *alias_exprs(
                    trips="count(*)",
                    hits="count_if(surcharged)",
                    weight=f"sum({decay_weight})",
                    hit_weight=f"sum(if(surcharged, {decay_weight}, 0))",
                )
            ),
            rate=f"coalesce({safe_divide(total('hits'), total('trips'))}, 0.5)",
        )
        overall_rate = segments.figures["rate"]
        smoothed_rate = _smoothed_rate_sql(
            "sum(hit_weight)", "sum(weight)", literal(overall_rate)
        )
        by_payment = measure(
            segments.rows.groupBy("payment").agg(
                *alias_exprs(payment_rate=smoothed_rate)
            )
        )
        by_firm = join_lookup(segments.rows, by_payment, ["payment"]).select(
            *SEGMENT_EXPRS,
            *alias_exprs(
                firm_rate=_smoothed_rate_sql("hit_weight", "weight", "payment_rate")
            ),
        )
        return cls(overall_rate, by_payment, measure(by_firm))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``surcharge_probability``, using the most specific rate available for each trip."""
        with_rates = join_lookup(
            trips.select("*", *alias_exprs(**SEGMENT_EXPRS)),
            self.by_payment,
            ["payment"],
            "left",
        )
        rate = f"coalesce(firm_rate, payment_rate, {literal(self.overall_rate)})"
        return join_lookup(
            with_rates, self.by_firm, list(SEGMENT_EXPRS), "left"
        ).selectExpr(*trips.columns, f"{rate} AS surcharge_probability")


def _smoothed_rate_sql(positive_weight: str, total_weight: str, prior_rate: str) -> str:
    return f"({positive_weight} + {PRIOR_WEIGHT} * {prior_rate}) / ({total_weight} + {PRIOR_WEIGHT})"


def compute_surcharge_factors(labelled: DataFrame) -> DataFrame:
    """Compute the fraction of surcharge variance explained by each field individually.

    The fraction is adjusted for degrees of freedom, so high-cardinality fields are not favoured.
    """
    field_records = (
        record(field_name=literal(name), value=f"xxhash64({expr})")
        for name, expr in CANDIDATE_FIELDS.items()
    )
    within_variance = safe_divide(
        "sum(hits - hits / trips * hits)", "sum(trips) - count(*)"
    )
    total_variance = safe_divide(
        "sum(hits) - sum(hits) / sum(trips) * sum(hits)", "sum(trips) - 1"
    )
    return (
        labelled.select("surcharged", explode_records(field_records))
        .groupBy("field_name", "value")
        .agg(*alias_exprs(trips="count(*)", hits="count_if(surcharged)"))
        .groupBy("field_name")
        .agg(
            *alias_exprs(
                value_count="count(*)",
                variance_explained=f"1 - {safe_divide(within_variance, total_variance)}",
            )
        )
    )


def predict_surcharges(
    trips: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> Predictions:
    """Train on pre-holdout trips, log the variance explained per field, and score the holdout."""
    labelled = with_surcharge_label(trips)
    training = labelled.filter(starts_before(holdout_start))
    model, factors = run_concurrently(
        trips.sparkSession,
        [
            lambda: SurchargeModel.fit(training, holdout_start),
            compute_surcharge_factors(training).collect,
        ],
    )
    variance_explained = {
        row.field_name: round(row.variance_explained or 0, 3) for row in factors
    }
    log.info(
        "variance explained by field: %s",
        sorted(variance_explained.items(), key=lambda item: -item[1]),
    )

    scored = model.predict(labelled.filter(f"NOT {starts_before(holdout_start)}"))
    scored = scored.select("trip_id", "surcharged", "surcharge_probability")
    return evaluate_predictions(
        scored, "surcharged", "surcharge_probability", literal(model.overall_rate)
    )


def surcharge_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's probability of including the unlisted 0.50 surcharge."""
    return predict_surcharges(read_trips(spark, data_dir)).rows


def surcharge_factors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance in the unlisted 0.50 surcharge explained by each trip field."""
    return compute_surcharge_factors(with_surcharge_label(read_trips(spark, data_dir)))
