"""Test that models beat their baselines on holdout data and handle edge cases."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    trip,
    write_inputs,
)
from tripmart import catalog
from tripmart.models.anomalies import trip_anomaly_scores_query
from tripmart.models.demand import (
    zone_demand_forecast_query,
    zone_demand_segments_query,
)
from tripmart.models.evaluation import (
    HOLDOUT_START,
    NoTrainingDataError,
    evaluate_predictions,
)
from tripmart.models.fares import fare_imputation_model_query
from tripmart.models.hotspots import pickup_hotspots_query
from tripmart.models.surcharge import predict_surcharges, surcharge_model_query
from tripmart.models.tips import tip_propensity_model_query
from tripmart.schemas import MONEY, TRIP_FIELDS
from tripmart.session import override_conf
from tripmart.sources.inputs import read_trips

NULL_FIELDS = {
    name: None
    for name, kind in TRIP_FIELDS.items()
    if kind != MONEY and name != "trip_id"
}
EDGE_CASE_TRIPS = [
    {**trip("blank", **NULL_FIELDS), "trip_start_timestamp": HOLDOUT_START},
    trip(
        "unseen",
        start=HOLDOUT_START,
        company="New",
        payment_type="Barter",
        trip_miles=-1e300,
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    sample = pq.read_table(f"{sample_dir('sf0.01')}/trips.parquet").to_pylist()
    return write_inputs(
        tmp_path_factory.mktemp("models"), trips=sample + EDGE_CASE_TRIPS
    )


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    return read_trips(spark, data_dir)


@pytest.fixture(scope="module")
def table(trips):
    trips_pdf = trips.selectExpr(
        "*", "trip_total - fare - tips - tolls - extras AS gap"
    ).toPandas()
    money_dtypes = dict.fromkeys(["fare", "tips", "gap"], float)
    return trips_pdf.astype(money_dtypes).assign(
        early=trips_pdf.trip_start_timestamp < HOLDOUT_START
    )


def test_fare_imputation_beats_median_baseline(spark, data_dir, table):
    clean_pdf = table[table.is_outlier == 0]
    is_training = clean_pdf.early & clean_pdf.fare.notna()

    result = (
        fare_imputation_model_query(spark, data_dir).toPandas().astype({"fare": float})
    )

    assert sorted(result.trip_id) == sorted(clean_pdf[~is_training].trip_id)
    assert (
        np.isfinite(result.predicted_fare).all() and (result.predicted_fare >= 0).all()
    )
    baseline_mae = (result.fare - clean_pdf[is_training].fare.median()).abs().mean()
    assert (result.fare - result.predicted_fare).abs().mean() < 0.25 * baseline_mae


def assert_beats_base_rate(result, eligible_pdf, outcome, factor: float) -> None:
    eligible_pdf = eligible_pdf.assign(outcome=outcome).dropna(
        subset="trip_start_timestamp"
    )
    ids, labels, probabilities = map(np.array, zip(*collect_sorted_rows(result)))
    assert dict(zip(ids, labels)) == dict(
        eligible_pdf[~eligible_pdf.early][["trip_id", "outcome"]].values
    )
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    baseline_brier_score = (
        (eligible_pdf[eligible_pdf.early].outcome.mean() - labels) ** 2
    ).mean()
    assert ((probabilities - labels) ** 2).mean() < factor * baseline_brier_score


def test_tip_model_beats_base_rate(spark, data_dir, table):
    eligible_pdf = table[(table.is_outlier == 0) & table.tips.notna()]
    result = tip_propensity_model_query(spark, data_dir)
    assert_beats_base_rate(result, eligible_pdf, eligible_pdf.tips > 0, factor=0.5)


def test_surcharge_model_beats_base_rate_without_target_leakage(
    spark, data_dir, trips, table
):
    eligible_pdf = table.dropna(subset="gap")
    result = surcharge_model_query(spark, data_dir)
    assert_beats_base_rate(result, eligible_pdf, eligible_pdf.gap == 0.5, factor=0.4)

    perturbed_total = (
        f"if(trip_date < '{HOLDOUT_START.date()}', trip_total, trip_total + 0.5)"
    )
    perturbed_df = trips.selectExpr(
        "* EXCEPT (trip_total)", f"{perturbed_total} AS trip_total"
    )
    before, after = (
        dict(collect_sorted_rows(scored_df, "trip_id", "surcharge_probability"))
        for scored_df in (result, predict_surcharges(perturbed_df).rows)
    )
    assert after == pytest.approx(before)


def test_evaluation_excludes_null_labels(spark):
    scored_df = spark.sql("VALUES (1, 2), (5, 2), (NULL, 9) AS scored (actual, guess)")
    result = evaluate_predictions(scored_df, "actual", "guess", baseline="0")
    assert (result.tested, result.model_error, result.baseline_error) == (2, 5, 13)


@pytest.mark.parametrize(
    "query", [fare_imputation_model_query, tip_propensity_model_query]
)
def test_models_raise_without_training_data(spark, folder_of, query):
    with pytest.raises(NoTrainingDataError):
        query(spark, folder_of(*EDGE_CASE_TRIPS))


def test_forecast_covers_every_hour_and_beats_the_weekday_mean(spark, data_dir):
    result = zone_demand_forecast_query(spark, data_dir).toArrow()

    expected = run_sql(catalog.resolve_definition("demand_baseline"), data_dir)
    assert_same_table(result.drop_columns("forecast_trips"), expected)
    actual, baseline, forecast = (column.to_numpy() for column in result.columns[3:])
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_hotspot_weighted_kmeans_converges_with_low_inertia(spark, sample):
    result = pickup_hotspots_query(spark, sample).toPandas()
    points = result[["latitude", "longitude"]].values
    weights = result.pickups.values
    centroids = np.array(
        [
            np.average(points, axis=0, weights=weights * (result.hotspot == n))
            for n in range(1, 13)
        ]
    )

    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sq_distances_to_mean = (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert np.allclose(
        result[["centre_latitude", "centre_longitude"]], centroids[result.hotspot - 1]
    )
    assert (sq_distances.argmin(axis=1) + 1 == result.hotspot).all()
    assert sq_distances.min(axis=1) @ weights < 0.15 * sq_distances_to_mean @ weights


def test_small_input_yields_one_hotspot_per_distinct_point(spark, folder_of):
    latitudes = [41, 41, 42, None, "nan"]
    data_dir = folder_of(
        *(trip(pickup_centroid_latitude=lat) for lat in latitudes), trip(fare=-1)
    )
    actual = collect_sorted_rows(
        pickup_hotspots_query(spark, data_dir), "hotspot", "pickups", "centre_latitude"
    )
    assert actual == [(1, 2, 41.0), (2, 1, 42.0)]


def test_areas_are_segmented_by_demand_pattern_not_volume(
    spark, folder_of, either_route
):
    rng = random.Random(2)
    monday = datetime(2025, 12, 8)
    # Each demand pattern is (pickup weekdays, pickup hour), with the peak weekday listed first.
    patterns = [
        ((0, 0, 1, 2, 3, 4), 6),
        ((4, 4, 4, 3), 6),
        ((5, 5, 5, 6), 21),
        ((6, 6, 6, 5), 21),
    ]
    trips = [
        trip(
            pickup=2 * pattern_index + volume_index,
            start=monday + timedelta(days=day, hours=hour),
        )
        for pattern_index, (days, hour) in enumerate(patterns)
        for volume_index, count in enumerate([900, 2700])
        for day in rng.choices(days, k=count)
    ]
    data_dir = folder_of(*trips, trip(pickup=None), trip(start=None))

    rows = sorted(zone_demand_segments_query(spark, data_dir).collect())

    assert len({row.segment for row in rows}) == 4
    for (days, hour), low_volume, high_volume in zip(
        patterns, rows[::2], rows[1::2], strict=True
    ):
        assert low_volume.segment == high_volume.segment
        assert (high_volume.peak_weekday, high_volume.peak_hour) == (days[0], hour)
        assert (high_volume.weekend_share > 0.5) == (days[0] >= 5)
        assert low_volume.distinctness > 10


@pytest.mark.parametrize(("night_areas", "segments"), [([], 1), ([2, 3, 4], 2)])
def test_sampling_noise_does_not_create_extra_segments(
    spark, folder_of, night_areas, segments
):
    rng = random.Random(3)

    def sample_start_time(area: int) -> datetime:
        hour = 22 if area in night_areas else rng.randrange(24)
        return datetime(2025, 12, 8 + rng.randrange(7), hour)

    trip_counts = {1: 3, 2: 70, 3: 70, 4: 70, **dict.fromkeys(range(5, 25), 400)}
    trips = [
        trip(pickup=area, start=sample_start_time(area))
        for area, n in trip_counts.items()
        for _ in range(n)
    ]

    result = zone_demand_segments_query(spark, folder_of(*trips))

    actual = collect_sorted_rows(result, "pickup_community_area", "segment")
    assert actual == [(area, int(area in night_areas)) for area in trip_counts]
    assert len({segment for _, segment in actual}) == segments


@pytest.mark.parametrize("query", [zone_demand_segments_query, pickup_hotspots_query])
def test_clusters_are_unchanged_with_large_scale_config(spark, query):
    expected = query(spark, sample_dir("sf0.01")).toArrow()
    with override_conf(spark, LARGE_SCALE_CONF):
        assert_same_table(query(spark, sample_dir("sf0.01")).toArrow(), expected)


@pytest.mark.parametrize(
    ("module", "query"),
    [("clustering", pickup_hotspots_query), ("tips", tip_propensity_model_query)],
)
def test_fit_raises_on_non_convergence(spark, sample, monkeypatch, module, query):
    monkeypatch.setattr(f"tripmart.models.{module}.MAX_ITERATIONS", 1)
    monkeypatch.setattr("tripmart.models.clustering.MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        query(spark, sample)


def test_multivariate_outliers_have_highest_anomaly_scores(spark, folder_of):
    rng = random.Random(4)

    def make_trip(trip_id: str, miles: float, **overrides) -> dict:
        defaults = {
            "fare": round(3 + 2.5 * miles * rng.uniform(0.95, 1.05), 2),
            "trip_seconds": 180 * miles * rng.uniform(0.8, 1.2),
        }
        return trip(trip_id, trip_miles=miles, **{**defaults, **overrides})

    inliers = [make_trip(f"usual {n}", rng.uniform(1, 10)) for n in range(300)]
    # Each value is typical for the route; only the combination is anomalous.
    anomalies = [
        make_trip("overcharged", 1.5, fare=25),
        make_trip("crawl", 1.2, trip_seconds=1900, fare=None),
    ]
    rows = trip_anomaly_scores_query(
        spark, folder_of(*inliers, *anomalies, EDGE_CASE_TRIPS[0])
    ).collect()

    ranked = sorted(rows, key=lambda row: -row.anomaly_score)
    assert len(ranked) == 303
    assert {row.trip_id for row in ranked[:2]} == {"overcharged", "crawl"}
    assert not any(row.rule_outlier for row in ranked)
