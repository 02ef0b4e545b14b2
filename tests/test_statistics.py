"""Test iterative and approximate statistics against exact reference results."""

import random
from collections import Counter
from fractions import Fraction
from statistics import mean, stdev, variance

import pytest

from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    trip,
    write_inputs,
)
from tripmart import catalog
from tripmart.analytics.sketches import (
    approx_active_taxis_query,
    approx_heavy_taxis_query,
)
from tripmart.quality.outliers import (
    PERCENTILES,
    approx_trip_quantiles_query,
    outliers_sigma_clipping_query,
)


def reference_sigma_clip(values: list[int]) -> tuple:
    inliers, iterations = list(map(Fraction, values)), 0
    while len(inliers) > 1:
        sample_mean, sample_variance = mean(inliers), variance(inliers)
        next_inliers = [
            value
            for value in inliers
            if (value - sample_mean) ** 2 <= 9 * sample_variance
        ]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    stddev = stdev(inliers) if len(inliers) > 1 else None
    return (
        len(inliers),
        len(values) - len(inliers),
        iterations,
        float(mean(inliers)),
        stddev,
        int(max(inliers)),
    )


def test_sigma_clipping_matches_reference_implementation(
    spark, folder_of, either_route
):
    rng = random.Random(5)
    durations = {
        None: [rng.randrange(300, 1500) for _ in range(60)]
        + [9_000, 80_000, 2**31 - 1, -(2**31)],
        1: [600],
        2: [600] * 30 + [601],
        # The min and max are exactly three standard deviations from the mean, so neither is clipped.
        3: [0] + [3] * 17 + [6],
    }
    trips = [
        trip(pickup=area, trip_seconds=s) for area in durations for s in durations[area]
    ]
    data_dir = folder_of(*trips, trip(pickup=4, trip_seconds=None))

    rows = collect_sorted_rows(outliers_sigma_clipping_query(spark, data_dir))

    assert rows == [
        pytest.approx((area or -1, *reference_sigma_clip(durations[area])))
        for area in durations
    ]
    assert rows[-1][2] == 0


@pytest.fixture(scope="module")
def many_trips() -> list[dict]:
    """Generate trips with high enough cardinality that sketch results are approximate."""
    rng = random.Random(6)
    return [
        trip(
            str(index),
            taxi_id=rng.choices(
                ["", "busy", "brisk", None, str(index)], [330, 20, 4, 20, 626]
            )[0],
            start=rng.choice(
                ["2026-01-30", "2026-01-31", "2026-02-01", "2026-02-02", None]
            ),
            pickup=index % 2 or None,
            fare=rng.choice([None, -1, 5, 5, 7]),
            trip_miles=rng.lognormvariate(1, 1),
            trip_seconds=None if index % 2 else index,
        )
        for index in range(40_000)
    ]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory, many_trips) -> str:
    return write_inputs(tmp_path_factory.mktemp("large"), trips=many_trips)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, large_dir):
    measurements_pdf = run_sql(
        catalog.resolve_definition("measurements"), large_dir
    ).to_pandas()
    groups = measurements_pdf.groupby(["pickup_community_area", "measure"]).value
    rows = collect_sorted_rows(approx_trip_quantiles_query(spark, large_dir))

    assert {row[:2]: row[2] for row in rows} == groups.size().to_dict()
    for area, measure, _, *estimates in rows:
        values = groups.get_group((area, measure))
        for percentile, estimate in zip(PERCENTILES, estimates):
            assert (values == estimate).any()
            assert (values < estimate).mean() <= percentile / 100 + 0.001
            assert (values <= estimate).mean() >= percentile / 100 - 0.001


def test_heavy_hitters_are_detected_with_exact_counts(spark, large_dir, many_trips):
    counts = Counter(row["taxi_id"] for row in many_trips if row["taxi_id"] is not None)
    expected = [(taxi_id, counts[taxi_id], counts.total()) for taxi_id in ("", "busy")]
    assert collect_sorted_rows(approx_heavy_taxis_query(spark, large_dir)) == expected


def test_merged_sketch_counts_are_within_tolerance_at_high_cardinality(
    spark, large_dir
):
    def get_counts_by_period(table) -> dict:
        return {
            tuple(row.values())[:-1]: row["active_taxis"] for row in table.to_pylist()
        }

    exact_counts = get_counts_by_period(
        run_sql(catalog.resolve_definition("exact_active_taxis"), large_dir)
    )
    estimates = get_counts_by_period(
        approx_active_taxis_query(spark, large_dir).toArrow()
    )
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_sketch_counts_are_exact_at_low_cardinality(spark, awkward):
    expected = run_sql(catalog.resolve_definition("exact_active_taxis"), awkward)
    assert_same_table(approx_active_taxis_query(spark, awkward).toArrow(), expected)
