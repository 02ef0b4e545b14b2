"""Test that merges shuffle only corrected trips and store each long taxi ID once per file."""

from tests.support import collect_sorted_rows, trip, write_inputs
from tests.volume import (
    ALL_TRIPS_BYTES,
    TRIPS,
    make_long_id,
    measure_shuffle_bytes,
    make_wide_trips,
)
from tripmart.plans.corrections import fact_merge_corrections_query
from tripmart.schemas import FACT_TRIPS
from tripmart.sources.inputs import read_trips
from tripmart.sources.stored_table import StoredTable


def test_merge_does_not_shuffle_unmatched_target_rows(spark, tmp_path):
    loads = [
        trip(trip_id, load_no=1) for trip_id in ("t0", "t300", "t600", "t900", "new")
    ]
    data_dir = write_inputs(tmp_path, trips=make_wide_trips(trip), trip_loads=loads)
    results = []

    def run_merge() -> None:
        results.append(fact_merge_corrections_query(spark, data_dir))

    assert measure_shuffle_bytes(spark, run_merge) < 0.1 * ALL_TRIPS_BYTES
    action_counts = dict(
        collect_sorted_rows(results[0].groupBy("merge_action").count())
    )
    assert action_counts == {"inserted": 1, "updated": 4, "unchanged": TRIPS - 4}


def test_high_cardinality_taxi_ids_are_not_stored_per_row(spark, tmp_path, folder_of):
    taxi_ids = [make_long_id(i) for i in range(400)]
    data_dir = folder_of(
        *(trip(str(n), taxi_id=taxi_ids[n // 2 % 400]) for n in range(8000))
    )

    StoredTable(spark, str(tmp_path), FACT_TRIPS).append(read_trips(spark, data_dir))

    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < sum(map(len, taxi_ids))
