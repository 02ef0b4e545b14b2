import pytest

from tests.support import assert_same_table, collect_sorted_rows, staged, trip
from tripmart.plans.star_schema import (
    DIMENSIONS,
    IntegrityError,
    StarSchema,
    star_schema_build_query,
)
from tripmart.sources.inputs import read_trips

VALUES = [
    "trip_id",
    *(field for d in DIMENSIONS for field in d.roles.values()),
    "trip_total",
]


def assert_surrogate_keys_match_values(resolved_df, trips_df) -> None:
    result = resolved_df.toArrow()
    assert_same_table(result.select(VALUES), trips_df.select(VALUES).toArrow())
    for dimension in DIMENSIONS:
        roles = dimension.roles.items()
        pairs = {
            (row[key], row[field]) for row in result.to_pylist() for key, field in roles
        }
        keys, values = map(set, zip(*pairs))
        assert None not in keys
        assert len(keys) == len(values) == len(pairs)


def test_surrogate_keys_resolve_to_source_values(spark, awkward):
    resolved_df = star_schema_build_query(spark, awkward)
    assert_surrogate_keys_match_values(resolved_df, read_trips(spark, awkward))


def test_surrogate_keys_are_unique_and_deterministic_under_hash_collisions(
    spark, tmp_path
):
    trips = [trip(f"t{n}", taxi_id=f"cab{n}" if n else None) for n in range(12)]
    star_schema = StarSchema(spark, str(tmp_path), hash_bits=3)
    taxi_dim = star_schema.dimensions["taxi"]

    star_schema.build(staged(spark, *trips))
    assert_surrogate_keys_match_values(star_schema.resolved(), staged(spark, *trips))
    initial_keys = collect_sorted_rows(taxi_dim.read())
    star_schema.build(staged(spark, *reversed(trips)))
    assert collect_sorted_rows(taxi_dim.read()) == initial_keys

    taxi_dim.replace(taxi_dim.read().filter("value != 'cab1' OR value IS NULL"))
    with pytest.raises(IntegrityError, match="0 members in dimension taxi"):
        star_schema.verify()
