"""Shuffling keys and numeric taxi IDs instead of full trip rows must load the same data."""

from tests.support import collect_sorted_rows
from tripmart.limits import LARGE_DATA_BYTES
from tripmart.plans.loads import fact_trips_query
from tripmart.session import override_conf


def test_large_scale_path_inserts_same_trips(spark, awkward):
    expected = collect_sorted_rows(fact_trips_query(spark, awkward))
    with override_conf(spark, {LARGE_DATA_BYTES.setting: 0}):
        assert collect_sorted_rows(fact_trips_query(spark, awkward)) == expected
