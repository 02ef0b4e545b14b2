"""Compare in-memory and join-based graph queries against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import median_low

import numpy as np
import pytest

from tests.support import LARGE_SCALE_CONF, collect_sorted_rows, run_sql, staged, trip
from tripmart import catalog
from tripmart.analytics.network import (
    detect_dispatch_districts,
    zone_dispatch_districts_query,
    zone_flow_rank_query,
    zone_travel_times_query,
)
from tripmart.operators.graphs.components import connected_components
from tripmart.operators.graphs.pagerank import pagerank
from tripmart.operators.materialize import from_records
from tripmart.schemas import LONG, ROUTE_COLUMNS, build_schema
from tripmart.session import override_conf


def read_trip_edges(data_dir: str) -> list[tuple]:
    trips = run_sql(catalog.resolve_definition("clean_trips"), data_dir).select(
        [*ROUTE_COLUMNS, "trip_seconds"]
    )
    edges = (tuple(row.values()) for row in trips.to_pylist())
    return [edge for edge in edges if None not in edge[:2]]


def create_edges_df(spark, edges):
    columns = ("source", "target", "weight")
    records = [dict(zip(columns, edge)) for edge in edges]
    return from_records(spark, records, build_schema(dict.fromkeys(columns, LONG)))


def solve_pagerank(edge_weights: dict[tuple, int], damping: float) -> dict[int, float]:
    nodes = sorted({node for pair in edge_weights for node in pair})
    adjacency = np.array(
        [[edge_weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = damping * adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - transition.T, teleport))
    )


def test_flow_rank_matches_exact_pagerank(spark, awkward):
    edges = read_trip_edges(awkward)
    areas, departures, ranks = zip(
        *collect_sorted_rows(zone_flow_rank_query(spark, awkward))
    )

    expected = solve_pagerank(Counter(edge[:2] for edge in edges), 0.85)
    assert dict(zip(areas, ranks)) == pytest.approx(expected, abs=1e-11)
    assert Counter(dict(zip(areas, departures))) == Counter(edge[0] for edge in edges)


def test_pagerank_handles_self_loops_and_dangling_nodes(spark, either_route):
    edge_weights = {(1, 1): 5, (1, 2): 1, (2, 3): 2, (2, 1): 1, (4, 3): 1}
    edges = create_edges_df(
        spark, [(*pair, weight) for pair, weight in edge_weights.items()]
    )
    ranks = dict(
        collect_sorted_rows(
            pagerank(edges, damping=0.5, tolerance=1e-3), "node", "share"
        )
    )
    assert ranks == pytest.approx(solve_pagerank(edge_weights, 0.5), abs=1e-3)


def test_travel_times_match_brute_force_shortest_paths(spark, awkward, either_route):
    durations = defaultdict(list)
    for a, b, seconds in read_trip_edges(awkward):
        if a != b and (seconds or 0) >= 60:
            durations[a, b].append(seconds)
    direct_times = {pair: median_low(seconds) for pair, seconds in durations.items()}
    shortest = {pair: (seconds, 1) for pair, seconds in direct_times.items()}
    for _ in direct_times:
        for ((a, b), (seconds, hops)), (c, d) in product(
            list(shortest.items()), direct_times
        ):
            if b == c and a != d:
                candidate = (seconds + direct_times[c, d], hops + 1)
                shortest[a, d] = min(candidate, shortest.get((a, d), candidate))

    expected = [
        (*pair, direct_times.get(pair), *shortest[pair]) for pair in sorted(shortest)
    ]
    assert collect_sorted_rows(zone_travel_times_query(spark, awkward)) == expected


def modularity(edge_weights: Counter, districts: dict[int, int]) -> float:
    degrees = Counter()
    for pair, weight in edge_weights.items():
        for area in pair:
            degrees[districts[area]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in edge_weights.items()
        if districts[a] == districts[b]
    )
    return internal_weight / edge_weights.total() - sum(
        (n / degrees.total()) ** 2 for n in degrees.values()
    )


def test_district_modularity_is_at_least_greedy_baseline(spark, awkward):
    edge_weights = Counter((a, b) for a, b, _ in read_trip_edges(awkward) if a != b)
    greedy = {area: area for pair in edge_weights for area in pair}
    while True:
        candidates = (
            {
                area: target if label == source else label
                for area, label in greedy.items()
            }
            for target, source in combinations(set(greedy.values()), 2)
        )
        best = max(
            [greedy, *candidates],
            key=lambda candidate: modularity(edge_weights, candidate),
        )
        if best is greedy:
            break
        greedy = best

    rows = zone_dispatch_districts_query(spark, awkward).collect()
    districts = {row.community_area: row.district for row in rows}
    assert districts.keys() == greedy.keys()
    assert (
        modularity(edge_weights, districts) >= modularity(edge_weights, greedy) - 1e-12
    )
    for row in rows:
        assert row.modularity == pytest.approx(modularity(edge_weights, districts))
        assert row.district == min(
            area for area in districts if districts[area] == row.district
        )
        assert row.trip_ends == sum(
            n for pair, n in edge_weights.items() if row.community_area in pair
        )


def test_two_cliques_joined_by_bridge_form_two_districts(spark, either_route):
    edge_weights = Counter(
        [(1, 2), (2, 3), (3, 1), (7, 8), (8, 9), (9, 7)] * 3 + [(3, 7)]
    )
    ignored = [trip(pickup=1, dropoff=1), trip(pickup=None), trip(pickup=5, fare=-1)]
    trips = staged(
        spark,
        *(trip(pickup=a, dropoff=b) for a, b in edge_weights.elements()),
        *ignored
    )

    rows = detect_dispatch_districts(trips).collect()

    districts = {row.community_area: row.district for row in rows}
    assert districts == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7}
    assert rows[0].modularity == pytest.approx(modularity(edge_weights, districts))


def test_in_memory_and_distributed_districts_match(spark):
    rng = random.Random(5)
    pairs = [rng.sample(range(1, 11), 2) for _ in range(40)]
    trips = staged(spark, *(trip(pickup=a, dropoff=b) for a, b in pairs))

    in_memory = collect_sorted_rows(detect_dispatch_districts(trips))

    assert 1 < len({district for _, _, district, _ in in_memory}) < 6
    with override_conf(spark, LARGE_SCALE_CONF):
        assert collect_sorted_rows(detect_dispatch_districts(trips)) == in_memory


def test_connected_components_handles_chain_and_star_graphs(spark, either_route):
    chain = random.Random(1).sample(range(10, 22), 12)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(40, 46)), (60, 60)]

    roots = dict(
        collect_sorted_rows(
            connected_components(create_edges_df(spark, edges).drop("weight"))
        )
    )

    assert roots == {
        **dict.fromkeys(range(11, 22), 10),
        **dict.fromkeys([*range(41, 46), 50], 40),
    }
