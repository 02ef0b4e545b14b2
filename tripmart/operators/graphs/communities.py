"""Community detection by greedy modularity maximization (Clauset, Newman and Moore, 2004).

Each iteration merges the pair of communities with the largest modularity gain. Graphs with hundreds
of communities merge their top pairs in batches, one pair per hundred communities. The in-memory and
distributed implementations produce bit-identical results at every step.
"""

from collections import Counter
from dataclasses import dataclass
from heapq import nsmallest

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import explode_records, literal, alias_exprs, record
from tripmart.limits import TASK_ROWS
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import from_records, measure, materialize_to_parquet
from tripmart.schemas import DOUBLE, LONG, build_schema

_COMMUNITIES_PER_PAIR = 100
_MAX_PAIRS = 1000

_RESULT_SCHEMA = build_schema(
    {"node": LONG, "degree": LONG, "community": LONG, "modularity": DOUBLE}
)

Pair = tuple[int, int]


def find_communities(edges: DataFrame) -> DataFrame:
    """Detect communities in a ``source, target, weight`` edge list, treated as undirected.

    Returns each ``node`` with its ``degree``, its ``community`` (the lowest member ID) and the
    overall ``modularity``. Ties are broken in favour of the pair with the lowest IDs.
    """
    directions = [record(a="source", b="target"), record(a="target", b="source")]
    symmetric_edges = measure(
        _sum_edge_weights(edges.select(explode_records(directions), "weight")),
        ends="sum(weight)",
    )
    total_degree = float(symmetric_edges.figures["ends"] or 0)
    fits_in_memory = symmetric_edges.count <= TASK_ROWS.of(edges.sparkSession)
    graph = (_InMemory if fits_in_memory else _InTables).of(
        symmetric_edges.rows, total_degree
    )

    num_communities = graph.size()
    while pairs := graph.best_pairs(
        min(num_communities // _COMMUNITIES_PER_PAIR, _MAX_PAIRS) or 1
    ):
        merge_map: dict[int, int] = {}
        for target, source in pairs:
            if target not in merge_map and source not in merge_map:
                merge_map[target] = merge_map[source] = target
        graph.merge(merge_map)
        num_communities -= len(merge_map) // 2
    node_type = edges.schema["source"].dataType.simpleString()
    return graph.result(edges.sparkSession).selectExpr(
        f"CAST(node AS {node_type})",
        "degree",
        f"CAST(community AS {node_type})",
        "modularity",
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(*alias_exprs(weight="sum(weight)"))


@dataclass
class _InMemory:
    """In-memory graph of symmetric community edge weights and each node's degree and community."""

    links: Counter[Pair]
    members: dict[int, tuple[int, int]]
    ends: float

    @classmethod
    def of(cls, edges: DataFrame, total_degree: float) -> "_InMemory":
        graph = cls(
            Counter({(a, b): weight for a, b, weight in edges.collect()}),
            {},
            total_degree,
        )
        graph.members = {
            node: (degree, node) for node, degree in graph._degrees().items()
        }
        return graph

    def size(self) -> int:
        return len(self.members)

    def best_pairs(self, max_pairs: int) -> list[Pair]:
        degrees = self._degrees()
        losses = (
            (float(degrees[a]) * degrees[b] - weight * self.ends, a, b)
            for (a, b), weight in self.links.items()
            if a < b
        )
        return [(a, b) for loss, a, b in nsmallest(max_pairs, losses) if loss < 0]

    def merge(self, merge_map: dict[int, int]) -> None:
        old_edges, self.links = self.links, Counter()
        for (a, b), weight in old_edges.items():
            self.links[merge_map.get(a, a), merge_map.get(b, b)] += weight
        self.members = {
            n: (degree, merge_map.get(c, c)) for n, (degree, c) in self.members.items()
        }

    def result(self, spark: SparkSession) -> DataFrame:
        internal_weight = sum(weight for (a, b), weight in self.links.items() if a == b)
        modularity = _modularity(
            internal_weight, sum(d * d for d in self._degrees().values()), self.ends
        )
        rows = [(node, *member, modularity) for node, member in self.members.items()]
        return from_records(
            spark,
            [dict(zip(_RESULT_SCHEMA.names, row)) for row in rows],
            _RESULT_SCHEMA,
        )

    def _degrees(self) -> Counter[int]:
        degrees = Counter()
        for (a, _), weight in self.links.items():
            degrees[a] += weight
        return degrees


@dataclass
class _InTables:
    """Distributed equivalent of ``_InMemory``, for graphs of any size."""

    links: DataFrame
    members: DataFrame
    ends: float

    @classmethod
    def of(cls, edges: DataFrame, total_degree: float) -> "_InTables":
        degrees = edges.groupBy(*alias_exprs(node="a")).agg(
            *alias_exprs(degree="sum(weight)")
        )
        return cls(
            edges,
            materialize_to_parquet(degrees.selectExpr("*", "node AS community")),
            total_degree,
        )

    def size(self) -> int:
        return self.members.count()

    def best_pairs(self, max_pairs: int) -> list[Pair]:
        degrees = self._degrees()
        pairs = join_lookup(
            self.links.filter("a < b"), degrees.toDF("a", "degree_a"), ["a"]
        )
        pairs = join_lookup(pairs, degrees.toDF("b", "degree_b"), ["b"])
        loss = f"double(degree_a) * degree_b - weight * {literal(self.ends)}"
        candidates = pairs.selectExpr(f"{loss} AS loss", "a", "b").filter("loss < 0")
        return [
            (a, b) for _, a, b in candidates.orderBy("loss", "a", "b").take(max_pairs)
        ]

    def merge(self, merge_map: dict[int, int]) -> None:
        lookup = (
            f"map({', '.join(f'{old}L, {new}L' for old, new in merge_map.items())})"
        )
        relabel = f"coalesce(try_element_at({lookup}, {{0}}), {{0}}) AS {{0}}".format
        self.links = materialize_to_parquet(
            _sum_edge_weights(
                self.links.selectExpr(relabel("a"), relabel("b"), "weight")
            )
        )
        self.members = materialize_to_parquet(
            self.members.selectExpr("node", "degree", relabel("community"))
        )

    def result(self, spark: SparkSession) -> DataFrame:
        (internal_weight,) = self.links.selectExpr("sum(if(a = b, weight, 0))").first()
        (degree_sum_sq,) = (
            self._degrees()
            .selectExpr("sum(CAST(degree AS decimal(18)) * degree)")
            .first()
        )
        modularity = _modularity(internal_weight, int(degree_sum_sq), self.ends)
        return self.members.selectExpr("*", f"{literal(modularity)} AS modularity")

    def _degrees(self) -> DataFrame:
        return self.members.groupBy("community").agg(*alias_exprs(degree="sum(degree)"))


def _modularity(internal_weight: int, degree_sum_sq: int, total_degree: float) -> float:
    return (
        internal_weight / total_degree - degree_sum_sq / total_degree**2
        if total_degree
        else 0.0
    )
