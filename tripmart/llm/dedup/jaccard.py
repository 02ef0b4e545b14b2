"""Near-duplicate clustering by an exact Jaccard self-join of word shingle sets, using prefix trees.

1. Shingles are ordered globally, rarest first, and identical sets are deduplicated.
2. Prefix filtering: the first shingle shared by two similar sets is in the prefix of both.
   Candidate sets are grouped by *anchor*, the smallest id that has the shingle early enough. Near
   duplicates share many shingles but few anchors, so each text is shuffled only a few times.
3. Each anchor's sets are indexed in a prefix tree and probed against it. This emits one edge per
   set merged into a component, rather than all pairs in the component.
4. An anchor group too large for one tree is split into overlapping blocks, which connects most of
   it in linear time. Sets outside its largest component then probe every block, so no edge is
   missed.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.limits import ConfigurableLimit
from tripmart.llm.corpus import read_table, select_texts
from tripmart.llm.dedup.components import find_connected_components
from tripmart.llm.dedup.prefix_tree import PrefixTree
from tripmart.llm.dedup.shingles import ShingleOrder, build_shingle_sets
from tripmart.llm.tasks import map_groups, map_slices, ensure_min_partitions
from tripmart.llm.words import lengths_to_offsets
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import join_lookup, join_sparse_lookup, shuffle_join
from tripmart.operators.materialize import materialize, measure

# Target number of sets per prefix tree. A large set counts once per ``_SHINGLES_PER_SET`` shingles.
SETS_PER_TREE = ConfigurableLimit("spark.tripmart.llm.treeSets", 256)
_SHINGLES_PER_SET = 4096

_TreeFunction = Callable[[PrefixTree, list[dict]], Iterable[tuple[int, int]]]

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected
    component) for every row. The threshold is inclusive. A text shorter than ``width`` words is a
    single shingle, and a text with no words matches nothing. Identical rows get the same result. A
    row with a null id matches nothing and has no component. Edges connect ids, so different texts
    with the same id can merge their components.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches directly.
    Unlike clustering, this requires comparing every pair of near duplicates.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("the width must be positive and the threshold in (0, 1]")
    texts = ensure_min_partitions(select_texts(docs))
    exact_threshold = Fraction(threshold).limit_denominator()
    join = _SimilarityJoin(
        select_texts(docs), ShingleOrder.learn(texts, width), exact_threshold
    )
    sets = materialize(join.describe(texts))
    eligible_sets = sets.filter("size > 0 AND doc_id IS NOT NULL")
    members = join.gather(deduplicate(eligible_sets, ["digest"], ["doc_id"]))

    representatives = eligible_sets.groupBy("digest").agg(
        *alias_exprs(node="min(doc_id)", copies="count(*)")
    )
    clustered = shuffle_join(representatives, join.roots(members), ["node"], "left")
    component_expr = "nvl2(doc_id, coalesce(root, node, doc_id), NULL)"
    output_exprs = {"n_shingles": "size", "component_id": component_expr}
    if count_links:
        clustered = shuffle_join(
            clustered, join.partners(members, representatives), ["node"], "left"
        )
        output_exprs["n_links"] = (
            "nvl2(doc_id, nvl(copies - 1, 0) + nvl(partners, 0), 0)"
        )
    matched = clustered.filter(
        f"copies > 1 OR {'partners' if count_links else 'root'} IS NOT NULL"
    )
    joined = join_lookup(
        sets.select("doc_id", "size", "digest"), matched, ["digest"], "left"
    )
    return joined.select("doc_id", *alias_exprs(**output_exprs))


def jaccard_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 90% similarity of three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    texts: DataFrame
    order: ShingleOrder
    threshold: Fraction

    def describe(self, texts: DataFrame) -> DataFrame:
        """Compute each set's size, digest and the prefix that any similar set must overlap."""
        order, threshold = self.order, self.threshold

        def summarize_sets(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in slices:
                sets = build_shingle_sets(batch["text"], order.width)
                prefixes = [
                    keys[
                        order.rarest_first(keys)[
                            : math.floor(len(keys) * (1 - threshold)) + 1
                        ]
                    ]
                    for keys in sets
                ]
                yield [
                    batch["doc_id"],
                    [len(keys) for keys in sets],
                    [xxhash.xxh3_128_digest(keys) for keys in sets],
                    [prefix.view(np.int64) for prefix in prefixes],
                    [
                        np.count_nonzero(order.commonness(prefix) == 0)
                        for prefix in prefixes
                    ],
                ]

        schema = "doc_id long, size long, digest binary, prefix array<long>, n_rare int"
        return map_slices(texts, summarize_sets, schema)

    def gather(self, sets: DataFrame) -> DataFrame:
        """Group candidate sets by anchor, returning ``anchor``, ``doc_id`` and ``weight``.

        A shingle's ``reach`` is the size of the largest set that could still match if this were
        the first shared shingle. The smaller set of a similar pair always has ``reach >= size``
        for that shingle, so only such sets are eligible as anchors.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = sets.selectExpr(
            "doc_id", "size", "n_rare", "posexplode(prefix) AS (place, shingle)"
        ).select(
            "*",
            *alias_exprs(
                reach=f"(size - place) * {numerator + denominator} DIV {numerator} - size"
            ),
        )
        rare = postings.filter("place < n_rare").drop("place", "n_rare")
        common = postings.filter("place >= n_rare").drop("place", "n_rare")

        anchor_aggs = {
            "anchor": "min(if(reach >= size, doc_id, NULL))",
            "least_size": "min(if(reach >= size, size, NULL))",
            "most_reach": "max(if(reach >= size, reach, NULL))",
        }
        # Rare shingles have few rows, so use a window (one shuffle). Pre-aggregate common ones.
        window_exprs = {
            name: f"{expr} OVER (PARTITION BY shingle, band)"
            for name, expr in anchor_aggs.items()
        }
        candidates = join_lookup(
            common,
            common.groupBy("shingle").agg(*alias_exprs(**anchor_aggs)),
            ["shingle"],
        )
        candidates = candidates.unionByName(
            _assign_size_bands(rare).select(*rare.columns, *alias_exprs(**window_exprs))
        )
        members = (
            candidates.filter(
                "doc_id != anchor AND least_size <= reach AND size <= most_reach"
            )
            .selectExpr("anchor", "explode(array(anchor, doc_id)) AS doc_id")
            .distinct()
        )
        weights = sets.select(
            "doc_id", *alias_exprs(weight=f"size DIV {_SHINGLES_PER_SET} + 1")
        )
        return materialize(shuffle_join(members, weights, ["doc_id"], "inner"))

    def roots(self, members: DataFrame) -> DataFrame:
        """Return the smallest id in the connected component of each matched set."""
        large_groups = measure(
            self._block_counts(members, "blocks").filter("blocks > 1")
        )
        with_block_counts = join_lookup(members, large_groups, ["anchor"], "left")
        # Assign each member of a large group to two blocks so that components merge across blocks.
        block_exprs = ", ".join(
            f"nvl(pmod(xxhash64(doc_id, {salt}), 2 * blocks), 0)" for salt in (1, 2)
        )
        assignments = with_block_counts.selectExpr(
            "*", f"explode(array_distinct(array({block_exprs}))) AS block"
        )
        assignments = assignments.select(
            "*", *alias_exprs(label="doc_id", visit="0L", probes="true", stays="true")
        )
        roots = find_connected_components(self._links(assignments))
        if not large_groups.count:
            return roots
        missed_edges = measure(
            self._links(
                self._stray_seats(with_block_counts.filter("blocks > 1"), roots)
            )
        )
        return (
            find_connected_components(roots.union(missed_edges.rows))
            if missed_edges.count
            else roots
        )

    def partners(self, members: DataFrame, representatives: DataFrame) -> DataFrame:
        """Count, for each set (``node``), the rows with a similar but not identical set."""
        anchors = members.groupBy("doc_id").agg(
            *alias_exprs(anchors="collect_set(anchor)")
        )
        copy_counts = representatives.groupBy(*alias_exprs(doc_id="node")).agg(
            *alias_exprs(copies="sum(copies)")
        )
        enriched = join_lookup(
            members, self._block_counts(members, "blocks"), ["anchor"]
        )
        for lookup_df in (anchors, copy_counts):
            enriched = shuffle_join(enriched, lookup_df, ["doc_id"], "inner")
        enriched = materialize(enriched.selectExpr("*", "doc_id AS label"))
        assignments = self._visits(enriched, enriched)
        schema = "node long, partners long"
        counts = self._in_trees(
            assignments, _count_neighbors, schema, "anchors", "copies"
        )
        return counts.groupBy("node").agg(*alias_exprs(partners="sum(partners)"))

    def _stray_seats(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Assign members outside an anchor group's largest component to probe all its blocks."""
        labelled = materialize(
            shuffle_join(
                members, roots.toDF("doc_id", "root"), ["doc_id"], "left"
            ).selectExpr(
                "anchor",
                "doc_id",
                "weight",
                "blocks",
                "coalesce(root, doc_id) AS label",
            )
        )
        component_sizes = labelled.groupBy("anchor", "label").count()
        largest = component_sizes.groupBy("anchor").agg(
            *alias_exprs(largest="max(struct(count, label)).label")
        )
        probe_df = (
            join_lookup(labelled, largest, ["anchor"])
            .filter("label != largest")
            .drop("largest")
        )
        return self._visits(probe_df, labelled)

    def _visits(self, probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
        """Return tree assignments pairing each probe block with every build block of its anchor."""
        probe_counts = measure(self._block_counts(probe_df, "visits"))
        hash_to = "pmod(xxhash64(doc_id), {})".format
        replicate_to = "explode(sequence(0, {} - 1))".format
        probe_exprs = alias_exprs(
            block=replicate_to("blocks"),
            visit=hash_to("visits"),
            probes="true",
            stays="false",
        )
        build_exprs = alias_exprs(
            block=hash_to("blocks"),
            visit=replicate_to("visits"),
            probes="false",
            stays="true",
        )
        probe_assignments = join_lookup(probe_df, probe_counts, ["anchor"]).select(
            "*", *probe_exprs
        )
        return probe_assignments.unionByName(
            join_lookup(build_df, probe_counts, ["anchor"]).select("*", *build_exprs)
        )

    def _block_counts(self, members: DataFrame, output_col: str) -> DataFrame:
        capacity = SETS_PER_TREE.of(members.sparkSession)
        return members.groupBy("anchor").agg(
            *alias_exprs(**{output_col: f"ceil(sum(weight) / {capacity})"})
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        return self._in_trees(assignments, _find_edges, "node long, root long")

    def _in_trees(
        self, assignments: DataFrame, func: _TreeFunction, schema: str, *extra_cols: str
    ) -> DataFrame:
        """Shuffle each text to its assigned trees and apply ``func`` to each tree and its sets.

        A set probes the tree (``probes``), is inserted into it (``stays``), or both.
        """
        order, threshold = self.order, self.threshold
        fields = ", ".join(
            ["anchor", "block", "visit", "label", "probes", "stays", *extra_cols]
        )
        by_document = assignments.groupBy("doc_id").agg(
            *alias_exprs(seats=f"collect_set(struct({fields}))")
        )
        assigned_texts = join_sparse_lookup(self.texts, by_document, ["doc_id"])
        return map_groups(
            assigned_texts.selectExpr("inline(seats)", "text"),
            ["anchor", "block", "visit"],
            ["probes", "label"],
            lambda members: func(*_prepare_tree_paths(list(members), order, threshold)),
            schema,
        )


def _assign_size_bands(postings: DataFrame) -> DataFrame:
    """Sort a shingle's sets by size and start a ``band`` where size exceeds every earlier reach."""
    window_spec = "PARTITION BY shingle ORDER BY size, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        postings.select(
            "*", *alias_exprs(holders="count(*) OVER (PARTITION BY shingle)")
        )
        .filter("holders > 1")
        .select(
            "*",
            *alias_exprs(
                beyond_reach=f"max(reach) OVER ({window_spec} 1 PRECEDING) < size"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                band=f"count_if(beyond_reach) OVER ({window_spec} CURRENT ROW)"
            ),
        )
    )


def _prepare_tree_paths(
    members: list[dict], order: ShingleOrder, threshold: Fraction
) -> tuple[PrefixTree, list[dict]]:
    """Add ``path`` and ``size`` to each member in place, and return an empty tree and the members."""
    sets = build_shingle_sets(
        pa.array([member["text"] for member in members]), order.width
    )
    keys, key_indices, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Order paths from common to rare to maximize the prefix shared by near duplicates.
    ranks = np.empty(len(keys), np.int64)
    ranks[order.rarest_first(keys)[::-1]] = np.arange(len(keys))
    for member, indices in zip(
        members, np.split(key_indices, lengths_to_offsets(list(map(len, sets)))[1:-1])
    ):
        member.update(
            path=np.sort(ranks[indices[doc_freqs[indices] > 1]]), size=len(indices)
        )
    return PrefixTree(len(keys), threshold), members


def _find_edges(tree: PrefixTree, members: list[dict]) -> list[tuple[int, int]]:
    for member in members:
        if member["probes"]:
            tree.link(member["path"], member["size"], member["label"])
        if member["stays"]:
            tree.insert(member["path"], member["size"], member["label"])
    return tree.classes.links()


def _count_neighbors(
    tree: PrefixTree, members: list[dict]
) -> Iterator[tuple[int, int]]:
    """Yield each probe set's neighbor count, counting a pair only at its smallest shared anchor."""
    for index, member in enumerate(members):
        if member["stays"]:
            tree.insert(member["path"], member["size"], index)
            continue
        smaller_anchors = {
            anchor for anchor in member["anchors"] if anchor < member["anchor"]
        }
        neighbors = (members[i] for i in tree.similar(member["path"], member["size"]))
        yield member["label"], sum(
            neighbor["copies"]
            for neighbor in neighbors
            if neighbor["label"] != member["label"]
            and smaller_anchors.isdisjoint(neighbor["anchors"])
        )
