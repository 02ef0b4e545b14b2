import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import assert_matches_sql, documents, random_words, table
from tests.support import collect_sorted_rows
from tripmart.llm.dedup.components import find_connected_components
from tripmart.llm.dedup.jaccard import (
    JACCARD_GROUPS_SQL,
    jaccard_join_query,
    cluster_near_duplicates,
)
from tripmart.llm.dedup.prefix_tree import PrefixTree


def groups_by_brute_force(sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("threshold", ["1/3", "3/5", "4/5", "1"])
def test_prefix_tree_clusters_match_brute_force(threshold):
    for seed in range(60):
        rng = random.Random(seed)
        sets = [
            set(rng.sample(range(12), rng.randint(1, 9)))
            for _ in range(rng.randint(2, 40))
        ]
        tree = PrefixTree(12, Fraction(threshold))
        for label, items in enumerate(sets):
            tree.link(np.array(sorted(items)), len(items), label)
            tree.insert(np.array(sorted(items)), len(items), label)
        actual = [tree.classes.find(label) for label in range(len(sets))]
        assert actual == groups_by_brute_force(sets, Fraction(threshold))


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(spark, jaccard_join_query, JACCARD_GROUPS_SQL, sample)


def test_finds_all_similar_pairs_among_many_near_duplicates(spark, any_route):
    rng = random.Random(1)
    texts = [random_words(1, 50), random_words(2, 25)]
    for i in range(110):
        words = list(rng.choice(texts))
        for edit in range(rng.choice([0, 1, 1, 2, 3])):
            offset = rng.randrange(len(words))
            words[offset : offset + rng.randint(0, 2)] = [
                f"new{i}.{edit}"
            ] * rng.randint(0, 1)
        texts.append(words)
    rng.shuffle(texts)
    shingle_sets = [set(zip(words, words[1:], words[2:])) for words in texts]
    expected = groups_by_brute_force(shingle_sets, Fraction(4, 5))
    degrees = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets) - 1
        for a in shingle_sets
    ]

    docs = documents(spark, enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        docs, width=3, threshold=0.8, count_links=True
    )

    assert 10 < len(set(expected)) < 80
    assert collect_sorted_rows(clusters_df) == [
        *zip(range(len(shingle_sets)), map(len, shingle_sets), expected, degrees)
    ]


def test_edge_case_rows(spark):
    words = random_words(3, 12)
    long_doc_words = random_words(4, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two\r\nWORDS"),
        (6, "two"),
    ]
    rows += [(7, " ".join(words)), (-8, " ".join(words[:11])), (9, " ".join(words[2:]))]
    rows += [
        (10, " ".join(long_doc_words)),
        (11, " ".join(long_doc_words[50:])),
        (None, "two words"),
    ]
    rows += [
        (12, "É É É É"),
        (12, "É É É É"),
        (13, "é é é"),
        (14, "two\N{NO-BREAK SPACE}words"),
    ]

    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), 3, 0.9)
    ) == [
        (None, 1, None),
        (-8, 9, -8),
        *((n, 0, n) for n in (1, 2, 3)),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 10, -8),
        (9, 8, 9),
        (10, 199_998, 10),
        (11, 199_948, 10),
        *((n, 1, n) for n in (12, 12, 13, 14)),
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_converge_on_long_chains(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(51, 50)]
    components_df = find_connected_components(
        table(spark, "node long, root long", edges).select("node", "root")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
