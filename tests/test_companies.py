import random
from collections import Counter

import pytest

from tests.awkward_data import COMPANIES
from tests.support import collect_sorted_rows, trip
from tripmart.analytics.companies import (
    company_name_clusters_query,
    company_name_variants_query,
)
from tripmart.operators import similarity


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(rng: random.Random, name: str, num_typos: int) -> str:
    for _ in range(num_typos):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "x", "É", "🚕"])
            + name[index + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize(
    "max_bucket", [0, 3, 1_000], ids=["patterns", "both", "comparison"]
)
def test_clusters_match_all_pairs_comparison(spark, folder_of, monkeypatch, max_bucket):
    monkeypatch.setattr(similarity, "MAX_BUCKET", max_bucket)
    rng = random.Random(3)
    # Generate synthetic names of varying lengths, each with a chain of cumulative typos.
    lengths = (3, 6, 12, 25, 130, 160)
    names = list(COMPANIES)
    for name in ("".join(rng.choices("abc ", k=length)) for length in lengths):
        for _ in range(7):
            name = add_typos(rng, name, rng.choice([1, 2, 2, 3, 5]))
            names += [name] * rng.randint(1, 3)
    counts = Counter(name for name in names if name)

    clusters = []
    for name in counts:
        matches = [
            c
            for c in clusters
            if any(edit_distance(name.lower(), other.lower()) <= 2 for other in c)
        ]
        clusters = [c for c in clusters if c not in matches] + [{name}.union(*matches)]
    expected = sorted(
        (
            name,
            counts[name] + 1,
            min(c, key=lambda n: (-counts[n], n)),
            len(c),
            13 * trip_count,
        )
        for c in clusters
        for trip_count in [sum(counts[n] for n in c)]
        for name in c
    )

    outliers = [trip(company=name, fare=-1) for name in counts]
    data_dir = folder_of(*(trip(company=name) for name in [*names, None]), *outliers)
    assert collect_sorted_rows(company_name_clusters_query(spark, data_dir)) == expected


def test_variants_map_to_most_frequent_spelling(spark, folder_of):
    spellings = [
        "Véga Cab",
        "VEGA  CAB.",
        "Véga Cab",
        "VEGA  CAB.",
        "Vegas",
        "",
        "--",
        None,
    ]
    data_dir = folder_of(*(trip(company=name, fare=-1) for name in spellings))
    assert collect_sorted_rows(company_name_variants_query(spark, data_dir)) == [
        ("", "", 1, "", 2),
        ("--", "", 1, "", 2),
        ("VEGA  CAB.", "vega cab", 2, "VEGA  CAB.", 4),
        ("Vegas", "vegas", 1, "Vegas", 1),
        ("Véga Cab", "vega cab", 1, "VEGA  CAB.", 4),
        ("Véga Cab", "vega cab", 1, "VEGA  CAB.", 4),
    ]
