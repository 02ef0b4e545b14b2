import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, random_words, table
from tests.support import collect_sorted_rows, sample_dir
from tripmart.llm.filters.bm25 import Bm25Index
from tripmart.llm.filters.decontamination import (
    decontamination_query,
    flag_contaminated,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("threshold", [0.11, 0.37, 0.83])
def test_bm25_search_matches_brute_force(threshold, monkeypatch):
    monkeypatch.setattr("tripmart.llm.filters.bm25._CELLS_AT_ONCE", 500)
    rng = random.Random(1)

    def sample_terms(max_terms: int) -> list[int]:
        return rng.choices(
            range(300), [1 / n for n in range(1, 301)], k=rng.randint(1, max_terms)
        )

    items = [sample_terms(30) for _ in range(150)]
    queries = [set(sample_terms(60)) for _ in range(60)]
    doc_freqs = Counter(term for item in items for term in set(item))
    mean_length = sum(map(len, items)) / len(items)

    def bm25(query: set[int], item: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        return sum(
            math.log((len(items) + 1) / (doc_freqs[term] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(item).items()
            if term in query
        )

    scores = {
        (q, i): bm25(query, item) / bm25(set(item), item)
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
    }
    index = Bm25Index([np.array(item, np.uint64) for item in items])
    terms = [index.look_up(np.array([*query], np.uint64))[1] for query in queries]
    query_ids = np.repeat(np.arange(len(queries)), [*map(len, terms)])

    actual = {
        (q, i): s
        for q, i, s in index.search(query_ids, np.concatenate(terms), threshold)
    }

    assert actual and actual == pytest.approx(
        {k: s for k, s in scores.items() if s >= threshold}
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    data_dir = sample_dir("sf0.01")
    docs, items = (
        pq.read_table(f"{data_dir}/{n}.parquet") for n in ("documents", "benchmark")
    )
    casefolded = {
        item["item_id"]: item["text"].casefold() for item in items.to_pylist()
    }
    expected = [
        (
            doc["doc_id"],
            sorted(
                n for n, text in casefolded.items() if text in doc["text"].casefold()
            ),
        )
        for doc in docs.to_pylist()
    ]
    actual = collect_sorted_rows(
        decontamination_query(spark, data_dir), "doc_id", "item_ids", "contaminated"
    )
    assert actual == sorted(
        (doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected
    )


def test_detects_benchmark_item_at_any_offset(spark):
    item = random_words(1, 12)
    filler = random_words(2, 40)
    texts = [
        " ".join([*filler[:offset], *item, *filler[offset:]]) for offset in range(41)
    ]
    flagged_df = flag_contaminated(
        documents(spark, enumerate(texts)),
        table(spark, ITEMS_SCHEMA, [(7, " ".join(item))]),
    )
    assert collect_sorted_rows(flagged_df) == [
        (offset, True, [7], 1, 1, 1) for offset in range(41)
    ]


def test_scores_question_and_answer_overlap_separately(spark):
    question = random_words(1, 20)
    answer = ["forty", "two"]
    items = [
        (1, " ".join(question) + "?", "Forty-two."),
        (2, " ".join(random_words(2, 9)), None),
    ]
    texts = [
        question + ["the", "answer", "is"] + answer,
        question,
        answer,
        question[:9] + ["changed"] + question[10:] + answer,
        question[:10],
        [word for start in range(18, -1, -3) for word in question[start : start + 3]],
        random_words(2, 9),
    ]
    flagged_df = flag_contaminated(
        documents(spark, enumerate(map(" ".join, texts))),
        table(spark, "item_id long, question string, answer string", items),
    )
    contaminated_df = flagged_df.filter("contaminated")
    assert collect_sorted_rows(
        contaminated_df, "doc_id", "question_overlap", "answer_overlap"
    ) == [
        (0, 1, 1),
        (1, 1, 0),
        (3, 0.95, 1),
        (6, 1, None),
    ]


def test_edge_case_rows(spark, any_route):
    item = [*random_words(1, 20), "straße"]
    other_text = " ".join(random_words(2, 30))
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(item)),
        (None, other_text),
    ]
    items += [(3, None), (4, ""), (5, "too short")]
    obfuscated = "“" + "!\N{NO-BREAK SPACE}".join(item).upper() + "”"
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, obfuscated),
        (4, obfuscated),
        (5, other_text),
    ]
    rows += [(6, " ".join(random_words(3, 400_000) + item)), (None, other_text)]

    flagged_df = flag_contaminated(
        documents(spark, rows), table(spark, ITEMS_SCHEMA, items)
    )

    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated", "item_ids") == [
        *((doc_id, False, []) for doc_id in (None, 1, 2, 3)),
        *[(4, True, [1, 2])] * 2,
        (5, True, []),
        (6, True, [1, 2]),
    ]


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []),
        table(spark, ITEMS_SCHEMA, [(1, " ".join(random_words(1, 9)))]),
    ).isEmpty()
    flagged_df = flag_contaminated(
        documents(spark, [(1, "a text")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(flagged_df) == [(1, False, [], None, None, None)]
