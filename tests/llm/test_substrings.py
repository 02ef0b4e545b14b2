import random

import pytest

from tests.llm.support import assert_matches_sql, documents, random_words
from tests.support import collect_sorted_rows
from tripmart.llm.dedup.substrings import (
    REPEATED_PASSAGES_SQL,
    remove_duplicate_substrings,
    substring_dedup_query,
)
from tripmart.llm.dedup.suffix_automaton import SuffixAutomaton


def deduplicate_by_brute_force(texts: list[list[str]], window: int) -> list[str]:
    seen, deduplicated = set(), []
    for words in texts:
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_offsets = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        deduplicated.append(
            " ".join(
                word
                for offset, word in enumerate(words)
                if offset not in duplicate_offsets
            )
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize("letters", ["a", "ab", "abcd"])
def test_matching_statistics_only_consider_smaller_doc_ids(letters):
    for seed in range(100):
        rng = random.Random(seed)
        texts = ["".join(rng.choices(letters, k=rng.randint(0, 15))) for _ in range(6)]
        automaton = SuffixAutomaton()
        for doc_id, text in enumerate(texts, start=-3):
            automaton.add(text, doc_id)
        for i, text in enumerate(texts):
            prior_text = "|".join(texts[:i])
            expected = [
                max(
                    stop - start
                    for start in range(stop + 1)
                    if text[start:stop] in prior_text
                )
                for stop in range(1, len(text) + 1)
            ]
            assert list(automaton.matching_statistics(text, i - 3)) == expected


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(spark, substring_dedup_query, REPEATED_PASSAGES_SQL, sample)


def test_removes_overlapping_and_frequent_duplicate_substrings(spark, any_route):
    rng = random.Random(1)
    boilerplate = random_words(0, 20)
    texts = [random_words(1, 40)]
    for i in range(2, 90):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        parts = [
            random_words(i, rng.randint(1, 9)),
            source[start : start + rng.randint(5, 25)],
        ]
        parts += [
            boilerplate[rng.randrange(4) :] * (i % 3 == 0),
            rng.choices("ab", k=12),
        ]
        texts.append([word for part in rng.sample(parts, 4) for word in part])

    deduplicated_df = remove_duplicate_substrings(
        documents(spark, enumerate(map("\n ".join, texts))), window=8
    )

    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(deduplicate_by_brute_force(texts, 8))
    )


def test_edge_case_rows(spark):
    passage = " ".join(random_words(1, 50))
    long_text = " ".join(random_words(2, 200_000))
    truncated_passage = passage.rpartition(" ")[0]
    repeated_text = " ".join(random_words(3, 60) * 2)
    rows = [
        (-1, passage),
        (-1, passage),
        (2, f"before {passage} after"),
        (2, "another text"),
    ]
    rows += [
        (3, truncated_passage),
        (4, passage.upper()),
        (5, None),
        (6, " "),
        (None, repeated_text),
        (7, repeated_text),
    ]
    rows += [(8, long_text), (9, f"{long_text} end")]

    deduplicated_df = remove_duplicate_substrings(documents(spark, rows))

    assert collect_sorted_rows(deduplicated_df.drop("removed")) == [
        (None, 120, 0, repeated_text),
        *[(-1, 50, 0, passage)] * 2,
        (2, 2, 0, "another text"),
        (2, 52, 50, "before after"),
        (3, 49, 0, truncated_passage),
        (4, 50, 0, passage.upper()),
        (5, 0, 0, ""),
        (6, 0, 0, ""),
        (7, 120, 0, repeated_text),
        (8, 200_000, 0, long_text),
        (9, 200_001, 200_000, "end"),
    ]
    assert collect_sorted_rows(
        deduplicated_df.selectExpr("doc_id", "inline(removed)")
    ) == [(2, 1, 51), (9, 0, 200_000)]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
