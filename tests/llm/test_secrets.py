"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.support import documents
from tests.support import physical_plan, collect_sorted_rows
from tripmart.llm.filters.secrets import (
    CHARACTER_CLASSES,
    ENTROPY_WINDOW,
    scan_secrets,
    secret_scan_query,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
RANDOM_KEY = "q7Zk2Lw9XbT4mRv8YcN1dHs6"


def find_pattern_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def find_entropy_spans(text: str) -> list[tuple]:
    def compute_max_entropy(candidate: str) -> float:
        window_counts = (
            Counter(candidate[n : n + ENTROPY_WINDOW]).values()
            for n in range(len(candidate) - ENTROPY_WINDOW + 1)
        )
        return max(
            (
                sum(c * math.log2(ENTROPY_WINDOW / c) for c in w) / ENTROPY_WINDOW
                for w in window_counts
            ),
            default=0,
        )

    return [
        (char_class.kind, *match.span())
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text)
        if compute_max_entropy(match[0]) >= char_class.least_bits
    ]


def collect_spans(scanned_df) -> list[tuple]:
    return collect_sorted_rows(scanned_df.selectExpr("doc_id", "inline_outer(spans)"))


def test_spans_match_brute_force(spark):
    rng = random.Random(1)
    literals = [
        *" :=\"'\né😀",
        "token",
        "API_KEY",
        "passwd=",
        "Secret: ",
        "ſecret=",
        "AKIA",
        "abc",
    ]
    alphabets = [
        "0123456789abcdef",
        "01234567a",
        "AKI0123",
        string.ascii_letters + "+/",
        "ab",
    ]

    def generate_fragment() -> str:
        random_text = "".join(
            rng.choices(rng.choice(alphabets), k=rng.choice([5, 6, 15, 16, 23, 24, 60]))
        )
        return rng.choice([random_text, *rng.sample(literals, 3)])

    texts = ["".join(generate_fragment() for _ in range(30)) for _ in range(300)]
    expected = sorted(
        (n, *s)
        for n, t in enumerate(texts)
        for s in find_pattern_spans(t) + find_entropy_spans(t)
    )

    scanned_df = scan_secrets(documents(spark, enumerate(texts)), allow_list=())

    assert len({kind for _, kind, _, _ in expected}) == 5
    assert [span for span in collect_spans(scanned_df) if span[1]] == expected


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    allow_listed = [
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        "docs/quick-brown_fox/jumps-over/lazy",
        "getQuickBrownFoxJumpsOverLazyDog",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    texts = [
        " ".join(allow_listed),
        f"{'a' * 100}{RANDOM_KEY}{'z' * 100}",
        "0918273645" * 3,
    ]
    assert collect_spans(scan_secrets(documents(spark, enumerate(texts)))) == [
        (0, None, None, None),
        (1, "hex", 0, 100),
        (1, "random_base64", 0, 224),
        (2, "hex", 0, 30),
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 token=abcdef"),
        (3, "😀 token=abcdef"),
        (3, "another text"),
    ]
    rows += [(None, "token=abcdef"), (4, "token: token: abcdefgh")]
    assert collect_spans(scan_secrets(documents(spark, rows))) == [
        (None, "assign", 0, 12),
        *((doc_id, None, None, None) for doc_id in (1, 2, 3)),
        *[(3, "assign", 2, 14)] * 2,
        (4, None, None, None),
    ]
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_very_long_texts(spark):
    texts = ["é token=abcdef " * 50_000, "xy" * 100_000 + RANDOM_KEY + "7"]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "size(spans)", "element_at(spans, -1).end")
    ) == [
        (0, 50_000, 749_999),
        (1, 1, 200_025),
    ]


def test_query_serializes_spans_without_python_udfs(spark, sample):
    def build_expected_row(row: dict) -> tuple:
        spans = sorted(find_pattern_spans(row["text"]), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        return row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = secret_scan_query(spark, sample)

    plan = physical_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert (plan.count("Exchange"), plan.count("regexp_extract_all")) == (1, 5)
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    assert collect_sorted_rows(result_df.drop("spans")) == sorted(
        map(build_expected_row, rows)
    )
