import random
import re

from tests.llm.support import assert_matches_sql, table
from tests.support import physical_plan, collect_sorted_rows
from tripmart.llm.filters import urls
from tripmart.llm.filters.urls import STANDARD_RULES, apply_url_rules, create_rules_df
from tripmart.operators.materialize import measure

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://example.com/en/1?x=/y#z": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "HTTP://A.WWW.Example.COM/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "://net/fr/http://example.com/": (
        "net",
        "/fr/http://example.com/",
        "net/fr/",
        "block",
    ),
    "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
    f"http://{'a.' * 100_000}net/es/": (
        f"{'a.' * 100_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_query_matches_reference_sql_without_python_udfs(spark, sample):
    assert_matches_sql(spark, urls.url_filter_query, urls.URL_VERDICTS_SQL, sample)
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(urls.url_filter_query(spark, sample))
    )


def test_handles_edge_case_urls_and_page_ids(spark):
    first_url, second_url, *_ = CASES
    rows = [(None, first_url), (0, second_url), (0, first_url), *enumerate(CASES)]
    verdicts = apply_url_rules(
        table(spark, PAGES, rows), create_rules_df(spark, STANDARD_RULES)
    )
    assert collect_sorted_rows(verdicts) == [
        (page_id, *CASES[url]) for page_id, url in rows
    ]


def test_handles_tied_and_incomplete_rules(spark):
    rules = [
        ("allow", "B.c", "/"),
        ("block", "c", "/xy"),
        ("allow", "d", None),
        ("block", "d", ""),
    ]
    rules += [("block", None, "/"), ("block", "", "/"), (None, "e", "/")]
    pages = enumerate(["x://b.c/xy", "x://d", "x://e/", "x:///"])
    verdicts = apply_url_rules(
        table(spark, PAGES, pages), table(spark, RULES, rules), default="ask"
    )
    assert collect_sorted_rows(verdicts.drop("host", "path")) == [
        (0, "b.c/", "allow"),
        (1, "d", "block"),
        (2, None, "ask"),
        (3, None, "ask"),
    ]


def test_large_rule_set_matches_brute_force_even_if_prefilter_saturates(
    spark, any_route
):
    rng = random.Random(1)

    def random_url() -> tuple[str, str]:
        host_labels, path_chars = (
            rng.choices("abcdef", k=rng.randint(2, 4)) for _ in range(2)
        )
        return ".".join(host_labels), "/" + "".join(path_chars)

    rules = {random_url() for _ in range(2000)}
    page_urls = [random_url() for _ in range(300)]

    def find_longest_rule(host: str, path: str) -> str | None:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (
            "".join(max(matches, key=lambda r: (len("".join(r)), len(r[0]))))
            if matches
            else None
        )

    pages = table(
        spark, PAGES, enumerate(f"x://{host}{path}" for host, path in page_urls)
    )
    verdicts = apply_url_rules(
        pages, table(spark, RULES, [("block", *rule) for rule in rules])
    )
    assert collect_sorted_rows(verdicts, "page_id", "rule") == [
        *enumerate(find_longest_rule(*url) for url in page_urls)
    ]


def test_prefilter_has_low_false_positive_rate(spark):
    def create_keys_df(count: int):
        return spark.range(count).selectExpr(
            "'host' || id AS rule_host", "'/' AS rule_path"
        )

    assert (
        5000
        <= urls._prefilter_candidates(
            create_keys_df(105_000), measure(create_keys_df(5000))
        ).count()
        < 6000
    )


def test_empty_tables(spark):
    assert apply_url_rules(
        table(spark, PAGES, []), create_rules_df(spark, STANDARD_RULES)
    ).isEmpty()
    verdicts = apply_url_rules(
        table(spark, PAGES, [(1, "x://a/")]), table(spark, RULES, [])
    )
    assert collect_sorted_rows(verdicts) == [(1, "a", "/", None, "allow")]
