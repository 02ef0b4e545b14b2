"""URL allowlist and blocklist filtering using only built-in DataFrame functions.

A rule consists of a host and a path prefix. It matches pages on that host or its subdomains whose
path starts with the prefix. Each page URL is expanded into the few candidate rule keys that could
match it. A blocked Bloom filter, bounded in size regardless of the rule count, discards most
candidates before any shuffle. The remainder are matched against the rules with an exact hash join.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from tripmart.functions.sql import explode_records, literal, alias_exprs, record
from tripmart.limits import BROADCAST_BYTES
from tripmart.llm.corpus import read_table
from tripmart.operators.joins import join_lookup, shuffle_join
from tripmart.operators.materialize import MaterializedFrame, measure

# Each rule is (verdict, host, path prefix).
STANDARD_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_AUTHORITY_AND_PATH = literal("://([^/?#]*)([^?#]*)")

# A Bloom filter block is four 64-bit words, and a key sets one bit in each. At 16 bits per key,
# the false positive rate is about 1 in 250.
_BLOCK_WORDS = 4
_KEYS_PER_BLOCK = 16
_BLOCK_ROW_BYTES = 64

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def extract_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        f"regexp_extract(coalesce({url}, ''), {_AUTHORITY_AND_PATH}, 1)"
    )


def extract_path(url: str) -> str:
    """Return SQL for the path, from the end of the host to ``?`` or ``#``."""
    return f"regexp_extract(coalesce({url}, ''), {_AUTHORITY_AND_PATH}, 2)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    columns = ("verdict", "host", "path")
    records = (record(**dict(zip(columns, map(literal, rule)))) for rule in rules)
    return spark.range(1, numPartitions=1).select(explode_records(records))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. The longest
    matching rule takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. This includes URLs that are null or lack
    ``://``, whose host and path are empty. Duplicate rules with conflicting verdicts resolve to
    block. Rules without a host or verdict are ignored, and a null path matches every path. Each
    row is evaluated on its own URL, even if its id is null or duplicated.
    """
    unique_rules = measure(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            *alias_exprs(rule_host=_ascii_lower("host"), rule_path="coalesce(path, '')")
        )
        .agg(*alias_exprs(verdict="max(verdict)")),
        host_length="coalesce(max(length(rule_host)), 0)",
        path_lengths="collect_set(length(rule_path))",
    )
    urls = pages.select(
        "page_id", *alias_exprs(host=extract_host("url"), path=extract_path("url"))
    )
    urls = urls.select(struct("*").alias("page"))

    candidates = _prefilter_candidates(
        _expand_rule_candidates(urls, **unique_rules.figures), unique_rules
    )
    match_struct = record(
        length="length(rule_host || rule_path)",
        host_length="length(rule_host)",
        rule="rule_host || rule_path",
        verdict="verdict",
    )
    matches = join_lookup(candidates, unique_rules, ["rule_host", "rule_path"])
    best_matches = matches.groupBy("page").agg(
        *alias_exprs(best=f"max({match_struct})")
    )
    return shuffle_join(urls, best_matches, ["page"], "left").select(
        "page.*",
        "best.rule",
        *alias_exprs(verdict=f"coalesce(best.verdict, {literal(default)})"),
    )


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matched rule under the standard rules."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, STANDARD_RULES)
    )


def _expand_rule_candidates(
    urls: DataFrame, host_length: int, path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into (domain suffix, path prefix) pairs of lengths the rules can match."""
    host_suffix = f"right('.' || page.host, {host_length + 1})"
    domains = "transform(slice(labels, 2, size(labels)), (_, n) -> slice(labels, -n - 1, n + 1))"
    prefix_lengths = (
        f"CAST(array({', '.join(map(str, sorted(path_lengths)))}) AS array<int>)"
    )
    return (
        urls.selectExpr("page", f"split({host_suffix}, '[.]') AS labels")
        .selectExpr("page", f"explode({domains}) AS domain")
        .selectExpr(
            "*",
            f"explode(filter({prefix_lengths}, n -> n <= length(page.path))) AS cut",
        )
        .selectExpr(
            "page",
            "array_join(domain, '.') rule_host",
            "left(page.path, cut) rule_path",
        )
    )


def _prefilter_candidates(candidates: DataFrame, rules: MaterializedFrame) -> DataFrame:
    """Filter candidates with a broadcast Bloom filter of the rule keys.

    There are no false negatives. False positives increase once the filter reaches its size limit.
    """
    max_blocks = BROADCAST_BYTES.of(candidates.sparkSession) // _BLOCK_ROW_BYTES
    num_blocks = min(rules.count // _KEYS_PER_BLOCK, max_blocks) + 1
    hash_key = alias_exprs(key="xxhash64(rule_host, rule_path)")
    block_index = f"shiftrightunsigned(key, {6 * _BLOCK_WORDS}) % {num_blocks}"
    bit_masks = {
        f"word_{n}": f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    bloom_filter = (
        rules.rows.select(*hash_key)
        .groupBy(*alias_exprs(block=block_index))
        .agg(
            *alias_exprs(
                **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
            )
        )
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    might_contain = F.expr(f"block = {block_index} AND {all_bits_set}")
    return candidates.select("*", *hash_key).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
