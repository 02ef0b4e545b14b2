"""Regex- and entropy-based secret detection using only built-in SQL functions.

Regex patterns detect assignments, access keys and long hexadecimal strings. In addition, every long
run of one character class is a candidate. A sliding window tracks per-character counts, so each
step updates the Shannon entropy with two table lookups. A candidate is reported if any window meets
the entropy threshold for its class, unless the candidate matches the allow-list.

Texts are never shuffled; only the lengths of matches, and of the gaps between them, are.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import literal, alias_exprs, record
from tripmart.llm.corpus import read_table, select_texts

ENTROPY_WINDOW = 24

# Fixed-point scale (units per bit). Entropy is summed as integers to avoid floating-point drift.
_PARTS = 1_000_000


@dataclass(frozen=True)
class SecretPattern:
    """Detects leftmost, non-overlapping regex matches whose ``group`` meets a minimum length."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0

    def accepts(self, match: str) -> str:
        value = f"regexp_extract({match}, {literal(self.pattern)}, {self.group})"
        return f"length({value}) >= {self.least_length}"


@dataclass(frozen=True)
class CharacterClass:
    """Detects runs of an alphabet where any window has at least ``least_bits`` of entropy per character."""

    kind: str
    alphabet: str
    least_bits: float

    @property
    def pattern(self) -> str:
        escaped = "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet)
        for char_range in (
            string.digits,
            string.ascii_lowercase,
            string.ascii_uppercase,
        ):
            escaped = escaped.replace(char_range, f"{char_range[0]}-{char_range[-1]}")
        return f"[{escaped}]{{{ENTROPY_WINDOW},}}+"

    def accepts(self, match: str) -> str:
        """Build a SQL predicate that checks whether any window meets the entropy threshold.

        The entropy is log2(W) - S / W, where S sums c * log2(c) over the window's character counts.
        """
        terms = [
            round(_PARTS * c * math.log2(c or 1)) for c in range(ENTROPY_WINDOW + 2)
        ]
        deltas = f"array({', '.join(str(b - a) for a, b in zip(terms, terms[1:]))})"
        max_total = round(
            _PARTS * ENTROPY_WINDOW * (math.log2(ENTROPY_WINDOW) - self.least_bits)
        )
        # The window is initially padded with spaces (code 0). Windows containing padding are ignored.
        encode = f"c -> instr({literal(self.alphabet)}, c)"
        incoming = f"transform(split({match}, ''), {encode})"
        outgoing = f"transform(split(left(space({ENTROPY_WINDOW}) || {match}, length({match})), ''), {encode})"
        updates = f"zip_with({incoming}, {outgoing}, (new, old) -> {record(new='new', old='old')})"
        initial_state = record(
            counts=f"array({ENTROPY_WINDOW}) || array_repeat(0, {len(self.alphabet)})",
            total=str(terms[ENTROPY_WINDOW]),
        )
        next_state = record(
            counts="transform(w.counts, (n, c) -> n + int(c = move.new) - int(c = move.old))",
            total=f"w.total + {deltas}[w.counts[move.new]] - {deltas}[w.counts[move.old] - 1]",
        )
        is_high_entropy = f"w.counts[0] = 0 AND w.total <= {max_total}"
        merge = f"(w, move) -> if({is_high_entropy} OR move.new = move.old, w, {next_state})"
        return f"aggregate({updates}, {initial_state}, {merge}, w -> {is_high_entropy})"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, 3.0),
    CharacterClass("random_base64", string.ascii_letters + string.digits + "+/_-", 4.0),
)

# Patterns for known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^([a-z/_-]+|[A-Z/_-]+)$",  # all-lowercase or all-uppercase words, identifiers and paths
    r"^[a-z]*+([A-Z][a-z]{2,}+){1,64}$",  # camelCase identifiers
    r"(?i)example|placeholder|abcdefgh|01234567",  # documentation placeholders
)


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of all secrets detected in its full text.

    A span holds the ``kind``, ``start`` and exclusive ``end`` of a full match, as zero-based code
    point offsets. Spans of different kinds may overlap; they are sorted by start, then in the order
    of ``SECRET_PATTERNS`` and ``char_classes``. The allow-list applies only to entropy-based matches.
    Null and empty texts have no spans. Rows are scanned independently, even with null or duplicate ids.
    """
    is_allowed = " OR ".join(
        [*(f"found RLIKE {literal(entry)}" for entry in allow_list), "false"]
    )
    predicates = [pattern.accepts("found") for pattern in SECRET_PATTERNS]
    predicates += [
        f"NOT ({is_allowed}) AND {char_class.accepts('found')}"
        for char_class in char_classes
    ]
    detectors = [*SECRET_PATTERNS, *char_classes]
    matches = {
        f"matches_{i}": f"regexp_extract_all(text, {literal(detector.pattern)}, 0)"
        for i, detector in enumerate(detectors)
    }
    deltas = (
        _match_offset_deltas(i, detector.pattern, predicates[i])
        for i, detector in enumerate(detectors)
    )
    scanned = (
        select_texts(docs)
        # A generator stops the optimizer from re-evaluating the regex for each use of its result.
        .selectExpr("*", f"inline(array({record(**matches)}))")
        .select(
            "doc_id",
            *alias_exprs(
                version="xxhash64(text)", steps=f"concat({', '.join(deltas)})"
            ),
        )
        .groupBy("doc_id", "version")
        .agg(*alias_exprs(steps="first(steps)", copies="int(count(*))"))
    )

    window_spec = (
        "PARTITION BY doc_id, version, finder ORDER BY place ROWS UNBOUNDED PRECEDING"
    )
    raw_span = record(start="end - length", finder="finder", end="end")
    kinds = f"array({', '.join(literal(detector.kind) for detector in detectors)})"
    span = record(kind=f"{kinds}[s.finder]", start="s.start", end="s.end")
    spans = f"transform(spans, s -> {span})"
    return (
        scanned.selectExpr("doc_id", "version", "copies", "inline_outer(steps)")
        .selectExpr("*", f"sum(gap + length) OVER ({window_spec}) AS end")
        .groupBy("doc_id", "version", "copies")
        .agg(
            *alias_exprs(
                spans=f"sort_array(collect_list({raw_span}) FILTER (WHERE accepted))"
            )
        )
        .select("doc_id", *alias_exprs(spans=f"explode(array_repeat({spans}, copies))"))
    )


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern and the spans of all its secrets."""
    spans = scan_secrets(read_table(spark, data_dir, "documents"))
    counts = {
        f"n_{pattern.kind}": f"bigint(size(filter(spans, s -> s.kind = {literal(pattern.kind)})))"
        for pattern in SECRET_PATTERNS
    }
    pattern_spans = f"filter(spans, s -> s.kind IN ({', '.join(literal(p.kind) for p in SECRET_PATTERNS)}))"
    serialize = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    digests = alias_exprs(
        base_sha256=f"sha2({serialize(pattern_spans)}, 256)", spans=serialize("spans")
    )
    return spans.select("doc_id", *alias_exprs(**counts), *digests)


def _match_offset_deltas(detector_idx: int, pattern: str, predicate: str) -> str:
    """Build SQL for each match's length and preceding gap, whose running sum is its end offset."""
    matches = f"matches_{detector_idx}"
    gaps = f"slice(split(text, {literal(pattern)}), 1, size({matches}))"
    delta = record(gap="length(gap)", length="length(found)", accepted=predicate)
    indexed_delta = record(
        finder=str(detector_idx),
        place="place",
        gap="m.gap",
        length="m.length",
        accepted="m.accepted",
    )
    deltas = f"zip_with({gaps}, {matches}, (gap, found) -> {delta})"
    return f"if(size({matches}) = 0, array(), transform({deltas}, (m, place) -> {indexed_delta}))"
