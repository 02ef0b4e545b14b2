"""Fuzzy matching of strings within edit distance 2, at a cost linear in the number of strings.

Each string is split into three segments. Two edits leave at least one segment intact, so the
segments serve as blocking keys. Strings in a small bucket are compared pairwise.

Oversized buckets, such as that of a common suffix, use wildcard patterns instead of pairwise
comparison. A pattern has two wildcards, each matching zero or one character. Two strings are
within two edits if and only if some pattern matches both. Each string generates its patterns
and links to the minimum ID per pattern, which yields the same connected components as
enumerating all matching pairs.
"""

from itertools import product

from pyspark.sql import DataFrame

from tripmart.functions.sql import explode_records, alias_exprs, record
from tripmart.operators.joins import join_lookup, shuffle_join
from tripmart.operators.materialize import measure

MAX_EDIT_DISTANCE = 2

# Maximum bucket size for pairwise comparison. A string of n characters has 2n^2 patterns.
MAX_BUCKET = 64


def find_fuzzy_match_edges(texts_df: DataFrame) -> DataFrame:
    """Return ``id`` pairs that connect each ``text`` to its direct and transitive fuzzy matches."""
    entries_df = _build_blocking_entries(texts_df)
    buckets = measure(
        entries_df.groupBy("bucket")
        .agg(*alias_exprs(size="count(*)", owned="bool_or(is_own)"))
        .filter("owned AND size > 1")
        .selectExpr("bucket", f"size > {MAX_BUCKET} AS crowded"),
        crowded="count_if(crowded)",
    )
    candidates_df = join_lookup(entries_df, buckets, ["bucket"])
    edges_df = _match_by_edit_distance(candidates_df.filter("NOT crowded"))
    if not buckets.figures["crowded"]:
        return edges_df
    return edges_df.union(
        _match_by_pattern(
            candidates_df.filter("crowded").select("id", "text").distinct()
        )
    )


def _build_blocking_entries(texts_df: DataFrame) -> DataFrame:
    """Build blocking keys from each string's own segments and its matches' possible segments.

    A match may differ in length by ``growth``, and its segment may be offset by ``shift``. The
    edits before and after the segment must account for both.
    """
    offsets = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    alignments = (
        record(third=str(segment_index), growth=str(length_delta), shift=str(shift))
        for segment_index, length_delta, shift in product(range(3), offsets, offsets)
        if abs(shift) + abs(length_delta + shift) <= MAX_EDIT_DISTANCE
    )
    match_length = "(char_length(text) + growth)"
    start = f"{match_length} * third div 3"
    end = f"{match_length} * (third + 1) div 3"
    segment_expr = f"substr(text, {start} + shift + 1, {end} - {start})"
    columns = alias_exprs(
        bucket=f"xxhash64({match_length}, third, {segment_expr})",
        is_own="growth = 0 AND shift = 0",
    )
    return texts_df.select("id", "text", explode_records(alignments)).select(
        "id", "text", *columns
    )


def _match_by_edit_distance(entries_df: DataFrame) -> DataFrame:
    own_segments_df = entries_df.filter("is_own").selectExpr(
        "bucket", "id AS other", "text AS other_text"
    )
    return (
        shuffle_join(entries_df, own_segments_df, ["bucket"], "inner")
        .filter(
            f"id < other AND levenshtein(text, other_text, {MAX_EDIT_DISTANCE}) >= 0"
        )
        .select("id", "other")
    )


def _match_by_pattern(texts_df: DataFrame) -> DataFrame:
    # Wildcard position h (`hole`) follows h div 2 characters and consumes the next if h is odd.
    wildcard_positions = "sequence(0, 2 * char_length({0}))"
    prefix = "left({0}, hole div 2)"
    suffix = "substr({0}, (hole + 1) div 2 + 1)"
    first_wildcard_df = (
        texts_df.selectExpr(
            "id", "text", f"explode({wildcard_positions.format('text')}) AS hole"
        )
        .repartition(
            texts_df.sparkSession.sparkContext.defaultParallelism, "id", "hole"
        )
        .selectExpr(
            "id", f"{prefix.format('text')} AS head", f"{suffix.format('text')} AS rest"
        )
    )
    # Shuffle each pattern as a 128-bit hash of its three literal parts.
    literal_parts = f"head, {prefix.format('rest')}, {suffix.format('rest')}"
    patterns_df = first_wildcard_df.selectExpr(
        "*", f"explode({wildcard_positions.format('rest')}) AS hole"
    ).selectExpr(
        "id",
        f"xxhash64({literal_parts}) AS high_bits",
        f"xxhash64(1, {literal_parts}) AS low_bits",
    )
    return patterns_df.selectExpr(
        "id", "min(id) OVER (PARTITION BY high_bits, low_bits) AS other"
    )
