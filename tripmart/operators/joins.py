"""Joins that avoid shuffling the large side and only broadcast data known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.sql import alias_exprs
from tripmart.limits import BROADCAST_BYTES
from tripmart.operators.materialize import MaterializedFrame, measure
from tripmart.operators.skew import NUM_SPLITS_COLUMN, find_skewed_keys


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` using null-safe equality. The lookup must have one row per key.

    A small lookup is broadcast to avoid shuffling ``df``. A larger one uses a sort-merge join,
    with the skewed keys of ``df`` salted across several tasks.
    """
    if not isinstance(lookup, MaterializedFrame):
        lookup = measure(lookup)
    if lookup.size <= BROADCAST_BYTES.of(df.sparkSession):
        return _null_safe_join(df, broadcast(lookup.rows), keys, how)

    skewed_keys = find_skewed_keys(df, keys)
    if skewed_keys is None:
        return _null_safe_join(df, lookup.rows.hint("merge"), keys, how)
    salted = skewed_keys.mark(df).selectExpr(
        "*", f"pmod(xxhash64(*), {NUM_SPLITS_COLUMN}) AS _salt"
    )
    replicated = skewed_keys.mark(lookup.rows).selectExpr(
        "*", f"explode(sequence(0, {NUM_SPLITS_COLUMN} - 1)) AS _salt"
    )
    joined = _null_safe_join(
        salted.drop(NUM_SPLITS_COLUMN),
        replicated.drop(NUM_SPLITS_COLUMN).hint("merge"),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def join_sparse_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left ``join_lookup``, optimized for wide rows with few matches.

    Most unmatched rows skip the shuffle, even if the lookup is too large to broadcast.
    The join keys must have the same types on both sides.
    """
    if not isinstance(lookup, MaterializedFrame):
        lookup = measure(lookup)
    if lookup.size <= BROADCAST_BYTES.of(df.sparkSession):
        return join_lookup(df, lookup, keys, how)
    joined = join_lookup(prefilter_by_keys(df, lookup.rows, keys), lookup, keys, how)
    if how == "inner":
        return joined
    unmatched = _apply_key_filter(df, lookup.rows, keys, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Force a sort-merge join of two tables that grow with the data and have few rows per key.

    Catalyst estimates every string at 20 bytes, so it may otherwise broadcast hundreds of megabytes.
    """
    return left.join(right.hint("merge"), list(keys), how)


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose key is not in ``batch``, without shuffling ``df``.

    A subsequent join with the batch shuffles little more than the matches. The batch keys are
    broadcast as a blocked Bloom filter, with each key setting three bits in one word. The word
    count is fixed to cap the broadcast size; an oversized batch only adds false positives.
    """
    return _apply_key_filter(df, batch, keys, "left_semi")


def split_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``prefilter_by_keys``) and definite non-matches."""
    return _apply_key_filter(df, batch, keys, "left_semi"), _apply_key_filter(
        df, batch, keys, "left_anti"
    )


def _apply_key_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = (
        f"pmod({key_hash}, {max(BROADCAST_BYTES.of(batch.sparkSession) // 16, 1)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = batch.groupBy(*alias_exprs(_word=word_index)).agg(
        *alias_exprs(_bits=f"bit_or({bitmask})")
    )
    may_match = expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits")
    return df.join(broadcast(bloom_filter), may_match, how)
