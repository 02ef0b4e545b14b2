"""Key-based deduplication, top-N and upsert operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.operators.joins import split_by_keys
from tripmart.operators.materialize import has_large_parquet_input


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order`` (SQL sort expressions). Null keys compare equal."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def deduplicate_wide_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``deduplicate``, for wide rows with few duplicates. May scan the input more than once.

    For large Parquet inputs, key hashes are counted first. Rows with a unique hash cannot be
    duplicates and skip the shuffle; only the rest are shuffled and compared by their actual keys.
    """
    if not has_large_parquet_input(rows):
        return deduplicate(rows, keys, order)
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    candidates, unique_rows = split_by_keys(hashed, duplicate_hashes, ["_hash"])
    return deduplicate(candidates, keys, order).union(unique_rows).drop("_hash")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Keep the first ``n`` rows per group, with their 1-based row number in ``rank_col``.

    Spark also pushes the ``row_number`` limit into each map task, so even a skewed key with a
    third of all rows shuffles only ``n`` rows per task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n}")


def drop_exact_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. Rows that share a key must be identical in all other columns."""
    return deduplicate(rows, [key], [key])


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing rows with matching keys."""
    combined = incoming.selectExpr(*existing.columns, "0 AS _age").union(
        existing.selectExpr("*", "1")
    )
    return deduplicate(combined, keys, ["_age"]).drop("_age")
