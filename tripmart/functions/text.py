"""Text normalisation that Spark has no built-in function for."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tripmart.schemas import STRING


def normalize_name(name: str) -> str:
    """Normalise a name to lowercase alphanumeric words without accents or ligatures."""
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return re.sub(r"[\W_]+", " ", unaccented.lower()).strip()


def normalize_name_column(column: str) -> Column:
    """Apply ``normalize_name`` to a column. It is a Python UDF, so deduplicate the names first."""

    @arrow_udf(STRING)
    def normalize_udf(names: pa.Array) -> pa.Array:
        return pa.array(
            [name and normalize_name(name) for name in names.to_pylist()], pa.string()
        )

    return normalize_udf(column)
