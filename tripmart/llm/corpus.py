"""Read corpus tables from a data directory and apply filter decisions to documents.

``documents``  one text per ``doc_id``
``pages``      raw web pages
``benchmark``  evaluation items that must be excluded from the training data
``labels``     human-annotated labels (0 or 1) for a subset of documents
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tripmart.functions.sql import alias_exprs
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import join_sparse_lookup
from tripmart.operators.materialize import measure

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Raises if the table is missing."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept, with all their columns.

    ``decisions`` has ``doc_id`` and ``kept`` for each row of ``docs``. An id is retained if any of
    its decisions is true, with one row per distinct text. Rows with a null id cannot match a
    decision and are always retained. Only rejected and duplicate ids are joined, which avoids
    shuffling the text as long as there are few of them.
    """
    rejected_or_duplicate_ids = measure(
        decisions.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*alias_exprs(kept="bool_or(kept)", repeated="count(*) > 1"))
        .filter("repeated OR NOT kept")
        .drop("repeated"),
        repeated="count_if(kept)",
    )
    keyed_docs = docs.select(
        *alias_exprs(doc_id="CAST(doc_id AS long)"), struct("*").alias("row")
    )
    joined = join_sparse_lookup(
        keyed_docs, rejected_or_duplicate_ids, ["doc_id"], "left"
    )
    retained = joined.filter("kept IS NULL")
    if rejected_or_duplicate_ids.figures["repeated"]:
        retained = retained.union(
            deduplicate(joined.filter("kept"), ["doc_id", "row.text"], ["doc_id"])
        )
    return retained.select("row.*")
