"""Corpus preprocessing pipeline: drop toxic, duplicate and contaminated documents, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. The four filter stages return the retained rows unchanged, with all their
columns. Null text is treated as empty, and empty input produces empty output. The toxicity and
encoding stages process each row independently. The other three identify documents by ID, so they
collapse fully duplicated rows into one and always retain rows with a null ID.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.corpus import filter_documents, read_table
from tripmart.llm.dedup import exact, jaccard
from tripmart.llm.filters import decontamination, toxicity
from tripmart.llm.tokens import bpe
from tripmart.llm.tokens.vocabularies import resolve_tokenizer_path
from tripmart.session import build_session, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of at least 0.5."""
    return toxicity.drop_toxic(docs, toxicity.train_on_folder(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return filter_documents(docs, exact.deduplicate(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by Jaccard similarity >= 0.8 on 5-word shingles; keep each cluster's smallest ID."""
    clusters_df = jaccard.cluster_near_duplicates(docs, width=5, threshold=0.8)
    return filter_documents(
        docs, clusters_df.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = decontamination.flag_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return filter_documents(
        docs, flagged_df.selectExpr("doc_id", "NOT contaminated AS kept")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, resolve_tokenizer_path(bpe.RANK_FILE))
    return encoded_df.selectExpr("doc_id", "ids", "CAST(size(ids) AS long) AS n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory named after the stage and read
    back as the next stage's input. These directories are created under ``output_dir``, or under
    the shared scratch directory if none is given.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean a corpus and encode it as token ids.")
    parser.add_argument(
        "sf_dir", metavar="DATA_DIR", help="folder of the corpus tables"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="new folder for the stages"
    )
    options = parser.parse_args()
    run(build_session(), options.sf_dir, options.output_dir)
